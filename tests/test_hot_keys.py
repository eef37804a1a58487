"""Skew-handling operators return the same results as their naive equivalents."""

from datetime import timedelta
from random import Random
from statistics import median_high

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from appgauge.execution import broadcast_if_small
from appgauge.functions.text import short_user_hash
from appgauge.operators.shaping import upper_median
from appgauge.operators.timeline import user_timeline
from appgauge.settings import DEMO_SETTINGS
from appgauge.sources.tables import read_events
from tests.builders import event, business_noon, make_event_log, march_date, values
from tests.compare import assert_same_table

near_band_edges = st.builds(
    lambda bucket, offset: bucket * 65_536 + offset,
    st.integers(-2, 2),
    st.integers(-2, 2),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(groups=st.lists(st.lists(near_band_edges, min_size=1), min_size=10))
def test_bucketed_median_matches_median_high(spark, groups):
    rows = [
        {"group": group_id, "value": v}
        for group_id, group in enumerate(groups)
        for v in group
    ]
    medians = upper_median(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["group"], "value"
    )
    assert values(medians, "group", "median") == list(
        enumerate(map(median_high, groups))
    )


def test_skew_handling_preserves_timeline_sequence_numbers(
    spark, hostile_dir, small_partitions
):
    events = read_events(spark, hostile_dir, DEMO_SETTINGS)
    assert_same_table(
        user_timeline(events, heavy_user_events=20), user_timeline(events)
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, small_partitions):
    rng = Random(0)
    jittered_events = [
        event(at=business_noon(march_date(10)) + timedelta(seconds=rng.randint(-9, 9)))
        for _ in range(300)
    ]
    events = make_event_log(spark, [event()] * 2700 + jittered_events)
    timeline = user_timeline(events, heavy_user_events=100)
    assert_same_table(timeline, user_timeline(events))
    assert max(values(timeline.groupBy(spark_partition_id()).count(), "count")) < 1500


def test_only_hot_key_rows_are_staged(spark):
    events = make_event_log(
        spark, [event(user="cloned")] * 30 + [event(user="light")] * 5
    )
    staged_files = user_timeline(events, heavy_user_events=20).inputFiles()
    assert (
        values(spark.read.parquet(*staged_files), "user_pseudo_id") == ["cloned"] * 30
    )


def test_timeline_filters_by_user_hash_and_day(spark):
    events = make_event_log(
        spark,
        [
            event(user=user, at=march_date(day))
            for user in ("ann", "bob")
            for day in (1, 2, 2)
        ],
    )
    (user_hash,) = spark.range(1).select(short_user_hash(lit("ann"))).first()
    timeline = user_timeline(events, tags=[user_hash], day=march_date(2))
    assert values(timeline, "user_pseudo_id", "seq", "gap_micros") == [
        ("ann", 1, None),
        ("ann", 2, 0),
    ]


def test_broadcast_hint_applies_only_within_size_limits(spark):
    def has_broadcast_hint(row_count, **limits):
        df = broadcast_if_small(spark.range(row_count), **limits)
        assert df.count() == row_count
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(5, max_rows=5)
    assert not has_broadcast_hint(6, max_rows=5)
    assert has_broadcast_hint(10, max_bytes=200)
    assert not has_broadcast_hint(100, max_bytes=200)
