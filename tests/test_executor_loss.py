"""Test that results stay exact when simulated executor loss removes shuffle outputs mid-run."""

import threading
from contextlib import contextmanager

from appgauge import Tables
from appgauge.jobs import feeds
from appgauge.operators.shards import filter_final_shards
from appgauge.operators.spend import daily_spend_audit
from appgauge.operators.timeline import user_timeline
from appgauge.plans.definitions import definition
from appgauge.settings import DEMO_SETTINGS
from tests.compare import assert_same_table, run_sql


@contextmanager
def losing_shuffle_outputs(spark, times=60, every_seconds=0.15):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_skewed_user_event_numbering_survives_executor_loss(
    spark, hostile_dir, small_partitions
):
    events_df = filter_final_shards(Tables(spark, hostile_dir).events(DEMO_SETTINGS))
    with losing_shuffle_outputs(spark):
        timeline = user_timeline(events_df, heavy_user_events=20).toArrow()
    assert_same_table(timeline, run_sql(definition("user_timeline"), hostile_dir))


def test_spend_sync_applies_each_record_exactly_once(
    spark, store, hostile_dir, small_partitions
):
    with losing_shuffle_outputs(spark):
        feeds.sync_account_spend(store, Tables(spark, hostile_dir), DEMO_SETTINGS)
    expected = run_sql(definition("daily_account_spend"), hostile_dir)
    assert_same_table(daily_spend_audit(store.read(feeds.ACCOUNT_SPEND)), expected)
