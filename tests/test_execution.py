"""Tests for task sizing in partitioned writes."""

from pyspark.sql.functions import expr, spark_partition_id

from appgauge.execution import (
    MIN_ROWS_PER_FILE,
    repartition_for_write,
    create_small_split_session,
)


def test_small_split_session_inherits_config_without_mutating_parent(spark):
    parent = spark.newSession()
    split_size_key = "spark.sql.files.maxPartitionBytes"
    settings = {"spark.sql.session.timeZone": "Asia/Tokyo", "parquet.page.size": "4096"}
    for name, value in settings.items():
        parent.conf.set(name, value)
    original_size = parent.conf.get(split_size_key)
    child = create_small_split_session(parent)
    assert {name: child.conf.get(name) for name in settings} == settings
    assert (
        parent.conf.get(split_size_key)
        == original_size
        != child.conf.get(split_size_key)
    )


def test_repartition_for_write_shuffles_only_unclustered_keys(spark):
    def count_output_files(key_expr):
        df = spark.range(0, 4 * MIN_ROWS_PER_FILE, 1, 4).select(
            expr(key_expr).alias("key")
        )
        repartitioned_df = repartition_for_write(df, "key")
        return len(set(repartitioned_df.select(spark_partition_id(), "key").collect()))

    assert count_output_files(f"id div {2 * MIN_ROWS_PER_FILE}") == 4
    assert count_output_files("id % 10") == 10
