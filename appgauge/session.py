"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single report job exceeds Spark's default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which long custom funnels can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state has one row per recent user-day, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName("appgauge").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
