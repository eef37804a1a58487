"""Cluster execution helpers: shared scratch space, size-checked broadcasts, concurrent actions."""

from __future__ import annotations

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any, TypeVar
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, broadcast, spark_partition_id

from appgauge.files import TemporaryFolder

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 << 20
CONCURRENT_ACTIONS = 16
# Nested events are roughly 40x larger in memory than in a columnar file.
SMALL_TASK_BYTES = 8 << 20
MIN_ROWS_PER_FILE = 4_000

Result = TypeVar("Result")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory under the shared directory and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or else when the Spark application ends.
    """
    scratch = TemporaryFolder(spark, get_shared_dir(spark), label)
    if scope := _scope.get():
        scope.callback(scratch.discard)
    return scratch.folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block. Required in long-running applications."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, so they do not need it installed."""
    sc = spark.sparkContext
    package = Path(__file__).resolve().parent
    with _ship_lock:
        # A package that is not a directory was imported from an archive that Spark already ships.
        if sc in _shipped_contexts or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        scratch = TemporaryFolder(spark, get_shared_dir(spark), "code")
        path = scratch.qualified(f"{scratch.folder}/{package.name}-{uuid4().hex}.zip")
        scratch.publish(path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_contexts.add(sc)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back for reuse.

    Unlike a cache, the table survives executor loss, supports column pruning for each consumer,
    and lets Spark choose join strategies from its actual size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and `materialize` several DataFrames concurrently."""
    return run_concurrently(
        spark, *(lambda build=build: materialize(build()) for build in builders)
    )


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe cached getter. The first caller runs ``compute`` while others block."""
    lock, cached = threading.Lock(), cache(compute)

    def get_value() -> Result:
        with lock:
            return cached()

    return get_value


def shared(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that builds and materializes a DataFrame on first use."""
    return memoize(lambda: materialize(build()))


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows of ``df``, or return None if it has more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def broadcast_if_small(
    keys: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Broadcast a narrow aggregate if it fits the limits; otherwise fall back to a shuffle join.

    Spark cannot tell that an aggregate of a large table is small until it has also shuffled the
    other side of the join. Checking the size first avoids that shuffle.
    """
    arrow_table = keys.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > max_bytes:
        return keys
    return broadcast(keys.sparkSession.createDataFrame(arrow_table, keys.schema))


def create_small_split_session(
    spark: SparkSession, file_format: str = "parquet"
) -> SparkSession:
    """Clone ``spark`` with input splits small enough for a task to sort in memory.

    A partitioned write sorts each task's rows and would spill at the default split size. Text
    formats barely expand when read, so they use ``spark`` itself. Its config is never modified.
    """
    if file_format not in ("parquet", "orc"):
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", SMALL_TASK_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", SMALL_TASK_BYTES // 64)
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", SMALL_TASK_BYTES * 4
    )
    return session


def repartition_for_write(rows: DataFrame, *keys: str) -> DataFrame:
    """Rebalance ``rows`` if a write partitioned by ``keys`` would produce small files.

    Each task writes one file per partition value it holds. The rows are shuffled only if the
    measured average per file is below `MIN_ROWS_PER_FILE`.
    """
    rows_per_file_df = rows.groupBy(spark_partition_id(), *keys).count()
    (mean_rows,) = rows_per_file_df.agg(avg("count")).first()
    return (
        rows if (mean_rows or 0) >= MIN_ROWS_PER_FILE else rows.hint("rebalance", *keys)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) <= 1:
        return [action() for action in actions]
    # Each thread inherits the caller's job group and scratch scope.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
