"""Generic reporting transformations: top-k, rollups, gap filling and medians."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    inline,
    lag,
    lead,
    lit,
    nvl2,
    sequence,
    shiftright,
    struct,
    when,
)

from appgauge.functions.columns import ColumnOrName, alias_columns
from appgauge.functions.numbers import ratio, truncating_divide
from appgauge.settings import DayRange

_MEDIAN_BAND_BITS = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with a 1-based rank in ``place``.

    Spark limits each input partition to ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def group_sum(measure: str, *group_cols: str) -> Column:
    """Sum over each row's group. Use only on aggregated data: each group runs in a single task."""
    return F.sum(measure).over(Window.partitionBy(*group_cols))


def share_of_group(measure: str, *group_cols: str) -> Column:
    """Return each row's share of its `group_sum`."""
    return ratio(measure, group_sum(measure, *group_cols))


def add_rollup_rows(df: DataFrame, key: str, label: str) -> DataFrame:
    """Add a copy of each row with ``key`` set to ``label``, so grouping also yields a total row."""
    return df.withColumn(key, explode(array(key, lit(label))))


def unpivot_row(rows: Iterable[dict[str, ColumnOrName]]) -> Column:
    """Build a generator column that unpivots a wide row into one row per name-to-column mapping."""
    return inline(array(*(struct(*alias_columns(**row)) for row in rows)))


def build_date_spine(spark: SparkSession, date_range: DayRange) -> DataFrame:
    """Return one row per ``day`` in ``date_range``."""
    offsets = spark.range(0, max(date_range.days, 0), numPartitions=1)
    return offsets.select(
        date_add(lit(date_range.start), col("id").cast("int")).alias("day")
    )


def fill_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    axis_col: str,
    measures: Sequence[str],
    first: int | date | None = None,
    last: int | date | None = None,
) -> DataFrame:
    """Add a row for each group's missing integers or dates in ``axis_col``, with measures set to 0.

    The range runs from ``first`` to ``last``, defaulting to each group's minimum and maximum, and
    all input rows must fall within it. Each row is exploded to fill the preceding gap, which avoids
    joining to a dense grid. Non-measure columns should be constant within a group.
    """
    window = Window.partitionBy(*group_cols).orderBy(axis_col)
    current = col(axis_col)
    start = coalesce(
        lag(axis_col).over(window) + 1, current if first is None else lit(first)
    )
    end = (
        current
        if last is None
        else nvl2(lead(axis_col).over(window), current, lit(last))
    )
    exploded = df.withColumn("points", sequence(start, end)).withColumn(
        "point", explode("points")
    )
    filled = {
        name: when(col("point") == current, col(name)).otherwise(0) for name in measures
    }
    return exploded.withColumns({**filled, axis_col: col("point")}).drop(
        "points", "point"
    )


def upper_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` of an integer column: sorted index n // 2 (0-based).

    To avoid sorting a whole group in one task, values are first counted in buckets of width 65,536.
    Only the distinct values in the bucket containing the median are then sorted.
    """
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
        .withColumn("band", shiftright(value_col, _MEDIAN_BAND_BITS))
    )
    group_window = Window.partitionBy(*group_cols)

    def filter_to_rank(counts: DataFrame, order_by: str) -> DataFrame:
        """Keep the row whose ``n`` values span index ``rank``, making ``rank`` relative to it."""
        preceding_count = F.sum("n").over(group_window.orderBy(order_by)) - col("n")
        return counts.withColumn("rank", col("rank") - preceding_count).filter(
            "rank >= 0 AND rank < n"
        )

    bucket_counts = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", truncating_divide(F.sum("n").over(group_window), 2))
    )
    median_bucket = value_counts.join(
        filter_to_rank(bucket_counts, "band").drop("n"), [*group_cols, "band"]
    )
    return filter_to_rank(median_bucket, value_col).select(
        *group_cols, col(value_col).alias("median")
    )
