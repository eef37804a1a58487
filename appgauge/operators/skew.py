"""Salted joins for skewed keys, such as a cloned ID or a heavily duplicated text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

_NUM_SALT_BUCKETS = 64


def join_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    then: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Join each row to its group's aggregates without shuffling the whole group to one task.

    Rows are salted by hashing ``salt_by``. The aggregation records each group's salts in a bitmask
    and replicates the result for those salts only. A hot key is therefore split across many tasks,
    while a rare key costs no more than in a plain join. ``df`` is read twice.

    Args:
        then: Transform applied to the aggregated groups, to filter them or join more columns. Rows
            of any group it removes are dropped, as are rows with a null key.
    """
    salted = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(_NUM_SALT_BUCKETS)).cast("int")
    )
    salt_mask = expr("bit_or(shiftleft(1L, salt))").alias("salts")
    groups = then(salted.groupBy(*keys).agg(salt_mask, *aggregates))
    all_salts = sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1))
    decoded_salts = F.filter(all_salts, lambda bit: getbit(col("salts"), bit) == 1)
    # Fast path: most groups have a single salt, equal to the number of trailing zeros in the mask.
    has_single_salt = (col("salts") > 0) & (bit_count("salts") == 1)
    group_salts = when(has_single_salt, array(bit_count(col("salts") - 1))).otherwise(
        decoded_salts
    )
    replicated = groups.withColumn("salt", explode(group_salts)).drop("salts")
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting ``left`` to split its hot keys across tasks."""
    return join_group_aggregates(
        left, keys, salt_by, then=lambda groups: groups.join(right, list(keys), how)
    )
