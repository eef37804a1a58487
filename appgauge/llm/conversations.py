"""Order the turns of arbitrarily long conversations."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    length,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)

from appgauge.execution import materialize
from appgauge.functions.columns import alias_columns
from appgauge.functions.text import label_if_null
from appgauge.llm.sharding import add_row_numbers
from appgauge.operators.shaping import union_all

# Truncate SHA-256 to 128 bits, enough to make accidental collisions negligible.
_DIGEST_DIGITS = 32
_BLOCK_BITS = 16


def digest(text: Column) -> Column:
    return substring(sha2(text, 256), 1, _DIGEST_DIGITS)


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, filling null roles and texts with "".

    Turns with a null ``conv_id`` belong to no conversation and are dropped.
    """
    content_cols = alias_columns(
        turn="turn", role=label_if_null("role", ""), text=label_if_null("text", "")
    )
    df = turns.select(col("conv_id").cast("long").alias("conv_id"), *content_cols)
    return df.filter("conv_id IS NOT NULL")


def turn_digest() -> Column:
    """Hash the role and text of a row from `clean_turns`."""
    return digest(concat_ws(":", length("role"), "role", "text"))


class OrderedConversations(NamedTuple):
    """Turn order and metadata for conversations, without the text.

    Attributes:
        steps: One row per turn, with ``conv_id``, one-based ``depth``, ``symbol`` (its
            `turn_digest`), ``size`` in code points, and the conversation's number of ``turns``.
        lengths: One row per conversation, with ``conv_id`` and ``turns``.
    """

    steps: DataFrame
    lengths: DataFrame


def order_turns(
    turns: DataFrame, conversations: DataFrame | None = None
) -> OrderedConversations:
    """Order each conversation by ``turn``, nulls first, and then by role and text.

    Duplicate rows count as separate turns. Texts are read once and never shuffled, unless needed
    to break a tie. Ids in ``conversations`` are included even if they have no turns.
    """
    numbered_df = _add_row_numbers(clean_turns(turns))
    positions = numbered_df.select("conv_id", "row_number")
    if conversations is not None:
        positions = union_all(
            [positions, conversations.select(col("conv_id").cast("long")).dropna()]
        )
    first_row = col("first")
    row_number = col("row_number")
    spans = materialize(
        positions.groupBy("conv_id").agg(
            *alias_columns(first=F.min(row_number), turns=count(row_number))
        )
    )
    # Add a block number to the join key to avoid skew from very long conversations.
    block_bounds = (
        shiftright(bound, _BLOCK_BITS)
        for bound in (first_row, first_row + col("turns") - 1)
    )
    blocks = spans.withColumn("block", explode(sequence(*block_bounds)))
    steps = (
        numbered_df.withColumn("block", shiftright(row_number, _BLOCK_BITS))
        .join(blocks, ["conv_id", "block"])
        .withColumns({"depth": row_number - first_row + 1, "symbol": F.hex("symbol")})
        .select("conv_id", "depth", "symbol", "size", "turns")
    )
    return OrderedConversations(steps, spans.drop("first"))


def _add_row_numbers(turns: DataFrame) -> DataFrame:
    """Sort turns and assign a global ``row_number`` across all conversations."""
    turn_key = struct("conv_id", "turn").alias("place")
    metadata_cols = alias_columns(
        conv_id="conv_id", symbol=unhex(turn_digest()), size=length("text")
    )
    steps = materialize(turns.select(turn_key, *metadata_cols))
    sort_key = col("place")
    has_conflict = (F.min("symbol") != F.max("symbol")).alias("differs")
    tied_keys = materialize(steps.groupBy("place").agg(has_conflict).filter("differs"))
    if not tied_keys.isEmpty():
        tied_turns = turns.select(turn_key, *metadata_cols, "role", "text").join(
            tied_keys, "place", "semi"
        )
        steps = union_all([tied_turns, steps.join(tied_keys, "place", "anti")])
        sort_key = struct("place", "role", "text")
    return add_row_numbers(steps, sort_key)[0]
