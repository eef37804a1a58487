"""Build a trie of shared conversation prefixes using van Emde Boas recursion.

A forest of a given height is built from two forests of half that height. Each sequence is split at
half depth, and the prefix up to the split is assigned a node ID. The upper halves form the upper
trie. The lower halves form a forest rooted at those IDs, so they do not depend on the upper trie:
both are stored in one DataFrame and built in the same stages. As the recursion unwinds, each lower
subtree's totals are propagated to its ancestors. A trie of depth D takes log D steps instead of D.

A prefix's node ID is a digest of its root's ID and the subsequent turns, so assigning IDs requires
no shuffle. A hot prefix, such as one shared by a third of all conversations, is only ever counted,
using partial aggregation before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    upper,
    when,
    xxhash64,
)

from appgauge.execution import materialize, ship_package
from appgauge.functions.columns import alias_columns
from appgauge.functions.numbers import zero_if_null, truncating_divide
from appgauge.llm.conversations import clean_turns, digest, order_turns, turn_digest
from appgauge.operators.shaping import unpivot_row, union_all
from appgauge.operators.skew import salted_join

_ROOT_NODE_ID = b""
_EDGE_COLUMNS = ("node", "parent", "depth")
_NUM_SALT_BUCKETS = 64
_ID_BUCKET_BITS = 14
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A prefix trie stored as three DataFrames, none of which contains the turn text.

    Attributes:
        nodes: One row per distinct prefix, with its ``node`` ID and ``depth``; the minimum
            ``conv_id`` of the node and of its parent; ``n_convs`` and ``n_children``; and the
            subtree totals ``n_leaves`` and ``saved_tokens`` (code points saved by prefix sharing).
        ends: One row per ``conv_id``, with its number of ``turns`` and its terminal ``node``.
        edges: One row per non-root ``node``, with its ``parent``, ``depth``, ``conv_id`` and the
            ``symbol`` of the turn on its incoming edge.
    """

    nodes: DataFrame
    ends: DataFrame
    edges: DataFrame


class _Forest(NamedTuple):
    """Intermediate trie state, made up of layers of equal-height subtrees.

    Attributes:
        visits: The ``node`` each conversation visits at each depth.
        nodes: The distinct nodes, with their own ``leaves`` and ``saved`` counts.
        grafts: The ``leaves`` and ``saved`` totals propagated from descendants in the same subtree.
    """

    visits: DataFrame
    nodes: DataFrame
    grafts: tuple[DataFrame, ...] = ()

    def totals(self) -> DataFrame:
        node_counts = self.nodes.select("node", "depth", "conv_id", "leaves", "saved")
        return union_all([node_counts, *self.grafts])


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, run_turns: int = 1024
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    See `order_turns` for how nulls, ties and duplicates are handled. Other columns are ignored. The
    root has depth 0, no text and no parent, and is omitted if there are no conversations.

    Args:
        conversations: The ``conv_id`` values to include even if they have no turns.
        run_turns: Maximum turns per row. Must be a power of two and does not affect the results.
    """
    if run_turns < 2 or run_turns.bit_count() != 1:
        raise ValueError("run_turns must be a power of two, and 2 at least")
    steps, lengths = order_turns(turns, conversations)
    height = 1 << ((lengths.agg(F.max("turns")).first()[0] or 1) - 1).bit_length()
    root_visits = lengths.select(
        "*", *alias_columns(depth=lit(0), node=lit(_ROOT_NODE_ID), size=lit(0))
    )

    def build_forest(paths: DataFrame, height: int) -> _Forest:
        if height == 1:
            return _init_forest(
                materialize(union_all([_to_node_visits(paths), root_visits]))
            )
        half_height = height // 2
        # Sequences longer than run_turns have already been split into segments.
        subforest = build_forest(
            _split_paths(paths, half_height) if half_height < run_turns else paths,
            half_height,
        )
        return _merge_subtrees(subforest, half_height, min(half_height, run_turns))

    forest = build_forest(_build_path_segments(steps, height, run_turns), height)
    terminal_nodes = forest.visits.filter("depth = turns").select(
        "conv_id", "turns", "node"
    )
    edges = forest.nodes.join(
        steps.select("conv_id", "depth", "symbol"), ["conv_id", "depth"]
    )
    return PrefixTrie(
        _finalize_nodes(forest),
        terminal_nodes,
        edges.select(*_EDGE_COLUMNS, "conv_id", "symbol"),
    )


def deduplicate_turns(trie: PrefixTrie, turns: DataFrame) -> DataFrame:
    """Deduplicate ``turns`` in shared prefixes, for tree-structured storage or training.

    Returns one row per non-root ``node``, with its ``parent``, ``depth``, ``role`` and ``text``.
    Following parent links from a terminal node reconstructs its conversation in reverse order.
    """
    distinct_turns = (
        clean_turns(turns)
        .drop("turn")
        .distinct()
        .withColumn("symbol", upper(turn_digest()))
    )
    edges_with_text = salted_join(
        trie.edges, distinct_turns, ["conv_id", "symbol"], "node"
    )
    return edges_with_text.select(*_EDGE_COLUMNS, "role", "text")


def compute_shared_prefix_lengths(trie: PrefixTrie) -> DataFrame:
    """Compute the length of the longest prefix each conversation shares with one of a lower ID.

    Returns ``conv_id``, ``turns`` and ``shared_turns``. Masking the shared turns during training
    ensures each distinct prefix is learned once. If all turns are shared, the conversation is
    empty, or is a duplicate or prefix of an earlier one.
    """
    new_turn_counts = (
        trie.nodes.filter("depth > 0").groupBy("conv_id").agg(count("*").alias("own"))
    )
    shared_turns = (col("turns") - zero_if_null("own")).alias("shared_turns")
    return trie.ends.join(new_turn_counts, "conv_id", "left").select(
        "conv_id", "turns", shared_turns
    )


def _name(root_id: Column, steps: Column) -> Column:
    return unhex(
        digest(concat(F.hex(root_id), lit(":"), array_join(steps["symbol"], "")))
    )


def _build_path_segments(steps: DataFrame, height: int, run_turns: int) -> DataFrame:
    """Group ``steps`` into path segments from node ``root``, at depth ``top``, to node ``end``.

    If a conversation spans multiple segments, each becomes one step of a coarser sequence, whose
    prefixes are assigned node IDs by the same recursive splitting.
    """
    step = struct("depth", "symbol", "size")
    segment_index = (truncating_divide(col("depth") - 1, run_turns) + 1).alias("run")
    sorted_steps = sort_array(collect_list(step)).alias("steps")
    segments = steps.groupBy("conv_id", "turns", segment_index).agg(sorted_steps)
    segment_digest = _name(lit(_ROOT_NODE_ID), col("steps"))
    if height <= run_turns:
        paths = segments.withColumns(
            {"root": lit(_ROOT_NODE_ID), "end": segment_digest}
        )
    else:
        segments = materialize(segments)
        height = height // run_turns
        step_columns = alias_columns(
            depth="run", symbol=F.hex(segment_digest), size=lit(0)
        )
        coarse_paths = _build_path_segments(
            segments.select("conv_id", "turns", *step_columns), height, run_turns
        )
        for level in reversed(range(min(height, run_turns).bit_length() - 1)):
            coarse_paths = _split_paths(coarse_paths, 1 << level)
        endpoints = coarse_paths.select(
            "conv_id", (col("top") + 1).alias("run"), "root", "end"
        )
        paths = segments.join(endpoints, ["conv_id", "run"])
    start_depth = ((col("run") - 1) * run_turns).alias("top")
    return paths.select("conv_id", "turns", start_depth, "root", "end", "steps")


def _split_paths(paths: DataFrame, half_height: int) -> DataFrame:
    """Split each path after ``half_height`` steps, rooting any remainder at the split node."""
    start_depth = col("top")
    upper_steps = F.slice("steps", 1, half_height)
    halves = [
        {"top": start_depth, "root": "root", "end": "cut", "steps": upper_steps},
        {
            "top": start_depth + half_height,
            "root": "cut",
            "end": "end",
            "steps": F.slice("steps", half_height + 1, half_height),
        },
    ]
    split_node_id = when(size("steps") >= half_height, _name(col("root"), upper_steps))
    paths_with_split = paths.withColumn("cut", split_node_id)
    return paths_with_split.select("conv_id", "turns", unpivot_row(halves)).filter(
        "size(steps) > 0"
    )


def _to_node_visits(single_step_paths: DataFrame) -> DataFrame:
    node_columns = alias_columns(
        depth=col("top") + 1, node="end", parent="root", size=col("steps")[0]["size"]
    )
    return single_step_paths.select("conv_id", "turns", *node_columns)


def _init_forest(visits: DataFrame) -> _Forest:
    """Build the base-case forest of height 1, where each node is its own tree."""
    conversation_count = count("*")
    nodes = visits.groupBy("node", "parent", "depth", "size").agg(
        *alias_columns(
            conv_id=F.min("conv_id"),
            n_convs=conversation_count,
            saved=(conversation_count - 1) * col("size"),
        ),
        (F.max("turns") == col("depth")).cast("long").alias("leaves"),
        collect_set(_salt()).alias("salts"),
    )
    return _Forest(visits, materialize(nodes))


def _salt() -> Column:
    return pmod(xxhash64("conv_id"), lit(_NUM_SALT_BUCKETS))


def _merge_subtrees(forest: _Forest, half_height: int, run_turns: int) -> _Forest:
    """Merge layers of height ``half_height`` pairwise, adding lower subtree totals to ancestors.

    Every conversation in a lower subtree passes through the same ancestors, so one is enough to
    find them all. Totals are replicated once per path segment to spread long paths across tasks.
    """
    depth = col("depth")
    relative_depth = (depth - 1) % (2 * half_height)
    if half_height == 1:
        return forest._replace(
            grafts=(
                _project_totals_to_parents(
                    forest.nodes.filter(relative_depth == half_height)
                ),
            )
        )
    subtree_totals = (
        forest.totals()
        .filter(relative_depth == half_height)
        .groupBy("node", "depth")
        .agg(
            *alias_columns(
                conv_id=F.min("conv_id"), leaves=F.sum("leaves"), saved=F.sum("saved")
            )
        )
    )
    segment_index = truncating_divide(depth - 1, run_turns)
    ancestor_segments = explode(
        sequence(segment_index - half_height // run_turns, segment_index - 1)
    ).alias("run")
    replicated_totals = subtree_totals.select(
        "conv_id", ancestor_segments, "leaves", "saved"
    )
    is_above_split = (
        (depth > 0)
        & (relative_depth < half_height)
        & (col("turns") >= depth - relative_depth + half_height)
    )
    ancestor_visits = forest.visits.filter(is_above_split).withColumn(
        "run", segment_index
    )
    visits_with_totals = ancestor_visits.join(replicated_totals, ["conv_id", "run"])
    propagated_totals = materialize(
        visits_with_totals.select("node", "depth", "leaves", "saved")
    )
    return forest._replace(grafts=(*forest.grafts, propagated_totals))


def _project_totals_to_parents(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        *alias_columns(node="parent", depth=col("depth") - 1), "leaves", "saved"
    )


def _finalize_nodes(forest: _Forest) -> DataFrame:
    """Roll totals up to the root, count children, and add each node's ``parent_conv_id``.

    Each parent is replicated across its conversations' salt buckets to avoid join skew on nodes
    with many children.
    """
    nodes = forest.nodes
    salted_parents = nodes.filter("leaves = 0").select(
        *alias_columns(parent="node", parent_conv_id="conv_id", salt=explode("salts"))
    )
    partial_results = [
        nodes.withColumn("salt", _salt()).join(
            salted_parents, ["parent", "salt"], "left"
        ),
        *forest.grafts,
        _project_totals_to_parents(
            forest.totals().filter("depth = 1").withColumn("parent", lit(_ROOT_NODE_ID))
        ),
        nodes.filter("depth > 0").select(*alias_columns(node="parent", child=lit(1))),
    ]
    attribute_aggs = (
        F.max(name).alias(name)
        for name in ("conv_id", "depth", "parent_conv_id", "n_convs")
    )
    count_aggs = alias_columns(
        n_children=count("child"), n_leaves=F.sum("leaves"), saved_tokens=F.sum("saved")
    )
    return union_all(partial_results).groupBy("node").agg(*attribute_aggs, *count_aggs)


def compute_terminal_digests(terminal_nodes: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the sorted, comma-joined IDs for each ``node`` in a trie's ``ends``.

    A digest must be computed sequentially, so conversation IDs are first concatenated into bounded
    chunks in parallel, and the chunks are then streamed through the hash in ascending order.
    """
    ship_package(terminal_nodes.sparkSession)
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    id_buckets = terminal_nodes.groupBy(
        "node", shiftright("conv_id", _ID_BUCKET_BITS).alias("run")
    )
    sorted_chunks = (
        id_buckets.agg(joined_ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "run")
    )
    return sorted_chunks.mapInArrow(
        _digest_id_chunks, "node binary, ends_sha256 string"
    )


def _digest_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for node, node_chunks in groupby(chunks, itemgetter("node")):
            hasher = hashlib.sha256(next(node_chunks)["ids"].encode())
            for chunk in node_chunks:
                hasher.update(f",{chunk['ids']}".encode())
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    rows = iter_digests()
    while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)
