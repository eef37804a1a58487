"""All conversations here are made up for the tests."""

import hashlib
from collections import Counter, defaultdict
from os.path import commonprefix
from random import Random

import pytest

from appgauge.llm import queries
from appgauge.llm.prefix_trie import (
    build_trie,
    deduplicate_turns,
    compute_shared_prefix_lengths,
)
from tests.llm.corpus import row_multiset, with_conflicting_columns

COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def brute_force(rows, empty_conv_ids=()):
    conversations = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv_id in sorted(conversations):
        path = tuple(turn[2:] for turn in sorted(conversations[conv_id]))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves = Counter()
    saved_tokens = Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved_tokens[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )
    return Counter(
        (
            *(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids)),
            *(children[node], leaves[node], saved_tokens[node]),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def generate_branching_conversations(count, max_turns, seed=0):
    """Generate conversations that mostly share a random-length prefix with an earlier one."""
    rng = Random(seed)
    paths = [["é😀"] * max_turns]
    for _ in range(count):
        prefix = rng.choice(paths)[: rng.randrange(max_turns + 1)]
        paths.append(
            (prefix + rng.choices(["a", "bb", ""], k=rng.randrange(9)))[:max_turns]
        )
    return [
        (9973 * (index - 20), turn, "user", text)
        for index, path in enumerate(paths)
        for turn, text in enumerate(path)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    turns = queries.read_table(spark, sample_dir, "conversations")
    assert row_multiset(queries.shared_prefixes(turns), "*") == brute_force(
        turns.collect()
    )


def test_handles_edge_case_rows_and_heavily_duplicated_conversation(
    spark, shuffle_joins
):
    rows = generate_branching_conversations(60, 7)
    rows += [(conv_id, 0, "user", "hello") for conv_id in range(-40_000, 40_000, 37)]
    rows += [
        (1, None, None, None),
        (1, 0, "b", "z"),
        (1, 0, "a", "z"),
        *[(1, 0, "b", "y")] * 2,
    ]
    rows += [(2, 5, "", ""), (2, 6, "a", "z"), (3, 0, "1:a", "b"), (4, 0, "1", "a:b")]
    rows += [(5, 0, "user", "x" * 300_000), (None, 0, "user", "hello")]
    conv_ids_df = spark.createDataFrame([(1,), (6,), (6,), (None,)], "conv_id long")
    nodes = queries.shared_prefixes(
        with_conflicting_columns(make_turns_df(spark, rows)), conv_ids_df
    )
    assert row_multiset(nodes, "*") == brute_force(rows, [6])


@pytest.mark.parametrize(("longest", "run_turns"), [(1, 2), (16, 1024), (37, 4)])
def test_trie_matches_brute_force_across_depths_and_run_lengths(
    spark, longest, run_turns
):
    rows = generate_branching_conversations(150, longest)
    nodes, ends, _ = build_trie(make_turns_df(spark, rows), run_turns=run_turns)
    assert row_multiset(nodes, *COLUMNS) == Counter(
        node[:-1] for node in brute_force(rows)
    )
    depths = Counter(conv_id for conv_id, *_ in rows)
    terminal_nodes = ends.join(nodes.drop("conv_id"), "node")
    assert dict(terminal_nodes.select("conv_id", "depth").collect()) == depths


def test_deduplicated_turns_reconstruct_every_conversation(spark):
    rows = [
        *generate_branching_conversations(30, 4),
        (1, 0, None, None),
        (1, 1, None, None),
    ]
    turns = make_turns_df(spark, rows)
    conversations = defaultdict(list, {2: []})
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    trie = build_trie(turns, spark.range(2, 3).toDF("conv_id"))

    deduped_turns = deduplicate_turns(trie, with_conflicting_columns(turns)).collect()
    prefixes = {
        tuple(path[: depth + 1])
        for path in conversations.values()
        for depth in range(len(path))
    }
    assert len(deduped_turns) == len(prefixes)
    node_paths = {b"": []}
    for node, parent, _, role, text in sorted(deduped_turns, key=lambda row: row.depth):
        node_paths[bytes(node)] = [*node_paths[bytes(parent)], (role, text)]
    assert {
        end.conv_id: node_paths[bytes(end.node)] for end in trie.ends.collect()
    } == conversations

    def get_shared_prefix_length(conv_id):
        earlier = (
            conversations[other_id] for other_id in conversations if other_id < conv_id
        )
        return max(
            (len(commonprefix([conversations[conv_id], path])) for path in earlier),
            default=0,
        )

    expected = Counter(
        (conv_id, len(path), get_shared_prefix_length(conv_id))
        for conv_id, path in conversations.items()
    )
    assert row_multiset(compute_shared_prefix_lengths(trie), "*") == expected


def test_handles_empty_input(spark):
    empty_df = make_turns_df(spark, [])
    assert queries.shared_prefixes(empty_df).collect() == []
    conv_ids_df = spark.range(2).toDF("conv_id")
    assert row_multiset(
        queries.shared_prefixes(empty_df, conv_ids_df), "*"
    ) == brute_force([], [0, 1])
