from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from appgauge.execution import broadcast_if_small
from appgauge.llm import hamming_trie, simhash
from appgauge.llm.components import connected_components
from appgauge.llm.hamming_trie import Tries, link_similar_fingerprints
from appgauge.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    random_text,
    count_shuffles,
    split_on_whitespace,
    with_conflicting_columns,
)


def signed(value):
    return value - (value >> 63 << 64)


def plain_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bit_counts = (sum(hashed >> bit & 1 for hashed in hashes) for bit in range(64))
    return signed(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def find_near_duplicate_pairs(hashes, max_distance):
    pairs = combinations(set(hashes), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def generate_clustered_fingerprints(seed, count):
    """Generate random fingerprints plus variants that differ from earlier ones by a few bits."""
    rng = Random(seed)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        hashes.append(rng.choice(hashes[: rng.choice([1, len(hashes)])]) ^ flip_mask)
    return sorted(set(map(signed, hashes)))


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉ \n\t\x0b\x1c\u00a0", max_size=30), max_size=5))
def test_fingerprints_match_reference_implementation(texts):
    actual = fingerprints(4, pa.array(texts, pa.large_string())).to_pylist()
    assert actual == [*map(plain_fingerprint, texts)]


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_single_trie_components_match_brute_force(budget):
    hashes = generate_clustered_fingerprints(budget, 600)
    edges = Tries(
        np.zeros(len(hashes)), np.array(hashes).view(np.uint64)
    ).spanning_links(budget)
    actual = find_component_roots(hashes, zip(*edges.to_pydict().values()))
    assert actual == find_component_roots(
        hashes, find_near_duplicate_pairs(hashes, budget)
    )
    assert len(edges) == len(hashes) - len(set(actual.values()))


@pytest.mark.parametrize(
    "max_trie_size, mean_size", [(16, 256), (100_000, 256), (100_000, 1e-6)]
)
def test_splitting_tries_preserves_components(
    spark, monkeypatch, max_trie_size, mean_size
):
    monkeypatch.setattr(hamming_trie, "MEAN_TRIE_SIZE", mean_size)
    hashes = generate_clustered_fingerprints(5, 900)
    df = spark.createDataFrame(pa.table({"fingerprint": hashes}))
    edges = set(map(tuple, link_similar_fingerprints(df, 4, max_trie_size).collect()))
    assert find_component_roots(hashes, edges) == find_component_roots(
        hashes, find_near_duplicate_pairs(hashes, 4)
    )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 700)),
        (900, 900),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    ).collect()
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.fixture(scope="module")
def rows():
    near_dups = [
        (100 + n, f"{random_text(n % 4, 600)} {random_text(n, n % 3)}")
        for n in range(40)
    ]
    return edge_case_rows() + near_dups


@pytest.fixture(scope="module")
def expected_groups(rows):
    hashes = [plain_fingerprint(text) for _, text in rows]
    roots = find_component_roots(hashes, find_near_duplicate_pairs(hashes, 4))
    members = {root: [] for root in roots.values()}
    for (doc_id, _), fingerprint in zip(rows, hashes):
        members[roots[fingerprint]].append((doc_id, fingerprint))
    return [
        (min(set(dict(group)) - {None}, default=None), group)
        for group in members.values()
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows, expected_groups):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert row_multiset(groups_df, "*") == Counter(
        (*member, min_id, len(group))
        for min_id, group in expected_groups
        for member in group
    )
    assert any(len(set(dict(group).values())) > 1 for _, group in expected_groups)


def test_deduplication_keeps_one_row_per_group(spark, rows, expected_groups):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df, "doc_id", "copy") == Counter(
        (min_id, "mine") for min_id, _ in expected_groups
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("repeats", "max_broadcast", "shuffles"), [(1, 100, 0), (1, 0, 1), (2, 0, 1)]
)
def test_deduplication_shuffles_text_once_and_only_when_required(
    spark, shuffle_joins, monkeypatch, tmp_path, repeats, max_broadcast, shuffles
):
    capped_broadcast = partial(broadcast_if_small, max_rows=max_broadcast)
    monkeypatch.setattr(simhash, "broadcast_if_small", capped_broadcast)
    rows = [(doc_id, random_text(doc_id % 3, 30)) for doc_id in range(8)]
    make_documents_df(spark, rows * repeats).write.parquet(f"{tmp_path}/docs")
    deduped_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    assert count_shuffles(deduped_df, ":string") == shuffles
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(rows[:3])
