from collections import Counter
from fractions import Fraction
from math import ceil
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from appgauge.llm import queries
from appgauge.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from appgauge.llm.definitions import load_sql_definition
from appgauge.llm.hash_filter import BloomFilter
from tests.llm.corpus import (
    alphanumeric_words,
    row_multiset,
    make_documents_df,
    edge_case_rows,
    random_text,
    sql_row_multiset,
    with_conflicting_columns,
)


def brute_force(text, items, matching):
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        window_size = min(len(item), matching.window_words)
        shingle_size = min(window_size, matching.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        min_matches = ceil(len(offsets) * Fraction(str(matching.containment)))
        for item_start in range(len(item) - window_size + 1 if item else 0):
            for doc_start in range(len(words) - window_size + 1):
                doc_window, item_window = (
                    words[doc_start : doc_start + window_size],
                    item[item_start : item_start + window_size],
                )
                matches = (
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in offsets
                )
                if sum(matches) >= min_matches:
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(matched_ids - {None})),
    )


def assert_matches_brute_force(spark, rows, items, matching=MatchConfig()):
    benchmark_df = with_conflicting_columns(
        make_documents_df(spark, items, id_column="item_id")
    )
    result = find_contamination(
        with_conflicting_columns(make_documents_df(spark, rows)), benchmark_df, matching
    ).collect()
    span_positions = [
        tuple(position for span in row.spans for position in range(*span))
        for row in result
    ]
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, positions, tuple(row.item_ids))
        for row, positions in zip(result, span_positions)
    ) == Counter((doc_id, *brute_force(text, items, matching)) for doc_id, text in rows)
    return result


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(8, 2, 0.7)])
def test_dense_overlaps_match_brute_force(spark, matching):
    rng = Random(3)

    def make_text(num_words):
        return " ".join(rng.choices(["Aa", "aa,", "b-", "É"], k=num_words))

    items = [
        (index, make_text(num_words))
        for index, num_words in enumerate([2, 3, 5, 9, 10, 11, 30, 40])
    ]
    rows = [(index, make_text(rng.randrange(60))) for index in range(60)]
    rows += [
        (100 + index, f"{make_text(index % 3)} {item[index:]}") for index, item in items
    ]
    assert any(
        len(row.item_ids) > 2
        for row in assert_matches_brute_force(spark, rows, items, matching)
    )


def test_overlap_shorter_than_window_is_not_flagged(spark):
    item = random_text("item", 14).split()
    rows = [
        (1, " ".join(item[:9])),
        (2, " ".join(item[4:]).upper()),
        (3, " ".join(item[4:]) + "!"),
    ]
    result = assert_matches_brute_force(spark, rows, [(7, " ".join(item))])
    assert {row.doc_id: row.n_hit for row in result if row.doc_id != 2} == {1: 0, 3: 10}


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "one"),
        (None, random_text(7, 11)),
        (4, random_text(5, 10)),
        (4, "End"),
    ]
    assert (
        sum(
            row.n_hit > 0
            for row in assert_matches_brute_force(spark, edge_case_rows(), items)
        )
        == 5
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    clean_df = drop_contaminated(
        docs_df,
        make_documents_df(spark, [(1, random_text(5, 20))], id_column="item_id"),
    )
    assert clean_df.columns == docs_df.columns
    expected = Counter(row for row in edge_case_rows() if row[1] != random_text(5, 60))
    assert row_multiset(clean_df, "doc_id", "text") == expected


def test_handles_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")])
    assert_matches_brute_force(spark, [(1, "some words")], [])


def test_query_matches_sql_definition(spark, sample_dir):
    result_df = queries.decontamination(spark, sample_dir)
    assert row_multiset(result_df, "*") == sql_row_multiset(
        load_sql_definition("benchmark_overlap"), sample_dir
    )


@pytest.mark.parametrize("max_cells, most_strangers", [(1 << 20, 5), (4, 5000)])
def test_bloom_filter_has_no_false_negatives(spark, max_cells, most_strangers):
    hashes_df = spark.range(6000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter.of(hashes_df.filter("id < 1000"), "hash", max_cells)
    matched_indices = bloom_filter.passing(
        hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    ).tolist()
    assert matched_indices[:1000] == list(range(1000))
    assert (
        len(matched_indices) - 1000 <= most_strangers
        and len(bloom_filter.cells) <= max_cells
    )
