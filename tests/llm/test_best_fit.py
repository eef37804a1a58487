import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations, product
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from appgauge.llm import queries
from appgauge.llm.best_fit import (
    pack_whole_documents,
    build_padded_sequences,
    place_pieces,
)
from appgauge.llm.bin_search import improve_packing
from appgauge.llm.tokenization import get_tokenizer_path
from tests.llm.corpus import (
    row_multiset,
    make_documents_df,
    edge_case_rows,
    reference_encoder,
    with_conflicting_columns,
)


def reference_pieces(rows, capacity):
    encode, pieces = reference_encoder(), Counter()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], "<u4")
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id, piece_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    return pieces


def validated_sequence_lengths(packed_df, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, and return their lengths."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.select("sequence_id", "offset", "length").collect()):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets
        assert total_length <= capacity
    return [[row.length for row in rows] for rows in sequences.values()]


def make_pieces_df(spark, lengths, num_partitions=3):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(
        rows, "doc_id long, piece int, length int"
    ).repartition(num_partitions)


@pytest.mark.parametrize(
    ("bins", "expected"),
    [
        ([[6], [3]], [[3, 6]]),
        ([[5, 4], [5, 3]], [[3, 4], [5, 5]]),
        ([[3, 3, 3], [7]], [[3, 3], [3, 7]]),
        ([[5, 5], [9]], [[5, 5], [9]]),
    ],
    ids=["move", "one for one", "two for one", "full bins rest"],
)
def test_improve_packing_applies_moves_and_swaps(bins, expected):
    assert sorted(map(sorted, improve_packing(bins, 10))) == expected


def test_improve_packing_uses_fewer_bins_than_best_fit_decreasing():
    assert sorted(map(sorted, improve_packing([[5, 4], [3, 3, 3], [2]], 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_improve_packing_reaches_local_optimum(lengths):
    bins = improve_packing([[length] for length in lengths], 30)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert all(sum(items) <= 30 for items in bins)
    for target_bin, source_bin in permutations(
        [items for items in bins if sum(items) < 30], 2
    ):
        for num_out, num_in in ((0, 1), (1, 1), (2, 1), (1, 2)):
            swaps = product(
                combinations(target_bin, num_out), combinations(source_bin, num_in)
            )
            deltas = {sum(incoming) - sum(outgoing) for outgoing, incoming in swaps}
            assert not any(
                d > 0 and sum(source_bin) < sum(target_bin) + d <= 30 for d in deltas
            )


def test_edge_case_rows_round_trip(spark):
    rows = [*edge_case_rows(), (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    packed_df = pack_whole_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        get_tokenizer_path(),
        2,
        64,
    )
    assert row_multiset(
        packed_df, "doc_id", "piece", "start", "length", "token_ids"
    ) == reference_pieces(rows, 64)
    validated_sequence_lengths(packed_df, 64)

    unpacked = Counter()
    for sequence in build_padded_sequences(packed_df, pad_id=9, capacity=64).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        *pieces, padding = np.split(ids, np.cumsum(sequence.lengths))
        assert list(padding) == [9] * (64 - sum(sequence.lengths))
        unpacked.update(zip(sequence.doc_ids, (piece.tobytes() for piece in pieces)))
    assert unpacked == row_multiset(packed_df, "doc_id", "token_ids")


def test_sample_has_correct_checksums_and_near_optimal_sequence_count(
    spark, sample_dir
):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_df = queries.best_fit_packing(spark, sample_dir)
    expected = Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(rows, 1024)
    )
    assert (
        row_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequences = validated_sequence_lengths(packed_df, 1024)
    assert len(sequences) <= 1.003 * ceil(sum(map(sum, sequences)) / 1024)


def test_underfilled_bins_are_repacked_across_pools_regardless_of_partitioning(spark):
    lengths = Random(1).choices(range(5, 45), k=3000)
    single_partition_df, multi_partition_df = (
        place_pieces(
            with_conflicting_columns(make_pieces_df(spark, lengths, num_partitions)),
            100,
            pool_pieces=150,
        )
        for num_partitions in (1, 5)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())
    assert single_partition_df.first().key == "mine"
    assert (
        len(validated_sequence_lengths(single_partition_df, 100))
        <= ceil(sum(lengths) / 100) + 2
    )


def test_packing_splits_heavily_duplicated_rows_and_terminates(spark):
    duplicates_df = spark.range(900).selectExpr(
        "7 AS doc_id", "0 AS piece", "60 AS length"
    )
    assert (
        validated_sequence_lengths(
            place_pieces(duplicates_df, 100, pool_pieces=100), 100
        )
        == [[60]] * 900
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="must be from 1 to 10"):
        place_pieces(make_pieces_df(spark, [11]), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_whole_documents(
            make_documents_df(spark, []), get_tokenizer_path(), 2
        ).collect()
        == []
    )
