from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from appgauge.llm.packing import (
    TIERS,
    assemble_sequences,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from appgauge.llm.tokenization import get_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    reference_encoder,
    random_text,
    with_conflicting_columns,
)


def unpack_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70)))
def test_packs_each_token_once_and_pads_only_last_sequence(lengths):
    packed = pack_tiers(lengths, (4, 8, 16))
    pieces = [piece for sequence in packed for piece in sequence.pieces]
    positions = [
        (doc, start + offset)
        for length, doc, start in pieces
        for offset in range(length)
    ]
    assert sorted(positions) == [
        (doc, pos) for doc, size in enumerate(lengths) for pos in range(size)
    ]
    padding = [
        tier - sum(piece.length for piece in seq_pieces) for tier, seq_pieces in packed
    ]
    assert not any(padding[:-1]) and 0 <= sum(padding) < 4


def test_fills_gaps_in_long_sequences_from_shorter_tiers():
    packed = pack_tiers([29, 3, 6, 2, 4], (4, 8, 16))
    layout = [
        (tier, [(piece.document, piece.length) for piece in pieces])
        for tier, pieces in packed
    ]
    assert layout[:2] == [(16, [(0, 16)]), (16, [(0, 13), (1, 3)])]
    assert layout[2:] == [(8, [(2, 6), (3, 2)]), (4, [(4, 4)])]


def test_limits_document_splits_and_balances_load_across_ranks():
    rng = Random(2)
    lengths = [1 + int(rng.lognormvariate(6.3, 1.1)) for _ in range(4000)]
    packed = pack_tiers(lengths, TIERS)
    extra_splits = sum(len(pieces) for _, pieces in packed) - sum(
        -(-n // TIERS[-1]) for n in lengths
    )
    assert extra_splits < 0.2 * len(lengths)
    busy_time = idle_time = 0
    for step in balance_steps(packed, TIERS[-1], ranks=4):
        assert len({sequence.tier for _, sequence in step}) == 1
        costs = [
            sum(
                sequence.cost
                for assigned_rank, sequence in step
                if assigned_rank == rank
            )
            for rank in range(4)
        ]
        busy_time = busy_time + sum(costs)
        idle_time = idle_time + 4 * max(costs) - sum(costs)
    assert idle_time < 0.02 * busy_time


def test_documents_round_trip_through_pieces_and_sequences(spark):
    rows = [(index, random_text(index, index * 37 % 200)) for index in range(150)]

    def pack(n_partitions):
        docs = make_documents_df(spark, rows, n_partitions)
        return pack_documents(
            docs, get_tokenizer_path(), 1, (32, 64, 128), ranks=2, pool_bytes=40_000
        )

    pieces = sorted(pack(1).collect())
    doc_tokens = defaultdict(list)
    sequences = defaultdict(list)
    assert pieces == sorted(pack(4).collect())
    for piece in pieces:
        assert piece.start == len(doc_tokens[piece.doc_id])
        doc_tokens[piece.doc_id] += unpack_token_ids(piece)
    encode = reference_encoder()
    assert doc_tokens == {doc_id: [*encode(text), 1] for doc_id, text in rows}

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += unpack_token_ids(piece)
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 2
    for sequence in assemble_sequences(pack(2), pad_id=9).collect():
        tokens = sequences.pop(sequence.sequence_id)
        assert unpack_token_ids(sequence) == tokens + [9] * (
            sequence.tier - sum(sequence.lengths)
        )
    assert not sequences


def test_packs_all_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    pieces = pack_documents(docs, get_tokenizer_path(), 1).collect()
    encode = reference_encoder()
    assert Counter(
        (piece.doc_id, token) for piece in pieces for token in unpack_token_ids(piece)
    ) == Counter(
        (doc_id, token)
        for doc_id, text in edge_case_rows()
        for token in [*encode(text), 1]
    )


def test_handles_empty_input_and_rejects_non_divisible_tiers(spark):
    assert (
        pack_documents(make_documents_df(spark, []), get_tokenizer_path(), 1).collect()
        == []
    )
    with pytest.raises(ValueError, match="divide"):
        pack_documents(
            make_documents_df(spark, []), get_tokenizer_path(), 1, tiers=(3, 8)
        )


def test_distributes_duplicate_rows_across_pools_without_skew(spark):
    docs = make_documents_df(
        spark, [(None, "the same words")] * 3001 + [(1, "other words")]
    )
    pieces = pack_documents(docs, get_tokenizer_path(), 1, pool_bytes=100_000).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == {
        None: 3001,
        1: 1,
    }
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 500
