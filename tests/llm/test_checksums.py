"""Verify the checksums from tokenization queries against the reference tokenizer's token ids."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from appgauge.llm import queries
from tests.llm.corpus import reference_encoder


@pytest.fixture(scope="module")
def token_ids(spark, sample_dir):
    encode = reference_encoder()
    docs_df = queries.read_table(spark, sample_dir, "documents")
    return {doc.doc_id: encode(doc.text) for doc in sorted(docs_df.collect())}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_token_store_matches_reference_checksums(spark, sample_dir, token_ids):
    offsets = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    assert sorted(queries.token_output(spark, sample_dir).collect()) == [
        (doc_id, offset, len(ids) + 1, checksum([*ids, 0]))
        for (doc_id, ids), offset in zip(token_ids.items(), offsets)
    ]


def test_packed_pieces_match_reference_checksums(spark, sample_dir, token_ids):
    packed_token_counts = Counter()
    for piece in sorted(queries.packing(spark, sample_dir).collect()):
        ids = [*token_ids[piece.doc_id], 1]
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == checksum(ids[piece.start :][: piece.length])
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(ids) + 1 for doc_id, ids in token_ids.items()
    }
