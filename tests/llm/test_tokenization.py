from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from appgauge.llm import tokenization
from appgauge.llm.tokenization import Encoder, get_tokenizer_path
from tests.llm.corpus import edge_case_rows, reference_encoder

# Fragments that exercise the boundaries of the byte-level pre-tokenizer's split pattern.
EDGE_CASE_CHARS = [*" \n\t\r'sltaZ9.!é漢😀\x00\x1f\u0085\u00a0\u1680\u2003\u3000\u0301"]
EDGE_CASE_CHARS += ["  ", "'re", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=25).map("".join) | st.text()


def make_checker(name="byte_bpe_50k.json", **options):
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"), **options)
    reference_encode = reference_encoder(name)

    def assert_matches_reference(texts):
        token_ids, token_counts = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        expected = [[*reference_encode(text), 7] for text in texts]
        assert token_counts.tolist() == [*map(len, expected)]
        assert token_ids.tolist() == [token for tokens in expected for token in tokens]

    return assert_matches_reference


@pytest.fixture(scope="module")
def check():
    return make_checker()


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(TEXTS, max_size=6))
def test_piecewise_encoding_matches_full_text_encoding(check, texts):
    check(texts)


def test_cache_eviction_does_not_change_encoding(sample_dir, monkeypatch):
    check = make_checker(remembered=9000)
    monkeypatch.setattr(tokenization, "_BLOCK_BYTES", 100_000)
    check(pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:400])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_cases_match_reference_for_byte_and_word_bpe(name):
    make_checker(name)([text for _, text in edge_case_rows()])
