"""Batch tokenization that encodes each distinct word only once.

Byte-level BPE pre-tokenizes text with a fixed regex and never merges across those boundaries. A
text can therefore be split at any guaranteed boundary and encoded by concatenating the token ids
of its pieces. Most pieces recur, and a cache lookup is several times cheaper than encoding.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from appgauge.llm.words import byte_class, get_bytes_and_offsets, lengths_to_offsets
from appgauge.llm.workers import iter_text_blocks

TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHED_PIECES = 1_000_000

_BLOCK_BYTES = 10 << 20
_PIECES_PER_CALL = 64

_LETTER = byte_class(ascii_letters.encode())
_OTHER_ASCII = bytes(byte < 128 and not _LETTER[byte] for byte in range(256))
# UTF-8 lead bytes that never start whitespace. Excludes C2 and E1-E3, which start Unicode spaces.
_VISIBLE = byte_class(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A `tokenizers` wrapper. Special-token strings in the input are encoded as ordinary text."""

    def __init__(self, definition: str, remembered: int = MAX_CACHED_PIECES):
        self._remembered = remembered
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _is_plain_byte_bpe(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._pieces = self._piece_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending ``end_id`` to each text."""
        encode = self._encode_by_piece if self._by_piece else self._encode_whole
        encoded = [encode(block) for block in iter_text_blocks(texts, _BLOCK_BYTES)]
        ids, counts = (np.concatenate(arrays) for arrays in zip(*encoded))
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for block in iter_text_blocks(texts, 1 << 16):
            batch = self._tokenizer.encode_batch_fast(
                block.to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(text.ids for text in batch), TOKEN_DTYPE
                )
            )
            counts += map(len, batch)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        split_mask = _find_safe_split_points(bytes(data))
        split_mask[text_offsets] = True
        offsets = np.flatnonzero(split_mask)
        pieces = _to_binary_array(data, offsets).dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        text_ends = (
            id_offsets[np.searchsorted(offsets, text_offsets)] // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_DTYPE), np.diff(text_ends)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces as bytes, using an LRU cache."""
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        all_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_unseen(pieces.take(misses))]
        )
        retained = np.flatnonzero(input_indices < 0)[
            : max(self._remembered - len(pieces), 0)
        ]
        self._pieces = pa.concat_arrays([pieces, self._pieces.take(retained)])
        self._piece_ids = all_ids.take(np.concatenate([cache_indices, retained]))
        return self._piece_ids[: len(pieces)]

    def _encode_unseen(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces, concatenating those the pre-tokenizer will always split again."""
        data, offsets = get_bytes_and_offsets(pieces)
        split_mask = ~_find_safe_split_points(bytes(data))[offsets]
        split_mask[::_PIECES_PER_CALL] = True
        ids, _ = self._encode_whole(
            _to_binary_array(data, offsets[split_mask]).cast(pa.large_string())
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return _to_binary_array(ids, token_offsets * TOKEN_DTYPE.itemsize)


@lru_cache(maxsize=1)
def worker_encoder(definition: str, remembered: int = MAX_CACHED_PIECES) -> Encoder:
    """Return the per-process encoder, so that later tasks on a worker reuse its piece cache."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, remembered)


def _is_plain_byte_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of the offsets in ``0 .. len(data)`` where the byte-level regex always splits.

    It splits between an ASCII letter and a following ASCII non-letter, and before a space that
    precedes a word.
    """
    is_letter, is_other_ascii, is_visible = (
        np.frombuffer(data.translate(table), bool)
        for table in (_LETTER, _OTHER_ASCII, _VISIBLE)
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_letter[:-1] & is_other_ascii[1:]
    split_mask[:-2] |= (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & is_visible[1:]
    return split_mask


def _to_binary_array(data: memoryview | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
