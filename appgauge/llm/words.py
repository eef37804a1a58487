"""Vectorized tokenization of a block of texts into arrays of word byte ranges and hashes."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_class(members: bytes) -> bytes:
    """Build a `bytes.translate` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


# The two tokenization modes: runs of anything but ASCII whitespace, and runs of digits, lowercase
# letters and non-ASCII characters.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = byte_class(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and zero-based offsets of a large string or large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a block of texts, in order. ASCII letters are lowercased by default.

    Attributes:
        data: The concatenated bytes of the texts, each followed by a newline.
        starts, ends: Each word's byte range in ``data``.
        first: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes, lower: bool = True):
        empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
        lines = pc.binary_join_element_wise(texts, empty, newline)
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(lines) if lower else lines)
        self.data = bytes(data)
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, summed over its 8-byte chunks."""
        hashes = mix64(self._heads + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        if len(long_word_idx):
            chunk_counts = (self.lengths[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, chunk_counts)
            offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
            tail_chunks = self._read(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            )
            tail_chunks = mix64(mix64(tail_chunks) + offsets.astype(np.uint64))
            hashes[long_word_idx] += np.add.reduceat(
                tail_chunks, lengths_to_offsets(chunk_counts)[:-1]
            )
        return hashes

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``size``-byte prefix hashes of words at least that long.

        ``size`` must be at most 8.
        """
        word_idx = np.flatnonzero(self.lengths >= size)
        return word_idx, mix64(self._heads[word_idx] & _LOW_BYTE_MASKS[size])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of each ``size``-word shingle within a text."""
        count = max(len(self.starts) - size + 1, 0)
        rolling_hashes = self.hashes[:count].copy()
        for offset in range(1, size):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += self.hashes[offset : offset + count]
        word_idx = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return word_idx, mix64(rolling_hashes[word_idx])

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges),
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        )
        return words_and_separators.take(2 * indices).cast(pa.string())

    @cached_property
    def _heads(self) -> np.ndarray:
        return self._read(self.starts, self.lengths)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
