"""Vectorized tokenization of text batches, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash


def build_byte_mask_table(members: bytes) -> bytes:
    """Build a translation table that maps ``members`` to 1 and every other byte to 0."""
    return bytes(value in members for value in range(256))


WHITESPACE_TABLE = build_byte_mask_table(b" \t\n\v\f\r")
UTF8_CONTINUATION_TABLE = build_byte_mask_table(bytes(range(0x80, 0xC0)))


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts; text ``i`` starts at byte offset ``borders[i]``."""

    data: bytes
    borders: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary array, which must not contain nulls."""
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def among(self, mask_table: bytes) -> np.ndarray:
        """Return a per-byte boolean mask, given a table from ``build_byte_mask_table``."""
        return np.frombuffer(self.data.translate(mask_table), np.bool_)

    def pieces(self, boundaries: np.ndarray) -> pa.Array:
        """Return the substrings between consecutive byte offsets in ``boundaries``."""
        offsets = pa.py_buffer(boundaries.astype(np.int32))
        return pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(self.data)
        )

    def rows(self, offsets: np.ndarray) -> np.ndarray:
        """Return the text index for each of the byte ``offsets``, which must be sorted."""
        counts = np.diff(np.searchsorted(offsets, self.borders))
        return np.repeat(np.arange(len(counts)), counts)

    def code_points(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte ``offsets`` to code-point offsets within the texts indexed by ``rows``."""
        continuations = np.flatnonzero(self.among(UTF8_CONTINUATION_TABLE))
        base = self.borders[rows]
        return (
            offsets
            - base
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, base)
            )
        )


@dataclass(frozen=True)
class TokenizedWords:
    """The words of a text batch in order, with their vocabulary IDs, rows and byte ranges."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, text: TextBuffer, separators: bytes = WHITESPACE_TABLE
    ) -> TokenizedWords:
        """Tokenize on ``separators``, an ASCII-only table from ``build_byte_mask_table``."""
        in_word = ~text.among(separators)
        continues_word = np.zeros(len(in_word) + 1, np.bool_)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[text.borders] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words_and_gaps = text.pieces(
            np.append(np.column_stack([starts, ends]), len(in_word))
        )
        encoded = words_and_gaps.take(
            np.arange(0, 2 * len(starts), 2)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text.rows(starts),
            starts,
            ends,
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_starts(rows: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the start indices of the n-grams that do not cross a text boundary."""
    return np.flatnonzero(
        rows[: max(len(rows) - ngram_size + 1, 0)] == rows[ngram_size - 1 :]
    )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute an order-dependent hash of each n-gram from its ``word_hashes``."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    combined = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += word_hashes[offset : offset + num_ngrams]
    return mix64(combined)


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def group_values_by_row(
    rows: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by row index; ``rows`` must be sorted."""
    offsets = np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
