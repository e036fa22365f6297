"""Blocking keys for 64-bit fingerprints: any pair within Hamming distance 3 shares a key.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of its
4,096 codewords. Decoding a word and all its one-bit neighbours gives either one or six codewords,
and two words at most two bits apart always share one of them (Berkovich and El-Qawasmeh 2000).

Each fingerprint is split into three segments. With three differing bits, either one segment matches
exactly and the next differs by at most two bits, or each segment differs by one bit, so half of the
second and half of the third match exactly. Seven tables cover these cases, each keyed by a codeword
of one segment and about 21 exact bits from the others: roughly 37 keys of 33 bits per fingerprint.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, product

import numpy as np

LENGTH, CHECK_BITS, INDEX_BITS = 23, 11, 12
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101
MAX_DISTANCE = 3
MAX_CODEWORDS = 6

# Bit fields are (offset, width); each table is (fuzzy-match field, exact-match fields).
FIRST, SECOND, THIRD = (0, 22), (22, 21), (43, 21)
TABLES = (
    (SECOND, (FIRST,)),
    (THIRD, (SECOND,)),
    (FIRST, (THIRD,)),
    *(
        (FIRST, halves)
        for halves in product([(22, 10), (32, 11)], [(43, 11), (54, 10)])
    ),
)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, LENGTH)):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that give its nearby codewords, padding rows with -1."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(MAX_DISTANCE + 1)
            for bits in combinations(range(LENGTH), weight)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *(1 << bit for bit in range(LENGTH))])
    table = np.full((len(errors), MAX_CODEWORDS), -1)
    for row, corrections in zip(
        table, flips ^ errors[_compute_syndromes(errors[:, None] ^ flips)]
    ):
        distinct = np.unique(corrections)
        row[: len(distinct)] = distinct
    return table


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, 12-bit codeword indices) for the codewords near each 23-bit word."""
    corrections = _build_correction_table()[_compute_syndromes(words)]
    rows, cols = np.nonzero(corrections >= 0)
    return rows, (words[rows] ^ corrections[rows, cols]) >> CHECK_BITS


def compute_blocking_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and keys for the signed 64-bit ``fingerprints``."""

    def extract_bits(offset: int, width: int) -> np.ndarray:
        return (fingerprints >> offset) & ((1 << width) - 1)

    row_indices, keys = [], []
    for table_id, (fuzzy_field, exact_fields) in enumerate(TABLES):
        exact_bits = np.zeros_like(fingerprints)
        for offset, width in exact_fields:
            exact_bits = (exact_bits << width) | extract_bits(offset, width)
        rows, codeword_ids = find_nearby_codewords(extract_bits(*fuzzy_field))
        row_indices.append(rows)
        keys.append(
            ((exact_bits[rows] << INDEX_BITS) | codeword_ids) * len(TABLES) + table_id
        )
    return np.concatenate(row_indices), np.concatenate(keys)
