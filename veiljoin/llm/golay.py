"""Fuzzy hashing with the binary Golay code, so that similar 64-bit fingerprints always share a key.

This is a perfect code: every 23-bit word is within 3 bits of exactly one of its 4,096 codewords.
Two words within Hamming distance 2 have an intermediate word whose codeword is within 4 bits of
both. A word's fuzzy keys are therefore the indices of the one or six codewords within 4 bits of it.
"""

from __future__ import annotations

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4
# The generator polynomial of the (23, 12) code.
_GENERATOR = 0b110001110101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# Bit offset and width of each of a fingerprint's three segments.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Per-segment match modes for each key. Four bit errors either leave one segment intact and another
# with at most two errors, or are distributed as 2 + 1 + 1. In both cases a key has 33 bits or more.
_PATTERNS = (*permutations(("exact", "fuzzy", "skipped")), ("fuzzy", "fuzzy", "fuzzy"))


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to its error patterns of at most 4 bits, padded with -1."""
    bit_sets = (
        bits for weight in range(5) for bits in combinations(range(_LENGTH), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
    table = np.full((1 << _CHECK_BITS, 6), -1)
    counts = np.zeros(1 << _CHECK_BITS, int)
    for error, syndrome in zip(errors, _syndromes(errors)):
        table[syndrome, counts[syndrome]] = error
        counts[syndrome] += 1
    return table


_CORRECTIONS = _build_correction_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return indices of codewords within 4 bits of each 23-bit word, padded to six with -1."""
    errors = _CORRECTIONS[_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return fuzzy keys and their row indices. Rows within ``MAX_DISTANCE`` bits share a key."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    nearby = [nearby_codewords(segment) for segment in segments]
    all_keys, all_rows = [], []
    for pattern_idx, pattern in enumerate(_PATTERNS):
        rows = np.arange(len(fingerprints))
        keys = np.zeros(len(rows), np.int64)
        for mode, (_, width), segment, codewords in zip(
            pattern, _SEGMENTS, segments, nearby
        ):
            if mode == "exact":
                keys = keys << width | segment[rows]
            elif mode == "fuzzy":
                key_idx, col_idx = np.nonzero(codewords[rows] >= 0)
                rows = rows[key_idx]
                keys = keys[key_idx] << _INDEX_BITS | codewords[rows, col_idx]
        all_keys.append(keys * len(_PATTERNS) + pattern_idx)
        all_rows.append(rows)
    return np.concatenate(all_keys), np.concatenate(all_rows)
