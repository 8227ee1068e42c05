"""Prefilter that selects the few words that could be deobfuscated into a cue.

Other words cannot affect the score under any decoding, so they are never decoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from veiljoin.llm.deobfuscation import LEET, split_and_merge_spaced_letters

# More alternatives per pattern would exceed the regex engine's DFA size limit and slow matching.
_CUES_PER_PATTERN = 100


def _build_obfuscation_pattern(letters: str) -> str:
    """Build a regex for ``letters`` that allows leetspeak, repeats and non-letter separators."""
    variants = (
        [letter, *(char for char in LEET if letter in LEET[char])] for letter in letters
    )
    char_classes = (
        "".join(rf"\x{{{ord(char):x}}}" for char in chars) for chars in variants
    )
    return "".join(f"[{chars}](?:[{chars}]|[^a-z])*" for chars in char_classes)


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)


class CuePrefilter:
    """Accepts every word whose lattice has a path containing one of the cues."""

    def __init__(self, cues: Sequence[str]):
        cues = [cue.rstrip() for cue in cues]
        collapsed = {"".join(letter for letter, _ in groupby(cue)) for cue in cues}
        prefix_free = sorted(
            c for c in collapsed if not any(c[:n] in collapsed for n in range(len(c)))
        )
        self._patterns = [
            f"(?:^|[^a-z])(?:{'|'.join(map(_build_obfuscation_pattern, prefix_free[i : i + _CUES_PER_PATTERN]))})"
            for i in range(0, len(prefix_free), _CUES_PER_PATTERN)
        ]
        prefixes = {cue[: length + 1] for cue in cues for length in range(len(cue))}
        self._beginnings = pa.array(sorted(prefixes), pa.string())

    def passes(self, words: pa.Array) -> np.ndarray:
        mask = np.zeros(len(words), bool)
        for pattern in self._patterns:
            mask |= pc.match_substring_regex(words, pattern).to_numpy(
                zero_copy_only=False
            )
        return mask

    def sift(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return ``(row_indices, words)`` for the words that pass the filter.

        A cue prefix and the word that continues it are returned as one space-joined candidate.
        """
        words = split_and_merge_spaced_letters(texts.cast(pa.string()))
        vocab = words.values.dictionary
        codes = words.values.indices.to_numpy()
        row_indices = words.value_parent_indices().to_numpy()

        is_cue_prefix = _is_in(vocab, self._beginnings)[codes]
        pair_starts = np.flatnonzero(is_cue_prefix[:-1] & (np.diff(row_indices) == 0))
        next_chars = pc.utf8_slice_codeunits(vocab, 0, 1).take(codes[pair_starts + 1])
        extended = pc.binary_join_element_wise(
            vocab.take(codes[pair_starts]), next_chars, ""
        )
        pair_starts = pair_starts[_is_in(extended, self._beginnings)]
        parts = (vocab.take(codes[pair_starts + offset]) for offset in (0, 1))
        pairs = pc.binary_join_element_wise(*parts, " ")
        matched = np.flatnonzero(self.passes(pairs))
        matched = matched[np.diff(pair_starts[matched], append=len(codes)) > 1]

        is_single = self.passes(vocab)[codes]
        is_single[pair_starts[matched]] = is_single[pair_starts[matched] + 1] = False
        candidates = pa.concat_arrays(
            [vocab.take(codes[is_single]), pairs.take(matched)]
        )
        return (
            np.append(row_indices[is_single], row_indices[pair_starts[matched]]),
            candidates,
        )
