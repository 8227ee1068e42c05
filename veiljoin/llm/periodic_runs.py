"""Detection of periodic word runs (tandem repeats), such as repetition loops in generated text.

A *basic factor* is a word n-gram whose length is a power of two. Equal factors get the same id by
prefix doubling, which ranks the id pairs of their two halves. When a factor's next occurrence is
within twice its length, its occurrences form an arithmetic progression whose step is a candidate
period. Each candidate is extended in both directions while the period holds, and the results are
deduplicated.

No run is missed. Take a period of ``q`` words and the length ``L < q <= 2L``. Read cyclically, the
period has more than ``L`` distinct factors of that length, so one of them occurs in it only once,
and its next occurrence is exactly ``q`` words later. A multiple of a run's period never becomes a
candidate, since the factor would have recurred sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from veiljoin.llm.batches import lengths_to_offsets, split_batches
from veiljoin.llm.tables import texts

MIN_WORDS = 24
MIN_REPEATS = 3
_PORTION_BYTES = 1 << 20
_COMPARISONS_PER_STEP = 1 << 20
_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,"
    " collapsed string"
)


def _split_words(doc_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offset into it."""
    tokens = pc.ascii_split_whitespace(doc_texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _basic_factors(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each factor length with positions and distances to the next occurrence (0 if none).

    Occurrences of the same factor are adjacent in the output. A unique factor cannot be part of a
    longer repeated one, so ordinary prose is pruned after a few doublings.
    """
    positions = np.arange(len(symbols))
    keys = symbols
    length = 1
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        has_next = np.append(keys[1:] == keys[:-1], False)
        has_previous = np.roll(has_next, 1)
        yield length, positions, np.diff(positions, append=0) * has_next

        is_repeated = has_next | has_previous
        positions = positions[is_repeated]
        factor_ids = np.zeros(len(symbols), np.int64)
        factor_ids[positions] = np.cumsum(~has_previous[is_repeated])
        positions = positions[factor_ids[positions + length] > 0]
        keys = factor_ids[positions] << 32 | factor_ids[positions + length]
        length = 2 * length


def _find_candidate_periods(
    length: int, positions: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return a two-row array with the start position and step of each arithmetic progression.

    Steps up to ``length`` are already covered by shorter factors. Progressions with the same step
    whose first factors overlap or are adjacent belong to one run, so only the first is returned.
    """
    is_in_range = (steps > (length if length > 1 else 0)) & (steps <= 2 * length)
    start_idx = np.flatnonzero(is_in_range & (steps != np.roll(steps, 1)))
    steps, positions = np.divmod(
        np.sort(steps[start_idx] << 32 | positions[start_idx]), 1 << 32
    )
    is_new = (np.diff(steps, prepend=0) != 0) | (np.diff(positions, prepend=0) > length)
    return np.stack([positions[is_new], steps[is_new]])


def _compute_extension_lengths(
    symbols: np.ndarray, positions: np.ndarray, periods: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive symbols from each position, in ``direction``, that recur a period later."""
    lengths = np.zeros(len(positions), np.int64)
    pending = np.arange(len(positions))
    width = 1
    while len(pending):
        width = max(min(2 * width, _COMPARISONS_PER_STEP // len(pending)), 1)
        current_idx = positions[pending, None] + direction * (
            lengths[pending, None] + np.arange(width)
        )
        shifted_idx = current_idx + periods[pending, None]
        is_mismatch = symbols.take(current_idx, mode="clip") != symbols.take(
            shifted_idx, mode="clip"
        )
        has_mismatch = is_mismatch.any(axis=1)
        lengths[pending] += np.where(has_mismatch, is_mismatch.argmax(axis=1), width)
        pending = pending[~has_mismatch]
    return lengths


def detect_runs(
    word_ids: np.ndarray, doc_offsets: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and period of every run, sorted by start and then period.

    ``word_ids`` holds the dictionary-encoded words of several documents, delimited by
    ``doc_offsets``. Runs never cross a document boundary.
    """
    doc_idx = np.repeat(np.arange(len(doc_offsets) - 1), np.diff(doc_offsets))
    # Surround each document with unique sentinels so that every extension terminates.
    symbols = np.insert(
        doc_idx << 32 | word_ids, doc_offsets, -1 - np.arange(len(doc_offsets))
    )
    positions, periods = np.hstack(
        [_find_candidate_periods(*level) for level in _basic_factors(symbols)]
    )
    starts = positions - _compute_extension_lengths(symbols, positions - 1, periods, -1)
    lengths = (
        positions
        + _compute_extension_lengths(symbols, positions, periods, 1)
        + periods
        - starts
    )
    is_run = lengths >= np.maximum(min_words, min_repeats * periods)
    starts, periods, lengths = np.unique(
        np.stack([starts, periods, lengths])[:, is_run], axis=1
    )
    return starts - (symbols[starts] >> 32) - 1, lengths, periods


def _process_batch(
    batch: pa.RecordBatch, min_words: int, min_repeats: int
) -> pa.RecordBatch:
    words, doc_offsets = _split_words(batch["text"])
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = detect_runs(
        word_ids, doc_offsets, min_words, min_repeats
    )

    run_offsets = np.searchsorted(starts, doc_offsets)
    relative_starts = starts - np.repeat(doc_offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)

    repeat_starts = np.bincount(starts + periods, minlength=len(words) + 1)
    repeat_ends = np.bincount(starts + lengths, minlength=len(words) + 1)
    keep_mask = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    retained_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[doc_offsets], words.filter(keep_mask)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(doc_offsets),
            "runs": pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs),
            "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
        }
    )


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the periodic ``runs`` and the ``collapsed`` text of each row.

    Words are split on ASCII whitespace and compared exactly. A run has a ``start`` (0-based word
    index), a ``length`` and its smallest ``period``. It spans at least ``min_words`` words and
    ``min_repeats`` periods, and cannot be extended in either direction. Runs may overlap or nest,
    and are sorted by start and then period. Collapsing drops every word that falls within a run
    after that run's first period, and joins the remaining words with single spaces.

    A null, empty or blank text has no words, no runs and an empty collapsed text. Rows are
    processed independently without a shuffle, so null ids and duplicate rows are preserved, and
    empty input returns no rows. Texts are never truncated, and memory use is linear in text length.
    Other columns are ignored.
    """
    if min_repeats < 3:
        raise ValueError("a run must repeat its period at least three times")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PORTION_BYTES):
            yield _process_batch(batch, min_words, min_repeats)

    return texts(docs).mapInArrow(process_partition, _SCHEMA)
