"""Best-fit packing of tokenized documents into training sequences.

Best-fit decreasing is sequential, but it depends only on piece lengths, and there are at most
``capacity`` distinct lengths. It therefore runs on the length histogram, placing equal-length
pieces in runs, and Spark assigns each piece its position in a run by rank. The result matches a
single pass over the whole corpus, without the waste of packing each partition independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.llm.batches import array_from_buffer, lengths_to_offsets, split_batches
from veiljoin.llm.tables import store, texts, unpack_row_struct
from veiljoin.llm.tokenizing import broadcast_encoder
from veiljoin.operators.ordering import number_rows
from veiljoin.storage.tables import create_literal_df

CAPACITY = 2048


class PlacementRun(NamedTuple):
    """Equal-length pieces with consecutive ranks, ``each`` per sequence from offset ``filled``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    filled: int


class OpenSequences:
    """Sequence id ranges bucketed by remaining capacity, with a segment tree of range counts."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2

    def add(self, free_space: int, sequences: range) -> None:
        if free_space and sequences:
            self._ranges[free_space].append(sequences)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best fit for ``length`` as (free space, sequences), or None if nothing fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return free_space, self._ranges[free_space].pop()


def best_fit_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Run best-fit decreasing on ``histogram[length]`` pieces of each length, ranked longest first.

    The best-fit sequence remains the best fit until the next piece no longer fits, so it takes
    several equal-length pieces in a row. Each length adds at most two ranges of sequences, and a
    sequence holds fewer than ``sqrt(2 * capacity)`` distinct lengths, so the capacity alone bounds
    the number of runs.
    """
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    rank = 0
    for length, num_unplaced in sorted(histogram.items(), reverse=True):
        while num_unplaced:
            if best_fit := open_sequences.take_tightest(length):
                free_space, sequences = best_fit
            else:
                num_new = -(-num_unplaced // (capacity // length))
                free_space = capacity
                sequences = range(num_sequences, num_sequences + num_new)
                num_sequences += num_new
            pieces_per_sequence = free_space // length
            num_placed = min(num_unplaced, pieces_per_sequence * len(sequences))
            yield PlacementRun(
                length,
                rank,
                num_placed,
                sequences.start,
                pieces_per_sequence,
                capacity - free_space,
            )
            num_full, remainder = divmod(num_placed, pieces_per_sequence)
            num_used = num_full + bool(remainder)
            open_sequences.add(
                free_space - pieces_per_sequence * length, sequences[:num_full]
            )
            open_sequences.add(
                free_space - remainder * length, sequences[num_full:num_used]
            )
            open_sequences.add(free_space, sequences[num_used:])
            num_unplaced = num_unplaced - num_placed
            rank = rank + num_placed


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize documents and split only those longer than ``capacity`` into pieces of that size.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Every document ends with ``end_id``, so a
    null or empty text produces one piece of length 1. Each row is a separate document, even with a
    null or duplicate id. Other columns are dropped, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, doc_offsets = encoder().encode(batch["text"], end_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            )
            piece_offsets = np.append(
                doc_offsets[doc_idx] + piece_idx * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": array_from_buffer(ids, piece_offsets, pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts(docs).mapInArrow(tokenize_and_split, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both 0-based with no gaps.

    Pieces of equal ``length`` are placed in order of ``doc_id`` (nulls first) and ``piece``, so the
    result does not depend on partitioning. Duplicate rows are placed separately. A length that is
    null or outside 1 to ``capacity`` raises ``ValueError``. Empty input returns no rows. Other
    columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    spark = pieces.sparkSession
    unique_id = F.monotonically_increasing_id().alias("id")
    stored = store(pieces.select(F.struct("*").alias("row"), unique_id), "pieces")
    piece_lengths = stored.select("row.length", "row.doc_id", "row.piece", "id")

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(piece_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in PlacementRun._fields)
    runs = create_literal_df(spark, list(best_fit_runs(histogram, capacity)), schema)

    placements = (
        number_rows(piece_lengths, [F.desc("length"), "doc_id", "piece", "id"], "rank")
        .join(F.broadcast(runs), "length")
        .where("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "id",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "filled + (rank - first_rank) % each * length AS offset",
        )
    )
    packed = stored.join(placements, "id")
    return unpack_row_struct(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
