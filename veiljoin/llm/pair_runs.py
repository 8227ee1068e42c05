"""Corpus-wide id pair counting by external merge sort, with the counts joined back to documents.

A task buffers the pairs of a *block* of documents until its buffer is full. It then sorts them and
spills one zstd-compressed *run* per radix bucket of the B id. A run has ``counts``, one entry per
distinct pair, and ``records``, one entry per pair and document. Both are in B-major order.

Only the counts are merged, with a bounded fan-in, so even a hot pair that makes up a third of the
corpus costs each merge only one entry per run. The records are then streamed and looked up in the
merged counts, in parallel groups (the ``lane`` column) whose number scales with the corpus.
"""

from __future__ import annotations

import heapq
import io
import math
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.functions.batches import groups, run_bounds
from veiljoin.operators.skew import salted_join

ID_BITS = 20
ROW_BITS = 18
RADIX_BITS = 4
# Approximate number of runs per merge, and per replica of the merged counts during lookup.
FAN_IN = 64

RUN_SCHEMA = "block long, radix int, counts binary, records binary"
_ID_MASK = (1 << ID_BITS) - 1
_ENTRIES_PER_READ = 2048
_COPIES_PER_TASK = 2048


def occurrence_keys(
    a_ids: np.ndarray, b_ids: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Pack occurrences into int64 keys that sort by radix, B id, A id and row within the block."""
    if max(a_ids.max(initial=0), b_ids.max(initial=0)) > _ID_MASK:
        raise ValueError(f"ids must fit in {ID_BITS} bits")
    b_keys = (b_ids & (1 << RADIX_BITS) - 1) << ID_BITS | b_ids
    return (b_keys.astype(np.int64) << ID_BITS | a_ids) << ROW_BITS | rows


def spill(block: int, keys: np.ndarray) -> Iterator[dict]:
    """Sort a block's `occurrence_keys` in place and yield one run per non-empty radix bucket."""
    keys.sort()
    radix_starts = np.arange((1 << RADIX_BITS) + 1) << 2 * ID_BITS + ROW_BITS
    for radix, (start, end) in enumerate(pairwise(np.searchsorted(keys, radix_starts))):
        if start == end:
            continue
        record_bounds = run_bounds(keys[start:end])
        pairs, rows = np.divmod(keys[start + record_bounds[:-1]], 1 << ROW_BITS)
        pair_bounds = run_bounds(pairs)
        counts = np.column_stack(
            [pairs[pair_bounds[:-1]], np.diff(record_bounds[pair_bounds])]
        )
        row_deltas = np.diff(rows, prepend=0) % (1 << ROW_BITS)
        records = np.concatenate(
            [np.diff(pair_bounds), row_deltas, np.diff(record_bounds)]
        )
        # Byte-shuffle for compression: most values are small, so three planes are nearly all zero.
        byte_planes = records.astype("<u4").view(np.uint8).reshape(-1, 4).T
        yield {
            "block": block,
            "radix": radix,
            "counts": zstandard.compress(counts.astype("<i8").tobytes(), 1),
            "records": zstandard.compress(byte_planes.tobytes(), 1),
        }


def _decode_counts(run: bytes) -> np.ndarray:
    """Decode a run's ``counts`` into a two-row array of pair keys and their counts."""
    content = zstandard.ZstdDecompressor().stream_reader(run).readall()
    return np.frombuffer(content, "<i8").reshape(-1, 2).T.copy()


def _records(run: bytes, pair_count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a run's ``records`` into pair indices, document rows and occurrence counts."""
    byte_planes = np.frombuffer(zstandard.decompress(run), np.uint8).reshape(4, -1)
    values = byte_planes.T.copy().view("<u4").ravel().astype(np.int64)
    row_deltas, occurrences = values[pair_count:].reshape(2, -1)
    pair_idx = np.repeat(np.arange(pair_count), values[:pair_count])
    return pair_idx, np.cumsum(row_deltas) % (1 << ROW_BITS), occurrences


def _iter_counts(run: bytes) -> Iterator[list[int]]:
    """Yield each [pair, count] entry of a run's ``counts``, decompressing in chunks."""
    stream = io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(run))
    while chunk := stream.read(16 * _ENTRIES_PER_READ):
        yield from np.frombuffer(chunk, "<i8").reshape(-1, 2).tolist()


def merge_counts(runs: Iterable[bytes]) -> bytes:
    """Sum the ``counts`` of several runs by pair, using a heap-based k-way merge."""
    by_pair = groupby(heapq.merge(*map(_iter_counts, runs)), itemgetter(0))
    totals = ((pair, sum(map(itemgetter(1), entries))) for pair, entries in by_pair)
    compressor = zstandard.ZstdCompressor(1).compressobj()
    compressed_chunks = []
    while chunk := list(islice(totals, _ENTRIES_PER_READ)):
        compressed_chunks.append(compressor.compress(np.array(chunk, "<i8").tobytes()))
    return b"".join([*compressed_chunks, compressor.flush()])


def _assign_merge_group(num_groups: int) -> Column:
    return F.pmod(F.xxhash64("block"), F.lit(num_groups))


def total_counts(runs: DataFrame, num_blocks: int) -> DataFrame:
    """Compute the corpus-wide ``counts`` for each ``radix`` with a multi-level merge."""

    def merge_group(group: pa.Table) -> pa.Table:
        merged = merge_counts(counts.as_buffer() for counts in group["counts"])
        return (
            group.select(["radix", "block"])
            .slice(0, 1)
            .append_column("counts", [[merged]])
        )

    while True:
        num_blocks = max(math.ceil(num_blocks / FAN_IN), 1)
        grouped_runs = runs.select(
            "radix", _assign_merge_group(num_blocks).alias("block"), "counts"
        )
        runs = grouped_runs.groupBy("radix", "block").applyInArrow(
            merge_group, grouped_runs.schema
        )
        if num_blocks == 1:
            return runs.drop("block")


def _decode_counts_with_maxima(
    counts: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return pairs, counts and a mask of each B id's maxima. A B id's pairs must be contiguous."""
    pairs, totals = _decode_counts(counts)
    b_id_bounds = run_bounds(pairs >> ID_BITS)
    max_counts = np.repeat(
        np.maximum.reduceat(totals, b_id_bounds[:-1]), np.diff(b_id_bounds)
    )
    return pairs, totals, totals == max_counts


def pair_table(totals: DataFrame) -> DataFrame:
    """Expand `total_counts` output into rows of ``a_id``, ``b_id``, ``count`` and ``is_best``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in chain.from_iterable(batch["counts"] for batch in batches):
            pairs, counts, is_best = _decode_counts_with_maxima(run.as_py())
            ids = {"a_id": pairs & _ID_MASK, "b_id": pairs >> ID_BITS & _ID_MASK}
            yield pa.record_batch(ids | {"count": counts, "is_best": is_best})

    return totals.mapInArrow(
        decode_batches, "a_id long, b_id long, count long, is_best boolean"
    )


def compute_document_contributions(
    runs: DataFrame, totals: DataFrame, num_blocks: int
) -> DataFrame:
    """Aggregate ``n_best`` and ``count_sum`` for each ``place`` (block + row) that has pairs."""

    def look_up_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in groups(batches, "lane"):
            group_runs = chain.from_iterable(
                batch.to_pylist() for batch in group_batches
            )
            pairs, counts, is_best = _decode_counts_with_maxima(
                next(group_runs)["counts"]
            )
            for run in group_runs:
                run_pairs = _decode_counts(run["counts"])[0]
                pair_idx, rows, occurrences = _records(run["records"], len(run_pairs))
                totals_idx = np.searchsorted(pairs, run_pairs)[pair_idx]
                n_best, count_sum = np.zeros((2, rows.max() + 1), np.int64)
                np.add.at(n_best, rows, occurrences * is_best[totals_idx])
                np.add.at(count_sum, rows, occurrences * counts[totals_idx])
                rows_with_pairs = np.flatnonzero(count_sum)
                sums = {
                    "n_best": n_best[rows_with_pairs],
                    "count_sum": count_sum[rows_with_pairs],
                }
                yield pa.record_batch({"place": run["block"] + rows_with_pairs} | sums)

    grouped_runs = runs.withColumn(
        "lane", _assign_merge_group(max(math.ceil(num_blocks / FAN_IN), 1))
    )
    group_keys = grouped_runs.select("radix", "lane").distinct()
    replicated_totals = salted_join(
        group_keys, totals, ["radix"], "inner", rows_per_slice=_COPIES_PER_TASK
    )
    return (
        grouped_runs.unionByName(replicated_totals, allowMissingColumns=True)
        .withColumn("lane", F.shiftleft("lane", RADIX_BITS) + F.col("radix"))
        .repartition("lane")
        .sortWithinPartitions("lane", F.asc_nulls_first("block"))
        .mapInArrow(look_up_totals, "place long, n_best long, count_sum long")
        .groupBy("place")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
