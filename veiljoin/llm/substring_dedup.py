"""Substring deduplication across a corpus using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary is placed wherever the hash is
the minimum of a sliding window. Boundaries depend only on nearby bytes, so an insertion affects
only neighbouring ones, and copies of a passage produce the same chunks regardless of position.
Chunks are then matched by digest, within each text and across the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veiljoin.functions.batches import run_bounds
from veiljoin.llm.batches import hash_spans, split_batches
from veiljoin.llm.tables import (
    pack_row_struct,
    broadcast_if_small,
    document_key,
    materialize_result,
    unpack_row_struct,
)

MIN_BYTES = 150
WINDOW = 48
MIN_CHUNK = 8
# Chunks per block for map-side deduplication. Each document also counts for a fixed overhead.
BLOCK_CHUNKS = 500_000
_DOCUMENT_OVERHEAD = 8
_ROWS_PER_BATCH = 50_000
# The hash is 16 bits wide, so it depends only on the last 16 bytes.
GEAR = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)

_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, in four doubling steps."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8):
        hashes[step:] += hashes[:-step] << step
    return hashes


def _sliding_reduce(reduce_fn: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum or maximum of every full sliding window."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = reduce_fn(values[:-step], values[step:])
        width = width + step
    return values


def chunk_bounds(text: bytes, window: int = WINDOW) -> np.ndarray:
    """Return the start offset of each chunk of UTF-8 text, followed by the text length.

    Word starts take priority within a window, and multi-byte characters are never split. Closely
    spaced boundaries are subsampled, so periodic text produces equal chunks.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) <= window:
        return np.unique([0, len(data)])
    is_continuation = data[1:] & 0xC0 == 0x80
    ranks = gear_hashes(data)[:-1] >> 1 | (data[:-1] > ord(" ")).astype(np.uint16) << 15
    ranks[is_continuation] = 0xFFFF
    padding = np.zeros(window - 1, np.uint16)
    minima = np.concatenate(
        [padding, _sliding_reduce(np.minimum, ranks, window), padding]
    )
    split_points = (
        np.flatnonzero(
            (ranks == _sliding_reduce(np.maximum, minima, window)) & ~is_continuation
        )
        + 1
    )
    gaps = split_points - np.concatenate([[0], split_points[:-1]])
    ordinals = np.arange(1, len(split_points) + 1)
    index_in_run = ordinals - np.maximum.accumulate(ordinals * (gaps >= MIN_CHUNK))
    return np.concatenate(
        [[0], split_points[index_in_run % MIN_CHUNK == 0], [len(data)]]
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_interval = starts > np.append(-1, max_ends[:-1])
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]


def _build_chunk_batch(
    block: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Build `_chunk_documents` rows from a mapping of document key to chunk digests and bounds."""
    keys = np.array(sorted_keys := sorted(block), np.int64)
    digests, bounds = zip(*map(block.get, sorted_keys))
    doc_indices = np.repeat(np.arange(len(keys)), list(map(len, digests)))
    # Pack the document index into the high bits so intervals never merge across documents.
    starts = doc_indices << 32 | np.concatenate([offsets[:-1] for offsets in bounds])
    ends = doc_indices << 32 | np.concatenate([offsets[1:] for offsets in bounds])
    digests = np.concatenate(digests)

    digest_order = np.argsort(digests, kind="stable")
    group_bounds = run_bounds(digests[digest_order])
    sorted_docs = doc_indices[digest_order]
    is_first = np.diff(sorted_docs, prepend=-1) != 0
    is_first[group_bounds[:-1]] = True
    is_first &= keys[sorted_docs, 0] == np.repeat(
        keys[sorted_docs[group_bounds[:-1]], 0], np.diff(group_bounds)
    )
    is_candidate = np.zeros(len(digests), bool)
    is_candidate[digest_order[is_first]] = True

    duplicates = _merge_intervals(starts[~is_candidate], ends[~is_candidate])
    starts = np.append(starts[is_candidate], duplicates[0])
    ends = np.append(ends[is_candidate], duplicates[1])
    chunks = [
        pa.array(digests[is_candidate].view(np.int64)),
        pa.nulls(len(duplicates[0]), pa.int64()),
    ]
    return pa.record_batch(
        {
            "doc_id": keys[starts >> 32, 0],
            "digest": keys[starts >> 32, 1],
            "at": starts << 32 | ends & 0xFFFFFFFF,
            "chunk": pa.concat_arrays(chunks),
        }
    )


def _chunk_documents(docs: DataFrame, window: int) -> DataFrame:
    """Split documents into spans, with each span's start and end offsets packed into ``at``.

    Spans with a ``chunk`` digest are candidate first occurrences. The rest are runs of duplicates
    found map-side, so each block emits a chunk only once, however frequent it is.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = {}, 0
        for batch in split_batches(batches):
            keys = zip(batch["doc_id"].to_pylist(), batch["digest"].to_pylist())
            for key, text in zip(
                keys, batch["text"].cast(pa.large_binary()).to_pylist()
            ):
                bounds = chunk_bounds(text, window)
                block[key] = hash_spans(text, bounds[:-1], bounds[1:], 0), bounds
                if (size := size + len(bounds) + _DOCUMENT_OVERHEAD) >= BLOCK_CHUNKS:
                    yield from pa.table(_build_chunk_batch(block)).to_batches(
                        _ROWS_PER_BATCH
                    )
                    block, size = {}, 0
        if block:
            yield from pa.table(_build_chunk_batch(block)).to_batches(_ROWS_PER_BATCH)

    valid_docs = docs.where("doc_id IS NOT NULL AND text <> ''").select(
        document_key(), "text"
    )
    schema = "doc_id long, digest long, at long, chunk long"
    return valid_docs.select("doc.*", "text").mapInArrow(chunk_partition, schema)


def _find_duplicate_spans(docs: DataFrame, min_bytes: int, window: int) -> DataFrame:
    """Return the duplicate ``spans`` of at least ``min_bytes`` for each ``doc`` that has any."""

    def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for duplicates in batch["repeats"]:
                starts, ends = _merge_intervals(
                    *np.divmod(np.sort(duplicates.values.to_numpy()), 1 << 32)
                )
                is_long = ends - starts >= min_bytes
                spans.append(
                    list(zip(starts[is_long].tolist(), ends[is_long].tolist()))
                )
            span_batch = pa.record_batch(
                {"doc": batch["doc"], "spans": pa.array(spans, _SPANS)}
            )
            yield span_batch.filter(pa.array(map(bool, spans), pa.bool_()))

    # The only shuffle of the chunks. Known duplicates pass through, hashed to avoid skew.
    chunk_window = Window.partitionBy(
        F.coalesce("chunk", F.xxhash64("doc_id", "digest", "at"))
    )
    first_doc_id = F.min(F.when(F.isnotnull("chunk"), F.col("doc_id"))).over(
        chunk_window
    )
    schema = "doc struct<doc_id: long, digest: long>, spans array<struct<start: int, end: int>>"
    return (
        _chunk_documents(docs, window)
        .withColumn("owner", first_doc_id)
        .where("chunk IS NULL OR doc_id > owner")
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("at").alias("repeats"))
        .select(F.struct("doc_id", "digest").alias("doc"), "repeats")
        .mapInArrow(merge_spans, schema)
    )


def dedup_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, window: int = WINDOW
) -> DataFrame:
    """Remove passages that also occur earlier in the same text or under a smaller ``doc_id``.

    A passage is a run of duplicate chunks of at least ``min_bytes``. Chunks average about half a
    ``window``, and up to one window may remain at either end of a duplicate. The defaults detect
    duplicates of about 280 bytes (45 words) or more while preserving common phrases.

    Returns every row with its deduplicated ``text``, ``removed_spans`` (end-exclusive UTF-8 byte
    offsets into the original) and ``removed_bytes``. Rows sharing an id count as one document: they
    are not deduplicated against each other, and duplicate rows get the same result. Rows with a
    null id or text are unchanged. Texts of any length are processed in full, and empty input
    returns no rows. Other columns are preserved; the two added ones overwrite any of the same name.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    find_spans = partial(_find_duplicate_spans, docs, min_bytes, window)
    spans = materialize_result(docs.sparkSession, "spans", find_spans)
    retained_parts_sql = """transform(
        sequence(0, size(spans)),
        i -> string(substring(
            bytes,
            coalesce(get(spans, i - 1).end, 0) + 1,
            coalesce(get(spans, i).start, length(bytes)) - coalesce(get(spans, i - 1).end, 0))))"""
    deduped_sql = f"transform(array(binary(row.text)), bytes -> array_join({retained_parts_sql}, ''))[0]"
    return unpack_row_struct(
        pack_row_struct(docs).join(broadcast_if_small(spans, spans=32), "doc", "left"),
        text=F.expr(f"IF(spans IS NULL, row.text, {deduped_sql})"),
        removed_spans=F.expr("coalesce(spans, array())"),
        removed_bytes=F.expr(
            "coalesce(aggregate(spans, 0L, (n, s) -> n + s.end - s.start), 0)"
        ),
    )
