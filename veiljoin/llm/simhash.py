"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to generate candidates.

Fingerprints are deduplicated, bucketed by fuzzy key, and compared by exact Hamming distance within
each bucket. Instead of all matching pairs, a bucket emits only enough edges to preserve its
connected components. Skewed buckets are split across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.functions.batches import run_bounds
from veiljoin.llm import golay
from veiljoin.llm.batches import hash_spans
from veiljoin.llm.components import connected_components
from veiljoin.llm.tables import (
    pack_row_struct,
    broadcast_if_small,
    document_key,
    broadcast_or_salted_join,
    store,
    materialize_result,
    unpack_row_struct,
)
from veiljoin.session import get_shuffle_partitions

SHINGLE_WORDS = 4
HASH_SEED = 42
BUCKET_ROWS = 20_000
_SMALL_BUCKET = 16
_ROWS_PER_STEP = 2_000
_COMPARISONS_PER_STEP = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer, or 0 if it has no words.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. Text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
    ends = np.append(spaces[shingle_words - 1 :], len(normalized))
    starts = np.append(0, spaces[: len(ends) - 1] + 1)
    hashes = hash_spans(normalized, starts, ends, HASH_SEED).astype("<u8", copy=False)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _is_within_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance


def _link_by_bfs(unvisited: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Link each fingerprint in a bucket to its component's first member by breadth-first search.

    The frontier is compared only with unvisited fingerprints, so dense clusters are cheap.
    """
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            chunk_size = _COMPARISONS_PER_STEP // len(unvisited) + 1
            is_neighbour = _is_within_distance(
                frontier[:chunk_size, None], unvisited, max_distance
            ).any(axis=0)
            neighbours = unvisited[is_neighbour]
            unvisited = unvisited[~is_neighbour]
            frontier = np.concatenate([frontier[chunk_size:], neighbours])
            if len(neighbours):
                yield np.stack([neighbours, np.full_like(neighbours, root)])


def _bucket_links(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of fingerprint edges. Input buckets must be complete and contiguous."""
    bounds = run_bounds(keys)
    sizes = np.diff(bounds)
    edges = [np.empty((2, 0), np.int64)]
    for size in np.unique(sizes[sizes > 1]).tolist():
        buckets = np.sort(
            fingerprints[bounds[:-1][sizes == size, None] + np.arange(size)]
        )
        if size > _SMALL_BUCKET:
            edges += (
                chunk
                for bucket in buckets
                for chunk in _link_by_bfs(bucket, max_distance)
            )
            continue
        # Compute the transitive closure of all small buckets of this size by repeated squaring.
        reachable = _is_within_distance(
            buckets[:, :, None], buckets[:, None, :], max_distance
        )
        for _ in range((size - 2).bit_length()):
            reachable = reachable @ reachable
        roots = np.take_along_axis(buckets, reachable.argmax(axis=2), axis=1)
        edges.append(np.stack([buckets, roots])[:, buckets != roots])
    return np.concatenate(edges, axis=1)


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk sorted (bucket, fingerprint) batches into 2 x N arrays of complete buckets."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, [column.to_numpy() for column in batch.columns]], axis=1
        )
        complete, pending = np.split(rows, run_bounds(rows[0])[-2:-1], axis=1)
        yield complete
    yield pending


def _explode_fuzzy_keys(fingerprints: DataFrame) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_STEP):
                chunk = batch["fingerprint"][start : start + _ROWS_PER_STEP].to_numpy()
                keys, row_indices = golay.fuzzy_keys(chunk)
                yield pa.record_batch({"key": keys, "fingerprint": chunk[row_indices]})

    # Each fingerprint yields about 180 keys, so sizing by input bytes gives far too few partitions.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    return repartitioned.mapInArrow(generate_keys, "key long, fingerprint long")


def _bucketed(fingerprints: DataFrame, bucket_rows: int) -> DataFrame:
    """Assign distinct fingerprints to buckets so that any two with a common key share a ``bucket``.

    Skewed keys are split into slices, with one bucket per pair of slices. Skew is estimated from a
    small sample, which affects only where rows are compared, never whether they are compared.
    """
    sample_step = max(1, bucket_rows // 64)
    skewed_keys = (
        _explode_fuzzy_keys(
            fingerprints.where(F.pmod(F.xxhash64("fingerprint"), sample_step) == 0)
        )
        .groupBy("key")
        .agg(F.ceil(F.count("*") * (2 * sample_step / bucket_rows)).alias("slices"))
        .where("slices > 2")
    )
    skewed_keys = store(skewed_keys, "crowded-keys")
    if skewed_keys.isEmpty():
        return _explode_fuzzy_keys(fingerprints).withColumnRenamed("key", "bucket")
    return (
        _explode_fuzzy_keys(fingerprints)
        .join(broadcast_if_small(skewed_keys), "key", "left")
        .withColumn("own", F.expr("pmod(hash(fingerprint), slices)"))
        .withColumn(
            "other", F.expr("explode_outer(array_remove(sequence(0, slices - 1), own))")
        )
        .withColumn(
            "bucket", F.expr("xxhash64(key, least(own, other), greatest(own, other))")
        )
        .select("bucket", "fingerprint")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Map each ``fingerprint`` to its ``root``, the smallest one in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Those that are
    their own root are omitted. A task compares up to about ``bucket_rows`` fingerprints at a time.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, members in _iter_complete_buckets(batches):
            src, dst = _bucket_links(keys, members, max_distance)
            yield pa.record_batch({"one": src, "other": dst})

    def compute_roots() -> DataFrame:
        distinct = store(fingerprints.select("fingerprint").distinct(), "distinct")
        buckets = _bucketed(distinct, bucket_rows).repartition("bucket")
        edges = buckets.sortWithinPartitions("bucket").mapInArrow(
            generate_edges, "one long, other long"
        )
        return connected_components(edges).withColumnRenamed("node", "fingerprint")

    return materialize_result(fingerprints.sparkSession, "roots", compute_roots)


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc`` key, its ``fingerprint`` and its group's ``root`` fingerprint."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch["text"])
            hashes = pa.array(
                (fingerprint(text, shingle_words) for text in texts), pa.int64()
            )
            yield pa.record_batch({"doc": batch["doc"], "fingerprint": hashes})

    rows = docs.select(document_key(), F.col("text").cast("binary"))
    schema = "doc struct<doc_id: long, digest: long>, fingerprint long"
    fingerprints = store(rows.mapInArrow(compute_fingerprints, schema), "fingerprints")
    joined = broadcast_or_salted_join(
        fingerprints, link_fingerprints(fingerprints, max_distance), "fingerprint"
    )
    return joined.select(
        "doc", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts without words have
    fingerprint zero and are linked normally. Duplicate rows and rows with a null id are included,
    each with its own output row; ``component_id`` is null only if every id in the group is null.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    duplicate_groups = (
        grouped.groupBy("root")
        .agg(F.min("doc.doc_id").alias("least_id"), F.count("*").alias("members"))
        .where("members > 1")
    )
    return broadcast_or_salted_join(
        grouped, store(duplicate_groups, "groups"), "root"
    ).selectExpr(
        "doc.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(least_id, doc.doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id with nulls last.

    Ties on id are broken by text digest, and an arbitrary row is kept among duplicates. Groups are
    defined as in `near_duplicate_groups`. All columns are preserved.
    """
    sort_key = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")
    grouped = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = grouped.groupBy("root").agg(F.min(sort_key)["doc"].alias("doc"))
    return unpack_row_struct(
        pack_row_struct(docs)
        .dropDuplicates(["doc"])
        .join(canonical_keys, "doc", "left_semi")
    )
