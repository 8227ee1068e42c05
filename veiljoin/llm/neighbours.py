"""Approximate maximum-inner-product search along shifted Hilbert curves.

Vectors are lifted onto a sphere, where maximizing the inner product minimizes the distance, and
are sorted along several curves. Each curve is range-partitioned and split into cells with a fixed
number of rows. A query is scored exactly against a window of cells around its own cell on each
curve, and the top results from all windows are merged.

The required window size depends on the data, so it is calibrated: the exact neighbours of a sample
of queries are found by brute force, and the window is sized to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veiljoin.functions.batches import groups, run_bounds
from veiljoin.llm.hilbert import Curves
from veiljoin.llm.tables import store, materialize_result
from veiljoin.storage.tables import create_literal_df

CURVES = 8
RECALL = 0.96
SAMPLE_ROWS = 20_000
TRIAL_QUERIES = 256
BLOCK_ROWS = 32_768
_SCORES_PER_STEP = 1 << 21
_PAIRS_PER_STEP = 1 << 14
_KEYS = pa.list_(pa.int64())


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return matrix


def _lift_to_unit_sphere(matrix: np.ndarray, radius: float | None) -> np.ndarray:
    """Map rows to unit vectors with one extra coordinate, which is 0 for queries (no ``radius``)."""
    if radius is None:
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        radius = np.linalg.norm(matrix, axis=1, keepdims=True)
    scaled = matrix / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _find_top_k(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield (query index, vector index, score) arrays for the top ``k`` matches of each query.

    Ties go to the smaller id. Candidates are selected with a matrix product, whose rounding depends
    on row position. They are therefore rescored with a fixed summation order, so that identical
    vectors tie exactly in every task.
    """
    chunk_size = _SCORES_PER_STEP // len(vectors) + 1
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        approx_scores = chunk @ vectors.T
        cutoff = np.partition(approx_scores, kth := max(len(vectors) - k, 0))[
            :, kth, None
        ]
        query_idx, vector_idx = np.nonzero(
            ~(approx_scores < cutoff - 1e-12 * np.abs(cutoff))
        )
        pair_slices = (
            slice(i, i + _PAIRS_PER_STEP)
            for i in range(0, len(query_idx), _PAIRS_PER_STEP)
        )
        scores = np.concatenate(
            [
                (chunk[query_idx[s]] * vectors[vector_idx[s]]).sum(axis=1)
                for s in pair_slices
            ]
        )
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        yield start + query_idx[top_k], vector_idx[top_k], scores[top_k]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        vectors.where(
            f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x <> 0)"
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _rank_top_k(scored: DataFrame, query: str, k: int) -> DataFrame:
    window = Window.partitionBy(query).orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _with_cells(
    both: DataFrame,
    curves: Curves,
    width: int,
    radius: float,
    count: int,
    rows_per_cell: int,
) -> DataFrame:
    """Add ``cells``, one per curve, to the ``count`` indexed rows and the probes in ``both``.

    A cell holds ``rows_per_cell`` consecutive indexed rows in curve order, plus any probes that
    sort among them.
    """

    def compute_hilbert_keys(embeddings: pa.Array, is_probe: pa.Array) -> pa.Array:
        matrix = _to_matrix(embeddings, width)
        probe_mask = is_probe.to_numpy(zero_copy_only=False)
        points = np.empty((len(matrix), width + 1))
        points[probe_mask], points[~probe_mask] = _lift_to_unit_sphere(
            matrix[probe_mask], None
        ), _lift_to_unit_sphere(matrix[~probe_mask], radius)
        keys = curves.keys(points)
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1]).cast(
            _KEYS
        )

    def add_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexed_count = 0
        for batch in filter(len, batches):
            running_count = indexed_count + np.cumsum(
                ~batch["is_probe"].to_numpy(zero_copy_only=False)
            )
            indexed_count = running_count[-1]
            yield batch.append_column("seen", pa.array(running_count))

    sort_columns = ("curve", "key", "vec_id", "is_probe")
    keys = F.posexplode(
        F.arrow_udf(compute_hilbert_keys, "array<long>")("embedding", "is_probe")
    )
    numbered = store(
        store(both.select("vec_id", "is_probe", keys.alias("curve", "key")), "keys")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr("vec_id", "is_probe", "curve", "spark_partition_id() AS part")
        .mapInArrow(
            add_running_count,
            "vec_id long, is_probe boolean, curve int, part int, seen long",
        ),
        "ordered",
    )
    partition_sizes = sorted(numbered.groupBy("part").agg(F.max("seen")).collect())
    starts = zip(
        (partition_id for partition_id, _ in partition_sizes),
        accumulate((n for _, n in partition_sizes), initial=0),
    )
    offsets = create_literal_df(both.sparkSession, list(starts), "part int, start long")
    cell = F.expr(
        f"int(greatest(start + seen - 1 - curve * {count}L, 0) DIV {rows_per_cell}) AS cell"
    )
    cells = (
        numbered.join(F.broadcast(offsets), "part")
        .groupBy("vec_id", "is_probe")
        .agg(
            F.sort_array(F.collect_list(F.struct("curve", cell)))["cell"].alias("cells")
        )
    )
    return both.join(cells, ["vec_id", "is_probe"])


def _sample(vectors: DataFrame, rows: int, seed: int) -> pa.RecordBatch:
    sampled = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(rows)
    return sampled.toArrow().combine_chunks().to_batches()[0]


def _get_cell_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["cells"].flatten().to_numpy().reshape(len(batch), -1)


def _estimate_search_radius(
    rows: DataFrame, query_sample: pa.RecordBatch, width: int, k: int, recall: float
) -> int:
    """Estimate how many cells to search on each side to reach ``recall`` on the query sample."""
    query_matrix = _to_matrix(query_sample["embedding"], width)
    query_cells = _get_cell_matrix(query_sample)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["vec_id"].to_numpy()
            cells = _get_cell_matrix(batch)
            for query_idx, vector_idx, scores in _find_top_k(
                query_matrix, _to_matrix(batch["embedding"], width), ids, k
            ):
                cell_distance = np.abs(query_cells[query_idx] - cells[vector_idx]).min(
                    axis=1
                )
                columns = {
                    "query": query_idx,
                    "vec_id": ids[vector_idx],
                    "score": scores,
                    "gap": cell_distance,
                }
                yield pa.record_batch(columns)

    candidates = rows.mapInArrow(
        search_brute_force, "query long, vec_id long, score double, gap int"
    )
    cell_distances = (
        _rank_top_k(candidates, "query", k).select("gap").toArrow()["gap"].to_numpy()
    )
    return max(1, int(np.quantile(cell_distances, recall, method="higher")))


def _search(
    rows: DataFrame,
    probes: DataFrame,
    width: int,
    k: int,
    search_radius: int,
    cells: int,
    slices: int,
) -> DataFrame:
    """Return ``probe``, ``vec_id`` and ``score`` for the top ``k`` in each block a window overlaps.

    A block is a window-sized range of one curve, or one of ``slices`` hash buckets of that range.
    """
    window_size = 2 * search_radius + 1
    ranges_per_curve = (cells - 1) // window_size + 1

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_block_id = None
        for group_key, group_batches in groups(batches, "side"):
            block_id, is_probe = divmod(group_key, 2)
            if not is_probe:
                block = pa.concat_batches(list(group_batches))
                loaded_block_id = block_id
                vectors = _to_matrix(block["embedding"], width)
                ids = block["vec_id"].to_numpy()
                vector_cells = block["cell"].to_numpy()
            elif block_id == loaded_block_id:
                for batch in group_batches:
                    yield from _scan_windows(
                        batch, vectors, ids, vector_cells, k, search_radius
                    )

    def assign_blocks(
        vectors: DataFrame, range_sql: str, slice_sql: str, is_probe: int
    ) -> DataFrame:
        group_key_sql = f"((curve * {ranges_per_curve}L + part) * {slices} + piece) * 2 + {is_probe} AS side"
        return (
            vectors.selectExpr(
                "vec_id", "embedding", "posexplode(cells) AS (curve, cell)"
            )
            .selectExpr("*", f"{range_sql} AS part")
            .selectExpr("*", f"{slice_sql} AS piece")
            .selectExpr(group_key_sql, "cell", "vec_id", "embedding")
        )

    min_cell = f"greatest(cell - {search_radius}, 0)"
    max_cell = f"least(cell + {search_radius}, {cells - 1})"
    range_bounds = f"{min_cell} div {window_size}, {max_cell} div {window_size}"
    combined = assign_blocks(
        rows, f"cell div {window_size}", f"pmod(xxhash64(vec_id), {slices})", 0
    ).union(
        assign_blocks(
            probes,
            f"explode(sequence({range_bounds}))",
            f"explode(sequence(0, {slices - 1}))",
            1,
        )
    )
    partitioned = combined.repartitionByRange(
        F.expr("side div 2")
    ).sortWithinPartitions("side", "cell")
    return partitioned.mapInArrow(scan_blocks, "probe long, vec_id long, score double")


def _scan_windows(
    probes: pa.RecordBatch,
    vectors: np.ndarray,
    ids: np.ndarray,
    cells: np.ndarray,
    k: int,
    search_radius: int,
) -> Iterator[pa.RecordBatch]:
    """Score each probe against the vectors in its window. Inputs must be sorted by cell."""
    probe_matrix = _to_matrix(probes["embedding"], vectors.shape[1])
    probe_ids = probes["vec_id"].to_numpy()
    probe_cells = probes["cell"].to_numpy()
    matches = []
    for start, end in pairwise(run_bounds(probe_cells)):
        window = slice(
            *np.searchsorted(
                cells,
                [
                    probe_cells[start] - search_radius,
                    probe_cells[start] + search_radius + 1,
                ],
            )
        )
        if window.start < window.stop:
            for query_idx, vector_idx, scores in _find_top_k(
                probe_matrix[start:end], vectors[window], ids[window], k
            ):
                matches.append(
                    (probe_ids[start + query_idx], ids[window][vector_idx], scores)
                )
    if matches:
        yield pa.record_batch(
            [*map(np.concatenate, zip(*matches))], ["probe", "vec_id", "score"]
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    curves: int = CURVES,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    trial_queries: int = TRIAL_QUERIES,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each query by inner product.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``. The score is the exact inner product in double precision, ties go to
    the smaller id, and a query never matches its own id. The curves are fitted on ``sample_rows``
    vectors and the window is calibrated on ``trial_queries`` queries, but all vectors are indexed.
    A task holds at most about ``block_rows`` vectors in memory.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain null
    or non-finite values. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors
    are zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    if (
        min(k, curves, trial_queries, block_rows) < 1
        or sample_rows <= k
        or not 0 < recall <= 1
    ):
        raise ValueError(
            "sizes must be positive, sample_rows above k, and recall in (0, 1]"
        )
    spark, search_k = vectors.sparkSession, k + 1

    def search() -> DataFrame:
        # Duplicate vectors tie, so only the k + 1 smallest ids can ever appear in a result.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        index_rows = (
            _clean_vectors(vectors)
            .withColumn("copy", duplicate_rank)
            .where(f"copy <= {search_k}")
            .drop("copy")
        )
        index_rows = store(index_rows, "vectors")
        valid_queries = store(_clean_vectors(queries), "queries")
        norm = F.expr("aggregate(embedding, 0D, (norm, x) -> hypot(norm, x))")
        summary = index_rows.agg(F.count("*"), F.max(norm), F.max(F.size("embedding")))
        count, radius, width = summary.first()
        query_width = valid_queries.agg(F.max(F.size("embedding"))).first()[0]
        if not count or not query_width:
            return create_literal_df(
                spark, [], "query_id long, rank int, vec_id long, score double"
            )

        width = max(width, query_width)
        sample = _lift_to_unit_sphere(
            _to_matrix(_sample(index_rows, sample_rows, seed)["embedding"], width),
            radius,
        )
        fitted_curves = Curves.fit(sample, curves, seed)
        rows_per_cell = 2 * search_k
        probes = valid_queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
        probes = probes.withColumn("is_probe", F.lit(True))
        combined = index_rows.withColumn("is_probe", F.lit(False)).unionByName(probes)
        combined = store(
            _with_cells(combined, fitted_curves, width, radius, count, rows_per_cell),
            "index",
        )
        index_rows = combined.where("NOT is_probe")
        probes = combined.where("is_probe")

        search_radius = _estimate_search_radius(
            index_rows, _sample(probes, trial_queries, seed), width, search_k, recall
        )
        slices = math.ceil(
            min((2 * search_radius + 1) * rows_per_cell, count) / block_rows
        )
        candidates = _search(
            index_rows,
            probes,
            width,
            search_k,
            search_radius,
            math.ceil(count / rows_per_cell),
            slices,
        )
        matches = (
            valid_queries.withColumnRenamed("vec_id", "query_id")
            .join(probes.selectExpr("embedding", "vec_id AS probe"), "embedding")
            .join(_rank_top_k(candidates.distinct(), "probe", search_k), "probe")
            .where("vec_id <> query_id")
        )
        return _rank_top_k(matches, "query_id", k).select(
            "query_id", "rank", "vec_id", "score"
        )

    return materialize_result(spark, "neighbours", search)
