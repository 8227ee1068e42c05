import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from veiljoin.llm import neighbours
from veiljoin.llm.hilbert import hilbert_index
from veiljoin.llm.neighbours import nearest_neighbours
from veiljoin.storage.tables import create_literal_df


def create_vectors_df(spark, rows):
    return create_literal_df(spark, list(rows), "vec_id long, embedding array<float>")


def group_by_query(rows):
    matches_by_query = defaultdict(list)
    for row in sorted(rows):
        matches_by_query[row[0]].append((row[2], row[3]))
        assert row[1] == len(matches_by_query[row[0]])
    return matches_by_query


def compute_recall(matches_by_query, matrix, k):
    """Validate scores and ordering, then return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id, matches in matches_by_query.items():
        scores = matrix.astype(float) @ matrix[query_id].astype(float)
        assert len(matches) == k and matches == sorted(
            matches, key=lambda m: (-m[1], m[0])
        )
        assert all(
            score == pytest.approx(scores[vec_id], rel=1e-12)
            for vec_id, score in matches
        )
        exact_top_k = [
            n for n in np.argsort(-scores.round(12), kind="stable") if n != query_id
        ][:k]
        hits += len(set(exact_top_k) & {vec_id for vec_id, _ in matches})
    return hits / (k * len(matches_by_query))


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_grid_point_in_unit_steps(axes, bits):
    points = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    indices = hilbert_index(points.T, bits)
    assert sorted(indices) == list(range(len(points)))
    assert (
        np.abs(np.diff(points[np.argsort(indices)].astype(int), axis=0)).sum(axis=1)
        == 1
    ).all()


@pytest.mark.parametrize(("true_dimensions", "most_searched"), [(3, 0.1), (32, 0.6)])
def test_search_window_adapts_to_data_to_reach_target_recall(
    spark, monkeypatch, true_dimensions, most_searched
):
    original_search = neighbours._search
    searched_fractions = []

    def search_spy(rows, probes, width, k, reach, cells, slices):
        searched_fractions.append((2 * reach + 1) / cells)
        return original_search(rows, probes, width, k, reach, cells, slices)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, true_dimensions)) @ rng.normal(
        size=(true_dimensions, 32)
    )
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    queries = vectors.where("vec_id % 10 = 0")
    result = nearest_neighbours(vectors, queries, 10, trial_queries=60, block_rows=500)
    matches = group_by_query(result.collect())
    assert len(matches) == 400 and compute_recall(matches, matrix, 10) >= 0.9
    assert searched_fractions[0] <= most_searched


def test_search_window_is_independent_of_table_size_and_sample_fraction(
    spark, monkeypatch
):
    original_search = neighbours._search
    window_sizes = []

    def search_spy(rows, probes, width, k, reach, cells, slices):
        window_sizes.append((2 * reach + 1) / cells * rows.count())
        return original_search(rows, probes, width, k, reach, cells, slices)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(40_000, 3)) @ rng.normal(size=(3, 8))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    for num_rows in (4000, 40_000):
        vectors = create_vectors_df(spark, enumerate(matrix[:num_rows].tolist()))
        queries = vectors.where("vec_id < 500")
        result = nearest_neighbours(
            vectors, queries, 10, sample_rows=500, trial_queries=50
        )
        assert (
            compute_recall(group_by_query(result.collect()), matrix[:num_rows], 10)
            >= 0.9
        )
    assert window_sizes[1] < 2 * window_sizes[0] < 400


def test_recall_with_varying_norms_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(1500, 8)) * rng.lognormal(size=(1500, 1))).astype(
        np.float32
    )
    matrix[::3] = 9.0
    vectors = create_vectors_df(spark, enumerate(matrix.tolist()))
    matches = group_by_query(
        nearest_neighbours(vectors, vectors.where("vec_id % 5 = 0"), 5).collect()
    )
    assert len(matches) == 300 and compute_recall(matches, matrix, 5) >= 0.9


def test_handles_edge_cases_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0])]
    valid_rows += [(4, [-2.0, 0.0]), (4, [-3.0, 0.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [5.0, 5.0])]
    vectors = with_conflicting_columns(create_vectors_df(spark, rows)).selectExpr(
        "*", "1 cells", "2 score"
    )
    assert group_by_query(nearest_neighbours(vectors, vectors).collect()) == {
        1: [(2, 1.0), (3, 1.0), (4, -2.0)],
        2: [(1, 1.0), (3, 1.0), (4, -2.0)],
        3: [(1, 1.0), (2, 1.0), (4, -2.0)],
        4: [(1, -2.0), (2, -2.0), (3, -2.0)],
    }


def test_empty_or_single_row_input_returns_no_neighbours(spark):
    one_row_df = create_vectors_df(spark, [(1, [1.0])])
    for vectors, queries in [
        (one_row_df.limit(0), one_row_df),
        (one_row_df, one_row_df.limit(0)),
        (one_row_df, one_row_df),
    ]:
        assert nearest_neighbours(vectors, queries).collect() == []
