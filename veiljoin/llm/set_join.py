"""An exact Jaccard self-join that finds sets similar to an earlier set.

Filters prune most sets, and only the remaining candidate pairs are verified. Each set needs just
one earlier match, which avoids an all-pairs comparison within large groups of similar sets. Sets
are first compared with a few candidates from their group, and only those still unmatched are
compared with the rest.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.llm import set_filters
from veiljoin.llm.tables import broadcast_if_small, is_broadcastable, store

# Cumulative number of candidates tried per token after each pass. The final pass has no limit.
CANDIDATE_LIMITS = (8, 512, 1 << 21)
ROWS_PER_SALT = 4096


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct ``id`` values of materialized pairs that meet the Jaccard threshold.

    If ``pairs`` is small enough to broadcast, only the sets it references are shuffled.
    """
    p, q = threshold.as_integer_ratio()
    partner_sets = sets.selectExpr("id AS partner", "tokens AS others")
    if is_broadcastable(pairs):
        partner_sets = partner_sets.join(
            F.broadcast(pairs.select("partner")), "partner", "left_semi"
        )
        pairs = F.broadcast(pairs)
    return (
        pairs.join(sets.select("id", "tokens"), "id")
        .join(partner_sets.hint("merge"), "partner")
        .where(
            f"size(array_intersect(tokens, others)) * {p + q}L"
            f" >= (size(tokens) + size(others)) * {p}L"
        )
        .select("id")
        .distinct()
    )


def _salt_skewed_keys(
    large_df: DataFrame, small_df: DataFrame, count_sql: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the large side of a join and replicate the small side across all salt values.

    ``count_sql`` is a SQL expression for the number of rows per join key.
    """
    num_salts = f"ceil({count_sql} / {ROWS_PER_SALT})"
    salted_df = large_df.withColumn("slice", F.expr(f"pmod(xxhash64(id), {num_salts})"))
    return salted_df, small_df.withColumn(
        "slice", F.expr(f"explode(sequence(0L, {num_salts} - 1))")
    )


def find_near_duplicate_ids(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``id`` of each set with Jaccard similarity >= ``threshold`` to an earlier set.

    ``sets`` must be a materialized table with a unique ``id`` below ``2 ** 55``, a unique sort key
    ``place``, ``tokens`` (a non-empty array of distinct `token_id` values) and its ``size``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    candidates = store(set_filters.filter_candidates(sets, exact_threshold), "screened")
    candidate_ids = broadcast_if_small(
        store(candidates.select("id").distinct(), "involved")
    )
    sets = store(sets.join(candidate_ids, "id", "left_semi"), "sets")

    # A set has the same relative position in the probe order of every token group it belongs to.
    group_sizes = store(
        candidates.groupBy("token").agg(F.count("*").alias("crowd")), "crowds"
    )
    probe_order = F.expr("(xxhash64(place) / pow(2, 64) + 0.5) * (crowd - 1)")
    with_sort_key = candidates.join(
        broadcast_if_small(sets.select("id", "place")), "id"
    )
    with_group_size = with_sort_key.join(broadcast_if_small(group_sizes), "token")
    entries = store(with_group_size.withColumn("turn", probe_order), "entries")

    max_group_size = entries.agg(F.max("crowd")).first()[0] or 0
    matched_ids = sets.select("id").limit(0)
    for start, end in pairwise(
        [0, *(n for n in CANDIDATE_LIMITS if n < max_group_size), max_group_size]
    ):
        pending = entries.where(f"crowd > {start}")
        unmatched = pending.join(broadcast_if_small(matched_ids), "id", "left_anti")
        partners = pending.where(f"turn >= {start} AND turn < {end}")
        if end <= ROWS_PER_SALT:
            a, b = _salt_skewed_keys(unmatched, partners, "crowd")
        else:
            b, a = _salt_skewed_keys(partners, unmatched, f"least(crowd, {end})")
        join_condition = F.expr(
            "a.token = b.token AND a.slice = b.slice AND b.place < a.place"
        )
        pairs = a.alias("a").join(
            b.alias("b"), set_filters.may_match(exact_threshold) & join_condition
        )
        pairs = store(pairs.selectExpr("a.id", "b.id AS partner").distinct(), "pairs")
        if not pairs.isEmpty():
            matched_ids = matched_ids.union(
                store(_verify_pairs(pairs, sets, exact_threshold), "matched")
            )
    return matched_ids
