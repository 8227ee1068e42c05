"""Candidate filters for an exact Jaccard self-join, implemented as DataFrame operations.

Prefix filtering sorts tokens by ascending frequency and requires similar sets to share a token in
their prefixes. Candidates then go through length, positional and parity bitmap filters. Any fixed
token order finds every matching pair; putting rare tokens first only reduces the cost.

In logs and tabular text, even a line's rarest tokens appear in many other prefixes, causing skew.
Similar sets also share a second token within the prefix extended by one position, so these sets
are joined on token pairs instead.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.llm.tables import store

TOKEN_BITS = 55
# Token frequencies are tracked in hashed counters, sent to every task as one byte per counter.
TOKENS_PER_COUNTER = 256
MIN_COUNTERS, MAX_COUNTERS = 1 << 14, 1 << 22
_LANE_BITS, _LANES = 3, 8
LEVELS_PER_DOUBLING, TOP_LEVEL = 3, 127
_LOWEST_RANK = -128
# A token is skewed if it appears in more than MAX_CROWD prefixes, estimated by sampling one in
# CROWD_SAMPLE_STEP sets. Estimation errors affect performance, not correctness.
MAX_CROWD, CROWD_SAMPLE_STEP = 1024, 64
# Larger sets would generate too many token pairs, so they join on single tokens even when skewed.
MAX_PAIRED_SIZE = 40
# Maximum number of sets per prefix token that a single task compares during candidate filtering.
MAX_SCREENED = 1 << 16


class SimilarityBounds(NamedTuple):
    """Bounds implied by a Jaccard threshold, with a small floating-point tolerance.

    Attributes:
        length: Minimum ratio of the smaller set size to the larger.
        overlap: Minimum number of shared tokens, as a fraction of the sum of both sizes.
        difference: Maximum number of unshared tokens, as a fraction of the sum of both sizes.
            Each unshared token flips one parity bit.
    """

    length: float
    overlap: float
    difference: float

    @classmethod
    def of(cls, threshold: Fraction) -> SimilarityBounds:
        t = float(threshold) - 1e-9
        return cls(t, t / (1 + t), (1 - t) / (1 + t))


def token_id(word: Column) -> Column:
    """Hash a token to 55 bits, reserving the high bits for its frequency rank."""
    return F.shiftrightunsigned(F.xxhash64(word), 64 - TOKEN_BITS)


def count_to_rank(count: float) -> int:
    """Quantize a count to a log-scale signed byte, reserving the lowest bit for the skew flag."""
    return (
        2 * min(int(LEVELS_PER_DOUBLING * math.log2(count + 1)), TOP_LEVEL)
        + _LOWEST_RANK
    )


def plan_token_counting(sets: DataFrame) -> tuple[int, int, DataFrame]:
    """Return the token count, the number of counters, and token arrays coalesced for counting."""
    tokens = sets.agg(F.sum("size")).first()[0] or 0
    counters = 1 << (tokens // TOKENS_PER_COUNTER).bit_length()
    counters = min(max(counters, MIN_COUNTERS), MAX_COUNTERS)
    # Every task shuffles all its counters, so each should process many tokens per counter.
    num_partitions = max(
        sets.sparkSession.sparkContext.defaultParallelism, tokens // (64 * counters)
    )
    return tokens, counters, sets.select("tokens").coalesce(num_partitions)


def may_match(threshold: Fraction) -> Column:
    """Build the parity, length and positional filter predicate for prefix rows ``a`` and ``b``.

    Similar sets always satisfy it at their first shared token.
    """
    bounds = SimilarityBounds.of(threshold)
    parity_distance = " + ".join(
        f"double(bit_count(a.parity_{i} ^ b.parity_{i}))" for i in (0, 1)
    )
    return F.expr(f"""{parity_distance} <= (a.size + b.size) * {bounds.difference}D
            AND least(a.size, b.size) >= greatest(a.size, b.size) * {bounds.length}D
            AND least(a.rest, b.rest) >= (a.size + b.size) * {bounds.overlap}D""")


def _compute_frequency_ranks(sets: DataFrame, counters: int) -> DataFrame:
    """Return each hashed ``counter`` with the ``rank`` of its token count (see `count_to_rank`).

    Adjacent counters are aggregated in one row to keep the aggregation hash table small.
    """
    counter = F.col("token").bitwiseAND(counters - 1)
    # Seed every counter with one occurrence so that none is missing. Exploding after the union
    # keeps the counting in a single codegen loop, without buffering a row per token.
    seed_rows = sets.sparkSession.range(counters, numPartitions=1).selectExpr(
        "array(id)"
    )
    occurrences = sets.union(seed_rows).selectExpr("explode(tokens) AS token")
    level_sql = f"least(bigint({LEVELS_PER_DOUBLING} * log2(seen)), {TOP_LEVEL})"
    lane_counts = (
        F.count_if(counter.bitwiseAND(_LANES - 1) == lane) for lane in range(_LANES)
    )
    return (
        occurrences.groupBy(F.shiftright(counter, _LANE_BITS).alias("row"))
        .agg(F.array(*lane_counts).alias("lanes"))
        .selectExpr("row", "posexplode(lanes) AS (lane, seen)")
        .selectExpr(
            f"row * {_LANES} + lane AS counter",
            f"2 * {level_sql} + {_LOWEST_RANK} AS rank",
        )
    )


def _build_prefixes(
    sets: DataFrame, ranks: DataFrame, threshold: Fraction, tokens: int, counters: int
) -> DataFrame:
    """Explode each set's prefix of ``length`` tokens into ``position`` and ``token`` rows.

    Each token carries its counter's ``rank`` in its high bits; an odd rank marks a skewed token.
    ``head`` is the prefix extended by one token.
    """
    p, q = threshold.as_integer_ratio()
    packed_ranks = "sort_array(collect_list(shiftleft(counter, 8) | (rank & 255)))"
    # This lookup table is read for every token, so store it as bytes to keep it in the CPU cache.
    rank_lookup = ranks.selectExpr(
        f"transform({packed_ranks}, n -> tinyint(n << 56 >> 56))"
    )
    ranked_token = (
        f"coalesce((bigint(ranks[t & {counters - 1}L]) << {TOKEN_BITS}) | t, 0)"
    )
    # The sentinel sorts between the rare and common tokens, which get separate parity bitmaps.
    sentinel = f"{count_to_rank(32 * tokens / counters) << TOKEN_BITS}L"
    parity_template = "coalesce(aggregate({}, 0L, (bits, t) -> bits ^ shiftleft(1L, int(t >> 32))), 0)"
    return (
        sets.withColumn("ranks", rank_lookup.scalar())
        .selectExpr(
            "id",
            "coalesce(double(size), 0) AS size",
            f"int(bigint(size) * {q - p} div {q}) + 1 AS length",
            f"sort_array(concat(transform(tokens, t -> {ranked_token}), array({sentinel}))) AS ordered",
            f"int(array_position(ordered, {sentinel})) AS rare",
        )
        .selectExpr(
            *("id", "size", "length"),
            parity_template.format("slice(ordered, 1, rare)") + " AS parity_0",
            parity_template.format("slice(ordered, rare + 1, int(size))")
            + " AS parity_1",
            f"array_remove(slice(ordered, 1, length + 2), {sentinel}) AS head",
        )
        .selectExpr("*", "posexplode(slice(head, 1, length)) AS (position, token)")
    )


def _with_join_keys(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace a small set's skewed ``token`` with one pair key per later token in ``head``.

    A set also keeps the single-token key if it could match a set too large to use pair keys. If a
    set is so small that one shared token is enough to match, its ``head`` has no extra token, and
    the resulting null is used as the second element of the pair.
    """
    keeps_single_token = f"int(size > {math.floor(MAX_PAIRED_SIZE * threshold)})"
    uses_pair_keys = f"bit_get(token, {TOKEN_BITS}) = 1 AND size <= {MAX_PAIRED_SIZE}"
    second_positions = f"IF({uses_pair_keys}, sequence(position + 1 - {keeps_single_token}, length), NULL)"
    pair_key = (
        f"token ^ shiftrightunsigned(xxhash64(get(head, second)), {64 - TOKEN_BITS})"
    )
    return prefixes.withColumn(
        "second", F.expr(f"explode_outer({second_positions})")
    ).selectExpr(
        "id",
        f"IF(second > position, {pair_key}, token) AS token",
        "size",
        "size - greatest(position, second - 1) AS rest",
        *("parity_0", "parity_1"),
    )


def filter_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return prefix rows that pass the filters against another set, without materializing pairs.

    Each row has the set's ``id``, ``size``, ``parity_0`` and ``parity_1``, the join key ``token``
    (a prefix token or token pair), and ``rest``, the number of tokens that can still overlap. Rows
    with very frequent tokens (hot keys) always pass.
    """
    tokens, counters, token_arrays = plan_token_counting(sets)
    base_ranks = store(_compute_frequency_ranks(token_arrays, counters), "levels")
    build_prefixes = partial(
        _build_prefixes, threshold=threshold, tokens=tokens, counters=counters
    )
    # The lowest ids are stored in separate files, so sampling them avoids a full scan.
    set_count, max_id = sets.agg(F.count("*"), F.max("id")).first()
    sample = sets.where(F.col("id") <= (max_id or 0) // CROWD_SAMPLE_STEP)
    skew_threshold = MAX_CROWD * sample.count() / max(set_count, 1)
    sampled_tokens = build_prefixes(sample, base_ranks).selectExpr(
        f"token & {counters - 1}", "0", "1"
    )
    counter_stats = (
        base_ranks.withColumn("crowd", F.lit(0))
        .union(sampled_tokens)
        .groupBy("counter")
        .agg(F.sum("rank").alias("rank"), F.sum("crowd").alias("crowd"))
    )
    # A skewed token sorts after the others in its frequency level. If that would just shift the
    # skew onto them, flag the whole level.
    level_stats = F.broadcast(
        counter_stats.groupBy("rank").agg(F.avg("crowd").alias("usual"))
    )
    ranks = counter_stats.join(level_stats, "rank").selectExpr(
        "counter", f"rank + bigint(greatest(crowd, usual) > {skew_threshold}) AS rank"
    )

    def is_hot_key(token_col: str) -> Column:
        rank = F.shiftright(token_col, TOKEN_BITS)
        return (rank > count_to_rank(MAX_SCREENED)) & (rank.bitwiseAND(1) == 1)

    token = F.col("token")
    salted_token = F.when(is_hot_key("token"), token.bitwiseXOR(F.col("id"))).otherwise(
        token
    )
    rows = _with_join_keys(build_prefixes(sets, ranks), threshold).withColumn(
        "token", salted_token
    )
    key_condition = F.expr("a.token = b.token") & (
        F.expr("a.id <> b.id") | is_hot_key("a.token")
    )
    candidates = rows.alias("a").join(
        rows.alias("b"), may_match(threshold) & key_condition, "left_semi"
    )
    # XOR is its own inverse, so applying the salt again restores the token.
    return candidates.withColumn("token", salted_token)
