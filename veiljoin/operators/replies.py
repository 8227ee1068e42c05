"""Merge partial responses into one result per probe.

A sender that partitions its set responds in parts, and each item belongs to only one of them.
Multiple hits for a probe are therefore a *conflict*: either a false positive or a sender error.

A *package* is one partial response to a whole query: ``slots`` contains ``(found, label)`` for
each of the query's ``probe_count`` positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.operators.records import filter_and_quarantine

_SKIP_REASON = """CASE WHEN slots IS NULL THEN 'no_slots'
                       WHEN size(slots) != probe_count THEN 'wrong_slot_count' END"""
_HITS = """filter(
    transform(slots, (slot, at) -> if(slot.found, struct(at AS position, slot.label), NULL)),
    hit -> hit IS NOT NULL)"""


def condense_packages(packages: DataFrame) -> DataFrame:
    """Replace ``slots`` with a ``usable`` flag and sparse ``hits`` to avoid shuffling misses."""
    flagged_df = packages.withColumn("usable", F.isnull(F.expr(_SKIP_REASON)))
    return flagged_df.withColumn("hits", F.expr(f"if(usable, {_HITS}, NULL)")).drop(
        "slots"
    )


def _with_match_status(df: DataFrame, keys: Sequence[str], strict: bool) -> DataFrame:
    on_conflict = (
        "raise_error('a probe matched in more than one part')"
        if strict
        else "'conflict'"
    )
    return df.selectExpr(
        *keys,
        "hit_count",
        f"CASE hit_count WHEN 0 THEN 'miss' WHEN 1 THEN 'match' ELSE {on_conflict} END AS status",
        "if(status = 'match', label, NULL) AS label",
    )


def merge_packages(
    packages: DataFrame, *, strict: bool = False, skipped_path: str | None = None
) -> DataFrame:
    """Return ``hit_count``, ``status`` and ``label`` for each ``query_id`` and ``position``.

    Duplicate packages are counted once. Packages with missing slots or the wrong slot count are
    skipped and written to ``skipped_path`` if given. In strict mode, a conflict fails the job.
    """
    valid_df = condense_packages(
        filter_and_quarantine(packages, F.expr(_SKIP_REASON), skipped_path)
    )
    keys = ["query_id", "position"]
    hits = (
        valid_df.select("package_id", "query_id", F.inline("hits"))
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("hit_count"), F.max("label").alias("label"))
    )
    sizes = (
        valid_df.groupBy("query_id")
        .agg(F.max("probe_count").alias("size"))
        .where("size > 0")
    )
    positions = sizes.selectExpr(
        "query_id", "explode(sequence(0, size - 1)) AS position"
    )
    return _with_match_status(
        positions.join(hits, keys, "left").fillna({"hit_count": 0}), keys, strict
    )


def merge_answers(
    partial_results: Sequence[DataFrame], keys: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Merge the ``found`` and ``label`` results from multiple indexes for the same probes."""
    union_df = reduce(DataFrame.unionByName, partial_results)
    label = (
        "max(if(found, label, NULL))"
        if "label" in union_df.columns
        else "CAST(NULL AS STRING)"
    )
    merged_df = union_df.groupBy(*keys).agg(
        F.count_if("found").alias("hit_count"), F.expr(label).alias("label")
    )
    return _with_match_status(merged_df, keys, strict)
