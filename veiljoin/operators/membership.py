"""A persistent approximate membership filter that supports deletion and has no false negatives.

An item hashes to a *slot*: one of ``cell_count`` cells and a short tag within it. The filter stores
a count per slot, so removing an item does not affect others that collide with it. Additions and
removals append signed counts without rewriting existing files. Sorted and compressed, slots take
a few bytes per member and reveal neither items nor their digests.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.operators.records import distinct_items, filter_nonempty_items
from veiljoin.session import tuned_session
from veiljoin.storage import manifests
from veiljoin.storage.tables import materialize, write_table

TAGS_PER_CELL = 4
DEFAULT_TAG_BITS = 12
# Broadcast up to this many 8-byte slots, so a large table can be filtered without a shuffle.
BROADCAST_SLOTS = 4_000_000
# Once there are this many segments, the next change compacts them into one.
MAX_SEGMENTS = 32

_KIND = "membership filter"
_CELL_BITS_PER_RUN = 10


@dataclass(frozen=True)
class MembershipFilter:
    """An immutable version of a stored filter. Updates return a new one; this stays readable."""

    spark: SparkSession = field(repr=False)
    path: str
    cell_count: int
    tag_bits: int
    version: int = 0
    member_count: int = 0
    segments: Sequence[str] = ()

    @classmethod
    def build(
        cls,
        items: DataFrame,
        path: str,
        *,
        expected_items: int | None = None,
        tag_bits: int = DEFAULT_TAG_BITS,
    ) -> MembershipFilter:
        """Build a filter of the distinct items, sized for ``expected_items`` or an estimate."""
        spark = items.sparkSession
        if not 1 <= tag_bits <= 24:
            raise ValueError("tag_bits must be between 1 and 24")
        if manifests.list_versions(spark, path):
            raise FileExistsError(f"{path} already holds a filter")
        if expected_items is None:
            expected_items = estimate_distinct_items(items)
        cell_count = max(1, math.ceil(expected_items / TAGS_PER_CELL))
        return cls(spark, str(path), cell_count, tag_bits).add(items, members=None)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> MembershipFilter:
        return cls(spark, str(path), **manifests.read(spark, path, _KIND))

    @property
    def slot_count(self) -> int:
        return self.cell_count << self.tag_bits

    @property
    def false_positive_rate(self) -> float:
        return -math.expm1(-self.member_count / self.slot_count)

    def add(self, items: DataFrame, members: DataFrame | None) -> MembershipFilter:
        """Add the distinct items that are not already in ``members``.

        The filter cannot distinguish a member from a false positive, so possible matches are
        checked against ``members``. Pass ``None`` if all items are known to be new, such as the
        ``inserted`` outcomes of an index update.
        """
        if members is None:
            return self._count(distinct_items(items), +1)
        return self._count(self.confirm(items, members).where("NOT found"), +1)

    def remove(self, items: DataFrame, members: DataFrame) -> MembershipFilter:
        """Delete the distinct items that are in ``members``.

        The exact check is needed because deleting a false positive could clear a member's slot.
        """
        return self._count(self.confirm(items, members).where("found"), -1)

    def test(self, items: DataFrame) -> DataFrame:
        """Return ``item`` and ``maybe`` for each distinct item, using only the stored filter."""
        probes = materialize(
            distinct_items(items).withColumn("slot", self._slot()), "slots"
        )
        counts = _prefilter_by_slots(self._stored(), probes)
        totals = counts.groupBy("slot").agg(F.sum("members").alias("members"))
        joined_df = probes.join(totals, "slot", "left")
        return joined_df.selectExpr("item", "coalesce(members > 0, false) AS maybe")

    def confirm(self, items: DataFrame, members: DataFrame) -> DataFrame:
        """Return ``item``, ``candidate`` (filter match) and ``found`` (verified in ``members``)."""
        tested_df = materialize(
            self.test(items).withColumnRenamed("maybe", "candidate"), "tested"
        )
        candidates = tested_df.where("candidate").withColumn("slot", self._slot())
        prefiltered_df = _prefilter_by_slots(
            filter_nonempty_items(members).withColumn("slot", self._slot()), candidates
        )
        member_items = (
            prefiltered_df.select("item").distinct().withColumn("found", F.lit(True))
        )
        checked_df = (
            candidates.drop("slot")
            .join(member_items, "item", "left")
            .fillna({"found": False})
        )
        return checked_df.unionByName(
            tested_df.where("NOT candidate").withColumn("found", F.lit(False))
        )

    def _slot(self) -> Column:
        return F.expr(f"pmod(xxhash64(item), {self.slot_count}L)")

    def _stored(self) -> DataFrame:
        segment_paths = [f"{self.path}/data/{segment}" for segment in self.segments]
        with tuned_session(self.spark):
            return self.spark.read.schema("slot long, members int").parquet(
                *segment_paths
            )

    def _count(self, items: DataFrame, sign: int) -> MembershipFilter:
        changes = items.select(self._slot().alias("slot"), F.lit(sign).alias("members"))
        if len(self.segments) < MAX_SEGMENTS:
            return self._append(changes)
        return replace(self, member_count=0, segments=())._append(
            changes.union(self._stored())
        )

    def _append(self, changes: DataFrame) -> MembershipFilter:
        segment = manifests.generate_segment_name(self.version + 1)
        # Keep each range of adjacent cells in one file, so the gaps between slots stay small.
        counts = (
            changes.withColumn(
                "run", F.shiftright("slot", self.tag_bits + _CELL_BITS_PER_RUN)
            )
            .repartition("run")
            .groupBy("run", "slot")
            .agg(F.sum("members").cast("int").alias("members"))
            .where("members != 0")
            .drop("run")
            .sortWithinPartitions("slot")
        )
        # Parquet v2 encodings would be smaller, but that setting leaks into other writes running
        # in the same JVM, and Spark then misreads their binary columns.
        segment_df = write_table(
            counts, f"{self.path}/data/{segment}", compression="zstd"
        )
        state = {
            "cell_count": self.cell_count,
            "tag_bits": self.tag_bits,
            "member_count": self.member_count
            + (segment_df.agg(F.sum("members")).first()[0] or 0),
            "segments": [*self.segments, segment],
        }
        manifests.commit(self.spark, self.path, _KIND, self.version + 1, **state)
        return replace(self, version=self.version + 1, **state)


def estimate_distinct_items(rows: DataFrame) -> int:
    """Estimate the number of distinct items in a single pass, without shuffling the rows."""
    return filter_nonempty_items(rows).agg(F.approx_count_distinct("item")).first()[0]


def _prefilter_by_slots(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join on the ``wanted`` slots if broadcastable; otherwise rely on the caller's join."""
    if wanted.count() > BROADCAST_SLOTS:
        return rows
    return rows.join(F.broadcast(wanted.select("slot")), "slot", "left_semi")
