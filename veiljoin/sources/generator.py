"""Synthetic sender and receiver datasets of any size, with an exact, configurable overlap.

Every value is derived from the seed and the row number, so generation needs no shuffle and task
retries are deterministic.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.operators.ordering import number_rows
from veiljoin.session import run_in_parallel
from veiljoin.sources.keyed_lines import parse_keyed_lines
from veiljoin.sources.text import read_lines

ALPHABET = string.ascii_letters
ROWS_PER_FILE = 2_000_000

_SERIAL_LETTERS = 8
_MIXING_STEPS = 4
# A Base64-encoded SHA-512 digest has about 69 letters; the chance of fewer than 32 is below 1e-18.
_LETTERS_PER_HASH = 32
_HEADERS = ("item,label", "item")


@dataclass(frozen=True)
class TrialSets:
    """Specification of the synthetic datasets. The sender is unlabeled if ``label_length`` is 0."""

    sender_size: int
    receiver_size: int
    overlap: int
    label_length: int = 0
    item_length: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.overlap <= min(self.sender_size, self.receiver_size):
            raise ValueError("the overlap must lie between 0 and the smaller size")
        if self.label_length < 0 or self.item_length <= len("item"):
            raise ValueError(
                "items need at least 5 letters, to be told from the header"
            )
        if self.sender_size + self.receiver_size > len(ALPHABET) ** (
            2 * self._half_letters
        ):
            raise ValueError(
                f"there are too few distinct items of {self.item_length} letters"
            )

    @property
    def _half_letters(self) -> int:
        return min(self.item_length, _SERIAL_LETTERS) // 2

    def sender(self, spark: SparkSession) -> DataFrame:
        """Generate the sender's ``item`` column and, if labeled, its ``label`` column."""
        df = self._with_items(
            _generate_range(spark, self.sender_size).withColumn("serial", F.col("id"))
        )
        label_exprs = [f"{self._letters('label', self.label_length)} AS label"]
        return df.selectExpr("item", *(label_exprs if self.label_length else []))

    def receiver(self, spark: SparkSession) -> DataFrame:
        """Generate the receiver's ``item`` column, spacing shared items evenly in both datasets."""
        receiver_step = max(1, self.receiver_size // max(1, self.overlap))
        sender_step = self.sender_size // max(1, self.overlap)
        is_shared = (
            f"id % {receiver_step} = 0 AND id DIV {receiver_step} < {self.overlap}"
        )
        serial = f"if({is_shared}, id DIV {receiver_step} * {sender_step}, {self.sender_size} + id)"
        df = _generate_range(spark, self.receiver_size).withColumn(
            "serial", F.expr(serial)
        )
        return self._with_items(df).select("item")

    def _letters(self, salt: str, length: int) -> str:
        hashes = [
            f"base64(unhex(sha2(concat('{self.seed}:{salt}:{n}:', serial), 512)))"
            for n in range(math.ceil(length / _LETTERS_PER_HASH))
        ]
        return f"left(regexp_replace(concat({', '.join(hashes)}), '[^A-Za-z]', ''), {length})"

    def _with_items(self, df: DataFrame) -> DataFrame:
        """Add ``item``, prefixed with a Feistel permutation of ``serial`` to ensure uniqueness."""
        base, digits = len(ALPHABET), self._half_letters
        modulus = base**digits
        df = df.selectExpr(
            "serial", f"serial DIV {modulus} AS high", f"serial % {modulus} AS low"
        )
        for round_no in range(_MIXING_STEPS):
            round_hash = f"pmod(xxhash64({self.seed}L, {round_no}, low), {modulus})"
            df = df.selectExpr(
                "serial", f"(high + {round_hash}) % {modulus} AS mixed", "low"
            )
            df = df.selectExpr("serial", "low AS high", "mixed AS low")
        prefix_exprs = [
            f"substring('{ALPHABET}', CAST({half} DIV {base**position} % {base} AS INT) + 1, 1)"
            for half in ("high", "low")
            for position in range(digits)
        ]
        suffix_expr = self._letters("item", self.item_length - 2 * digits)
        return df.selectExpr(
            "serial", f"concat({', '.join(prefix_exprs)}, {suffix_expr}) AS item"
        )


def _generate_range(spark: SparkSession, row_count: int) -> DataFrame:
    file_count = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_FILE)
    )
    return spark.range(0, row_count, numPartitions=file_count)


def write_trial_sets(spark: SparkSession, datasets: TrialSets, folder: str) -> None:
    """Write both datasets as CSV: the sender with a header, the receiver without."""
    run_in_parallel(
        spark,
        lambda: datasets.sender(spark).write.csv(f"{folder}/side=sender", header=True),
        lambda: datasets.receiver(spark).write.csv(f"{folder}/side=receiver"),
    )


def read_trial_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Read both datasets as ``side``, ``row_no`` (0-based, file order), ``item`` and ``label``."""

    def read_side(side: str) -> DataFrame:
        lines_df = read_lines(spark, f"{folder}/side={side}", placed=True)
        records_df = lines_df.where(~F.col("line").isin(*_HEADERS))
        numbered_df = number_rows(records_df, ["file", "split", "counter"], "row_no")
        return parse_keyed_lines(numbered_df).selectExpr(
            f"'{side}' AS side", "row_no", "item", "nullif(label, '') AS label"
        )

    sender_df, receiver_df = run_in_parallel(
        spark, lambda: read_side("sender"), lambda: read_side("receiver")
    )
    return sender_df.unionByName(receiver_df)
