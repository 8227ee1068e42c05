"""SimHash fingerprints of sliding word windows, and a multi-index join on Hamming distance.

Each fingerprint is split into four blocks. By the pigeonhole principle, two fingerprints within
the radius differ by at most a quarter of it in some block, so indexing one side's blocks and their
bit-flip variants finds every such pair with an equi-join. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.llm.tables import broadcast_if_small, store

MAX_RADIUS = 11
_BLOCKS, _BLOCK_BITS = 4, 16
_SHORT_WORD = 3


def word_hashes(text_col: str) -> Column:
    """Return ``words``: hashes of the case-folded alphanumeric words, negative for short ones."""
    # Null checks would double the generated fingerprint code, and the JVM would not compile it.
    casefolded = F.replace(
        F.lower(F.coalesce(text_col, F.lit(""))), F.lit("ß"), F.lit("ss")
    )
    words = F.array_remove(F.split(casefolded, r"[^\p{L}\p{N}]+"), "")

    def signed_hash(word: Column) -> Column:
        positive_hash = F.shiftrightunsigned(F.xxhash64(word), 1)
        is_long = F.octet_length(word) > _SHORT_WORD
        return F.when(is_long, positive_hash).otherwise(F.bitwise_not(positive_hash))

    return F.transform(words, signed_hash).alias("words")


class _BitSlicedCounter:
    """SQL builder for 64 parallel vote counters. Each long holds one bit of every counter.

    Votes are summed by full adders, at five bitwise operations per word. ``layers`` defines the
    longs as columns, with each layer depending only on earlier ones.
    """

    def __init__(self) -> None:
        self.layers: dict[int, list[str]] = defaultdict(list)
        self._depths: dict[str, int] = {}
        self._digits: dict[int, list[str]] = defaultdict(list)

    def _define(self, sql: str, *inputs: str) -> str:
        name = f"_votes{len(self._depths)}"
        self._depths[name] = max(
            (self._depths[source] + 1 for source in inputs), default=0
        )
        self.layers[self._depths[name]].append(f"{sql.format(*inputs)} AS {name}")
        return name

    def add(self, votes: Sequence[str]) -> None:
        self._digits[0] += map(self._define, votes)
        bit_pos = 0
        while len(pending := self._digits[bit_pos]) > 1:
            while len(pending) > 1:
                operands, pending[:] = pending[:3], pending[3:]
                carry = (
                    "({0} & {1}) | ({2} & ({0} | {1}))"
                    if len(operands) == 3
                    else "{0} & {1}"
                )
                pending.append(
                    self._define(" ^ ".join(["{}"] * len(operands)), *operands)
                )
                self._digits[bit_pos + 1].append(self._define(carry, *operands))
            bit_pos += 1

    def at_least(self, threshold: int) -> str:
        """Return SQL for the mask of bits with at least ``threshold`` votes so far."""
        mask_sql = None
        for bit_pos in range(max(self._digits) + 1):
            for digit in self._digits[bit_pos]:
                if threshold >> bit_pos & 1:
                    mask_sql = f"({digit} & {mask_sql})" if mask_sql else digit
                elif mask_sql:
                    mask_sql = f"({digit} | {mask_sql})"
        return mask_sql


def fingerprint_windows(
    df: DataFrame, sizes: Sequence[int], starts_sql: str
) -> DataFrame:
    """Replace ``words`` with the ``start``, ``size`` and ``fingerprint`` of each complete window.

    ``starts_sql`` is a SQL expression for an array of word offsets. ``sizes`` must be odd to avoid
    tied votes. Each size reuses the running vote totals of the previous one. Short words are so
    common that they would make all windows similar, so each votes as a bigram with the preceding
    word in the window.
    """
    passthrough_cols, counter, prev_size, stack_args = (
        [*df.drop("words").columns, "start"],
        _BitSlicedCounter(),
        0,
        [],
    )
    for size in sorted(sizes):
        counter.add(
            [
                f"voters[start + {n}]" if n else "words[start]"
                for n in range(prev_size, size)
            ]
        )
        stack_args += [
            *passthrough_cols,
            str(size),
            counter.at_least(size // 2 + 1),
            "size(words) - start",
        ]
        prev_size = size
    voters_sql = "transform(words, (w, i) -> coalesce(w ^ (w >> 63 & get(words, i - 1) << 1), 0))"
    df = df.selectExpr(
        "*", f"concat({voters_sql}, array_repeat(0L, {prev_size})) AS voters"
    )
    df = df.selectExpr("*", f"explode({starts_sql}) AS start")
    for layer in counter.layers.values():
        df = df.selectExpr("*", *layer)
    # Passing every column through the generator makes Spark emit downstream code in its own method.
    stack_expr = F.expr(f"stack({len(sizes)}, {', '.join(stack_args)})")
    stacked = df.select(
        stack_expr.alias(*passthrough_cols, "size", "fingerprint", "room")
    )
    return stacked.where("size <= room").drop("room")


def _with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode each fingerprint into ``block`` join keys tagged with block index and window size."""
    bits_sql = f"fingerprint >> number * {_BLOCK_BITS} & {(1 << _BLOCK_BITS) - 1}"
    block_key = F.expr(f"(size * {_BLOCKS} + number) << {_BLOCK_BITS} | {bits_sql}")
    exploded = windows.withColumn("number", F.explode(F.lit(list(range(_BLOCKS)))))
    return exploded.withColumn("block", block_key).drop("number")


def find_similar_windows(
    windows: DataFrame, queries: DataFrame, radius: int
) -> DataFrame:
    """Join each window to every query fingerprint of the same size within the Hamming radius.

    A pair is returned once per matching block, so the result can contain duplicates.
    """
    flip_positions = (
        c
        for n in range(radius // _BLOCKS + 1)
        for c in combinations(range(_BLOCK_BITS), n)
    )
    flip_masks = F.lit([sum(1 << bit for bit in bits) for bits in flip_positions])
    block_index = store(
        _with_block_keys(queries.select("size", "fingerprint").distinct())
        .withColumn("flip", F.explode(flip_masks))
        .groupBy(F.expr("block ^ flip AS block"))
        .agg(F.collect_list("fingerprint").alias("wanted")),
        "block-index",
    )
    # The probe side is every window in the corpus, which justifies a larger broadcast than usual.
    return (
        _with_block_keys(windows)
        .join(broadcast_if_small(block_index, allowance=16, wanted=8), "block")
        .withColumn("wanted", F.explode("wanted"))
        .where(f"bit_count(fingerprint ^ wanted) <= {radius}")
        .drop("block")
    )
