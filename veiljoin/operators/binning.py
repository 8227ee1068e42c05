"""Compute bin boundaries for an ordered column and count the rows in each bin.

Boundaries are short Python lists of inclusive *upper bounds*: a value belongs to the first bin
whose bound is greater than or equal to it, so equal values are never split across bins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.operators.ordering import number_rows
from veiljoin.storage.tables import create_literal_df

# Probability that an outcome independent of the column still produces more than one bin.
SIGNIFICANCE = 0.05


def filter_finite_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null, NaN or infinite."""
    return df.where((F.col(column) > -math.inf) & (F.col(column) < math.inf))


def equal_width_bins(df: DataFrame, column: str, bin_count: int) -> DataFrame:
    """Count the finite values in equal-width bins spanning their range, numbered from 0."""
    values = filter_finite_rows(df, column).select(
        F.col(column).cast("double").alias("value")
    )
    low, high = values.agg(F.min("value"), F.max("value")).first()
    intervals, bin_index = [], F.lit(0)
    if low is not None:
        width = (high - low) / bin_count
        intervals = [
            (n, low + n * width, low + (n + 1) * width) for n in range(bin_count)
        ]
        if width:
            bin_index = F.least(
                F.floor((F.col("value") - low) / width), F.lit(bin_count - 1)
            )
    bins = create_literal_df(
        df.sparkSession, intervals, "bin int, lower_bound double, upper_bound double"
    )
    counts = (
        values.select(bin_index.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(_row_count())
    )
    return bins.join(counts, "bin", "left").fillna({"row_count": 0})


def exact_depth_bounds(
    df: DataFrame, column: str, bin_count: int, *, unique: str
) -> list[Any]:
    """Return exact upper bounds of ``bin_count`` equal-depth bins; empty if there are no values.

    ``unique`` names a unique tiebreaker column, which spreads the sort of a hot value across tasks.
    """
    values = df.select(column, unique).where(F.isnotnull(column))
    numbered = number_rows(values, [column, unique], "_place")
    total = numbered.count()
    ranks = (
        [(n * total - 1) // bin_count for n in range(1, bin_count + 1)] if total else []
    )
    value_by_rank = dict(
        numbered.where(F.col("_place").isin(ranks)).select("_place", column).collect()
    )
    return [value_by_rank[rank] for rank in ranks]


def approx_depth_bounds(
    df: DataFrame, column: str, bin_count: int, *, rank_error: float = 0.0002
) -> list[float]:
    """Estimate equal-depth bounds with a one-pass quantile sketch; the last is the exact max."""
    quantiles = [n / bin_count for n in range(1, bin_count + 1)]
    sketch = F.percentile_approx(column, quantiles, math.ceil(1 / rank_error))
    bounds, max_value = df.agg(sketch, F.max(column)).first()
    return [] if max_value is None else [*bounds[:-1], max_value]


def bin_number(value: Column, bounds: Sequence[Any], first_bin: int = 1) -> Column:
    """Return the value's bin, numbered from ``first_bin``, by binary search in generated code."""
    if len(bounds) <= 1:
        return F.lit(first_bin)
    mid = len(bounds) // 2
    lower_bin = bin_number(value, bounds[:mid], first_bin)
    upper_bin = bin_number(value, bounds[mid:], first_bin + mid)
    return F.when(value <= bounds[mid - 1], lower_bin).otherwise(upper_bin)


def count_in_bins(
    df: DataFrame, column: str, bounds: Sequence[Any], **extra_counts: Column
) -> DataFrame:
    """Return ``bin``, ``upper_bound``, exact ``row_count`` and extra counts (0 for empty bins)."""
    schema = f"bin int, upper_bound {df.schema[column].dataType.simpleString()}"
    bins = create_literal_df(df.sparkSession, list(enumerate(bounds, start=1)), schema)
    counts = (
        df.where(F.isnotnull(column))
        .withColumn("bin", bin_number(F.col(column), bounds))
        .groupBy("bin")
        .agg(_row_count(), *[count.alias(name) for name, count in extra_counts.items()])
    )
    return bins.join(counts, "bin", "left").fillna(0, ["row_count", *extra_counts])


def _row_count() -> Column:
    return F.count("*").alias("row_count")


class _Interval(NamedTuple):
    upper_bound: float
    rows: int
    positives: int


def _chi_square(left: _Interval, right: _Interval) -> float:
    """Return the chi-square statistic comparing the outcome rates of two intervals."""
    total = left.rows + right.rows
    positives = left.positives + right.positives
    denominator = left.rows * right.rows * positives * (total - positives)
    determinant = left.positives * right.rows - right.positives * left.rows
    return total * determinant**2 / denominator if denominator else 0.0


def supervised_bounds(
    df: DataFrame,
    column: str,
    outcome: Column,
    *,
    max_bins: int = 10,
    start_bins: int = 100,
    significance: float = SIGNIFICANCE,
) -> list[float]:
    """Learn bin bounds from a boolean outcome using ChiMerge (Kerber, 1992).

    Spark counts the outcomes in ``start_bins`` equal-depth intervals. The most similar adjacent
    intervals in that fixed-size table are then merged until all differ significantly and at most
    ``max_bins`` remain. Merging could select any contiguous run of intervals, so ``significance``
    is Bonferroni-corrected for the number of such runs.
    """
    threshold = (
        NormalDist().inv_cdf(significance / (2 * math.comb(start_bins + 1, 2))) ** 2
    )
    initial_bounds = approx_depth_bounds(df, column, start_bins)
    counts = count_in_bins(
        df, column, sorted(set(initial_bounds)), positives=F.count_if(outcome)
    )
    intervals = sorted(_Interval(*row) for row in counts.drop("bin").collect())
    while len(intervals) > 1:
        score, idx = min(
            (_chi_square(*intervals[n : n + 2]), n) for n in range(len(intervals) - 1)
        )
        if score >= threshold and len(intervals) <= max_bins:
            break
        left, right = intervals[idx : idx + 2]
        intervals[idx : idx + 2] = [
            _Interval(
                right.upper_bound,
                left.rows + right.rows,
                left.positives + right.positives,
            )
        ]
    return [interval.upper_bound for interval in intervals]
