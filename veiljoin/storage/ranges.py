"""Fixed token ranges used to partition index files and prune scans.

Tokens are uniformly distributed, so splitting a shard on the next few token bits gives evenly sized
files without sampling. A token's *position* is its shard ID followed by the next 32 token bits.
The leading bits of the position give its range at any granularity, as well as its expected page.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.settings import MAX_TOKEN_BITS, IndexSettings

POSITION_BITS = 32


def required_bits(num_partitions: float) -> int:
    """Return the minimum number of bits needed to give each partition a distinct ID."""
    return max(math.ceil(num_partitions) - 1, 0).bit_length()


def _shard_prefix_len(settings: IndexSettings) -> int:
    """Return the number of leading hex digits in a token that encode its shard name."""
    return settings.prefix_len if settings.routing == "token" else 0


def position(settings: IndexSettings) -> Column:
    offset_sql = f"substring(hex(token), {_shard_prefix_len(settings) + 1}, {POSITION_BITS // 4})"
    return F.expr(f"bigint(conv(bucket || {offset_sql}, 16, 10))")


def token_range(settings: IndexSettings, bits: int) -> Column:
    """Return a token's global range ID, given ``2 ** bits`` ranges per shard.

    If ``bits`` is negative, each range spans multiple adjacent shards.
    """
    return F.shiftright(position(settings), POSITION_BITS - bits)


def repartition_by_token_range(
    df: DataFrame, settings: IndexSettings, task_bits: int
) -> DataFrame:
    """Split rows into ``2 ** task_bits`` partitions of whole adjacent shards or one range each."""
    if not task_bits:
        return df.coalesce(1)
    partition_id = token_range(settings, task_bits - 4 * settings.prefix_len)
    return df.repartitionById(1 << task_bits, partition_id.cast("int"))


def get_shards_for_positions(
    positions: np.ndarray, settings: IndexSettings
) -> set[str]:
    """Return the names of the shards containing the given positions."""
    return {
        f"{shard:0{settings.prefix_len}x}"
        for shard in np.unique(positions >> POSITION_BITS)
    }


def get_ranges_for_positions(positions: np.ndarray, bucket: str, bits: int) -> set[int]:
    """Return the `token_range` IDs of the positions in one shard. ``positions`` must be sorted."""
    shard = int(bucket, 16)
    start, stop = np.searchsorted(
        positions, [shard << POSITION_BITS, shard + 1 << POSITION_BITS]
    )
    return set((positions[start:stop] >> POSITION_BITS - bits).tolist())


def get_token_prefixes(
    positions: np.ndarray, settings: IndexSettings, bits: int
) -> np.ndarray:
    """Return the distinct token prefixes of the positions, given ``2 ** bits`` ranges per shard."""
    prefix_bits = 4 * _shard_prefix_len(settings) + bits
    return np.unique(positions >> POSITION_BITS - bits & (1 << prefix_bits) - 1)


def matches_token_prefixes(
    prefixes: np.ndarray, settings: IndexSettings, bits: int
) -> Column:
    """Build a predicate that matches ``token`` against any prefix from `get_token_prefixes`.

    Parquet evaluates it against each page's min/max statistics. It reveals no more about a token
    than the page access pattern does.
    """
    shift = MAX_TOKEN_BITS - 4 * _shard_prefix_len(settings) - bits
    width = settings.token_bits // 4

    def to_literal(value: int) -> str:
        return f"X'{format(value, '032x')[:width]}'"

    bounds = (
        (to_literal(p << shift), to_literal((p + 1 << shift) - 1))
        for p in prefixes.tolist()
    )
    return F.expr(
        " OR ".join(f"token >= {low} AND token <= {high}" for low, high in bounds)
    )
