"""Public index settings that the sender and receiver must agree on."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from veiljoin.storage import paths

MAX_LABEL_WIDTH = 1024
MIN_TOKEN_BITS = 80
MAX_TOKEN_BITS = 128
MAX_PREFIX_LEN = 4
ROUTINGS = ("token", "digest")


def validate_prefix_len(prefix_len: int) -> int:
    """Validate the prefix length. The 65,536-bucket limit bounds every per-bucket summary."""
    if not 1 <= prefix_len <= MAX_PREFIX_LEN:
        raise ValueError(f"prefix_len must be between 1 and {MAX_PREFIX_LEN}")
    return prefix_len


@dataclass(frozen=True)
class IndexSettings:
    """Storage settings for an index.

    Attributes:
        label_width: Bytes per label; 0 makes the index an unlabeled set of items.
        token_bits: Number of leading token bits to store. Fewer bits reduce the index size but
            increase the false positive rate.
        routing: Shard key. ``token`` leaks no information. ``digest`` uses the item's public
            digest, so a shard can be selected or rebuilt without a token, but anyone with the
            index can see which digest buckets are empty.
        prefix_len: Hex digits in a shard's name, and the number of token digits a receiver reveals
            when fetching a shard. Large shards span multiple files. Use `reshard` to change it.
        compressed: Whether the Parquet files are compressed.
    """

    label_width: int = 0
    token_bits: int = MAX_TOKEN_BITS
    routing: str = "token"
    prefix_len: int = 1
    compressed: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.label_width <= MAX_LABEL_WIDTH:
            raise ValueError(
                f"label_width must be between 0 and {MAX_LABEL_WIDTH} bytes"
            )
        if (
            not MIN_TOKEN_BITS <= self.token_bits <= MAX_TOKEN_BITS
            or self.token_bits % 8
        ):
            raise ValueError(
                f"token_bits must be a multiple of 8 from {MIN_TOKEN_BITS} to {MAX_TOKEN_BITS}"
            )
        if self.routing not in ROUTINGS:
            raise ValueError(f"routing must be one of {ROUTINGS}")
        validate_prefix_len(self.prefix_len)

    @property
    def labeled(self) -> bool:
        return self.label_width > 0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IndexSettings:
        """Read settings from a JSON file whose keys match the attribute names."""
        values = json.loads(paths.read_text(spark, path))
        unknown_keys = set(values) - {setting.name for setting in fields(cls)}
        if unknown_keys:
            raise ValueError(f"unknown settings in {path}: {sorted(unknown_keys)}")
        return cls(**values)
