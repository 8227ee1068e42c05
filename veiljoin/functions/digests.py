"""Public, unkeyed item hashes and the bucket names derived from them."""

from __future__ import annotations

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DIGEST_BYTES = 16
DIGEST_DIGITS = 2 * DIGEST_BYTES


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _hex_digests(items: pa.Array) -> pa.Array:
    digests = [
        None if item is None else blake2b(item, digest_size=DIGEST_BYTES).hexdigest()
        for item in items.to_numpy(zero_copy_only=False)
    ]
    return pa.array(digests, pa.string())


def digest(item: Column | str) -> Column:
    """Return the 16-byte BLAKE2b digest of an item's raw bytes as 32 lowercase hex digits.

    Spark has no built-in BLAKE2b, so this uses an Arrow UDF. Only the item column is sent to Python.
    """
    return F.arrow_udf(_hex_digests, StringType())(as_column(item).cast("binary"))


def fingerprint(item: Column | str) -> Column:
    """Return the SHA-256 of an item's raw bytes, a fixed-size key for items of any length."""
    return F.unhex(F.sha2(as_column(item).cast("binary"), 256))


def lower_hex(value: Column | str) -> Column:
    return F.lower(F.hex(value))


def prefix(hex_digits: Column | str, length: int) -> Column:
    return F.substring(hex_digits, 1, length)


def bucket_number(bucket: Column | str) -> Column:
    """Parse a hex bucket name as an integer."""
    return F.conv(bucket, 16, 10).cast("int")


def bucket_name(number: Column | str, prefix_len: int) -> Column:
    """Format a bucket number as a zero-padded hex name."""
    return F.lpad(lower_hex(number), prefix_len, "0")
