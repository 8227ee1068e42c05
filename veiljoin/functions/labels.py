"""Fixed-width labels: padding, encryption and decoding, all as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from veiljoin.functions.digests import as_column

NONCE_BYTES = 12
TAG_BYTES = 16


def label_bytes(label: Column | str) -> Column:
    """Cast a string or binary label to bytes, treating null as empty."""
    return F.coalesce(as_column(label).cast("binary"), F.lit(b""))


def label_length(label: Column | str) -> Column:
    """Return a label's length in bytes (not characters), or 0 for null."""
    return F.coalesce(F.octet_length(label), F.lit(0))


def pad_label(label: Column | str, width: Column | int) -> Column:
    """Right-pad a label with NUL bytes, or truncate it, to exactly ``width`` bytes."""
    return F.rpad(label_bytes(label), width, F.lit(b"\0"))


def label_text(label: Column | str) -> Column:
    """Decode a padded label as a string, up to the first NUL byte."""
    return F.substring_index(as_column(label).cast("string"), "\0", 1)


def encrypt_label(
    label: Column | str, label_key: Column | str, width: Column | int
) -> Column:
    """Pad and encrypt a label with AES-GCM. The output is a fresh nonce, ciphertext, then tag."""
    return F.aes_encrypt(pad_label(label, width), label_key, F.lit("GCM"))


def decrypt_label(ciphertext: Column | str, label_key: Column | str) -> Column:
    """Decrypt a label, keeping its padding. A wrong key or tampered ciphertext fails the job."""
    return F.aes_decrypt(ciphertext, label_key, F.lit("GCM"))


def try_decrypt_label(ciphertext: Column | str, label_key: Column | str) -> Column:
    """Decrypt a label, keeping its padding. Return null for a wrong key or tampered ciphertext."""
    return F.try_aes_decrypt(ciphertext, label_key, F.lit("GCM"))


_PACKING_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def pack_label(*values: Column | str) -> Column:
    """Serialize typed values into a single string label, as JSON keyed by position."""
    fields = [as_column(value).alias(str(i)) for i, value in enumerate(values)]
    return F.to_json(F.struct(*fields), _PACKING_OPTIONS)


def unpack_label(label: Column | str, schema: StructType) -> Column:
    """Deserialize a label created by `pack_label` into a struct with the given schema."""
    packed_schema = StructType(
        [StructField(str(i), f.dataType) for i, f in enumerate(schema)]
    )
    return F.from_json(label, packed_schema, _PACKING_OPTIONS).cast(schema.toNullable())
