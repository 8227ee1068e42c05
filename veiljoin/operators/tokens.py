"""Sender-side derivation of tokens and label keys directly from items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.errors import SecretMismatchError
from veiljoin.functions import oprf
from veiljoin.functions.digests import fingerprint
from veiljoin.functions.labels import encrypt_label
from veiljoin.operators.records import latest_per_item, filter_nonempty_items
from veiljoin.secret import Secret
from veiljoin.session import tune_for_short_tasks
from veiljoin.storage.tables import materialize


def set_key_id_metadata(df: DataFrame, column: str, key_id: str | None) -> DataFrame:
    """Record which secret produced a column's values in its metadata, which Parquet preserves."""
    return df if key_id is None else df.withMetadata(column, {"key_id": key_id})


def get_key_id_metadata(df: DataFrame, column: str) -> str | None:
    """Return the key ID recorded by `set_key_id_metadata`, if any."""
    return df.schema[column].metadata.get("key_id")


def validate_token_key_id(tokens: DataFrame, key_id: str) -> None:
    """Raise if the tokens have a recorded key ID that differs from ``key_id``."""
    if get_key_id_metadata(tokens, "token") not in (None, key_id):
        raise SecretMismatchError(
            "the tokens were made under another secret than the index"
        )


def split_output(df: DataFrame, oprf_output: Column) -> DataFrame:
    """Add ``token`` and ``label_key``, the two halves of an OPRF output."""
    cols = {
        "token": oprf.extract_token("_output"),
        "label_key": oprf.extract_label_key("_output"),
    }
    return df.withColumn("_output", oprf_output).withColumns(cols).drop("_output")


def attach_tokens(df: DataFrame, secret: Secret, party: oprf.Party = None) -> DataFrame:
    """Derive ``token`` and ``label_key`` from the ``fingerprint`` column without a shuffle."""
    return split_output(df, oprf.keyed_output("fingerprint", secret, party))


def attach_tokens_with_cache(
    df: DataFrame, secret: Secret, cache_df: DataFrame
) -> DataFrame:
    """Like `attach_tokens`, but compute only cache misses and flag them with ``is_new``."""
    outputs = cache_df.select(
        fingerprint("item").alias("fingerprint"),
        F.concat("token", "label_key").alias("_known"),
    )
    joined_df = df.join(outputs, "fingerprint", "left").withColumn(
        "is_new", F.isnull("_known")
    )
    computed_output = oprf.keyed_output(
        F.when(F.col("is_new"), F.col("fingerprint")), secret
    )
    return split_output(joined_df, F.coalesce("_known", computed_output)).drop("_known")


def tokenize(df: DataFrame, secret: Secret) -> DataFrame:
    """Add ``fingerprint``, ``token`` and ``label_key`` to every row with a non-empty item.

    A single shuffle co-locates equal items, so elliptic curve operations run about once per
    distinct item with no join back. Spark can still split a skewed item across tasks.
    """
    keyed_df = filter_nonempty_items(df).withColumn("fingerprint", fingerprint("item"))
    sorted_df = keyed_df.hint("rebalance", "fingerprint").sortWithinPartitions(
        "fingerprint"
    )
    return attach_tokens(sorted_df, secret)


def token_table(df: DataFrame, secret: Secret) -> DataFrame:
    """Compute and materialize ``item``, ``token`` and ``label_key`` for each distinct item."""
    items = latest_per_item(filter_nonempty_items(df).select("item"))
    tokens = attach_tokens(items, secret).drop("fingerprint")
    with tune_for_short_tasks(df.sparkSession):
        return materialize(
            set_key_id_metadata(tokens, "token", secret.key_id), "tokens"
        )


def encrypt_records(records: DataFrame, secret: Secret, label_width: int) -> DataFrame:
    """Replace each item and label with its ``token`` and a freshly encrypted ``label_ct``."""
    ciphertext = encrypt_label("label", "label_key", label_width)
    encrypted_df = tokenize(records, secret).withColumn("label_ct", ciphertext)
    return encrypted_df.drop("item", "label", "fingerprint", "label_key")
