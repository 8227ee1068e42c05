"""Normalize and validate a sender's records before indexing.

A *record* has an ``item`` (string or binary, compared byte for byte), an optional ``label``, and
an optional ``seq`` where higher is newer. A *change* has a ``change_id``, an ``op`` of
``upsert`` or ``remove``, an ``item`` and an optional ``label``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from veiljoin.errors import InvalidRecordsError
from veiljoin.functions.digests import as_column, fingerprint
from veiljoin.functions.labels import label_bytes, label_length, label_text, pad_label
from veiljoin.session import run_in_parallel
from veiljoin.settings import MAX_LABEL_WIDTH
from veiljoin.storage.tables import quarantine_rows, write_table

UPSERT = "upsert"
REMOVE = "remove"


def project_records(
    df: DataFrame,
    item: Column | str,
    label: Column | str | None = None,
    seq: Column | str | None = None,
) -> DataFrame:
    """Project a DataFrame to the record schema, so no other column can leak to another party."""
    mapping = {"item": item, "label": label, "seq": seq}
    cols = [
        as_column(source).alias(name)
        for name, source in mapping.items()
        if source is not None
    ]
    return with_standard_types(df.select(*cols))


def with_standard_types(df: DataFrame) -> DataFrame:
    """Cast ordering columns to bigint, and items and labels to string, unless they are binary.

    The number 7 and the string ``7`` become the same item, and a string ``seq`` sorts numerically.
    """
    types = {
        "item": "string",
        "label": "string",
        "seq": "bigint",
        "change_id": "bigint",
    }
    to_cast = [
        name
        for name, dtype in df.dtypes
        if dtype not in (types.get(name, dtype), "binary")
    ]
    return (
        df.withColumns({name: F.col(name).cast(types[name]) for name in to_cast})
        if to_cast
        else df
    )


def has_item() -> Column:
    """Return true unless the item is null or empty. Whitespace-only items are valid."""
    return F.expr("coalesce(octet_length(item) > 0, false)")


def filter_nonempty_items(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty item, using a predicate that pushes down to Parquet."""
    is_binary = isinstance(df.schema["item"].dataType, BinaryType)
    return with_standard_types(df).where("item != X''" if is_binary else "item != ''")


def distinct_items(df: DataFrame) -> DataFrame:
    return filter_nonempty_items(df).select("item").distinct()


def reject_reason(label_width: int | None = None) -> Column:
    """Return a record's reject reason, or null. Labels are checked only if a width is given."""
    reason = F.when(F.isnull("item"), "null_item").when(~has_item(), "empty_item")
    if label_width is None:
        return reason
    return reason.when(label_length("label") > label_width, "label_too_long")


def change_reject_reason(label_width: int | None = None) -> Column:
    """Return a change log row's reject reason, or null. Labels are not checked for removals."""
    op = F.col("op")
    return (
        F.when(F.isnull("change_id"), "no_change_id")
        .when(op == UPSERT, reject_reason(label_width))
        .when(op == REMOVE, reject_reason())
        .otherwise("unknown_op")
    )


def filter_and_quarantine(
    df: DataFrame, reason: Column, quarantine_path: str | None = None
) -> DataFrame:
    """Return the rows with no reject reason, writing the rest to ``quarantine_path`` if given."""
    checked_df = df.withColumn("reject_reason", reason)
    quarantine_rows(checked_df.where("reject_reason IS NOT NULL"), quarantine_path)
    return checked_df.where("reject_reason IS NULL").drop("reject_reason")


def validate_records(
    records: DataFrame, label_width: int, *, strict: bool = False
) -> DataFrame:
    """Add ``label_bytes`` and ``reject_reason``. In strict mode, raise on any rejected record."""
    checked_df = records.withColumns(
        {
            "label_bytes": label_length("label"),
            "reject_reason": reject_reason(label_width),
        }
    )
    if strict:
        rejections = (
            checked_df.where("reject_reason IS NOT NULL")
            .groupBy("reject_reason")
            .count()
        )
        if counts := dict(rejections.collect()):
            raise InvalidRecordsError(f"rejected records: {counts}")
    return checked_df


def split_records(
    records: DataFrame,
    label_width: int,
    accepted_path: str,
    rejected_path: str,
    *,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Validate records and write the accepted and rejected rows to separate tables."""
    checked_df = validate_records(records, label_width, strict=strict)
    accepted_df, rejected_df = run_in_parallel(
        records.sparkSession,
        lambda: write_table(checked_df.where("reject_reason IS NULL"), accepted_path),
        lambda: write_table(
            checked_df.where("reject_reason IS NOT NULL"), rejected_path
        ),
    )
    return accepted_df, rejected_df


def longest_label(records: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the maximum label length in bytes as ``label_width``, per group or overall."""
    max_width = F.coalesce(F.max(F.octet_length("label")), F.lit(0))
    return records.groupBy(*group_by).agg(max_width.alias("label_width"))


def infer_label_width(records: DataFrame) -> int:
    """Return the smallest label width (at least 1) that fits every indexable record."""
    valid_df = filter_and_quarantine(records, reject_reason(MAX_LABEL_WIDTH))
    return max(1, longest_label(valid_df).first().label_width)


def pad_labels(records: DataFrame, label_width: int) -> DataFrame:
    """Add the fixed-width label as ``padded``, along with a ``truncated`` flag."""
    return records.withColumns(
        {
            "padded": pad_label("label", label_width),
            "truncated": label_length("label") > label_width,
        }
    )


def decode_labels(records: DataFrame) -> DataFrame:
    """Add ``content_bytes``, ``is_text`` and ``label_text`` for the bytes before the first NUL."""
    content = label_text(label_bytes("label"))
    return records.withColumns(
        {
            "content_bytes": F.octet_length(content),
            "is_text": F.is_valid_utf8(content),
            "label_text": F.try_validate_utf8(content),
        }
    )


def latest_per_item(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate to the latest row per item within ``group_by`` and add its ``fingerprint``.

    Keeps the highest ``change_id``, then the highest ``seq``, then the greatest label. Conflicting
    labels fail the job if there is no ordering column. Partial aggregation runs before the
    shuffle, so even a heavily skewed item shuffles only one row per task.
    """
    df = with_standard_types(df)
    order_cols = [name for name in ("change_id", "seq") if name in df.columns]
    value_cols = order_cols + [
        name for name in ("removed", "label") if name in df.columns
    ]
    key = fingerprint("item").alias("fingerprint")
    if not value_cols:
        return df.select(*group_by, "item").distinct().select(*group_by, key, "item")
    if "label" in value_cols:
        df = df.withColumn("label", label_bytes("label"))
    grouped = df.groupBy(*group_by, key)
    item = F.any_value("item").alias("item")
    latest = F.max(F.struct(*value_cols))
    if not order_cols:
        conflict_error = F.raise_error(
            "an item has different labels and no seq to order them by"
        )
        latest = F.when(latest == F.min(F.struct(*value_cols)), latest).otherwise(
            conflict_error
        )
    return grouped.agg(item, latest.alias("newest")).select(
        *group_by, "fingerprint", "item", "newest.*"
    )
