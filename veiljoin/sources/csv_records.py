"""Strict RFC 4180 parsing for CSV files with one record per line.

Spark's CSV parser repairs unclosed and stray quotes and converts empty strings to null. That
silently corrupts keys, so this module parses lines with a regex and quarantines malformed ones.
Files remain splittable, and a malformed line never affects the next record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from veiljoin.errors import InvalidRecordsError
from veiljoin.operators.records import filter_and_quarantine
from veiljoin.sources.files import Paths, to_path_list
from veiljoin.sources.text import evaluate_once, read_lines
from veiljoin.storage.tables import write_table

RECORD_SCHEMA = "item string, label string, seq bigint"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = '(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
_REORDERED_HEADER_REASON = "reordered_header"


def _fields(line: Column, num_fields: int) -> Column:
    """Split a line into its unquoted fields plus a trailing empty element.

    The array is shorter if the line does not have exactly ``num_fields`` valid fields. One regex
    match both validates the line and terminates each field with a newline, which no line contains.
    """
    pattern = rf"\A{','.join([_FIELD_PATTERN] * num_fields)}\z"
    replacement = "".join(f"${2 * i + 1}${2 * i + 2}\n" for i in range(num_fields))
    unquoted = F.replace(
        F.regexp_replace(line, pattern, replacement), F.lit('""'), F.lit('"')
    )
    return F.split(unquoted, "\n")


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_csv_lines(lines: DataFrame, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Parse each ``line`` into the schema's columns and a ``reject_reason``, dropping headers.

    Strings are never trimmed or reinterpreted. Other fields must cast to their declared type.
    Fields are read by position, so a reordered header is kept and flagged as ``reordered_header``.
    """
    columns = StructType.fromDDL(schema)
    line, fields = F.col("line"), F.col("_fields")
    values = {
        c.name: _cast_field(F.get(fields, i), c.dataType) for i, c in enumerate(columns)
    }

    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    malformed_reason = F.when(has_valid_quoting, "wrong_field_count").otherwise(
        "bad_quoting"
    )
    reason = F.when(F.size(fields) <= len(columns), malformed_reason)
    has_all_names = reduce(
        and_, (F.array_contains(fields, name) for name in columns.names)
    )
    reason = reason.when(has_all_names, _REORDERED_HEADER_REASON)
    for column in columns:
        if not isinstance(column.dataType, StringType):
            reason = reason.when(values[column.name].isNull(), f"bad_{column.name}")
    return (
        lines.withColumn("_fields", evaluate_once(_fields(line, len(columns))))
        .where(fields != F.lit([*columns.names, ""]))
        .withColumns(values | {"reject_reason": reason})
        .drop("_fields")
    )


def read_csv_records(
    spark: SparkSession,
    locations: Paths,
    schema: str = RECORD_SCHEMA,
    *,
    quarantine: str | None = None,
    folder_columns: str = "",
    strict: bool = False,
) -> DataFrame:
    """Read the well-formed records from CSV files with a header, including the source ``file``.

    With ``strict``, raise `InvalidRecordsError` if any file has reordered header columns.
    """
    parsed_df = parse_csv_lines(read_lines(spark, locations, folder_columns), schema)
    if strict and (
        bad_header := parsed_df.where(
            F.col("reject_reason") == _REORDERED_HEADER_REASON
        ).first()
    ):
        raise InvalidRecordsError(
            f"{bad_header.file} has the header {bad_header.line!r}"
        )
    return filter_and_quarantine(parsed_df, F.col("reject_reason"), quarantine).drop(
        "line"
    )


def convert_csv_to_parquet(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    columns: Sequence[str] | None = None,
    quarantine: str | None = None,
    folder_columns: str = "",
) -> DataFrame:
    """Convert CSV files to a single Parquet table and return the written table.

    Types are not inferred: columns are strings unless overridden in ``column_types``, so a key such
    as ``007`` is preserved. ``columns`` defaults to the header of the first file.
    """
    types = dict(column_types or {})
    names = columns or spark.read.csv(to_path_list(input_path), header=True).columns
    partition_cols = StructType.fromDDL(folder_columns).names if folder_columns else []
    names = [name for name in names if name not in partition_cols]
    if unknown_cols := set(types) - set(names):
        raise ValueError(f"the files have no columns named {sorted(unknown_cols)}")
    schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in names)
    records = read_csv_records(
        spark, input_path, schema, quarantine=quarantine, folder_columns=folder_columns
    )
    return write_table(records, output_path)
