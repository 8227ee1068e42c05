"""Strict JSON Lines reader that requires exactly one object per line."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from veiljoin.operators.records import filter_and_quarantine
from veiljoin.sources.csv_records import RECORD_SCHEMA
from veiljoin.sources.files import Paths
from veiljoin.sources.text import evaluate_once, read_lines

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Group 1 captures the text before the next number outside a string; group 2 captures that number.
_NEXT_NUMBER = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)"
)


def parse_json_lines(lines_df: DataFrame, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Parse each ``line`` into the schema's columns and a ``reject_reason``, dropping blank lines.

    Missing and null fields become null. String columns store non-string values as JSON text, with
    numbers exactly as written. Integer columns accept only integers with no fraction or exponent.
    """
    target_schema = StructType.fromDDL(schema)
    parse_schema = StructType().add("_end", LongType())
    for field in target_schema:
        is_string = isinstance(field.dataType, StringType)
        parse_schema.add(field.name, field.dataType if is_string else VariantType())

    # Spark's parser stops after the first value on a line. To detect trailing content, parse the
    # line as the first element of an array, followed by an end marker that the input cannot forge.
    marker = F.xxhash64("line")
    # The parser also normalizes numbers, so preserve them as strings delimited by the same marker.
    tag = F.concat(F.lit("<"), F.hex(marker), F.lit(">"))
    replacement = F.concat(F.lit('$1"'), tag, F.lit("$2"), tag, F.lit('"'))
    quoted = F.regexp_replace("line", _NEXT_NUMBER, replacement)
    wrapped = F.concat(
        F.lit("["), quoted, F.lit(',{"_end":'), marker.cast("string"), F.lit("}]")
    )
    parsed = F.from_json(wrapped, ArrayType(parse_schema), _STRICT)
    record = F.get("_parsed", 0)
    sentinel = F.get("_parsed", 1)
    reason = F.when(
        record.isNull() | ~sentinel["_end"].eqNullSafe(marker), "not_one_object"
    )

    def restore_numbers(text: Column) -> Column:
        quote = F.lit('"')
        return reduce(
            F.replace, [F.concat(quote, tag), F.concat(tag, quote), tag], text
        )

    columns = {}
    for field in target_schema:
        if isinstance(field.dataType, StringType):
            value = restore_numbers(record[field.name])
        else:
            variant = F.try_parse_json(restore_numbers(F.to_json(record[field.name])))
            value = F.try_variant_get(variant, "$", field.dataType.simpleString())
            if isinstance(field.dataType, IntegralType):
                value = F.when(F.schema_of_variant(variant) == "BIGINT", value)
            is_present = record[field.name].isNotNull() & ~F.is_variant_null(
                record[field.name]
            )
            reason = reason.when(is_present & value.isNull(), f"bad_{field.name}")
        columns[field.name] = value

    return (
        lines_df.where(r"btrim(line, ' \t\r') != ''")
        .withColumn("_parsed", evaluate_once(parsed))
        .withColumns(columns | {"reject_reason": reason})
        .drop("_parsed")
    )


def read_json_records(
    spark: SparkSession,
    locations: Paths,
    schema: str = RECORD_SCHEMA,
    *,
    quarantine: str | None = None,
    folder_columns: str = "",
) -> DataFrame:
    """Read the valid records from JSON Lines files, each with its source ``file``."""
    parsed_df = parse_json_lines(read_lines(spark, locations, folder_columns), schema)
    return filter_and_quarantine(parsed_df, F.col("reject_reason"), quarantine).drop(
        "line"
    )
