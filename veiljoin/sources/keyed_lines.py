"""Parse and write plain ``item[,label]`` files with no quoting or header.

Each line is split on its first comma, and both parts are trimmed of ASCII whitespace. The first
line determines the file's mode: ``labeled`` if it has a label, ``unlabeled`` if it has only an
item, and ``empty`` if it has no item. Subsequent lines without an item are skipped.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.operators.records import filter_nonempty_items
from veiljoin.operators.skew import salted_join
from veiljoin.settings import MAX_LABEL_WIDTH
from veiljoin.sources.text import write_lines


def parse_keyed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``item`` and ``label``; a missing part becomes an empty string."""
    parts = F.split("line", ",", 2)
    whitespace = F.lit(string.whitespace)
    label = F.coalesce(F.get(parts, 1), F.lit(""))
    return lines_df.withColumns(
        {
            "item": F.btrim(F.get(parts, 0), whitespace),
            "label": F.btrim(label, whitespace),
        }
    )


def describe_files(parsed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each file's ``mode``, its ``label_width``, and whether that width is ``accepted``."""
    file_stats_df = parsed_df.groupBy(*by).agg(
        F.expr("min_by(item != '', line_no) AS starts_with_item"),
        F.expr("min_by(label != '', line_no) AS starts_with_label"),
        F.expr("max(if(item != '', octet_length(label), 0)) AS longest_label"),
    )
    return file_stats_df.selectExpr(
        *by,
        """CASE WHEN NOT starts_with_item THEN 'empty'
                WHEN starts_with_label THEN 'labeled'
                ELSE 'unlabeled' END AS mode""",
        "if(mode = 'labeled', longest_label, 0) AS label_width",
        f"label_width <= {MAX_LABEL_WIDTH} AS accepted",
    )


def keyed_records(lines_df: DataFrame, by: Sequence[str] = ("file",)) -> DataFrame:
    """Return each file's records as ``line_no``, ``item`` and ``label`` (null if unlabeled)."""
    parsed_df = parse_keyed_lines(lines_df).drop("line")
    modes_df = (
        describe_files(parsed_df, by).where("mode != 'empty'").select(*by, "mode")
    )
    df = salted_join(filter_nonempty_items(parsed_df), modes_df, by, "inner")
    return df.selectExpr(
        *by, "line_no", "item", "if(mode = 'labeled', label, NULL) AS label"
    )


def write_matches(
    matches_df: DataFrame, path: str, order: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Write one ``item[,label]`` line per match, in query order."""
    columns = [name for name in ("item", "label") if name in matches_df.columns]
    write_lines(
        matches_df.withColumn("line", F.concat_ws(",", *columns)), path, by, order
    )
