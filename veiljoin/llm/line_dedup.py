"""Near-duplicate line removal using an exact set-similarity join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.llm.set_filters import token_id
from veiljoin.llm.set_join import find_near_duplicate_ids
from veiljoin.llm.tables import (
    pack_row_struct,
    broadcast_if_small,
    document_key,
    store,
    materialize_result,
    unpack_row_struct,
)

THRESHOLD = 0.8


def _has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) != ""


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line's set of ``tokens`` and first occurrence (``place``)."""
    # Compute the key first: in the same select as posexplode, the text would be rehashed per line.
    keyed_docs = docs.where("doc_id IS NOT NULL").select(document_key(), "text")
    lines = keyed_docs.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    first_occurrences = (
        lines.where(_has_word(F.col("line")))
        .groupBy("line")
        .agg(F.min(F.struct("doc", "number")).alias("place"))
    )
    # Splitting on a single literal character is several times faster than splitting on a regex.
    words = F.expr(r"split(replace(replace(line, '\t', ' '), '\r', ' '), ' ')")
    tokens = F.array_except(F.transform(words, token_id), F.array(token_id(F.lit(""))))
    token_sets = first_occurrences.select("place", tokens.alias("tokens"))
    return token_sets.selectExpr(
        "monotonically_increasing_id() AS id", "*", "size(tokens) AS size"
    )


def dedup_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line reaches ``threshold``.

    Lines are split on line feeds, and words on spaces, tabs and carriage returns. A line is earlier
    if it has a smaller ``doc_id`` or comes first in the same text, even if it is itself removed.
    There are no false negatives, and no Python code runs on executors.

    Returns every row, even if all its lines are removed, with the deduplicated ``text`` and a
    ``removed_lines`` count. Blank lines are kept. Rows with a null id or text are excluded from
    matching and pass through unchanged. Different texts with the same id are ordered by digest, and
    duplicate rows get the same result. Texts and lines are never truncated, and empty input returns
    no rows. Other columns are preserved, but an existing ``removed_lines`` column is overwritten.
    """

    def find_retained_lines() -> DataFrame:
        lines = store(_distinct_lines(docs), "lines")
        duplicate_ids = find_near_duplicate_ids(lines, threshold)
        return (
            lines.join(broadcast_if_small(duplicate_ids), "id", "left_anti")
            .select("place.doc.*", "place.number")
            .repartition("doc_id", "digest")
            .groupBy("doc_id", "digest")
            .agg(F.collect_list("number").alias("kept"))
            .select(F.struct("doc_id", "digest").alias("doc"), "kept")
        )

    retained_lines = broadcast_if_small(
        materialize_result(docs.sparkSession, "kept", find_retained_lines), kept=4
    )
    line_count = r"octet_length(row.text) - octet_length(replace(row.text, '\n')) + 1"
    may_change = F.expr(
        f"doc.doc_id IS NOT NULL AND NOT array_size(kept) <=> {line_count}"
    )
    lines = F.split(F.when(may_change, F.col("row.text")), "\n")
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~_has_word(line), i))
    )
    output_indices = F.sort_array(
        F.concat(blank_indices, F.coalesce("kept", F.array()))
    )
    joined = (
        pack_row_struct(docs)
        .join(retained_lines, "doc", "left")
        .withColumn("lines", lines)
    )
    return unpack_row_struct(
        joined.withColumn("staying", output_indices),
        text=F.expr(
            r"coalesce(array_join(transform(staying, i -> lines[i]), '\n'), row.text)"
        ),
        removed_lines=F.expr("coalesce(array_size(lines) - array_size(staying), 0)"),
    )
