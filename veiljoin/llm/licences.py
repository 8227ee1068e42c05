"""Licence detection by hashing normalized text, using only DataFrame operations.

Two texts have the same canonical form if they differ only in case, punctuation, layout, list
markers, copyright lines and equivalent spellings. Both the full text of a document and its spans
of consecutive lines are looked up, since licences are often embedded in other text.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.llm.licence_catalogue import known_licences
from veiljoin.llm.tables import broadcast_if_small, document_key, store

# Maps spelling variants that are equivalent in a licence to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
# Ordered from most to least restrictive. Unknown categories sort first so that they get reviewed.
CATEGORIES = ("restricted", "copyleft", "permissive", "public domain")

_PREFIX_LETTERS = 12
_MARGIN = r"[^\p{L}\p{N}\n]{0,16}?"
_COPYRIGHT = r"(?:copyright[ :]*(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\) *\d{4})"
# A copyright notice is stripped to the end of the line, or to a statement on the same line.
_STATEMENT = (
    r"all rights reserved|(?:this \w+ is )?(?:licen[sc]ed|released|distributed) under"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-h]|i{1,3})[.)](?= )"
_TO_STATEMENT = rf"[^\n]*?(?={_STATEMENT}|\n|\z)"
_NOISE = rf"\n{_MARGIN}(?:{_COPYRIGHT}{_TO_STATEMENT}|{_LIST_MARKER})"
# A copyright notice with no year or symbol must start a paragraph and not continue as prose.
_COPYRIGHT_PROSE_WORDS = (
    r"(?:and|holders?|in|is|laws?|licen[sc]es?|notices?|on|or|owners?|statements?)\b"
)
_BARE_COPYRIGHT = (
    rf"\n{_MARGIN}\n{_MARGIN}copyright[ :]++(?!{_COPYRIGHT_PROSE_WORDS}){_TO_STATEMENT}"
)
_VERSION_WORD = r"v(?:ersion|\.)?(?=\s*\d)|\.0(?!\d)"


def canonical_lines(text: Column | str) -> Column:
    """Normalize text to its canonical form, keeping only letters, digits and line feeds."""
    normalized = F.concat(F.lit("\n\n"), F.lower(F.coalesce(text, F.lit(""))))
    normalized = F.regexp_replace(normalized, _BARE_COPYRIGHT, "\n")
    normalized = F.regexp_replace(
        F.regexp_replace(normalized, _NOISE, "\n"), _VERSION_WORD, ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def _with_lines(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of its non-empty canonical ``lines``."""
    lines = F.array_remove(F.split(canonical_lines("text"), "\n"), "")
    return df.withColumn("lines", lines).drop("text")


def _runs(known_prefixes: Collection[str], known_sizes: Collection[int]) -> str:
    """Build SQL for the spans of ``lines`` that have a known licence prefix and byte length."""
    prefix_length = min(map(len, filter(None, known_prefixes)), default=1)
    prefixes = {
        prefix[:n] for prefix in known_prefixes for n in range(1, prefix_length + 1)
    }
    prefixes_sql = ", ".join(f"'{prefix}'" for prefix in ["", *sorted(prefixes)])
    sizes_sql = ", ".join(map(str, [0, *sorted(known_sizes)]))
    spans_sql = f"""aggregate(
        transform(slice(lines, i + 1, {max(known_sizes, default=0)}), next -> octet_length(next)),
        struct(0 AS count, 0 AS bytes, CAST(array() AS ARRAY<INT>) AS fitting),
        (run, more) -> struct(
            run.count + 1 AS count,
            run.bytes + more AS bytes,
            IF(run.bytes + more IN ({sizes_sql}),
               array_append(run.fitting, run.count + 1), run.fitting) AS fitting),
        run -> transform(run.fitting, count -> array_join(slice(lines, i + 1, count), '')))"""
    span_prefix = (
        f"left(array_join(slice(lines, i + 1, {prefix_length}), ''), {prefix_length})"
    )
    has_known_prefix = f"left(line, {prefix_length}) IN ({prefixes_sql}) AND {span_prefix} IN ({prefixes_sql})"
    return f"flatten(transform(lines, (line, i) -> IF({has_known_prefix}, {spans_sql}, array())))"


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``licences``, ``category`` and ``is_licence_text`` for each document.

    ``licences`` is sorted and may be empty, and ``category`` is their most restrictive category or
    null. ``is_licence_text`` is true if the full text is a licence, in which case embedded matches
    are not reported. ``catalogue`` has ``licence``, ``category`` and ``text``; rows without a
    licence or a text are ignored, and a text listed under two licences matches both.

    A null or empty text has no licence. Null ids are preserved, and rows with the same id and text
    are deduplicated. Texts are never truncated, other columns are ignored, and empty input returns
    no rows.
    """
    catalogue = known_licences(docs.sparkSession) if catalogue is None else catalogue
    fingerprints = store(
        _with_lines(
            catalogue.where("licence IS NOT NULL").select("licence", "category", "text")
        )
        .selectExpr("*", "array_join(lines, '') AS whole")
        .selectExpr(
            "licence",
            "category",
            "sha2(nullif(whole, ''), 256) AS digest",
            "octet_length(whole) AS bytes",
            f"left(whole, {_PREFIX_LETTERS}) AS opening",
        )
        .distinct(),
        "licences",
    )
    sizes, prefixes = fingerprints.agg(
        F.collect_set("bytes"), F.collect_set("opening")
    ).first()
    spans_sql = _runs(prefixes, sizes)
    candidates_sql = f"posexplode(concat(array(array_join(lines, '')), {spans_sql})) AS (number, unit)"
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    licence_match = F.when(
        F.isnotnull("licence"), F.struct(category_rank, "category", "licence")
    )
    return (
        _with_lines(docs.select(document_key(), "text"))
        .selectExpr("doc", candidates_sql)
        .selectExpr(
            "doc",
            "number = 0 AS entire",
            f"IF(octet_length(unit) <= {max(sizes, default=0)}, sha2(unit, 256), NULL) AS digest",
        )
        .join(
            broadcast_if_small(fingerprints.select("digest", "licence", "category")),
            "digest",
            "left",
        )
        .where("entire OR licence IS NOT NULL")
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(F.col("entire"), licence_match)).alias("entire"),
            F.collect_set(licence_match).alias("anywhere"),
        )
        .selectExpr("*", "sort_array(IF(size(entire) > 0, entire, anywhere)) AS hits")
        .selectExpr(
            "doc.doc_id",
            "sort_array(array_distinct(hits.licence)) AS licences",
            "get(hits, 0).category AS category",
            "size(entire) > 0 AS is_licence_text",
        )
    )
