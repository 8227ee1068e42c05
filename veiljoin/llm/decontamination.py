"""Benchmark contamination detection using only DataFrame operations.

Benchmark items are bucketed by length. For each bucket's window size, a SimHash is computed over a
sliding word window on every text. A document is a candidate if one of its windows is within the
Hamming radius of an item window (see `veiljoin.llm.window_hashes`). Candidates are verified by
computing the exact weighted-shingle similarity between the item and every span of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veiljoin.llm.tables import (
    pack_row_struct,
    broadcast_if_small,
    document_key,
    broadcast_or_salted_join,
    store,
    materialize_result,
    unpack_row_struct,
)
from veiljoin.llm.window_hashes import (
    MAX_RADIUS,
    fingerprint_windows,
    find_similar_windows,
    word_hashes,
)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RADIUS = 7
# Words of padding on each side of an item-length span, to allow for insertions.
MARGIN = 5
# Window sizes in words. Each item uses the largest size that fits.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 21, 29, 41)
# Also search with the largest window that fits in half the item, if it is at least this size. A
# copy that was split in two, or had words inserted, still has one half intact.
MIN_HALF_WINDOW = 11


def _shingles() -> Column:
    """Explode ``words`` into ``shingle`` hashes of ``width`` words, each with its offset ``at``."""
    positions_expr = "IF(size(words) >= width, sequence(0, size(words) - width), NULL)"
    shingle_expr = "struct(at, xxhash64(slice(words, at + 1, width)) AS shingle)"
    return F.inline(F.expr(f"transform({positions_expr}, at -> {shingle_expr})"))


def item_windows(items: DataFrame) -> DataFrame:
    """Return windows covering each ``item`` at a half-window stride, including the first and last.

    Window size depends on the number of distinct shingles, so repetitive items count as shorter.
    """

    def build_size_expr(length_expr: str) -> str:
        return f"array_max(filter(array{WINDOW_SIZES}, n -> n <= {length_expr}))"

    full_size = build_size_expr("extent")
    half_size = build_size_expr("extent DIV 2")
    shingles = "transform(sequence(1, length - width + 1), at -> xxhash64(slice(words, at, width)))"
    with_extent = items.selectExpr(
        "*", f"size(array_distinct({shingles})) + width - 1 AS extent"
    )
    return (
        fingerprint_windows(with_extent, WINDOW_SIZES, "sequence(0, length - 1)")
        .where(
            f"size = {full_size} OR size = {half_size} AND size >= {MIN_HALF_WINDOW}"
        )
        .where("start % (size DIV 2 + 1) = 0 OR start + size = length")
        .select("item", "start", "size", "fingerprint")
    )


def candidate_pairs(
    docs: DataFrame, query_windows: DataFrame, radius: int
) -> DataFrame:
    """Return the distinct ``doc`` and ``item`` pairs that have windows within ``radius`` bits.

    ``query_windows`` is the materialized output of `item_windows`.
    """
    sizes = [size for (size,) in query_windows.select("size").distinct().collect()] or [
        1
    ]
    starts = f"IF(size(words) >= {min(sizes)}, sequence(0, size(words) - {min(sizes)}), NULL)"
    windows = fingerprint_windows(
        docs.select(document_key(), word_hashes("text")), sizes, starts
    )
    hits = (
        find_similar_windows(windows, query_windows, radius)
        .select("doc", "size", "wanted")
        .distinct()
    )
    item_lookup = broadcast_if_small(
        query_windows.selectExpr("item", "size", "fingerprint AS wanted")
    )
    return hits.join(item_lookup, ["size", "wanted"]).select("doc", "item").distinct()


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return each ``item``'s shingles with an integer inverse document frequency ``weight``."""
    exploded = items.select("item", "length", "width", _shingles())
    shingles = store(exploded.drop("at").distinct(), "shingles")
    idf_weight = F.ceil(1000 * F.log1p(items.count() / F.count("*"))).alias("weight")
    weighted = shingles.join(shingles.groupBy("shingle").agg(idf_weight), "shingle")
    return weighted.join(
        weighted.groupBy("item").agg(F.sum("weight").alias("total")), "item"
    )


def _score_spans(shared_shingles: DataFrame) -> DataFrame:
    """Compute the ``similarity`` of the span starting at each shared shingle (``first_word``).

    A shingle contributes to the spans that contain it and start after its previous occurrence. Its
    weight is added at the start of that range and subtracted at the end, so a single running sum
    scores every span.
    """
    prev_position = F.lag("at").over(
        Window.partitionBy("doc", "item", "shingle").orderBy("at")
    )
    max_offset = F.col("length") + 2 * MARGIN - F.col("width")
    deltas_expr = "stack(2, since, weight, at, -weight) AS (first_word, change)"
    window_spec = Window.partitionBy("doc", "item").orderBy(
        "first_word", F.desc("change")
    )
    span_weight = F.sum("change").over(window_spec) - F.col("change")
    return (
        shared_shingles.withColumn(
            "since", F.greatest(prev_position + 1, F.col("at") - max_offset)
        )
        .selectExpr("doc", "item", "total", deltas_expr)
        .withColumn("similarity", span_weight / F.col("total"))
        .where("change < 0")
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    radius: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 <= radius <= MAX_RADIUS:
        raise ValueError(
            "need shingle_words from 1, threshold in (0, 1] and radius from 0 to 11"
        )

    def compute() -> DataFrame:
        hashed = benchmark.select("item_id", word_hashes("text")).where(
            "array_size(words) > 0"
        )
        hashed = store(hashed.withColumn("item", F.xxhash64("words")), "benchmark")
        deduped = hashed.selectExpr("item", "words", "size(words) AS length").distinct()
        items = store(
            deduped.selectExpr("*", f"least(length, {shingle_words}) AS width"), "items"
        )

        weights = store(_compute_shingle_weights(items), "weights")
        candidates = store(
            candidate_pairs(docs, store(item_windows(items), "item-windows"), radius)
            .join(broadcast_if_small(items.select("item", "width")), "item")
            .groupBy("doc")
            .agg(
                F.collect_set("item").alias("items"),
                F.collect_set("width").alias("widths"),
            ),
            "candidates",
        )
        doc_shingles = (
            docs.select(document_key(), "text")
            .join(broadcast_if_small(candidates, items=8, widths=4), "doc")
            .dropDuplicates(["doc"])
            .select("doc", "items", "widths", word_hashes("text"))
            .selectExpr("doc", "items", "words", "explode(widths) AS width")
            .select("doc", "items", _shingles())
        )
        shared_shingles = broadcast_or_salted_join(
            doc_shingles, weights, "shingle", "inner"
        )
        return (
            _score_spans(shared_shingles.where("array_contains(items, item)"))
            .where(F.col("similarity") >= threshold)
            .groupBy("doc", "item")
            .agg(F.expr("min(struct(-similarity, first_word, similarity)) AS best"))
            .join(hashed.select("item", "item_id").distinct(), "item")
            .select("doc", "item_id", "best.first_word", "best.similarity")
        )

    return materialize_result(docs.sparkSession, "contamination", compute)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    radius: int = RADIUS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word`` and ``similarity`` for each benchmark match.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores case, punctuation and
    whitespace. Similarity is the fraction of an item's shingle weight found in a document span of
    the item's length plus two margins. Shingles shared by many items, such as those from a prompt
    template, are down-weighted.

    Every document with a window within ``radius`` bits of an item window is verified. This covers
    all verbatim copies and, for items of 22 words or more, all copies with one half intact. Copies
    with edits throughout are found with high probability, which increases with the radius.

    Ties resolve to the earliest position. Texts and items without words never match. Null ids are
    preserved, and both inputs are deduplicated on id and text. Texts are never truncated, other
    columns are ignored, and the result is empty if either input is empty.
    """
    matches = _find_matches(docs, benchmark, shingle_words, threshold, radius)
    return matches.select("doc.doc_id", "item_id", "first_word", "similarity")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    radius: int = RADIUS,
) -> DataFrame:
    """Return the rows not flagged by `find_contamination`, keeping all columns and duplicates."""
    matches = _find_matches(docs, benchmark, shingle_words, threshold, radius).select(
        "doc"
    )
    return unpack_row_struct(
        pack_row_struct(docs).join(broadcast_if_small(matches), "doc", "left_anti")
    )
