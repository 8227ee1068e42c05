"""Predefined jobs that run the corpus operators on a directory of standard tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.llm.alignment import align_tokenizers
from veiljoin.llm.decontamination import find_contamination
from veiljoin.llm.licences import scan_licences
from veiljoin.llm.line_dedup import dedup_lines
from veiljoin.llm.neighbours import nearest_neighbours
from veiljoin.llm.packing import split_into_pieces, pack
from veiljoin.llm.quality import assess_quality
from veiljoin.llm.sharding import write_shuffled_shards
from veiljoin.llm.simhash import near_duplicate_groups
from veiljoin.llm.substring_dedup import dedup_substrings
from veiljoin.llm.token_shards import write_token_shards
from veiljoin.llm.tokenizing import get_tokenizer_path
from veiljoin.llm.toxicity import fit_toxicity, score_toxicity
from veiljoin.queries.tables import load
from veiljoin.storage.scratch import scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SHARD_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SHARDS = 16
QUERY_ID_STEP = 20
NEIGHBOURS = 20


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def is_held_out() -> Column:
    """Flag the one-third holdout split. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").where(~is_held_out())


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in the documents and report each match's position and coverage."""
    return find_contamination(
        _documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = split_into_pieces(
        _documents(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards balanced by row count and return a per-row manifest."""
    docs = load(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shuffled_shards(docs, scratch_path(spark, "shuffled"), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours of every twentieth id, by inner product."""
    vectors = load(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    return nearest_neighbours(vectors, queries, NEIGHBOURS)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and classify how restrictive they are."""
    return scan_licences(_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    return dedup_substrings(_documents(spark, data_dir))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line from each document."""
    return dedup_lines(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the holdout labels."""
    docs = _documents(spark, data_dir)
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def wavelet_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids as wavelet shards, then read them back and checksum each document."""
    output_dir = scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(SHARD_TOKENIZER)
    stored = write_token_shards(
        _documents(spark, data_dir), output_dir, tokenizer_path
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align byte-level and SentencePiece tokens per document and score how typical each is."""
    paths = get_tokenizer_path(SHARD_TOKENIZER), get_tokenizer_path(PIECE_TOKENIZER)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    keep_cols = [digest.alias("groups_sha256")]
    return align_tokenizers(
        _documents(spark, data_dir), *paths, keep=keep_cols
    ).documents()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes all rules."""
    return assess_quality(_documents(spark, data_dir)).drop("text", "rejected_by")


QUALITY_RULES_SQL = r"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] lines
    FROM documents
), repeated_windows AS (
    SELECT number, place FROM (
        SELECT number, unnest(range(1, len(words) - 3)) AS place,
               unnest([words[n : n + 4] FOR n IN range(1, len(words) - 3)]) AS content
        FROM parts
    ) QUALIFY count(*) OVER (PARTITION BY number, content) > 1
), repeats AS (
    SELECT number, count(DISTINCT place + step) AS covered
    FROM repeated_windows, range(5) AS steps(step) GROUP BY number
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed OR n_symbols > 0.4 * n_words OR n_dup_lines > 0.3 * len(lines) + 1
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
            OR len(regexp_extract_all(body, '[^\x20\x09-\x0D\pL\pM]')) > 0.4 * length(body)
            OR len(regexp_extract_all(body, '\p{Lu}')) > 0.4 * length(body)
            OR len(list_distinct(words)) < sqrt(n_words)
            OR len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')])
               > greatest(0.9 * len(lines), 4)
            OR len([1 FOR line IN lines IF line LIKE '%...' OR line LIKE '%…'])
               > 0.3 * len(lines) + 1
            OR regexp_matches(body, 'orem [iI]psum')) AS kept
FROM parts LEFT JOIN repeats USING (number)
"""
