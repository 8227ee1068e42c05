"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of standard tables,
and processes the full output of the previous stage. All but the last preserve the columns of
``docs``, regardless of their names. No stage truncates text, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.llm.decontamination import drop_contaminated
from veiljoin.llm.line_dedup import dedup_lines
from veiljoin.llm.packing import split_into_pieces, pack
from veiljoin.llm.queries import PACKING_TOKENIZER, training_labels
from veiljoin.llm.simhash import drop_near_duplicates
from veiljoin.llm.tables import materialize_result, unpack_row_struct
from veiljoin.llm.tokenizing import get_tokenizer_path
from veiljoin.llm.toxicity import drop_toxic, fit_toxicity
from veiljoin.queries.tables import load


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, long texts are
    scored in full, and extra columns are preserved. Empty input produces empty output.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars`` for modified rows.

    No rows are dropped; those left without words form one duplicate group in the next stage. Rows
    with a null id or text are unchanged, duplicate rows get the same edits, long texts are
    processed in full, and extra columns are preserved. Empty input produces empty output.
    """
    deduped_df = dedup_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_length = F.when(F.col("removed_lines") > 0, F.length("text"))
        column_updates["n_chars"] = updated_length.otherwise(F.col("row.n_chars"))
    return unpack_row_struct(deduped_df, **column_updates)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each SimHash group.

    Null texts and texts without words form a single group, and duplicate rows are reduced to one.
    Long texts are hashed in full, and extra columns are preserved. Empty input produces empty
    output.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, long texts are
    searched in full, and extra columns are preserved. Empty input produces empty output.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids`` and sequence position.

    A null text or a text without words becomes one token, and long texts are split into pieces.
    Duplicate rows are packed separately. ``doc_id`` is the only input column preserved. Empty input
    produces empty output.
    """
    pieces = split_into_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
