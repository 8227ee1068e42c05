"""Toxicity scoring on deobfuscated documents.

The model is a logistic regression whose features (cues) are words and word prefixes associated with
toxicity in the labelled data. Weights are non-negative, so benign text cannot offset toxic content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.llm.batches import lengths_to_offsets, split_batches
from veiljoin.llm.cue_sieve import CuePrefilter
from veiljoin.llm.deobfuscation import CorpusNgramStats, letter_runs, split_words
from veiljoin.llm.tables import (
    pack_row_struct,
    broadcast_if_small,
    document_key,
    store,
    materialize_result,
    texts,
    unpack_row_struct,
)
from veiljoin.operators.skew import salted_join
from veiljoin.storage.scratch import scratch_scope
from veiljoin.storage.tables import create_literal_df

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Minimum log-likelihood ratio against the null hypothesis that a cue is independent of the label,
# and the per-document term frequency cap used when computing it.
_MIN_EVIDENCE = 9.0
_MAX_TERM_FREQUENCY = 3
_L2_PENALTY = 0.1
_FIT_ITERATIONS = 200
# Keep batches small: the full set of cues is about 40 times the size of the input text.
_PORTION_BYTES = 1 << 20


def _extract_features(
    words: pa.ListArray, vocabulary: pa.Array | None = None
) -> pa.RecordBatch:
    """Count cues in each word list, returning ``row``, dictionary-encoded ``cue`` and ``times``."""
    unique_words = words.values.dictionary
    runs = letter_runs(unique_words)
    terminated_runs = pc.binary_join_element_wise(runs.values, "", " ")
    stems = [
        pc.utf8_slice_codeunits(terminated_runs, 0, length) for length in _STEM_LENGTHS
    ]
    candidates = pa.concat_arrays([terminated_runs, *stems])
    # Exclude empty runs and stems that duplicate the whole-word cue.
    run_lengths = pc.utf8_length(runs.values).to_numpy()
    is_valid_cue = np.concatenate(
        [run_lengths > 0, *(run_lengths >= n for n in _STEM_LENGTHS)]
    )
    cues = candidates.unique() if vocabulary is None else vocabulary
    cue_ids = pc.index_in(candidates, cues).fill_null(-1).to_numpy()
    selected = np.flatnonzero(is_valid_cue & (cue_ids >= 0))

    word_indices = np.tile(
        runs.value_parent_indices().to_numpy(), 1 + len(_STEM_LENGTHS)
    )[selected]
    bounds = lengths_to_offsets(np.bincount(word_indices, minlength=len(unique_words)))
    cues_by_word = pa.LargeListArray.from_arrays(
        bounds, cue_ids[selected][np.argsort(word_indices)]
    )
    positions = np.flatnonzero(
        np.diff(bounds).astype(bool)[words.values.indices.to_numpy()]
    )
    matches = cues_by_word.take(words.values.indices.take(positions))
    row_indices = np.searchsorted(words.offsets.to_numpy(), positions, side="right") - 1
    pairs = (
        row_indices[matches.value_parent_indices().to_numpy()] << 32
        | matches.values.to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    cue_array = pa.DictionaryArray.from_arrays(
        (pairs & 0xFFFFFFFF).astype(np.int32), cues
    )
    return pa.record_batch({"row": pairs >> 32, "cue": cue_array, "times": counts})


def _with_features(df: DataFrame, vocabulary: pa.Array | None = None) -> DataFrame:
    """Explode ``text`` into one row per ``cue``, with its occurrence count in ``times``."""

    def extract_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PORTION_BYTES):
            features = _extract_features(
                split_words(pc.utf8_lower(batch["text"])), vocabulary
            )
            source_rows = batch.drop_columns("text").take(features["row"])
            cue_rows = source_rows.append_column(
                "cue", features["cue"].dictionary_decode()
            )
            yield cue_rows.append_column("times", features["times"])

    return df.mapInArrow(
        extract_cues, f"{df.drop('text').schema.toDDL()}, cue string, times long"
    )


def _extract_restored_features(
    df: DataFrame, ngram_stats: CorpusNgramStats, cues: pa.Array
) -> DataFrame:
    """Given ``doc`` and ``text``, return each ``word`` whose ``restored`` form has a ``cue``."""
    prefilter = CuePrefilter(cues.to_pylist())

    def count_candidate_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PORTION_BYTES):
            row_indices, words = prefilter.sift(batch["text"])
            dict_encoded = words.dictionary_encode()
            pairs, counts = np.unique(
                row_indices << 32 | dict_encoded.indices.to_numpy(), return_counts=True
            )
            columns = batch["doc"].take(pairs >> 32), dict_encoded.dictionary.take(
                pairs & 0xFFFFFFFF
            )
            yield pa.record_batch([*columns, counts], ["doc", "word", "n"])

    schema = f"{df.select('doc').schema.toDDL()}, word string, n long"
    candidates = store(
        df.mapInArrow(count_candidate_words, schema).distinct(), "sifted"
    )
    deobfuscated = ngram_stats.restore(candidates).withColumn("text", F.col("restored"))
    matches = salted_join(
        candidates,
        store(_with_features(deobfuscated, cues), "readings"),
        ["word"],
        "inner",
    )
    return matches.selectExpr("doc", "word", "restored", "cue", "n * times AS times")


def _compute_feature_values(cue_counts: DataFrame) -> DataFrame:
    """Compute ``strength``, a saturating term frequency in [1, 2), per ``doc`` and ``cue``."""
    return cue_counts.groupBy("doc", "cue").agg(
        (2 - 1 / F.sum("times")).alias("strength")
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_weights(
    labels: np.ndarray, columns: list[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression with non-negative weights, using Newton coordinate descent.

    Each column is a sparse feature vector, given as row indices and values.
    """
    weights, bias, logits = np.zeros(len(columns)), 0.0, np.zeros(len(labels))

    def compute_newton_step(
        weight: float, rows: np.ndarray | slice, values: np.ndarray | float
    ) -> float:
        probs = _sigmoid(logits[rows])
        gradient = np.sum((probs - labels[rows]) * values) + _L2_PENALTY * weight
        hessian = np.sum(probs * (1 - probs) * values**2) + _L2_PENALTY
        return min(max(-gradient / hessian, -0.5), 0.5)

    for _ in range(_FIT_ITERATIONS):
        max_delta = compute_newton_step(bias, slice(None), 1.0)
        bias, logits, max_delta = bias + max_delta, logits + max_delta, abs(max_delta)
        for index, (rows, values) in enumerate(columns):
            delta = max(
                compute_newton_step(weights[index], rows, values), -weights[index]
            )
            weights[index] += delta
            logits[rows] += delta * values
            max_delta = max(max_delta, abs(delta))
        if max_delta < 1e-3:
            break
    return weights, bias


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. All of its cues come from the size-limited training sample."""

    language: CorpusNgramStats
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def explain(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, each ``word`` contributing to the score, and its ``restored`` form."""
        return self._found(docs).select("doc.doc_id", "word", "restored").distinct()

    def evidence(self, docs: DataFrame) -> DataFrame:
        """Materialize ``evidence``, the weighted feature sum, for each ``doc`` that has cues."""
        spark = docs.sparkSession
        cue_weights = [*zip(self.cues.to_pylist(), self.weights.tolist())]
        weights_df = F.broadcast(
            create_literal_df(spark, cue_weights, "cue string, weight double")
        )
        # Decimal addition is order-independent, so identical texts get identical scores.
        weighted_sum = F.expr(
            "double(sum(CAST(weight * strength AS DECIMAL(18, 12)))) AS evidence"
        )

        def compute_evidence() -> DataFrame:
            return (
                _compute_feature_values(self._found(docs))
                .join(weights_df, "cue")
                .groupBy("doc")
                .agg(weighted_sum)
            )

        return materialize_result(spark, "evidence", compute_evidence)

    def score(self) -> Column:
        """Return the toxicity probability for a row's ``evidence``, treating null as zero."""
        return 0.5 + 0.5 * F.tanh(
            (F.coalesce("evidence", F.lit(0.0)) + float(self.bias)) / 2
        )

    def _found(self, docs: DataFrame) -> DataFrame:
        return _extract_restored_features(
            docs.select(document_key(), "text"), self.language, self.cues
        )


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` deduplicated rows of ``example``, ``text`` and ``toxic``."""
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    example_id = F.xxhash64("toxic", "text").alias("example")
    examples = store(
        texts(docs)
        .join(broadcast_if_small(store(sampled_labels, "labelled")), "doc_id")
        .select(example_id, "toxic", "text")
        .groupBy("example", "toxic")
        .agg(F.min("text").alias("text")),
        "examples",
    )
    # A labelled id can match any number of texts, so reapply the limit after the join.
    cutoff_df = (
        examples.select("example")
        .orderBy("example")
        .limit(max_rows)
        .agg(F.max("example"))
    )
    return examples.where(F.col("example") <= F.lit(cutoff_df.first()[0]))


def _select_toxic_features(cue_counts: DataFrame, toxic_rate: float) -> pa.Array:
    """Select cues strongly associated with toxicity that occur in at least two toxic examples."""
    capped_count_sql = f"least(times, {_MAX_TERM_FREQUENCY})"
    llr_sql = " + ".join(
        f"IF({n} > 0, {n} * ln({n} / ((hits + misses) * {prior!r}D)), 0)"
        for n, prior in (("hits", toxic_rate), ("misses", 1 - toxic_rate))
    )
    has_high_odds_ratio = (
        F.col("hits") * (1 - toxic_rate) > 2 * F.col("misses") * toxic_rate
    )
    selected_cues = (
        cue_counts.groupBy("cue")
        .agg(
            F.expr(f"sum(IF(toxic, {capped_count_sql}, 0)) AS hits"),
            F.expr(f"sum(IF(toxic, 0, {capped_count_sql})) AS misses"),
            F.count_if("toxic").alias("examples"),
        )
        .withColumn("evidence", F.expr(llr_sql))
        .where(
            has_high_odds_ratio
            & F.expr(f"examples > 1 AND evidence >= {_MIN_EVIDENCE}")
        )
        .orderBy(F.desc("evidence"), "cue")
    )
    return pa.array([row.cue for row in selected_cues.collect()], pa.string())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Compute n-gram statistics over all ``docs`` and train a classifier on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic``. Rows with a null in either are ignored, and conflicting
    labels resolve to toxic. Training uses at most ``max_training_rows`` documents, sampled by id
    hash. Cues are selected from the raw texts, and their weights are fitted on the deobfuscated
    texts. With no labelled documents, every score is 0.5.
    """
    ngram_stats = CorpusNgramStats.of(docs)
    with scratch_scope(docs.sparkSession):
        examples = _sample_training_rows(docs, labels, max_training_rows)
        label_table = examples.select("example", "toxic").toArrow().sort_by("example")
        is_toxic = label_table["toxic"].to_numpy()
        toxic_rate = (int(is_toxic.sum()) + 1) / (len(is_toxic) + 2)
        cues = _select_toxic_features(
            _with_features(examples.select("toxic", "text")), toxic_rate
        )
        cue_counts = _extract_restored_features(
            examples.selectExpr("example AS doc", "text"), ngram_stats, cues
        )
        features = _compute_feature_values(cue_counts).toArrow()

    features = features.append_column("code", pc.index_in(features["cue"], cues))
    features = features.sort_by([("code", "ascending"), ("doc", "ascending")])
    row_indices = np.searchsorted(
        label_table["example"].to_numpy(), features["doc"].to_numpy()
    )
    bounds = np.searchsorted(features["code"].to_numpy(), np.arange(len(cues) + 1))
    values = features["strength"].to_numpy()
    columns = [
        (row_indices[start:end], values[start:end]) for start, end in pairwise(bounds)
    ]
    weights, bias = _fit_weights(is_toxic, columns)
    return ToxicityModel(
        ngram_stats, cues.filter(weights > 0), weights[weights > 0], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) to every row.

    Null and empty texts score the same as a text with no cues, and long texts are not truncated.
    Identical texts get identical scores regardless of id. Empty input returns no rows. Other
    columns are preserved; the two added ones overwrite any of the same name.
    """
    joined = pack_row_struct(docs).join(
        broadcast_if_small(model.evidence(docs)), "doc", "left"
    )
    return unpack_row_struct(
        joined, score=model.score(), predicted=(model.score() >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows `score_toxicity` scores below ``threshold``, preserving columns and duplicates."""
    # Weights are non-negative, so omitting below-threshold evidence does not change the result.
    toxic_evidence = model.evidence(docs).where(model.score() >= threshold)
    joined = pack_row_struct(docs).join(
        broadcast_if_small(toxic_evidence), "doc", "left"
    )
    return unpack_row_struct(joined.where(model.score() < threshold))
