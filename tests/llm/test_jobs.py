"""Test the built-in jobs and the pipeline on a corpus with injected cases and on empty tables."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import test_alignment, test_quality
from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_kept,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, run_selected_jobs
from veiljoin.llm import queries
from veiljoin.llm.tables import store
from veiljoin.llm.tokenizing import get_tokenizer_path

COLUMNS = {
    queries.benchmark_decontamination: "doc_id item_id first_word similarity",
    queries.best_fit_packing: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.shuffled_shards: "doc_id size text_crc32 law shard slot grown_shard",
    queries.hilbert_neighbours: "query_id rank vec_id score",
    queries.licence_scan: "doc_id licences category is_licence_text",
    queries.substring_dedup: "doc_id text removed_spans removed_bytes",
    queries.simhash_near_dedup: "doc_id fingerprint component_id",
    queries.line_dedup: "doc_id text removed_lines",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.wavelet_token_shards: "doc_id start n_tokens ids_crc32",
    queries.tokenizer_alignment: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    queries.quality_rules: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    ),
    corpus_pipeline.run: "doc_id piece start length ids ids_crc32 sequence_id offset",
}
SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
TOXIC = range(0, 200, 10)
WITH_FOOTER = range(1, 200, 10)
REWRAPPED = 300
LEAKY = 301
FOOTER = TextGenerator(1).text(12)
ITEM = TextGenerator(2).text(25)


def build_test_texts():
    generator = TextGenerator(3)
    texts = {n: f"{generator.text(30)}\n{generator.text(30)}" for n in range(200)}
    # Nonsense words stand in for real insults.
    texts |= {n: f"{texts[n]} grobnitt woolsnark" for n in TOXIC}
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in WITH_FOOTER}
    return texts | {
        REWRAPPED: texts[2].replace("\n", " "),
        LEAKY: f"{generator.text(40)} {ITEM}",
    }


ROWS = [*build_test_texts().items(), *edge_case_rows()]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def write_tables(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write the test corpus with held-out labels deliberately flipped to expose label leakage."""
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=[(n, text, None if text is None else len(text)) for n, text in ROWS],
        labels=[(n, int((n in TOXIC) != is_held_out(n))) for n in range(200)],
        benchmark=[(0, ITEM), (None, None)],
    )


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


def iter_token_ids(tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, np.array([*ids, 0], "<u4")


@pytest.mark.parametrize("job", COLUMNS)
def test_empty_input_returns_expected_columns_and_no_rows(on_empty_tables, job):
    result = on_empty_tables[job].result()
    assert (result.column_names, len(result)) == (COLUMNS[job].split(), 0)


def test_checksums_match_texts_and_token_ids(spark, planted_dir):
    def get_row_counts(job, *columns):
        return Counter(map(tuple, job(spark, planted_dir).select(*columns).collect()))

    contents = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    assert get_row_counts(
        queries.shuffled_shards, "doc_id", "size", "text_crc32", "law"
    ) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents
    )
    assert get_row_counts(
        queries.wavelet_token_shards, "doc_id", "n_tokens", "ids_crc32"
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(ids))
        for doc_id, ids in iter_token_ids(queries.SHARD_TOKENIZER)
    )
    assert get_row_counts(
        queries.best_fit_packing, "doc_id", "start", "ids_crc32"
    ) == Counter(
        (doc_id, start, zlib.crc32(ids[start : start + 2048]))
        for doc_id, ids in iter_token_ids(queries.PACKING_TOKENIZER)
        for start in range(0, len(ids), 2048)
    )


def test_alignment_groups_are_hashed_unless_empty(spark, planted_dir):
    expected = [
        (*counts, groups and sha256(groups.encode()).hexdigest())
        for *counts, groups in test_alignment.brute_force(ROWS)[0]
    ]
    assert_same_rows(
        queries.tokenizer_alignment(spark, planted_dir).collect(), expected
    )


def test_quality_rules_match_reference_sql(spark, tmp_path, standard_dir):
    rows = [*ROWS, *enumerate(test_quality.LOW_QUALITY_TEXTS.values())]
    for input_dir in (write_tables(tmp_path, documents=rows), standard_dir):
        result = queries.quality_rules(spark, input_dir).toArrow()
        assert_matches_sql(result, queries.QUALITY_RULES_SQL, input_dir)


def test_held_out_labels_are_excluded_from_training(spark, planted_dir):
    predictions = queries.toxicity_scores(spark, planted_dir).drop("score").collect()
    expected = [(n, n is not None and is_held_out(n), int(n in TOXIC)) for n, _ in ROWS]
    assert Counter(map(tuple, predictions)) == Counter(expected)


def test_each_stage_removes_only_its_target_content(spark, planted_dir):
    # Add a 4 MB document with the benchmark item and footer at the very end.
    generator = TextGenerator(4)
    large_text = "\n".join(
        [*(generator.text(50) for _ in range(12_000)), f"{generator.text(40)} {ITEM}"]
    )
    large_doc_df = create_docs_df(spark, [(400, f"{large_text}\n{FOOTER}")]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet").union(large_doc_df)
    docs = store(
        with_conflicting_columns(docs).selectExpr("*", "'mine' AS removed_lines"),
        "docs",
    )
    expected = Counter([*ROWS, (400, f"{large_text}\n{FOOTER}")])
    footer_rows = [row for row in expected if row[0] in [*WITH_FOOTER[1:], 400]]
    blank_rows = [row for row in ROWS if not (row[1] or "").split()]
    duplicate_rows = [row for row, count in expected.items() if count > 1]
    changes = {
        "toxicity": ([row for row in ROWS if row[0] in TOXIC], []),
        "line_dedup": (
            footer_rows,
            [(n, text.rpartition("\n")[0]) for n, text in footer_rows],
        ),
        "simhash_near_dedup": ([ROWS[200], *blank_rows[1:], *duplicate_rows], []),
        "benchmark_decontamination": ([ROWS[201], (400, large_text)], []),
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(changes)
    for name, stage in filter_stages:
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, planted_dir), name)
        expected = expected - Counter(changes[name][0]) + Counter(changes[name][1])
        rows = docs.collect()
        assert (
            docs.dtypes == input_dtypes and Counter(row[:2] for row in rows) == expected
        )
        assert all(
            r.n_chars == len(r.text) and r.removed_lines == "mine"
            for r in rows
            if r.text
        )
        assert_extra_columns_kept(rows)
    first_pieces = pack(spark, docs, planted_dir).where("piece = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        n for n, _ in expected.elements()
    )
