from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_kept,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan
from veiljoin.llm import substring_dedup, tables
from veiljoin.llm.substring_dedup import (
    GEAR,
    MIN_BYTES,
    WINDOW,
    chunk_bounds,
    dedup_substrings,
    gear_hashes,
)


def split_into_chunks(text):
    return [text[start:end] for start, end in pairwise(chunk_bounds(text))]


def brute_force(texts):
    seen, results = set(), []
    for text in texts:
        deduped, run = b"", b""
        for chunk in [*split_into_chunks(text.encode()), b""]:
            if chunk in seen:
                run += chunk
            else:
                deduped = deduped + (run if len(run) < MIN_BYTES else b"") + chunk
                run = b""
                seen.update([chunk] if chunk else [])
        results.append(deduped.decode())
    return results


@given(st.binary())
def test_gear_hashes_match_reference_rolling_hash(data):
    state, expected = 0, []
    for byte in data:
        expected.append(state := (2 * state + int(GEAR[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text(), st.integers(1, 40))
def test_chunks_cover_text_and_respect_utf8_boundaries(text, repeats):
    assert (
        "".join(chunk.decode() for chunk in split_into_chunks(text.encode() * repeats))
        == text * repeats
    )


def test_insertion_changes_only_nearby_chunks():
    text = TextGenerator(1).text(2000).encode()
    for offset in range(0, len(text), 997):
        assert (
            len(
                set(split_into_chunks(text))
                - set(split_into_chunks(text[:offset] + b" new " + text[offset:]))
            )
            <= 4
        )


def test_repeated_word_runs_share_chunks_regardless_of_length():
    assert len(brute_force(["so " * 100, "and " + "so " * 777])[1]) < 100


def test_removes_duplicate_passages_and_preserves_other_text(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    generator = TextGenerator(2)
    passages = [generator.text(51) for _ in range(100)]
    phrase = generator.text(12)
    originals = [
        f"{generator.text(n)} {passages[n]} {generator.text(9)} {phrase}"
        for n in range(100)
    ]
    duplicates = [
        f"{generator.text(n % 7)} {passages[n % 100]} {generator.text(n % 5)}"
        for n in range(300)
    ]
    texts = originals + duplicates
    rows = dedup_substrings(create_docs_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == brute_force(texts)
    assert [row.removed_bytes > 0 for row in rows] == [False] * 100 + [True] * 300
    for row, text in zip(rows[100:], duplicates):
        ((start, end),) = row.removed_spans
        assert text.encode()[:start] + text.encode()[end:] == row.text.encode()
        assert row.removed_bytes == end - start


def test_keeps_first_occurrence_of_passage_repeated_within_document(spark):
    generator = TextGenerator(3)
    passage = generator.text(80)
    prefix = f"{generator.text(20)} {passage} {generator.text(30)}"
    texts = [
        f"{prefix} {passage} {generator.text(30)} {passage}",
        f"{passage} {passage}",
    ]
    rows = dedup_substrings(create_docs_df(spark, texts)).orderBy("doc_id").collect()
    assert [row.text.count(passage[60:-60]) for row in rows] == [1, 0]
    assert rows[0].text.startswith(prefix) and len(rows[0].removed_spans) == 2
    assert [row.text for row in rows] == brute_force(texts)


def test_removed_spans_match_naive_substring_search(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_CHUNKS", 300)
    generator, texts = TextGenerator(4), []
    sources = [generator.words(150) for _ in range(40)]
    for words in sources * 2:
        word_offset = (
            generator.random.randrange(100) if len(texts) >= len(sources) else 0
        )
        texts.append(
            " ".join(
                [*generator.words(20), *words[word_offset:], *generator.words(20)]
            ).encode()
        )
    docs = create_docs_df(spark, [text.decode() for text in texts]).repartition(3)
    seen_text = b""
    for row, text in zip(
        dedup_substrings(docs).orderBy("doc_id").collect(), texts, strict=True
    ):
        removed = {i for span in row.removed_spans for i in range(*span)}
        duplicate_starts = [
            i for i in range(len(text) - 279) if text[i : i + 280] in seen_text
        ]
        assert all(text[start:end] in seen_text for start, end in row.removed_spans)
        assert all(
            {i + 2 * WINDOW, i + 280 - 2 * WINDOW} <= removed for i in duplicate_starts
        )
        assert bool(removed) == bool(duplicate_starts) == (row.doc_id >= len(sources))
        seen_text += text + b"\0"


def test_chunks_are_deduplicated_per_task_and_shuffled_once(spark):
    passage = TextGenerator(5).text(100)
    docs = create_docs_df(spark, [passage] * 300).coalesce(3)
    n_shuffled = (
        substring_dedup._chunk_documents(docs, WINDOW)
        .where("chunk IS NOT NULL")
        .count()
    )
    assert n_shuffled == docs.rdd.getNumPartitions() * len(
        set(split_into_chunks(passage.encode()))
    )
    plan = physical_plan(substring_dedup._find_duplicate_spans(docs, MIN_BYTES, WINDOW))
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = edge_case_rows()
    duplicates = [
        (None, rows[7][1]),
        (5000, rows[7][1]),
        (5000, rows[7][1]),
        (5001, rows[5][1]),
    ]
    result = dedup_substrings(
        with_conflicting_columns(create_docs_df(spark, rows + duplicates))
    ).collect()
    assert_extra_columns_kept(result)
    periodic = [(doc_id, *brute_force([text])) for doc_id, text in rows[4:6]]
    expected = [
        *rows[:4],
        *periodic,
        *rows[6:],
        duplicates[0],
        (5000, ""),
        (5000, ""),
        (5001, ""),
    ]
    assert Counter(row[:2] for row in result) == Counter(expected)


def test_empty_input(spark):
    assert dedup_substrings(create_docs_df(spark, [])).collect() == []
