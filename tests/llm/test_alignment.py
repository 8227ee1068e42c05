"""Test cross-tokenizer alignment against full-text tokenization and byte-range comparison."""

import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    TextGenerator,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from veiljoin.llm import pair_runs, token_bytes
from veiljoin.llm.alignment import align_tokenizers
from veiljoin.llm.queries import PIECE_TOKENIZER, SHARD_TOKENIZER
from veiljoin.llm.tokenizing import get_tokenizer_path

A_FILE = get_tokenizer_path(SHARD_TOKENIZER)
B_FILE = get_tokenizer_path(PIECE_TOKENIZER)
TEXT_FRAGMENTS = [
    *"ab Z.,'\n\t\r\x00é漢🙂 ́�12",
    "  ",
    "'s",
    "the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(A_FILE)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=B_FILE)


@cache
def piece_speller():
    return token_bytes.piece_speller(Path(B_FILE).read_bytes())


def get_token_spans(text):
    """Return each tokenizer's (id, start, end) byte spans, or empty lists if there are no tokens."""
    a_tokenizer, b_tokenizer = tokenizers()
    if not text:
        return [], []
    a_tokens = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return [], []
    # A byte-level token has one character per byte, so len() gives its byte length.
    return tuple(
        [
            (n, *span)
            for n, span in zip(ids, pairwise(accumulate(map(len, tokens), initial=0)))
        ]
        for ids, tokens in ((a_tokens.ids, a_tokens.tokens), (b_ids, b_bytes))
    )


def brute_force(rows):
    """Compute the expected rows of `Alignment.documents` and `Alignment.pairs`."""
    aligned = []
    counts = Counter()
    max_counts = Counter()
    for doc_id, text in rows:
        a_spans, b_spans = get_token_spans(text)
        tokens_by_byte = [
            [token for token in side for _ in range(*token[1:])]
            for side in (a_spans, b_spans)
        ]
        links = [(a[0], b[0]) for a, b in set(zip(*tokens_by_byte, strict=True))]
        boundaries = sorted({end for *_, end in a_spans} & {end for *_, end in b_spans})
        groups = [
            "|".join(
                ",".join(str(t[0]) for t in dict.fromkeys(side[lo:hi]))
                for side in tokens_by_byte
            )
            for lo, hi in pairwise([0, *boundaries])
        ]
        aligned.append(
            (
                (doc_id, len(a_spans), len(b_spans), len(boundaries), len(links)),
                links,
                ";".join(groups),
            )
        )
        counts.update(links)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    documents = [
        (
            *stats,
            sum(counts[p] == max_counts[p[1]] for p in links),
            sum(map(counts.get, links)),
            groups,
        )
        for stats, links, groups in aligned
    ]
    return documents, [
        (*pair, n, n == max_counts[pair[1]]) for pair, n in counts.items()
    ]


def mixed_rows(count):
    generator = TextGenerator(3)
    rng = random.Random(3)
    texts = [generator.text(rng.randrange(1, 60)) for _ in range(count)]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 30)))
        for _ in range(count)
    ]
    return list(
        enumerate([*texts, "a ▁ mark is not spelt back", " ", "  lead and trail  "])
    )


def assert_matches_brute_force(alignment, rows):
    expected_documents, expected_pairs = brute_force(rows)
    assert_same_rows(alignment.documents().collect(), expected_documents)
    assert_same_rows(alignment.pairs().collect(), expected_pairs)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), min_size=1),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    texts = ["".join(fragments).replace("▁", "_") or "x" for fragments in texts]
    ids, offsets = piece_speller().ids(pa.array([" " + text for text in texts]))
    assert [
        ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == tokenizers()[1].encode(texts)


def test_falls_back_to_full_text_encoding_when_round_trip_check_fails(monkeypatch):
    monkeypatch.setattr(token_bytes, "_TRIAL_TEXT", "▁")
    encoder = token_bytes.piece_speller(Path(B_FILE).read_bytes())
    tokens, is_exact = encoder.tokens(pa.array([" one  two", " a▁b"]))
    assert tokens.ids[: tokens.bounds[1]].tolist() == tokenizers()[1].encode("one  two")
    assert is_exact.tolist() == [True, False]


def test_matches_brute_force_with_edge_cases_and_conflicting_columns(spark):
    rows = mixed_rows(60) + edge_case_rows()
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    assert_matches_brute_force(align_tokenizers(docs, A_FILE, B_FILE), rows)


def test_matches_brute_force_with_spills_and_multilevel_merges(spark, monkeypatch):
    monkeypatch.setattr(pair_runs, "FAN_IN", 3)
    monkeypatch.setattr("veiljoin.llm.alignment._PORTION_BYTES", 500)
    rows = mixed_rows(60) + [(500 + n, "the same hot text") for n in range(60)]
    docs = create_docs_df(spark, rows).repartition(3)
    alignment = align_tokenizers(docs, A_FILE, B_FILE, buffer_links=300)
    assert alignment._blocks > 9
    assert_matches_brute_force(alignment, rows)


def test_handles_partition_exceeding_block_row_limit(spark):
    num_rows = (1 << pair_runs.ROW_BITS) + 20_000
    docs = spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS doc_id", "'a' AS text"
    )
    result = align_tokenizers(docs, A_FILE, B_FILE, keep=[]).documents()
    assert result.groupBy(result.columns[1:]).count().collect() == [
        (1, 1, 1, 1, 1, num_rows, num_rows)
    ]


def test_all_tied_pairs_count_as_best(spark):
    # The second tokenizer's single token "12" overlaps three tokens from the first.
    (row,) = (
        align_tokenizers(create_docs_df(spark, ["12"]), B_FILE, A_FILE)
        .documents()
        .collect()
    )
    assert row[1:7] == (3, 1, 1, 3, 3, 3)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_corpus_without_tokens_has_no_pairs(spark, rows):
    assert_matches_brute_force(
        align_tokenizers(create_docs_df(spark, rows), A_FILE, B_FILE), rows
    )


def test_rejects_ids_exceeding_key_width():
    with pytest.raises(ValueError):
        pair_runs.occurrence_keys(
            np.array([1 << pair_runs.ID_BITS]), np.array([0]), np.array([0])
        )
