from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_kept,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from veiljoin.llm.packing import (
    assemble_sequences,
    best_fit_runs,
    split_into_pieces,
    pack,
)
from veiljoin.llm.tokenizing import get_tokenizer_path
from veiljoin.storage.tables import create_literal_df

TOKENIZER = "word_bpe_49k.json"


def naive_best_fit(lengths, capacity):
    """Return the sorted sequence fill sizes from textbook best-fit decreasing bin packing."""
    fill_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in fill_sizes if size + length <= capacity]:
            fill_sizes[fill_sizes.index(max(candidates))] += length
        else:
            fill_sizes.append(length)
    return sorted(fill_sizes)


def get_validated_fill_sizes(placements):
    fill_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_sizes[sequence_id]
        fill_sizes[sequence_id] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    ),
    st.integers(1, 9),
)
def test_best_fit_runs_match_naive_best_fit(case, repeats):
    capacity = case[0]
    lengths = case[1] * repeats + case[1][::2]
    runs = list(best_fit_runs(Counter(lengths), capacity))
    assert [run.first_rank + n for run in runs for n in range(run.pieces)] == [
        *range(len(lengths))
    ]
    placements = [
        (
            run.first_sequence + n // run.each,
            run.filled + n % run.each * run.length,
            run.length,
        )
        for run in runs
        for n in range(run.pieces)
    ]
    assert get_validated_fill_sizes(placements) == naive_best_fit(lengths, capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    assert len(list(best_fit_runs(histogram, 2048))) < 20_000


def test_documents_round_trip_through_packed_sequences(spark):
    generator = TextGenerator(1)
    rows = [(n, generator.text(n)) for n in range(120)] + edge_case_rows()
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    packed_df = pack(split_into_pieces(docs, get_tokenizer_path(TOKENIZER), 128), 128)
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = enumerate(range(0, len(ids), 128))
        expected += [
            (doc_id, piece, start, tuple(ids[start : start + 128]))
            for piece, start in starts
        ]
    sequences = assemble_sequences(packed_df).collect()
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(sequence_tokens[p.sequence_id][p.offset : p.offset + p.length]),
        )
        for p in pieces
    ]
    assert Counter(actual) == Counter(expected)
    fill_sizes = get_validated_fill_sizes(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert fill_sizes == naive_best_fit([p.length for p in pieces], 128)


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length"
    )
    pieces = with_conflicting_columns(pieces)
    single_partition_rows, multi_partition_rows = (
        sorted(pack(pieces.repartition(n), 16).collect()) for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert_extra_columns_kept(single_partition_rows)


def test_rejects_pieces_with_invalid_lengths(spark):
    rows = [(1, 0, 17), (2, 0, None), (3, 0, 0), (4, 0, 16)]
    with pytest.raises(ValueError, match="3 pieces"):
        pack(create_literal_df(spark, rows, "doc_id long, piece int, length long"), 16)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            split_into_pieces(create_docs_df(spark, []), get_tokenizer_path(TOKENIZER))
        ).collect()
        == []
    )
