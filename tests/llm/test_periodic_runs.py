"""Tests for periodic run detection against a brute-force search over all periods and offsets."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    TextGenerator,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan
from veiljoin.llm.batches import lengths_to_offsets
from veiljoin.llm.periodic_runs import find_periodic_runs, detect_runs


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_words=24, min_repeats=3):
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=0, append=0)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_long = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            min_periods.setdefault(span, period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def assert_runs_match_brute_force(sequences, min_words, min_repeats=3):
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    codes = np.array([code for sequence in sequences for code in sequence], np.int32)
    expected = [
        (offset + start, length, period)
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in brute_force_runs(sequence, min_words, min_repeats)
    ]
    assert list(zip(*detect_runs(codes, offsets, min_words, min_repeats))) == expected


def test_all_short_binary_sequences():
    assert_runs_match_brute_force(list(product([0, 1], repeat=13)), min_words=1)


def test_every_short_period_repeated_exactly_three_times():
    periods = (
        period for length in range(1, 12) for period in product([0, 1], repeat=length)
    )
    assert_runs_match_brute_force([period * 3 for period in periods], min_words=1)


def test_highly_repetitive_sequences():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    nested = [0]
    for level in range(1, 7):
        nested = nested * 3 + [level]
    thue_morse = [i.bit_count() % 2 for i in range(1024)]
    assert_runs_match_brute_force([fibonacci, nested, thue_morse], min_words=1)


PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 5)), max_size=3).map(
        lambda parts: [code for part, repeats in parts for code in part * repeats][:400]
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=4),
    st.sampled_from([1, 7, 24]),
    st.integers(3, 5),
)
def test_random_nested_repetitions(sequences, min_words, min_repeats):
    assert_runs_match_brute_force(sequences, min_words, min_repeats)


def test_edge_cases_with_conflicting_columns_match_brute_force(spark):
    generator = TextGenerator(5)
    phrase = generator.text(9)
    texts = [
        "x " * 23,
        "x " * 24,
        "x " * 20,
        "x " * 30,
        "a\tb\x0bc\x0c\r\n" * 9,
        "x X " * 12,
    ]
    texts += [
        f"{phrase} " * 3,
        f"{phrase} {phrase} {phrase.rpartition(' ')[0]}",
        "\x1c \x85 " * 12,
    ]
    texts.append(f"{generator.text(30)} {('ha ' * 25 + 'so ') * 4} {generator.text(7)}")
    rows = [*enumerate(texts), *edge_case_rows()]
    result_df = find_periodic_runs(
        with_conflicting_columns(create_docs_df(spark, rows))
    )
    expected = []
    for doc_id, text in rows:
        runs = brute_force_runs(words := split_words(text))
        expected.append((doc_id, len(words), runs, collapsed(words, runs)))
    assert_same_rows(result_df.collect(), expected)
    assert [len(runs) for _, _, runs, _ in expected[:10]] == [
        0,
        1,
        0,
        0,
        1,
        1,
        1,
        0,
        1,
        5,
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_searches_long_text_without_truncation(spark):
    period = " ".join(f"w{i}" for i in range(100_001))
    text = "start " + f"{period} " * 5 + "z " * 400_000
    (row,) = find_periodic_runs(create_docs_df(spark, [text])).collect()
    assert row.runs == [(1, 500_005, 100_001), (500_006, 400_000, 1)]
    assert row.collapsed == f"start {period} z"


def test_handles_empty_input_and_rejects_min_repeats_of_two(spark):
    assert find_periodic_runs(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(create_docs_df(spark, []), min_repeats=2)
