"""Tests for quality measures against a Python reference, rule ordering and short-circuiting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_kept,
    create_docs_df,
    edge_case_rows,
    get_python_operators,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, pairs, physical_plan
from veiljoin.llm.quality import (
    ALL_RULES,
    MEASURES,
    Cascade,
    CascadeStep,
    assess_quality,
    drop_low_quality,
    order_rules,
    plan_cascade,
)

TEXT_GENERATOR = TextGenerator(8)
# Maps each rule to a synthetic text that it must reject.
LOW_QUALITY_TEXTS = {
    "symbols": " | ".join(TEXT_GENERATOR.words(60)),
    "repeated_lines": "\n".join(
        f"{TEXT_GENERATOR.text(12)}\nshare this" for _ in range(12)
    ),
    "word_length": " ".join("".join(TEXT_GENERATOR.words(8)) for _ in range(20)),
    "few_letters": " ".join(str(7**power) for power in range(3, 20)),
    "capitals": TEXT_GENERATOR.text(60).upper(),
    "small_vocabulary": " ".join(
        TEXT_GENERATOR.random.choices(TEXT_GENERATOR.words(9), k=120)
    ),
    "bullet_list": "\n".join(f"- {TEXT_GENERATOR.text(8)}" for _ in range(9)),
    "cut_lines": "\n".join(f"{TEXT_GENERATOR.text(12)}..." for _ in range(9)),
    "placeholder": f"{TEXT_GENERATOR.text(20)} Lorem ipsum dolor",
    "few_words": TEXT_GENERATOR.text(9),
    "repeated_passages": f"{TEXT_GENERATOR.text(40)} " * 2,
}


def brute_force_measures(text):
    """Compute the five quality measures and ``base_failed`` in plain Python."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words)


def test_measures_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a ",
        "🙂",
        "\n",
        "\r\n",
        "\x0b",
        "\x0c",
        "\t",
        "#",
        "<|",
        "\x85",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += ["x " * count for count in range(4, 12)]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = assess_quality(
        with_conflicting_columns(create_docs_df(spark, rows))
    ).collect()
    # ``kept`` is the only conflicting column that an output column overwrites.
    assert {row.kept for row in actual} == {True, False}
    assert_extra_columns_kept([row.asDict() | {"kept": "kept"} for row in actual])
    assert_same_rows(
        [
            [row[name] for name in ("doc_id", "text", *MEASURES, "base_failed")]
            for row in actual
        ],
        [(doc_id, text, *brute_force_measures(text)) for doc_id, text in rows],
    )
    assert not any(row.kept for row in actual if row.base_failed)


def test_allows_at_most_20_percent_repeated_words(spark):
    def make_text(n_filler):
        return f"one two three four five {TEXT_GENERATOR.text(n_filler)} one two three four five"

    assessed_df = assess_quality(create_docs_df(spark, [make_text(40), make_text(39)]))
    assert pairs(assessed_df, "doc_id", "rejected_by") == {0: None, 1: "base"}


def test_measures_long_text_without_truncation(spark):
    text = (
        "\n".join(TEXT_GENERATOR.text(500) for _ in range(600))
        + "\nthe very same last line #" * 2
    )
    (row,) = (
        assess_quality(create_docs_df(spark, [text]))
        .select(*MEASURES, "base_failed")
        .collect()
    )
    assert row == brute_force_measures(text)


def test_each_rule_rejects_its_low_quality_example(spark):
    docs = create_docs_df(spark, list(LOW_QUALITY_TEXTS.values()))
    rejection_cols = [
        Cascade([CascadeStep(name, ALL_RULES[name], 1, 0, 0)]).rejected_by()
        for name in LOW_QUALITY_TEXTS
    ]
    rows = docs.select("doc_id", *rejection_cols).collect()
    assert [row[1 + row.doc_id] for row in sorted(rows)] == list(ALL_RULES)


def test_keeps_clean_text_in_any_rule_order_without_python_operators(spark):
    clean = [TEXT_GENERATOR.text(count) for count in (10, 11, 30, 200, 3000)]
    docs = with_conflicting_columns(
        create_docs_df(
            spark, [*clean, *LOW_QUALITY_TEXTS.values(), None, (0, clean[0])]
        )
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and "Exchange" not in physical_plan(
        filtered_df
    )
    reversed_cascade = Cascade(plan_cascade(docs).steps[::-1])
    for result_df in (
        filtered_df,
        assess_quality(docs).where("kept"),
        docs.where(reversed_cascade.rejected_by().isNull()),
        drop_low_quality(docs, sample_rows=0),
    ):
        assert sorted(column(result_df, "doc_id")) == [0, 0, 1, 2, 3, 4]
    assert not get_python_operators(spark, lambda: assess_quality(docs).collect())


def test_plan_cascade_orders_cheap_and_selective_rules_first(spark):
    docs = create_docs_df(
        spark, [f"{i % 10} {TEXT_GENERATOR.text(50)}" for i in range(400)]
    )
    rules = {
        "idle": "NULL",
        "costly": "sha2(repeat(text, 5000), 512) != '' AND words[0] < '6'",
        "cheap": "words[0] < '5'",
    }
    steps = plan_cascade(docs, rules).steps
    assert [step.name for step in steps] == ["cheap", "costly", "idle"]
    assert [step.selectivity for step in steps] == pytest.approx([0.5, 0.6, 0])
    assert [step.gain for step in steps] == pytest.approx([0.5, 0.1, 0])
    assert steps[1].cost > 2 * steps[0].cost


def test_redundant_rule_is_ordered_last():
    rejections = np.array([[1, 1, 0], [0, 0, 1], [0, 0, 0]], bool)
    rules = dict.fromkeys(["first", "twin", "other"], "true")
    cascade = order_rules(
        rules, np.array([1, 1, 5]), rejections, np.array([0.5, 0.1, 0.4])
    )
    assert [step.name for step in cascade.steps] == ["first", "other", "twin"]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = "IF(size(words) < 2, raise_error('reached'), false)"
    cascade = Cascade(
        [
            CascadeStep("short", "size(words) < 2", 1, 0, 0),
            CascadeStep("trap", raising_rule, 1, 0, 0),
        ]
    )
    docs = create_docs_df(spark, ["one", "one two"]).repartition(2)
    result_df = docs.withColumn("by", cascade.rejected_by())
    assert pairs(result_df, "doc_id", "by") == {0: "short", 1: None}


def test_empty_input_empty_rules_and_invalid_rule_names(spark):
    empty_df = create_docs_df(spark, [])
    assert [step.name for step in plan_cascade(empty_df).steps] == list(ALL_RULES)
    assert (
        assess_quality(empty_df).collect() == drop_low_quality(empty_df).collect() == []
    )
    assert drop_low_quality(create_docs_df(spark, [None]), {}).count() == 1
    with pytest.raises(ValueError):
        plan_cascade(empty_df, {"it's": "true"})
