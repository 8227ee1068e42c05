import math
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_kept,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import pairs
from veiljoin.llm import deobfuscation, tables
from veiljoin.llm.cue_sieve import CuePrefilter
from veiljoin.llm.deobfuscation import (
    ORDER,
    CorpusNgramStats,
    WordDecoder,
    count_ngrams,
    build_lattice,
)
from veiljoin.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from veiljoin.storage.tables import create_literal_df

# Synthetic insults and their obfuscated variants.
INSULTS = ["grobnitt", "woolsnark", "fizzwaste"]
OBFUSCATIONS = {
    "gr0bn1tt": "grobnitt",
    "GR0BN!77!": "grobnitt!",
    "g r o b n i t t": "grobnitt",
    "w.o.o.l.s.n.a.r.k,": "woolsnark,",
    "wooooolsnaaaark": "woolsnark",
    "w 0 0 l $ n 4 r k": "woolsnark",
    "(f*zzw@st3)": "(fizzwaste)",
    "groobnitt": "grobnitt",
    "fizzwaaste.": "fizzwaste.",
    "gro bnitt": "grobnitt",
    "wools nark": "woolsnark",
}


def create_labels_df(spark, rows):
    return create_literal_df(spark, list(rows), "doc_id long, toxic int")


def labelled_texts():
    generator, rows = TextGenerator(1), []
    for n in range(600):
        words = generator.words(generator.random.choice([5, 50, 500]))
        for _ in range(2 * (n % 7 == 0)):
            insult = generator.random.choice(INSULTS) + generator.random.choice(
                ["", "", "", "s", "ish"]
            )
            words.insert(generator.random.randrange(len(words)), insult)
        rows.append((" ".join(words), int(n % 7 == 0)))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    texts = [text for text, _ in labelled_texts()]
    return with_conflicting_columns(create_docs_df(spark, texts + edge_case_rows()))


@pytest.fixture(scope="module")
def model(spark, docs):
    train_labels = [(n, toxic) for n, (_, toxic) in enumerate(labelled_texts()[:400])]
    edge_case_labels = [(None, 1), (3, None), (0, 0), (77777, 1), (1000, 0), (1021, 0)]
    return fit_toxicity(
        docs,
        with_conflicting_columns(
            create_labels_df(spark, train_labels + train_labels + edge_case_labels)
        ),
        350,
    )


def test_ngram_counts_include_every_word(spark):
    texts = ["Ab, ab\tÉ! x-ray", "banana bandana " * 3, None, ""]
    padded = [
        f" {word} "
        for text in texts
        for word in re.findall(r"\w+", (text or "").lower())
    ]
    expected = Counter(
        word[start:end]
        for word in padded
        for start in range(len(word) - 1)
        for end in range(start + 1, min(start + ORDER, len(word)) + 1)
    )
    assert pairs(count_ngrams(create_docs_df(spark, texts)), "ngram", "n") == expected


def test_restores_rare_word_among_many_frequent_ngrams(spark):
    # Synthetic corpus: every trigram over 50 letters twice, plus one rare word obfuscated below.
    frequent_words = " ".join(
        map("".join, product(map(chr, range(0x4E00, 0x4E32)), repeat=3))
    )
    ngram_stats = CorpusNgramStats.of(
        create_docs_df(spark, [frequent_words, frequent_words, "quolm"])
    )
    assert (
        ngram_stats.restore(
            create_literal_df(spark, [("qu*1m",)], "word string")
        ).first()[1]
        == "quolm"
    )
    assert ngram_stats.ngrams.count() > 4 * 50**3


@pytest.mark.parametrize("word", ["l1ll1", "b.a.n", "b4nnn@n*", "1-1", "baan ana"])
def test_viterbi_finds_minimum_cost_path(word):
    padded = " lily  ill  banana  ban  a "
    ngrams = Counter(padded[i : i + n] for i in range(len(padded)) for n in range(1, 6))
    decoder = WordDecoder(ngrams, len(padded))
    costs = {}
    for path in product(*build_lattice(word)):
        text = " ".join("".join(candidate for candidate, _ in path).split())
        cost = sum(cost for _, cost in path) + decoder.advance(" ", text + " ")[1]
        costs[text] = min(cost, costs.get(text, cost))
    assert costs[decoder.decode(build_lattice(word))] == pytest.approx(
        min(costs.values())
    )


def test_classifies_held_out_documents_correctly(docs, model):
    held_out_df = score_toxicity(
        docs.where("doc_id BETWEEN 400 AND 599"), model
    ).orderBy("doc_id")
    assert [row.predicted for row in held_out_df.collect()] == [
        t for _, t in labelled_texts()[400:]
    ]


def test_restores_and_flags_obfuscated_insults_and_preserves_benign_words(spark, model):
    benign_texts = ["kalo, miren!", "(2024) 3.14 *** tusa$$$"]
    texts = [f"kalo {word} miren {word}" for word in OBFUSCATIONS] + benign_texts
    docs = create_docs_df(spark, texts)
    assert pairs(model.explain(docs), "doc_id", "restored") == dict(
        enumerate(OBFUSCATIONS.values())
    )
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [1] * len(OBFUSCATIONS) + [0, 0]
    words_df = create_literal_df(
        spark, [(word,) for word in " ".join(benign_texts).split()], "word string"
    )
    assert all(
        word == restored
        for word, restored in model.language.restore(words_df).collect()
    )


@given(st.text("il1é*.x", max_size=6))
def test_cue_prefilter_has_no_false_negatives(word):
    cues = ["ill", "lé", "ex "]
    candidates = (
        f" {''.join(text for text, _ in path)} "
        for path in product(*build_lattice(word))
    )
    if any(f" {cue}" in candidate for candidate in candidates for cue in cues):
        assert CuePrefilter(cues).passes(pa.array([word])).all()


def test_scores_match_brute_force_decoding_with_full_model(spark, model, monkeypatch):
    monkeypatch.setattr(deobfuscation, "BLOCK_CHARACTERS", 100)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    decoder = WordDecoder(
        pairs(model.language.ngrams, "ngram", "n"), model.language.characters
    )
    weights = dict(zip(model.cues.to_pylist(), model.weights))
    generator = TextGenerator(7)

    def obfuscate(word):
        i = generator.random.randrange(len(word))
        return (
            word[:i]
            + generator.random.choice([*"01*-", "", word[i] * 2])
            + word[i + 1 :]
        )

    def brute_force_score(text):
        tokens = re.findall(
            r"[^\W\d_]+", " ".join(map(decoder.restore_word, text.split()))
        )
        cue_counts = Counter(
            cue for token in tokens for cue in weights if f"{token} ".startswith(cue)
        )
        margin = model.bias + sum(
            weights[cue] * (2 - 1 / count) for cue, count in cue_counts.items()
        )
        return 1 / (1 + math.exp(-margin))

    word_lists = (
        [*generator.words(9), *generator.random.choices(INSULTS, k=n % 4)]
        for n in range(60)
    )
    texts = [" ".join(map(obfuscate, words)) for words in word_lists]
    rows = score_toxicity(
        create_docs_df(spark, [*enumerate(texts)] * 2), model
    ).collect()
    assert [row.score for row in rows] == pytest.approx(
        [brute_force_score(row.text) for row in rows]
    )


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_insults(spark, model):
    rows = edge_case_rows()
    docs = create_docs_df(spark, [*rows, (None, f"{rows[7][1]} grobnitt woolsnark")])
    filtered = drop_toxic(
        with_conflicting_columns(docs).selectExpr("*", "'mine' score"), model
    ).collect()
    assert_extra_columns_kept(filtered)
    assert (
        Counter(row[:2] for row in filtered) == Counter(rows)
        and filtered[0].score == "mine"
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())


@pytest.mark.parametrize("texts", [[], ["a text", None]])
def test_scores_default_to_one_half_without_labels(spark, texts):
    docs = create_docs_df(spark, texts)
    scored_df = score_toxicity(docs, fit_toxicity(docs, create_labels_df(spark, [])))
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [
        (0.5, 0)
    ] * len(texts)
