import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    TextGenerator,
    assert_extra_columns_kept,
    create_docs_df,
    edge_case_rows,
    get_python_operators,
    with_conflicting_columns,
)
from tests.support import session_settings
from veiljoin.llm import decontamination, tables
from veiljoin.llm.decontamination import drop_contaminated, find_contamination
from veiljoin.llm.window_hashes import fingerprint_windows, word_hashes
from veiljoin.storage.tables import create_literal_df


def create_benchmark_df(spark, rows):
    return create_docs_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force(texts, items):
    """Return the maximum sliding-window similarity per (document, item) pair, if at least 0.8."""
    items = [re.findall(r"\w+", item.casefold()) for item in items]
    item_counts = Counter(shingle for item in items for shingle in shingles(item))
    idf = {
        s: math.ceil(1000 * math.log1p(len(items) / n)) for s, n in item_counts.items()
    }
    similarities = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w+", text.casefold())
        for item_id, item in enumerate(items):
            item_shingles = shingles(item)
            if item_shingles & shingles(words):
                window_size = len(item) + 2 * decontamination.MARGIN
                overlaps = (
                    shingles(words[i : i + window_size]) & item_shingles
                    for i in range(len(words))
                )
                max_weight = max(sum(map(idf.get, overlap)) for overlap in overlaps)
                similarities[doc_id, item_id] = max_weight / sum(
                    map(idf.get, item_shingles)
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def collect_matches(spark, texts, items):
    result = find_contamination(
        create_docs_df(spark, texts), create_benchmark_df(spark, items)
    ).collect()
    return {(row.doc_id, row.item_id): row for row in result}


def test_finds_copies_at_any_length_and_offset_without_python_udfs(spark):
    generator = TextGenerator(1)
    lengths = [1, 2, 3, 6, 7, 13, 14, 28, 29, 58, 59, 200]
    items = [" ".join([f"q{n}", *generator.words(n - 1)]) for n in lengths]
    texts = [generator.text(300) for _ in range(20)]
    expected = {}
    for item_id, item in enumerate(items):
        for offset in range(20):
            expected[len(texts), item_id] = offset
            variant = item.upper().replace(" ", ",\n") if offset % 2 else item
            texts.append(
                f"{generator.text(offset)} {variant}! {generator.text(offset % 3 * 10)}"
            )
    matches = {}
    assert not get_python_operators(
        spark, lambda: matches.update(collect_matches(spark, texts, items))
    )
    assert {pair: row.first_word for pair, row in matches.items()} == expected
    assert {row.similarity for row in matches.values()} == {1.0}


def test_edited_copy_similarities_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    generator = TextGenerator(2)
    template = generator.text(10)
    items = [f"{template} {generator.text(n)}" for n in range(20, 100, 8)]
    texts = [
        f"{generator.text(n % 23)} {generator.edited(items[n % 10], 1 + n % 3)} {generator.text(9)}"
        for n in range(150)
    ]
    texts += [f"{template} {generator.text(60)}", items[9][: len(items[9]) // 2]]
    expected = brute_force(texts, items)
    actual = collect_matches(spark, texts, items)
    assert all(
        row.similarity == pytest.approx(expected[pair]) for pair, row in actual.items()
    )
    assert len(expected) > 80 and actual.keys() == expected.keys()


def test_finds_all_copies_meeting_threshold_regardless_of_edit_position(spark):
    # Generate variants of synthetic items by substitution, insertion, rotation and truncation.
    generator, texts = TextGenerator(4), []
    items = [generator.words(n) for n in (9, 14, 29, 31, 33, 37, 59)] + [
        generator.words(6) * 5
    ]
    for words in items:
        for i in range(len(words)):
            head, tail = words[:i], words[i:]
            variants = (
                [*head, "x", *tail[1:]],
                head + generator.words(i % 13) + tail,
                tail + head,
                head,
            )
            texts += (
                " ".join(generator.words(i % 19) + variant) for variant in variants
            )
    items = [" ".join(words) for words in items]
    actual = {
        pair: row.similarity
        for pair, row in collect_matches(spark, texts, items).items()
    }
    assert actual == pytest.approx(brute_force(texts, items))


def simhash(window):
    features = [
        word ^ prev << 1 if word < 0 else word for prev, word in pairwise([0, *window])
    ]
    bit_counts = [sum(feature >> bit & 1 for feature in features) for bit in range(64)]
    return sum((2 * n > len(window)) << bit for bit, n in enumerate(bit_counts))


@pytest.mark.parametrize("sizes", [decontamination.WINDOW_SIZES, (41,), (5, 29)])
def test_fingerprint_is_simhash_of_long_words_and_short_word_bigrams(spark, sizes):
    words = [TextGenerator(n).random.getrandbits(64) - 2**63 for n in range(50)] + [
        -(2**62) - 1
    ] * 41
    words_df = create_literal_df(spark, [(words,)], "words array<long>")
    actual = fingerprint_windows(words_df, sizes, "sequence(0, 90)").collect()
    assert sorted(
        (start, size, fingerprint % 2**64) for start, size, fingerprint in actual
    ) == [
        (start, size, simhash(words[start : start + size]))
        for start in range(91)
        for size in sizes
        if start + size <= 91
    ]


def test_candidate_pairs_match_windows_within_hamming_radius(spark):
    generator = TextGenerator(5)
    items = [generator.text(length) for length in (12, 20, 33, 60)]
    texts = [
        f"{generator.text(n % 4)} {generator.edited(items[n % 4], 1 + n // 8)}"
        for n in range(64)
    ]
    docs = create_docs_df(spark, texts)
    hashed_df = create_docs_df(spark, items).select("doc_id", word_hashes("text"))
    items_df = hashed_df.selectExpr(
        "doc_id AS item", "words", "size(words) AS length", "5 AS width"
    )
    windows_df = tables.store(decontamination.item_windows(items_df), "wanted")
    window_rows = windows_df.collect()
    assert [
        max(row.size for row in window_rows if row.item == n) for n in range(4)
    ] == [11, 15, 29, 41]

    distances = defaultdict(list)
    for doc_id, words in docs.select("doc_id", word_hashes("text")).collect():
        for size in {row.size for row in window_rows}:
            for fingerprint in (
                simhash(words[i : i + size]) for i in range(len(words) - size + 1)
            ):
                for row in (row for row in window_rows if row.size == size):
                    distances[doc_id, row.item] += [
                        (fingerprint ^ row.fingerprint % 2**64).bit_count()
                    ]
    candidates = {}
    for radius in (0, 7):
        pairs = decontamination.candidate_pairs(docs, windows_df, radius).select(
            "doc.doc_id", "item"
        )
        candidates[radius] = set(pairs.collect())
        assert candidates[radius] == {
            pair for pair, dists in distances.items() if min(dists) <= radius
        }
    assert set() < candidates[0] < candidates[7]


def test_zero_radius_misses_edited_copies_found_by_default_radius(spark):
    items = [TextGenerator(n).words(21) for n in range(10, 20)]
    docs = create_docs_df(
        spark, [" ".join([*words[:-1], "changed"]) for words in items]
    )
    benchmark = create_benchmark_df(spark, list(map(" ".join, items)))
    assert find_contamination(docs, benchmark, radius=0).count() == 0
    assert find_contamination(docs, benchmark).count() > 5


def test_codegen_for_all_window_sizes_stays_under_jit_method_size_limit(spark, capsys):
    window_rows = [(0, size, 0) for size in decontamination.WINDOW_SIZES]
    windows_df = tables.store(
        create_literal_df(spark, window_rows, "item long, size int, fingerprint long"),
        "own",
    )
    docs = tables.store(create_docs_df(spark, ["a text"]), "docs")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        decontamination.candidate_pairs(docs, windows_df, 7).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = edge_case_rows()
    item = TextGenerator(3).text(20)
    contaminated_rows = [
        (None, item),
        (7, item),
        (7, item),
        (rows[10][0], item),
        (8, f"{rows[7][1]} {item}"),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows + contaminated_rows))
    items = [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    benchmark = with_conflicting_columns(create_benchmark_df(spark, items))
    matches = [row[:2] for row in find_contamination(docs, benchmark).collect()]
    assert Counter(matches) == Counter(
        {(doc_id, n) for doc_id, _ in contaminated_rows for n in (1, None)}
    )
    clean_rows = drop_contaminated(docs, benchmark).collect()
    assert_extra_columns_kept(clean_rows)
    assert Counter(row[:2] for row in clean_rows) == Counter(rows)


@pytest.mark.parametrize(("texts", "items"), [([], ["an item"]), (["a text"], [])])
def test_empty_input_returns_no_matches(spark, texts, items):
    assert collect_matches(spark, texts, items) == {}
