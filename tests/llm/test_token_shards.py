from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    TextGenerator,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from veiljoin.llm import tokenizing
from veiljoin.llm.token_shards import Shard, TokenShards, write_token_shards
from veiljoin.llm.tokenizing import Encoder, get_tokenizer_path
from veiljoin.llm.wavelet import WaveletMatrix

TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000\u0301'sΣA1.,$é漢🙂“",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 0)
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert encoders[0]._by_word
    assert_same_ids(*encoders, texts)


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 0)
    for _ in range(2):
        assert_same_ids(*encoders, [TextGenerator(4).text(3000)])


def test_encodes_full_text_when_tokenizer_merges_across_spaces(encoders):
    tokenizer = Tokenizer.from_str(encoders[1].to_str())
    tokenizer.pre_tokenizer = None
    assert_same_ids(
        Encoder(tokenizer.to_str()), tokenizer, ["in the be gin ning", None]
    )


@settings(deadline=None)
@given(
    st.sampled_from([1, 5, 255, 2**32 - 1]).flatmap(
        lambda n: st.lists(st.integers(0, n))
    ),
    st.integers(1, 64),
)
def test_wavelet_matrix_queries_match_source_array(values, repeats):
    values = np.array(values * repeats, np.uint32)
    matrix = WaveletMatrix.build(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(len(values))).tolist()
        == [*values]
    )
    for value in {*values[:4].tolist(), 0, 3, 2**33}:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert matrix.count(value) == (values == value).sum()


def test_shards_round_trip_documents_in_order_and_support_search(spark, folder):
    generator = TextGenerator(1)
    rows = [(n * 37 % 101, generator.text(n)) for n in range(101)] + edge_case_rows()
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    write_token_shards(
        docs, f"{folder}/tokens", get_tokenizer_path(TOKENIZER), shard_bytes=2000
    )
    shards = TokenShards(spark, f"{folder}/tokens")
    stored = shards.documents().orderBy("start").collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    expected = [
        (n, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0))
        for n, t in rows
    ]
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in stored
    ]
    assert Counter(actual) == Counter(expected) and shards.manifest.count() > 8
    assert [n for n, _ in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]

    corpus = [
        (n, offset, token) for n, ids in actual for offset, token in enumerate(ids)
    ]
    counts = Counter(token for *_, token in corpus)
    common_token = counts.most_common(20)[-1][0]
    query_tokens = [0, common_token, 10**6]
    assert dict(shards.count(query_tokens).collect()) == {
        token: counts[token] for token in query_tokens
    }
    occurrences = [
        (pos, n, offset)
        for pos, (n, offset, token) in enumerate(corpus)
        if token == common_token
    ]
    assert [
        tuple(row) for row in shards.find(common_token).orderBy("position").collect()
    ] == occurrences
    positions_df = spark.range(-97, len(corpus) + 200, 97).toDF("position")
    assert dict(shards.at(positions_df).collect()) == {
        n: corpus[n][2] for n in range(0, len(corpus), 97)
    }


def test_raises_on_corrupt_missing_or_existing_files(spark, folder):
    args = create_docs_df(spark, ["some text"]), folder, get_tokenizer_path(TOKENIZER)
    write_token_shards(*args)
    with pytest.raises(FileExistsError):
        write_token_shards(*args)
    (shard_path,) = Path(folder, "shards").glob("*.wm")
    # The checksum is corrupted on purpose.
    content = bytearray(shard_path.read_bytes())
    content[32] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(bytes(content))
    shard_path.unlink()
    with pytest.raises(FileNotFoundError):
        TokenShards(spark, folder)


def test_empty_input(spark, folder):
    shards = write_token_shards(
        create_docs_df(spark, []), folder, get_tokenizer_path(TOKENIZER)
    )
    assert shards.documents().collect() == []
