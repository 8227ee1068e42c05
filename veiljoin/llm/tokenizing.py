"""Batch tokenization with a pretrained tokenizer, caching the token ids of each distinct word."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from veiljoin.llm.batches import array_from_buffer, utf8_bytes

# Per-worker cache limits, in words and in bytes of word text. Words that don't fit are re-encoded.
REMEMBERED_WORDS = 2_000_000
REMEMBERED_BYTES = 32 << 20
# Small enough that the encodings are still in the CPU cache when they are read.
_WORDS_PER_CALL = 8
ID_LISTS = pa.list_(pa.uint32())
# UTF-8 lead bytes of whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_MARKS = '!"#$%&)*,.'
_IS_MARK = np.isin(np.arange(256), list(_MARKS.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_TRIAL_TEXT = f" It's  one of   12 345 ,\n\n in \t New York \u00a0 \u0301 Σ 's a{'a'.join(_MARKS)}  "


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space and before punctuation that follows a letter.

    Also returns the index of each text's first word.
    """
    data, bounds = utf8_bytes(texts)
    candidates = np.flatnonzero(data[1:-1] < ord("0")) + 1
    is_leading_space = (data[candidates] == ord(" ")) & ~_MAY_START_SPACE[
        data[candidates + 1]
    ]
    is_trailing_punct = _IS_MARK[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[is_leading_space | is_trailing_punct]] = True
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary)
    return array_from_buffer(data, split_points, pa.string()), np.searchsorted(
        split_points, bounds
    )


class WordTokenCache:
    """A bounded cache of token ids per word that calls ``encode`` only for cache misses."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], ID_LISTS)

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        query_indices = pc.index_in(self._known, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays([self._known_ids, self._encode(misses)])
        if (
            len(ids) <= REMEMBERED_WORDS
            and self._known.nbytes + misses.nbytes <= REMEMBERED_BYTES
        ):
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_indices)

    def __call__(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        return self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)


class Encoder:
    """A batch encoder matching the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most tokenizers pre-tokenize into words before merging, so a text's ids are the concatenation of
    its words' ids. Falls back to whole texts if the tokenizer splits a probe text differently. With
    ``plain_specials``, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str, *, plain_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._word_ids = WordTokenCache(self._encode)
        self._by_word = self._splits_at_words()

    def _splits_at_words(self) -> bool:
        if (pre_tokenizer := self._tokenizer.pre_tokenizer) is None:
            return False
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" ".join([*added_tokens, _TRIAL_TEXT])])
        words = _split_words(probe)[0]
        pieces = [
            [
                piece
                for text in texts.to_pylist()
                for piece, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
            for texts in (probe, words)
        ]
        ids_match = self._encode(probe).flatten() == self._encode(words).flatten()
        return pieces[0] == pieces[1] and ids_match

    def _encode(self, words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        ids = array("I")
        offsets = array("i", [0])
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        if self._by_word:
            words, text_offsets = _split_words(texts)
            ids = self._word_ids(words)
        else:
            ids = self._encode(texts.fill_null(""))
            text_offsets = np.arange(len(texts) + 1)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `ids`, but append ``eos_id`` to each text."""
        ids, bounds = self.ids(texts)
        ids_with_eos = np.insert(ids, bounds[1:], eos_id)
        return ids_with_eos.astype("<u4", copy=False), bounds + np.arange(len(bounds))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a getter for the per-worker encoder."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder
