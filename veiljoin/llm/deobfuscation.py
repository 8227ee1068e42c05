"""Deobfuscation of words such as ``1d10t``, ``i d i o t``, ``id iot`` or ``idioot``.

Each ambiguous word is expanded into a lattice of the letters its characters may represent, with a
noisy-channel cost for each obfuscation. Viterbi decoding finds the most likely path under a
character language model trained on the corpus itself. Other words are left unchanged.

The model's counts stay in a DataFrame. Each distinct word is decoded once, and each task is joined
with only the n-grams reachable from its lattices.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.llm.batches import split_batches
from veiljoin.llm.tables import store, texts

ORDER = 5
# Maps leetspeak digits and symbols to the letters they can represent.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "+": "t",
    "!": "il",
    "|": "il",
    "*": "aeiou",
}
# Noisy-channel costs, in nats.
LEET_COST = 1.0
REPEAT_COST = 1.5
SPACING_COST = 0.5
# Merge two separate words only if the merged form is about 1,000 times more likely.
REJOINING_COST = 7.0
# Cost of interpreting a digit or symbol in the middle of a word literally.
LITERAL_COST = 9.0

# Target character count for each block of words that a task decodes together.
BLOCK_CHARACTERS = 50_000

_SMOOTHING = 8.0
_CACHED = 1 << 16
# Placeholder for the whitespace between spaced-out letters, so they are decoded as one word.
_TIE = "‿"
_SYMBOLS = re.escape("".join(LEET))
_SINGLE = rf"(?:[^\W_]|[{_SYMBOLS}])"
_SPELT_OUT = re.compile(rf"(?<!\w){_SINGLE}(?:[ \t]+{_SINGLE}){{2,}}(?!\w)")
# Surrounding punctuation is not obfuscation, unless it could represent the word's first letter.
_PUNCTUATION = r"(?:[^\w@$€]|_|\${3,})"
_LEADING = re.compile(rf"(?:(?![!|+][^\W\d_]){_PUNCTUATION})*+")
_TRAILING = re.compile(rf"{_PUNCTUATION}*+")
# Matches words that are all letters with no consecutive repeats, or that contain no letters.
_PLAIN = re.compile(r"(?:([^\W\d_])(?!\1))*+|[\W\d_]*+")
# Coarse prefilter for _SPELT_OUT that Arrow evaluates over whole batches.
_MAY_SPELL_OUT = r"(?:^|[^\pL\pN])\S[ \t]+\S[ \t]+\S(?:[^\pL\pN]|$)"

Lattice = list[list[tuple[str, float]]]


def split_words(lowercased: pa.Array) -> pa.ListArray:
    """Split each text on whitespace into dictionary-encoded tokens."""
    tokens = pc.ascii_split_whitespace(lowercased)
    return pa.ListArray.from_arrays(tokens.offsets, tokens.values.dictionary_encode())


def split_and_merge_spaced_letters(raw_texts: pa.Array) -> pa.ListArray:
    """Lowercase and apply `split_words`, merging three or more spaced-out letters into one word."""
    lowercased = pc.utf8_lower(raw_texts.fill_null(""))
    mask = pc.match_substring_regex(lowercased, _MAY_SPELL_OUT)
    merged = [
        _SPELT_OUT.sub(lambda match: _TIE.join(match[0].split()), text)
        for text in lowercased.filter(mask).to_pylist()
    ]
    return split_words(
        pc.replace_with_mask(lowercased, mask, pa.array(merged, lowercased.type))
    )


def letter_runs(words: pa.Array) -> pa.ListArray:
    """Split each word on non-letters. Leading or trailing non-letters produce empty strings."""
    return pc.split_pattern_regex(words, r"\PL+")


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Count character n-grams up to length ``ORDER`` in the documents' space-padded words.

    Returns ``ngram`` and its count ``n``. Rare n-grams are not pruned, since they determine how
    obfuscated rare words are decoded.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts = pc.ascii_split_whitespace(
                pc.utf8_lower(batch["text"])
            ).values.value_counts()
            yield pa.RecordBatch.from_struct_array(counts).rename_columns(
                ["piece", "n"]
            )

    def explode_and_sum(df: DataFrame, array_expr: str, col_name: str) -> DataFrame:
        exploded = df.selectExpr(f"explode({array_expr}) AS {col_name}", "n")
        return exploded.groupBy(col_name).agg(F.sum("n").alias("n"))

    token_counts = (
        texts(docs).select("text").mapInArrow(count_tokens, "piece string, n long")
    )
    token_counts = token_counts.groupBy("piece").agg(F.sum("n").alias("n"))
    word_counts = explode_and_sum(
        token_counts, r"regexp_extract_all(piece, '\\p{L}+', 0)", "word"
    )
    # Every n-gram is a prefix of the longest n-gram starting at the same position.
    longest = f"regexp_extract_all(concat(' ', word, ' '), '(?=(.{{2,{ORDER}}}))')"
    prefixes = "transform(sequence(1, length(longest)), k -> left(longest, k))"
    return explode_and_sum(
        explode_and_sum(word_counts, longest, "longest"), prefixes, "ngram"
    )


def build_lattice(word: str) -> Lattice:
    """List the (candidate, cost) pairs for each run of identical characters; " " ends a word."""
    slots = []
    for char, run in groupby(word):
        length = len(list(run))
        if char.isalpha():
            candidates, letters, cost = [], char, 0.0
        else:
            literal_cost = LITERAL_COST if char in LEET else 0.0
            insertion_cost = REJOINING_COST if char == " " else SPACING_COST
            candidates = [(" ", literal_cost), ("", literal_cost + insertion_cost)]
            letters, cost = LEET.get(char, ""), LEET_COST
        for repeats in range(1, min(length, 3) + 1):
            candidates += [
                (c * repeats, cost + REPEAT_COST * (repeats < length)) for c in letters
            ]
        slots.append(candidates)
    return slots


def _find_ambiguous_span(word: str) -> slice | None:
    """Return the slice of ``word`` that has multiple possible decodings, or None."""
    span = slice(
        _LEADING.match(word).end(), len(word) - _TRAILING.match(word[::-1]).end()
    )
    return None if _PLAIN.fullmatch(word[span]) else span


def get_required_ngrams(words: Iterable[str]) -> set[str]:
    """Return every n-gram whose count may be looked up while decoding ``words``."""
    transitions = set()
    for word in words:
        contexts = {" "}
        for candidates in (
            [*build_lattice(word[span]), [(" ", 0.0)]]
            if (span := _find_ambiguous_span(word))
            else []
        ):
            extended = {
                context + candidate
                for context in contexts
                for candidate, _ in candidates
            }
            contexts = {
                " " if seq.endswith(" ") else seq[1 - ORDER :] for seq in extended
            }
            transitions |= extended
    longest = {
        seq[start : start + ORDER] for seq in transitions for start in range(len(seq))
    }
    return {ngram[:length] for ngram in longest for length in range(1, ORDER + 1)}


class CharacterModel:
    """An interpolated character n-gram model for a corpus of ``total_chars`` characters."""

    def __init__(self, ngram_counts: Mapping[str, int], total_chars: int):
        self._counts = ngram_counts
        self._characters = total_chars

    def _probability(self, context: str, char: str) -> float:
        probability = (self._counts.get(char, 0) + 1) / (self._characters + 256)
        for start in reversed(range(len(context))):
            context_count = self._counts.get(context[start:], 0)
            ngram_count = self._counts.get(context[start:] + char, 0)
            probability = (ngram_count + _SMOOTHING * probability) / (
                context_count + _SMOOTHING
            )
        return probability

    def advance(self, context: str, chars: str) -> tuple[str, float]:
        """Consume ``chars`` and return the updated context and their negative log-likelihood."""
        cost = 0.0
        for char in chars:
            if char != " " or context != " ":
                cost -= math.log(self._probability(context, char))
            context = " " if char == " " else (context + char)[1 - ORDER :]
        return context, cost


class WordDecoder:
    """Decodes words using a `CharacterModel` built from the given n-gram counts."""

    def __init__(self, ngram_counts: Mapping[str, int], total_chars: int):
        self.advance = lru_cache(_CACHED)(
            CharacterModel(ngram_counts, total_chars).advance
        )

    def decode(self, slots: Lattice) -> str:
        """Find the lowest-cost lattice path using Viterbi over language-model contexts."""
        states = {" ": (0.0, None)}
        for candidates in [*slots, [(" ", 0.0)]]:
            next_states = {}
            for context, (path_cost, path) in states.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self.advance(context, candidate)
                    cost = path_cost + channel_cost + model_cost
                    if (
                        next_context not in next_states
                        or cost < next_states[next_context][0]
                    ):
                        next_states[next_context] = cost, (candidate, path)
            states = next_states
        parts, path = [], states[" "][1]
        while path:
            candidate, path = path
            parts.append(candidate)
        return " ".join("".join(reversed(parts)).split())

    def restore_word(self, word: str) -> str:
        if span := _find_ambiguous_span(word):
            word = (
                word[: span.start]
                + self.decode(build_lattice(word[span]))
                + word[span.stop :]
            )
        return word.replace(_TIE, " ")


@dataclass(frozen=True)
class CorpusNgramStats:
    """The materialized `count_ngrams` output and total character count for a corpus."""

    ngrams: DataFrame
    characters: int

    @classmethod
    def of(cls, docs: DataFrame) -> CorpusNgramStats:
        ngrams = store(count_ngrams(docs), "ngrams")
        return cls(
            ngrams, ngrams.where("length(ngram) = 1").agg(F.sum("n")).first()[0] or 0
        )

    def restore(self, words: DataFrame) -> DataFrame:
        """Return each distinct lowercase ``word`` with its most likely decoding as ``restored``."""
        total_chars = self.characters

        def list_block_ngrams(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
            ngrams = pa.array(
                get_required_ngrams(block["word"].to_pylist()), pa.string()
            )
            return pa.table({"block": pa.repeat(key[0], len(ngrams)), "ngram": ngrams})

        def decode_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
            counts = dict(
                zip(block_counts["ngram"].to_pylist(), block_counts["n"].to_pylist())
            )
            restored = map(
                WordDecoder(counts, total_chars).restore_word, block["word"].to_pylist()
            )
            return pa.table(
                {"word": block["word"], "restored": pa.array(restored, pa.string())}
            )

        vocab = store(words.select("word").distinct(), "words")
        num_blocks = (
            vocab.agg(F.sum(F.length("word"))).first()[0] or 0
        ) // BLOCK_CHARACTERS + 1
        blocks = vocab.withColumn(
            "block", F.pmod(F.xxhash64("word"), F.lit(num_blocks))
        )
        required = blocks.groupBy("block").applyInArrow(
            list_block_ngrams, "block long, ngram string"
        )
        counts_by_block = required.join(self.ngrams, "ngram").groupBy("block")
        cogrouped = blocks.groupBy("block").cogroup(counts_by_block)
        # Materialize so that a downstream Python UDF does not need a second, concurrent worker.
        return store(
            cogrouped.applyInArrow(decode_block, "word string, restored string"),
            "restored",
        )
