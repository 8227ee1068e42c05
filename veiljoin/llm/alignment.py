"""Aligning the tokens that two tokenizers, A and B, give for the same texts.

Both cut the bytes of a space followed by the text. Offsets where an A token and a B token both end
divide them into *groups*, and two tokens whose bytes overlap form a *link*. Counting the links of
every id pair over the corpus shows which A token each B token most often stands for, as is needed
to carry embeddings or logits from one vocabulary to the other. `pair_runs` does the counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veiljoin.llm import pair_runs
from veiljoin.llm.batches import array_from_buffer, split_batches, utf8_bytes
from veiljoin.llm.tables import store, texts
from veiljoin.llm.token_bytes import (
    TokenBytesEncoder,
    TokenBatch,
    broadcast_token_bytes_encoder,
)

# Links that a task buffers, at eight bytes each, before it spills them.
BUFFER_LINKS = 4_000_000
_PORTION_BYTES = 1 << 20
_BATCH_ROWS = 1 << 14
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT_SCHEMA = (
    "place long, doc_id long, n_a long, n_b long, n_groups long, n_links long"
)
_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3
# What follows an id inside a side, at the end of A's side, of a group, and of a text.
_SEPARATORS = (",", "|", ";", "")


def _tokenize_both(
    a: TokenBytesEncoder, b: TokenBytesEncoder, originals: pa.Array
) -> tuple[TokenBatch, TokenBatch]:
    """Both sides' tokens, for those texts that are not empty and that both spell exactly."""
    spaced = pc.binary_join_element_wise("", originals.cast(pa.string()), " ")
    (a_tokens, a_is_exact), (b_tokens, b_is_exact) = a.tokens(spaced), b.tokens(spaced)
    usable = a_is_exact & b_is_exact & (pc.binary_length(originals).to_numpy() > 0)
    return a_tokens.only(usable), b_tokens.only(usable)


def _compute_links(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each link: the numbers of its two tokens, and whether it is the last of its group.

    Between one token end and the next, on whichever side, just one pair of tokens overlaps.
    """
    marks = np.zeros(a.sizes.sum() + 1, np.uint8)
    marks[np.cumsum(a.sizes)] = _A_ENDS
    marks[np.cumsum(b.sizes)] |= _B_ENDS
    ends = marks[marks > 0]
    a_ends, b_ends = ends != _B_ENDS, ends != _A_ENDS
    return np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends, ends == _BOTH_END


def _format_groups(
    a: TokenBatch,
    b: TokenBatch,
    a_last: np.ndarray,
    b_last: np.ndarray,
    numerals: pa.Array,
) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``, given the last tokens of all groups."""
    sides = np.column_stack(
        [np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)]
    ).ravel()
    is_a = np.repeat(np.arange(len(sides)) % 2 == 0, sides)
    ids = np.empty(len(is_a), np.uint32)
    ids[is_a], ids[~is_a] = a.ids, b.ids

    separators = np.zeros(len(ids), np.uint8)
    side_ends = np.cumsum(sides) - 1
    bounds = a.bounds + b.bounds
    for kind, places in enumerate(
        [side_ends[::2], side_ends[1::2], bounds[bounds > 0] - 1], 1
    ):
        separators[places] = kind
    data, offsets = utf8_bytes(numerals.take(ids * len(_SEPARATORS) + separators))
    return array_from_buffer(data, offsets[bounds], pa.string())


def _align_and_spill(
    docs: DataFrame,
    a: Callable[[], TokenBytesEncoder],
    b: Callable[[], TokenBytesEncoder],
    buffer_links: int,
) -> DataFrame:
    """One row for each document, which has a ``place``, and one for each run, which has none."""
    struct = StructType.fromDDL(
        f"{_DOCUMENT_SCHEMA}, groups string, {pair_runs.RUN_SCHEMA}"
    )
    schema = to_arrow_schema(struct)

    def align(
        batch: pa.RecordBatch, block: int, numerals: pa.Array
    ) -> tuple[dict, np.ndarray]:
        a_tokens, b_tokens = _tokenize_both(a(), b(), batch["text"])
        a_at, b_at, closes = _compute_links(a_tokens, b_tokens)
        n_links = np.diff(np.searchsorted(a_at, a_tokens.bounds))
        columns = {
            "place": batch["place"],
            "doc_id": batch["doc_id"],
            "n_a": np.diff(a_tokens.bounds),
            "n_b": np.diff(b_tokens.bounds),
            "n_groups": np.diff(np.searchsorted(a_at[closes], a_tokens.bounds)),
            "n_links": n_links,
            "groups": _format_groups(
                a_tokens, b_tokens, a_at[closes], b_at[closes], numerals
            ),
        }
        rows = np.repeat(batch["place"].to_numpy() - block, n_links)
        return columns, pair_runs.occurrence_keys(
            a_tokens.ids[a_at], b_tokens.ids[b_at], rows
        )

    def spilled(block: int, buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        return pa.RecordBatch.from_pylist(list(pair_runs.spill(block, keys)), schema)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_count = max(len(a().spellings), len(b().spellings))
        numerals = pa.array(
            [f"{n}{mark}" for n in range(id_count) for mark in _SEPARATORS]
        )
        short = (
            part
            for batch in batches
            for part in pa.table(batch).to_batches(_BATCH_ROWS)
        )
        block, buffer = 0, []
        for batch in split_batches(short, _PORTION_BYTES):
            first = batch["place"][0].as_py()
            too_many_rows = first + len(batch) - block > 1 << pair_runs.ROW_BITS
            if buffer and (too_many_rows or sum(map(len, buffer)) >= buffer_links):
                yield spilled(block, buffer)
            block = block if buffer else first
            columns, keys = align(batch, block, numerals)
            buffer.append(keys)
            absent = {field.name: pa.nulls(len(batch), field.type) for field in schema}
            yield pa.record_batch(absent | columns, schema)
        if buffer:
            yield spilled(block, buffer)

    return (
        texts(docs)
        .withColumn("place", F.monotonically_increasing_id())
        .mapInArrow(work, struct)
    )


@dataclass(frozen=True)
class Alignment:
    """The stored outcome of `align_tokenizers`, per document and per pair of ids."""

    _documents: DataFrame
    _runs: DataFrame
    _totals: DataFrame
    _blocks: int

    def documents(self) -> DataFrame:
        """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, two sums and the kept columns.

        ``count_sum`` adds up the corpus-wide count of each link's pair. ``n_best`` is the number of
        links whose pair has the highest count among those of its B id; all tied pairs have.
        """
        sums = pair_runs.compute_document_contributions(
            self._runs, self._totals, self._blocks
        )
        joined = self._documents.join(sums, "place", "left").fillna(
            0, ["n_best", "count_sum"]
        )
        kept = self._documents.drop("place", "doc_id", *_COUNTS).columns
        return joined.select("doc_id", *_COUNTS, "n_best", "count_sum", *kept)

    def pairs(self) -> DataFrame:
        """``a_id``, ``b_id`` and ``count`` of each linked pair, and if it ``is_best`` for B."""
        return pair_runs.pair_table(self._totals)


def align_tokenizers(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    *,
    keep: Sequence[Column | str] = ("groups",),
    buffer_links: int = BUFFER_LINKS,
) -> Alignment:
    """Align every whole text under two tokenizers, and count the links of all id pairs.

    Each file is a byte-level ``.json`` tokenizer or a SentencePiece ``.model``. The strings of
    special tokens are plain text. A document's ``groups`` read ``a1,a2|b1;a3|b2,b3``. As they are
    larger than the text, ``keep`` says what to store of them: any expressions over that column.

    A text that is null or empty, or that either side does not spell back byte for byte, has no
    tokens: its counts are zero and its groups empty. Every input row gives one document and adds
    to the counts, also with a null or repeated id. A very long text is aligned whole by one task,
    other columns are ignored, and an empty table gives empty results.
    """
    a, b = (
        broadcast_token_bytes_encoder(docs.sparkSession, file)
        for file in (a_file, b_file)
    )
    run_columns = StructType.fromDDL(pair_runs.RUN_SCHEMA).names
    rows = _align_and_spill(docs, a, b, buffer_links)
    # Documents and runs are written together, so that a retried task keeps their places in step.
    spilled = store(
        rows.select("place", "doc_id", *_COUNTS, *keep, *run_columns), "spilled"
    )
    runs = spilled.where("block IS NOT NULL").select(*run_columns)
    blocks = runs.select("block").distinct().count()
    totals = store(pair_runs.total_counts(runs, blocks), "pair-counts")
    return Alignment(
        spilled.where("place IS NOT NULL").drop(*run_columns), runs, totals, blocks
    )
