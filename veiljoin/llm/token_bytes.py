"""A common interface to byte-level and SentencePiece tokenizers that tracks token byte spans."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from veiljoin.llm.batches import array_from_buffer, lengths_to_offsets, utf8_bytes
from veiljoin.llm.tokenizing import ID_LISTS, Encoder, WordTokenCache

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARK = "▁"
# A model that leaves this probe text unchanged is assumed not to normalize any input.
_TRIAL_TEXT = "  Two  spaces,\ttab\r\nﬁ é  Ａ "


class TokenBatch(NamedTuple):
    """Flattened token ``ids`` for a batch of texts, their byte ``sizes``, and per-text offsets."""

    ids: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def only(self, text_mask: np.ndarray) -> TokenBatch:
        """Keep the tokens of texts selected by ``text_mask``; other texts become empty entries."""
        if text_mask.all():
            return self
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        return TokenBatch(
            self.ids[token_mask],
            self.sizes[token_mask],
            lengths_to_offsets(counts * text_mask),
        )


@dataclass(frozen=True)
class TokenBytesEncoder:
    """A tokenizer for texts with a leading space. ``spellings`` maps each token id to its bytes."""

    ids: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    spellings: pa.Array

    def tokens(self, texts: pa.Array) -> tuple[TokenBatch, np.ndarray]:
        """Return the tokens and a mask of the texts that round-trip byte for byte."""
        ids, bounds = self.ids(texts)
        data, byte_offsets = utf8_bytes(self.spellings.take(ids).view(pa.string()))
        is_lossless = pc.equal(
            array_from_buffer(data, byte_offsets[bounds], pa.binary()),
            texts.cast(pa.binary()),
        )
        return TokenBatch(ids, np.diff(byte_offsets), bounds), is_lossless.to_numpy(
            zero_copy_only=False
        )


def byte_level_speller(definition: bytes) -> TokenBytesEncoder:
    """Build an encoder from the JSON definition of a byte-level tokenizer."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    codepoint_to_byte = dict(enumerate(non_printable, 0x100))
    encoder = Encoder(definition.decode(), plain_specials=True)
    id_to_token = {token_id: token for token, token_id in encoder.vocabulary().items()}
    token_bytes = [
        id_to_token.get(token_id, "")
        .translate(codepoint_to_byte)
        .encode("latin-1", "replace")
        for token_id in range(max(id_to_token) + 1)
    ]
    return TokenBytesEncoder(encoder.ids, pa.array(token_bytes, pa.binary()))


def piece_speller(model: bytes) -> TokenBytesEncoder:
    """Build an encoder from a SentencePiece model, which adds the leading space itself.

    No token can span a byte pair that occurs in no vocabulary piece. Texts are split at all such
    pairs, and each distinct segment is encoded once. Falls back to encoding whole texts if the
    model normalizes its input or has pieces that continue past a newline.
    """
    processor = SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SPACE_MARK, " ").encode()

    def encode(texts: list[str]) -> pa.Array:
        return pa.array(processor.encode(texts, num_threads=1), ID_LISTS)

    def encode_whole_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = encode([text[1:] for text in texts.to_pylist()])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    token_bytes = [id_to_bytes(token_id) for token_id in range(len(processor))]
    normalizes = (
        processor.normalize(_TRIAL_TEXT).replace(_SPACE_MARK, " ") != " " + _TRIAL_TEXT
    )
    if normalizes or any(b"\n" in piece[:-1] for piece in token_bytes):
        return TokenBytesEncoder(encode_whole_texts, pa.array(token_bytes, pa.binary()))

    def encode_segments(segments: pa.Array) -> pa.Array:
        # No piece continues past a newline, so it isolates segments from the model's leading space.
        prefixed_ids = encode(["\n" + segment for segment in segments.to_pylist()])
        return pc.list_slice(prefixed_ids, len(processor.encode("\n")))

    segment_cache = WordTokenCache(encode_segments)
    can_split_pair = np.arange(1 << 16) & 0xC0 != 0x80
    can_split_pair[
        [a << 8 | b for piece in token_bytes for a, b in zip(piece, piece[1:])]
    ] = False

    def split_and_encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split_pair[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        ids = segment_cache(array_from_buffer(data, split_points, pa.string()))
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, bounds)],
        )

    return TokenBytesEncoder(split_and_encode, pa.array(token_bytes, pa.binary()))


def broadcast_token_bytes_encoder(
    spark: SparkSession, path: str
) -> Callable[[], TokenBytesEncoder]:
    """Broadcast a ``.json`` or ``.model`` file and return a getter for the per-worker encoder."""
    build_encoder = (
        byte_level_speller if Path(path).suffix == ".json" else piece_speller
    )
    broadcast_state = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_encoder() -> TokenBytesEncoder:
        state = broadcast_state.value
        if "speller" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["speller"] = build_encoder(state["file"])
        return state["speller"]

    return get_encoder
