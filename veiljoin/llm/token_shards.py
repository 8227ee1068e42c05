"""Sharded token storage supporting access, count and search, with one wavelet matrix per shard.

A folder contains ``shards/*.wm`` and a Parquet ``manifest``, which is written last and records each
shard's offset in the corpus. Shard files are self-contained. Each has a header (magic, document
count, token count, body size, CRC-32 of the body) and a Zstandard-compressed body of little-endian
64-bit words: document ids, their null flags, per-document token counts, and then the bit planes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.llm.batches import array_from_buffer, lengths_to_offsets, split_batches
from veiljoin.llm.tables import broadcast_if_small, store, texts, with_start_offset
from veiljoin.llm.tokenizing import broadcast_encoder
from veiljoin.llm.wavelet import WaveletMatrix
from veiljoin.sources.files import create_file_writer, read_files
from veiljoin.storage.tables import publish_table

SHARD_BYTES = 8 << 20
_MAGIC = b"WAVELET1"
_HEADER = "<8sQQQI"
_POSITIONS_PER_CELL = 1 << 20


class Shard(NamedTuple):
    """The ids, token offsets and tokens of a group of complete documents."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        columns = (
            self.doc_ids.fill_null(0),
            self.doc_ids.is_null(),
            np.diff(self.bounds),
        )
        doc_metadata = b"".join(
            np.asarray(column).astype("<i8").tobytes() for column in columns
        )
        body = doc_metadata + self.tokens.words.tobytes()
        sizes = len(self.doc_ids), self.tokens.size, len(body)
        header = struct.pack(_HEADER, _MAGIC, *sizes, zlib.crc32(body))
        return header + pa.compress(body, "zstd", asbytes=True)

    @classmethod
    def from_bytes(cls, content: bytes | pa.Buffer) -> Shard:
        magic, n_docs, n_tokens, body_size, checksum = struct.unpack_from(
            _HEADER, content
        )
        if magic != _MAGIC:
            raise ValueError("this is no token shard")
        body = pa.decompress(content[struct.calcsize(_HEADER) :], body_size, "zstd")
        if zlib.crc32(body) != checksum:
            raise ValueError("a token shard is damaged")
        ids, null_flags, lengths = np.frombuffer(body, "<i8", 3 * n_docs).reshape(3, -1)
        matrix = WaveletMatrix(np.frombuffer(body, "<u8", offset=24 * n_docs), n_tokens)
        return cls(
            pa.array(ids, mask=null_flags != 0), lengths_to_offsets(lengths), matrix
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> TokenShards:
    """Tokenize documents and write them as shards to a new folder, in ascending ``doc_id`` order.

    Each row is a document terminated by ``eos_id``, so a null or empty text yields one token. Null
    ids sort last, and ties are broken by text digest. Shards are limited to roughly ``shard_bytes``
    of text, but a longer document is never split. Other columns are dropped, and empty input
    produces a folder with no shards.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    write_file = create_file_writer(spark, f"{folder}/shards")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, batch in enumerate(split_batches(batches, shard_bytes)):
            ids, bounds = get_encoder().encode(batch["text"], eos_id)
            name = f"{partition_id:08d}-{shard_index:06d}.wm"
            write_file(
                name,
                Shard(batch["doc_id"], bounds, WaveletMatrix.build(ids)).to_bytes(),
            )
            yield pa.record_batch(
                {"part": [partition_id], "name": [name], "n_tokens": [len(ids)]}
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_docs = (
        texts(docs).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    shards = store(
        sorted_docs.mapInArrow(
            write_partition, "part long, name string, n_tokens long"
        ),
        "shards",
    )
    manifest = with_start_offset(shards, "part", "name", "n_tokens").drop("part")
    publish_table(manifest, f"{folder}/manifest")
    return TokenShards(spark, folder)


class TokenShards:
    """Query interface for a folder of shards. Positions are zero-based global token offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.parquet(f"{folder}/manifest")
        self._files = read_files(spark, f"{folder}/shards").select("name", "content")
        if missing_shard := self.manifest.join(
            self._files, "name", "left_anti"
        ).first():
            raise FileNotFoundError(f"{folder}/shards/{missing_shard['name']}")

    def _per_shard(
        self,
        shards: DataFrame,
        query_fn: Callable[[Shard, pa.StructScalar], dict],
        schema: str,
    ) -> DataFrame:
        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_struct_array():
                    shard = Shard.from_bytes(entry["content"].as_buffer())
                    yield pa.record_batch(query_fn(shard, entry))

        return self._files.join(shards, "name").mapInArrow(query_partition, schema)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_shard(shard: Shard, entry: pa.StructScalar) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": entry["start"].as_py() + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": array_from_buffer(
                    shard.tokens.values(), shard.bounds, pa.binary()
                ),
            }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._per_shard(broadcast_if_small(self.manifest), decode_shard, schema)

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` using only rank queries."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: pa.StructScalar) -> dict:
            counts = np.array(
                [shard.tokens.count(token_id) for token_id in unique_ids], np.int64
            )
            return {"token_id": np.array(unique_ids, np.int64), "found": counts}

        shards = broadcast_if_small(self.manifest)
        shard_counts = self._per_shard(
            shards, count_tokens, "token_id long, found long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def find(self, token_id: int) -> DataFrame:
        """Find each match's ``position``, ``doc_id`` and in-document ``offset`` via rank/select."""

        def find_occurrences(shard: Shard, entry: pa.StructScalar) -> dict:
            local_positions = shard.tokens.occurrences(token_id)
            doc_indices = (
                np.searchsorted(shard.bounds, local_positions, side="right") - 1
            )
            return {
                "position": entry["start"].as_py() + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": local_positions - shard.bounds[doc_indices],
            }

        shards = broadcast_if_small(self.manifest)
        return self._per_shard(
            shards, find_occurrences, "position long, doc_id long, offset long"
        )

    def at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, skipping any out of range."""

        def look_up_tokens(shard: Shard, entry: pa.StructScalar) -> dict:
            global_positions = entry["positions"].values.to_numpy()
            tokens = shard.tokens.access(global_positions - entry["start"].as_py())
            return {"position": global_positions, "token_id": tokens}

        to_bucket_sql = f"div {_POSITIONS_PER_CELL}"
        shard_buckets_sql = f"explode(sequence(start {to_bucket_sql}, (start + n_tokens - 1) {to_bucket_sql})) AS cell"
        positions_by_shard = (
            positions.selectExpr(
                "CAST(position AS long)", f"position {to_bucket_sql} AS cell"
            )
            .distinct()
            .join(self.manifest.selectExpr("*", shard_buckets_sql), "cell")
            .where("position >= start AND position < start + n_tokens")
            .groupBy("name", "start")
            .agg(F.collect_list("position").alias("positions"))
        )
        shards = broadcast_if_small(store(positions_by_shard, "positions"), positions=8)
        return self._per_shard(shards, look_up_tokens, "position long, token_id long")
