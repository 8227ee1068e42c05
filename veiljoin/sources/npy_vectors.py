"""Store an array column as a directory of NPY matrices, each with a sidecar file of row IDs.

Writes are atomic. Each task attempt writes uniquely named files to a hidden staging directory. Once
all tasks succeed, files from failed attempts are deleted and the directory is moved into place.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from veiljoin.functions.batches import groups
from veiljoin.operators.records import filter_and_quarantine
from veiljoin.session import register_source, tuned_session
from veiljoin.sources.file_access import FileAccess
from veiljoin.sources.npy import StoredMatrix, get_element_dtype
from veiljoin.sources.spans import FileFormat, FileSplit, read_format
from veiljoin.storage import paths

VALUES_PER_FILE = 4_000_000
_VALUES_SUFFIX = ".values.npy"
_IDS_SUFFIX = ".ids.npy"
_SUMMARY = "_SUCCESS"


@dataclass
class _VectorCommitMessage(WriterCommitMessage):
    stems: list[str]


class _VectorWriter(DataSourceArrowWriter):
    """Writer for ``id``, ``vector`` and its length ``n``. Partitions must be sorted by ``n``."""

    def __init__(self, staging_dir: str, values_per_file: int | None):
        self.folder = staging_dir
        self.values_per_file = values_per_file

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _VectorCommitMessage:
        file_system, root = FileAccess().locate(self.folder)
        attempt_id, stems = uuid.uuid4().hex[:16], []
        for length, batches in groups(iterator, "n"):
            for rows in self._per_file(batches, length):
                stems.append(f"len{length}-{attempt_id}-{len(stems):05d}")
                matrix = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
                for suffix, array in (
                    (_VALUES_SUFFIX, matrix),
                    (_IDS_SUFFIX, rows["id"]),
                ):
                    np.save(buffer := io.BytesIO(), array, allow_pickle=False)
                    with file_system.open_output_stream(
                        f"{root}/{stems[-1]}{suffix}"
                    ) as stream:
                        stream.write(buffer.getbuffer())
        return _VectorCommitMessage(stems)

    def _per_file(
        self, batches: Iterator[pa.RecordBatch], length: int
    ) -> Iterator[pa.RecordBatch]:
        max_rows = self.values_per_file and max(self.values_per_file // int(length), 1)
        buffered = []
        for batch in batches:
            while max_rows and (remaining := max_rows - sum(map(len, buffered))) < len(
                batch
            ):
                yield pa.concat_batches([*buffered, batch[:remaining]])
                buffered, batch = [], batch[remaining:]
            buffered.append(batch)
        yield pa.concat_batches(buffered)

    def commit(self, messages: list[_VectorCommitMessage]) -> None:
        access = FileAccess()
        stems = {stem for message in messages for stem in message.stems}
        file_system, root = access.locate(self.folder)
        for file, _ in list(access.files(self.folder)):
            if (name := file.rpartition("/")[2]).partition(".")[0] not in stems:
                file_system.delete_file(f"{root}/{name}")
        with file_system.open_output_stream(f"{root}/{_SUMMARY}") as stream:
            stream.write(json.dumps({"matrices": len(stems)}).encode())

    def abort(self, messages: list[_VectorCommitMessage | None]) -> None:
        file_system, root = FileAccess().locate(self.folder)
        # Cleanup can race with a task that is still shutting down. Leftover files stay hidden.
        with suppress(OSError):
            file_system.delete_dir(root)


def write_npy(
    rows: DataFrame,
    path: str,
    id_column: str,
    vector_column: str,
    *,
    file_count: int | None = None,
    rejected_path: str | None = None,
) -> None:
    """Atomically write an array column to a new directory. A failed job is safe to retry.

    By default there is no shuffle: each task writes size-limited matrices of equal-length vectors.
    With ``file_count``, vectors of each length are hash-partitioned into that many matrices, and
    `ValueError` is raised if the count is too low for them to fit in task memory. Vectors that are
    null, empty or contain null elements are quarantined at ``rejected_path``.
    """
    spark = rows.sparkSession
    vector = F.col(vector_column)
    get_element_dtype(rows.schema[vector_column].dataType.elementType.simpleString())
    if paths.exists(spark, path):
        raise FileExistsError(path)
    reason = (
        F.when(F.isnull(id_column), "null_id")
        .when(vector.isNull(), "null_vector")
        .when(F.size(vector) == 0, "empty_vector")
        .when(F.exists(vector, F.isnull), "null_element")
    )
    vectors_df = filter_and_quarantine(rows, reason, rejected_path).select(
        F.col(id_column).cast("long").alias("id"),
        vector.alias("vector"),
        F.size(vector).alias("n"),
    )
    if file_count is not None:
        counts_df = vectors_df.groupBy("n").agg(
            F.ceil(F.sum("n") / VALUES_PER_FILE).alias("files")
        )
        if (min_files := counts_df.agg(F.max("files")).first()[0] or 1) > file_count:
            raise ValueError(
                f"the vectors need at least {min_files} files to fit in memory"
            )
        vectors_df = vectors_df.repartition(file_count, "id", "vector")

    paths.make_folder(
        spark, staging_dir := paths.qualify_path(spark, paths.temp_sibling_path(path))
    )
    writer = _VectorWriter(staging_dir, None if file_count else VALUES_PER_FILE)
    name = f"veiljoin_npy_{paths.unique_name()}"

    class Sink(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
            return writer

    register_source(spark, Sink)
    with tuned_session(spark):
        vectors_df.sortWithinPartitions("n").write.save(format=name, mode="append")
    paths.move(spark, staging_dir, path)


def read_npy_vectors(
    spark: SparkSession, path: str, element: str = "float"
) -> DataFrame:
    """Read the output of `write_npy` into ``id`` and ``values`` columns, without a shuffle.

    Fails if the write was never committed, or if a file is missing or corrupt.
    """
    target_dtype = get_element_dtype(element)
    access = FileAccess()
    expected_count = json.loads(paths.read_text(spark, f"{path}/{_SUMMARY}"))[
        "matrices"
    ]
    for suffix in (_VALUES_SUFFIX, _IDS_SUFFIX):
        if (
            count := paths.count_glob_matches(spark, f"{path}/*{suffix}")
        ) != expected_count:
            raise FileNotFoundError(
                f"{path} has {count} files *{suffix} and not {expected_count}"
            )

    def decode(stream: BinaryIO, split: FileSplit) -> Iterator[pa.RecordBatch]:
        with access.open(
            split.file.removesuffix(_VALUES_SUFFIX) + _IDS_SUFFIX
        ) as id_stream:
            ids = StoredMatrix.open(id_stream, get_element_dtype("bigint"))
            if (values := StoredMatrix.open(stream, target_dtype)).rows != ids.rows:
                raise ValueError(
                    f"{split.file} has {values.rows} rows but {ids.rows} ids"
                )
            for rows in values.batches_of(split):
                yield pa.record_batch(
                    {"id": ids.read(rows).values, "values": values.read(rows)}
                )

    schema = StructType.fromDDL(f"id long, values array<{element}>")
    return read_format(
        spark, FileFormat(decode, schema, True), path, f"*{_VALUES_SUFFIX}"
    )
