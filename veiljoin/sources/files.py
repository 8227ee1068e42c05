"""Read and write whole files, with one DataFrame row per file."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.session import tuned_session
from veiljoin.sources.file_access import FileAccess
from veiljoin.storage import paths

Paths = str | os.PathLike | Sequence[str | os.PathLike]


def to_path_list(locations: Paths) -> list[str]:
    path_list = (
        [locations] if isinstance(locations, (str, os.PathLike)) else list(locations)
    )
    if not path_list:
        raise ValueError("at least one path is needed")
    return [str(location) for location in path_list]


def read_files(spark: SparkSession, locations: Paths, **options: str) -> DataFrame:
    """Read each non-empty file as a row of ``file`` path, ``name``, ``length`` and ``content``."""
    with tuned_session(spark):
        files = (
            spark.read.format("binaryFile")
            .options(**options)
            .load(to_path_list(locations))
        )
    return files.selectExpr(
        "path AS file", "substring_index(path, '/', -1) AS name", "length", "content"
    )


def create_file_writer(
    spark: SparkSession, folder: str
) -> Callable[[str, bytes | pa.Buffer], None]:
    """Create a new folder and return a ``write(name, content)`` function for tasks to call.

    Each file is written through Arrow to a hidden temporary path and then renamed. Writes are
    therefore atomic, and task retries are idempotent.
    """
    if paths.exists(spark, folder):
        raise FileExistsError(folder)
    paths.make_folder(spark, folder)
    file_access, folder = FileAccess(), paths.qualify_path(spark, folder)

    def write(name: str, content: bytes | pa.Buffer) -> None:
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"{name!r} is no plain file name")
        file_system, root = file_access.locate(folder)
        temp_path = f"{root}/_pending-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, f"{root}/{name}")

    return write


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` under its unique ``name`` in a new folder and return the count.

    The folder is moved into place only after all files are written, so a failed job can be retried.
    """
    spark = files.sparkSession
    temp_folder = paths.temp_sibling_path(folder)
    if paths.exists(spark, folder):
        raise FileExistsError(folder)
    write = create_file_writer(spark, temp_folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch.column("name").to_pylist(), batch.column("content")
            ):
                write(name, content.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    with tuned_session(spark):
        batch_counts = files.select("name", "content").mapInArrow(
            write_partition, "files long"
        )
        file_count = batch_counts.agg(F.sum("files")).first()[0] or 0
    paths.create_text(spark, f"{temp_folder}/_SUCCESS", "")
    paths.move(spark, temp_folder, folder)
    return file_count
