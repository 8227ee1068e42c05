"""Split-based Python data sources for file formats that Spark does not support natively.

As in Spark's built-in file scans, small files are packed into tasks and large files are split,
according to ``spark.sql.files.maxPartitionBytes``. Tasks stream files instead of loading them
into memory.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from veiljoin.session import register_source
from veiljoin.sources.file_access import FileAccess, arrow_can_open
from veiljoin.sources.files import Paths, to_path_list, read_files
from veiljoin.storage import paths


class FileSplit(NamedTuple):
    """The byte range ``[start, end)`` of a ``file`` whose total length is ``size``."""

    file: str
    size: int
    start: int
    end: int


class SplitSizing(NamedTuple):
    """Split planning settings: maximum bytes per task, file open cost in bytes, and parallelism."""

    max_bytes: int
    open_cost: int
    cores: int

    @classmethod
    def of(cls, spark: SparkSession) -> SplitSizing:
        def get_conf_bytes(key: str) -> int:
            value = spark.conf.get(f"spark.sql.files.{key}").strip().lower()
            number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", value).groups()
            return int(number) << 10 * ["", *"kmgtp"].index(unit)

        cores = spark.sparkContext.defaultParallelism
        return cls(
            get_conf_bytes("maxPartitionBytes"),
            get_conf_bytes("openCostInBytes"),
            cores,
        )


def plan_tasks(
    files: Iterable[tuple[str, int]], sizing: SplitSizing, splittable: bool
) -> list[list]:
    """Bin-pack files into tasks by size. Each task is a list of tuples of `FileSplit` fields."""
    files = sorted(files)
    total_bytes = sum(size + sizing.open_cost for _, size in files)
    target_bytes = max(
        min(sizing.max_bytes, max(sizing.open_cost, total_bytes // sizing.cores)), 1
    )
    tasks, task_bytes = [[]], 0
    for path, size in files:
        starts = range(0, size, target_bytes) if splittable and size else [0]
        for start, end in zip(starts, [*starts[1:], size]):
            if tasks[-1] and task_bytes + end - start > target_bytes:
                tasks.append([])
                task_bytes = 0
            tasks[-1].append((path, size, start, end))
            task_bytes += end - start + sizing.open_cost
    return tasks


class FileFormat(NamedTuple):
    """Reader configuration for a custom file format.

    Attributes:
        decode: Called as ``decode(stream, split, **options)`` with a seekable stream over the whole
            file. Yields Arrow batches of the rows that belong to the split.
        splittable: Whether a file can be divided into multiple splits.
        file_system: The Arrow file system used to resolve input paths.
    """

    decode: Callable[..., Iterator[pa.RecordBatch]]
    schema: StructType
    splittable: bool = False
    file_system: FileSystem | None = None


def register_format(spark: SparkSession, name: str, file_format: FileFormat) -> None:
    """Register a source for ``spark.read.format(name)`` that forwards options to the decoder."""
    sizing = SplitSizing.of(spark)

    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return file_format.schema

        def reader(self, schema: StructType) -> DataSourceReader:
            return _FileSplitReader(file_format, sizing, dict(self.options))

    register_source(spark, Source)


def read_format(
    spark: SparkSession,
    file_format: FileFormat,
    locations: Paths,
    pattern: str = "*",
    via_hadoop: bool = False,
) -> DataFrame:
    """Recursively read the files in ``locations`` whose names match ``pattern``.

    With ``via_hadoop``, or on storage that only Hadoop supports, Spark loads each file in full
    instead. The rows are the same, but files are limited to 2 GB and empty files are skipped.
    """

    def decode_whole_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            split = FileSplit(file["file"], file["length"], 0, file["length"])
            yield from file_format.decode(io.BytesIO(file["content"]), split)

    input_paths = to_path_list(locations)
    if file_format.file_system is None:
        input_paths = [
            path for glob in input_paths for path in paths.expand_glob(spark, glob)
        ]
        if via_hadoop or not all(map(arrow_can_open, input_paths)):
            df = read_files(
                spark, locations, pathGlobFilter=pattern, recursiveFileLookup="true"
            )
            return df.mapInArrow(decode_whole_files, file_format.schema)
    register_format(
        spark, source_name := f"veiljoin_files_{paths.unique_name()}", file_format
    )
    return spark.read.load(input_paths, source_name, pathGlobFilter=pattern)


class _FileSplitReader(DataSourceReader):
    def __init__(
        self, file_format: FileFormat, sizing: SplitSizing, options: dict[str, str]
    ):
        self.format, self.sizing = file_format, sizing
        self.locations = json.loads(options.pop("paths", "[]")) or [options.pop("path")]
        self.pattern = options.pop("pathglobfilter", "*")
        self.options = options

    def partitions(self) -> list[InputPartition]:
        access = FileAccess(self.format.file_system)
        files = (
            file for path in self.locations for file in access.files(path, self.pattern)
        )
        return list(
            map(InputPartition, plan_tasks(files, self.sizing, self.format.splittable))
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        access = FileAccess(self.format.file_system)
        for split in map(FileSplit._make, partition.value):
            with access.open(split.file) as stream:
                yield from self.format.decode(stream, split, **self.options)


def read_exactly(stream: BinaryIO, offset: int, count: int) -> bytes:
    """Read ``count`` bytes at ``offset``, raising `EOFError` if the file has been truncated."""
    stream.seek(offset)
    if len(content := stream.read(count)) != count:
        raise EOFError(f"{count} bytes were expected at offset {offset}")
    return content
