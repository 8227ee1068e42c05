"""Custom file formats, decoded in parallel by a user-supplied reader.

A reader is called as ``reader(stream, **options)`` with a seekable binary stream of one file, and
yields tuples. A *splittable* reader is called as ``reader(stream, start, end, **options)`` for each
split (byte range) of a large file. It may read outside its split, but must yield each row from
exactly one split, typically the one in which the record starts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veiljoin.sources.files import Paths
from veiljoin.sources.spans import FileFormat, FileSplit, read_format, register_format

Reader = Callable[..., Iterable[Sequence[Any]]]
_ROWS_PER_BATCH = 10_000


def _build_file_format(
    reader: Reader,
    schema: StructType | str,
    splittable: bool,
    file_system: FileSystem | None,
) -> FileFormat:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_type = pa.struct(to_arrow_schema(spark_schema))

    def decode(
        stream: BinaryIO, file_split: FileSplit, **options: str
    ) -> Iterator[pa.RecordBatch]:
        byte_range = (file_split.start, file_split.end) if splittable else ()
        rows = map(
            tuple, reader(stream, *byte_range, **options) if file_split.size else ()
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return FileFormat(decode, spark_schema, splittable, file_system)


def read_custom(
    spark: SparkSession,
    locations: Paths,
    reader: Reader,
    schema: StructType | str,
    *,
    splittable: bool = False,
    file_system: FileSystem | None = None,
    pattern: str = "*",
    via_hadoop: bool = False,
    **options: Any,
) -> DataFrame:
    """Read all non-empty files using ``reader``; see also `read_format`."""
    file_format = _build_file_format(
        partial(reader, **options), schema, splittable, file_system
    )
    return read_format(spark, file_format, locations, pattern, via_hadoop)


def register_reader(
    spark: SparkSession,
    name: str,
    reader: Reader,
    schema: StructType | str,
    *,
    splittable: bool = False,
    file_system: FileSystem | None = None,
) -> None:
    """Register a reader for ``spark.read.format(name)``. It receives read options as strings."""
    register_format(
        spark, name, _build_file_format(reader, schema, splittable, file_system)
    )
