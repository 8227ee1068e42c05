"""Read NumPy NPY files as DataFrames, with one row per index along an array's first axis.

Only the header and raw numeric data are read, so code embedded in a file is never executed. Row
offsets are computed from the header, so a large array can be split across tasks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy_format
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from veiljoin.sources.files import Paths
from veiljoin.sources.spans import FileFormat, FileSplit, read_exactly, read_format
from veiljoin.storage.tables import quarantine_rows

ELEMENT_TYPES = {
    "int": np.int32,
    "bigint": np.int64,
    "float": np.float32,
    "double": np.float64,
}
VALUES_PER_BATCH = 500_000
_ROWS_PER_BATCH = 50_000
# NumPy itself rejects headers larger than 10,000 bytes.
_MAX_HEADER_BYTES = 1 << 14
_HEADER_READERS = {
    (1, 0): npy_format.read_array_header_1_0,
    (2, 0): npy_format.read_array_header_2_0,
    (3, 0): npy_format.read_array_header_2_0,
}


def get_element_dtype(element: str) -> np.dtype:
    if element not in ELEMENT_TYPES:
        raise ValueError(
            f"NPY elements must be one of {sorted(ELEMENT_TYPES)}, not {element}"
        )
    return np.dtype(ELEMENT_TYPES[element])


@dataclass(frozen=True)
class StoredMatrix:
    """A ``rows`` x ``width`` matrix that is read lazily from an open NPY file."""

    stream: BinaryIO
    offset: int
    rows: int
    width: int
    column_major: bool
    stored: np.dtype
    wanted: np.dtype

    @classmethod
    def open(cls, stream: BinaryIO, target_dtype: np.dtype) -> StoredMatrix:
        """Validate the header and file size, raising `ValueError` with the reason if invalid."""
        if not (header := io.BytesIO(stream.read(_MAX_HEADER_BYTES))).getvalue():
            raise ValueError("empty")
        try:
            shape, column_major, dtype = _HEADER_READERS[npy_format.read_magic(header)](
                header
            )
        except Exception:
            raise ValueError("bad_header") from None
        if dtype.kind != target_dtype.kind or dtype.itemsize > target_dtype.itemsize:
            raise ValueError("wrong_element_type")
        if len(shape) not in (1, 2) or min(shape) < 0:
            raise ValueError("wrong_shape")
        row_count, width = (*shape, 1)[:2]
        if (
            stream.seek(0, io.SEEK_END)
            < header.tell() + row_count * width * dtype.itemsize
        ):
            raise ValueError("truncated")
        return cls(
            stream, header.tell(), row_count, width, column_major, dtype, target_dtype
        )

    def batches_of(self, split: FileSplit) -> Iterator[range]:
        """Map the split's byte range proportionally to rows, in batches of bounded size."""
        start, stop = (
            self.rows * offset // split.size for offset in (split.start, split.end)
        )
        batch_size = min(VALUES_PER_BATCH // max(self.width, 1) + 1, _ROWS_PER_BATCH)
        return (
            range(i, min(i + batch_size, stop)) for i in range(start, stop, batch_size)
        )

    def read(self, rows: range) -> pa.ListArray:
        if not self.column_major:
            flat = self._values(rows.start * self.width, len(rows) * self.width)
        elif len(rows) == self.rows:
            flat = (
                self._values(0, self.rows * self.width)
                .reshape(self.width, self.rows)
                .T.ravel()
            )
        else:
            starts = range(rows.start, self.rows * self.width, self.rows)
            flat = np.array(
                [self._values(start, len(rows)) for start in starts]
            ).T.ravel()
        offsets = pa.array(np.arange(len(rows) + 1) * self.width, pa.int32())
        return pa.ListArray.from_arrays(offsets, flat.astype(self.wanted))

    def _values(self, start: int, count: int) -> np.ndarray:
        item_size = self.stored.itemsize
        content = read_exactly(
            self.stream, self.offset + start * item_size, count * item_size
        )
        return np.frombuffer(content, self.stored)


def read_npy(
    spark: SparkSession,
    locations: Paths,
    element: str = "bigint",
    *,
    unreadable_path: str | None = None,
    file_system: FileSystem | None = None,
    pattern: str = "*",
    via_hadoop: bool = False,
) -> DataFrame:
    """Read 1-D and 2-D arrays of any size into ``file``, ``row_no`` and ``values`` columns.

    Any byte order, memory layout and item size is supported if it casts losslessly to ``element``.
    All other files, including truncated ones, are skipped by every task and quarantined at
    ``unreadable_path`` with the reason. For the last three arguments, see `FileFormat` and
    `read_format`.
    """
    target_dtype = get_element_dtype(element)

    def decode(stream: BinaryIO, split: FileSplit) -> Iterator[pa.RecordBatch]:
        try:
            matrix = StoredMatrix.open(stream, target_dtype)
        except ValueError:
            return
        for rows in matrix.batches_of(split):
            file = pa.repeat(split.file, len(rows))
            row_no = np.arange(rows.start, rows.stop)
            yield pa.record_batch(
                {"file": file, "row_no": row_no, "values": matrix.read(rows)}
            )

    def validate_file(stream: BinaryIO, split: FileSplit) -> Iterator[pa.RecordBatch]:
        try:
            StoredMatrix.open(stream, target_dtype)
        except ValueError as error:
            yield pa.record_batch({"file": [split.file], "reject_reason": [str(error)]})

    if unreadable_path is not None:
        schema = StructType.fromDDL("file string, reject_reason string")
        reject_format = FileFormat(validate_file, schema, False, file_system)
        quarantine_rows(
            read_format(spark, reject_format, locations, pattern, via_hadoop),
            unreadable_path,
        )
    schema = StructType.fromDDL(f"file string, row_no long, values array<{element}>")
    array_format = FileFormat(decode, schema, True, file_system)
    return read_format(spark, array_format, locations, pattern, via_hadoop)
