"""Unified read and write entry points for the general-purpose file formats."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from veiljoin.session import tuned_session
from veiljoin.sources.files import Paths, to_path_list, read_files
from veiljoin.sources.npy import read_npy
from veiljoin.sources.npy_vectors import write_npy
from veiljoin.sources.text import read_text
from veiljoin.storage import paths

_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timeZone": "UTC",
}
# Override Spark's defaults, which trim whitespace, escape with backslashes and drop microseconds.
_LOSSLESS_OPTIONS = {
    "parquet": {},
    "csv": _TIME_FORMATS
    | {
        "header": "true",
        "escape": '"',
        # If unset, the parser defaults to NUL and strips it from values that also contain a quote.
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": _TIME_FORMATS | {"ignoreNullFields": "false"},
}
_CUSTOM_READERS = {"npy": read_npy, "text": read_text, "binary": read_files}

READ_FORMATS = (*_LOSSLESS_OPTIONS, *_CUSTOM_READERS)
WRITE_FORMATS = (*_LOSSLESS_OPTIONS, "npy")


def read(
    spark: SparkSession,
    file_format: str,
    locations: Paths,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read one or more paths into a single DataFrame.

    Without a schema, all CSV columns are read as strings, which preserves numeric-looking keys.
    CSV is parsed as one record per line, so large files are splittable and an unclosed quote cannot
    consume subsequent lines. Pass ``multiLine="true"`` only for files known to be well formed.
    Raises `ValueError` for an unknown format and `FileNotFoundError` for a missing path.
    """
    if file_format not in READ_FORMATS:
        raise ValueError(f"cannot read {file_format!r}; the formats are {READ_FORMATS}")
    if schema is not None and file_format in _CUSTOM_READERS:
        raise ValueError(f"{file_format} files have a fixed schema")
    try:
        if file_format in _CUSTOM_READERS:
            return _CUSTOM_READERS[file_format](spark, locations, **options)
        reader = spark.read.format(file_format).options(
            **_LOSSLESS_OPTIONS[file_format] | options
        )
        with tuned_session(spark):
            return (reader if schema is None else reader.schema(schema)).load(
                to_path_list(locations)
            )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(error.getMessageParameters()["path"]) from None
        raise


def write(
    rows: DataFrame,
    file_format: str,
    path: str,
    file_count: int | None = None,
    **options: str,
) -> None:
    """Write rows to a new directory, optionally repartitioned evenly into ``file_count`` files.

    CSV does not distinguish nulls from empty strings, and values containing line breaks must be
    read back with ``multiLine``. NPY requires the ``id_column`` and ``vector_column`` options.
    """
    if file_format not in WRITE_FORMATS:
        raise ValueError(
            f"cannot write {file_format!r}; the formats are {WRITE_FORMATS}"
        )
    if paths.exists(rows.sparkSession, path):
        raise FileExistsError(path)
    if file_format == "npy":
        write_npy(rows, path, file_count=file_count, **options)
        return
    out_df = rows if file_count is None else rows.repartition(file_count)
    out_df.write.format(file_format).options(
        **_LOSSLESS_OPTIONS[file_format] | options
    ).save(path)
