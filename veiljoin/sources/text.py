"""Read and write text files as one row per line. The stricter line formats build on this."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veiljoin.session import tuned_session
from veiljoin.sources.file_access import FileAccess, arrow_can_open
from veiljoin.sources.files import Paths, to_path_list, read_files
from veiljoin.storage import paths
from veiljoin.storage.tables import materialize, materialize_counted

_POSITION_EXPRS = {
    "split": "_metadata.file_block_start",
    "counter": "monotonically_increasing_id()",
    "bytes": "octet_length(value) + 1",
    "file_bytes": "_metadata.file_size",
}
_BOM = "\ufeff"
_RESTORE_BOM_SQL = f"IF(lost_mark AND counter = first, '{_BOM}' || line, line)"
# File extensions that both Spark and Arrow can decompress, mapped to Arrow codec names.
_CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


def evaluate_once(column: Column) -> Column:
    """Wrap an expression in a generator so that predicate pushdown cannot re-evaluate it."""
    return F.explode(F.array(column))


def _select_lines(df: DataFrame, *extra_exprs: str) -> DataFrame:
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return df.selectExpr(
        "*", "_metadata.file_path AS file", line_expr, *extra_exprs
    ).drop("value")


def read_lines(
    spark: SparkSession,
    locations: Paths,
    folder_columns: str = "",
    *,
    placed: bool = False,
) -> DataFrame:
    """Read text into ``file`` and ``line``, splitting only on LF and stripping one trailing CR.

    A leading byte-order mark (BOM) is dropped, as CSV and JSON require; `read_text` preserves it.

    Args:
        folder_columns: DDL schema of any ``name=value`` partition directories.
        placed: Whether to add position columns: ``split`` and ``counter``, which order the lines
            within a file, plus the line size in ``bytes`` and the file size in ``file_bytes``.
    """
    with tuned_session(spark):
        df = spark.read.text(to_path_list(locations), lineSep="\n")
        if folder_columns and df.isEmpty():
            partition_schema = StructType.fromDDL(folder_columns)
            df = df.withColumns(
                {f.name: F.lit(None).cast(f.dataType) for f in partition_schema}
            )
        elif folder_columns:
            reader = spark.read.schema(f"value string, {folder_columns}")
            df = reader.text(to_path_list(locations), lineSep="\n")
    return _select_lines(
        df, *(f"{sql} AS {name}" for name, sql in _POSITION_EXPRS.items() if placed)
    )


def _summarize_splits(lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each file split's ``first`` counter, line count (``size``) and ``lost_mark`` flag.

    Spark's reader silently strips a leading BOM. ``lost_mark`` detects this by checking whether the
    lines total three bytes less than the file size, or two if there is no trailing newline.
    """
    missing_bytes = F.col("file_bytes") - F.sum("bytes").over(
        Window.partitionBy("file")
    )
    had_bom = (
        (F.col("split") == 0)
        & missing_bytes.isin(2, 3)
        & ~F.col("file").rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    return (
        lines_df.groupBy("file", "split", "file_bytes", *by)
        .agg(
            F.expr("min(counter) first"),
            F.expr("count(*) size"),
            F.expr("sum(bytes) bytes"),
        )
        .select("file", "split", *by, "first", "size", had_bom.alias("lost_mark"))
    )


def read_text(
    spark: SparkSession,
    locations: Paths,
    folder_columns: str = "",
    *,
    via_hadoop: bool = False,
) -> DataFrame:
    """Read text like `read_lines`, but preserve a leading BOM (U+FEFF).

    Tasks detect BOMs from each file's first three bytes, so the text is scanned only once. With
    ``via_hadoop``, or on storage that only Hadoop supports, detection requires an extra scan.
    """
    lines_df = read_lines(spark, locations, folder_columns, placed=True)
    input_paths = (
        paths.qualify_path(spark, location) for location in to_path_list(locations)
    )
    if via_hadoop or not all(map(arrow_can_open, input_paths)):
        bom_df = _summarize_splits(lines_df).where("lost_mark").select("file")
    else:
        files_df = read_files(spark, locations).select(
            F.col("_metadata.file_path").alias("file")
        )
        bom_df = files_df.where(
            F.arrow_udf(_starts_with_bom, "boolean").asNondeterministic()("file")
        )
    bom_df, bom_count = materialize_counted(
        bom_df.withColumn("marked", F.lit(True)), "marked"
    )
    if not bom_count:
        return lines_df.drop(*_POSITION_EXPRS)

    is_split_start = F.arrow_udf(_differs_from_previous, "boolean").asNondeterministic()
    restored_line = F.expr(
        f"IF(marked AND split = 0 AND is_first, '{_BOM}' || line, line)"
    )
    return (
        lines_df.withColumn("is_first", is_split_start(F.xxhash64("file", "split")))
        .join(bom_df, "file", "left")
        .withColumn("line", restored_line)
        .select(*lines_df.drop(*_POSITION_EXPRS).columns)
    )


def _starts_with_bom(files: pa.Array) -> pa.Array:
    access, bom_bytes = FileAccess(), _BOM.encode()

    def read_prefix(file: str) -> bytes:
        file_system, path = access.locate(unquote(file))
        with file_system.open_input_stream(
            path, _CODECS.get(path.rpartition(".")[2])
        ) as stream:
            return stream.read(len(bom_bytes))

    return pa.array(
        [read_prefix(file) == bom_bytes for file in files.to_pylist()], pa.bool_()
    )


def _differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each value that is first in its partition or differs from the previous value.

    Implemented as a UDF because the SQL equivalent would require a shuffle.
    """
    previous = None
    for values in (batch.to_numpy() for batch in batches if len(batch)):
        yield pa.array(np.append(int(values[0]) != previous, values[1:] != values[:-1]))
        previous = int(values[-1])


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream ``file`` and ``line`` from text files arriving anywhere under a directory."""
    reader = spark.readStream.options(**options)
    return _select_lines(reader.text(folder, lineSep="\n", recursiveFileLookup=True))


def number_lines(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``line_no`` to lines read with ``placed=True``, and restore any leading BOM.

    Lines are numbered per file or, with ``by``, across each group's part files in filename order.
    Large files are still processed in parallel.
    """
    lines_df = materialize(df, "lines")
    cum_count = F.sum("size").over(
        Window.partitionBy(*by or ["file"]).orderBy("file", "split")
    )
    splits_df = (
        _summarize_splits(lines_df, by)
        .withColumn("before", cum_count - F.col("size"))
        .drop(*by)
    )
    numbered_df = lines_df.join(splits_df, ["file", "split"]).withColumns(
        {
            "line": F.expr(_RESTORE_BOM_SQL),
            "line_no": F.expr("before + counter - first + 1"),
        }
    )
    return numbered_df.select("line_no", *lines_df.columns).drop(*_POSITION_EXPRS)


def read_numbered_lines(
    spark: SparkSession,
    locations: Paths,
    folder_columns: str = "",
    *,
    header: bool = False,
) -> DataFrame:
    """Read ``line_no`` (1-based), ``file`` and ``line``, skipping line 1 if ``header`` is set.

    With ``folder_columns``, the part files in each partition are numbered as one logical file.
    """
    by = StructType.fromDDL(folder_columns).names if folder_columns else []
    numbered_df = number_lines(
        read_lines(spark, locations, folder_columns, placed=True), by
    )
    return numbered_df.where("line_no > 1") if header else numbered_df


def write_lines(
    lines_df: DataFrame, path: str, by: Sequence[str], order: Sequence[str]
) -> None:
    """Write the ``line`` column as text, partitioned by the ``by`` columns.

    A large partition spans multiple part files. Reading them in filename order preserves ``order``.
    """
    sorted_df = lines_df.repartitionByRange(*by, *order).sortWithinPartitions(
        *by, *order
    )
    with tuned_session(lines_df.sparkSession):
        sorted_df.select(*by, "line").write.partitionBy(*by).text(path)
