"""Create DataFrames from small in-memory datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

InMemory = Sequence | np.ndarray | pd.Series | pd.DataFrame | pa.Array | pa.Table


def _as_table(data: InMemory) -> pa.Table:
    if isinstance(data, pa.Table):
        return data
    if isinstance(data, pd.DataFrame):
        return pa.Table.from_pandas(data, preserve_index=False)
    if isinstance(data, (str, bytes)):
        raise TypeError("pass a list of items, not a single one")
    if isinstance(data, Sequence) and data and isinstance(data[0], Mapping):
        return pa.Table.from_pylist(list(data))
    return pa.table({"item": data.tolist() if isinstance(data, np.ndarray) else data})


def from_memory(spark: SparkSession, data: InMemory) -> DataFrame:
    """Create a DataFrame from a pandas or Arrow table, or from a list of dicts.

    A sequence of scalars becomes a single ``item`` column.
    """
    table = _as_table(data)
    fields = [
        f.with_type(pa.string()) if pa.types.is_null(f.type) else f
        for f in table.schema
    ]
    return spark.createDataFrame(table.cast(pa.schema(fields)))


def probes_from_memory(spark: SparkSession, data: InMemory) -> DataFrame:
    """Return each entry's 0-based ``position`` and its ``item``, cast to string unless binary."""
    items = _as_table(data).column("item")
    if not pa.types.is_binary(items.type):
        items = items.cast(pa.string())
    positions = np.arange(len(items), dtype=np.int32)
    return from_memory(spark, pa.table({"position": positions, "item": items}))
