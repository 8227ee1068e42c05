"""Bucketed Parquet directories that Spark can join without a shuffle.

Spark reads bucketing metadata only from the catalog, so an external table is registered just long
enough to write a directory or plan a scan. The directory remains the source of truth and can be
copied anywhere. Tables are created in the database set by ``spark.veiljoin.database``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from veiljoin.session import tuned_session
from veiljoin.storage import paths
from veiljoin.storage.stores import Store

# Spark allows at most 100,000 buckets.
MAX_BUCKETS = 1 << 16
_SESSION_SETTINGS = {
    # Discover partitions from the directory instead of registering them in the catalog.
    "spark.sql.hive.manageFilesourcePartitions": "false",
    # Avoid a shuffle when a table is bucketed by only one of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.enabled": "true",
}


def create_isolated_session(store: Store) -> SparkSession:
    """Clone the store's session so that the bucketing settings do not affect other query plans.

    Connection settings also go on the session, since the catalog would store them as table options.
    """
    session = store.spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {
        **store.spark.conf.getAll,
        **store.settings,
        **_SESSION_SETTINGS,
    }.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def rebind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Return an equivalent DataFrame whose query is planned by ``session``."""
    view_name = f"veiljoin_{paths.unique_name()}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def _temp_table_name(session: SparkSession) -> Iterator[str]:
    database = session.conf.get("spark.veiljoin.database", "default")
    name = f"spark_catalog.{database}.veiljoin_{paths.unique_name()}"
    try:
        with tuned_session(session):
            yield name
    finally:
        session.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True)
class BucketedFolder:
    """A Parquet directory whose rows are hashed into ``buckets`` by the ``key`` column."""

    path: str
    partition_by: Sequence[str]
    key: str
    buckets: int

    def write(
        self, rows: DataFrame, store: Store, sort_by: str, **options: str
    ) -> None:
        session = create_isolated_session(store)
        partition_by = list(self.partition_by)
        writer = (
            rebind_to_session(rows, session)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(sort_by)
        )
        with _temp_table_name(session) as name:
            writer.saveAsTable(
                name, "parquet", None, partition_by, **self._located(store, options)
            )

    def read(self, store: Store, schema: str, **options: str) -> DataFrame:
        """Scan the directory with one task per bucket.

        The store's session must come from `create_isolated_session`.
        """
        pairs = (
            " = ".join(map(_quote_sql_string, pair))
            for pair in self._located(store, options).items()
        )
        with _temp_table_name(store.spark) as name:
            store.spark.sql(
                f"""CREATE TABLE {name} ({schema}) USING parquet OPTIONS ({", ".join(pairs)})
                    PARTITIONED BY ({", ".join(self.partition_by)})
                    CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS"""
            )
            return store.spark.table(name)

    def _located(self, store: Store, options: dict[str, str]) -> dict[str, str]:
        # Qualify the path, since the catalog resolves relative paths against the warehouse.
        return options | {"path": paths.qualify_path(store, self.path)}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
