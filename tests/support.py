"""Helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa

from veiljoin import look_up
from veiljoin.operators.tokens import token_table
from veiljoin.storage.tables import create_literal_df


def create_records_df(spark, labels):
    """Create a records DataFrame from a dict or (item, label) pairs, with seq in input order."""
    pairs = labels.items() if isinstance(labels, dict) else labels
    rows = [(item, label, seq) for seq, (item, label) in enumerate(pairs)]
    return create_literal_df(spark, rows, "item string, label string, seq long")


def create_items_df(spark, items):
    return create_literal_df(spark, [(item,) for item in items], "item string")


def create_changes_df(spark, rows):
    return create_literal_df(
        spark, rows, "change_id long, op string, item string, label string"
    )


def pairs(df, key="item", value="label"):
    rows = df.select(key, value).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return dict(rows)


def column(df, col_name):
    return [row[col_name] for row in df.select(col_name).collect()]


def fetch_labels(index, secret, items):
    """Tokenize the items, look them up in the index and return the label for each match."""
    return pairs(
        look_up(token_table(create_items_df(index.spark, items), secret), index).where(
            "found"
        )
    )


def snapshot_files(path):
    """Return the bytes of every file under a directory, for asserting that nothing changed."""
    return {file: file.read_bytes() for file in Path(path).rglob("*") if file.is_file()}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_selected_jobs(request, spark, data_dir):
    """Run each ``job`` parameter of the module's selected tests and return a future per job.

    Running the jobs concurrently saves time and checks that they do not interfere with each other.
    """
    items = [item for item in request.session.items if item.module is request.module]
    jobs = {item.callspec.params["job"] for item in items if "job" in item.fixturenames}
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), job)
            for job in jobs
        }


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def to_tuples(table: pa.Table):
    return list(zip(*(values.to_pylist() for values in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to 12 significant digits."""
    actual = Counter(map(_normalize_value, actual))
    expected = Counter(map(_normalize_value, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"extra {str(extra)[:400]}, missing {str(missing)[:400]}"


def assert_matches_sql(result: pa.Table, sql, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = conn.sql(sql).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_same_rows(to_tuples(result), to_tuples(expected))


def get_plan_nodes(df):
    """Run a query and return each node of its final plan with its downstream nodes' names."""

    def walk(node, downstream):
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan(), downstream)
        elif class_name.endswith("QueryStageExec"):
            yield from walk(node.plan(), downstream)
        else:
            yield node, downstream
            for child in map(node.children().apply, range(node.children().size())):
                yield from walk(child, [node.nodeName(), *downstream])

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan(), []))


def get_file_scans(df, col_name):
    """Run a query and return the details and metrics of each file scan that reads the column."""
    return [
        SimpleNamespace(
            name=node.nodeName(),
            columns=list(node.requiredSchema().fieldNames()),
            files=node.metrics().apply("numFiles").value(),
            rows=node.metrics().apply("numOutputRows").value(),
            is_bucketed=node.bucketedScan(),
            partition_filters=node.partitionFilters().toString(),
            before_join=list(takewhile(lambda name: "Join" not in name, downstream)),
            later=downstream,
        )
        for node, downstream in get_plan_nodes(df)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
        and col_name in node.requiredSchema().fieldNames()
    ]


def mount_folder(local_dir, name):
    """Return a ViewFS URI for a local directory and the Hadoop options required to resolve it."""
    Path(local_dir).mkdir(exist_ok=True)
    return f"viewfs://{name}/data", {
        f"fs.viewfs.mounttable.{name}.link./data": f"file://{local_dir}"
    }


def capture_plans(spark, action):
    """Return the physical plan and modified configs logged for each query run by ``action``."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_queries():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        queries = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return {
            query.executionId(): query
            for query in map(queries.apply, range(queries.size()))
        }

    before = get_recent_queries()
    action()
    new_queries = [
        query
        for execution_id, query in get_recent_queries().items()
        if execution_id not in before
    ]
    return [
        query.physicalPlanDescription() + query.modifiedConfigs().toString()
        for query in new_queries
    ]
