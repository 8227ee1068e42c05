"""Hashing, bucketing, sorting and paging the sender's records, and binning numeric columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.functions.digests import bucket_number
from veiljoin.operators import binning, buckets, pages
from veiljoin.plans.staging import stage_batches
from veiljoin.queries.tables import load, quarantine
from veiljoin.sources import bucket_folders
from veiljoin.storage.scratch import scratch_path
from veiljoin.storage.tables import materialize

BIN_COUNT = 10
BLOCK_COUNT = 200
BLOCK_SIZE = 256
BUCKET_CAPACITY = 256
PAGE_CAPACITY = 20
PAGE_CAPACITIES = (20, 256, 8100)
PICKED_BUCKETS = ("06", "f1", "f", 10)
PREVIEW_ROWS = 100
WORK_BATCH_SIZE = 1000


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sender_records").select("seq", "item", "label")


def hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the public digest of each record's item."""
    return buckets.with_digest(_records(spark, data_dir)).select("seq", "hash_item")


def assign_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket name and number for each record."""
    bucketed = buckets.assign_buckets(_records(spark, data_dir))
    return bucketed.select("seq", "bucket", bucket_number("bucket").alias("bucket_no"))


def list_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every expected bucket with the number of staging runs that contain it."""
    folder_count = F.count_distinct("folder").alias("folder_count")
    staged_buckets = (
        load(spark, data_dir, "staged_rows").groupBy("bucket").agg(folder_count)
    )
    return (
        buckets.list_buckets(spark)
        .join(staged_buckets, "bucket", "left")
        .fillna({"folder_count": 0})
    )


LIST_BUCKETS_SQL = """
SELECT printf('%02x', n) AS bucket, n::INT AS bucket_no, count(DISTINCT folder) AS folder_count
FROM range(256) AS numbers(n) LEFT JOIN staged_rows ON staged_rows.bucket = printf('%02x', n)
GROUP BY n
"""


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for all 65,536 four-digit buckets, including empty ones, and the total."""
    return buckets.bucket_counts(_records(spark, data_dir), prefix_len=4)


def filter_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the records to a set of buckets selected by name or number."""
    return buckets.filter_buckets(_records(spark, data_dir), PICKED_BUCKETS)


def sink_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bucket to its own folder in digest order, and read every record back."""
    stored = bucket_folders.write_buckets(
        _records(spark, data_dir), scratch_path(spark, "buckets")
    )
    return stored.withColumn("bucket_no", bucket_number("bucket"))


def stage_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch to the per-bucket staging folders, and count the staged rows."""
    records = load(spark, data_dir, "sender_records")
    staging_path = scratch_path(spark, "staging")
    counts = stage_batches(records, staging_path, quarantine=quarantine(spark))
    return counts.withColumn("batch_no", F.col("batch_no").cast("int"))


def bucket_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as a two-level tree of buckets, and report every node."""
    tree = bucket_folders.BucketTree.write(
        _records(spark, data_dir), scratch_path(spark, "tree")
    )
    return tree.nodes()


def bucket_adaptive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split buckets to fit capacity, write the records with their prefixes, and report sizes."""
    records = _records(spark, data_dir)
    prefixes = buckets.adaptive_prefixes(records, BUCKET_CAPACITY)
    materialize(buckets.assign_adaptive_buckets(records, prefixes), "placed-records")
    return buckets.adaptive_bucket_loads(prefixes, BUCKET_CAPACITY)


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the records evenly across blocks, regardless of item skew."""
    return buckets.rebalance(_records(spark, data_dir), BLOCK_COUNT)


def sort_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records in digest order, and assign ascending and descending positions."""
    return buckets.sort_by_digest(
        _records(spark, data_dir), scratch_path(spark, "sorted")
    )


def first_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first records in both ascending and descending digest order."""
    records = _records(spark, data_dir)
    preview = buckets.first_by_digest(records, PREVIEW_ROWS)
    return preview.select("direction", "position", *records.columns, "hash_item")


def batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the records with their assigned work batch, and summarize each batch."""
    batched = pages.assign_work_batches(_records(spark, data_dir), WORK_BATCH_SIZE)
    return pages.describe_work_batches(materialize(batched, "work-batches"))


def group_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bucket's records into ordered blocks of bounded size."""
    return pages.collect_blocks(_records(spark, data_dir), BLOCK_SIZE)


def pack_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a page and slot to each distinct item."""
    return pages.pack_pages(_records(spark, data_dir), PAGE_CAPACITY)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the page count and utilization for several page capacities."""
    return pages.packing_report(_records(spark, data_dir), PAGE_CAPACITIES)


def bucket_equal_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact digest boundaries that split the records into roughly equal-depth bins."""
    digests = buckets.with_digest(_records(spark, data_dir)).select("seq", "hash_item")
    digests = materialize(digests, "digests")
    bounds = binning.exact_depth_bounds(digests, "hash_item", BIN_COUNT, unique="seq")
    key_count = F.count_distinct("hash_item")
    bins = binning.count_in_bins(digests, "hash_item", bounds, key_count=key_count)
    return bins.withColumnRenamed("upper_bound", "upper_digest")


def bucket_equal_depth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin line-item prices by approximate quantiles, and return the exact row count per bin."""
    column = "l_extendedprice"
    prices = binning.filter_finite_rows(load(spark, data_dir, "lineitem"), column)
    bounds = binning.approx_depth_bounds(prices, column, BIN_COUNT)
    return binning.count_in_bins(prices, column, bounds)


def bucket_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of order totals."""
    return binning.equal_width_bins(
        load(spark, data_dir, "orders"), "o_totalprice", BIN_COUNT
    )


BUCKET_EQUAL_WIDTH_SQL = """
WITH placed AS (
    SELECT min(o_totalprice) OVER () AS low, (max(o_totalprice) OVER () - low) / 10 AS width,
           CASE WHEN width = 0 THEN 0 ELSE least(floor((o_totalprice - low) / width), 9) END AS bin
    FROM orders WHERE isfinite(o_totalprice)
), bins AS (
    SELECT low, width, unnest(range(10)) AS bin FROM (SELECT DISTINCT low, width FROM placed)
)
SELECT bin::INT AS bin, low + bin * width AS lower_bound, low + (bin + 1) * width AS upper_bound,
       (SELECT count(*) FROM placed WHERE placed.bin = bins.bin) AS row_count
FROM bins
"""


def bucket_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit supervised bins on order totals so that adjacent bins differ in finished-order rate."""
    column = "o_totalprice"
    is_finished = F.col("o_orderstatus") == "F"
    with_outcome = load(spark, data_dir, "orders").where(is_finished.isNotNull())
    orders = binning.filter_finite_rows(with_outcome, column)
    bounds = binning.supervised_bounds(orders, column, is_finished, max_bins=BIN_COUNT)
    bins = binning.count_in_bins(
        orders, column, bounds, finished_count=F.count_if(is_finished)
    )
    return bins.withColumn("finished_rate", F.try_divide("finished_count", "row_count"))
