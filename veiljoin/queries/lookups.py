"""Receiver queries against a sender: private set intersection, set difference and label lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.functions.digests import lower_hex
from veiljoin.operators.announcements import write_announcement, read_announcement
from veiljoin.operators.build import publish_index
from veiljoin.operators.lookup import answer_probes, look_up, misses
from veiljoin.operators.records import project_records
from veiljoin.operators.replies import merge_answers
from veiljoin.plans import lookups, partial_fetch, shards
from veiljoin.plans.lookups import publish_and_exchange
from veiljoin.queries.tables import (
    LABEL_WIDTH,
    LABELED,
    OPEN_TABLES_SQL,
    UNLABELED,
    load,
    quarantine,
)
from veiljoin.secret import Secret
from veiljoin.session import run_in_parallel
from veiljoin.settings import IndexSettings
from veiljoin.storage.scratch import scratch_path
from veiljoin.storage.tables import materialize

BINARY_LABEL_WIDTH = 32
FINE_SHARD_SETTINGS = IndexSettings(LABEL_WIDTH, prefix_len=2)
_RECEIVER_KEY = ["receiver_id"]


def _load_records_and_probes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "sender_records"), load(spark, data_dir, "probes")


def private_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels for probe items in the sender's set, without either party revealing items."""
    return lookups.private_lookup(
        *_load_records_and_probes(spark, data_dir),
        LABEL_WIDTH,
        quarantine=quarantine(spark),
    )


PRIVATE_LOOKUP_SQL = (
    OPEN_TABLES_SQL + "SELECT item, label FROM asked JOIN entries USING (item)"
)


def private_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the probe items that are also in the sender's set, without labels."""
    return lookups.private_intersect(*_load_records_and_probes(spark, data_dir))


PRIVATE_INTERSECT_SQL = (
    OPEN_TABLES_SQL + "SELECT item FROM asked JOIN held USING (item)"
)


def private_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receiver's items missing from the sender's set, e.g. for blocklist screening."""
    records, probes = _load_records_and_probes(spark, data_dir)
    unmatched = misses(
        *publish_and_exchange(records.select("item"), probes, UNLABELED, _RECEIVER_KEY)
    )
    return lookups.count_probes_per_item(probes, _RECEIVER_KEY).join(
        unmatched, [*_RECEIVER_KEY, "item"], "left_semi"
    )


PRIVATE_DIFFERENCE_SQL = f"""{OPEN_TABLES_SQL}
SELECT receiver_id, item, count(DISTINCT probe_id) AS probe_count, min(probe_id) AS first_probe_id
FROM probes ANTI JOIN held USING (item) WHERE item <> '' GROUP BY ALL
"""


def match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``found`` flag and label for every probe, including unmatched ones."""
    records, probes = _load_records_and_probes(spark, data_dir)
    results = look_up(*publish_and_exchange(records, probes, LABELED))
    distinct_probes = probes.select("probe_id", "item").distinct()
    return answer_probes(distinct_probes, results).select(
        "probe_id", "item", "found", "label"
    )


MATCH_RECORDS_SQL = f"""{OPEN_TABLES_SQL}
SELECT DISTINCT probe_id, item, label IS NOT NULL AS found, label
FROM probes LEFT JOIN entries USING (item)
"""


def routed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up probes in an index sharded by digest bucket, reading only the required shards."""
    records, probes = _load_records_and_probes(spark, data_dir)
    path = scratch_path(spark, "shards")
    secret = Secret.generate()
    tokens, _ = run_in_parallel(
        spark,
        lambda: lookups.exchange_tokens(probes, secret),
        lambda: publish_index(records, path, secret, shards.SHARD_SETTINGS),
    )
    return shards.routed_lookup(path, probes, lambda _: tokens)


def lookup_partial_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request from only the shards it needs and report the index fraction fetched."""
    records, probes = _load_records_and_probes(spark, data_dir)
    shared_dir = scratch_path(spark, "messages")
    secret = Secret.generate()
    index = publish_index(
        records, scratch_path(spark, "index"), secret, FINE_SHARD_SETTINGS
    )
    write_announcement(index, f"{shared_dir}/settings.json")

    metadata = read_announcement(spark, f"{shared_dir}/settings.json")
    tokens = lookups.exchange_tokens(probes, secret, _RECEIVER_KEY)
    partial_fetch.request_shards(tokens, metadata, f"{shared_dir}/wanted")
    partial_fetch.serve_shards(index, f"{shared_dir}/wanted", f"{shared_dir}/shards")
    results = partial_fetch.answer_from_shards(
        probes, tokens, metadata, f"{shared_dir}/shards"
    )
    return results.selectExpr(
        *("receiver_id", "request_id", "item", "found", "label"),
        *(
            f"{metadata.key_count}L AS key_count",
            "shard",
            "shard_entries",
            "fetched_share",
        ),
    )


def multi_client_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's matches from one index shared by receivers that blind independently."""
    records, probes = _load_records_and_probes(spark, data_dir)
    tokens_and_index = publish_and_exchange(
        records, probes, LABELED, _RECEIVER_KEY, folder_per="receiver_id"
    )
    matches = lookups.answer_requests(probes, *tokens_and_index).where("found")
    return matches.select("receiver_id", "request_id", "item", "label", "probe_count")


MULTI_CLIENT_LOOKUP_SQL = f"""{OPEN_TABLES_SQL}
SELECT receiver_id, request_id, item, label, count(DISTINCT probe_id) AS probe_count
FROM probes JOIN entries USING (item) GROUP BY ALL
"""


def intersection_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items in each request that are also in the sender's set."""
    records, probes = _load_records_and_probes(spark, data_dir)
    tokens_and_index = publish_and_exchange(
        records.select("item"), probes, UNLABELED, _RECEIVER_KEY
    )
    return lookups.summarize_requests(
        lookups.answer_requests(probes, *tokens_and_index)
    )


INTERSECTION_SIZE_SQL = f"""{OPEN_TABLES_SQL}
SELECT receiver_id, request_id, count(DISTINCT probe_id) AS probe_count,
       count(DISTINCT nullif(probes.item, '')) AS item_count,
       count(DISTINCT held.item) AS match_count
FROM probes LEFT JOIN held ON probes.item = held.item GROUP BY ALL
"""


def lookup_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a private lookup on binary items and return their full-width binary labels as hex."""
    df = load(spark, data_dir, "binary_records")
    records = project_records(df.where("side = 'sender'"), "item", "label", "record_id")
    probes = df.where("side = 'receiver'").select("record_id", "item")
    tokens_and_index = publish_and_exchange(
        records, probes, IndexSettings(BINARY_LABEL_WIDTH), truncate=True
    )
    results = answer_probes(probes, look_up(*tokens_and_index, binary=True))
    return results.select("record_id", "found", lower_hex("label").alias("label_hex"))


LOOKUP_BINARY_SQL = """
WITH entries AS (
    SELECT item,
           rpad(arg_max(lower(hex(coalesce(label, ''::BLOB))), record_id), 64, '0') AS label_hex
    FROM binary_records WHERE side = 'sender' AND octet_length(item) > 0 GROUP BY item
)
SELECT record_id, label_hex IS NOT NULL AS found, label_hex
FROM binary_records LEFT JOIN entries USING (item) WHERE side = 'receiver'
"""


def lookup_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the names of customers in the sender's segment who have a finished urgent order."""
    customers = load(spark, data_dir, "customer").where("c_mktsegment = 'BUILDING'")
    orders = load(spark, data_dir, "orders")
    urgent_orders = orders.where("o_orderpriority = '1-URGENT' AND o_orderstatus = 'F'")
    records = project_records(customers, "c_custkey", "c_name")
    return lookups.private_lookup(records, project_records(urgent_orders, "o_custkey"))


LOOKUP_CUSTOMER_NAMES_SQL = """
SELECT c_custkey::VARCHAR AS item, split_part(coalesce(c_name, ''), chr(0), 1) AS label
FROM customer
WHERE c_mktsegment = 'BUILDING' AND coalesce(strlen(c_name), 0) <= 1024 AND c_custkey IN (
    SELECT o_custkey FROM orders WHERE o_orderpriority = '1-URGENT' AND o_orderstatus = 'F')
"""


def lookup_typed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a receiver's line counts per part with size and price from one encrypted label."""
    line_count = F.count("*").alias("line_count")
    counts = load(spark, data_dir, "lineitem").groupBy("l_partkey").agg(line_count)
    probes = materialize(
        counts.withColumn("item", F.col("l_partkey").cast("string")), "parts"
    )
    value_cols = ["p_size", "p_retailprice"]
    matches = lookups.lookup_values(
        load(spark, data_dir, "part"), "p_partkey", value_cols, probes
    )
    return probes.join(matches, "item").select("l_partkey", *value_cols, "line_count")


LOOKUP_TYPED_LABELS_SQL = """
SELECT l_partkey, p_size, p_retailprice, line_count
FROM (SELECT l_partkey, count(*) AS line_count FROM lineitem GROUP BY ALL)
JOIN part ON p_partkey = l_partkey
"""


def merge_match_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge results from the main index and the recent-upserts index into one row per probe item.

    The indexes share a secret, so one token exchange covers both. An item in both is a conflict.
    """
    records, probes = _load_records_and_probes(spark, data_dir)
    upserts = load(spark, data_dir, "sender_changes").where("op = 'upsert'")
    recent_records = project_records(upserts, "item", "label", "change_id")
    secret = Secret.generate()
    tokens, *indexes = run_in_parallel(
        spark,
        lambda: lookups.exchange_tokens(probes, secret),
        lambda: publish_index(records, scratch_path(spark, "main"), secret, LABELED),
        lambda: publish_index(
            recent_records, scratch_path(spark, "recent"), secret, LABELED
        ),
    )
    return merge_answers([look_up(tokens, index) for index in indexes], ["item"])


MERGE_MATCH_PARTS_SQL = f"""{OPEN_TABLES_SQL}
SELECT item, count(parts.label) AS hit_count,
       ['miss', 'match', 'conflict'][hit_count + 1] AS status,
       CASE WHEN hit_count = 1 THEN max(parts.label) END AS label
FROM asked LEFT JOIN (SELECT item, label FROM entries UNION ALL FROM upserts) parts USING (item)
GROUP BY item
"""
