"""Read-only audit reports on an index and its source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.functions.labels import NONCE_BYTES, TAG_BYTES, pad_label
from veiljoin.operators.buckets import with_digest
from veiljoin.operators.records import UPSERT, reject_reason, filter_and_quarantine
from veiljoin.storage import paths
from veiljoin.storage.index import VALUE_COLUMNS, Index, iter_extents
from veiljoin.storage.tables import materialize, create_literal_df

# A run is considered safe if the log2 probability of any false match is below this threshold.
SAFE_LOG2_RISK = -40
_EXTENT_COLUMNS = ["bucket", "segment"]
# Digests are sorted within 65,536 window partitions, keyed by this many leading bits.
_DIGEST_PREFIX_BITS = 16


def index_metadata_columns(index: Index) -> dict:
    """Return the index's metadata as literal columns, keyed by name."""
    settings = index.settings
    return {
        "labeled": F.lit(settings.labeled),
        "compressed": F.lit(settings.compressed),
        "label_width": F.lit(settings.label_width),
        "token_bits": F.lit(settings.token_bits),
        "key_count": F.lit(index.key_count).cast("long"),
    }


def index_stats(index: Index) -> DataFrame:
    """Return one row with the recorded settings and key count, and actual entry and byte counts."""
    stats = index.entries().selectExpr(
        "count(*) AS stored_count",
        "coalesce(sum(octet_length(token)), 0) AS token_bytes",
        "coalesce(sum(octet_length(label_ct)), 0) AS ciphertext_bytes",
    )
    metadata_cols = [
        value.alias(name) for name, value in index_metadata_columns(index).items()
    ]
    return stats.select(*metadata_cols, "*")


def verify_shards(index: Index) -> DataFrame:
    """Fully scan each shard; return ``bucket``, ``recorded_count``, ``stored_count``, ``status``.

    The status is ``missing`` if one of the shard's files is gone, ``unreadable`` if its files do
    not decode into as many well-formed rows as were written, ``count_mismatch`` if its live key
    count differs from the recorded one, and otherwise ``ok``. A bad shard does not stop the audit.
    """
    spark = index.spark
    segments = {name for shard in index.shards.values() for name in shard.segments}
    folders = [
        f for f in map(index.segment_folder, segments) if paths.exists(index.store, f)
    ]
    rows = index.read_rows(folders, ignoreCorruptFiles="true")

    # Bounded at 65,536 shards with a few segments each, regardless of the number of files.
    recorded_extents = create_literal_df(
        spark,
        [
            (bucket, segment, index.shards[bucket].key_count, extent.rows, extent.files)
            for bucket, segment, extent in iter_extents(index.shards)
        ],
        "bucket string, segment string, recorded_count long, recorded_rows long, files long",
    )
    incomplete_buckets = _find_shards_with_missing_files(
        index, folders, recorded_extents
    )
    shard_checks = (
        recorded_extents.join(
            _count_valid_rows_per_extent(index, rows), _EXTENT_COLUMNS, "left"
        )
        .groupBy("bucket", "recorded_count")
        .agg(
            F.expr("bool_or(sound_rows IS DISTINCT FROM recorded_rows) AS unreadable"),
            F.expr("sum(live_rows) AS live_rows"),
        )
        .withColumn("missing", F.col("bucket").isin(incomplete_buckets))
    )
    # In an updated shard, rows superseded by a newer segment do not count as entries.
    updated_buckets = [
        bucket for bucket, shard in index.shards.items() if len(shard.segments) > 1
    ]
    referenced_rows = rows.join(
        F.broadcast(recorded_extents), _EXTENT_COLUMNS, "left_semi"
    )
    superseded_counts = (
        referenced_rows.where(F.col("bucket").isin(updated_buckets))
        .groupBy("bucket", "token")
        .agg(
            F.expr(
                "count_if(NOT removed) - CAST(NOT max_by(removed, segment) AS INT) AS old"
            )
        )
        .groupBy("bucket")
        .agg(F.sum("old").alias("old_rows"))
    )
    return shard_checks.join(superseded_counts, "bucket", "left").selectExpr(
        "bucket",
        "recorded_count",
        "if(missing OR unreadable, NULL, live_rows - coalesce(old_rows, 0)) AS stored_count",
        """CASE WHEN missing THEN 'missing'
                WHEN unreadable THEN 'unreadable'
                WHEN stored_count != recorded_count THEN 'count_mismatch'
                ELSE 'ok' END AS status""",
    )


def _find_shards_with_missing_files(
    index: Index, folders: list[str], recorded_extents: DataFrame
) -> list[str]:
    """Return the bucket of each extent whose file count differs from the recorded one.

    Spark's listing skips empty files, so mismatches are rechecked against the file system.
    """
    file_counts = index.list_files(folders).groupBy(*_EXTENT_COLUMNS).count()
    mismatched = recorded_extents.join(file_counts, _EXTENT_COLUMNS, "left").where(
        "count IS DISTINCT FROM files"
    )
    return [
        extent[0]
        for *extent, expected_files in mismatched.select(
            *_EXTENT_COLUMNS, "files"
        ).collect()
        if expected_files
        != paths.count_glob_matches(
            index.store, f"{index.extent_folder(*extent)}/*/*.parquet"
        )
    ]


def _count_valid_rows_per_extent(index: Index, rows: DataFrame) -> DataFrame:
    """Count ``sound_rows`` (well-formed under the index settings) and ``live_rows`` per extent."""
    settings = index.settings
    ct_bytes = (
        settings.label_width + NONCE_BYTES + TAG_BYTES if settings.labeled else "NULL"
    )
    is_well_formed = f"""octet_length(token) = {settings.token_bits // 8} AND removed IS NOT NULL
                      AND octet_length(label_ct) <=> if(removed, NULL, {ct_bytes})"""
    extent_counts = rows.groupBy(*_EXTENT_COLUMNS).agg(
        F.expr(f"count_if({is_well_formed}) AS sound_rows"),
        F.expr("count_if(NOT removed) AS live_rows"),
        # Materialize a checksum so that column pruning cannot leave any column unchecked.
        F.bit_xor(F.xxhash64("token", *VALUE_COLUMNS)).alias("checksum"),
    )
    return materialize(extent_counts, "files")


def profile_records(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows, and item and label nulls and bytes, per group (such as a delivery or file)."""
    return records.groupBy(*group_cols).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(item IS NULL) AS null_items"),
        F.expr("count_if(label IS NULL) AS null_labels"),
        F.expr("coalesce(sum(octet_length(item)), 0) AS item_bytes"),
        F.expr("coalesce(sum(octet_length(label)), 0) AS label_bytes"),
    )


def diff_buckets(
    side_a: DataFrame, side_b: DataFrame, columns: Sequence[str] = ("item", "label")
) -> DataFrame:
    """Compare two bucketed tables, bucket by bucket, as multisets of ``columns``.

    Returns each side's total and unmatched row counts, and a ``status`` of ``same``,
    ``different``, ``missing_a`` or ``missing_b``.
    """

    def tag_side(df: DataFrame, is_a: bool) -> DataFrame:
        return df.select("bucket", *columns, F.lit(is_a).alias("is_a"))

    value_counts = (
        tag_side(side_a, True)
        .unionByName(tag_side(side_b, False))
        .groupBy("bucket", *columns)
        .agg(F.expr("count_if(is_a) AS in_a"), F.expr("count_if(NOT is_a) AS in_b"))
    )
    bucket_counts = value_counts.groupBy("bucket").agg(
        F.expr("sum(in_a) AS rows_a"),
        F.expr("sum(in_b) AS rows_b"),
        F.expr("sum(greatest(in_a - in_b, 0)) AS only_a"),
        F.expr("sum(greatest(in_b - in_a, 0)) AS only_b"),
    )
    status_sql = """CASE WHEN rows_a = 0 THEN 'missing_a'
                     WHEN rows_b = 0 THEN 'missing_b'
                     WHEN only_a + only_b = 0 THEN 'same'
                     ELSE 'different' END AS status"""
    return bucket_counts.selectExpr("*", status_sql)


def collision_report(
    records: DataFrame, probes: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Report observed collisions and theoretical risk for digests truncated to each bit width.

    ``colliding_keys`` counts sender items that share a truncated digest with another, and
    ``false_matches`` counts probe items that are false positives. Public digests are used as a
    proxy for tokens, since both are uniformly distributed.
    """
    if not widths or any(bits % 4 or not 4 <= bits <= 128 for bits in widths):
        raise ValueError("widths must be multiples of 4 from 4 to 128")
    tagged_items = records.selectExpr("item", "true AS held").unionByName(
        probes.selectExpr("item", "false AS held")
    )
    digests = (
        with_digest(tagged_items)
        .groupBy("hash_item")
        .agg(F.expr("bool_or(held) AS held"), F.expr("bool_or(NOT held) AS asked"))
    )
    # Truncating below the prefix length merges whole prefix groups, so their counts are enough.
    is_short = f"bits < {_DIGEST_PREFIX_BITS}"
    group_counts = (
        _count_collisions_per_prefix(digests, widths)
        .groupBy("bits", F.expr(f"if({is_short}, left(stem, bits DIV 4), '')"))
        .agg(
            *(
                F.sum(n).alias(n)
                for n in ("keys", "asked", "strangers", "colliding", "mistaken")
            )
        )
    )
    observed = group_counts.groupBy("bits").agg(
        F.expr(f"sum(if({is_short} AND keys > 1, keys, colliding)) AS colliding_keys"),
        F.expr(
            f"sum(if({is_short} AND keys > 0, strangers, mistaken)) AS false_matches"
        ),
        F.expr("log2(greatest(sum(keys), 1)) AS log2_keys"),
        F.expr("log2(greatest(sum(asked), 1)) AS log2_asked"),
    )
    requested_widths = create_literal_df(
        records.sparkSession, [(bits,) for bits in widths], "bits int"
    )
    return (
        requested_widths.join(observed, "bits", "left")
        .fillna(0)
        .selectExpr(
            "bits",
            "colliding_keys",
            "false_matches",
            "least(0D, log2_keys - bits) AS log2_risk",
            "least(0D, log2_keys + log2_asked - bits) AS log2_run_risk",
            f"log2_run_risk < {SAFE_LOG2_RISK} AS safe",
        )
    )


def _count_collisions_per_prefix(
    digests: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count each side's distinct digests and collisions per prefix (``stem``) and ``bits``.

    The sender digest sharing the longest prefix with a given digest is the previous or next one in
    sort order. One sort therefore covers every width, and no task keeps a table of truncated
    digests.
    """
    neighbor_sql = "(if(held, hash_item, NULL)) IGNORE NULLS OVER (PARTITION BY stem ORDER BY hash_item)"
    with_prefix = digests.selectExpr(
        "*", f"left(hash_item, {_DIGEST_PREFIX_BITS // 4}) AS stem"
    )
    with_neighbors = with_prefix.selectExpr(
        "*", f"lag{neighbor_sql} AS below", f"lead{neighbor_sql} AS above"
    )

    def build_counts_sql(bits: int) -> str:
        current, preceding, following = (
            f"left({n}, {bits // 4})" for n in ("hash_item", "below", "above")
        )
        is_collision = f"({current} = {preceding} OR {current} = {following})"
        return f"""struct({bits} AS bits, count_if(held AND {is_collision}) AS colliding,
                          count_if(NOT held AND {is_collision}) AS mistaken)"""

    prefix_counts = with_neighbors.groupBy("stem").agg(
        F.expr("count_if(held) AS keys"),
        F.expr("count_if(asked) AS asked"),
        F.expr("count_if(NOT held) AS strangers"),
        F.expr(f"array({', '.join(map(build_counts_sql, set(widths)))}) AS widths"),
    )
    return prefix_counts.selectExpr(
        "stem", "keys", "asked", "strangers", "inline(widths)"
    )


def find_label_rewrites(
    records: DataFrame, changes: DataFrame, label_width: int
) -> DataFrame:
    """Return ``write_count`` and ``label_count`` for items with several labels under one secret.

    Every write of an item is encrypted under the same key, so these are both the conflicts in the
    source data and the only items whose labels nonce reuse could expose.
    """
    upserts = (
        changes.where(F.col("op") == UPSERT)
        .select("change_id", "item", "label")
        .distinct()
    )
    writes = records.select("item", "label").unionByName(upserts.drop("change_id"))
    valid_writes = filter_and_quarantine(writes, reject_reason(label_width))
    label_counts = valid_writes.groupBy("item", pad_label("label", label_width)).count()
    item_counts = label_counts.groupBy("item").agg(
        F.sum("count").alias("write_count"), F.count("*").alias("label_count")
    )
    return item_counts.where("label_count > 1")
