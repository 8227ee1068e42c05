"""Lifecycle of a sender's stored index: building, reading, updating, saving and publishing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.errors import ReadOnlyIndexError
from veiljoin.functions.digests import lower_hex
from veiljoin.functions.labels import decrypt_label, label_text
from veiljoin.operators import audits, build, maintenance
from veiljoin.operators import export as copying
from veiljoin.operators.exchange import Receiver, answer_request
from veiljoin.operators.export import (
    apply_delta,
    diff_indexes,
    export_index,
    try_apply_delta,
    save_copy,
    write_delta,
)
from veiljoin.operators.lookup import (
    diff_lookup_results,
    contains,
    read_decrypted_entries,
    get_labels,
    look_up,
    summarize_matches,
    resolve_items_from_ledger,
)
from veiljoin.operators.records import project_records
from veiljoin.operators.sync import sync_to_snapshot
from veiljoin.plans.lookups import exchange_tokens
from veiljoin.plans.staging import iter_batch_numbers
from veiljoin.queries.tables import (
    LABELED,
    OPEN_TABLES_SQL,
    UNLABELED,
    load,
    quarantine,
    build_sender_index,
    union_all,
    union_job_results,
)
from veiljoin.secret import Secret
from veiljoin.session import run_in_parallel
from veiljoin.settings import IndexSettings
from veiljoin.storage import ledger, paths
from veiljoin.storage.index import Index
from veiljoin.storage.scratch import scratch_path
from veiljoin.storage.tables import quarantine_rows, create_literal_df

TOKEN_WIDTHS = (80, 96, 112, 128)
STORE_OPTIONS = {"io.file.buffer.size": "131072"}


def _build_sender_index(
    spark: SparkSession,
    data_dir: str,
    settings: IndexSettings = LABELED,
    with_ledger: bool = False,
) -> Index:
    return build_sender_index(
        load(spark, data_dir, "sender_records"), settings, with_ledger=with_ledger
    )


def _build_index_and_tokens(
    spark: SparkSession, data_dir: str, settings: IndexSettings = LABELED
) -> tuple[Index, DataFrame]:
    """Build the sender's index and run the token exchange for all probes under the same secret."""
    secret = Secret.generate()
    index, tokens = run_in_parallel(
        spark,
        lambda: build_sender_index(
            load(spark, data_dir, "sender_records"), settings, secret
        ),
        lambda: exchange_tokens(load(spark, data_dir, "probes"), secret),
    )
    return index, tokens


def _load_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = load(spark, data_dir, "sender_changes").where("op = 'upsert'")
    return project_records(changes, "item", "label", "change_id")


def _summarize_index_and_matches(
    tokens: DataFrame, index: Index, *fields: str
) -> DataFrame:
    """Return one row with the given index metadata fields followed by the tokens' match summary."""
    metadata = audits.index_metadata_columns(index)
    return summarize_matches(tokens, index).select(
        *[metadata[n].alias(n) for n in fields], "*"
    )


def build_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a labeled index, then decrypt every entry of the reloaded copy."""
    return read_decrypted_entries(
        _build_sender_index(spark, data_dir, with_ledger=True)
    ).select("item", "label")


BUILD_LABEL_INDEX_SQL = OPEN_TABLES_SQL + "SELECT item, label FROM entries"


def build_set_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an unlabeled index, then resolve every reloaded token to its item."""
    return read_decrypted_entries(
        _build_sender_index(spark, data_dir, UNLABELED, with_ledger=True)
    ).select("item")


BUILD_SET_INDEX_SQL = OPEN_TABLES_SQL + "SELECT item FROM held"


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an index's mode, widths and key count along with its actual entry and byte counts."""
    return audits.index_stats(_build_sender_index(spark, data_dir))


INDEX_STATS_SQL = f"""{OPEN_TABLES_SQL}
SELECT true AS labeled, false AS compressed, 64 AS label_width, 128 AS token_bits,
       count(*) AS key_count, key_count AS stored_count, key_count * 16 AS token_bytes,
       key_count * (12 + 64 + 16) AS ciphertext_bytes
FROM entries
"""


def index_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pending change's item already exists in the sender's index."""
    changes = (
        load(spark, data_dir, "sender_changes").select("change_id", "item").distinct()
    )
    return contains(_build_sender_index(spark, data_dir, UNLABELED), changes).select(
        *changes.columns, "present"
    )


INDEX_CONTAINS_SQL = f"""{OPEN_TABLES_SQL}
SELECT DISTINCT change_id, item, CASE WHEN item <> '' THEN item IN (FROM held) END AS present
FROM sender_changes
"""


def index_get_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored label, including padding, for each item in the pending changes."""
    changes = load(spark, data_dir, "sender_changes")
    results = get_labels(
        _build_sender_index(spark, data_dir), changes, strict=False, binary=True
    )
    status = F.expr("if(found, 'ok', 'missing') AS status")
    return results.select("item", status, lower_hex("label").alias("label_hex"))


INDEX_GET_LABELS_SQL = f"""{OPEN_TABLES_SQL}
SELECT DISTINCT item, CASE WHEN whole_label IS NULL THEN 'missing' ELSE 'ok' END AS status,
       rpad(lower(hex(encode(whole_label))), 128, '0') AS label_hex
FROM sender_changes LEFT JOIN entries USING (item) WHERE item <> ''
"""


def index_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge items into an unlabeled index and mark each entry ``added``, ``known`` or ``kept``."""
    index = _build_sender_index(spark, data_dir, UNLABELED, with_ledger=True)
    update = maintenance.upsert(index, _load_upserts(spark, data_dir).select("item"))
    entries = read_decrypted_entries(update.index.reopen()).join(
        update.outcomes(), "item", "left"
    )
    state_expr = "if(outcome = 'inserted', 'added', coalesce(outcome, 'kept')) AS state"
    return entries.selectExpr("item", state_expr)


INDEX_UNION_SQL = f"""{OPEN_TABLES_SQL}
SELECT coalesce(held.item, offered.item) AS item,
       CASE WHEN held.item IS NULL THEN 'added' WHEN offered.item IS NULL THEN 'kept'
            ELSE 'known' END AS state
FROM held FULL JOIN (
    SELECT DISTINCT item FROM sender_changes WHERE op = 'upsert' AND item <> ''
) offered ON held.item = offered.item
"""


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into an index and mark each entry ``inserted``, ``overwritten`` or ``untouched``."""
    index = _build_sender_index(spark, data_dir, with_ledger=True)
    update = maintenance.upsert(
        index, _load_upserts(spark, data_dir), quarantine=quarantine(spark)
    )
    entries = read_decrypted_entries(update.index.reopen()).join(
        update.outcomes(), "item", "left"
    )
    return entries.selectExpr(
        "item", "label", "coalesce(outcome, 'untouched') AS action"
    )


INDEX_UPSERT_SQL = f"""{OPEN_TABLES_SQL}
SELECT item, coalesce(upserts.label, entries.label) AS label,
       CASE WHEN entries.label IS NULL THEN 'inserted' WHEN upserts.label IS NULL THEN 'untouched'
            ELSE 'overwritten' END AS action
FROM entries FULL JOIN upserts USING (item)
"""


def index_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete items from an index, then look up every original item and every deletion target."""
    index = _build_sender_index(spark, data_dir, with_ledger=True)
    removals = load(spark, data_dir, "sender_changes").where("op = 'remove'")
    update = maintenance.remove(index, removals, strict=False)
    updated = update.index.reopen()
    results = look_up(ledger.read_keys(updated), updated).join(
        update.outcomes(), "item", "left"
    )
    return results.selectExpr(
        "item", "coalesce(outcome, 'kept') AS outcome", "found", "label"
    )


INDEX_REMOVE_SQL = f"""{OPEN_TABLES_SQL}
SELECT item,
       CASE WHEN entries.label IS NULL THEN 'absent' WHEN op IS NULL THEN 'kept'
            ELSE 'removed' END AS outcome,
       op IS NULL AS found, CASE WHEN op IS NULL THEN entries.label END AS label
FROM entries
FULL JOIN (SELECT DISTINCT item, op FROM valid_changes WHERE op = 'remove') USING (item)
"""


def index_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matches for the same tokens after building, overwriting and clearing an index."""
    initial, tokens = _build_index_and_tokens(spark, data_dir)
    replaced = build.replace_contents(initial, _load_upserts(spark, data_dir)).reopen()
    stages = {
        "initial": initial,
        "replaced": replaced,
        "cleared": build.clear(replaced).reopen(),
    }

    def summarize_stage(stage: str) -> DataFrame:
        summary = _summarize_index_and_matches(
            tokens, stages[stage], "label_width", "key_count"
        )
        return summary.select(F.lit(stage).alias("stage"), "*")

    return union_all(*map(summarize_stage, stages))


INDEX_REPLACE_SQL = f"""{OPEN_TABLES_SQL}
SELECT stage, 64 AS label_width, count(content.item) AS key_count, count(asked.item) AS match_count,
       coalesce(sum(strlen(label)) FILTER (asked.item IS NOT NULL), 0)::BIGINT AS match_label_bytes
FROM (VALUES ('initial'), ('replaced'), ('cleared')) AS stages(stage)
LEFT JOIN (
    SELECT 'initial' AS stage, item, label FROM entries
    UNION ALL SELECT 'replaced', item, label FROM upserts
) content USING (stage)
LEFT JOIN asked ON asked.item = content.item GROUP BY stage
"""


def index_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report index settings, sizes and matches after a save/load round trip.

    Covers labeled and unlabeled indexes, each saved with and without compression.
    """
    records = load(spark, data_dir, "sender_records")
    secret = Secret.generate()

    def save_and_reload(settings: IndexSettings) -> list[Index]:
        uncompressed = build_sender_index(records, settings, secret)
        compressed = save_copy(
            uncompressed, scratch_path(spark, "compressed"), compressed=True
        )
        return [
            Index.open(spark, index.path, secret)
            for index in (uncompressed, compressed)
        ]

    tokens, labeled, unlabeled = run_in_parallel(
        spark,
        lambda: exchange_tokens(load(spark, data_dir, "probes"), secret),
        lambda: save_and_reload(LABELED),
        lambda: save_and_reload(UNLABELED),
    )
    fields = ("labeled", "compressed", "label_width", "key_count")
    jobs = [
        partial(_summarize_index_and_matches, tokens, index, *fields)
        for index in labeled + unlabeled
    ]
    return union_all(*run_in_parallel(spark, *jobs))


INDEX_SAVE_LOAD_SQL = f"""{OPEN_TABLES_SQL}
SELECT labeled, unnest([true, false]) AS compressed, label_width, key_count, match_count,
       match_label_bytes::BIGINT AS match_label_bytes
FROM (
    SELECT true AS labeled, 64 AS label_width, (SELECT count(*) FROM entries) AS key_count,
           count(*) AS match_count, coalesce(sum(strlen(label)), 0) AS match_label_bytes
    FROM asked JOIN entries USING (item)
    UNION ALL
    SELECT false, 0, (SELECT count(*) FROM held), count(*), 0 FROM asked JOIN held USING (item)
)
"""


def index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try every operation on a reloaded read-only export; only receiver lookups are allowed."""
    index, tokens = _build_index_and_tokens(spark, data_dir)
    export = export_index(index, scratch_path(spark, "export"))
    records = load(spark, data_dir, "sender_records")
    operations: dict[str, Callable[[], object]] = {
        "lookup": lambda: summarize_matches(tokens, export),
        "upsert": lambda: maintenance.upsert(export, records),
        "remove": lambda: maintenance.remove(export, records, strict=False),
        "contains": lambda: contains(export, records),
        "get_label": lambda: get_labels(export, records, strict=False),
        "get_secret": lambda: export.secret,
    }

    def try_operation(operation: str) -> DataFrame:
        try:
            result, allowed = operations[operation](), True
        except ReadOnlyIndexError:
            result, allowed = None, False
        if operation != "lookup" or not allowed:
            result = spark.sql(
                "SELECT BIGINT(NULL) match_count, BIGINT(NULL) match_label_bytes"
            )
        key_count_expr = f"{export.reopen().key_count}L AS key_count"
        return result.selectExpr(
            f"'{operation}' AS operation", f"{allowed} allowed", key_count_expr, "*"
        )

    return union_all(*map(try_operation, operations))


INDEX_EXPORT_SQL = f"""{OPEN_TABLES_SQL}
SELECT 'lookup' AS operation, true AS allowed, (SELECT count(*) FROM entries) AS key_count,
       count(*) AS match_count, coalesce(sum(strlen(label)), 0)::BIGINT AS match_label_bytes
FROM asked JOIN entries USING (item)
UNION ALL
SELECT unnest(['upsert', 'remove', 'contains', 'get_label', 'get_secret']), false,
       (SELECT count(*) FROM entries), NULL, NULL
"""


def truncate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and match count of exports with tokens truncated to different bit widths."""
    index, tokens = _build_index_and_tokens(spark, data_dir, UNLABELED)

    def summarize(bits: int) -> DataFrame:
        export = export_index(index, scratch_path(spark, "export"), token_bits=bits)
        return _summarize_index_and_matches(
            tokens, export, "token_bits", "key_count"
        ).selectExpr(
            "token_bits",
            "key_count",
            "key_count * token_bits DIV 8 AS token_bytes",
            "match_count",
        )

    return union_all(
        *run_in_parallel(spark, *[partial(summarize, bits) for bits in TOKEN_WIDTHS])
    )


TRUNCATE_TOKENS_SQL = f"""{OPEN_TABLES_SQL}
SELECT token_bits, (SELECT count(*) FROM held) AS key_count,
       (SELECT count(*) FROM held) * token_bits // 8 AS token_bytes,
       (SELECT count(*) FROM asked JOIN held USING (item)) AS match_count
FROM unnest({list(TOKEN_WIDTHS)}) AS widths(token_bits)
"""


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log of upserts and removals into the stored index and read every entry back."""
    index = _build_sender_index(spark, data_dir, with_ledger=True)
    changes = load(spark, data_dir, "sender_changes")
    merged = maintenance.apply_changes(
        index, changes, quarantine=quarantine(spark)
    ).index
    return read_decrypted_entries(merged.reopen()).select("item", "label", "change_id")


APPLY_CHANGE_LOG_SQL = (
    OPEN_TABLES_SQL + "SELECT item, label, change_id FROM changed_entries"
)


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live entries and physical rows of an updated index before and after compaction."""
    changes = load(spark, data_dir, "sender_changes")
    updated = maintenance.apply_changes(
        _build_sender_index(spark, data_dir), changes
    ).index
    stages = {
        "edited": updated,
        "compacted": maintenance.compact(updated, forget_removals=True),
    }

    def summarize_stage(stage: str) -> DataFrame:
        return audits.index_stats(stages[stage]).selectExpr(
            f"'{stage}' AS stage",
            "stored_count AS key_count",
            f"{stages[stage].row_count}L row_count",
        )

    return union_all(*map(summarize_stage, stages))


COMPACT_INDEX_SQL = f"""{OPEN_TABLES_SQL}
SELECT 'edited' AS stage, count(*) AS key_count,
       (SELECT count(*) FROM entries) + (SELECT count(*) FROM decided) AS row_count
FROM changed_entries
UNION ALL SELECT 'compacted', count(*), count(*) FROM changed_entries
"""


def reshard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard an index from 16 to 256 shards and return each entry's old and new shard."""
    index = _build_sender_index(
        spark, data_dir, replace(LABELED, prefix_len=1), with_ledger=True
    )
    resharded = maintenance.reshard(index, prefix_len=2).reopen()
    old_shards = index.entries().selectExpr("token", "bucket AS old_shard")
    return (
        resolve_items_from_ledger(resharded, resharded.entries())
        .join(old_shards, "token", "left")
        .select(
            "item",
            label_text(decrypt_label("label_ct", "label_key")).alias("label"),
            lower_hex("token").alias("token"),
            "old_shard",
            F.col("bucket").alias("new_shard"),
        )
    )


def sync_index_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an index to the next staged snapshot and return the changes with old and new labels."""
    staged = load(spark, data_dir, "staged_rows")
    old_records, new_records = (
        project_records(staged.where(F.col("folder") == run), "item", "label", "row_id")
        for run in ("run_a", "run_b")
    )
    old_index = build_sender_index(old_records, with_ledger=True)
    new_index, changes = sync_to_snapshot(
        old_index, new_records, scratch_path(spark, "edits")
    )
    resolved = resolve_items_from_ledger(
        new_index, changes.selectExpr("token", "action AS edit")
    )
    diff = diff_lookup_results(resolved, old_index, new_index)
    return diff.selectExpr("item", "edit AS action", "old_label", "new_label")


SYNC_INDEX_TO_SNAPSHOT_SQL = """
WITH snapshots AS (
    SELECT item,
           split_part(arg_max(text, row_id) FILTER (folder = 'run_a'), chr(0), 1) AS old_label,
           split_part(arg_max(text, row_id) FILTER (folder = 'run_b'), chr(0), 1) AS new_label
    FROM (SELECT *, coalesce(label, '') AS text FROM staged_rows)
    WHERE item <> '' AND strlen(text) <= 64 GROUP BY item
)
SELECT item, CASE WHEN old_label IS NULL THEN 'insert' WHEN new_label IS NULL THEN 'remove'
                  ELSE 'update' END AS action, old_label, new_label
FROM snapshots WHERE old_label IS DISTINCT FROM new_label
"""


def export_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delta between exports before and after the change log, and resolve its items."""
    index = replace(
        _build_sender_index(spark, data_dir), ledger=scratch_path(spark, "ledger")
    )
    changes = load(spark, data_dir, "sender_changes")

    def export_snapshot(snapshot: Index) -> Index:
        return export_index(snapshot, scratch_path(spark, "export"))

    before, after = run_in_parallel(
        spark,
        lambda: export_snapshot(index),
        lambda: export_snapshot(maintenance.apply_changes(index, changes).index),
    )
    delta = write_delta(before, after, scratch_path(spark, "delta"))
    return resolve_items_from_ledger(index, delta).select("item", "action")


EXPORT_DELTA_SQL = f"""{OPEN_TABLES_SQL}
SELECT item, CASE WHEN op = 'remove' THEN 'removed' WHEN entries.label IS NULL THEN 'added'
                  ELSE 'rewritten' END AS action
FROM decided LEFT JOIN entries USING (item) WHERE op = 'upsert' OR entries.label IS NOT NULL
"""


def refresh_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use each receiver's stored tokens to find the lookup results affected by the change log."""
    secret = Secret.generate()
    delta_path = scratch_path(spark, "delta")

    def export_then_update() -> Index:
        index = build_sender_index(
            load(spark, data_dir, "sender_records"), LABELED, secret
        )
        export = export_index(index, scratch_path(spark, "export"))
        updated = maintenance.apply_changes(
            index, load(spark, data_dir, "sender_changes")
        ).index
        write_delta(index, updated, delta_path)
        return export

    probes = load(spark, data_dir, "probes")
    export, tokens = run_in_parallel(
        spark,
        export_then_update,
        lambda: exchange_tokens(probes, secret, ["receiver_id"]),
    )
    return diff_lookup_results(tokens, export, apply_delta(export, delta_path))


REFRESH_MATCHES_SQL = f"""{OPEN_TABLES_SQL}
SELECT DISTINCT receiver_id, item,
       CASE WHEN earlier.label IS NULL THEN 'gained' WHEN later.label IS NULL THEN 'lost'
            ELSE 'relabeled' END AS outcome, earlier.label AS old_label, later.label AS new_label
FROM probes LEFT JOIN entries earlier USING (item) LEFT JOIN changed_entries later USING (item)
WHERE earlier.label IS DISTINCT FROM later.label
"""


def apply_export_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a receiver's replica after each attempt to apply a delta.

    The sender writes one delta per change batch. The receiver tries the second delta early, then
    all deltas in order, then replays the first. Only the next delta in sequence is applied, and
    the final replica must equal a fresh export.
    """
    index, tokens = _build_index_and_tokens(spark, data_dir)
    changes = load(spark, data_dir, "sender_changes")
    delta_dir = scratch_path(spark, "deltas")
    batch_nos = list(chain.from_iterable(iter_batch_numbers(changes)))
    versions = [index]
    for batch_no in batch_nos:
        batch = changes.where(F.col("batch_no") == batch_no)
        progress = {"changes": batch_no}
        versions.append(
            maintenance.apply_changes(versions[-1], batch, progress=progress).index
        )
    transitions = zip(batch_nos, pairwise(versions))
    replica, fresh_export, *_ = run_in_parallel(
        spark,
        *(
            partial(export_index, versions[n], scratch_path(spark, "export"))
            for n in (0, -1)
        ),
        *(
            partial(write_delta, *pair, f"{delta_dir}/{batch_no}")
            for batch_no, pair in transitions
        ),
    )

    attempts = []
    snapshots = {replica.version: replica}
    for attempt_no, batch_no in enumerate(
        [*batch_nos[1:2], *batch_nos, *batch_nos[:1]], start=1
    ):
        replica, rejection_reason = try_apply_delta(replica, f"{delta_dir}/{batch_no}")
        attempts.append((attempt_no, batch_no, rejection_reason, replica.version))
        snapshots[replica.version] = replica
    if diff_indexes(replica, fresh_export).count():
        raise RuntimeError(
            f"{replica.path} differs from a fresh export after all deltas"
        )

    log = create_literal_df(
        spark, attempts, "offer_no int, batch_no int, refusal string, version int"
    )
    quarantine_rows(log.where("refusal IS NOT NULL"), quarantine(spark))

    def summarize(snapshot: Index) -> DataFrame:
        return _summarize_index_and_matches(tokens, snapshot, "key_count").withColumn(
            "version", F.lit(snapshot.version)
        )

    summaries = union_job_results(
        spark, (partial(summarize, snapshot) for snapshot in snapshots.values())
    )
    return log.join(summaries, "version").selectExpr(
        *("offer_no", "batch_no", "refusal IS NULL AS applied"),
        *("key_count", "match_count", "match_label_bytes"),
    )


APPLY_EXPORT_DELTA_SQL = f"""{OPEN_TABLES_SQL}, deliveries AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS place, count(*) OVER () AS total
    FROM (SELECT DISTINCT batch_no FROM sender_changes)
), offers AS (
    SELECT 0 AS turn, batch_no, false AS applied, 0 AS reached FROM deliveries WHERE place = 2
    UNION ALL SELECT place, batch_no, true, place FROM deliveries
    UNION ALL SELECT total + 1, batch_no, false, total FROM deliveries WHERE place = 1
), writes AS (
    SELECT 0 AS place, NULL AS change_id, 'upsert' AS op, item, label FROM entries
    UNION ALL
    SELECT place, valid_changes.* FROM valid_changes
    JOIN (SELECT DISTINCT change_id, batch_no FROM sender_changes) USING (change_id)
    JOIN deliveries USING (batch_no)
), held_then AS (
    SELECT turn, item, label, item IN (FROM asked) AS found
    FROM offers JOIN writes ON place <= reached
    QUALIFY row_number() OVER (PARTITION BY turn, item ORDER BY change_id DESC NULLS LAST) = 1
            AND op = 'upsert'
)
SELECT row_number() OVER (ORDER BY turn)::INT AS offer_no, batch_no, applied,
       count(item) AS key_count, count(*) FILTER (found) AS match_count,
       coalesce(sum(strlen(label)) FILTER (found), 0)::BIGINT AS match_label_bytes
FROM offers LEFT JOIN held_then USING (turn) GROUP BY turn, batch_no, applied
"""


def rotate_secret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an index under a new secret; old tokens miss and new ones return the same matches."""
    records = load(spark, data_dir, "sender_records")
    probes = load(spark, data_dir, "probes")
    old_secret = Secret.generate()
    new_secret = Secret.generate()

    def build_then_rotate() -> tuple[Index, Index]:
        # The ledger maps each entry to its item, which avoids recomputing the old tokens.
        index = build_sender_index(records, LABELED, old_secret, with_ledger=True)
        return index, build.rotate_secret(index, new_secret).reopen()

    def run_exchanges() -> list[DataFrame]:
        work_dir = scratch_path(spark, "exchange")
        receiver = Receiver(spark, f"{work_dir}/receiver", Secret.generate())
        receiver.blind(probes)
        receiver.write_request(f"{work_dir}/request")
        tokens = []
        for name, secret in (("old", old_secret), ("new", new_secret)):
            response = answer_request(
                spark, f"{work_dir}/request", f"{work_dir}/{name}", secret
            )
            tokens.append(receiver.read_response(response, name))
        return tokens

    (old, new), (old_tokens, new_tokens) = run_in_parallel(
        spark, build_then_rotate, run_exchanges
    )
    found_old = look_up(old_tokens, old).selectExpr("item", "found AS found_old")
    stale = look_up(old_tokens, new, allow_stale=True).selectExpr(
        "item", "found AS found_stale"
    )
    found_new = look_up(new_tokens, new).selectExpr(
        "item", "found AS found_new", "label"
    )
    return found_old.join(stale, "item").join(found_new, "item")


ROTATE_SECRET_SQL = f"""{OPEN_TABLES_SQL}
SELECT item, label IS NOT NULL AS found_old, false AS found_stale, found_old AS found_new, label
FROM asked LEFT JOIN entries USING (item)
"""


def relocate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy an index to a URI and look up existing tokens before and after updating the copy."""
    index, tokens = _build_index_and_tokens(spark, data_dir)
    uri = paths.qualify_path(spark, scratch_path(spark, "relocated"))
    copying.relocate_index(index, uri, STORE_OPTIONS)
    copied = Index.open(spark, uri, index.secret, options=STORE_OPTIONS)
    changes = load(spark, data_dir, "sender_changes")
    updated = maintenance.apply_changes(
        copied, changes, quarantine=quarantine(spark)
    ).index

    def run_lookup(stage: str, snapshot: Index) -> DataFrame:
        return look_up(tokens, snapshot).selectExpr(
            f"'{stage}' AS stage",
            "item",
            "found",
            "label",
            f"{snapshot.key_count}L AS key_count",
        )

    return union_all(
        run_lookup("copied", copied), run_lookup("changed", updated.reopen())
    )


RELOCATE_INDEX_SQL = f"""{OPEN_TABLES_SQL}
SELECT 'copied' AS stage, item, label IS NOT NULL AS found, label,
       (SELECT count(*) FROM entries) AS key_count
FROM asked LEFT JOIN entries USING (item)
UNION ALL
SELECT 'changed', item, label IS NOT NULL, label, (SELECT count(*) FROM changed_entries)
FROM asked LEFT JOIN changed_entries USING (item)
"""
