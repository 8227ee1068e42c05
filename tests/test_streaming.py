"""Tests for streaming jobs with late data, duplicates, restarts and micro-batch replays."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.model import bucket, group_by
from tests.support import (
    column,
    snapshot_files,
    fetch_labels,
    pairs,
    create_records_df,
    session_settings,
)
from veiljoin import (
    Index,
    IndexSettings,
    Receiver,
    Secret,
    build_index,
    export_index,
    upsert,
)
from veiljoin.errors import ExchangeError, StaleVersionError
from veiljoin.operators.export import describe_delta
from veiljoin.storage import tallies
from veiljoin.storage.tables import create_literal_df
from veiljoin.streaming import (
    deltas,
    index_updates,
    intake,
    lookups,
    replies,
    runner,
    staging,
)

LABELED_SETTINGS = IndexSettings(label_width=8)
CHANGES_SCHEMA = "change_id long, op string, item string, label string"
PROBES_SCHEMA = "probe_id long, receiver_id long, item string"


@contextmanager
def closing_streams(spark):
    try:
        yield
    finally:
        for query in spark.streams.active:
            query.stop()


class FileStreamHarness:
    """Runs a file-source streaming job, restarting from the same checkpoint for each new input."""

    def __init__(self, spark, folder, schema, start):
        self.spark = spark
        self.schema = schema
        self.start = start
        self.path = f"{folder}/inbox"
        self.checkpoint = f"{folder}/checkpoint"

    def run(self):
        stream = runner.read_parquet_stream(self.spark, self.path, self.schema)
        self.start(stream, self.checkpoint).awaitTermination()

    def deliver(self, *rows):
        create_literal_df(self.spark, rows, self.schema).write.mode("append").parquet(
            self.path
        )
        self.run()

    def replay_last_batch(self):
        """Rerun the last batch as if the job had crashed after processing it but before commit."""
        commit = max(
            Path(self.checkpoint).glob("commits/[0-9]*"),
            key=lambda file: int(file.name),
        )
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
        self.run()
        assert commit.exists()


def test_late_record_does_not_overwrite_newer_label(spark, folder, secret):
    index = Index.new(spark, f"{folder}/index", secret, LABELED_SETTINGS)
    quarantine_path = f"{folder}/q"

    def start(stream, checkpoint):
        return index_updates.stream_upserts(
            stream, index, checkpoint, quarantine=quarantine_path, once=True
        )

    harness = FileStreamHarness(spark, folder, runner.RECORDS_SCHEMA, start)
    harness.deliver((5, 1, "a", "newest"), (1, 1, "b", "old"))
    assert fetch_labels(index.reopen(), secret, "abc") == {"a": "newest", "b": "old"}
    harness.deliver(
        (2, 2, "a", "late"), (3, 2, "b", "new"), (0, 2, "c", "late"), (4, 2, "", "x")
    )
    before_replay = index.reopen()
    harness.replay_last_batch()
    assert index.reopen() == before_replay
    assert fetch_labels(before_replay, secret, "abc") == {
        "a": "newest",
        "b": "new",
        "c": "late",
    }
    assert column(spark.read.parquet(quarantine_path), "reject_reason") == [
        "empty_item"
    ]


def test_jobs_per_micro_batch_stay_bounded_as_history_grows(spark, folder, secret):
    index = Index.new(spark, f"{folder}/index", secret, LABELED_SETTINGS)
    queries = []

    def start(stream, checkpoint):
        queries.append(
            index_updates.stream_upserts(stream, index, checkpoint, once=True)
        )
        return queries[-1]

    harness = FileStreamHarness(spark, folder, runner.RECORDS_SCHEMA, start)
    for batch_id in range(3):
        harness.deliver(
            *[(100 * batch_id + n, batch_id, f"item{n}", "label") for n in range(50)]
        )
    tracker = spark.sparkContext.statusTracker()
    assert all(
        0 < len(tracker.getJobIdsForGroup(str(query.runId))) <= 7 for query in queries
    )


def test_late_upsert_does_not_restore_removed_item(spark, folder, secret):
    index = build_index(
        create_records_df(spark, {"a": "1", "b": "2"}),
        f"{folder}/index",
        secret,
        LABELED_SETTINGS,
    )

    def start(stream, checkpoint):
        return index_updates.stream_changes(stream, index, checkpoint, once=True)

    harness = FileStreamHarness(spark, folder, CHANGES_SCHEMA, start)
    harness.deliver((8, "remove", "a", None), (9, "remove", "c", None))
    harness.deliver(
        (1, "upsert", "a", "late"), (2, "upsert", "c", "late"), (3, "upsert", "d", "4")
    )
    before_replay = index.reopen()
    harness.replay_last_batch()
    assert index.reopen() == before_replay and before_replay.key_count == 2
    assert fetch_labels(before_replay, secret, "abcd") == {"b": "2", "d": "4"}


def test_each_probe_is_answered_once_from_one_version(spark, folder, secret):
    index = build_index(
        create_records_df(spark, {"a": "old"}),
        f"{folder}/index",
        secret,
        LABELED_SETTINGS,
    )
    mailbox = lookups.Mailbox(spark, f"{folder}/mail", 120)
    answers_path = f"{folder}/answers"

    def start(stream, checkpoint):
        return lookups.stream_lookups(
            stream, mailbox, index.path, answers_path, checkpoint, once=True
        )

    harness = FileStreamHarness(spark, folder, PROBES_SCHEMA, start)
    with closing_streams(spark):
        lookups.serve_requests(mailbox, secret, f"{folder}/sender")
        harness.deliver((0, 7, None))
        harness.deliver((1, 7, "a"), (1, 7, "a"), (2, 8, "b"))
        upsert(index, create_records_df(spark, {"a": "new", "b": "added"}))
        harness.deliver((1, 7, "a"), (3, 7, "a"), (4, 8, "b"))
        harness.replay_last_batch()
    assert sorted(lookups.read_answers(spark, answers_path).collect()) == [
        (0, 7, None, 1, False, None),
        (1, 7, "a", 1, True, "old"),
        (2, 8, "b", 1, False, None),
        (3, 7, "a", 2, True, "new"),
        (4, 8, "b", 2, True, "added"),
    ]
    requests_df = spark.read.parquet(
        f"{mailbox.requests}/s*", f"{mailbox.folder}/archive/*/requests/s*"
    )
    assert requests_df.columns == ["receiver_id", "handle", "point"]
    assert requests_df.select("point").distinct().count() == requests_df.count() == 4


def test_answers_stay_consistent_during_concurrent_label_updates(spark, folder, secret):
    items = [f"item{i}" for i in range(50)]
    records_df = create_records_df(spark, dict.fromkeys(items, "built"))
    index = build_index(records_df, f"{folder}/index", secret, LABELED_SETTINGS)
    mailbox = lookups.Mailbox(spark, f"{folder}/mail", 120)
    answers_path = f"{folder}/answers"

    def create_file_stream(name, schema, make_row):
        for batch_id in range(4):
            rows = [
                make_row(100 * batch_id + i, item, batch_id)
                for i, item in enumerate(items)
            ]
            create_literal_df(spark, rows, schema).coalesce(1).write.parquet(
                f"{folder}/{name}/{batch_id}"
            )
        return runner.read_parquet_stream(
            spark, f"{folder}/{name}", schema, maxFilesPerTrigger="1"
        )

    changes = create_file_stream(
        "changes",
        CHANGES_SCHEMA,
        lambda n, item, batch_id: (n, "upsert", item, f"wave{batch_id}"),
    )
    probes = create_file_stream(
        "probes", PROBES_SCHEMA, lambda n, item, _: (n, 7, item)
    )
    with closing_streams(spark):
        lookups.serve_requests(mailbox, secret, f"{folder}/c1")
        queries = [
            lookups.stream_lookups(
                probes, mailbox, index.path, answers_path, f"{folder}/c2", once=True
            ),
            index_updates.stream_changes(changes, index, f"{folder}/c3", once=True),
        ]
        for query in queries:
            query.awaitTermination()

    answers = lookups.read_answers(spark, answers_path).collect()
    assert len(answers) == 4 * len(items)
    for version, rows in group_by(answers, lambda row: row.index_version).items():
        labels = fetch_labels(
            Index.open(spark, index.path, version=version), secret, items
        )
        assert len(set(labels.values())) == 1
        assert all(row.label == labels[row.item] for row in rows)


def test_sender_archives_old_requests_and_restart_is_idempotent(spark, folder, secret):
    def start(_, checkpoint):
        return lookups.serve_requests(mailbox, secret, checkpoint, once=True)

    def submit_request(session):
        receiver.write_request(f"{mailbox.requests}/{session}")
        sender.run()

    def list_sessions(pattern):
        return sorted(path.name[:2] for path in Path(mailbox.folder).glob(pattern))

    mailbox = lookups.Mailbox(spark, f"{folder}/mail")
    sender = FileStreamHarness(spark, folder, PROBES_SCHEMA, start)
    receiver = Receiver(spark, f"{folder}/own", Secret.generate(), ["receiver_id"])
    receiver.blind(create_literal_df(spark, [(1, 7, "a")], PROBES_SCHEMA))
    for session in ("s1", "s2", "s3"):
        submit_request(session)
        assert list_sessions("requests/*") == [session]

    mailbox.archive("responses/s3")
    responses_before = snapshot_files(mailbox.responses)
    sender.replay_last_batch()
    sender.checkpoint = f"{folder}/new checkpoint"
    sender.run()
    assert snapshot_files(mailbox.responses) == responses_before
    submit_request("s4")
    assert list_sessions("responses/*") == ["s1", "s2", "s4"] and list_sessions(
        "requests/*"
    ) == ["s4"]
    assert list_sessions("archive/*/requests/*") == ["s1", "s2", "s3"]


def test_file_source_archives_all_but_last_batch(spark, folder):
    seen_ids, input_path = [], f"{folder}/inbox"
    stream = runner.read_parquet_stream(
        spark, input_path, "id long", archive=f"{folder}/archive"
    )
    sync_cleanup_conf = {"spark.sql.streaming.fileSource.cleaner.numThreads": "0"}
    with closing_streams(spark), session_settings(spark, sync_cleanup_conf):
        query = runner.for_each_batch(
            stream,
            lambda df, _: seen_ids.extend(column(df, "id")),
            f"{folder}/saved",
            once=False,
        )
        for i in range(3):
            spark.range(i, i + 1, 1, 1).write.mode("append").parquet(input_path)
            query.processAllAvailable()
    assert seen_ids == [0, 1, 2] and len(list(Path(input_path).glob("*.parquet"))) == 1
    assert len(list(Path(folder, "archive").rglob("*.parquet"))) == 2


def test_get_tokens_times_out_without_sender_response(spark, folder):
    probes_df = create_literal_df(spark, [(7, "a")], "receiver_id long, item string")
    with pytest.raises(TimeoutError):
        lookups.Mailbox(spark, folder, timeout_seconds=0.2).get_tokens(probes_df)


def test_sender_rejects_sessions_over_max_items_and_keeps_serving(
    spark, folder, secret
):
    def request_tokens(*rows):
        return mailbox.get_tokens(
            create_literal_df(spark, rows, "receiver_id long, item string")
        )

    mailbox = lookups.Mailbox(spark, f"{folder}/mail", 120)
    with closing_streams(spark):
        lookups.serve_requests(mailbox, secret, f"{folder}/sender", max_items=2)
        with pytest.raises(ExchangeError, match="more than 2"):
            request_tokens((7, "a"), (7, "b"), (7, "c"))
        assert request_tokens((7, "a"), (7, "b"), (8, "c")).count() == 3
        # Corrupt earlier responses to verify that later sessions do not depend on them.
        for file in Path(mailbox.folder).glob("**/responses/*/*.parquet"):
            file.write_bytes(b"junk")
        assert request_tokens((7, "a")).count() == 1


def test_files_are_staged_exactly_once(spark, folder):
    staging_path = f"{folder}/staged"
    quarantine_path = f"{folder}/q"

    def start(_, checkpoint):
        return staging.stream_stage_csv(
            spark,
            f"{folder}/inbox",
            staging_path,
            checkpoint,
            quarantine=quarantine_path,
            once=True,
        )

    harness = FileStreamHarness(spark, folder, runner.RECORDS_SCHEMA, start)
    harness.run()
    for name, text in (
        ("one.csv", "a,x,1\na,x,1\n"),
        ("two.csv", "a,y,2\n,no item,3\nbroken\n"),
    ):
        Path(harness.path, name).write_text("item,label,seq\n" + text)
        harness.run()
    harness.replay_last_batch()
    assert staging.describe_staged_files(spark, staging_path).collect() == [
        (bucket("a"), 3, 1, 2)
    ]
    reasons = sorted(column(spark.read.parquet(quarantine_path), "reject_reason"))
    assert reasons == ["empty_item", "wrong_field_count"]
    with pytest.raises(FileExistsError):
        start(None, f"{folder}/another checkpoint")


@pytest.mark.parametrize("remember", [None, "1 day"])
def test_dispatch_deduplicates_requests_and_tolerates_invalid_messages(
    spark, folder, remember
):
    def make_message(message_id, op_type, payload, version=1, direction="request"):
        return message_id, 0, 7, direction, op_type, version, payload, None

    def start(stream, checkpoint):
        path = f"{folder}/queues"
        return intake.dispatch_requests(
            stream, path, checkpoint, remember=remember, once=True
        )

    harness = FileStreamHarness(spark, folder, runner.MESSAGES_SCHEMA, start)
    harness.deliver(
        make_message(1, "oprf", bytes(64)),
        make_message(2, "oprf", b"x"),
        make_message(3, None, b"", 2),
    )
    harness.deliver(
        make_message(1, "oprf", bytes(64)),
        make_message(4, "ping", b""),
        make_message(5, "query", None),
    )
    harness.replay_last_batch()
    routes = pairs(intake.read_queues(spark, f"{folder}/queues"), "message_id", "route")
    assert routes == {
        1: "oprf",
        2: "bad_payload",
        3: "bad_version",
        4: "bad_type",
        5: "query",
    }
    queues = {queue.name for queue in Path(folder).glob("queues/outcome=queued/*")}
    assert queues == {"route=oprf", "route=query"}


@pytest.mark.parametrize("remember", [None, "1 day"])
def test_status_stays_current_and_duplicates_are_not_conflicts(spark, folder, remember):
    def make_package(package_id, query_id, *found_flags):
        return (
            package_id,
            query_id,
            7,
            2,
            2,
            [(flag, None) for flag in found_flags],
            None,
        )

    def start(stream, checkpoint):
        path = f"{folder}/replies"
        return replies.collect_packages(
            stream, path, checkpoint, remember=remember, once=True
        )

    def get_status():
        return sorted(replies.read_status(spark, f"{folder}/replies").collect())

    harness = FileStreamHarness(spark, folder, runner.PACKAGES_SCHEMA, start)
    harness.deliver(make_package(1, 10, True, True), make_package(2, 20, True))
    harness.deliver(make_package(1, 10, True, True))
    assert get_status() == [(10, 2, 1, 1, False, 2, 0), (20, 2, 1, 0, False, 0, 0)]
    harness.deliver(make_package(3, 10, None, True))
    harness.replay_last_batch()
    assert get_status() == [(10, 2, 2, 2, True, 1, 1), (20, 2, 1, 0, False, 0, 0)]


def test_aggregate_table_reads_few_files_as_batches_accumulate(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tallies, "SPANS", (1, 2, 4))
    table = tallies.AggregateTable(
        spark, folder, "id long", lambda df: df.selectExpr("sum(id) AS id")
    )
    assert table.read().first().id is None
    for batch_id, expected_files in enumerate([1, 1, 2, 1, 2, 2, 3, 2, 3]):
        for _ in ("first", "replay"):
            table.add(spark.range(10**batch_id, 10**batch_id + 1), batch_id)
        total_df = table.read()
        assert (str(total_df.first().id), len(total_df.inputFiles())) == (
            "1" * (batch_id + 1),
            expected_files,
        )


def test_each_batch_publishes_one_delta_despite_sender_failures(
    spark, folder, secret, monkeypatch
):
    index = build_index(
        create_records_df(spark, {"a": "1", "b": "2"}),
        f"{folder}/index",
        secret,
        LABELED_SETTINGS,
    )
    replica = export_index(index, f"{folder}/copy")
    feed_path = f"{folder}/feed"

    def simulate_crash(*_):
        raise OSError("simulated stop")

    def start(stream, checkpoint):
        return deltas.publish_deltas(
            stream, index.reopen(), feed_path, checkpoint, once=True
        )

    sender = FileStreamHarness(spark, folder, CHANGES_SCHEMA, start)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(deltas, "write_delta", simulate_crash)
        sender.deliver((5, "remove", "a", None), (6, "upsert", "hidden item", "hidden"))
    assert (
        index.reopen().version == 2
        and deltas.apply_pending_deltas(replica, feed_path) == replica
    )
    sender.run()
    sender.replay_last_batch()
    sender.deliver((1, "upsert", "a", "late"))
    newer_replica = export_index(index.reopen(), f"{folder}/latecomer")
    sender.deliver((7, "upsert", "b", "new"))

    first_manifest, _, _ = sorted(Path(feed_path).glob("manifests/*.json"))
    assert [describe_delta(spark, feed_path, n)["row_count"] for n in (1, 2, 3)] == [
        2,
        0,
        1,
    ]
    assert b"hidden" not in b"".join(snapshot_files(feed_path).values())

    def start_receiver(_, checkpoint):
        return deltas.follow_deltas(
            Index.open(spark, replica.path), feed_path, checkpoint, once=True
        )

    # Simulate out-of-order delivery: the first delta reaches the receiver last.
    receiver = FileStreamHarness(spark, f"{folder}/own", CHANGES_SCHEMA, start_receiver)
    delayed_manifest = Path(folder, "held")
    first_manifest.rename(delayed_manifest)
    receiver.run()
    assert replica.reopen() == replica
    delayed_manifest.rename(first_manifest)
    receiver.run()
    current = replica.reopen()
    receiver.replay_last_batch()
    assert replica.reopen() == current and (current.version, current.key_count) == (
        3,
        2,
    )
    assert fetch_labels(current, secret, ["a", "b", "hidden item"]) == {
        "b": "new",
        "hidden item": "hidden",
    }
    assert (
        deltas.apply_pending_deltas(newer_replica, feed_path).state
        == current.state
        == index.reopen().state
    )
    with pytest.raises(StaleVersionError):
        deltas.apply_pending_deltas(
            replace(replica, state="of another index"), feed_path
        )
