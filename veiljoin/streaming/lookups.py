"""Streaming probe lookups: sender and receiver streams communicate through a shared mailbox."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veiljoin.errors import ExchangeError
from veiljoin.operators.exchange import Receiver, evaluate_request, read_message
from veiljoin.operators.lookup import answer_probes, look_up
from veiljoin.operators.skew import salted_join
from veiljoin.secret import Secret
from veiljoin.storage import paths
from veiljoin.storage.index import Index
from veiljoin.storage.scratch import scratch_path
from veiljoin.storage.tables import (
    append_batch,
    has_batch,
    materialize,
    read_table,
    save_table,
)
from veiljoin.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    init_output_folder,
    read_parquet_stream,
)

ANSWERS_SCHEMA = "probe_id long, receiver_id long, item string, index_version long, found boolean, label string"
_MESSAGE_SCHEMA = "receiver_id long, handle binary, point binary"
_SESSION_PATH_PATTERN = r"/requests/(s[0-9a-f]+)/[^/]+\z"
_SHORTEST_WAIT, _LONGEST_WAIT = 0.05, 5.0


@dataclass(frozen=True)
class Mailbox:
    """A folder shared by the sender and receiver. Items are stored only as blinded points.

    Each exchange is a *session*, with a folder under ``requests`` and one under ``responses``.
    Consumed messages move to ``archive/<day>``, which no job reads and can be purged at any time.
    """

    spark: SparkSession
    folder: str
    timeout_seconds: float = 3600

    @property
    def requests(self) -> str:
        return f"{self.folder}/requests"

    @property
    def responses(self) -> str:
        return f"{self.folder}/responses"

    def get_tokens(self, probes: DataFrame) -> DataFrame:
        """Receiver: send a request for the probes' items, wait for the response, and unblind it."""
        session = f"s{paths.unique_name()}"
        private_path = scratch_path(self.spark, "receiver")
        receiver = Receiver(
            self.spark, private_path, Secret.generate(), ["receiver_id"]
        )
        if (blinded := receiver.blind(probes)).isEmpty():
            return receiver.read_response(blinded)
        receiver.write_request(f"{self.requests}/{session}")
        tokens = receiver.read_response(self._await(session))
        self.archive(f"responses/{session}")
        return tokens

    def archive(self, relative_path: str) -> None:
        """Move the message at a mailbox-relative path to today's (UTC) archive folder."""
        target = f"{self.folder}/archive/{time.strftime('%Y-%m-%d', time.gmtime())}/{relative_path}"
        paths.make_folder(self.spark, target.rpartition("/")[0])
        paths.move(
            self.spark,
            f"{self.folder}/{relative_path}",
            f"{target}-{paths.unique_name()}",
        )

    def _await(self, session: str) -> DataFrame:
        """Poll with backoff for the session's response folder, which is published atomically."""
        start_time = time.monotonic()
        folder = f"{self.responses}/{session}"
        while (elapsed := time.monotonic() - start_time) < self.timeout_seconds:
            if paths.exists(self.spark, f"{folder}.refused"):
                reason = paths.read_text(self.spark, f"{folder}.refused")
                self.archive(f"responses/{session}.refused")
                raise ExchangeError(reason)
            if paths.exists(self.spark, folder):
                return read_message(self.spark, folder)
            time.sleep(min(max(elapsed / 20, _SHORTEST_WAIT), _LONGEST_WAIT))
        raise TimeoutError(
            f"the sender left session {session} in {self.folder} unanswered"
        )


def serve_requests(
    mailbox: Mailbox,
    secret: Secret,
    checkpoint: str,
    *,
    max_items: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Sender: respond to each incoming session exactly once, then archive its request.

    A request gets a marker file once its response is published. The next micro-batch archives it,
    when Spark can no longer replay it, so file listing covers only two batches of sessions. The
    markers are the only state, so the stream can also be restarted with a new checkpoint.

    If any receiver in a session requests more than ``max_items``, the entire session is rejected.
    """
    spark = mailbox.spark
    paths.make_folder(spark, mailbox.responses)

    def get_marker_path(session: str) -> str:
        return f"{mailbox.requests}/{session}/_answered"

    def publish_response(source: str, name: str) -> None:
        if paths.exists(
            spark, marker_path := get_marker_path(name.removesuffix(".refused"))
        ):
            return
        if not paths.exists(spark, target := f"{mailbox.responses}/{name}"):
            paths.move(spark, source, target)
        paths.create_text(spark, marker_path, "")

    def process_batch(requests: DataFrame, _: int) -> None:
        temp_folder = paths.temp_sibling_path(f"{mailbox.responses}/batch")
        response_paths = {}
        if max_items is not None:
            counts = requests.groupBy("session", "receiver_id").count()
            rejected = materialize(
                counts.where(f"count > {max_items}").select("session").distinct()
            )
            for (session,) in rejected.toLocalIterator():
                error_path = response_paths[f"{session}.refused"] = (
                    f"{temp_folder}/{session}"
                )
                paths.create_text(
                    spark,
                    error_path,
                    f"a receiver asked for more than {max_items} items",
                )
            requests = salted_join(requests, rejected, ["session"], "left_anti")
        save_table(
            evaluate_request(requests, secret), f"{temp_folder}/answers", ["session"]
        )
        for name in paths.list_names(spark, f"{temp_folder}/answers"):
            response_paths[name.removeprefix("session=")] = (
                f"{temp_folder}/answers/{name}"
            )
        for name, response_path in response_paths.items():
            publish_response(response_path, name)
        paths.remove_temp_folder(spark, temp_folder)

        batch_sessions = {name.removesuffix(".refused") for name in response_paths}
        for session in set(paths.list_names(spark, mailbox.requests)) - batch_sessions:
            if paths.exists(spark, get_marker_path(session)):
                mailbox.archive(f"requests/{session}")

    # Derive the session from the file path so a receiver cannot write into another's response.
    session = F.regexp_extract("_metadata.file_path", _SESSION_PATH_PATTERN, 1)
    stream = read_parquet_stream(spark, mailbox.requests, _MESSAGE_SCHEMA).withColumn(
        "session", session
    )
    return for_each_batch(
        stream.where("session != ''"), process_batch, checkpoint, once, store=False
    )


def stream_lookups(
    probes: DataFrame,
    mailbox: Mailbox,
    index_path: str,
    answers_path: str,
    checkpoint: str,
    *,
    remember: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Receiver: answer each ``probe_id`` exactly once, even with late or duplicate rows.

    Each micro-batch uses the latest index version available when its tokens are ready and records
    it as ``index_version``, so the index can be updated at any time.
    """
    spark = probes.sparkSession
    index = Index.open(spark, index_path)
    init_output_folder(spark, answers_path, checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal index
        if has_batch(spark, answers_path, batch_id):
            return
        tokens = mailbox.get_tokens(batch)
        index = index.reopen()
        answers = answer_probes(batch, look_up(tokens, index), ["receiver_id"])
        version = F.lit(index.version).cast("long")
        append_batch(
            answers.withColumn("index_version", version), answers_path, batch_id
        )

    deduplicated = deduplicate_stream(
        probes.select("probe_id", "receiver_id", "item"), "probe_id", remember
    )
    return for_each_batch(deduplicated, process_batch, checkpoint, once)


def read_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    """Read all answers written so far, one row per ``probe_id``."""
    return read_table(spark, answers_path, f"{ANSWERS_SCHEMA}, batch long").drop(
        "batch"
    )
