"""The blinded (OPRF) exchange, which lets a receiver get tokens without revealing its items.

The two parties share only two Parquet tables of ``(handle, point)`` rows:

1. `Receiver.blind` and `Receiver.write_request` send each distinct item as a blinded curve point.
2. `answer_request` applies the sender's secret to every point.
3. `Receiver.read_response` unblinds the points and stores ``(item, token, label_key)``.

Both messages may include plaintext *envelope* columns, such as a receiver or request ID.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.errors import ExchangeError, SecretMismatchError
from veiljoin.functions import oprf
from veiljoin.functions.curve import POINT_BYTES
from veiljoin.functions.digests import fingerprint
from veiljoin.operators.records import latest_per_item, filter_nonempty_items
from veiljoin.operators.skew import salted_join
from veiljoin.operators.tokens import (
    set_key_id_metadata,
    get_key_id_metadata,
    split_output,
)
from veiljoin.secret import Secret
from veiljoin.session import tune_for_short_scans, tune_for_short_tasks
from veiljoin.sources import formats
from veiljoin.storage import paths
from veiljoin.storage.tables import materialize, publish_table

HANDLE_BYTES = 16
REQUEST_ENVELOPE = ("receiver_id", "request_id")
_RESPONSE_ERROR_PREFIX = "the response does not answer the request: "


@dataclass
class Receiver:
    """A receiver session that persists its state in a private ``folder`` between steps.

    Use a fresh ``secret`` per session, or the sender can link repeated items. If ``by`` lists
    envelope columns, each combination of values is a party that blinds with its own derived secret.
    """

    spark: SparkSession
    folder: str
    secret: Secret
    by: Sequence[str] = ()

    def __post_init__(self) -> None:
        self._pending: DataFrame | None = None

    @property
    def _party(self) -> Column | None:
        return F.concat_ws("/", *self.by) if self.by else None

    @property
    def _pending_path(self) -> str:
        return f"{self.folder}/pending-{self.secret.key_id}"

    def blind(self, probes: DataFrame) -> DataFrame:
        """Blind the distinct items in ``probes`` and store ``(item, handle, point)`` privately."""
        items = latest_per_item(
            filter_nonempty_items(probes).select(*self.by, "item"), self.by
        )
        blinded = items.withColumn(
            "point", oprf.blind("fingerprint", self.secret, self._party)
        )
        handle = F.substring(fingerprint("point"), 1, HANDLE_BYTES).alias("handle")
        pending = blinded.select(*self.by, "item", handle, "point")
        with tune_for_short_tasks(pending.sparkSession):
            self._pending = publish_table(pending, self._pending_path)
        return self._pending

    def pending(self) -> DataFrame:
        """Return the table written by `blind`, in this process or an earlier one."""
        if self._pending is None:
            if not paths.exists(self.spark, self._pending_path):
                raise SecretMismatchError(
                    f"{self.folder} holds no items blinded under this secret"
                )
            stored = self.spark.read.parquet(self._pending_path)
            if stored.columns != [*self.by, "item", "handle", "point"]:
                raise ValueError(
                    f"{self.folder} was blinded with other envelope columns"
                )
            self._pending = stored
        return self._pending

    def write_request(self, path: str) -> DataFrame:
        """Write the request table for the sender.

        Rows are repartitioned and sorted by handle. Otherwise their order would follow the items'
        public hashes and leak some bits of those hashes.
        """
        request = (
            self.pending()
            .drop("item")
            .repartition("handle")
            .sortWithinPartitions("handle")
        )
        # Small files let the sender distribute its curve operations evenly without a shuffle.
        with tune_for_short_tasks(request.sparkSession):
            return publish_table(request, path)

    def read_response(
        self, response: DataFrame | str, name: str = "tokens"
    ) -> DataFrame:
        """Unblind the sender's response and store the tokens under ``name`` for later lookups.

        Raises `ExchangeError` and stores nothing if a response row is missing, duplicated,
        unrequested or not a valid point.
        """
        if not isinstance(response, DataFrame):
            response = read_message(self.spark, response)
        audited = audit_response(self.pending(), response)
        unblinded = oprf.unblind(
            fingerprint(F.coalesce(F.col("item").cast("binary"), F.lit(b""))),
            F.when(F.expr("status = 'ok'"), F.col("answer")).otherwise(
                _raise_response_error(F.col("status"))
            ),
            self.secret,
            self._party,
        )
        validated = F.coalesce("_unblinded", _raise_response_error(F.lit("malformed")))
        tokens = split_output(audited.withColumn("_unblinded", unblinded), validated)
        tokens = set_key_id_metadata(
            tokens, "token", get_key_id_metadata(response, "point")
        )
        try:
            columns = [*self.by, "item", "token", "label_key"]
            with tune_for_short_tasks(tokens.sparkSession):
                return publish_table(tokens.select(*columns), f"{self.folder}/{name}")
        except SparkRuntimeException as error:
            message = (error.getMessageParameters() or {}).get("errorMessage", "")
            if message.startswith(_RESPONSE_ERROR_PREFIX):
                raise ExchangeError(message) from None
            raise

    def tokens(self, name: str = "tokens") -> DataFrame:
        """Read the stored tokens, which remain valid until the sender rotates its secret."""
        return formats.read(self.spark, "parquet", f"{self.folder}/{name}")


def _raise_response_error(status: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit(_RESPONSE_ERROR_PREFIX + "an answer is "), status)
    )


def read_message(spark: SparkSession, path: str) -> DataFrame:
    """Read a request or response, including any envelope columns, and validate its schema."""
    message = formats.read(spark, "parquet", path)
    if not {("handle", "binary"), ("point", "binary")} <= set(message.dtypes):
        raise ExchangeError(f"{path} is no table of handles and points")
    return message


def audit_response(request: DataFrame, response: DataFrame) -> DataFrame:
    """Reconcile a request with its response using a full outer join on handle.

    Each handle gets its ``answer`` and a ``status``: ``extra`` (not requested), ``missing``,
    ``repeated``, ``malformed`` (wrong length for a point) or ``ok``.
    """
    response_by_handle = response.groupBy("handle").agg(
        F.count("*").alias("_answers"), F.max("point").alias("answer")
    )
    status = F.expr(f"""CASE WHEN _asked IS NULL THEN 'extra'
                 WHEN _answers IS NULL THEN 'missing'
                 WHEN _answers > 1 THEN 'repeated'
                 WHEN octet_length(answer) = {POINT_BYTES} THEN 'ok'
                 ELSE 'malformed' END""")
    requested = request.drop("point").withColumn("_asked", F.lit(True))
    joined = requested.join(response_by_handle, "handle", "full_outer")
    return joined.withColumn("status", status).drop("_asked", "_answers")


def evaluate_request(
    request: DataFrame, secret: Secret, party: oprf.Party = None
) -> DataFrame:
    """Apply the sender's secret to every point. Invalid points evaluate to null.

    This is stateless and needs no shuffle, so it supports both streaming and batch DataFrames.
    """
    response = request.withColumn("point", oprf.evaluate("point", secret, party))
    return set_key_id_metadata(response, "point", secret.key_id)


def write_response(
    response: DataFrame, path: str, folder_per: str | None = None
) -> DataFrame:
    """Write a response, optionally partitioned by receiver so each can fetch only its own rows."""
    with tune_for_short_scans(response.sparkSession):
        if folder_per is None:
            return publish_table(response, path)
        return publish_table(response.hint("rebalance", folder_per), path, [folder_per])


def answer_request(
    spark: SparkSession,
    request_path: str,
    response_path: str,
    secret: Secret,
    *,
    max_items: int | None = None,
    folder_per: str | None = None,
    party: oprf.Party = None,
) -> DataFrame:
    """Run the sender's side of an exchange: read a request, evaluate it and write the response.

    Requests larger than ``max_items`` are rejected, since unlimited tokens would let a receiver
    enumerate a small item space.
    """
    request = read_message(spark, request_path)
    if max_items is not None and request.count() > max_items:
        raise ExchangeError(f"the request has more than {max_items} points")
    return write_response(
        evaluate_request(request, secret, party), response_path, folder_per
    )


def answer_within_limits(
    spark: SparkSession,
    request_path: str,
    response_path: str,
    secret: Secret,
    limits: DataFrame,
) -> DataFrame:
    """Process a batch of requests from many receivers, rejecting any over its receiver's limit.

    ``limits`` has one ``max_items`` per ``receiver_id``; null or unlisted means no limit. Returns
    one row per request: ``point_count``, ``status`` (``answered`` or ``refused``), and
    ``response_count``, the number of valid points in the stored response.
    """
    envelope_columns = list(REQUEST_ENVELOPE)
    requests = read_message(spark, request_path)
    point_counts = requests.groupBy(*envelope_columns).agg(
        F.count("*").alias("point_count")
    )
    status = "if(point_count > max_items, 'refused', 'answered') AS status"
    with_limits = point_counts.join(
        limits.select("receiver_id", "max_items"), "receiver_id", "left"
    )
    decisions = materialize(
        with_limits.selectExpr(*envelope_columns, "point_count", status), "decisions"
    )

    rejected = decisions.where("status = 'refused'").select(*envelope_columns)
    accepted = salted_join(requests, rejected, envelope_columns, "left_anti").hint(
        "rebalance", "handle"
    )
    with tune_for_short_tasks(spark):
        response = write_response(evaluate_request(accepted, secret), response_path)

    response_counts = response.groupBy(*envelope_columns).agg(
        F.count("point").alias("response_count")
    )
    return decisions.join(response_counts, envelope_columns, "left").fillna(
        {"response_count": 0}
    )
