"""Private matching with both parties running in a single Spark session.

The parties share only persisted messages and a read-only index, just as two applications would.
However, whoever runs the session can see both sides, so these jobs are intended for experiments
or a trusted operator. Separate data owners should run the same steps on their own clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.functions.labels import pack_label, unpack_label
from veiljoin.operators.build import publish_index
from veiljoin.operators.exchange import REQUEST_ENVELOPE, Receiver, answer_request
from veiljoin.operators.lookup import answer_probes, look_up, matches
from veiljoin.operators.records import has_item, infer_label_width, project_records
from veiljoin.secret import Secret
from veiljoin.session import run_in_parallel
from veiljoin.settings import IndexSettings
from veiljoin.sources.memory import InMemory, probes_from_memory
from veiljoin.storage.index import Index
from veiljoin.storage.scratch import scratch_path

# Receiver callback that fetches tokens for a DataFrame of items, independent of the transport.
GetTokens = Callable[[DataFrame], DataFrame]


def exchange_tokens(
    probes: DataFrame,
    sender_secret: Secret,
    envelope_cols: Sequence[str] = (),
    *,
    folder_per: str | None = None,
    sender_party: str | None = None,
) -> DataFrame:
    """Run one blinded exchange and return the receiver's persisted tokens.

    Args:
        envelope_cols: Envelope columns; each distinct key is blinded as a separate receiver.
        folder_per: Envelope column used to partition the response into folders.
        sender_party: Envelope column identifying the target sender when there are several.
    """
    spark = probes.sparkSession
    exchange_path = scratch_path(spark, "exchange")
    request_path = f"{exchange_path}/request"
    response_path = f"{exchange_path}/response"
    receiver = Receiver(
        spark, f"{exchange_path}/receiver", Secret.generate(), envelope_cols
    )
    receiver.blind(probes)
    receiver.write_request(request_path)
    response = answer_request(
        spark,
        request_path,
        response_path,
        sender_secret,
        folder_per=folder_per,
        party=sender_party,
    )
    return receiver.read_response(response)


def local_exchange(sender_secret: Secret) -> GetTokens:
    """Return a callback that exchanges tokens with a sender in the same session."""
    return lambda probes: exchange_tokens(probes, sender_secret)


def publish_and_exchange(
    records: DataFrame,
    probes: DataFrame,
    settings: IndexSettings,
    envelope_cols: Sequence[str] = (),
    *,
    truncate: bool = False,
    folder_per: str | None = None,
    quarantine: str | None = None,
) -> tuple[DataFrame, Index]:
    """Run the token exchange and publish the index in parallel; return ``(tokens, index)``."""
    spark = records.sparkSession
    secret = Secret.generate()
    path = scratch_path(spark, "index")
    tokens, index = run_in_parallel(
        spark,
        lambda: exchange_tokens(probes, secret, envelope_cols, folder_per=folder_per),
        lambda: publish_index(
            records, path, secret, settings, quarantine=quarantine, truncate=truncate
        ),
    )
    return tokens, index


def private_intersect(records: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the distinct items present in both ``probes`` and ``records``."""
    return matches(
        *publish_and_exchange(records.select("item"), probes, IndexSettings())
    )


def private_lookup(
    records: DataFrame,
    probes: DataFrame,
    label_width: int | None = None,
    *,
    quarantine: str | None = None,
) -> DataFrame:
    """Return ``item`` and ``label`` for each distinct probe item found in ``records``.

    The label width defaults to the length of the longest label that fits in an index.
    """
    if label_width is None:
        label_width = infer_label_width(records)
    settings = IndexSettings(label_width)
    return matches(
        *publish_and_exchange(records, probes, settings, quarantine=quarantine)
    )


def lookup_values(
    df: DataFrame, key_col: str, value_cols: Sequence[str], probes: DataFrame
) -> DataFrame:
    """Privately look up multiple typed columns by packing them into one encrypted label."""
    matched = private_lookup(
        project_records(df, key_col, pack_label(*value_cols)), probes
    )
    unpacked = unpack_label("label", df.select(*value_cols).schema)
    return matched.select("item", unpacked.alias("values")).select("item", "values.*")


def lookup_items(items: InMemory, index: Index, get_tokens: GetTokens) -> DataFrame:
    """Look up in-memory items, returning ``position``, ``item``, ``found`` and any ``label``."""
    probes = probes_from_memory(index.spark, items)
    results = look_up(get_tokens(probes), index).drop("bucket")
    probe_results = probes.join(results, "item", "left").fillna({"found": False})
    return probe_results.select("position", *results.columns)


def count_probes_per_item(probes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the distinct probe count and lowest ``probe_id`` per group and item."""
    distinct_probes = probes.select(*group_cols, "item", "probe_id").distinct()
    return distinct_probes.groupBy(*group_cols, "item").agg(
        F.count("*").alias("probe_count"), F.min("probe_id").alias("first_probe_id")
    )


def answer_requests(probes: DataFrame, tokens: DataFrame, index: Index) -> DataFrame:
    """Return one result per request and item, reusing each receiver's tokens across requests."""
    requested_items = count_probes_per_item(probes, REQUEST_ENVELOPE).drop(
        "first_probe_id"
    )
    return answer_probes(requested_items, look_up(tokens, index), ["receiver_id"])


def summarize_requests(results: DataFrame) -> DataFrame:
    """Count probes, distinct items and matches per request in the output of `answer_requests`."""
    return results.groupBy(*REQUEST_ENVELOPE).agg(
        F.sum("probe_count").alias("probe_count"),
        F.count_if(has_item()).alias("item_count"),
        F.count_if("found").alias("match_count"),
    )
