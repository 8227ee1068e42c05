"""Announcements: small messages in which a sender publishes an index's public settings.

A receiver needs the settings first, to know whether the index is labeled and which shards to
fetch. The message is stored separately from the entries and does not grow with them.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from veiljoin.settings import IndexSettings
from veiljoin.sources.files import read_files, write_files
from veiljoin.storage import paths
from veiljoin.storage.index import Index

_ANNOUNCED_SETTINGS_SCHEMA = (
    "labeled boolean, label_width int, token_bits int, prefix_len int, refusal string"
)


@dataclass(frozen=True)
class Announcement:
    """An index's settings and key count."""

    settings: IndexSettings
    key_count: int

    @classmethod
    def parse(cls, message: str | bytes) -> Announcement:
        """Parse a JSON message, raising `ValueError` on missing, unknown or invalid fields."""
        payload = json.loads(message)
        expected_types = {f.name: type(f.default) for f in fields(IndexSettings)} | {
            "key_count": int
        }
        if (
            not isinstance(payload, dict)
            or {k: type(v) for k, v in payload.items()} != expected_types
        ):
            raise ValueError(
                f"a settings message must have just the members {sorted(expected_types)}"
            )
        if (key_count := payload.pop("key_count")) < 0:
            raise ValueError("key_count must not be negative")
        return cls(IndexSettings(**payload), key_count)


def write_announcement(index: Index, path: str) -> None:
    """Sender: write an index's announcement to a new file."""
    message = json.dumps(asdict(index.settings) | {"key_count": index.key_count})
    paths.create_text(index.spark, path, message)


def read_announcement(spark: SparkSession, path: str) -> Announcement:
    """Receiver: read one sender's announcement."""
    return Announcement.parse(paths.read_text(spark, path))


def write_announcements(
    senders: DataFrame, shared_settings: IndexSettings, folder: str
) -> None:
    """Senders: write one announcement each, from ``set_id``, ``label_width`` and ``key_count``."""
    columns = {name: F.lit(value) for name, value in asdict(shared_settings).items()}
    columns |= {name: F.col(name) for name in ("label_width", "key_count")}
    message = F.to_json(
        F.struct(*[value.alias(name) for name, value in columns.items()])
    )
    file_name = F.expr("'sender-' || url_encode(set_id) || '.json' AS name")
    write_files(
        senders.select(file_name, message.cast("binary").alias("content")), folder
    )


def read_announcements(senders: DataFrame, folder: str) -> DataFrame:
    """Receiver: return the settings and an ``available`` flag for each distinct ``set_id``.

    A sender with a missing or invalid message gets null settings and the reason in ``refusal``.
    Other senders are unaffected.
    """
    schema = StructType.fromDDL(_ANNOUNCED_SETTINGS_SCHEMA)

    def parse_settings(message: bytes) -> dict:
        try:
            settings = Announcement.parse(message).settings
        except ValueError as error:
            return {"refusal": str(error)}
        return asdict(settings) | {"labeled": settings.labeled}

    def parse_batch(messages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_settings(message) for message in messages.to_pylist()],
            to_arrow_type(schema),
        )

    messages = read_files(senders.sparkSession, folder).select(
        F.expr(
            r"try_url_decode(regexp_extract(name, '^sender-(.*)\\.json$')) AS set_id"
        ),
        F.arrow_udf(parse_batch, schema)("content").alias("learnt"),
    )
    requested_ids = senders.selectExpr("CAST(set_id AS STRING) AS set_id").distinct()
    return (
        requested_ids.join(messages, "set_id", "left")
        .selectExpr("set_id", "learnt.labeled IS NOT NULL AS available", "learnt.*")
        .withColumn(
            "refusal", F.expr("IF(available, NULL, coalesce(refusal, 'no message'))")
        )
    )
