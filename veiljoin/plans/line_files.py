"""Indexing and matching for multiple independent senders with plain ``item[,label]`` files.

A ``set_id`` identifies a sender's file and its corresponding query file. Each sender has its own
index, mode, label width and derived secret. All files are processed by the same few Spark jobs,
regardless of file count or size skew.

Input is either a folder or a DataFrame of ``set_id``, ``line_no`` and ``line``. In a folder, the
``set_id`` is the file name without its extension. Alternatively, each set can be stored as part
files in a ``set_id=<name>`` partition directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.errors import SecretMismatchError
from veiljoin.functions.labels import decrypt_label, encrypt_label, label_text
from veiljoin.operators.announcements import write_announcements
from veiljoin.operators.records import (
    latest_per_item,
    reject_reason,
    filter_and_quarantine,
    filter_nonempty_items,
)
from veiljoin.operators.skew import salted_join
from veiljoin.operators.tokens import attach_tokens, validate_token_key_id
from veiljoin.plans.lookups import GetTokens, exchange_tokens
from veiljoin.secret import Secret
from veiljoin.session import tuned_session
from veiljoin.settings import IndexSettings
from veiljoin.sources.files import read_files
from veiljoin.sources.keyed_lines import (
    describe_files,
    parse_keyed_lines,
    write_matches,
)
from veiljoin.sources.text import number_lines, read_lines
from veiljoin.storage import manifests
from veiljoin.storage.index import addressed
from veiljoin.storage.tables import (
    materialize,
    quarantine_rows,
    create_literal_df,
    optional_subfolder,
    write_table,
)

_KIND = "sender catalog"
_SET_KEY = ["set_id"]
_FILE_NAME = "url_decode(replace(substring_index(file, '/', -1), '+', '%2B'))"
_SET_ID_FROM_FILE = rf"regexp_replace({_FILE_NAME}, '\\.[^.]*$', '')"
# Settings shared by all senders in a catalog. Label width is set per sender.
SHARED_SETTINGS = IndexSettings(prefix_len=2)


@dataclass(frozen=True)
class SenderCatalog:
    """Serving catalog of senders' public settings and their entries, partitioned by ``set_id``."""

    spark: SparkSession
    path: str
    version: int = 0
    key_id: str | None = None
    builds: tuple[str, ...] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SenderCatalog:
        """Load the catalog at ``path``, or return an empty one if it does not exist yet."""
        if not manifests.list_versions(spark, path):
            return cls(spark, path)
        manifest = manifests.read(spark, path, _KIND)
        return cls(
            spark,
            path,
            manifest["version"],
            manifest["key_id"],
            tuple(manifest["builds"]),
        )

    def settings(self) -> DataFrame:
        """Return each sender's public index settings."""
        schema = "set_id string, mode string, label_width int, accepted boolean, key_count long"
        return self._read("settings", schema)

    def entries(self) -> DataFrame:
        """Return tokens and encrypted labels. Filtering on ``set_id`` prunes partitions."""
        return self._read(
            "entries", "bucket string, token binary, label_ct binary, set_id string"
        )

    def announce(self, folder: str) -> None:
        """Publish each sender's settings as a separate message in a new folder."""
        write_announcements(self.settings(), SHARED_SETTINGS, folder)

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self.builds:
            return create_literal_df(self.spark, [], schema)
        root = f"{self.path}/{table}"
        reader = self.spark.read.schema(f"{schema}, build string").option(
            "basePath", root
        )
        with tuned_session(self.spark):
            return reader.parquet(
                *[f"{root}/build={build}" for build in self.builds]
            ).drop("build")


def _read_set_lines(
    spark: SparkSession, files: DataFrame | str, excluded_sets: DataFrame | None = None
) -> DataFrame:
    """Read the numbered lines of every set that is not in ``excluded_sets``."""
    is_table = isinstance(files, DataFrame)
    lines = files if is_table else read_lines(spark, files, placed=True)
    if not is_table and "set_id" in lines.columns:
        lines = read_lines(spark, files, "set_id string", placed=True)
    elif not is_table:
        lines = lines.withColumn("set_id", F.expr(_SET_ID_FROM_FILE))
        file_paths = read_files(spark, files).selectExpr("_metadata.file_path AS file")
        if (
            duplicate := file_paths.groupBy(F.expr(_SET_ID_FROM_FILE))
            .count()
            .where("count > 1")
            .first()
        ):
            raise ValueError(
                f"files named {duplicate[0]} in {files} differ only in their extension"
            )
    lines = lines.withColumn("set_id", F.col("set_id").cast("string"))
    if excluded_sets is not None:
        lines = lines.join(excluded_sets, _SET_KEY, "left_anti")
    return (lines if is_table else number_lines(lines, _SET_KEY)).select(
        *_SET_KEY, "line_no", "line"
    )


def prepare_senders(
    catalog: SenderCatalog,
    files: DataFrame | str,
    secret: Secret,
    *,
    report_path: str | None = None,
) -> tuple[SenderCatalog, DataFrame]:
    """Index every file not yet in the catalog, keeping the last label for duplicate items.

    Returns the catalog, and each sender's ``mode``, ``label_width``, ``accepted`` and
    ``key_count``. Skipped lines and files rejected for their label width go to ``report_path``.
    """
    spark = catalog.spark
    if catalog.key_id not in (None, secret.key_id):
        raise SecretMismatchError(f"{catalog.path} was built under another secret")
    indexed_sets = catalog.settings().select(*_SET_KEY) if catalog.builds else None
    parsed = parse_keyed_lines(_read_set_lines(spark, files, indexed_sets))
    file_metadata = materialize(describe_files(parsed, _SET_KEY), "files")
    rejected = file_metadata.where("NOT accepted").withColumn(
        "key_count", F.lit(0).cast("long")
    )
    quarantine_rows(rejected, optional_subfolder(report_path, "refused_files"))
    records = filter_and_quarantine(
        parsed, reject_reason(), optional_subfolder(report_path, "skipped_lines")
    )

    accepted = file_metadata.where("accepted")
    if not accepted.isEmpty():
        build = manifests.generate_segment_name(catalog.version + 1)
        encrypted = _build_encrypted_entries(
            records, accepted.where("mode != 'empty'"), secret
        )
        entries = write_table(
            encrypted, f"{catalog.path}/entries/build={build}", partition_by=_SET_KEY
        )
        key_counts = entries.groupBy(*_SET_KEY).agg(F.count("*").alias("key_count"))
        sender_settings = accepted.join(key_counts, _SET_KEY, "left").fillna(
            {"key_count": 0}
        )
        write_table(sender_settings, f"{catalog.path}/settings/build={build}")
        state = {"key_id": secret.key_id, "builds": [*catalog.builds, build]}
        manifests.commit(spark, catalog.path, _KIND, catalog.version + 1, **state)
        catalog = SenderCatalog.open(spark, catalog.path)
    return catalog, catalog.settings().unionByName(rejected)


def _build_encrypted_entries(
    records: DataFrame, settings: DataFrame, secret: Secret
) -> DataFrame:
    with_seq = records.selectExpr(*_SET_KEY, "item", "label", "line_no AS seq")
    with_width = salted_join(
        with_seq, settings.select(*_SET_KEY, "label_width"), _SET_KEY, "inner"
    )
    tokenized = attach_tokens(
        latest_per_item(with_width, [*_SET_KEY, "label_width"]), secret, party="set_id"
    )
    width = F.col("label_width")
    ciphertext = F.when(width > 0, encrypt_label("label", "label_key", width))
    sharded = addressed(
        tokenized.select(*_SET_KEY, "token", ciphertext.alias("label_ct")),
        SHARED_SETTINGS,
    )
    entries = materialize(sharded, "entries")
    # Range-partition by token to split large senders across tasks without the layout leaking items.
    return entries.repartitionByRange(*_SET_KEY, "token").sortWithinPartitions(
        *_SET_KEY, "token"
    )


def exchange_with_senders(secret: Secret) -> GetTokens:
    """Return a callback for an in-session blinded exchange that routes items by ``set_id``."""
    return lambda probes: exchange_tokens(
        probes, secret, _SET_KEY, sender_party="set_id"
    )


def match_query_files(
    catalog: SenderCatalog,
    files: DataFrame | str,
    output_path: str,
    get_tokens: GetTokens,
    *,
    report_path: str | None = None,
) -> DataFrame:
    """Match each query file against its sender and write the matches per set, in query order.

    ``get_tokens`` runs the blinded exchange for a DataFrame of ``set_id`` and ``item``. Query files
    that contain labels or have no sender are rejected and listed at ``report_path``. Returns
    ``set_id``, ``line_no``, ``item`` and ``label``, which is null for an unlabeled sender.
    """
    parsed = parse_keyed_lines(_read_set_lines(catalog.spark, files))
    sender_settings = catalog.settings().selectExpr(
        *_SET_KEY, "mode AS sender_mode", "label_width AS width"
    )
    queries = materialize(
        describe_files(parsed, _SET_KEY).join(sender_settings, _SET_KEY, "left"),
        "queries",
    )
    reason = "CASE WHEN mode = 'labeled' THEN 'has_labels' WHEN width IS NULL THEN 'no_sender' END"
    valid_queries = filter_and_quarantine(queries, F.expr(reason), report_path).where(
        "'empty' NOT IN (mode, sender_mode)"
    )

    lines = filter_nonempty_items(parsed).select(*_SET_KEY, "line_no", "item")
    probes = materialize(
        salted_join(lines, valid_queries.select(*_SET_KEY, "width"), _SET_KEY, "inner"),
        "probes",
    )
    tokens = get_tokens(probes)
    if catalog.builds:
        validate_token_key_id(tokens, catalog.key_id)
    matched_entries = tokens.join(catalog.entries(), [*_SET_KEY, "token"]).drop(
        "bucket", "token"
    )
    label = F.when(
        F.col("width") > 0, label_text(decrypt_label("label_ct", "label_key"))
    )
    matched_probes = salted_join(probes, matched_entries, [*_SET_KEY, "item"], "inner")
    labeled = matched_probes.select(*_SET_KEY, "line_no", "item", label.alias("label"))
    matches = materialize(labeled, "matches")
    write_matches(matches, output_path, ["line_no"], _SET_KEY)
    return matches
