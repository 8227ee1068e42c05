"""Index storage: Parquet shards of tokens and encrypted labels, tracked by a manifest.

    <index>/manifests/0000000003.json
    <index>/data/segment=v0000000001-<id>/bucket=7f/range=509/part-....parquet

Each write appends one *segment* containing only the changed rows, so the cost of an update scales
with the size of the change rather than the index. A token's row in the latest segment takes
precedence, and deletes are tombstone rows marked ``removed``. The index never stores items,
plaintext labels or secrets.

The manifest stores only counts per segment and shard. Each ``range`` partition contains one file
covering a fixed token range (see `veiljoin.storage.ranges`), so the file to read can be derived
from the token alone.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.errors import ReadOnlyIndexError, SecretMismatchError
from veiljoin.functions.digests import digest, lower_hex, prefix
from veiljoin.secret import Secret
from veiljoin.session import tuned_session
from veiljoin.settings import MAX_TOKEN_BITS, IndexSettings
from veiljoin.storage import manifests, paths, ranges
from veiljoin.storage.bucketed import MAX_BUCKETS, BucketedFolder
from veiljoin.storage.stores import Options, Store
from veiljoin.storage.tables import save_table, create_literal_df

VALUE_COLUMNS = ("label_ct", "removed", "seq", "change_id")
PRIVATE_COLUMNS = ("seq", "change_id")
_ROW_COLUMNS = ("bucket", "token", *VALUE_COLUMNS)
# Large segments copy ``range`` into their files because Spark cannot bucket by a partition column.
RANGE_KEY = "range_key"
_FILE_SCHEMA = "token binary, label_ct binary, removed boolean, seq long, change_id long, key_delta int"
_FOLDER_SCHEMA = "bucket string, range long"
_FOLDER_COLUMNS = ("bucket", "range")

MIN_ROWS_PER_TASK = 500
ROWS_PER_FILE = 1_000_000
# Files are sorted by token, so a small lookup reads about one page per token.
ROWS_PER_PAGE = 4096
ROW_GROUP_BYTES = 16 << 20
# Up to this many files are checked individually; larger sets are checked with a Spark job.
MAX_FILES_CHECKED_SINGLY = 64
# A hash table of this many tokens takes about 50 MB.
MAX_BROADCAST_KEYS = 500_000

_KIND = "index"
_LAYOUT = 2
# Override lenient session settings so corrupt or missing files are never treated as absent items.
_STRICT = {
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    "parquet.page.verify-checksum.enabled": "true",
}


class Extent(NamedTuple):
    """Metadata for the part of a shard stored in one segment.

    Attributes:
        range_bits: The shard is partitioned into ``2 ** range_bits`` token ranges.
        empty: Ranges with no rows, and therefore no file. Large segments have no empty ranges.
        table_buckets: Number of Spark buckets the segment's ranges hash into, or 0 if unbucketed.
    """

    rows: int
    range_bits: int
    empty: list[int]
    table_buckets: int

    @property
    def files(self) -> int:
        return (1 << self.range_bits) - len(self.empty)

    @property
    def pages(self) -> float:
        return self.rows / ROWS_PER_PAGE

    @property
    def page_bits(self) -> int:
        """Like ``range_bits`` for roughly page-sized ranges, or 0 if files are no larger."""
        bits = min(ranges.required_bits(self.pages), ranges.POSITION_BITS)
        return bits if bits > self.range_bits else 0


@dataclass(frozen=True)
class Shard:
    """Metadata for one index bucket: its live key count and its extent in each segment."""

    key_count: int = 0
    segments: Mapping[str, Extent] = field(default_factory=dict)

    @classmethod
    def from_manifest(cls, key_count: int, segments: Mapping[str, list[int]]) -> Shard:
        return cls(
            key_count, {name: Extent(*extent) for name, extent in segments.items()}
        )

    @property
    def row_count(self) -> int:
        return sum(extent.rows for extent in self.segments.values())

    @property
    def base(self) -> Shard:
        """A shard containing only the oldest segment."""
        return Shard(segments=dict(sorted(self.segments.items())[:1]))

    @property
    def patches(self) -> Shard:
        """A shard containing all segments except the oldest."""
        return Shard(segments=dict(sorted(self.segments.items())[1:]))

    def __add__(self, other: Shard) -> Shard:
        return Shard(
            self.key_count + other.key_count, {**self.segments, **other.segments}
        )


@dataclass(frozen=True)
class Index:
    """A snapshot of a stored index. Writes return a new `Index` and leave this one readable.

    Attributes:
        store: Storage connection for ``path``. Any connection ``options`` used to open the index
            apply to all its reads and writes; see `veiljoin.storage.stores`.
        version: 0 until the first write is committed.
        key_id: Public identifier of the secret used to generate the tokens.
        read_only: True for an export, which serves receivers but rejects sender reads and edits.
        progress: Checkpoint of the changes applied from each feed, making replays idempotent.
        state: Random content identifier, preserved by copies, exports and compactions. Deltas
            use it to identify the content they apply to.
        coverage: For a partial export, the only buckets it can serve.
        ledger: Optional directory where writes through this instance log their items and tokens;
            see `veiljoin.storage.ledger`. It is not persisted in the index.
    """

    store: Store = field(repr=False)
    path: str
    settings: IndexSettings
    key_id: str
    version: int = 0
    shards: Mapping[str, Shard] = field(default_factory=dict, repr=False)
    read_only: bool = False
    progress: Mapping[str, Any] = field(default_factory=dict)
    state: str = "empty"
    coverage: list[str] | None = field(default=None, repr=False)
    ledger: str | None = None
    _secret: Secret | None = field(default=None, repr=False)

    @classmethod
    def new(
        cls,
        spark: SparkSession,
        path: str,
        secret: Secret,
        settings: IndexSettings,
        *,
        ledger: str | None = None,
        options: Options = None,
    ) -> Index:
        """Create an empty index that is persisted to ``path`` on its first write."""
        store = Store.connect(spark, path, options)
        if manifests.list_versions(store, path):
            raise FileExistsError(f"{path} already holds an index")
        return cls(
            store, str(path), settings, secret.key_id, ledger=ledger, _secret=secret
        )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        secret: Secret | None = None,
        *,
        version: int | None = None,
        ledger: str | None = None,
        options: Options = None,
    ) -> Index:
        """Load a stored index. Without the secret, only lookups by token are supported."""
        return cls._load(
            Store.connect(spark, path, options), path, secret, version, ledger
        )

    @classmethod
    def _load(
        cls,
        store: Store,
        path: str,
        secret: Secret | None,
        version: int | None,
        ledger: str | None,
    ) -> Index:
        manifest = manifests.read(store, path, _KIND, version)
        if manifest.pop("layout", None) != _LAYOUT:
            raise ValueError(
                f"{path} was written in another layout and must be built again"
            )
        if secret is not None and secret.key_id != manifest["key_id"]:
            raise SecretMismatchError(f"{path} was built under another secret")
        manifest["settings"] = IndexSettings(**manifest["settings"])
        manifest["shards"] = {
            b: Shard.from_manifest(**s) for b, s in manifest["shards"].items()
        }
        index_secret = None if manifest["read_only"] else secret
        return cls(store, str(path), **manifest, ledger=ledger, _secret=index_secret)

    @classmethod
    def open_or_new(
        cls,
        spark: SparkSession,
        path: str,
        secret: Secret,
        settings: IndexSettings,
        *,
        ledger: str | None = None,
        options: Options = None,
    ) -> Index:
        """Load the index at ``path`` with its stored settings, or create one with ``settings``."""
        if manifests.list_versions(Store.connect(spark, path, options), path):
            return cls.open(spark, path, secret, ledger=ledger, options=options)
        return cls.new(spark, path, secret, settings, ledger=ledger, options=options)

    def at(self, version: int | None) -> Index:
        """Return the given version, or the latest if None. Version 0 is the initial empty index."""
        if version == 0:
            return replace(self, version=0, shards={}, progress={}, state=Index.state)
        return self._load(self.store, self.path, self._secret, version, self.ledger)

    def reopen(self) -> Index:
        """Reload the latest stored version, or return this index if nothing is committed yet."""
        latest_version = manifests.find_latest_version(
            self.store, self.path, self.version
        )
        return self.at(latest_version) if latest_version else self

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def under(self, secret: Secret) -> Index:
        """Return an empty copy keyed to ``secret``. Nothing is persisted until a commit."""
        return replace(self, shards={}, key_id=secret.key_id, _secret=secret)

    def require_secret(self) -> None:
        if self._secret is None:
            reason = (
                "is an export" if self.read_only else "was opened without its secret"
            )
            raise ReadOnlyIndexError(
                f"{self.path} {reason}, so it only answers receivers"
            )

    @property
    def secret(self) -> Secret:
        self.require_secret()
        return self._secret

    @property
    def key_count(self) -> int:
        return sum(shard.key_count for shard in self.shards.values())

    @property
    def row_count(self) -> int:
        """Number of stored rows, including those superseded by newer segments."""
        return count_rows(self.shards)

    def addressed(self, keys_df: DataFrame) -> DataFrame:
        """Truncate ``token`` to this index's token width and add each key's ``bucket``."""
        return addressed(keys_df, self.settings)

    def entries(self) -> DataFrame:
        """Return the live entries."""
        return self.latest().where("NOT removed").drop("removed")

    def latest(self) -> DataFrame:
        """Return the latest row for each token, including tombstones."""
        return self.deciding_rows(self.shards)

    def deciding_rows(self, shards: Mapping[str, Shard]) -> DataFrame:
        """Return the latest row for each token in the given shards.

        Avoids shuffling the base segments when the patches are small enough to broadcast.
        """
        patches = {bucket: shard.patches for bucket, shard in shards.items()}
        if not (patch_row_count := count_rows(patches)):
            return self.rows(shards).select(*_ROW_COLUMNS)
        if patch_row_count > MAX_BROADCAST_KEYS:
            return _get_latest_rows(self.rows(shards))
        patch_df = self.rows(patches)
        base_df = self.rows({b: s.base for b, s in shards.items()})
        unchanged_df = base_df.join(
            F.broadcast(patch_df.select("token")), "token", "left_anti"
        )
        return unchanged_df.select(*_ROW_COLUMNS).union(_get_latest_rows(patch_df))

    def segment_folder(self, segment: str) -> str:
        return f"{self.path}/data/segment={segment}"

    def extent_folder(self, bucket: str, segment: str) -> str:
        return f"{self.segment_folder(segment)}/bucket={bucket}"

    def folders(self, shards: Mapping[str, Shard]) -> list[str]:
        return [
            self.extent_folder(bucket, segment)
            for bucket, segment, _ in iter_extents(shards)
        ]

    def rows(self, shards: Mapping[str, Shard]) -> DataFrame:
        """Read all stored rows of the given shards, raising an error if any file is missing."""
        self._require_files(self.folders(shards), "*/*.parquet", count_files(shards))
        return self.read_rows(self.folders(shards))

    def bucketed_rows(self, segment: str, shards: Mapping[str, Shard]) -> DataFrame:
        """Like `rows`, but read shards of one large segment with a scan bucketed by range."""
        self._require_files(self.folders(shards), "*/*.parquet", count_files(shards))
        _, _, extent = next(iter_extents(shards))
        schema = f"{_FILE_SCHEMA}, {RANGE_KEY} long, {_FOLDER_SCHEMA}"
        df = self._bucketed(segment, extent.table_buckets).read(
            self.store, schema, **_STRICT
        )
        return df.where(F.col("bucket").isin(*shards))

    def range_rows(self, wanted: Iterable[tuple[str, str, int]]) -> DataFrame:
        """Like `rows`, but read non-empty ranges given as (bucket, segment, range number)."""
        folders = [
            f"{self.extent_folder(*extent)}/range={number}"
            for *extent, number in wanted
        ]
        self._require_files(folders, "*.parquet", len(folders))
        return self.read_rows(folders)

    def read_rows(self, folders: list[str], **options: str) -> DataFrame:
        """Scan folders under this index, whether or not the manifest lists them."""
        return self._scan("parquet", _FILE_SCHEMA, folders, _STRICT | options)

    def list_files(self, folders: list[str]) -> DataFrame:
        """List ``segment``, ``bucket`` and ``range`` for each non-empty file without opening it."""
        schema = "path string, modificationTime timestamp, length long, content binary"
        return self._scan("binaryFile", schema, folders, {}).select(
            "segment", *_FOLDER_COLUMNS
        )

    def _scan(
        self, kind: str, schema: str, folders: list[str], options: dict
    ) -> DataFrame:
        schema = f"{schema}, segment string, {_FOLDER_SCHEMA}"
        if not folders:
            return create_literal_df(self.spark, [], schema)
        options = {**self.store.settings, **options, "basePath": f"{self.path}/data"}
        try:
            with tuned_session(self.spark):
                return self.spark.read.load(folders, kind, schema, **options)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(error.getMessageParameters()["path"]) from None
            raise

    def _require_files(self, folders: list[str], pattern: str, file_count: int) -> None:
        """Validate the file count, since Spark silently skips empty folders and zero-byte files."""
        if not folders:
            return
        if file_count <= MAX_FILES_CHECKED_SINGLY:
            relative_paths = ",".join(
                folder.removeprefix(f"{self.path}/") for folder in folders
            )
            sizes = paths.get_glob_sizes(
                self.store, f"{self.path}/{{{relative_paths}}}/{pattern}"
            )
            actual_count = sum(size > 0 for size in sizes)
        else:
            actual_count = self.list_files(folders).count()
        if actual_count != file_count:
            raise FileNotFoundError(
                f"{self.path} no longer has the files that were written"
            )

    def _bucketed(self, segment: str, buckets: int) -> BucketedFolder:
        return BucketedFolder(
            self.segment_folder(segment), _FOLDER_COLUMNS, RANGE_KEY, buckets
        )

    def write_segment(self, rows: DataFrame, expected_rows: int) -> dict[str, Shard]:
        """Write a segment (one row per token) for the next version and return per-bucket additions.

        Files are sized from ``expected_rows``, assuming an even distribution across shards.
        Segments larger than one full file are also bucketed. ``key_delta`` is each row's change to
        its shard's key count. Counts are computed from the written files, which are not visible
        to readers until `commit`.
        """
        segment = manifests.generate_segment_name(self.version + 1)
        settings = self.settings
        tasks = min(
            self.spark.sparkContext.defaultParallelism,
            expected_rows // MIN_ROWS_PER_TASK,
        )
        task_bits = ranges.required_bits(max(tasks, expected_rows / ROWS_PER_FILE))
        range_bits = max(task_bits - 4 * settings.prefix_len, 0)
        buckets = (
            min(1 << task_bits, MAX_BUCKETS) if expected_rows > ROWS_PER_FILE else 0
        )

        value_columns = [
            c for c in VALUE_COLUMNS if not (self.read_only and c in PRIVATE_COLUMNS)
        ]
        rows = rows.select("bucket", "token", *value_columns, "key_delta")
        ranged_df = ranges.repartition_by_token_range(rows, settings, task_bits)
        ranged_df = ranged_df.withColumn(
            "range", ranges.token_range(settings, range_bits)
        )
        options = {
            "compression": "zstd" if settings.compressed else "none",
            "maxRecordsPerFile": "0",
            "parquet.block.size": str(ROW_GROUP_BYTES),
            "parquet.page.row.count.limit": str(ROWS_PER_PAGE),
        }
        if buckets:
            keyed_df = ranged_df.withColumn(RANGE_KEY, F.col("range"))
            self._bucketed(segment, buckets).write(
                keyed_df, self.store, "token", **options
            )
        else:
            sorted_df = ranged_df.sortWithinPartitions(*_FOLDER_COLUMNS, "token")
            options |= self.store.settings
            save_table(
                sorted_df, self.segment_folder(segment), _FOLDER_COLUMNS, **options
            )

        segment_df = self.read_rows([self.segment_folder(segment)])
        stats_df = _count_per_shard(
            segment_df if task_bits else segment_df.coalesce(1), range_bits
        )
        return {
            bucket: Shard(
                key_delta, {segment: Extent(row_count, range_bits, empty, buckets)}
            )
            for bucket, key_delta, row_count, empty in stats_df.collect()
        }

    def commit(self, shards: Mapping[str, Shard], **changes: Any) -> Index:
        """Commit ``shards`` as the next version, generating a new ``state`` unless one is given."""
        changes.setdefault("state", paths.unique_name())
        new_index = replace(
            self, version=self.version + 1, shards=dict(shards), **changes
        )
        manifests.commit(
            self.store,
            self.path,
            _KIND,
            new_index.version,
            layout=_LAYOUT,
            settings=asdict(new_index.settings),
            key_id=new_index.key_id,
            read_only=new_index.read_only,
            progress=new_index.progress,
            state=new_index.state,
            coverage=new_index.coverage,
            shards={
                bucket: asdict(shard) for bucket, shard in new_index.shards.items()
            },
        )
        return new_index

    def commit_patch(self, patch: Mapping[str, Shard], **changes: Any) -> Index:
        """Append a written segment to the current shards and commit them as the next version."""
        patched = {
            name: self.shards.get(name, Shard()) + added
            for name, added in patch.items()
        }
        return self.commit({**self.shards, **patched}, **changes)


def addressed(keys_df: DataFrame, settings: IndexSettings) -> DataFrame:
    """Truncate ``token`` to the configured width and add each key's ``bucket``."""
    routing_key = digest("item") if settings.routing == "digest" else lower_hex("token")
    keys_df = keys_df.withColumn("bucket", prefix(routing_key, settings.prefix_len))
    if settings.token_bits == MAX_TOKEN_BITS:
        return keys_df
    return keys_df.withColumn(
        "token", F.substring("token", 1, settings.token_bits // 8)
    )


def iter_extents(shards: Mapping[str, Shard]) -> Iterator[tuple[str, str, Extent]]:
    """Yield (bucket, segment, extent) for every extent in the given shards."""
    for bucket, shard in shards.items():
        yield from ((bucket, *entry) for entry in shard.segments.items())


def count_rows(shards: Mapping[str, Shard]) -> int:
    return sum(shard.row_count for shard in shards.values())


def count_files(shards: Mapping[str, Shard]) -> int:
    return sum(extent.files for _, _, extent in iter_extents(shards))


def filter_segments(
    shards: Mapping[str, Shard], names: Collection[str]
) -> dict[str, Shard]:
    """Filter each shard to the named segments, dropping shards with no matching segment."""
    matches = {
        b: {n: e for n, e in s.segments.items() if n in names}
        for b, s in shards.items()
    }
    return {
        bucket: Shard(segments=segments)
        for bucket, segments in matches.items()
        if segments
    }


def _count_per_shard(segment_df: DataFrame, range_bits: int) -> DataFrame:
    """Aggregate a segment's key count delta, row count and empty ranges by ``bucket``."""
    first_range = f"shiftleft(bigint(conv(bucket, 16, 10)), {range_bits})"
    all_ranges = F.expr(
        f"sequence({first_range}, {first_range} + {(1 << range_bits) - 1})"
    )
    empty_ranges = F.array_except(all_ranges, F.collect_set("range"))
    return segment_df.groupBy("bucket").agg(
        F.sum("key_delta"), F.count("*"), empty_ranges
    )


def initial_key_delta() -> Column:
    """Return ``key_delta`` for a shard's base segment: 1 for live rows, 0 for tombstones."""
    return F.expr("CAST(NOT removed AS INT)")


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    latest = [F.max_by(column, "segment").alias(column) for column in VALUE_COLUMNS]
    return (
        rows.groupBy("token")
        .agg(F.max("bucket").alias("bucket"), *latest)
        .select(*_ROW_COLUMNS)
    )
