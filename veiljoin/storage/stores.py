"""Access to storage URIs with per-store connection options."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

Options = Mapping[str, str] | None

# Map option aliases to Hadoop connector settings, by URI scheme.
_AZURE = {"account_key": "fs.azure.account.key.{host}"}
STORE_OPTIONS = {
    "s3a": {
        "region": "fs.s3a.endpoint.region",
        "endpoint": "fs.s3a.endpoint",
        "access_key": "fs.s3a.access.key",
        "secret_key": "fs.s3a.secret.key",
    },
    "gs": {
        "project": "fs.gs.project.id",
        "key_file": "fs.gs.auth.service.account.json.keyfile",
    },
    "abfs": _AZURE,
    "abfss": _AZURE,
}
_REDACTED_OPTIONS = "spark.sql.redaction.options.regex"


def connection_settings(uri: str, options: Mapping[str, str]) -> dict[str, str]:
    """Translate options into Hadoop settings. Names containing a dot pass through unchanged."""
    parsed = urlsplit(uri)
    if not parsed.scheme:
        raise ValueError(
            "a storage URI starts with a scheme, such as s3a:// or hdfs://"
        )
    if parsed.password:
        raise ValueError(
            "a URI shows up in plans and logs; pass credentials as options instead"
        )
    aliases = STORE_OPTIONS.get(parsed.scheme, {})
    settings = {}
    for name, value in options.items():
        if "." not in name and name not in aliases:
            raise ValueError(
                f"{parsed.scheme} has no option {name!r}; it has {sorted(aliases)}"
            )
        settings[
            aliases[name].format(host=parsed.hostname) if name in aliases else name
        ] = value
    if settings:
        # Hadoop caches one client per store, which would reuse the first caller's credentials.
        settings.setdefault(f"fs.{parsed.scheme}.impl.disable.cache", "true")
    return settings


@dataclass(frozen=True)
class Store:
    """A Spark session with additional Hadoop ``settings`` for one store.

    The settings are passed as options to each read and write, and are never persisted.
    """

    spark: SparkSession = field(repr=False)
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    _client: Any = field(default=None, repr=False, compare=False)

    @classmethod
    def connect(cls, spark: SparkSession, uri: str, options: Options) -> Store:
        """Connect to ``uri`` and configure the session to redact these options in query plans."""
        if options is None:
            return cls(spark)
        settings = connection_settings(str(uri), options)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for name, value in settings.items():
            hadoop_conf.set(name, str(value))
            redact_regex = spark.conf.get(_REDACTED_OPTIONS)
            pattern = f"|(?i)^{re.escape(name)}$"
            if pattern not in redact_regex:
                spark.conf.set(_REDACTED_OPTIONS, redact_regex + pattern)
        return cls(spark, settings, cls(spark)._path(uri).getFileSystem(hadoop_conf))

    def _path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(path))

    def locate(self, path: str):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        jpath = self._path(path)
        return (
            self._client or jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            jpath,
        )
