"""List and open files from Python tasks using Arrow file systems.

Arrow gets credentials from the executor's environment or instance role, not from the Hadoop
configuration. To use other credentials, pass a configured Arrow file system and paths within it.
"""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO

from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem

_ARROW_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")
_STORE_AND_PATH_PATTERN = re.compile(r"(\w+:(?://[^/]*)?)?(.*)", re.DOTALL)


def arrow_can_open(uri: str) -> bool:
    return uri.partition(":")[0] in _ARROW_SCHEMES


class FileAccess:
    """Resolves Spark paths to Arrow file systems, caching one client per store."""

    def __init__(self, file_system: FileSystem | None = None):
        self._given = file_system
        self._stores: dict[str, tuple[FileSystem, str]] = {}

    def locate(self, location: str) -> tuple[FileSystem, str]:
        if self._given is not None:
            return self._given, location
        store, path = _STORE_AND_PATH_PATTERN.fullmatch(location).groups()
        if store is None or store.startswith("file:"):
            return LocalFileSystem(), os.path.abspath(path)
        if store not in self._stores:
            self._stores[store] = FileSystem.from_uri(
                f"{store.replace('s3a:', 's3:')}/"
            )
        file_system, root = self._stores[store]
        return file_system, root.rstrip("/") + path

    def open(self, location: str) -> BinaryIO:
        """Open a seekable stream that fetches data on demand."""
        file_system, path = self.locate(location)
        return io.BufferedReader(file_system.open_input_file(path))

    def files(self, location: str, pattern: str = "*") -> Iterator[tuple[str, int]]:
        """Yield the path and size of each file matching ``pattern`` at or under ``location``.

        As in Spark, directory listings skip hidden files and folders.
        """
        file_system, root = self.locate(location := location.rstrip("/"))
        file_infos = [file_system.get_file_info(root)]
        if not file_infos[0].is_file:
            file_infos = file_system.get_file_info(FileSelector(root, recursive=True))
        for info in file_infos:
            relative_path = info.path.removeprefix(root)
            is_hidden = "/." in relative_path or "/_" in relative_path
            if info.is_file and not is_hidden and fnmatchcase(info.base_name, pattern):
                yield location + relative_path, info.size
