"""Lightweight metadata operations on any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from veiljoin.storage.stores import Store

# A plain SparkSession accesses storage using its own Hadoop configuration.
Access = SparkSession | Store


def resolve_hadoop_path(access: Access, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    return (access if isinstance(access, Store) else Store(access)).locate(path)


def qualify_path(access: Access, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark reports it."""
    fs, hadoop_path = resolve_hadoop_path(access, path)
    return fs.makeQualified(hadoop_path).toString()


def expand_glob(access: Access, pattern: str) -> list[str]:
    """Expand a path or glob to fully qualified paths, raising an error if nothing matches."""
    fs, hadoop_path = resolve_hadoop_path(access, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        raise FileNotFoundError(pattern)
    return [status.getPath().toString() for status in statuses]


def count_glob_matches(access: Access, pattern: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(access, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def get_glob_sizes(access: Access, pattern: str) -> list[int]:
    fs, hadoop_path = resolve_hadoop_path(access, pattern)
    return [status.getLen() for status in fs.globStatus(hadoop_path) or ()]


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


def exists(access: Access, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(access, path)
    return fs.exists(hadoop_path)


def make_folder(access: Access, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(access, path)
    fs.mkdirs(hadoop_path)


def list_names(access: Access, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(access, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(access: Access, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(access, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def temp_sibling_path(path: str) -> str:
    """Return a unique staging path next to ``path`` that Spark readers ignore."""
    parent, separator, _ = str(path).rstrip("/").rpartition("/")
    return f"{parent}{separator}_pending-{unique_name()}"


def move(access: Access, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target already exists."""
    fs, hadoop_path = resolve_hadoop_path(access, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    if not fs.rename(resolve_hadoop_path(access, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


def remove_temp_folder(access: Access, folder: str) -> None:
    """Recursively delete a temporary folder that this run created with a `unique_name`."""
    fs, hadoop_path = resolve_hadoop_path(access, folder)
    fs.delete(hadoop_path, True)


def create_text(access: Access, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if it already exists."""
    staging_path = temp_sibling_path(path)
    fs, hadoop_path = resolve_hadoop_path(access, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(access, staging_path, path)
