"""Versioned JSON manifests that list the Parquet folders in a table.

Data folders are written first and are immutable; creating the next manifest commits them. Readers
always see a consistent snapshot, and an interrupted write leaves the previous version intact.
"""

from __future__ import annotations

import json
from typing import Any

from veiljoin.errors import StaleVersionError
from veiljoin.storage import paths
from veiljoin.storage.paths import Access


def manifests_path(table_path: str) -> str:
    return f"{table_path}/manifests"


def _manifest_path(folder: str, version: int) -> str:
    return f"{manifests_path(folder)}/{version:010d}.json"


def list_versions(access: Access, folder: str) -> list[int]:
    names = paths.list_names(access, manifests_path(folder))
    return [int(name.removesuffix(".json")) for name in names]


def exists(access: Access, folder: str, version: int) -> bool:
    return paths.exists(access, _manifest_path(folder, version))


def find_latest_version(access: Access, folder: str, version: int) -> int:
    """Find the latest version by probing forward from a known one, avoiding a full listing."""
    while exists(access, folder, version + 1):
        version += 1
    return version


def read(
    access: Access, folder: str, kind: str, version: int | None = None
) -> dict[str, Any]:
    """Read the manifest for ``version`` (the latest by default) and validate its ``kind``."""
    if version is None:
        version = max(list_versions(access, folder), default=None)
    if version is None:
        raise FileNotFoundError(f"no {kind} is stored in {folder}")
    manifest = json.loads(paths.read_text(access, _manifest_path(folder, version)))
    if manifest.pop("kind") != kind:
        raise ValueError(f"{folder} holds no {kind}")
    return manifest | {"version": version}


def commit(
    access: Access, folder: str, kind: str, version: int, **content: Any
) -> None:
    """Create the manifest for ``version``, raising `StaleVersionError` if it already exists."""
    try:
        text = json.dumps({"kind": kind, **content})
        paths.create_text(access, _manifest_path(folder, version), text)
    except FileExistsError:
        raise StaleVersionError(
            f"{folder} already has a version {version}; reopen it"
        ) from None


def generate_segment_name(version: int) -> str:
    """Generate a segment name that is unique per write attempt and sorts by version."""
    return f"v{version:010d}-{paths.unique_name()}"
