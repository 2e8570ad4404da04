"""Versioned outputs with atomic commits, so that a job can be safely interrupted and rerun.

Each write goes to a new folder (``v000001``, ``v000002``, ...) and is committed by writing its
manifest last. Readers use the latest version with a manifest. Partial writes are therefore never
visible, reruns create no duplicates, and existing data is never overwritten or deleted.
Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from panelcast.sources import files

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """The location and manifest of one version of an output."""

    folder: str
    number: int
    manifest: dict[str, Any]

    @property
    def path(self) -> str:
        return version_path(self.folder, self.number)


def version_path(folder: str, number: int) -> str:
    """Return the path for the given version number."""
    return f"{folder}/v{number:06d}"


def find_latest_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest committed version of an output, or ``None`` if there is none."""
    for number in sorted(list_version_numbers(spark, folder), reverse=True):
        manifest_path = f"{version_path(folder, number)}/{MANIFEST}"
        if files.exists(spark, manifest_path):
            return Version(
                folder, number, json.loads(files.read_text(spark, manifest_path))
            )
    return None


def require_latest_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest committed version of an output, or raise ``FileNotFoundError``."""
    version = find_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete output")
    return version


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the next version for writing, and commit it if the ``with`` block succeeds."""
    version = Version(
        folder, max(list_version_numbers(spark, folder), default=0) + 1, {}
    )
    yield version
    files.write_text(
        spark, f"{version.path}/{MANIFEST}", json.dumps(version.manifest, indent=1)
    )


def list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    """List all version numbers in a folder, including uncommitted ones."""
    names = files.list_names(spark, folder)
    return [int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)]
