"""Atomic writes to a folder using versioned manifests.

A job stages its files under `data/`, where they are invisible to readers, then commits by adding the next numbered
manifest to `versions/`. Readers follow the latest manifest. A job that fails before committing has no visible
effect, readers are isolated from writers, and no file is ever overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from orderloom.sources import files


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published the same version first. Nothing was committed, so it is safe to retry."""


def version_of(relative: str) -> int:
    """Parse the version number from a relative data path."""
    return int(relative.partition("=")[2].partition("-")[0])


@dataclass(frozen=True)
class VersionedFolder:
    """A folder whose contents are defined by a sequence of manifests, numbered from 1."""

    spark: SparkSession
    path: str

    def latest_version(self) -> int:
        """Return the latest version, or 0 if none. Versions are contiguous, so exponential search avoids a listing."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )

    def manifest(self, version: int) -> dict[str, Any]:
        """Read the manifest for `version`."""
        if self._is_free(version):
            raise FileNotFoundError(f"{self.path} holds no version {version}")
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def resolve(self, relative: str) -> str:
        """Return the full path for `relative`. Manifests store relative paths so that the folder can be moved."""
        return f"{self.path}/{relative}"

    def within(self, relative: str) -> list[str]:
        """List the immediate subfolders of `relative`, as paths relative to the root folder."""
        return [
            f"{relative}/{name}"
            for name in files.list_subfolders(self.spark, self.resolve(relative))
        ]

    def new_data_folder(self, version: int) -> str:
        """Return a unique relative path for one attempt at writing `version`.

        The name uses Hive-style partition syntax, so Spark can read partitions from multiple attempts in one scan.
        """
        return f"data/attempt={version:08d}-{uuid.uuid4().hex[:12]}"

    def data_folders(self, max_version: int) -> list[str]:
        """List the folders of all write attempts, published or not, up to and including `max_version`."""
        return [path for path in self.within("data") if version_of(path) <= max_version]

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit `manifest`, making `version` visible to readers."""
        temp_path = f"{self.path}/versions/_draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, temp_path, json.dumps(manifest, indent=2))
        if not files.rename_if_absent(
            self.spark, temp_path, self._manifest_path(version)
        ):
            raise ConcurrentWriteError(
                f"version {version} of {self.path} was written by another job"
            )

    def _is_free(self, version: int) -> bool:
        return not files.exists(self.spark, self._manifest_path(version))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"
