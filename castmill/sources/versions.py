"""Versioned directories that are updated by committing new versions instead of rewriting files.

An in-place overwrite deletes the old data before the new data is written. Instead, each write goes
to a numbered subdirectory that becomes visible only on commit. If a write crashes or fails
validation, the last committed version stays current, and active readers are unaffected. Each
directory supports only one writer at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import count

from pyspark.sql import SparkSession

from castmill.storage import list_child_names, exists, make_folder, make_marker

SNAPSHOT = "snapshot"
CHANGES = "changes"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(rf"([0-9]+)-({SNAPSHOT}|{CHANGES})(?:-(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A single write: either a full ``SNAPSHOT`` or a delta of ``CHANGES`` to earlier versions.

    Attributes:
        label: Identifies the run or batch that wrote it, so a restarted job can detect its writes.
    """

    number: int
    kind: str
    label: str
    path: str


class VersionedFolder:
    """Manages the versions under a path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def begin(self, kind: str = SNAPSHOT, label: str = "") -> Version:
        """Create an empty directory for the next version for the caller to append to and commit."""
        number = max((version.number for version in self._all()), default=0) + 1
        version = self._version(number, kind, label)
        make_folder(self.spark, version.path)
        return version

    def begin_once(self, number: int) -> Version | None:
        """Begin a delta with the given version number, or return None if it is already committed.

        This avoids a directory listing, so the cost is independent of the number of versions.
        """
        for attempt in count(1):
            version = self._version(number, CHANGES, f"attempt{attempt}")
            if not exists(self.spark, version.path):
                make_folder(self.spark, version.path)
                return version
            if self._is_committed(version):
                return None

    def commit(self, version: Version) -> None:
        """Commit a version by writing its marker file. This is idempotent."""
        make_marker(self.spark, f"{version.path}/{_COMMIT_MARKER}")

    def current(self) -> list[Version]:
        """Return the latest committed snapshot (if any) and later commits, oldest first."""
        versions = []
        for version in filter(self._is_committed, reversed(self._all())):
            versions.append(version)
            if version.kind == SNAPSHOT:
                break
        return versions[::-1]

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(filter(self._is_committed, reversed(self._all())), None)

    def latest_path(self) -> str:
        """Return the path of the latest committed version, raising if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been committed under {self.path}")
        return version.path

    def written_by(self, label: str) -> bool:
        """Return whether the given run or batch wrote the latest committed version."""
        version = self.latest()
        return version is not None and version.label == label

    def obsolete(self) -> list[Version]:
        """Return superseded and abandoned versions that a retention policy may expire."""
        current_versions = self.current()
        return [
            version
            for version in self._all()
            if current_versions
            and version < current_versions[-1]
            and version not in current_versions
        ]

    def _version(self, number: int, kind: str, label: str) -> Version:
        dir_name = "-".join(filter(None, [f"{number:08d}", kind, label]))
        return Version(number, kind, label, f"{self.path}/{dir_name}")

    def _all(self) -> list[Version]:
        return sorted(
            Version(int(match[1]), match[2], match[3] or "", f"{self.path}/{match[0]}")
            for match in map(
                _VERSION_NAME.fullmatch, list_child_names(self.spark, self.path)
            )
            if match
        )

    def _is_committed(self, version: Version) -> bool:
        return exists(self.spark, f"{version.path}/{_COMMIT_MARKER}")
