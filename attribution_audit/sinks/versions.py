"""Versioned output directories, where readers see the latest committed version.

Overwriting in place deletes the old result before the new one exists. Instead, each write goes to a
new ``version=N`` directory and ends with a commit marker, so an interrupted run is invisible
to readers, and a rerun supersedes earlier output without deleting any of its files.
"""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from attribution_audit.sinks.files import FileSystemClient

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMPLETE.json"

# Number of superseded versions that cleanup retains for in-flight readers.
GRACE_VERSIONS = 32


class VersionStore:
    """Manages the versions under one path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.files = FileSystemClient(spark)
        self.path = path.rstrip("/")
        self._own: set[str] = set()

    def _numbers(self) -> list[int]:
        return sorted(
            int(directory.rpartition("=")[2])
            for directory in self.files.glob(f"{self.path}/version=*")
        )

    def next_folder(self) -> str:
        """Return the next version's directory name, skipping any left uncommitted by an interrupted run."""
        return f"version={max(self._numbers(), default=0) + 1}"

    def complete(self, directory: str, live: list[str], **metadata: Any) -> None:
        """Commit ``directory``. ``live`` lists the directories in the new snapshot, relative to the base path."""
        self.files.create_text(
            f"{self.path}/{directory}/{COMMIT_MARKER}",
            json.dumps({"live": live, **metadata}),
        )
        self._own.add(f"{self.path}/{directory}")
        log.info("published %s/%s", self.path, directory)

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit's metadata and version ``number``, or None if nothing is committed."""
        for number in reversed(self._numbers()):
            marker = f"{self.path}/version={number}/{COMMIT_MARKER}"
            if self.files.exists(marker):
                return {**json.loads(self.files.read_text(marker)), "number": number}
        return None

    def require_latest(self) -> dict[str, Any]:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return latest

    def superseded(self) -> list[str]:
        """Return older version directories unreferenced by the latest commit, which a retention policy can expire."""
        latest = self.require_latest()
        live_versions = {directory.partition("/")[0] for directory in latest["live"]}
        older_versions = (
            f"version={number}"
            for number in self._numbers()
            if number < latest["number"]
        )
        return [
            f"{self.path}/{directory}"
            for directory in older_versions
            if directory not in live_versions
        ]

    def tidy(self, keep: int = GRACE_VERSIONS) -> None:
        """Delete superseded versions committed by this instance, retaining the latest ``keep``.

        Long-running streams need this cleanup to keep storage bounded.
        """
        if len(self._own) <= keep:
            return
        owned_dirs = [
            directory for directory in self.superseded() if directory in self._own
        ]
        for directory in owned_dirs[::-1][keep:]:
            self.files.remove_folder(directory)
            self._own.remove(directory)
