"""Atomic, versioned commits on plain folders.

Each write attempt uses its own folder and creates a manifest there as its last step. Readers ignore
folders without a manifest, so a failed or interrupted writer never exposes partial output. No data is
renamed, which makes this as safe on object stores as on HDFS.

Read-modify-write updates use optimistic concurrency control: only one writer can claim the next version
number. The others get a :class:`WriteConflictError` and retry against the newly committed version.
"""

import json
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from creditloom.files import HadoopFileSystem

log = logging.getLogger(__name__)

MANIFEST_FILENAME = "_manifest.json"
# Every conflict means that another writer committed, so up to this many concurrent writers can all succeed.
MAX_ATTEMPTS = 32


class WriteConflictError(Exception):
    """Raised when another writer has committed since this writer read its base version."""


def retry_on_conflict[Result](operation: Callable[[], Result]) -> Result:
    """Run a full read-modify-write ``operation``, retrying on conflict for up to ``MAX_ATTEMPTS`` attempts."""
    for _ in range(MAX_ATTEMPTS - 1):
        try:
            return operation()
        except WriteConflictError as conflict:
            log.info("%s; trying again", conflict)
    return operation()


@dataclass(frozen=True, order=True)
class Version:
    """The version number and output folder of one write attempt."""

    number: int
    folder: str


def generate_version_name(number: int) -> str:
    """Return a unique name for a write attempt. Names sort by version number, then by timestamp."""
    return f"{number:08d}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}_{uuid4().hex[:6]}"


def list_matching_dates(
    spark: SparkSession, root: str, pattern: str = f"version=*/{MANIFEST_FILENAME}"
) -> list[date]:
    """Return the sorted dates of the partitions under ``root`` that contain a match for ``pattern``.

    The default pattern matches any committed version.
    """
    paths = HadoopFileSystem(spark).glob(f"{root}/run_date=*/{pattern}")
    date_strings = {
        path.rpartition("/run_date=")[2].partition("/")[0] for path in paths
    }
    return sorted(map(date.fromisoformat, date_strings))


class Versions:
    """Lists and commits the versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._files = HadoopFileSystem(spark)

    def published(self, number: int | None = None) -> list[Version]:
        """Return the committed versions, oldest first, optionally filtered by version number."""
        prefix = "" if number is None else f"{number:08d}-"
        manifest_paths = self._files.glob(
            f"{self.root}/version={prefix}*/{MANIFEST_FILENAME}"
        )
        matches = (
            re.fullmatch(r"(.*/version=(\d+)-\w+)/[^/]+", path)
            for path in manifest_paths
        )
        return sorted(Version(int(match[2]), match[1]) for match in matches)

    def latest(self, number: int | None = None) -> Version:
        """Return the latest committed version, or the latest committed attempt with the given number."""
        versions = self.published(number)
        if not versions:
            raise FileNotFoundError(f"nothing has been published under {self.root}")
        return versions[-1]

    def next_number(self) -> int:
        """Return the highest committed version number plus one."""
        return max((version.number for version in self.published()), default=0) + 1

    def begin(self, number: int | None = None) -> Version:
        """Allocate a new version to write to. Readers ignore it until :meth:`commit` is called."""
        number = self.next_number() if number is None else number
        return Version(number, f"{self.root}/version={generate_version_name(number)}")

    def commit(self, version: Version, manifest: dict[str, Any]) -> None:
        """Write the manifest, making a fully written version visible to readers."""
        manifest_json = json.dumps(manifest, indent=2, default=str)
        self._files.create_text(f"{version.folder}/{MANIFEST_FILENAME}", manifest_json)
        log.info("published %s", version.folder)

    def commit_exclusively(self, version: Version, manifest: dict[str, Any]) -> None:
        """Commit a version, or raise :class:`WriteConflictError` if another attempt has claimed its number.

        The claim includes the manifest, so if a writer fails right after claiming, the next writer
        completes its commit.
        """
        if not self.published(version.number):
            claim_json = json.dumps(
                [version.folder.rpartition("/")[2], manifest], default=str
            )
            claimed_folder, claimed_manifest = json.loads(
                self._files.claim(f"{self.root}/_claims/{version.number}", claim_json)
            )
            claimed_version = Version(version.number, f"{self.root}/{claimed_folder}")
            try:
                self.commit(claimed_version, claimed_manifest)
            except OSError:
                if not self.published(version.number):
                    raise
        if not self._files.exists(f"{version.folder}/{MANIFEST_FILENAME}"):
            raise WriteConflictError(
                f"version {version.number} of {self.root} was published by another writer"
            )

    def manifest(self, version: Version) -> dict[str, Any]:
        """Read the manifest of a committed version."""
        return json.loads(
            self._files.read_text(f"{version.folder}/{MANIFEST_FILENAME}")
        )
