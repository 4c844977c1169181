"""Replace outputs atomically by publishing new versions.

A job writes to a new directory and then creates a commit marker. Readers only see committed
versions, so they get either the complete old output or the complete new one, and an interrupted job
has no visible effect. Nothing is overwritten or deleted: a long-running query can finish on the
version it started with, and retention of superseded versions is left to the storage owner.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillbook.errors import MissingOutputError
from tillbook.storage.files import StoragePath

FULL = "full"
PART = "part"


class Version(NamedTuple):
    """A published directory. ``FULL`` supersedes all earlier versions; ``PART`` is a delta."""

    number: int
    kind: str
    folder: str


class VersionStore:
    """Manages the versions of the output at one path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def published(self, up_to: int | None = None) -> list[Version]:
        """Return published versions in ascending order, keeping the latest attempt of each."""
        versions = {}
        for marker in self._markers():
            number, _, kind, _ = marker.split("-")
            versions[int(number)] = Version(int(number), kind, f"{self.path}/{marker}")
        return [
            versions[number]
            for number in sorted(versions)
            if up_to is None or number <= up_to
        ]

    def live(self, up_to: int | None = None) -> list[Version]:
        """Return the active versions: the latest full snapshot and all subsequent deltas."""
        versions = self.published(up_to)
        return versions[_last_full_version_index(versions) :]

    def replaced(self) -> list[Version]:
        """Return versions superseded by a later full snapshot, which new readers will not open."""
        versions = self.published()
        return versions[: _last_full_version_index(versions)]

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been published."""
        return max((version.number for version in self.published()), default=-1) + 1

    def current(self, output_name: str) -> str:
        """Return the latest version's directory, or raise an error naming ``output_name`` if none."""
        versions = self.published()
        if not versions:
            raise MissingOutputError(
                f"No {output_name} has been published at {self.path}."
            )
        return versions[-1].folder

    @contextmanager
    def publish(self, number: int | None = None, kind: str = FULL) -> Iterator[str]:
        """Yield an output directory and publish it if the block exits without an error."""
        prefix = f"{self.next_number() if number is None else number:010d}"
        attempt = sum(marker.startswith(prefix) for marker in self._markers())
        version_name = f"{prefix}-{attempt:04d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/{version_name}"
        StoragePath(self.spark, f"{self.path}/_published/{version_name}").create()

    def _markers(self) -> list[str]:
        return StoragePath(self.spark, f"{self.path}/_published").children()


def _last_full_version_index(versions: list[Version]) -> int:
    return max(
        (index for index, version in enumerate(versions) if version.kind == FULL),
        default=0,
    )
