"""Versioned outputs, updated by publishing a new version alongside the existing ones.

Each version is a subfolder and is committed once its marker file exists. Nothing is overwritten or
deleted, so an interrupted write leaves the previous version current and active readers unaffected.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from msgledger.sources.locations import Location

_PREFIX = "version="
_MARKER = "_version.json"


class ConcurrentUpdateError(RuntimeError):
    """Another writer published first. Run the job again to build on its version."""


@dataclass(frozen=True)
class Version:
    """A version's folder and the metadata (``notes``) stored in its marker file."""

    number: int
    folder: Location
    notes: dict


class VersionedFolder:
    """Versions under ``path``, listed at construction. ``current`` is None if none is published."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        matches = (
            re.fullmatch(rf"{_PREFIX}(\d+)", name) for name in self.root.names(_PREFIX)
        )
        numbers = sorted((int(match[1]) for match in matches if match), reverse=True)
        self._last_number = numbers[0] if numbers else 0
        self.current = next(filter(None, map(self._published, numbers)), None)

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        self._last_number += 1
        version = Version(self._last_number, self._folder(self._last_number), {})
        if version.folder.exists():
            raise ConcurrentUpdateError(self.root.path)
        yield version
        conflict_range = range(
            self.current.number + 1 if self.current else 1, version.number + 2
        )
        if any(map(self._published, conflict_range)):
            raise ConcurrentUpdateError(self.root.path)
        (version.folder / _MARKER).create_text(json.dumps(version.notes))
        self.current = version

    def _folder(self, number: int) -> Location:
        return self.root / f"{_PREFIX}{number}"

    def _published(self, number: int) -> Version | None:
        marker = self._folder(number) / _MARKER
        if not marker.exists():
            return None
        return Version(number, self._folder(number), json.loads(marker.read_text()))
