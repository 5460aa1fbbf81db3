"""Versioned manifests that track the current data folders, making commits atomic for readers.

A job writes a new folder and then commits a small manifest that references it. Until that manifest exists, readers
use the previous one, so a job can safely stop at any point. Manifests list folders, never files; nothing is deleted.
"""

import json
import time
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.sources.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version after this writer opened the folder."""


@dataclass(frozen=True)
class Version:
    """A manifest of folder paths, relative to the data folder, and properties. Version 0 means no commits yet."""

    number: int = 0
    paths: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)
    timestamp: float = 0


class VersionedFolder:
    """A folder on any Hadoop file system, read as of the version it was opened at. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        latest_manifest = self._folder.last_match("versions/*.json")
        self.version = (
            Version(**json.loads(self._folder.read(latest_manifest)))
            if latest_manifest
            else Version()
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version.number > 0

    @property
    def properties(self) -> dict[str, Any]:
        """The properties stored with the current version."""
        return self.version.properties

    @property
    def published_at(self) -> datetime:
        """The commit time of the current version."""
        return datetime.fromtimestamp(self.version.timestamp, UTC)

    def location(self, path: str = "") -> str:
        """Return the full path of a folder listed in a manifest."""
        return f"{self.root}/data/{path}"

    @staticmethod
    def new_folder() -> str:
        """Generate a unique folder name for a new write."""
        return f"write={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"

    def subfolders(self, path: str, depth: int = 1) -> list[str]:
        """List the ``name=value`` partition folders ``depth`` levels below a write folder."""
        return [
            match.removeprefix("data/")
            for match in self._folder.matches(f"data/{path}{'/*=*' * depth}")
        ]

    def publish(self, paths: Iterable[str], properties: Mapping[str, Any]) -> None:
        """Atomically commit a new version consisting of the folders in ``paths``."""
        version = Version(
            self.version.number + 1, list(paths), dict(properties), time.time()
        )
        manifest_bytes = json.dumps(asdict(version)).encode()
        try:
            self._folder.create(f"versions/{version.number:010d}.json", manifest_bytes)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed after version {self.version.number} was read"
            ) from error
        self.version = Version(**json.loads(manifest_bytes))

    def superseded_folders(self) -> list[str]:
        """List the write folders not referenced by the current version. A retention policy may delete them."""
        in_use = {f"data/{path.partition('/')[0]}" for path in self.version.paths}
        return [
            f"{self.root}/{folder}"
            for folder in self._folder.matches("data/write=*")
            if folder not in in_use
        ]
