"""Utilities for folders and small JSON files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark import RDD
from pyspark.sql import SparkSession

VERSION_COLUMN = "table_version"
COMMIT_DOCUMENT = "_commit.json"


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store folder; ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        entries = file_system.listStatus(path)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_json(self, name: str) -> dict[str, Any] | None:
        """Read the named JSON file, or return None if it does not exist."""
        file_system, path = (self / name)._resolve()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: dict[str, Any]) -> None:
        """Write a new JSON file atomically, so readers never see a partial write."""
        file_system, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, (self / name)._resolve()[1]):
            raise OSError(f"Could not write {name} in {self.path}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder:
    """A new, randomly named folder that is deleted on ``close`` or when the application exits."""

    def __init__(self, parent: Folder) -> None:
        self.folder = parent / f"chicane-{uuid.uuid4().hex}"
        self._file_system, self._created = self.folder._resolve()
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def close(self) -> None:
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


class RollingCheckpoints:
    """RDD checkpoints for an iterative algorithm. Each is deleted once the next is written."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: tuple[Any, Any] | None = None

    def add(self, rdd: RDD) -> None:
        """Checkpoint an RDD that is not yet computed. Earlier RDDs must not be read afterwards."""
        if rdd.isCheckpointed():
            raise ValueError("The state has a checkpoint already")
        rdd.checkpoint()
        rdd.count()
        self.close()
        self._written = Folder(self._spark, rdd.getCheckpointFile())._resolve()

    def close(self) -> None:
        if self._written:
            file_system, checkpoint_path = self._written
            file_system.delete(checkpoint_path, True)
        self._written = None


@dataclass(frozen=True)
class Version:
    """A numbered output subfolder, visible to readers only once its commit file exists.

    Writes append new versions and never overwrite existing ones, so a job that fails partway
    leaves the previous state readable.
    """

    number: int
    folder: Folder

    def commit(self, **metadata: Any) -> None:
        self.folder.write_json(COMMIT_DOCUMENT, metadata)


class Versions:
    """An output's version history. Lists the folder once, then probes by version number."""

    def __init__(self, output: Folder) -> None:
        self._output = output
        name_parts = (name.partition("=") for name in output.subfolders())
        numbers = (
            int(value)
            for key, _, value in name_parts
            if key == VERSION_COLUMN and value.isdigit()
        )
        self._highest = max(numbers, default=0)

    def next(self) -> Version:
        """Return the next version not used by any earlier write, committed or not."""
        while self._version(self._highest + 1).folder.exists():
            self._highest += 1
        return self._version(self._highest + 1)

    def committed(self) -> Iterator[tuple[Version, dict[str, Any]]]:
        """Yield committed versions with their commit metadata, newest first.

        A version with ``since`` in its metadata supersedes earlier versions from that number on.
        """
        number = self.next().number
        while (number := number - 1) > 0:
            version = self._version(number)
            if (metadata := version.folder.read_json(COMMIT_DOCUMENT)) is not None:
                yield version, metadata
                number = metadata.get("since", number)

    def _version(self, number: int) -> Version:
        return Version(number, self._output / f"{VERSION_COLUMN}={number}")


def get_next_version(output: Folder) -> Version:
    return Versions(output).next()


def iter_committed_versions(output: Folder) -> Iterator[tuple[Version, dict[str, Any]]]:
    return Versions(output).committed()
