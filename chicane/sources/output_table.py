"""Versioned output tables that a rerun or a restarted job can update safely."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chicane.operators.frames import lookup_join, union_by_name
from chicane.sources.folders import VERSION_COLUMN, Folder, Version, Versions

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

MERGED_WRITES = 8
N_BUCKETS = 64
BUCKET_COLUMN = "key_bucket"

type Write = tuple[Version, dict[str, Any]]


@dataclass(frozen=True)
class OutputTable:
    """A merge-on-read table of plain Parquet, JSON or CSV files, with one subfolder per write.

    Each write stores only its own rows and never modifies existing files; ``read`` filters out
    superseded rows. Every write reads back and returns the rows it stored. Concurrent writers are
    not supported. The ``bucket_by`` columns must be part of every upsert and lookup key.
    """

    folder: Folder
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    bucket_by: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "OutputTable":
        """Open an existing table with the partitioning and format it was written with."""
        folder = Folder(spark, path)
        _, metadata = cls(folder)._current_writes()[0]
        layout = (
            metadata["partition_by"],
            metadata["file_format"],
            metadata.get("bucket_by", ()),
        )
        return cls(folder, *layout)

    def exists(self) -> bool:
        return any(self._versions.committed())

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        return self._add(rows, whole=True)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows. Replaying the last ``batch_id``, as a restarted stream does, is a no-op."""
        _, metadata = next(self._versions.committed(), (None, {}))
        if batch_id is not None and metadata.get("batch_id") == batch_id:
            return rows
        return self._add(rows, batch_id=batch_id)

    def replace(
        self, rows: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same keys.

        Pass ``scope`` to list the keys to replace explicitly; those with no new rows are deleted.
        """
        if not self.exists():
            return self.write(rows)
        replaced_keys = None if scope is None else scope.select(*keys).distinct()
        return self._add(rows, replaced_keys, keys=list(keys), scoped=scope is not None)

    def replace_partitions(
        self, rows: DataFrame, column: str, values: Sequence[Any]
    ) -> DataFrame:
        """Overwrite the given partitions. Their old files are pruned from later reads."""
        return self._add(rows, partitions={column: list(values)})

    def read(self, skip_corrupt_files: bool = False) -> DataFrame:
        """Read the current snapshot. Columns missing from a write are null in its rows."""
        return self._resolved(self._current_writes(), F.lit(True), skip_corrupt_files)

    def read_matching(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the current rows whose non-null keys occur in ``lookup_df``.

        Other buckets are pruned, and each key's min/max range is pushed down to the scan.
        """
        lookup_df = lookup_df.select(*keys)
        range_exprs = (F.array(F.min(key), F.max(key)) for key in keys)
        buckets, *ranges = lookup_df.select(
            F.collect_set(self._bucket()), *range_exprs
        ).first()
        rows = self._resolved(
            self._current_writes(), F.col(BUCKET_COLUMN).isin(buckets)
        )
        for key, (low, high) in zip(keys, ranges):
            rows = rows.where(F.col(key).between(low, high))
        return lookup_join(rows, lookup_df.distinct(), keys, "left_semi")

    def merge_recent(self) -> None:
        """Compact the latest writes whenever ``MERGED_WRITES`` of them share a compaction level.

        This keeps read and write amplification logarithmic in the number of writes.
        """
        while self.exists():
            writes = self._current_writes()
            recent = list(
                takewhile(
                    lambda write: _get_compaction_level(write)
                    <= _get_compaction_level(writes[0]),
                    writes,
                )
            )
            key_sets = _get_upsert_key_sets(recent)
            has_incompatible_writes = len(key_sets) > 1 or any(
                "partitions" in metadata for _, metadata in recent
            )
            if len(recent) < MERGED_WRITES or has_incompatible_writes:
                return
            commit_metadata = {
                "tier": _get_compaction_level(recent[0]) + 1,
                "batch_id": recent[0][1].get("batch_id"),
                "since": recent[-1][1].get("since", recent[-1][0].number),
                "whole": len(recent) == len(writes),
            }
            replaced_keys = None
            if key_sets and not commit_metadata["whole"]:
                commit_metadata |= {"keys": key_sets[0], "scoped": True}
                stored_rows = self._stored(recent, F.lit(True))
                replaced_keys = self._replacements(
                    stored_rows, key_sets[0], recent, F.lit(True)
                )
                replaced_keys = replaced_keys.drop("replaced_in")
            self._add(
                self._bucketed(self._resolved(recent, F.lit(True))),
                replaced_keys,
                **commit_metadata,
            )

    def compact(self) -> list[str]:
        """Rewrite the current snapshot as one version and return the obsolete folder paths."""
        writes = self._current_writes()
        commit_metadata = {
            "tier": max(map(_get_compaction_level, writes)) + 1,
            "batch_id": writes[0][1].get("batch_id"),
        }
        obsolete_folders = [
            name for name in self.folder.subfolders() if name.startswith(VERSION_COLUMN)
        ]
        self._add(self._bucketed(self.read()), whole=True, **commit_metadata)
        return [(self.folder / name).path for name in obsolete_folders]

    @cached_property
    def _versions(self) -> Versions:
        return Versions(self.folder)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(F.concat_ws(":", *self.bucket_by)), F.lit(N_BUCKETS))

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return rows.hint("rebalance", *self.partition_by)
        return rows.withColumn(BUCKET_COLUMN, self._bucket()).hint(
            "rebalance", BUCKET_COLUMN
        )

    def _add(
        self, rows: DataFrame, replaced_keys: DataFrame | None = None, **metadata: Any
    ) -> DataFrame:
        version = self._versions.next()
        partition_columns = [
            name for name in (*self.partition_by, BUCKET_COLUMN) if name in rows.columns
        ]
        writer = rows.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        writer.partitionBy(*partition_columns).save(version.folder.path)
        if replaced_keys is not None:
            metadata_columns = {
                VERSION_COLUMN: F.lit(version.number),
                BUCKET_COLUMN: self._bucket(),
            }
            sorted_keys = replaced_keys.withColumns(
                metadata_columns
            ).sortWithinPartitions(BUCKET_COLUMN)
            sorted_keys.write.parquet(self._scope_path(version))
        layout = {
            name: getattr(self, name)
            for name in ("partition_by", "file_format", "bucket_by")
        }
        version.commit(**metadata, **layout, schema=rows.schema.jsonValue())
        return self._scan([version], rows.schema).drop(VERSION_COLUMN)

    def _stored(
        self, writes: list[Write], buckets: Column, skip_corrupt_files: bool = False
    ) -> DataFrame:
        """Read all rows of ``writes`` with their version. Only compacted writes are bucketed."""
        scans = (
            self._scan(versions, schema, skip_corrupt_files)
            for schema, versions in _group_versions_by_schema(writes).items()
        )
        return union_by_name(
            (
                rows.where(buckets).drop(BUCKET_COLUMN)
                if BUCKET_COLUMN in rows.columns
                else rows
            )
            for rows in scans
        )

    def _resolved(
        self, writes: list[Write], buckets: Column, skip_corrupt_files: bool = False
    ) -> DataFrame:
        """Read the rows of ``writes``, excluding those superseded by a newer write in the list."""
        rows = self._stored(writes, buckets, skip_corrupt_files)
        for version, metadata in writes:
            for column, values in metadata.get("partitions", {}).items():
                is_newer = F.col(VERSION_COLUMN) >= version.number
                rows = rows.where(
                    is_newer | ~F.col(column).isin(values) | F.isnull(column)
                )
        replacements = [
            self._replacements(rows, keys, writes, buckets)
            for keys in _get_upsert_key_sets(writes)
        ]
        return reduce(_drop_superseded_rows, replacements, rows).drop(VERSION_COLUMN)

    def _current_writes(self) -> list[Write]:
        """Return the last full overwrite and all later writes, newest first."""
        writes = []
        for version, metadata in self._versions.committed():
            writes.append((version, metadata))
            if metadata.get("whole"):
                break
        if not writes:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}")
        return writes

    def _scan(
        self,
        versions: list[Version],
        schema: StructType,
        skip_corrupt_files: bool = False,
    ) -> DataFrame:
        rows = self.folder.spark.read.load(
            [version.folder.path for version in versions],
            format=self.file_format,
            schema=StructType(list(schema.fields)).add(VERSION_COLUMN, "integer"),
            basePath=self.folder.path,
            ignoreCorruptFiles=skip_corrupt_files,
            **FORMAT_OPTIONS[self.file_format],
        )
        return rows.select(*schema.names, VERSION_COLUMN)

    def _replacements(
        self, rows: DataFrame, keys: list[str], writes: list[Write], buckets: Column
    ) -> DataFrame:
        """Return each replaced key with the latest version that replaced it."""
        writes = [
            (version, metadata)
            for version, metadata in writes
            if metadata.get("keys") == keys
        ]
        stored_keys = rows.select(*keys, VERSION_COLUMN)
        unscoped_versions = [
            version.number for version, metadata in writes if not metadata["scoped"]
        ]
        scope_paths = [
            self._scope_path(version)
            for version, metadata in writes
            if metadata["scoped"]
        ]
        key_dfs = (
            [stored_keys.where(F.col(VERSION_COLUMN).isin(unscoped_versions))]
            if unscoped_versions
            else []
        )
        if scope_paths:
            schema = StructType(list(stored_keys.schema)).add(BUCKET_COLUMN, "integer")
            scoped_keys = self.folder.spark.read.schema(schema).parquet(*scope_paths)
            key_dfs.append(scoped_keys.where(buckets | F.isnull(BUCKET_COLUMN)))
        return (
            union_by_name(key_dfs)
            .groupBy(keys)
            .agg(F.max(VERSION_COLUMN).alias("replaced_in"))
        )

    def _scope_path(self, version: Version) -> str:
        return (self.folder / "replaced_keys" / str(version.number)).path


def _get_compaction_level(write: Write) -> int:
    """Return how many times the rows of a write have been compacted."""
    return write[1].get("tier", 0)


def _get_upsert_key_sets(writes: list[Write]) -> list[list[str]]:
    return [
        list(keys)
        for keys in {
            tuple(metadata["keys"]) for _, metadata in writes if "keys" in metadata
        }
    ]


def _group_versions_by_schema(writes: list[Write]) -> dict[StructType, list[Version]]:
    versions = defaultdict(list)
    for version, metadata in writes:
        versions[StructType.fromJson(metadata["schema"]).toNullable()].append(version)
    return versions


def _drop_superseded_rows(rows: DataFrame, replacements: DataFrame) -> DataFrame:
    keys = replacements.drop("replaced_in").columns
    joined = lookup_join(rows, replacements, keys, "left")
    return joined.where(f"{VERSION_COLUMN} >= coalesce(replaced_in, 0)").drop(
        "replaced_in"
    )
