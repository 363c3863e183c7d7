"""Ingest exported session files into typed landing tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.keys import EVENT_KEY, SESSION_KEY, TABLE_KINDS
from chicane.operators.catalog import SESSION_TABLE_KEY
from chicane.runtime import run_concurrently, materialized
from chicane.sources import csv_files, session_files
from chicane.sources.folders import Folder
from chicane.sources.listed_files import read_listed_files
from chicane.sources.output_table import OutputTable
from chicane.sources.timing import TimingFrames

_OUTCOME_COLUMNS = ["outcome", "n_rows", "n_broken"]
CATALOGUE_COLUMNS = ["file_id", *SESSION_TABLE_KEY, *_OUTCOME_COLUMNS]


class LandingArea:
    """Typed ``results``, ``laps`` and ``weather`` tables, plus catalogue and quarantine tables.

    Each session's rows come from the latest version of its file received so far.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self.tables = {
            kind: OutputTable(folder / kind, ["season"]) for kind in TABLE_KINDS
        }
        self.broken_lines = OutputTable(folder / "quarantine" / "lines")
        self.refused_files = OutputTable(folder / "quarantine" / "files")
        self._catalogue = OutputTable(folder / "catalogue", bucket_by=EVENT_KEY)
        audit_tables = [self.broken_lines, self.refused_files, self._catalogue]
        self.all_tables = [*self.tables.values(), *audit_tables]

    def land(self, raw_files: DataFrame) -> None:
        """Ingest the session files in ``raw_files``, replacing their older versions.

        A newer file deletes the older version's rows even if the newer file is rejected. The
        catalogue is written last, so retrying the same call completes an interrupted run.
        """
        self._store(self._without_outdated(session_files.get_session_files(raw_files)))

    def land_listed(self, manifest: DataFrame, root: str) -> DataFrame:
        """Ingest the files listed in ``manifest`` and return the outcome for each.

        Files are versioned with the current timestamp. A missing or rejected file leaves its
        session with no rows.
        """
        files = read_listed_files(manifest, root).withColumn(
            "modified_at", F.current_timestamp()
        )
        outcomes = self._store(files, "n_lines")
        return outcomes.select(
            *SESSION_TABLE_KEY, "n_lines", "file_path", *_OUTCOME_COLUMNS
        )

    def catalogue(self) -> DataFrame:
        """Return the outcome, record count and malformed line count of each session file."""
        return self._catalogue.read().select(CATALOGUE_COLUMNS)

    def manifest(self) -> DataFrame:
        """Return the accepted files as session manifest rows."""
        return session_files.filter_accepted_files(self._catalogue.read()).selectExpr(
            "file_id AS manifest_id",
            *SESSION_TABLE_KEY,
            "n_rows AS declared_rows",
            "file_path",
        )

    def timing(self) -> TimingFrames:
        """Return the landing tables as input for the feature build."""
        results, laps, weather = (self.tables[kind].read() for kind in TABLE_KINDS)
        return TimingFrames(
            self.manifest(),
            results.withColumn("result_id", F.xxhash64("file_id", "line_no")),
            laps.withColumnRenamed("line_no", "lap_id"),
            weather,
        )

    def _store(self, incoming_files: DataFrame, *extra_columns: str) -> DataFrame:
        with materialized(session_files.with_line_counts(incoming_files)) as files:
            writes = [
                partial(self._replace_records, files, kind) for kind in TABLE_KINDS
            ]
            run_concurrently(
                files.sparkSession, [*writes, partial(self._quarantine, files)]
            )
            entries = files.select(
                *CATALOGUE_COLUMNS, "file_path", "modified_at", *extra_columns
            )
            return self._catalogue.replace(entries, SESSION_TABLE_KEY)

    def _without_outdated(self, files: DataFrame) -> DataFrame:
        if not self._catalogue.exists():
            return files
        version = "struct(modified_at, file_id)"
        entries = self._catalogue.read_matching(files, SESSION_TABLE_KEY)
        known_versions = entries.selectExpr(
            *SESSION_TABLE_KEY, f"{version} AS known_version"
        )
        joined_df = files.join(known_versions, SESSION_TABLE_KEY, "left")
        return joined_df.where(f"({version} < known_version) IS NOT TRUE").drop(
            "known_version"
        )

    def _replace_records(self, files: DataFrame, kind: str) -> None:
        table_files = files.where(F.col("table_kind") == kind)
        self.tables[kind].replace(
            session_files.parse_typed_records(table_files, kind),
            SESSION_KEY,
            table_files,
        )

    def _quarantine(self, files: DataFrame) -> None:
        id_columns = ["file_id", *SESSION_TABLE_KEY]
        malformed_df = csv_files.broken_lines(files.where("n_broken > 0"), id_columns)
        rejected_df = files.where("outcome != 'landed'").select(
            *id_columns, "outcome", "header", "lines"
        )
        self.broken_lines.replace(malformed_df, SESSION_TABLE_KEY, scope=files)
        self.refused_files.replace(rejected_df, SESSION_TABLE_KEY, scope=files)


def land_session_files(raw_files: DataFrame, target: str) -> DataFrame:
    """Ingest session files into the landing area at ``target`` and return its catalogue."""
    landing_area = LandingArea(raw_files.sparkSession, target)
    landing_area.land(raw_files)
    return landing_area.catalogue()
