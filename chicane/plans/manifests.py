"""Jobs that write the season manifest and the global manifest of all exported folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chicane.keys import QUALIFYING, RACE
from chicane.operators.catalog import season_coverage
from chicane.runtime import materialize
from chicane.sources.folders import Folder
from chicane.sources.manifest_files import get_manifest_files, parse_manifest_records
from chicane.sources.output_table import OutputTable


def audit_seasons(
    calendar: DataFrame,
    manifest: DataFrame,
    target: str,
    seasons: Sequence[int] | None = None,
    session_codes: Sequence[str] = (QUALIFYING, RACE),
) -> DataFrame:
    """Write and return ``season_manifest``, the data coverage of every scheduled session."""
    table = OutputTable(Folder(calendar.sparkSession, target) / "season_manifest")
    return table.write(season_coverage(calendar, manifest, seasons, session_codes))


def stitch_manifests(raw_files: DataFrame, target: str) -> DataFrame:
    """Write and return ``global_manifest``. Invalid files are recorded in ``skipped_files``."""
    folder = Folder(raw_files.sparkSession, target)
    files = materialize(get_manifest_files(raw_files))
    skipped_files = files.where("problem IS NOT NULL")
    OutputTable(folder / "skipped_files").write(
        skipped_files.select("file_id", "series_id", "file_path", "problem")
    )
    return OutputTable(folder / "global_manifest").write(parse_manifest_records(files))
