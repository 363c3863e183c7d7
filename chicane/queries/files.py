"""Queries over exported CSV files and the session catalog."""

from pyspark.sql import DataFrame, SparkSession

from chicane.functions.durations import convert_micros_to_seconds
from chicane.keys import MISSING_COLUMNS_COL
from chicane.operators import catalog
from chicane.operators.features import build_features
from chicane.plans import column_selection, file_processing, landing, manifests
from chicane.runtime import scratch_folder
from chicane.sources import session_files, sheet_files
from chicane.sources.tables import RACE_CALENDAR, RAW_FILES, SESSION_MANIFEST
from chicane.sources.timing import TimingFolder


def land_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all session files into typed tables and return the file catalog."""
    return landing.land_session_files(
        RAW_FILES.read(spark, data_dir), scratch_folder(spark).path
    )


def features_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for events that exist only as exported files."""
    landing_area = landing.LandingArea(spark, scratch_folder(spark).path)
    landing_area.land(RAW_FILES.read(spark, data_dir))
    return build_features(landing_area.timing()).drop("result_id")


def select_session_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the selected columns of each session file and report the kept and missing columns."""
    raw_files = RAW_FILES.read(spark, data_dir)
    return column_selection.select_session_columns(
        raw_files, scratch_folder(spark).path
    )


def process_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns, impute missing values and return an imputation report per file and column."""
    raw_files = RAW_FILES.read(spark, data_dir)
    return file_processing.process_session_files(raw_files, scratch_folder(spark).path)


def read_lap_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all lap files into typed records, regardless of column order."""
    return _load_typed_records(spark, data_dir, "laps")


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all weather files into typed records, regardless of column order."""
    return _load_typed_records(spark, data_dir, "weather")


def read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all result files, resolving the position and time columns from each file's header."""
    return _load_typed_records(spark, data_dir, "results").selectExpr(
        *session_files.FILE_KEY,
        "abbreviation",
        "driver_number",
        "team_id AS team",
        "grid_position AS grid_pos",
        "finish_pos",
        "status",
        "points",
        "laps_completed",
        "q1_s",
        "q2_s",
        "q3_s",
        "race_time_s",
    )


def read_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all entry sheet files, in either header format, into one DataFrame."""
    entries = sheet_files.read_sheet_files(RAW_FILES.read(spark, data_dir))
    return entries.drop("entry_id", "record_no")


def stitch_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the per-directory manifest files into one global manifest."""
    return manifests.stitch_manifests(
        RAW_FILES.read(spark, data_dir), scratch_folder(spark).path
    )


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored tables per scheduled qualifying and race session, flagging missing sessions."""
    calendar = RACE_CALENDAR.read(spark, data_dir)
    manifest = SESSION_MANIFEST.read(spark, data_dir)
    return manifests.audit_seasons(calendar, manifest, scratch_folder(spark).path)


def event_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five input paths for each event that has race results."""
    return catalog.get_event_input_paths(SESSION_MANIFEST.read(spark, data_dir))


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manifest and actual row counts and return a status for each session table."""
    timing = TimingFolder(spark, data_dir)
    stored_tables = {
        "results": timing.results,
        "laps": timing.laps,
        "weather": timing.weather,
    }
    return catalog.reconcile_manifest(timing.manifest, stored_tables)


def _load_typed_records(
    spark: SparkSession, data_dir: str, table_kind: str
) -> DataFrame:
    files = session_files.get_session_files(RAW_FILES.read(spark, data_dir), table_kind)
    return convert_micros_to_seconds(
        session_files.parse_typed_records(files, table_kind).drop(
            "line_no", MISSING_COLUMNS_COL
        )
    )
