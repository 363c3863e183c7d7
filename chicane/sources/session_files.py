"""Validate and parse the results, laps and weather files exported for each session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.durations import duration_micros
from chicane.functions.text import flag, number, whole_number
from chicane.keys import MISSING_COLUMNS_COL, SESSION_KEY
from chicane.sources import csv_files
from chicane.sources.csv_files import CsvColumn

SESSION_PATH_PATTERN = (
    r"^data/raw/(\d{4})_([1-9]\d?)_([A-Z0-9]+)/(results|laps|weather)\.csv\z"
)
FILE_KEY = ["file_id", *SESSION_KEY]

_RESULT_DRIVER_COLUMN = CsvColumn("abbreviation", ["Abbreviation"])
_LAP_DRIVER_COLUMNS = [
    CsvColumn("driver", ["Abbreviation", "Driver"], any_case=True),
    CsvColumn("driver_number", ["DriverNumber"], whole_number, any_case=True),
]

# Typed columns for each table kind, with their header names in the exported CSV.
FILE_COLUMNS = {
    "results": [
        _RESULT_DRIVER_COLUMN,
        CsvColumn("driver_number", ["DriverNumber"], whole_number),
        CsvColumn("team_id", ["TeamId"]),
        CsvColumn("finish_order", ["Position"], number),
        CsvColumn("finish_pos", ["ClassifiedPosition", "Position"], number),
        CsvColumn("grid_position", ["GridPosition"], number),
        CsvColumn("q1_us", ["Q1"], duration_micros),
        CsvColumn("q2_us", ["Q2"], duration_micros),
        CsvColumn("q3_us", ["Q3"], duration_micros),
        CsvColumn("race_time_us", ["RaceTime", "Time"], duration_micros),
        CsvColumn("status", ["Status"]),
        CsvColumn("points", ["Points"], number),
        CsvColumn("laps_completed", ["Laps"], number),
    ],
    "laps": [
        *_LAP_DRIVER_COLUMNS,
        CsvColumn("session_time_us", ["Time"], duration_micros),
        CsvColumn("lap_start_time_us", ["LapStartTime"], duration_micros),
        CsvColumn("lap_time_us", ["LapTime"], duration_micros),
        CsvColumn("sector1_time_us", ["Sector1Time"], duration_micros),
        CsvColumn("sector2_time_us", ["Sector2Time"], duration_micros),
        CsvColumn("sector3_time_us", ["Sector3Time"], duration_micros),
        CsvColumn("lap_number", ["LapNumber"], number),
        CsvColumn("speed_i1", ["SpeedI1"], number),
        CsvColumn("speed_i2", ["SpeedI2"], number),
        CsvColumn("speed_fl", ["SpeedFL"], number),
        CsvColumn("speed_st", ["SpeedST"], number),
        CsvColumn("stint", ["Stint"], number),
        CsvColumn("tyre_life", ["TyreLife"], number),
        CsvColumn("track_status", ["TrackStatus"], number),
        CsvColumn("track_position", ["Position"], number),
        CsvColumn("compound", ["Compound"]),
        CsvColumn("fresh_tyre", ["FreshTyre"], flag),
        CsvColumn("is_personal_best", ["IsPersonalBest"], flag),
        CsvColumn("deleted", ["Deleted"], flag),
    ],
    "weather": [
        CsvColumn("session_time_us", ["Time"], duration_micros),
        CsvColumn("air_temp", ["AirTemp"], number),
        CsvColumn("track_temp", ["TrackTemp"], number),
        CsvColumn("humidity", ["Humidity"], number),
        CsvColumn("pressure", ["Pressure"], number),
        CsvColumn("wind_speed", ["WindSpeed"], number),
        CsvColumn("wind_direction", ["WindDirection"], number),
        CsvColumn("rainfall", ["Rainfall"], flag),
    ],
}

# A file is accepted if its header has any of these columns.
_REQUIRED_COLUMNS = {
    "results": [_RESULT_DRIVER_COLUMN],
    "laps": _LAP_DRIVER_COLUMNS,
    "weather": FILE_COLUMNS["weather"],
}


def get_session_files(raw_files: DataFrame, table_kind: str | None = None) -> DataFrame:
    """Return the latest session files with their lines, session, table kind and ``outcome``."""
    if table_kind is not None:
        raw_files = raw_files.where(F.col("file_path").endswith(f"/{table_kind}.csv"))
    season, round_no, session_code, kind = (
        F.regexp_extract("file_path", SESSION_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    files = csv_files.get_latest_files(raw_files, SESSION_PATH_PATTERN).withColumns(
        {
            "season": season.try_cast("int"),
            "round_no": round_no.try_cast("int"),
            "session_code": session_code,
            "table_kind": kind,
        }
    )
    return with_validation_outcome(files, table_kind)


def with_validation_outcome(
    files: DataFrame, table_kind: str | None = None
) -> DataFrame:
    """Split files of a known ``table_kind`` into lines and validate their headers.

    ``outcome`` is ``unreadable`` if there is no header, ``rejected`` if the header has none of the
    required columns for its table kind, and ``landed`` otherwise.
    """
    outcome = F.when(F.isnull("header"), "unreadable")
    for kind, required_columns in _REQUIRED_COLUMNS.items():
        if table_kind in (kind, None):
            is_accepted = (F.col("table_kind") == kind) & csv_files.has_any_column(
                required_columns
            )
            outcome = outcome.when(is_accepted, "landed")
    return csv_files.split_header_and_lines(files).withColumn(
        "outcome", outcome.otherwise("rejected")
    )


def filter_accepted_files(files: DataFrame, table_kind: str | None = None) -> DataFrame:
    """Return the session files that passed validation, optionally for a single table kind."""
    files = files.where(F.col("outcome") == "landed")
    return (
        files if table_kind is None else files.where(F.col("table_kind") == table_kind)
    )


def parse_typed_records(files: DataFrame, table_kind: str) -> DataFrame:
    """Parse the accepted session files of one table kind into records typed like the live feeds.

    ``MISSING_COLUMNS_COL`` identifies the nulls caused by columns missing from the source file.
    """
    columns = FILE_COLUMNS[table_kind]
    accepted_files = filter_accepted_files(files, table_kind).withColumn(
        MISSING_COLUMNS_COL, csv_files.absent_columns(columns)
    )
    return csv_files.read_columns(
        accepted_files, columns, [*FILE_KEY, MISSING_COLUMNS_COL]
    )


def with_line_counts(files: DataFrame) -> DataFrame:
    """Add valid (``n_rows``) and malformed (``n_broken``) line counts to session files.

    Both are 0 for files that failed validation.
    """
    is_accepted = F.col("outcome") == "landed"
    with_row_counts = files.withColumn(
        "n_rows", F.when(is_accepted, csv_files.record_count()).otherwise(0)
    )
    n_malformed = F.when(
        is_accepted, F.array_size("lines") - F.col("n_rows")
    ).otherwise(0)
    return with_row_counts.withColumn("n_broken", n_malformed)
