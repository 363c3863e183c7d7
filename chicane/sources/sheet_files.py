"""Read entry sheet CSV files, which hold the qualifying results for upcoming races."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.functions.durations import clock_seconds
from chicane.functions.text import number
from chicane.keys import EVENT_CODE_KEY
from chicane.operators.entry_sheets import with_best_qualifying_time
from chicane.sources import csv_files
from chicane.sources.csv_files import CsvColumn

SHEET_PATH_PATTERN = r"^data/inference/(\d+_\d+)\.csv\z"

# Each column lists its standard header name first, then the official timing sheet's name.
SHEET_COLUMNS = [
    CsvColumn("grid_pos", ["grid_pos", "POS"], number),
    CsvColumn("driver_number", ["driver_number", "NO"], number),
    CsvColumn("driver", ["driver", "DRIVER"]),
    CsvColumn("team", ["team", "TEAM"]),
    CsvColumn("abbreviation", ["Abbreviation"], default="missing"),
    CsvColumn("quali_laps", ["quali_laps", "LAPS"], number),
    CsvColumn("q1_s", ["Q1"], clock_seconds),
    CsvColumn("q2_s", ["Q2"], clock_seconds),
    CsvColumn("q3_s", ["Q3"], clock_seconds),
]


def read_sheet_files(raw_files: DataFrame) -> DataFrame:
    """Parse the latest sheet files into normalised entries, taking the event code from the path."""
    files = csv_files.get_latest_files(raw_files, SHEET_PATH_PATTERN)
    return _parse_entries(files, F.regexp_extract("file_path", SHEET_PATH_PATTERN, 1))


def read_sheet(
    spark: SparkSession, path: str, series_id: int, event_code: str
) -> DataFrame:
    """Read a single CSV file at any path as normalised entries for the given event."""
    return _parse_entries(
        csv_files.scan_folder(spark, path, series_id), F.lit(event_code)
    )


def _parse_entries(files: DataFrame, event_code: Column) -> DataFrame:
    files = csv_files.split_header_and_lines(files.withColumn("event_code", event_code))
    sheets = csv_files.drop_malformed_lines(
        files.where(csv_files.has_any_column(SHEET_COLUMNS))
    )
    entries = csv_files.read_columns(
        sheets, SHEET_COLUMNS, ["file_id", *EVENT_CODE_KEY]
    )
    # Assign consecutive IDs within each file so that score ties are broken by sheet order.
    entry_id = F.shiftright(F.xxhash64("file_id"), 1) + F.col("line_no")
    entries_with_ids = with_best_qualifying_time(entries).withColumn(
        "entry_id", entry_id
    )
    return entries_with_ids.withColumnRenamed("line_no", "record_no")
