"""Parse the small ``manifest.csv`` files that list the contents of an exported folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.text import forward_slashes, whole_number
from chicane.sources import csv_files
from chicane.sources.csv_files import CsvColumn

MANIFEST_PATH_PATTERN = r"/manifest\.csv\z"

# Manifest columns and their CSV header names. All are required.
MANIFEST_COLUMNS = [
    CsvColumn("season", ["year"], lambda name: whole_number(name).cast("int")),
    CsvColumn("round_no", ["round"], lambda name: whole_number(name).cast("int")),
    CsvColumn("session_code", ["session"]),
    CsvColumn("table_kind", ["table"]),
    CsvColumn("declared_rows", ["rows"], whole_number),
    CsvColumn("file_path", ["path"]),
]


def get_manifest_files(raw_files: DataFrame) -> DataFrame:
    """Return the latest manifest files at any folder depth, with ``problem`` set if invalid."""
    files = csv_files.split_header_and_lines(
        csv_files.get_latest_files(raw_files, MANIFEST_PATH_PATTERN)
    )
    validation_error = F.when(F.isnull("header"), "unreadable").when(
        ~csv_files.has_all_columns(MANIFEST_COLUMNS), "incomplete header"
    )
    return files.withColumn("problem", validation_error)


def parse_manifest_records(files: DataFrame) -> DataFrame:
    """Parse the valid files from ``get_manifest_files``, keeping duplicates and error records."""
    valid_files = files.where(F.isnull("problem"))
    records = csv_files.read_columns(
        valid_files, MANIFEST_COLUMNS, ["file_id", "series_id"]
    )
    return records.withColumn("file_path", forward_slashes("file_path")).drop("line_no")
