"""Copy session files to the processed layer, keeping only the columns used downstream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.keys import TABLE_KINDS
from chicane.runtime import run_concurrently, materialize
from chicane.sources import csv_files
from chicane.sources.csv_files import CsvColumn
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable
from chicane.sources.session_files import (
    FILE_COLUMNS,
    FILE_KEY,
    filter_accepted_files,
    get_session_files,
)

# Headers to select for each table kind, in output order. Weather files keep all their columns.
SELECTED_HEADERS = {
    "results": [
        "Abbreviation",
        "DriverNumber",
        "TeamId",
        "Position",
        "ClassifiedPosition",
        "GridPosition",
        "Q1",
        "Q2",
        "Q3",
        "RaceTime",
        "Status",
        "Points",
        "Laps",
    ],
    "laps": [
        "Time",
        "DriverNumber",
        "LapNumber",
        "LapTime",
        "Stint",
        "Sector1Time",
        "Sector2Time",
        "Sector3Time",
        "SpeedI1",
        "SpeedI2",
        "SpeedFL",
        "SpeedST",
        "IsPersonalBest",
        "Compound",
        "TyreLife",
        "FreshTyre",
        "LapStartTime",
        "TrackStatus",
        "Position",
        "Deleted",
    ],
}
# Older results files use the header "Time" for the race time.
_LEGACY_HEADERS = {"RaceTime": ["Time"]}

_SELECTED_COLUMNS = {
    kind: [
        CsvColumn(name, [name, *_LEGACY_HEADERS.get(name, [])], F.col)
        for name in headers
    ]
    for kind, headers in SELECTED_HEADERS.items()
}


def select_session_columns(raw_files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the selected columns as raw strings to one table per kind in ``output_dir``.

    Returns the ``column_report`` table: each file's kept columns, missing columns and record count.
    """
    folder = Folder(raw_files_df.sparkSession, output_dir)
    files_df = materialize(filter_accepted_files(get_session_files(raw_files_df)))

    def write_table(kind: str) -> None:
        OutputTable(folder / kind).write(_read_selected_columns(files_df, kind))

    run_concurrently(folder.spark, (partial(write_table, kind) for kind in TABLE_KINDS))
    return OutputTable(folder / "column_report").write(_build_column_report(files_df))


def _read_selected_columns(files_df: DataFrame, kind: str) -> DataFrame:
    files_df = filter_accepted_files(files_df, kind)
    if kind not in _SELECTED_COLUMNS:
        return _read_weather_columns(files_df)
    return csv_files.read_columns(files_df, _SELECTED_COLUMNS[kind], FILE_KEY)


def _read_weather_columns(files_df: DataFrame) -> DataFrame:
    """Read known headers as columns, and unknown or duplicate ones into ``other_fields``."""
    known_headers = [column.headers[0] for column in FILE_COLUMNS["weather"]]
    known_exprs = (
        f"get(fields, int(array_position(header, '{name}')) - 1) AS {name}"
        for name in known_headers
    )
    other_fields_sql = f"""filter(
        zip_with(header, fields, (name, value) -> struct(name, value)),
        (cell, i) -> cell.name NOT IN {tuple(known_headers)} OR array_position(header, cell.name) <= i)"""
    records_df = csv_files.parse_records(files_df, [*FILE_KEY, "header"])
    return records_df.selectExpr(
        *FILE_KEY, "line_no", *known_exprs, f"{other_fields_sql} AS other_fields"
    )


def _build_column_report(files_df: DataFrame) -> DataFrame:
    kept_expr = F.col("header")
    missing_expr = F.array()
    for kind, columns in _SELECTED_COLUMNS.items():
        name_exprs = (
            f"if({column.is_present_sql()}, '{column.name}', NULL)"
            for column in columns
        )
        present_headers = F.expr(f"array_compact(array({', '.join(name_exprs)}))")
        is_kind = F.col("table_kind") == kind
        kept_expr = F.when(is_kind, present_headers).otherwise(kept_expr)
        missing_headers = F.array_except(F.lit(SELECTED_HEADERS[kind]), present_headers)
        missing_expr = F.when(is_kind, missing_headers).otherwise(missing_expr)
    return files_df.select(
        *FILE_KEY,
        "table_kind",
        kept_expr.alias("kept_columns"),
        missing_expr.alias("missing_columns"),
        csv_files.record_count().alias("n_rows"),
    )
