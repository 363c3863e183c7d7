"""Build median-imputed tables from exported session files, via the processed layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.durations import MICROS_PER_SECOND, format_duration
from chicane.functions.text import whole_number
from chicane.operators.frames import aggregate, union_by_name
from chicane.operators.identity import named_by_car
from chicane.operators.imputation import (
    IMPUTATION_COUNT_COLUMNS,
    IMPUTABLE_LAP_COLUMNS,
    IMPUTABLE_RESULT_COLUMNS,
    build_column_imputation_report,
    impute_laps,
    impute_results,
)
from chicane.plans.column_selection import SELECTED_HEADERS, select_session_columns
from chicane.runtime import checkpoint, run_concurrently, materialized
from chicane.sources import csv_files
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable
from chicane.sources.session_files import FILE_COLUMNS, FILE_KEY

_IMPUTABLE_COLUMNS = {
    kind: {
        column.headers[0]: column
        for column in FILE_COLUMNS[kind]
        if column.name in names
    }
    for kind, names in {
        "results": IMPUTABLE_RESULT_COLUMNS,
        "laps": IMPUTABLE_LAP_COLUMNS,
    }.items()
}
_COUNT_COLUMNS = ["n_rows", "n_unnamed", *IMPUTATION_COUNT_COLUMNS]


def process_session_files(raw_files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the selected columns to ``processed``, then write imputed tables to ``filled``.

    Imputed results and laps keep their headers, with times as duration strings, and laps gain the
    driver's ``Abbreviation``. Weather is copied without imputation. Returns the ``fill_report``
    table, with one row per file and imputable column present in that file.
    """
    folder = Folder(raw_files_df.sparkSession, output_dir)
    processed_folder = folder / "processed"
    imputed_folder = folder / "filled"
    column_report_df = select_session_columns(raw_files_df, processed_folder.path)
    results_df, laps_df = (
        _parse_columns(OutputTable(processed_folder / kind).read(), kind)
        for kind in _IMPUTABLE_COLUMNS
    )
    weather_df = OutputTable(processed_folder / "weather").read()
    *report_dfs, _ = run_concurrently(
        folder.spark,
        [
            lambda: _write_imputed_table(
                imputed_folder, "results", results_df, impute_results(results_df)
            ),
            lambda: _write_imputed_table(
                imputed_folder,
                "laps",
                named_by_car(laps_df, results_df),
                impute_laps(laps_df, results_df),
            ),
            partial(
                OutputTable(imputed_folder / "weather", ["season"]).write, weather_df
            ),
        ],
    )
    file_columns_df = union_by_name(
        column_report_df.where(F.col("table_kind") == kind).select(
            *FILE_KEY,
            "table_kind",
            F.explode(F.array_intersect("kept_columns", F.lit(list(headers)))).alias(
                "column_name"
            ),
        )
        for kind, headers in _IMPUTABLE_COLUMNS.items()
    )
    report_df = file_columns_df.join(
        union_by_name(report_dfs), ["file_id", "column_name"], "left"
    )
    report_df = report_df.fillna(0, _COUNT_COLUMNS).select(
        *file_columns_df.columns, *_COUNT_COLUMNS, "filled_sum"
    )
    return OutputTable(folder / "fill_report").write(report_df)


def _parse_columns(raw_df: DataFrame, kind: str) -> DataFrame:
    """Parse the identifier and imputable columns, keeping raw strings in the ``texts`` struct."""
    abbreviation_cols = (
        [csv_files.text("Abbreviation").alias("abbreviation")]
        if kind == "results"
        else []
    )
    return raw_df.select(
        *FILE_KEY,
        "line_no",
        *abbreviation_cols,
        whole_number("DriverNumber").alias("driver_number"),
        *(
            column.parse(header).alias(column.name)
            for header, column in _IMPUTABLE_COLUMNS[kind].items()
        ),
        F.struct(
            *(
                name
                for name in SELECTED_HEADERS[kind]
                if name not in _IMPUTABLE_COLUMNS[kind]
            )
        ).alias("texts"),
    )


def _write_imputed_table(
    folder: Folder, kind: str, source_df: DataFrame, imputed_df: DataFrame
) -> DataFrame:
    """Write imputed rows under their CSV headers, and return statistics per file and header."""
    output_exprs = {header: F.col("texts")[header] for header in SELECTED_HEADERS[kind]}
    sum_exprs = []
    for header, column in _IMPUTABLE_COLUMNS[kind].items():
        is_duration = column.name.endswith("_us")
        output_exprs[header] = (
            format_duration(column.name) if is_duration else F.col(column.name)
        )
        total_sql = f"sum({column.name}) / {MICROS_PER_SECOND if is_duration else 1}"
        sum_exprs.append(
            f"struct('{column.name}' AS column_name, '{header}' AS header, {total_sql} AS total)"
        )
    if kind == "laps":
        output_exprs["Abbreviation"] = F.col("abbreviation")

    with materialized(imputed_df) as materialized_df:
        output_df = materialized_df.select(
            *FILE_KEY,
            "line_no",
            *(expr.alias(name) for name, expr in output_exprs.items()),
        )
        OutputTable(folder / kind, ["season"]).write(output_df)
        totals_df = aggregate(
            materialized_df, ["file_id"], {"sums": f"array({', '.join(sum_exprs)})"}
        )
        stats_df = build_column_imputation_report(source_df, kind, ["file_id"]).join(
            totals_df.select("file_id", F.inline("sums")), ["file_id", "column_name"]
        )
        report_exprs = [
            "file_id",
            "header AS column_name",
            *_COUNT_COLUMNS,
            "total AS filled_sum",
        ]
        return checkpoint(stats_df.selectExpr(*report_exprs))
