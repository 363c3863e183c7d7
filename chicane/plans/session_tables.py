"""Jobs that write cleaned copies of the session tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chicane.functions.durations import convert_micros_to_seconds
from chicane.operators.cleaning import format_duration_columns, parse_laps
from chicane.operators.frames import require_columns
from chicane.operators.identity import COPARTITIONED_JOIN_CONF
from chicane.operators.imputation import (
    build_imputation_report,
    impute_laps,
    impute_results,
)
from chicane.runtime import run_concurrently, planned_with
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable
from chicane.sources.timing import TimingFolder

# Let each task keep one file open per season partition to avoid sorting its rows before writing.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "128"}


def clean_laps(laps: DataFrame) -> DataFrame:
    """Clean raw laps for analysis: convert times to seconds, flags to booleans and NaN to null."""
    return convert_micros_to_seconds(parse_laps(laps.drop("received_at")))


def write_clean_laps(laps: DataFrame, target: str) -> DataFrame:
    """Write and return the typed lap table."""
    with planned_with(laps.sparkSession, CONCURRENT_WRITERS_CONF):
        return OutputTable(Folder(laps.sparkSession, target), ["season"]).write(
            clean_laps(laps)
        )


def impute_session_tables(
    spark: SparkSession, source: str, target: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Write median-imputed ``results`` and ``laps``, with durations formatted back to strings.

    Returns the imputation report, which also counts laps with no matching driver.
    """
    timing = TimingFolder(spark, source)
    folder = Folder(spark, target)
    require_columns(
        timing.results, ["abbreviation", "driver_number"], "session_results"
    )

    def write_table(kind: str, imputed_df: DataFrame) -> None:
        OutputTable(folder / kind, ["season"]).write(
            format_duration_columns(imputed_df)
        )

    laps_report = build_imputation_report(
        timing.laps, "laps", exclude, named_by=timing.results
    )
    report = build_imputation_report(timing.results, "results", exclude).unionByName(
        laps_report
    )
    writes = [
        lambda: write_table(
            "results", impute_results(timing.results, exclude).drop("finish_pos")
        ),
        lambda: write_table("laps", impute_laps(timing.laps, timing.results, exclude)),
        lambda: OutputTable(folder / "fill_report").write(report),
    ]
    with planned_with(spark, COPARTITIONED_JOIN_CONF | CONCURRENT_WRITERS_CONF):
        *_, stored_report = run_concurrently(spark, writes)
    return stored_report
