"""Type conversion for raw feeds: durations to microseconds, flags to booleans and NaN to null.

All other operators expect these typed rows. Columns missing from the input are not added.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.durations import duration_micros, format_duration
from chicane.functions.text import flag, number
from chicane.operators.frames import add_missing_columns, replace_nan_with_null
from chicane.sources.tables import LAP_DURATIONS, LAP_FLAGS, RESULT_DURATIONS


def parse_columns(
    df: DataFrame, duration_cols: Sequence[str], flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the given string columns, renaming each duration column ``x`` to ``x_us``."""

    def parse_column(name: str) -> Column | str:
        if name in duration_cols:
            return duration_micros(name).alias(f"{name}_us")
        return flag(name).alias(name) if name in flag_cols else name

    return replace_nan_with_null(df).select(*map(parse_column, df.columns))


def format_duration_columns(df: DataFrame) -> DataFrame:
    """Convert each ``x_us`` column back to a duration string column ``x``."""
    return df.select(
        *(
            (
                format_duration(name).alias(name.removesuffix("_us"))
                if name.endswith("_us")
                else name
            )
            for name in df.columns
        )
    )


def parse_laps(laps: DataFrame) -> DataFrame:
    return parse_columns(laps, LAP_DURATIONS, LAP_FLAGS)


def parse_weather(samples: DataFrame) -> DataFrame:
    return parse_columns(samples, ["session_time"], ["rainfall"])


def parse_results(results: DataFrame) -> DataFrame:
    """Parse result rows and add ``finish_pos``, the numeric classified position.

    Codes such as ``R`` become null. ``finish_order`` is the fallback only when the
    ``classified_position`` column is missing, never for individual rows.
    """
    parsed_df = add_missing_columns(
        parse_columns(results, RESULT_DURATIONS), {"finish_order": "double"}
    )
    has_classified_position = "classified_position" in results.columns
    finish_pos = (
        number("classified_position")
        if has_classified_position
        else F.col("finish_order")
    )
    return parsed_df.withColumn("finish_pos", finish_pos)
