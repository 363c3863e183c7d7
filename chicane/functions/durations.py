"""Parse and format durations and clock times.

Durations are stored internally as microseconds in ``_us`` columns to avoid rounding errors in
quartiles, outlier bounds and ties. Outputs report seconds in ``_s`` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.text import NUMBER_PATTERN, matches_sql

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

DURATION = r"(?:\d{1,4} days |-\d{1,4} days \+)?\d\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?"


def duration_micros(name: str) -> Column:
    """Parse ``[D days ]HH:MM:SS[.f]`` into microseconds, returning null for invalid input.

    The sign applies only to the days, so ``-1 days +23:59:59`` is minus one second.
    """
    # One regex match plus substring calls is several times faster than a regex extract per field.
    column = f"`{name}`"
    days = f"if(contains({column}, 'd'), bigint(substring_index({column}, 'd', 1)), 0)"
    hours = f"bigint(substring_index(substring_index({column}, ':', 1), ' ', -1))"
    minutes = f"bigint(substring_index(substring_index({column}, ':', 2), ':', -1))"
    micros = f"floor(double(substring_index({column}, ':', -1)) * {MICROS_PER_SECOND} + 0.5D)"
    total = f"(({days} * 24 + {hours}) * 60 + {minutes}) * {60 * MICROS_PER_SECOND} + {micros}"
    return F.expr(f"CASE WHEN {matches_sql(name, DURATION)} THEN {total} END")


def format_duration(name: str) -> Column:
    """Format microseconds as ``D days HH:MM:SS.ffffff``; the inverse of ``duration_micros``."""
    micros = f"floor(`{name}`)"
    days = f"floor({micros} / {MICROS_PER_DAY})"
    timestamp = f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')"
    time_of_day = f"date_format({timestamp}, 'HH:mm:ss.SSSSSS')"
    return F.expr(
        f"concat({days}, if({micros} < 0, ' days +', ' days '), {time_of_day})"
    )


def clock_seconds(name: str) -> Column:
    """Parse an entry-sheet time (``1:30.250`` or ``90.25``) into seconds, or null if invalid."""
    column = f"`{name}`"
    return F.expr(f"""CASE
            WHEN {matches_sql(name, NUMBER_PATTERN)} THEN double({column})
            WHEN {matches_sql(name, "[0-9]+:" + NUMBER_PATTERN)}
            THEN 60 * double(split_part({column}, ':', 1)) + double(split_part({column}, ':', 2))
        END""")


def convert_micros_to_seconds(df: DataFrame) -> DataFrame:
    """Convert every ``_us`` column to seconds and change its suffix to ``_s``."""
    return df.selectExpr(
        *(
            (
                f"`{name}` / {MICROS_PER_SECOND} AS `{name.removesuffix('_us')}_s`"
                if name.endswith("_us")
                else f"`{name}`"
            )
            for name in df.columns
        )
    )
