"""Approximate quantiles from mergeable sketches, avoiding the sort that exact quantiles require.

Each estimate is an observed value with a rank error of at most 0.1% of the group size. Counts and
minima are exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.durations import convert_micros_to_seconds
from chicane.keys import EVENT_KEY, SESSION_KEY
from chicane.operators.frames import aggregate, add_missing_columns
from chicane.operators.imputation import IMPUTABLE_LAP_COLUMNS
from chicane.sources.tables import LAP_DURATIONS, LAP_MEASURES

SKETCH_ACCURACY = 1_000


def estimate_medians(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_values`` and ``median_estimate`` per group and ``column_name``."""
    structs_sql = ", ".join(
        f"""struct(
            '{name}' AS column_name,
            count(`{name}`) AS n_values,
            approx_percentile(double(`{name}`), 0.5, {SKETCH_ACCURACY}) AS median_estimate)"""
        for name in columns
    )
    aggregated_df = aggregate(df, group_keys, {"estimates": f"array({structs_sql})"})
    return aggregated_df.select(*group_keys, F.inline("estimates"))


def estimate_session_medians(laps: DataFrame) -> DataFrame:
    """Estimate the median of each imputable lap column per session, with durations in seconds."""
    laps = add_missing_columns(laps, dict.fromkeys(IMPUTABLE_LAP_COLUMNS, "double"))
    laps_in_seconds = convert_micros_to_seconds(laps).withColumnsRenamed(
        {f"{name}_s": name for name in LAP_DURATIONS}
    )
    return estimate_medians(
        laps_in_seconds, SESSION_KEY, [*LAP_DURATIONS, *LAP_MEASURES]
    )


def estimate_field_pace(valid_laps: DataFrame) -> DataFrame:
    """Compute each race's best, approximate median and approximate p95 lap time across all cars."""
    quantiles_sql = (
        f"approx_percentile(double(lap_time_us), array(0.5, 0.95), {SKETCH_ACCURACY})"
    )
    agg_exprs = {
        "n_laps": "count(*)",
        "best_lap_us": "min(lap_time_us)",
        "median_pace_us": f"{quantiles_sql}[0]",
        "p95_us": f"{quantiles_sql}[1]",
    }
    return convert_micros_to_seconds(aggregate(valid_laps, EVENT_KEY, agg_exprs))
