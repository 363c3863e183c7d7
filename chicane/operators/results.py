"""Normalize race results to the standard schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.keys import EVENT_KEY, RACE, event_code, in_session
from chicane.operators.frames import aggregate, add_missing_columns
from chicane.operators.grouping import group_rows

RESULT_COLUMNS = [
    "result_id",
    "series_id",
    "event_code",
    "season",
    "round_no",
    "abbreviation",
    "driver_number",
    "team",
    "grid_pos",
    "finish_pos",
    "pos_gain",
    "status",
    "points",
    "laps_completed",
    "race_gap_s",
]

# Deduplication keeps the row that sorts highest on these columns for each driver and session.
RECENCY_COLUMNS = ["issued_at", "result_id"]

_LEADER_TIME = {"leader_time_us": "min(race_time_us)"}
_OPTIONAL_TYPES = {
    **dict.fromkeys(["driver_number", "race_time_us"], "bigint"),
    **dict.fromkeys(["team_id", "status"], "string"),
    **dict.fromkeys(["grid_position", "points", "laps_completed"], "double"),
}


def filter_race_results(results: DataFrame) -> DataFrame:
    """Filter results to race sessions, keeping duplicates and rows without an abbreviation."""
    return add_missing_columns(results.where(in_session(RACE)), _OPTIONAL_TYPES)


def get_leader_times(race_results_df: DataFrame) -> DataFrame:
    """Return the minimum race time per event. Race times must be totals, not gaps."""
    return aggregate(race_results_df, EVENT_KEY, _LEADER_TIME)


def with_standard_columns(race_results_df: DataFrame) -> DataFrame:
    """Add the derived ``RESULT_COLUMNS``. Each row must have its event's ``leader_time_us``."""
    return race_results_df.withColumns(
        {
            "event_code": event_code(),
            "team": F.col("team_id"),
            "grid_pos": F.col("grid_position"),
            "pos_gain": F.expr("grid_position - finish_pos"),
            "race_gap_s": F.expr("(race_time_us - leader_time_us) / 1e6"),
        }
    )


def classification_order() -> list[Column]:
    """Return the sort order: finishers by position, then unclassified drivers by gap."""
    return [
        F.asc_nulls_last("finish_pos"),
        F.asc_nulls_last("race_gap_s"),
        F.asc("result_id"),
    ]


def normalize_results(results: DataFrame) -> DataFrame:
    """Return race results with positions gained, gap to the leader and ``list_order``."""
    return (
        group_rows(filter_race_results(results), EVENT_KEY)
        .with_figures(_LEADER_TIME)
        .transform(lambda df: with_standard_columns(df).select(RESULT_COLUMNS))
        .with_row_number("list_order", classification_order())
        .rows()
    )
