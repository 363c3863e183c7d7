"""Point-in-time driver and team form features, using only data available before each race."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chicane.keys import EVENT_KEY, EVENT_DRIVER_KEY, QUALIFYING
from chicane.operators.frames import aggregate, lookup_join
from chicane.operators.grouping import get_latest_rows, top_k_per_group
from chicane.operators.identity import laps_by_driver
from chicane.operators.lap_features import qualifying_features
from chicane.operators.results import RECENCY_COLUMNS, filter_race_results
from chicane.runtime import materialize

FORM_RACES = 5
_TEAM_EVENT_KEY = [*EVENT_KEY, "team"]


def pre_race_form(
    results: DataFrame, laps: DataFrame, n_races: int = FORM_RACES
) -> DataFrame:
    """Compute career totals, driver and team form, and the gap to the best teammate per start.

    A start is a driver's latest race result row for an event. Form covers the previous ``n_races``
    starts in the same series, so outcomes of the current or later races cannot leak into a feature.
    Each window partition holds at most one row per event in a series.
    """
    race_results = filter_race_results(results).where("abbreviation IS NOT NULL")
    best_laps = qualifying_features(laps_by_driver(laps, results, QUALIFYING))
    starts = materialize(
        get_latest_rows(race_results, EVENT_DRIVER_KEY, RECENCY_COLUMNS)
        .selectExpr(*EVENT_DRIVER_KEY, "team_id AS team", "finish_pos", "points")
        .join(
            best_laps.select(*EVENT_DRIVER_KEY, "q_best_lap_s"),
            EVENT_DRIVER_KEY,
            "left",
        )
    )
    career_window = _prior_rows_window("abbreviation", Window.unboundedPreceding)
    rolling_window = _prior_rows_window("abbreviation", -n_races)
    driver_form_cols = {
        "n_starts": F.count("*").over(career_window),
        "n_wins": F.count_if(F.col("finish_pos") == 1).over(career_window),
        "form_finish": F.avg("finish_pos").over(rolling_window),
        "form_points": F.avg("points").over(rolling_window),
        "form_unclassified": F.avg(F.isnull("finish_pos").cast("int")).over(
            rolling_window
        ),
    }
    team_stats = _compute_team_stats(starts.where("team IS NOT NULL"), n_races)
    return lookup_join(
        starts.withColumns(driver_form_cols), team_stats, _TEAM_EVENT_KEY, "left"
    ).selectExpr(
        *EVENT_DRIVER_KEY,
        "team",
        *driver_form_cols,
        "team_form_points",
        "q_best_lap_s - if(q_best_lap_s = fastest, second, fastest) AS teammate_gap_s",
    )


def _compute_team_stats(starts: DataFrame, n_races: int) -> DataFrame:
    """Compute trailing average points and the two fastest qualifying times per event and team."""
    rolling_window = _prior_rows_window("team", -n_races)
    team_points = aggregate(
        starts, _TEAM_EVENT_KEY, {"points": "sum(points)", "n": "count(points)"}
    )
    avg_points = F.try_divide(
        F.sum("points").over(rolling_window), F.sum("n").over(rolling_window)
    )
    timed_starts = starts.where("q_best_lap_s IS NOT NULL")
    agg_exprs = {
        "fastest": "min(q_best_lap_s)",
        "second": "min(q_best_lap_s) FILTER (WHERE place = 2)",
    }
    top_qualifiers = top_k_per_group(
        timed_starts, _TEAM_EVENT_KEY, ["q_best_lap_s"], 2, "place"
    )
    team_form = team_points.select(
        *_TEAM_EVENT_KEY, avg_points.alias("team_form_points")
    )
    return team_form.join(
        aggregate(top_qualifiers, _TEAM_EVENT_KEY, agg_exprs), _TEAM_EVENT_KEY, "left"
    )


def _prior_rows_window(partition_col: str, frame_start: int) -> WindowSpec:
    window = Window.partitionBy("series_id", partition_col).orderBy(
        "season", "round_no"
    )
    return window.rowsBetween(frame_start, -1)
