"""Filter out invalid and outlier laps that do not represent a car's pace."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.functions.durations import MICROS_PER_SECOND
from chicane.keys import QUALIFYING, RACE, SESSION_KEY, in_session
from chicane.operators.frames import union_by_name, add_missing_columns
from chicane.operators.grouping import Grouped, quantile
from chicane.operators.identity import resolve_lap_drivers, laps_by_driver

# Minimum and maximum plausible lap times, inclusive.
QUALIFYING_RANGE_US = (30 * MICROS_PER_SECOND, 200 * MICROS_PER_SECOND)
RACE_RANGE_US = (40 * MICROS_PER_SECOND, 240 * MICROS_PER_SECOND)

# Race outlier fences extend this many IQRs beyond the quartiles, given enough timed laps.
IQR_MULTIPLIER = 1.5
MIN_LAPS_FOR_QUARTILES = 3

VALIDITY_TYPES = {"lap_time_us": "bigint", "deleted": "boolean"}
QUARTILES = {
    "p25_us": quantile("lap_time_us", 0.25),
    "p75_us": quantile("lap_time_us", 0.75),
}
FENCE_AGGREGATES = {"n_timed": "count(lap_time_us)", **QUARTILES}

# Reasons for excluding a lap from the features. The first matching rule applies.
REJECTION_RULES = {
    "unnamed": "abbreviation IS NULL",
    "deleted": "deleted",
    "untimed": "lap_time_us IS NULL",
    "too_fast": "lap_time_us < low_us",
    "too_slow": "lap_time_us > high_us",
}


def valid_qualifying_laps(laps: DataFrame) -> DataFrame:
    """Keep non-deleted laps with a time within ``QUALIFYING_RANGE_US``."""
    return _with_validity_columns(laps).where(_is_valid_lap(*QUALIFYING_RANGE_US))


def with_best_lap_flag(laps: Grouped) -> DataFrame:
    """Add ``is_best``, which flags the fastest lap in each group, including ties."""
    with_best = laps.with_figures({"_best": "min(lap_time_us)"}).rows()
    return with_best.withColumn("is_best", F.expr("lap_time_us = _best")).drop("_best")


def compute_race_fences(laps: Grouped) -> DataFrame:
    """Return each group's outlier fences, ``low_us`` and ``high_us``, and underlying statistics."""
    return _with_fence(
        _select_validity_columns(laps, keep=[]).summarise(FENCE_AGGREGATES)
    )


def with_race_fence(laps: Grouped, keep: Sequence[str] | None = None) -> Grouped:
    """Add the group's outlier fences to every lap. The quartiles include deleted and mistimed laps.

    Pass only the extra columns needed as ``keep`` to reduce the cost of oversized groups.
    """
    selected_columns = laps.columns if keep is None else keep
    return (
        _select_validity_columns(laps, selected_columns)
        .with_figures(FENCE_AGGREGATES)
        .transform(_with_fence)
    )


def filter_valid_race_laps(laps: Grouped, keep: Sequence[str] | None = None) -> Grouped:
    """Keep non-deleted laps within the outlier fences from ``with_race_fence``."""
    return with_race_fence(laps, keep).where(
        _is_valid_lap(F.col("low_us"), F.col("high_us"))
    )


def build_rejection_audit(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Count valid laps, and rejected laps by reason, for each qualifying and race session."""
    low, high = QUALIFYING_RANGE_US
    race_laps = with_race_fence(
        laps_by_driver(laps, results, RACE), keep=["session_code"]
    ).rows()
    qualifying_or_unresolved = (
        resolve_lap_drivers(_with_validity_columns(laps), results)
        .where(in_session(QUALIFYING) | F.isnull("abbreviation"))
        .withColumns({"low_us": F.lit(low), "high_us": F.lit(high)})
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    status_expr = f"CASE {when_clauses} ELSE 'valid' END AS verdict"
    lap_statuses = union_by_name(
        part.selectExpr(*SESSION_KEY, status_expr)
        for part in (race_laps, qualifying_or_unresolved)
    )
    return lap_statuses.groupBy(SESSION_KEY).agg(
        F.count("*").alias("n_laps"),
        *(
            F.expr(f"count_if(verdict = '{name}') AS n_{name}")
            for name in [*REJECTION_RULES, "valid"]
        ),
    )


def _with_validity_columns(laps: DataFrame) -> DataFrame:
    return add_missing_columns(laps, VALIDITY_TYPES)


def _select_validity_columns(laps: Grouped, keep: Sequence[str]) -> Grouped:
    return laps.transform(_with_validity_columns).narrow([*VALIDITY_TYPES, *keep])


def _is_valid_lap(low: Column | int, high: Column | int) -> Column:
    return F.expr("deleted IS NOT TRUE") & F.col("lap_time_us").between(low, high)


def _with_fence(rows: DataFrame) -> DataFrame:
    """Add IQR outlier fences, limited to ``RACE_RANGE_US``.

    ``greatest`` and ``least`` skip nulls, so groups without quartiles fall back to the full range.
    """
    min_lap_us, max_lap_us = RACE_RANGE_US
    has_enough_laps = F.col("n_timed") >= MIN_LAPS_FOR_QUARTILES
    iqr_margin = f"{IQR_MULTIPLIER}D * (p75_us - p25_us)"
    with_valid_quartiles = rows.withColumns(
        {name: F.when(has_enough_laps, F.col(name)) for name in QUARTILES}
    )
    return with_valid_quartiles.selectExpr(
        "*",
        f"greatest({min_lap_us}, p25_us - {iqr_margin}) AS low_us",
        f"least({max_lap_us}, p75_us + {iqr_margin}) AS high_us",
    )
