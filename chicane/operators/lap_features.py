"""Aggregate each driver's valid laps into pace, tyre and speed features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.durations import convert_micros_to_seconds
from chicane.keys import MISSING_COLUMNS_COL
from chicane.operators.frames import add_missing_columns
from chicane.operators.grouping import (
    DistinctCount,
    Figure,
    Grouped,
    nth_smallest,
    quantile,
)
from chicane.operators.lap_filters import valid_qualifying_laps, filter_valid_race_laps
from chicane.sources.tables import LAP_SPEEDS, SECTOR_TIMES

# Tyre compounds to count laps for. Values must match exactly.
COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET"]
# Speed traps: on the longest straight, at the finish line and at the two intermediate points.
SPEED_TRAPS = ["st", "fl", "i1", "i2"]

COMPOUND_LAP_COLUMNS = [f"laps_{compound.lower()}" for compound in COMPOUNDS]
RACE_PACE_COLUMNS = [
    f"race_{stat}_s"
    for stat in ("best_lap", "median_pace", "pace_std", "p95", "top3_mean")
]
TYRE_COLUMNS = [
    "stints",
    "pit_stop_count",
    "first_compound",
    "last_compound",
    *COMPOUND_LAP_COLUMNS,
]
RACE_FEATURES = [
    "race_laps",
    *RACE_PACE_COLUMNS,
    *TYRE_COLUMNS,
    *(f"avg_sector{sector}_s" for sector in (1, 2, 3)),
    *(f"race_max_speed_{trap}" for trap in SPEED_TRAPS),
]
QUALIFYING_FEATURES = [
    "q_laps",
    *(
        f"q_{stat}_s"
        for stat in ("best_lap", "top3_mean", "median_pace", "pace_std", "p95")
    ),
    "q_pb_rate",
    *(f"q_max_speed_{trap}" for trap in SPEED_TRAPS),
    "q_compounds_used",
    "q_best_compound",
]

_TYRE_INPUTS = ["lap_id", "lap_number", "stint", "compound", MISSING_COLUMNS_COL]
_RACE_INPUTS = [*_TYRE_INPUTS, *(f"{name}_us" for name in SECTOR_TIMES), *LAP_SPEEDS]
_OPTIONAL_TYPES = {
    **{f"{name}_us": "bigint" for name in SECTOR_TIMES},
    **dict.fromkeys(["lap_number", "stint", *LAP_SPEEDS], "double"),
    "compound": "string",
    "is_personal_best": "boolean",
}

# Fallback aggregates for when a column is absent from a feed or file, rather than present but null.
_MISSING_COLUMN_FALLBACKS = {
    "lap_number": {"race_laps": "count(*)"},
    "stint": {"stints": "1L"},
    "compound": dict.fromkeys(COMPOUND_LAP_COLUMNS, "0L"),
}

_LAP_ORDER = "lap_number IS NULL, lap_number, lap_id"
_PIT_STOPS = "greatest(stints, 1) - 1 AS pit_stop_count"
_TYRE_AGGREGATES = {
    "stints": DistinctCount("stint"),
    "first_compound": f"min_by(compound, struct({_LAP_ORDER})) FILTER (WHERE compound IS NOT NULL)",
    "last_compound": f"max_by(compound, struct({_LAP_ORDER})) FILTER (WHERE compound IS NOT NULL)",
    **{
        name: f"sum(int(compound = '{compound}'))"
        for name, compound in zip(COMPOUND_LAP_COLUMNS, COMPOUNDS)
    },
}


def summarise_pace(
    valid_laps: Grouped, prefix: str, extra_aggregates: Mapping[str, Figure]
) -> DataFrame:
    """Compute ``n_laps``, five pace statistics and any ``extra_aggregates`` per group.

    The statistics, named with ``prefix``, are the best lap, the median, the sample standard deviation
    (0 for a single lap), the 95th percentile and the mean of the three best laps, in seconds.
    """
    best_lap_column = f"{prefix}_best_lap_us"
    pace_aggregates = {
        "n_laps": "count(*)",
        best_lap_column: "min(lap_time_us)",
        "_second": nth_smallest("lap_time_us", 2),
        "_third": nth_smallest("lap_time_us", 3),
        f"{prefix}_median_pace_us": quantile("lap_time_us", 0.5),
        f"{prefix}_pace_std_us": "coalesce(stddev_samp(lap_time_us), 0)",
        f"{prefix}_p95_us": quantile("lap_time_us", 0.95),
    }
    top3_mean = f"({best_lap_column} + coalesce(_second, 0) + coalesce(_third, 0)) / least(n_laps, 3)"
    summary = _summarise(valid_laps, {**pace_aggregates, **extra_aggregates})
    summary = summary.selectExpr("*", f"{top3_mean} AS {prefix}_top3_mean_us")
    return convert_micros_to_seconds(summary.drop("_second", "_third"))


def race_pace(laps: Grouped) -> DataFrame:
    """Compute pace statistics over valid race laps. Groups with no valid laps are omitted."""
    pace = summarise_pace(filter_valid_race_laps(laps, keep=[]), "race", {})
    return pace.select(*laps.keys, "n_laps", *RACE_PACE_COLUMNS)


def tyre_strategy(laps: Grouped) -> DataFrame:
    """Summarise stints, pit stops and compounds over valid race laps.

    Per-compound lap counts are null if all of a group's compound values are null.
    """
    tyres = _summarise(filter_valid_race_laps(laps, _TYRE_INPUTS), _TYRE_AGGREGATES)
    return tyres.selectExpr("*", _PIT_STOPS).select(*laps.keys, *TYRE_COLUMNS)


def race_features(laps: Grouped) -> DataFrame:
    """Compute pace, tyre strategy, sector means and top speeds over each group's valid race laps."""
    aggregates = {
        "race_laps": "count(lap_number)",
        **_TYRE_AGGREGATES,
        **{
            f"avg_sector{sector}_us": f"avg(sector{sector}_time_us)"
            for sector in (1, 2, 3)
        },
        **_top_speed_aggregates("race"),
    }
    features = summarise_pace(
        filter_valid_race_laps(laps, _RACE_INPUTS), "race", aggregates
    )
    return features.selectExpr("*", _PIT_STOPS).select(*laps.keys, *RACE_FEATURES)


def qualifying_features(laps: Grouped) -> DataFrame:
    """Compute pace, personal best, speed and tyre features over each group's valid qualifying laps.

    The best lap's compound is the first non-null one among the laps tied for fastest.
    """
    aggregates = {
        "q_laps": "count(*)",
        "q_pb_rate": "avg(int(is_personal_best))",
        **_top_speed_aggregates("q"),
        "q_compounds_used": DistinctCount("compound"),
        "q_best_compound": f"min_by(compound, struct(lap_time_us, compound IS NULL, {_LAP_ORDER}))",
    }
    features = summarise_pace(laps.transform(valid_qualifying_laps), "q", aggregates)
    return features.select(*laps.keys, *QUALIFYING_FEATURES)


def _top_speed_aggregates(prefix: str) -> dict[str, Figure]:
    return {f"{prefix}_max_speed_{trap}": f"max(speed_{trap})" for trap in SPEED_TRAPS}


def _summarise(laps: Grouped, aggregates: Mapping[str, Figure]) -> DataFrame:
    """Aggregate laps, with fallbacks for optional columns missing from some or all source files."""
    fallback_exprs = {}
    for column, fallbacks in _MISSING_COLUMN_FALLBACKS.items():
        is_absent = f"bool_and(array_contains({MISSING_COLUMNS_COL}, '{column}'))"
        for name in sorted(fallbacks.keys() & aggregates.keys()):
            if column not in laps.columns:
                fallback_exprs[name] = fallbacks[name]
            elif MISSING_COLUMNS_COL in laps.columns:
                fallback_exprs[name] = f"if({is_absent}, {fallbacks[name]}, NULL)"
    with_optional_columns = laps.transform(
        lambda rows: add_missing_columns(rows, _OPTIONAL_TYPES)
    )
    fallback_aggregates = {
        f"_instead_{name}": sql for name, sql in fallback_exprs.items()
    }
    coalesced = {name: F.coalesce(f"_instead_{name}", name) for name in fallback_exprs}
    return (
        with_optional_columns.summarise({**aggregates, **fallback_aggregates})
        .withColumns(coalesced)
        .drop(*fallback_aggregates)
    )
