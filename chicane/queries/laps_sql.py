"""DuckDB reference SQL for the lap queries."""

from chicane.queries.common_sql import (
    EVENT,
    LAP_DURATIONS,
    LAP_FLAGS,
    LAP_MEASURES,
    SESSION,
    TYPED_LAPS,
    expand_template,
)

DRIVER_KEY = f"{EVENT}, abbreviation"
SPEED_TRAPS = ["st", "fl", "i1", "i2"]
COMPOUNDS = ["soft", "medium", "hard", "intermediate", "wet"]

CLEAN_LAPS = f"""
    SELECT lap_id, {SESSION}, driver, driver_number, {expand_template("@ / 1e6 AS @_s", LAP_DURATIONS)},
        {expand_template("@", LAP_MEASURES)}, compound, {expand_template("@", LAP_FLAGS)}
    FROM ({TYPED_LAPS})
"""

DRIVER_LOOKUP = f"""
    SELECT *, count(*) OVER (PARTITION BY {SESSION}, driver_number) AS n_drivers
    FROM (
        SELECT DISTINCT {SESSION}, driver_number, abbreviation FROM session_results
        WHERE driver_number IS NOT NULL AND abbreviation IS NOT NULL
    )
"""

LAPS_WITH_DRIVER = f"""
    SELECT lap.*, coalesce(driver, car.abbreviation) AS abbreviation,
        CASE WHEN driver IS NOT NULL THEN 'driver'
            WHEN car.abbreviation IS NOT NULL THEN 'number' ELSE 'none' END AS named_by
    FROM ({TYPED_LAPS}) lap
    LEFT JOIN (SELECT * FROM ({DRIVER_LOOKUP}) WHERE session_code = 'R') car
        ON {expand_template("lap.@ = car.@", ["series_id", "season", "round_no"], " AND ")}
        AND car.driver_number = CASE WHEN driver IS NULL THEN lap.driver_number END
    WHERE lap.session_code IN ('Q', 'R')
"""

LAP_IDENTITY = f"""
    SELECT lap_id, {SESSION}, driver_number, abbreviation, named_by FROM ({LAPS_WITH_DRIVER})
"""


def race_laps_with_fences(laps_with_driver: str) -> str:
    return f"""
        SELECT *,
            CASE WHEN n_timed < 3 THEN 40e6 ELSE greatest(40e6, p25 - 1.5 * (p75 - p25)) END AS low,
            CASE WHEN n_timed < 3 THEN 240e6 ELSE least(240e6, p75 + 1.5 * (p75 - p25)) END AS high
        FROM (
            SELECT *, count(lap_time) OVER own AS n_timed,
                quantile_cont(lap_time::DOUBLE, 0.25) OVER own AS p25,
                quantile_cont(lap_time::DOUBLE, 0.75) OVER own AS p75
            FROM ({laps_with_driver}) WHERE session_code = 'R' AND abbreviation IS NOT NULL
            WINDOW own AS (PARTITION BY {DRIVER_KEY})
        )
    """


def valid_race_laps(laps_with_driver: str) -> str:
    return f"""
        SELECT * FROM ({race_laps_with_fences(laps_with_driver)})
        WHERE NOT deleted AND lap_time BETWEEN low AND high
    """


def valid_qualifying_laps(laps_with_driver: str) -> str:
    return f"""
        SELECT *, lap_time = min(lap_time) OVER (PARTITION BY {DRIVER_KEY}) AS is_best
        FROM ({laps_with_driver})
        WHERE session_code = 'Q' AND abbreviation IS NOT NULL
            AND NOT deleted AND lap_time BETWEEN 30e6 AND 200e6
    """


_BEST_LAP = "min(lap_time) / 1e6"
_MEDIAN = "median(lap_time::DOUBLE) / 1e6"
_STDDEV = "coalesce(stddev_samp(lap_time), 0) / 1e6"
_P95 = "quantile_cont(lap_time::DOUBLE, 0.95) / 1e6"
_TOP3_MEAN = "list_avg(list_sort(list(lap_time))[1:3]) / 1e6"

RACE_PACE_AGGREGATES = f"""
    {_BEST_LAP} AS race_best_lap_s, {_MEDIAN} AS race_median_pace_s, {_STDDEV} AS race_pace_std_s,
    {_P95} AS race_p95_s, {_TOP3_MEAN} AS race_top3_mean_s
"""

_COMPOUNDS_IN_ORDER = "list(compound ORDER BY lap_number NULLS LAST, lap_id)"
_COMPOUND_LAPS = (
    "CASE WHEN count(compound) > 0 THEN count(*) FILTER (compound = upper('@')) END"
)
_TYRE_AGGREGATES = f"""
    count(DISTINCT stint) AS stints, greatest(count(DISTINCT stint), 1) - 1 AS pit_stop_count,
    ({_COMPOUNDS_IN_ORDER} FILTER (compound IS NOT NULL))[1] AS first_compound,
    ({_COMPOUNDS_IN_ORDER} FILTER (compound IS NOT NULL))[-1] AS last_compound,
    {expand_template(_COMPOUND_LAPS + " AS laps_@", COMPOUNDS)}
"""


def race_features(laps_with_driver: str) -> str:
    return f"""
        SELECT {DRIVER_KEY}, count(lap_number) AS race_laps, {RACE_PACE_AGGREGATES}, {_TYRE_AGGREGATES},
            {expand_template("avg(sector@_time) / 1e6 AS avg_sector@_s", ["1", "2", "3"])},
            {expand_template("max(speed_@) AS race_max_speed_@", SPEED_TRAPS)}
        FROM ({valid_race_laps(laps_with_driver)}) GROUP BY {DRIVER_KEY}
    """


def qualifying_features(laps_with_driver: str) -> str:
    return f"""
        SELECT {DRIVER_KEY}, count(*) AS q_laps, {_BEST_LAP} AS q_best_lap_s, {_TOP3_MEAN} AS q_top3_mean_s,
            {_MEDIAN} AS q_median_pace_s, {_STDDEV} AS q_pace_std_s, {_P95} AS q_p95_s,
            avg(is_personal_best::INT) AS q_pb_rate, {expand_template("max(speed_@) AS q_max_speed_@", SPEED_TRAPS)},
            count(DISTINCT compound) AS q_compounds_used,
            ({_COMPOUNDS_IN_ORDER} FILTER (is_best AND compound IS NOT NULL))[1] AS q_best_compound
        FROM ({valid_qualifying_laps(laps_with_driver)}) GROUP BY {DRIVER_KEY}
    """


VALID_QUALI_LAPS = f"""
    SELECT lap_id, {DRIVER_KEY}, lap_number, lap_time / 1e6 AS lap_time_s, compound, is_best
    FROM ({valid_qualifying_laps(LAPS_WITH_DRIVER)})
"""

RACE_LAP_FENCES = f"""
    SELECT DISTINCT {DRIVER_KEY}, n_timed,
        {expand_template("CASE WHEN n_timed >= 3 THEN @ / 1e6 END AS @_s", ["p25", "p75"])},
        low / 1e6 AS low_s, high / 1e6 AS high_s
    FROM ({race_laps_with_fences(LAPS_WITH_DRIVER)})
"""

VALID_RACE_LAPS = f"""
    SELECT lap_id, {DRIVER_KEY}, lap_number, lap_time / 1e6 AS lap_time_s, stint, compound
    FROM ({valid_race_laps(LAPS_WITH_DRIVER)})
"""

_VALIDATION_STATUSES = [
    "unnamed",
    "deleted",
    "untimed",
    "too_fast",
    "too_slow",
    "valid",
]
LAP_REJECTION_AUDIT = f"""
    WITH named AS ({LAPS_WITH_DRIVER}),
    fences AS (
        SELECT DISTINCT {SESSION}, abbreviation, low, high FROM ({race_laps_with_fences("FROM named")})
    ),
    judged AS (
        SELECT {SESSION}, CASE
            WHEN abbreviation IS NULL THEN 'unnamed'
            WHEN deleted THEN 'deleted'
            WHEN lap_time IS NULL THEN 'untimed'
            WHEN lap_time < coalesce(low, 30e6) THEN 'too_fast'
            WHEN lap_time > coalesce(high, 200e6) THEN 'too_slow'
            ELSE 'valid' END AS verdict
        FROM named LEFT JOIN fences USING ({SESSION}, abbreviation)
    )
    SELECT {SESSION}, count(*) AS n_laps,
        {expand_template("count(*) FILTER (verdict = '@') AS n_@", _VALIDATION_STATUSES)}
    FROM judged GROUP BY {SESSION}
"""

RACE_PACE = f"""
    SELECT {DRIVER_KEY}, count(*) AS n_laps, {RACE_PACE_AGGREGATES}
    FROM ({valid_race_laps(LAPS_WITH_DRIVER)}) GROUP BY {DRIVER_KEY}
"""

TYRE_STRATEGY = f"""
    SELECT {DRIVER_KEY}, {_TYRE_AGGREGATES} FROM ({valid_race_laps(LAPS_WITH_DRIVER)}) GROUP BY {DRIVER_KEY}
"""

RACE_FEATURES = race_features(LAPS_WITH_DRIVER)
QUALI_FEATURES = qualifying_features(LAPS_WITH_DRIVER)
