"""DuckDB reference SQL for the race result, weather, imputation and feature table queries."""

from chicane.queries import laps_sql
from chicane.queries.common_sql import (
    EVENT,
    EVENT_CODE,
    LAP_DURATIONS,
    LAP_MEASURES,
    RESULT_DURATIONS,
    RESULT_MEASURES,
    SESSION,
    TYPED_LAPS,
    TYPED_RESULTS,
    WEATHER_MEASURES,
    NAN_TO_NULL_TEMPLATE,
    expand_template,
    parse_boolean,
    parse_duration_micros,
    number,
)


def race_results(typed_results: str) -> str:
    return f"""
        SELECT result_id, series_id, {EVENT_CODE} AS event_code, season, round_no, abbreviation,
            driver_number, team_id AS team, grid_position AS grid_pos, finish_pos,
            grid_position - finish_pos AS pos_gain, status, points, laps_completed,
            (race_time - min(race_time) OVER (PARTITION BY {EVENT})) / 1e6 AS race_gap_s
        FROM ({typed_results}) WHERE session_code = 'R'
    """


NORMALIZED_RESULTS = f"""
    SELECT *, row_number() OVER (
        PARTITION BY {EVENT} ORDER BY finish_pos NULLS LAST, race_gap_s NULLS LAST, result_id
    )::INT AS list_order
    FROM ({race_results(TYPED_RESULTS)})
"""

_STATISTICS_TEMPLATE = """
    avg(@) AS @_mean, coalesce(stddev_samp(@), 0) AS @_std, min(@) AS @_min, max(@) AS @_max
"""
WEATHER_SUMMARY = f"""
    SELECT *, (degrees(atan2(wind_dir_y_mean, wind_dir_x_mean)) + 360) % 360 AS wind_dir_deg_mean
    FROM (
        SELECT {SESSION}, count(*) AS wx_samples, (max(clock) - min(clock)) / 1e6 AS wx_span_s,
            avg(rainy::INT) AS rain_rate, bool_or(rainy) AS rain_any,
            {expand_template(_STATISTICS_TEMPLATE, WEATHER_MEASURES)},
            avg(cos(radians(wind_direction)))::DECIMAL(18, 9)::DOUBLE AS wind_dir_x_mean,
            avg(sin(radians(wind_direction)))::DECIMAL(18, 9)::DOUBLE AS wind_dir_y_mean
        FROM (
            SELECT {SESSION}, {parse_duration_micros("session_time")} AS clock, {parse_boolean("rainfall")} AS rainy,
                {expand_template(NAN_TO_NULL_TEMPLATE, [*WEATHER_MEASURES, "wind_direction"])}
            FROM weather_samples
        )
        GROUP BY {SESSION}
    )
"""


def _impute_with_medians(source_sql: str, columns: list[str]) -> str:
    driver_median = "median(@::DOUBLE) OVER own"
    session_median = "median(@::DOUBLE) OVER field"
    return f"""
        SELECT * REPLACE ({expand_template(f"coalesce(@, {driver_median}, {session_median}) AS @", columns)}),
            {expand_template("(@ IS NULL)::INT", columns, " + ")} AS n_missing,
            {expand_template(f"(coalesce(@, {driver_median}) IS NULL)::INT", columns, " + ")} AS n_after_driver,
            {expand_template(f"(coalesce(@, {driver_median}, {session_median}) IS NULL)::INT", columns, " + ")} AS n_left
        FROM ({source_sql})
        WINDOW own AS (PARTITION BY {SESSION}, abbreviation), field AS (PARTITION BY {SESSION})
    """


_LAPS_WITH_DRIVER_LOOKUP = f"""
    FROM ({TYPED_LAPS}) LEFT JOIN ({laps_sql.DRIVER_LOOKUP}) USING ({SESSION}, driver_number)
"""
_FILLED_RESULTS = _impute_with_medians(
    TYPED_RESULTS, RESULT_DURATIONS + RESULT_MEASURES
)
_FILLED_LAPS = _impute_with_medians(
    _LAPS_WITH_DRIVER_LOOKUP, LAP_DURATIONS + LAP_MEASURES
)

IMPUTED_RESULTS = f"""
    SELECT result_id, {SESSION}, abbreviation, driver_number,
        {expand_template("@ / 1e6 AS @_s", RESULT_DURATIONS)}, {expand_template("@", RESULT_MEASURES)}
    FROM ({_FILLED_RESULTS})
"""

IMPUTED_LAPS = f"""
    SELECT lap_id, {SESSION}, driver_number, abbreviation,
        {expand_template("@ / 1e6 AS @_s", LAP_DURATIONS)}, {expand_template("@", LAP_MEASURES)},
        CASE WHEN cut >= 0 THEN
            (cut // 86400000000) || ' days ' || strftime(make_timestamp(cut), '%H:%M:%S.%f')
        END AS lap_time
    FROM (SELECT *, floor(lap_time)::BIGINT AS cut FROM ({_FILLED_LAPS}))
"""

FILL_REPORT = " UNION ALL ".join(
    f"""
    SELECT {SESSION}, '{table_kind}' AS table_kind, count(*) AS n_rows,
        count(*) - count(abbreviation) AS n_unnamed, sum(n_missing)::BIGINT AS n_missing,
        sum(n_missing - n_after_driver)::BIGINT AS n_by_driver,
        sum(n_after_driver - n_left)::BIGINT AS n_by_session, sum(n_left)::BIGINT AS n_left
    FROM ({imputed_sql}) GROUP BY {SESSION}
    """
    for table_kind, imputed_sql in (
        ("results", _FILLED_RESULTS),
        ("laps", _FILLED_LAPS),
    )
)


def filter_by_manifest(source_sql: str, session_code: str, table_kind: str) -> str:
    """Return SQL that filters rows to events with a manifest entry for this session and table."""
    return f"""
        SELECT * FROM ({source_sql}) SEMI JOIN (
            FROM session_manifest
            WHERE session_code = '{session_code}' AND table_kind = '{table_kind}'
        ) USING ({EVENT})
    """


def _driver_features(typed_results: str, laps_with_driver: str) -> str:
    race = laps_sql.race_features("FROM named")
    qualifying = laps_sql.qualifying_features("FROM named")
    return f"""
        WITH named AS MATERIALIZED ({laps_with_driver})
        SELECT * FROM ({filter_by_manifest(race_results(typed_results), "R", "results")})
        LEFT JOIN ({filter_by_manifest(race, "R", "laps")}) USING ({EVENT}, abbreviation)
        LEFT JOIN ({filter_by_manifest(qualifying, "Q", "laps")}) USING ({EVENT}, abbreviation)
    """


def _session_weather(session_code: str) -> str:
    prefixed = rf"""
        SELECT {EVENT}, COLUMNS(* EXCLUDE ({SESSION})) AS "wx_{session_code.lower()}_\0"
        FROM ({WEATHER_SUMMARY}) WHERE session_code = '{session_code}'
    """
    return filter_by_manifest(prefixed, session_code, "weather")


DRIVER_FEATURES = _driver_features(TYPED_RESULTS, laps_sql.LAPS_WITH_DRIVER)

FEATURE_TABLE = f"""
    SELECT * FROM ({DRIVER_FEATURES})
    LEFT JOIN ({_session_weather("R")}) USING ({EVENT})
    LEFT JOIN ({_session_weather("Q")}) USING ({EVENT})
"""

FEATURES_AFTER_IMPUTATION = _driver_features(_FILLED_RESULTS, _FILLED_LAPS)

_PRIOR_EVENT_CONDITION = """
    old.series_id = own.series_id AND (old.season, old.round_no) < (own.season, own.round_no)
"""
PRE_RACE_FORM = f"""
    WITH current_lines AS (
        SELECT {EVENT}, abbreviation, team_id AS team,
            {number("classified_position")} AS finish_pos, {expand_template(NAN_TO_NULL_TEMPLATE, ["points"])}
        FROM session_results WHERE session_code = 'R' AND abbreviation IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {EVENT}, abbreviation ORDER BY issued_at DESC, result_id DESC
        ) = 1
    ), starts AS MATERIALIZED (
        SELECT current_lines.*, q_best_lap_s,
            rank() OVER (PARTITION BY series_id, abbreviation ORDER BY season, round_no) AS race,
            dense_rank() OVER (PARTITION BY series_id, team ORDER BY season, round_no) AS team_race
        FROM current_lines LEFT JOIN ({laps_sql.QUALI_FEATURES}) USING ({EVENT}, abbreviation)
    )
    SELECT {EVENT}, abbreviation, team, career.*,
        (
            SELECT avg(points) FROM starts old
            WHERE {_PRIOR_EVENT_CONDITION} AND team = own.team AND team_race >= own.team_race - 5
        ) AS team_form_points,
        q_best_lap_s - (
            SELECT min(q_best_lap_s) FROM starts
            WHERE series_id = own.series_id AND season = own.season AND round_no = own.round_no
                AND team = own.team AND abbreviation <> own.abbreviation
        ) AS teammate_gap_s
    FROM starts own, LATERAL (
        SELECT count(*) AS n_starts, count(*) FILTER (finish_pos = 1) AS n_wins,
            avg(finish_pos) FILTER (is_recent) AS form_finish,
            avg(points) FILTER (is_recent) AS form_points,
            avg((finish_pos IS NULL)::INT) FILTER (is_recent) AS form_unclassified
        FROM (
            SELECT *, race >= own.race - 5 AS is_recent FROM starts old
            WHERE {_PRIOR_EVENT_CONDITION} AND abbreviation = own.abbreviation
        )
    ) career
"""
