"""DuckDB SQL that parses and casts the input tables, shared by the other ``_sql`` modules.

The queries favour simplicity over scalability and use whole-partition windows, so that they verify
the Spark jobs independently instead of duplicating their implementation.
"""

EVENT = "series_id, season, round_no"
SESSION = f"{EVENT}, session_code"
EVENT_CODE = "season || '_' || round_no"

LAP_DURATIONS = """
    session_time lap_start_time lap_time sector1_time sector2_time sector3_time
""".split()
LAP_MEASURES = """
    lap_number speed_i1 speed_i2 speed_fl speed_st stint tyre_life track_status track_position
""".split()
LAP_FLAGS = "fresh_tyre is_personal_best deleted".split()
RESULT_DURATIONS = "q1 q2 q3 race_time".split()
RESULT_MEASURES = "finish_order grid_position points laps_completed".split()
WEATHER_MEASURES = "air_temp track_temp humidity pressure wind_speed".split()


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def trimmed(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def number(expr: str) -> str:
    is_number = rf"regexp_full_match({trimmed(expr)}, '[+-]?\d+(\.\d+)?')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({trimmed(expr)} AS DOUBLE) END"


def parse_integer(expr: str) -> str:
    value = number(expr)
    return f"CASE WHEN abs({value}) < 1e9 AND {value} % 1 = 0 THEN TRY_CAST({value} AS BIGINT) END"


def parse_boolean(expr: str) -> str:
    return f"coalesce(lower({trimmed(expr)}) IN ('true', '1', 't', 'yes', 'y'), false)"


def parse_duration_micros(expr: str) -> str:
    pattern = r"^(?:(\d{1,4}) days |(-\d{1,4}) days \+)?(\d\d):([0-5]\d):([0-5]\d(?:\.\d{1,6})?)$"
    days, negative_days, hours, minutes, seconds = (
        f"TRY_CAST(regexp_extract({trimmed(expr)}, '{pattern}', {group}) AS DECIMAL(24, 6))"
        for group in range(1, 6)
    )
    total = f"coalesce({days}, {negative_days}, 0) * 86400 + {hours} * 3600 + {minutes} * 60"
    return f"CAST(({total} + {seconds}) * 1000000 AS BIGINT)"


def parse_clock_seconds(expr: str) -> str:
    minutes, seconds = (
        rf"TRY_CAST(regexp_extract({trimmed(expr)}, '^(\d+):([+-]?\d+(?:\.\d+)?)$', {n}) AS DOUBLE)"
        for n in (1, 2)
    )
    return f"coalesce({number(expr)}, 60 * {minutes} + {seconds})"


NAN_TO_NULL_TEMPLATE = "CASE WHEN NOT isnan(@) THEN @ END AS @"

TYPED_LAPS = f"""
    SELECT lap_id, {SESSION}, driver, driver_number,
        {expand_template(parse_duration_micros("@") + " AS @", LAP_DURATIONS)}, {expand_template(NAN_TO_NULL_TEMPLATE, LAP_MEASURES)},
        compound, {expand_template(parse_boolean("@") + " AS @", LAP_FLAGS)}
    FROM laps
"""

TYPED_RESULTS = f"""
    SELECT result_id, {SESSION}, abbreviation, driver_number, team_id, status,
        {number("classified_position")} AS finish_pos,
        {expand_template(parse_duration_micros("@") + " AS @", RESULT_DURATIONS)}, {expand_template(NAN_TO_NULL_TEMPLATE, RESULT_MEASURES)}
    FROM session_results
"""
