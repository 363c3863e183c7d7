"""DuckDB reference SQL for the file and catalog queries."""

from chicane.queries.common_sql import (
    EVENT,
    EVENT_CODE,
    SESSION,
    parse_clock_seconds,
    expand_template,
    parse_boolean,
    parse_duration_micros,
    number,
    parse_integer,
)


def _fields(line: str) -> str:
    return f"""[
        CASE WHEN part LIKE '"%"' THEN replace(part[2:-2], '""', '"') ELSE part END
        FOR part IN regexp_extract_all({line} || ',', '((?:"[^"]*"|[^,"])*(?:"[^"]*)?),', 1)
    ]"""


def _is_valid_record(line: str) -> str:
    return f"""(len(string_split({line}, '"')) % 2 = 1 AND len({_fields(line)}) = len(header))"""


_CURRENT_FILES = rf"""
    SELECT file_id, series_id, file_path, {_fields("lines[1]")} AS header, lines[2:] AS body
    FROM (
        SELECT *, regexp_replace(file_text, '^\x{{FEFF}}', '') AS unmarked,
            [line FOR line IN regexp_split_to_array(unmarked, '\r?\n') IF line <> ''] AS lines
        FROM raw_files
        QUALIFY row_number() OVER (
            PARTITION BY series_id, file_path ORDER BY modified_at DESC, file_id DESC
        ) = 1
    )
"""

_PATH_PATTERN = (
    r"'^data/raw/(\d{4})_([1-9]\d?)_([A-Z0-9]+)/(results|laps|weather)\.csv$'"
)
_WEATHER_HEADERS = {
    "air_temp": "AirTemp",
    "track_temp": "TrackTemp",
    "humidity": "Humidity",
    "pressure": "Pressure",
    "wind_speed": "WindSpeed",
    "wind_direction": "WindDirection",
}

_SESSION_FILES = f"""
    SELECT *, CASE
        WHEN header IS NULL THEN 'unreadable'
        WHEN table_kind = 'results' AND list_contains(header, 'Abbreviation') THEN 'landed'
        WHEN table_kind = 'laps'
            AND list_has_any(lower_header, ['abbreviation', 'driver', 'drivernumber']) THEN 'landed'
        WHEN table_kind = 'weather'
            AND list_has_any(header, {["Time", "Rainfall", *_WEATHER_HEADERS.values()]})
            THEN 'landed'
        ELSE 'rejected' END AS outcome
    FROM (
        SELECT *, [lower(name) FOR name IN header] AS lower_header,
            TRY_CAST(regexp_extract(file_path, {_PATH_PATTERN}, 1) AS INT) AS season,
            TRY_CAST(regexp_extract(file_path, {_PATH_PATTERN}, 2) AS INT) AS round_no,
            regexp_extract(file_path, {_PATH_PATTERN}, 3) AS session_code,
            regexp_extract(file_path, {_PATH_PATTERN}, 4) AS table_kind
        FROM ({_CURRENT_FILES}) WHERE regexp_matches(file_path, {_PATH_PATTERN})
    )
"""

_N_RECORDS = f"len([line FOR line IN body IF {_is_valid_record('line')}])"


def _parse_records(source_sql: str) -> str:
    null_values = "('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'None')"
    return f"""
        SELECT *,
            [CASE WHEN cell NOT IN {null_values} THEN cell END FOR cell IN {_fields("line")}] AS cells
        FROM (SELECT * EXCLUDE (body), unnest(body) AS line FROM ({source_sql}))
        WHERE {_is_valid_record("line")}
    """


def _landed_records(table_kind: str) -> str:
    predicate = f"outcome = 'landed' AND table_kind = '{table_kind}'"
    return _parse_records(f"FROM ({_SESSION_FILES}) WHERE {predicate}")


def _cell(*names: str, header: str = "header") -> str:
    return f"cells[coalesce({expand_template(f"list_position({header}, '@')", list(names))})]"


def _numeric_columns(headers: dict[str, str]) -> str:
    return ", ".join(
        f"{number(_cell(header))} AS {name}" for name, header in headers.items()
    )


def _duration_columns(headers: dict[str, str]) -> str:
    return ", ".join(
        f"{parse_duration_micros(_cell(header))} / 1e6 AS {name}_s"
        for name, header in headers.items()
    )


def _boolean_columns(headers: dict[str, str]) -> str:
    return ", ".join(
        f"CASE WHEN list_contains(header, '{header}') THEN {parse_boolean(_cell(header))} END AS {name}"
        for name, header in headers.items()
    )


def _normalize_path_separators(path: str) -> str:
    return rf"replace(replace({path}, '\\', '/'), '\', '/')"


FILE_CATALOGUE = f"""
    SELECT file_id, {SESSION}, table_kind, outcome,
        CASE WHEN outcome = 'landed' THEN {_N_RECORDS} ELSE 0 END AS n_rows,
        CASE WHEN outcome = 'landed' THEN len(body) - {_N_RECORDS} ELSE 0 END AS n_broken
    FROM ({_SESSION_FILES})
"""

_LAP_TIME_HEADERS = {
    "session_time": "Time",
    "lap_start_time": "LapStartTime",
    "lap_time": "LapTime",
    **{f"sector{n}_time": f"Sector{n}Time" for n in (1, 2, 3)},
}
_LAP_NUMBER_HEADERS = {
    "lap_number": "LapNumber",
    **{f"speed_{trap}": f"Speed{trap.upper()}" for trap in ("i1", "i2", "fl", "st")},
    "stint": "Stint",
    "tyre_life": "TyreLife",
    "track_status": "TrackStatus",
    "track_position": "Position",
}
_LAP_FLAG_HEADERS = {
    "fresh_tyre": "FreshTyre",
    "is_personal_best": "IsPersonalBest",
    "deleted": "Deleted",
}

LAP_FILE_RECORDS = f"""
    SELECT file_id, {SESSION}, {_cell("abbreviation", "driver", header="lower_header")} AS driver,
        {parse_integer(_cell("drivernumber", header="lower_header"))} AS driver_number,
        {_duration_columns(_LAP_TIME_HEADERS)}, {_numeric_columns(_LAP_NUMBER_HEADERS)},
        {_cell("Compound")} AS compound, {_boolean_columns(_LAP_FLAG_HEADERS)}
    FROM ({_landed_records("laps")})
"""

WEATHER_FILE_RECORDS = f"""
    SELECT file_id, {SESSION}, {_duration_columns({"session_time": "Time"})}, {_numeric_columns(_WEATHER_HEADERS)},
        {_boolean_columns({"rainfall": "Rainfall"})}
    FROM ({_landed_records("weather")})
"""

RESULT_FILE_RECORDS = f"""
    SELECT file_id, {SESSION}, {_cell("Abbreviation")} AS abbreviation,
        {parse_integer(_cell("DriverNumber"))} AS driver_number, {_cell("TeamId")} AS team,
        {number(_cell("GridPosition"))} AS grid_pos,
        {number(_cell("ClassifiedPosition", "Position"))} AS finish_pos,
        {_cell("Status")} AS status,
        {_numeric_columns({"points": "Points", "laps_completed": "Laps"})},
        {_duration_columns({"q1": "Q1", "q2": "Q2", "q3": "Q3"})},
        {parse_duration_micros(_cell("RaceTime", "Time"))} / 1e6 AS race_time_s
    FROM ({_landed_records("results")})
"""

_SHEET_HEADERS = """
    grid_pos driver_number driver team quali_laps POS NO DRIVER TEAM LAPS Abbreviation Q1 Q2 Q3
""".split()
_SHEET_FILES = rf"""
    SELECT *, regexp_extract(file_path, '^data/inference/(\d+_\d+)\.csv$', 1) AS event_code
    FROM ({_CURRENT_FILES}) WHERE event_code <> '' AND list_has_any(header, {_SHEET_HEADERS})
"""
SHEET_FILE_RECORDS = f"""
    SELECT *, least(q1_s, q2_s, q3_s) AS quali_best_s FROM (
        SELECT file_id, series_id, event_code, {number(_cell("grid_pos", "POS"))} AS grid_pos,
            {number(_cell("driver_number", "NO"))} AS driver_number,
            {_cell("driver", "DRIVER")} AS driver, {_cell("team", "TEAM")} AS team,
            if(list_contains(header, 'Abbreviation'), {_cell("Abbreviation")}, 'missing')
                AS abbreviation,
            {number(_cell("quali_laps", "LAPS"))} AS quali_laps,
            {expand_template(parse_clock_seconds(_cell("Q@")) + " AS q@_s", ["1", "2", "3"])}
        FROM ({_parse_records(_SHEET_FILES)})
    )
"""

_MANIFEST_FILES = f"""
    FROM ({_CURRENT_FILES}) WHERE file_path LIKE '%/manifest.csv'
        AND list_has_all(header, ['year', 'round', 'session', 'table', 'rows', 'path'])
"""
GLOBAL_MANIFEST = f"""
    SELECT file_id, series_id, ({parse_integer(_cell("year"))})::INT AS season,
        ({parse_integer(_cell("round"))})::INT AS round_no, {_cell("session")} AS session_code,
        {_cell("table")} AS table_kind, {parse_integer(_cell("rows"))} AS declared_rows,
        {_normalize_path_separators(_cell("path"))} AS file_path
    FROM ({_parse_records(_MANIFEST_FILES)})
"""

_SELECTED_RESULT_HEADERS = """
    Abbreviation DriverNumber TeamId Position ClassifiedPosition GridPosition Q1 Q2 Q3 RaceTime
    Status Points Laps
""".split()
_SELECTED_LAP_HEADERS = """
    Time DriverNumber LapNumber LapTime Stint Sector1Time Sector2Time Sector3Time SpeedI1 SpeedI2
    SpeedFL SpeedST IsPersonalBest Compound TyreLife FreshTyre LapStartTime TrackStatus Position
    Deleted
""".split()
COLUMN_REPORT = f"""
    SELECT file_id, {SESSION}, table_kind,
        CASE WHEN table_kind = 'weather' THEN header
            ELSE [name FOR name IN wanted IF list_contains(offered, name)] END AS kept_columns,
        [name FOR name IN wanted IF NOT list_contains(offered, name)] AS missing_columns,
        {_N_RECORDS} AS n_rows
    FROM (
        SELECT *,
            CASE table_kind WHEN 'results' THEN {_SELECTED_RESULT_HEADERS} WHEN 'laps' THEN {_SELECTED_LAP_HEADERS}
                ELSE [] END AS wanted,
            header || ['RaceTime' FOR name IN header IF name = 'Time'] AS offered
        FROM ({_SESSION_FILES}) WHERE outcome = 'landed'
    )
"""

_DEDUPLICATED_MANIFEST = f"""
    SELECT {SESSION}, table_kind, declared_rows, file_path, count(*) OVER same AS n_lines
    FROM session_manifest WHERE table_kind IN ('results', 'laps', 'weather')
    WINDOW same AS (PARTITION BY {SESSION}, table_kind)
    QUALIFY manifest_id = min(manifest_id) OVER same
"""

SEASON_COVERAGE = f"""
    WITH planned AS (
        SELECT {EVENT}, true AS from_calendar FROM race_calendar WHERE round_no IS NOT NULL
        UNION
        SELECT series_id, season, unnest(range(1, 25))::INT, false
        FROM session_manifest ANTI JOIN race_calendar USING (series_id, season)
    )
    SELECT {SESSION}, coalesce(table_kind, 'ERROR') AS table_kind,
        CASE WHEN n_lines IS NULL THEN 0 ELSE declared_rows END AS declared_rows, from_calendar
    FROM (SELECT *, unnest(['Q', 'R']) AS session_code FROM planned)
    LEFT JOIN ({_DEDUPLICATED_MANIFEST}) USING ({SESSION})
"""

_INPUTS = ["q_laps", "r_laps", "r_results", "q_weather", "r_weather"]
EVENT_INPUTS = f"""
    SELECT {EVENT}, {EVENT_CODE} AS event_code,
        {expand_template(f"max({_normalize_path_separators('file_path')}) FILTER (input = '@') AS @_path", _INPUTS)}
    FROM (
        SELECT *, lower(session_code) || '_' || table_kind AS input
        FROM ({_DEDUPLICATED_MANIFEST}) WHERE session_code IN ('Q', 'R')
    )
    GROUP BY {EVENT} HAVING bool_or(input = 'r_results')
"""

MANIFEST_RECONCILIATION = f"""
    WITH stored AS (
        SELECT {SESSION}, 'results' AS table_kind FROM session_results
        UNION ALL SELECT {SESSION}, 'laps' FROM laps
        UNION ALL SELECT {SESSION}, 'weather' FROM weather_samples
    )
    SELECT {SESSION}, table_kind, coalesce(n_lines, 0) AS n_lines, declared_rows,
        coalesce(n_found, 0) AS found_rows,
        CASE WHEN n_lines IS NULL THEN 'unlisted' WHEN declared_rows = found_rows THEN 'ok'
            WHEN found_rows = 0 THEN 'absent' ELSE 'differs' END AS verdict
    FROM (SELECT {SESSION}, table_kind, count(*) AS n_found FROM stored GROUP BY ALL)
    FULL JOIN ({_DEDUPLICATED_MANIFEST}) USING ({SESSION}, table_kind)
"""


def _build_imputation_report(
    table_kind: str,
    records_with_driver: str,
    duration_headers: list[str],
    numeric_headers: list[str],
) -> str:
    def resolve_cell(header: str) -> str:
        return _cell(header, "Time") if header == "RaceTime" else _cell(header)

    parse_exprs = [
        f"{parse_duration_micros(resolve_cell(header))} / 1e6"
        for header in duration_headers
    ]
    parse_exprs += [number(resolve_cell(header)) for header in numeric_headers]
    return f"""
        SELECT file_id, {SESSION}, table_kind, column_name, count(n) AS n_rows,
            count(n) FILTER (driver IS NULL) AS n_unnamed, count(n) - count(x) AS n_missing,
            count(own) - count(x) AS n_by_driver, count(field) - count(own) AS n_by_session,
            count(n) - count(field) AS n_left, sum(coalesce(x, own, field)) AS filled_sum
        FROM (SELECT *, unnest(kept_columns) AS column_name FROM ({COLUMN_REPORT}))
        LEFT JOIN (
            SELECT *, 1 AS n, median(x) OVER (PARTITION BY file_id, column_name, driver) AS own,
                median(x) OVER (PARTITION BY file_id, column_name) AS field
            FROM (
                SELECT file_id, driver, unnest({duration_headers + numeric_headers}) AS column_name,
                    unnest([{", ".join(parse_exprs)}]) AS x
                FROM ({records_with_driver})
            )
        ) USING (file_id, column_name)
        WHERE table_kind = '{table_kind}' AND column_name IN {duration_headers + numeric_headers}
        GROUP BY ALL
    """


_CAR_NUMBER = f"{parse_integer(_cell('DriverNumber'))} AS car"
_RESULT_RECORDS_WITH_DRIVER = f"""
    SELECT *, {_cell("Abbreviation")} AS driver, {_CAR_NUMBER} FROM ({_landed_records("results")})
"""
_LAP_RECORDS_WITH_DRIVER = f"""
    FROM (SELECT *, {_CAR_NUMBER} FROM ({_landed_records("laps")})) LEFT JOIN (
        SELECT DISTINCT {SESSION}, car, driver FROM ({_RESULT_RECORDS_WITH_DRIVER}) WHERE driver NOTNULL
    ) USING ({SESSION}, car)
"""
_RESULT_IMPUTATION_REPORT = _build_imputation_report(
    "results",
    _RESULT_RECORDS_WITH_DRIVER,
    ["Q1", "Q2", "Q3", "RaceTime"],
    ["Position", "GridPosition", "Points", "Laps"],
)
_LAP_IMPUTATION_REPORT = _build_imputation_report(
    "laps",
    _LAP_RECORDS_WITH_DRIVER,
    [*_LAP_TIME_HEADERS.values()],
    [*_LAP_NUMBER_HEADERS.values()],
)
FILE_FILL_REPORT = f"({_RESULT_IMPUTATION_REPORT}) UNION ALL ({_LAP_IMPUTATION_REPORT})"
