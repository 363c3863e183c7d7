"""DuckDB SQL equivalents of the entry sheet, split and feature preprocessing queries."""

from chicane.queries.common_sql import (
    TYPED_RESULTS,
    WEATHER_MEASURES,
    parse_clock_seconds,
    expand_template,
    number,
)
from chicane.queries.features_sql import (
    DRIVER_FEATURES,
    FEATURE_TABLE,
    filter_by_manifest,
    race_results,
)

_CATEGORICAL_FEATURES = ["abbreviation", "team", "q_best_compound"]
_QUALIFYING_FEATURES = """
    q_laps q_best_lap_s q_top3_mean_s q_median_pace_s q_pace_std_s q_p95_s q_pb_rate q_max_speed_st
    q_max_speed_fl q_max_speed_i1 q_max_speed_i2 q_compounds_used
""".split()
_WEATHER_FEATURES = [
    *(f"wx_q_{name}" for name in ("wx_samples", "wx_span_s", "rain_rate", "rain_any")),
    *(
        f"wx_q_{name}_{stat}"
        for name in WEATHER_MEASURES
        for stat in ("mean", "std", "min", "max")
    ),
    *(f"wx_q_wind_dir_{component}_mean" for component in ("x", "y", "deg")),
]
_NUMERIC_FEATURES = [
    "season",
    "round_no",
    "driver_number",
    "grid_pos",
    *_QUALIFYING_FEATURES,
    *_WEATHER_FEATURES,
]
_IS_WINNER = "coalesce(finish_pos = 1, false)::INT"

NORMALIZED_SHEETS = f"""
    SELECT *, least(q1_s, q2_s, q3_s) AS quali_best_s FROM (
        SELECT entry_id, series_id, event_code, {number("grid_pos")} AS grid_pos,
            {number("driver_number")} AS driver_number, driver, team, abbreviation, quali_laps,
            {expand_template(parse_clock_seconds("@") + " AS @_s", ["q1", "q2", "q3"])}
        FROM entry_sheets
    )
"""

ALIGNED_ENTRY_SHEETS = f"""
    SELECT entry_id, series_id, event_code, abbreviation, team, 'missing' AS q_best_compound,
        NULL::DOUBLE AS season, NULL::DOUBLE AS round_no, driver_number, grid_pos,
        {expand_template("NULL::DOUBLE AS @", _QUALIFYING_FEATURES + _WEATHER_FEATURES)}
    FROM ({NORMALIZED_SHEETS})
"""

TRAINING_FRAME = f"""
    SELECT result_id, series_id, event_code, {_IS_WINNER} AS is_winner, season, round_no,
        abbreviation, driver_number, team, grid_pos, COLUMNS('^q_'), COLUMNS('^wx_q_')
    FROM ({FEATURE_TABLE})
"""

FEATURE_ROLES = f"""
    WITH features AS MATERIALIZED ({FEATURE_TABLE}),
    counted AS (
        UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM features)
        ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_filled
    )
    SELECT column_name,
        CASE WHEN column_name IN ('result_id', 'series_id', 'event_code') THEN 'key'
            WHEN column_name IN ('finish_pos', 'pos_gain', 'points', 'laps_completed', 'race_gap_s')
                THEN 'dropped'
            WHEN regexp_full_match(column_name, 'abbreviation|team|status|.*_compound')
                THEN 'categorical'
            ELSE 'numeric' END AS basic_role,
        CASE WHEN basic_role = 'key' OR list_contains({_CATEGORICAL_FEATURES + _NUMERIC_FEATURES}, column_name)
            THEN basic_role ELSE 'dropped' END AS pre_race_role,
        n_filled, n_rows - n_filled AS n_missing
    FROM counted
"""

GROUPED_SPLIT = f"""
    WITH events AS (
        SELECT series_id, event_code, count(*) AS n_rows, sum({_IS_WINNER})::BIGINT AS n_winners,
            row_number() OVER (ORDER BY md5('42:' || series_id || ':' || event_code)) AS place,
            count(*) OVER () AS n_events
        FROM ({filter_by_manifest(race_results(TYPED_RESULTS), "R", "results")}) GROUP BY series_id, event_code
    )
    SELECT series_id, event_code,
        CASE WHEN place <= n_test THEN 'test'
            WHEN place <= n_test + (3 * (n_events - n_test) + 16) // 17 THEN 'val'
            ELSE 'train' END AS split_name,
        n_rows, n_winners
    FROM (SELECT *, (3 * n_events + 19) // 20 AS n_test FROM events)
"""

CLASS_WEIGHTS = f"""
    SELECT unnest([0, 1]) AS is_winner, unnest([n_others, n_won]) AS n_rows,
        unnest([1, n_others / n_won]) AS weight,
        unnest([n_all / (2 * n_others), n_all / (2 * n_won)]) AS balanced_weight
    FROM (
        SELECT sum(n_rows)::BIGINT AS n_all, sum(n_winners)::BIGINT AS n_won,
            n_all - n_won AS n_others
        FROM ({GROUPED_SPLIT}) WHERE split_name = 'train'
    )
"""


def _with_split(source_sql: str) -> str:
    splits_sql = f"SELECT series_id, event_code, split_name FROM ({GROUPED_SPLIT})"
    return f"SELECT * FROM ({source_sql}) JOIN ({splits_sql}) USING (series_id, event_code)"


HOLDOUT = f"""
    SELECT * EXCLUDE (split_name) FROM ({_with_split(TRAINING_FRAME)}) WHERE split_name = 'test'
"""


def _preprocessing_ctes(source_sql: str, numeric_cols: list[str]) -> str:
    """Build CTEs that unpivot the features and compute statistics on the train split."""
    return f"""
        WITH frame AS MATERIALIZED ({_with_split(source_sql)}),
        number_cells AS (
            SELECT result_id, split_name, unnest({numeric_cols}) AS feature,
                unnest([{expand_template("@::DOUBLE", numeric_cols)}]) AS x
            FROM frame
        ),
        category_cells AS (
            SELECT result_id, split_name, unnest({_CATEGORICAL_FEATURES}) AS feature,
                unnest([{expand_template("@", _CATEGORICAL_FEATURES)}]) AS category
            FROM frame
        ),
        numbers AS (
            SELECT feature, count(x) AS n_filled, any_value(fill) AS fill_value,
                avg(coalesce(x, fill)) AS centre, min(x) < max(x) AS kept,
                CASE WHEN NOT kept THEN 0 ELSE var_pop(coalesce(x, fill)) END AS variance,
                CASE WHEN NOT kept THEN 1 ELSE stddev_pop(coalesce(x, fill)) END AS scale
            FROM (
                SELECT *, median(x) OVER (PARTITION BY feature) AS fill
                FROM number_cells WHERE split_name = 'train'
            )
            GROUP BY feature
        ),
        categories AS (
            SELECT feature, category,
                (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS slot,
                count(*) AS n_train,
                row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1
                    AS is_fill
            FROM category_cells WHERE split_name = 'train' AND category IS NOT NULL
            GROUP BY feature, category
        ),
        indicator_cells AS (
            SELECT result_id, split_name,
                feature || '=' || coalesce(cell.category, fill.category) AS encoded_feature
            FROM category_cells cell JOIN (FROM categories WHERE is_fill) fill USING (feature)
        ),
        indicators AS (
            SELECT encoded_feature,
                count(*) / (SELECT count(*) FROM frame WHERE split_name = 'train') AS share
            FROM indicator_cells WHERE split_name = 'train' GROUP BY encoded_feature
        )
    """


_PREPROCESSING_CTES = _preprocessing_ctes(TRAINING_FRAME, _NUMERIC_FEATURES)

NUMERIC_STATISTICS = f"{_PREPROCESSING_CTES} SELECT feature, n_filled, fill_value, centre, scale FROM numbers"

CATEGORY_STATISTICS = f"{_preprocessing_ctes(DRIVER_FEATURES, _QUALIFYING_FEATURES)} SELECT * FROM categories"

ENCODED_VARIANCES = f"""
    {_PREPROCESSING_CTES}
    SELECT feature AS encoded_feature, variance, kept FROM numbers WHERE n_filled > 0
    UNION ALL SELECT encoded_feature, share * (1 - share), share < 1 FROM indicators
"""

MODEL_MATRIX = f"""
    {_PREPROCESSING_CTES}
    SELECT result_id, feature AS encoded_feature, split_name,
        (coalesce(x, fill_value) - centre) / scale AS feature_value
    FROM number_cells JOIN numbers USING (feature) WHERE kept
    UNION ALL
    SELECT result_id, encoded_feature, split_name, 1
    FROM indicator_cells JOIN indicators USING (encoded_feature) WHERE share < 1
"""
