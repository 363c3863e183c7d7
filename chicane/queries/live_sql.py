"""DuckDB reference SQL that computes the final output of the streaming jobs in batch.

The streaming file catalog and weather summary match their batch versions and are not repeated here.
"""

from chicane.queries import ensembles_sql, laps_sql, scores_sql
from chicane.queries.common_sql import EVENT, SESSION, TYPED_LAPS

LANDED_LAP_COUNTS = f"""
    SELECT {SESSION}, count(*) AS n_laps, count(lap_time) AS n_timed,
        count(*) FILTER (deleted) AS n_deleted, sum(lap_time) / 1e6 AS total_time_s
    FROM (SELECT DISTINCT * FROM ({TYPED_LAPS})) GROUP BY {SESSION}
"""

QUALIFYING_BOARD = f"""
    SELECT {EVENT}, driver_number, count(*) AS q_laps, min(lap_time) / 1e6 AS q_best_lap_s,
        (min(lap_time) - min(min(lap_time)) OVER (PARTITION BY {EVENT})) / 1e6 AS gap_s,
        rank() OVER (PARTITION BY {EVENT} ORDER BY min(lap_time))::INT AS place
    FROM ({TYPED_LAPS})
    WHERE session_code = 'Q' AND driver_number IS NOT NULL
        AND NOT deleted AND lap_time BETWEEN 30e6 AND 200e6
    GROUP BY {EVENT}, driver_number
"""

_LAPS_BY_CAR = f"SELECT *, driver_number AS abbreviation FROM ({TYPED_LAPS})"
CAR_RACE_PACE = f"""
    SELECT {EVENT}, driver_number, count(*) AS n_laps, {laps_sql.RACE_PACE_AGGREGATES}
    FROM ({laps_sql.valid_race_laps(_LAPS_BY_CAR)}) GROUP BY {EVENT}, driver_number
"""

WEIGHTED_PICKS = f"""
    SELECT series_id, event_code, ensemble_rank AS pick_rank, abbreviation, proba_ensemble
    FROM ({ensembles_sql.WEIGHTED_ENSEMBLE}) WHERE ensemble_rank <= 3
"""

RUNNING_METRICS = f"""
    SELECT * EXCLUDE (n_rows) FROM ({scores_sql.THRESHOLD_METRICS})
    JOIN ({scores_sql.PROBABILITY_LOSSES}) USING ({scores_sql.SPLIT_MODEL})
"""
