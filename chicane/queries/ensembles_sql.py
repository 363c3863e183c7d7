"""DuckDB reference SQL for the ranking and ensemble queries."""

from chicane.queries.common_sql import expand_template
from chicane.queries.scores_sql import TEST_SCORES

RACE_KEY = "series_id, event_code"
_ALL_SCORES = "FROM model_scores"
_MODELS = [
    "boost_leafy",
    "boost_long",
    "boost_sampled",
    "logistic_regression",
    "random_forest",
]
_FUSION_EXPRESSIONS = {
    "mean": "avg(y_proba)",
    "weighted": "sum(y_proba * weight)",
    "rank_rrf": "sum(weight / (60 + shared_rank))",
}

_MODEL_CARD_METRICS = """
    SELECT series_id, model_name, CASE WHEN json_type(figure) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(figure AS DOUBLE) END AS figure
    FROM (
        SELECT *, TRY_CAST(card_json AS JSON) -> '$.validation.race_top1' AS figure FROM model_cards
    )
"""


def _compute_weights(scores_sql: str) -> str:
    return f"""
        SELECT *, CASE
            WHEN sum(raw_weight) OVER race > 0 THEN raw_weight / sum(raw_weight) OVER race
            ELSE 1 / count(*) OVER race END AS weight
        FROM (
            SELECT DISTINCT {RACE_KEY}, model_name, figure IS NOT NULL AS from_card,
                coalesce(figure, 1) AS raw_weight
            FROM ({scores_sql}) LEFT JOIN ({_MODEL_CARD_METRICS}) USING (series_id, model_name)
        )
        WINDOW race AS (PARTITION BY {RACE_KEY})
    """


def _rank_scores(scores_sql: str) -> str:
    window_spec = f"PARTITION BY {RACE_KEY}, model_name ORDER BY y_proba DESC"
    return f"""
        SELECT *, rank() OVER ({window_spec})::INT AS shared_rank,
            row_number() OVER ({window_spec}, abbreviation)::INT AS strict_rank
        FROM ({scores_sql})
    """


def _fuse_scores(scores_sql: str, mode: str) -> str:
    return f"""
        SELECT *, row_number() OVER (
            PARTITION BY {RACE_KEY} ORDER BY round(proba_ensemble, 12) DESC, abbreviation
        )::INT AS ensemble_rank
        FROM (
            SELECT {RACE_KEY}, abbreviation, count(*) AS n_models, {_FUSION_EXPRESSIONS[mode]} AS proba_ensemble
            FROM ({_rank_scores(scores_sql)}) JOIN ({_compute_weights(scores_sql)}) USING ({RACE_KEY}, model_name)
            GROUP BY {RACE_KEY}, abbreviation
        )
    """


ENSEMBLE_WEIGHTS = _compute_weights(_ALL_SCORES)
MEAN_ENSEMBLE = _fuse_scores(_ALL_SCORES, "mean")
WEIGHTED_ENSEMBLE = _fuse_scores(_ALL_SCORES, "weighted")
RANK_FUSION_ENSEMBLE = _fuse_scores(_ALL_SCORES, "rank_rrf")

MODEL_RANKS = f"""
    SELECT {RACE_KEY}, abbreviation, model_name, y_proba, shared_rank, strict_rank
    FROM ({_rank_scores(_ALL_SCORES)})
"""

MINMAX_SCORES = f"""
    SELECT {RACE_KEY}, abbreviation, model_name, y_proba,
        (y_proba - min(y_proba) OVER own) / (max(y_proba) OVER own - min(y_proba) OVER own + 1e-9)
            AS scaled_score
    FROM model_scores WINDOW own AS (PARTITION BY {RACE_KEY}, model_name)
"""

MODEL_PICKS = f"""
    SELECT {RACE_KEY}, model_name, strict_rank AS pick_rank, abbreviation, y_proba
    FROM ({MODEL_RANKS}) WHERE strict_rank <= 3
"""

ENSEMBLE_PICKS = " UNION ALL ".join(f"""
    SELECT '{mode}' AS ensemble_mode, {RACE_KEY}, ensemble_rank AS pick_rank, abbreviation,
        proba_ensemble
    FROM ({_fuse_scores(_ALL_SCORES, mode)}) WHERE ensemble_rank <= 3
    """ for mode in _FUSION_EXPRESSIONS)

MODE_HIT_RATES = " UNION ALL ".join(f"""
    SELECT '{mode}' AS ensemble_mode, count(*) AS n_events,
        {expand_template("coalesce(avg((winner_rank <= @)::INT), 0) AS race_top@", ["1", "3"])}
    FROM (
        SELECT min(ensemble_rank) AS winner_rank FROM ({_fuse_scores(TEST_SCORES, mode)})
        SEMI JOIN ({TEST_SCORES} AND y_true = 1) USING ({RACE_KEY}, abbreviation) GROUP BY {RACE_KEY}
    )
    """ for mode in _FUSION_EXPRESSIONS)

EVENT_REPORTS = f"""
    SELECT {RACE_KEY}, abbreviation,
        {expand_template("any_value(y_proba) FILTER (model_name = '@') AS proba_@", _MODELS)},
        any_value(proba_ensemble) AS proba_ensemble,
        {expand_template("any_value(strict_rank) FILTER (model_name = '@') AS rank_proba_@", _MODELS)},
        any_value(ensemble_rank) AS rank_proba_ensemble
    FROM ({MODEL_RANKS}) JOIN ({RANK_FUSION_ENSEMBLE}) USING ({RACE_KEY}, abbreviation)
    GROUP BY {RACE_KEY}, abbreviation
"""
