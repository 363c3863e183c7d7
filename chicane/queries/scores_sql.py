"""DuckDB SQL equivalents of the metric queries."""

from chicane.queries.common_sql import EVENT_CODE, TYPED_RESULTS, expand_template

SPLIT_MODEL = "split_name, model_name"
LABELLED_SCORES = "FROM model_scores WHERE y_true IS NOT NULL"
TEST_SCORES = f"{LABELLED_SCORES} AND split_name = 'test'"

_METRIC_COLUMNS = """
    accuracy, "precision", recall, f1, roc_auc, pr_auc, log_loss, brier, race_top1, race_top3
"""


def _threshold_metrics(scores_sql: str, group_cols: str) -> str:
    return f"""
        SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
            tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
            2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM (
            SELECT {group_cols},
                count(*) FILTER (y_proba >= 0.5 AND y_true = 1) AS tp,
                count(*) FILTER (y_proba >= 0.5 AND y_true = 0) AS fp,
                count(*) FILTER (y_proba < 0.5 AND y_true = 1) AS fn,
                count(*) FILTER (y_proba < 0.5 AND y_true = 0) AS tn
            FROM ({scores_sql}) GROUP BY {group_cols}
        )
    """


def _ranking_metrics(scores_sql: str, group_cols: str) -> str:
    """Build SQL for ROC AUC (from the sum of the positives' mid-ranks) and average precision."""
    return f"""
        SELECT {group_cols}, sum(y_true)::BIGINT AS n_pos, sum(1 - y_true)::BIGINT AS n_neg,
            (sum(y_true * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0)
                AS roc_auc,
            avg(precision_here) FILTER (y_true = 1) AS pr_auc
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                avg(y_true) OVER (PARTITION BY {group_cols} ORDER BY y_proba DESC) AS precision_here
            FROM ({scores_sql}) WINDOW rising AS (PARTITION BY {group_cols} ORDER BY y_proba)
        )
        GROUP BY {group_cols}
    """


def _probability_losses(scores_sql: str, group_cols: str) -> str:
    return f"""
        SELECT {group_cols}, count(*) AS n_rows, avg(-ln(if(y_true = 1, p, 1 - p))) AS log_loss,
            avg((y_proba - y_true) ** 2) AS brier
        FROM (SELECT *, greatest(1e-6, least(y_proba, 1 - 1e-6)) AS p FROM ({scores_sql})) GROUP BY {group_cols}
    """


def _race_rankings(scores_sql: str, group_cols: str) -> str:
    series_group_cols = (
        group_cols if "series_id" in group_cols else f"{group_cols}, series_id"
    )
    return f"""
        SELECT {series_group_cols}, event_code,
            list(abbreviation ORDER BY y_proba DESC, abbreviation) AS entrants,
            list_position(list(y_true ORDER BY y_proba DESC, abbreviation), 1) AS winner_rank
        FROM ({scores_sql}) GROUP BY {series_group_cols}, event_code
    """


def hit_rates(scores_sql: str, group_cols: str) -> str:
    hit_rate_template = (
        "count(*) FILTER (winner_rank <= @) / greatest(n_events, 1) AS race_top@"
    )
    return f"""
        SELECT {group_cols}, count(winner_rank) AS n_events, count(*) - n_events AS n_skipped,
            {expand_template(hit_rate_template, ["1", "3"])}
        FROM ({_race_rankings(scores_sql, group_cols)}) GROUP BY {group_cols}
    """


def _leaderboard(scores_sql: str, partition_col: str, count_cols: str = "") -> str:
    group_cols = f"{partition_col}, model_name"
    return f"""
        SELECT {group_cols}, {count_cols} {_METRIC_COLUMNS}, row_number() OVER (
            PARTITION BY {partition_col}
            ORDER BY round(race_top1, 12) DESC, round(roc_auc, 12) DESC NULLS LAST, model_name
        )::INT AS place
        FROM ({_threshold_metrics(scores_sql, group_cols)})
        JOIN ({_ranking_metrics(scores_sql, group_cols)}) USING ({group_cols})
        JOIN ({_probability_losses(scores_sql, group_cols)}) USING ({group_cols})
        JOIN ({hit_rates(scores_sql, group_cols)}) USING ({group_cols})
    """


THRESHOLD_METRICS = _threshold_metrics(LABELLED_SCORES, SPLIT_MODEL)
RANKING_METRICS = _ranking_metrics(LABELLED_SCORES, SPLIT_MODEL)
PROBABILITY_LOSSES = _probability_losses(LABELLED_SCORES, SPLIT_MODEL)
HIT_RATES = hit_rates(LABELLED_SCORES, SPLIT_MODEL)
SPLIT_LEADERBOARDS = _leaderboard(LABELLED_SCORES, "split_name")
SERIES_LEADERBOARDS = _leaderboard(TEST_SCORES, "series_id", "n_rows, n_events,")

ROC_CURVE = f"""
    WITH points AS (
        SELECT DISTINCT model_name, dense_rank() OVER falling AS point_no, y_proba AS threshold,
            (sum(y_true) OVER falling)::BIGINT AS tp, (sum(1 - y_true) OVER falling)::BIGINT AS fp
        FROM ({TEST_SCORES}) WINDOW falling AS (PARTITION BY model_name ORDER BY y_proba DESC)
        UNION SELECT model_name, 0, NULL, 0, 0 FROM ({TEST_SCORES})
    )
    SELECT *, {expand_template("@ / nullif(max(@) OVER (PARTITION BY model_name), 0) AS @r", ["tp", "fp"])}
    FROM points
"""

WINNER_RANKS = f"""
    SELECT {SPLIT_MODEL}, series_id, event_code, len(entrants) AS n_entrants,
        entrants[1] AS top_pick, entrants[winner_rank] AS winner, winner_rank,
        winner_rank <= 1 AS hit_top1, winner_rank <= 3 AS hit_top3
    FROM ({_race_rankings(LABELLED_SCORES, SPLIT_MODEL)}) WHERE winner_rank IS NOT NULL
"""

_SCORES_WITH_RESULTS = f"""
    SELECT model_name, season, series_id, event_code, abbreviation, y_proba,
        coalesce(list_contains(winners, abbreviation), false)::INT AS y_true
    FROM model_scores JOIN (
        SELECT series_id, season, {EVENT_CODE} AS event_code,
            list(abbreviation) FILTER (finish_pos = 1) AS winners
        FROM ({TYPED_RESULTS}) WHERE session_code = 'R' GROUP BY ALL
    ) USING (series_id, event_code)
    WHERE split_name = 'live'
"""
LIVE_HIT_RATES = hit_rates(_SCORES_WITH_RESULTS, "model_name, season")
