"""Top-k hit rates for race winner predictions, and model rankings based on them.

Score ties are broken by entrant identifier. Using row order would leak the label, since results
tend to be stored in finishing order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.keys import EVENT_CODE_KEY, RACE, event_code, in_session
from chicane.operators.frames import aggregate, lookup_join, union_by_name
from chicane.operators.grouping import group_rows, top_k_per_group
from chicane.operators.metrics import DEFAULT_THRESHOLD, classification_metrics

DEFAULT_KS = (1, 3)
# Metrics equal to this many decimals are tied, so summation order does not affect the ranking.
TIE_DECIMALS = 12


def descending_score_order(
    score_col: Column | str = "y_proba", ties: Sequence[str] = ("abbreviation",)
) -> list[Column]:
    return [F.desc(score_col), *(F.asc_nulls_last(name) for name in ties)]


def hit_rate_columns(ks: Sequence[int] = DEFAULT_KS) -> list[str]:
    return [f"race_top{k}" for k in ks]


def hit_rates(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    ks: Sequence[int] = DEFAULT_KS,
    ties: Sequence[str] = ("abbreviation",),
) -> DataFrame:
    """Compute ``race_top<k>``, the fraction of events with a winner in the top ``k`` scores.

    ``n_events`` counts events with a winner; ``n_skipped`` counts those excluded for having none.
    """
    race_keys = list(dict.fromkeys([*group_cols, *EVENT_CODE_KEY]))
    top_k_df = top_k_per_group(
        scored_df, race_keys, descending_score_order(ties=ties), max(ks), "_rank"
    )
    combined_df = union_by_name(
        [
            scored_df.select(*race_keys, "y_true"),
            top_k_df.select(*race_keys, "y_true", "_rank"),
        ]
    )
    winner_aggs = {
        "has_winner": "bool_or(y_true = 1)",
        "winner_rank": "min(_rank) FILTER (WHERE y_true = 1)",
    }
    metric_aggs = {
        "n_events": "count_if(has_winner)",
        "n_skipped": "count_if(NOT has_winner)",
    }
    for k, name in zip(ks, hit_rate_columns(ks)):
        metric_aggs[name] = (
            f"count_if(winner_rank <= {k}) / greatest(count_if(has_winner), 1)"
        )
    return aggregate(
        aggregate(combined_df, race_keys, winner_aggs), group_cols, metric_aggs
    )


def winner_ranks(
    scored_df: DataFrame, group_cols: Sequence[str], ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Return the top pick and the best predicted rank of a winner for each event with a winner."""
    ranked_races = group_rows(
        scored_df, [*group_cols, *EVENT_CODE_KEY]
    ).with_row_number("_rank", descending_score_order())
    summary_df = ranked_races.summarise(
        {
            "n_entrants": "count(*)",
            "top_pick": "min_by(abbreviation, _rank)",
            "winner": "min_by(abbreviation, _rank) FILTER (WHERE y_true = 1)",
            "winner_rank": "min(_rank) FILTER (WHERE y_true = 1)",
        }
    )
    hit_flags = {f"hit_top{k}": F.col("winner_rank") <= k for k in ks}
    return summary_df.where("winner_rank IS NOT NULL").withColumns(hit_flags)


def all_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    ks: Sequence[int] = DEFAULT_KS,
    ties: Sequence[str] = ("abbreviation",),
) -> DataFrame:
    """Compute classification metrics, hit rates and their counts for each group."""
    classification_df = classification_metrics(scored_df, group_cols, threshold)
    return lookup_join(
        classification_df,
        hit_rates(scored_df, group_cols, ks, ties),
        group_cols,
        "inner",
    )


def with_model_rank(metrics_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rank the models within each group by ``race_top1``, if present, then by ``roc_auc``."""
    metric_cols = [
        name for name in ("race_top1", "roc_auc") if name in metrics_df.columns
    ]
    sort_order = [F.round(name, TIE_DECIMALS).desc_nulls_last() for name in metric_cols]
    rank_window = Window.partitionBy(*partition_cols).orderBy(*sort_order, "model_name")
    return metrics_df.withColumn("place", F.row_number().over(rank_window))


def label_scores(scores_df: DataFrame, results: DataFrame) -> DataFrame:
    """Add labels and ``season`` from the race results. Events without results are dropped."""
    race_results_df = results.where(in_session(RACE)).withColumn(
        "event_code", event_code()
    )
    entrant_keys = [*EVENT_CODE_KEY, "abbreviation"]
    winners_df = (
        race_results_df.where("finish_pos = 1")
        .select(*entrant_keys, F.lit(1).alias("y_true"))
        .distinct()
    )
    completed_events_df = race_results_df.select(*EVENT_CODE_KEY, "season").distinct()
    matched_scores_df = lookup_join(
        scores_df.drop("y_true"), completed_events_df, EVENT_CODE_KEY, "inner"
    )
    return matched_scores_df.join(winners_df, entrant_keys, "left").fillna(
        0, ["y_true"]
    )
