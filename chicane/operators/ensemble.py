"""Rank each event's entrants per model and combine the models into an ensemble ranking.

Scores are in long format: one row per event, entrant and ``model_name``, with its ``y_proba``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions.text import extract_json_number
from chicane.keys import EVENT_CODE_KEY
from chicane.operators.frames import aggregate, lookup_join
from chicane.operators.grouping import Grouped, group_rows, top_k_per_group
from chicane.operators.race_metrics import (
    DEFAULT_KS,
    TIE_DECIMALS,
    descending_score_order,
    hit_rates,
)

EVENT_MODEL_KEY = [*EVENT_CODE_KEY, "model_name"]
DEFAULT_TOP_K = 3
# The reciprocal rank fusion constant (Cormack, Clarke and Buettcher, SIGIR 2009).
RANK_FUSION_OFFSET = 60
# Avoids division by zero in min-max scaling when all scores in an event are equal.
MINMAX_EPSILON = 1e-9

# Each score's contribution to the entrant's ensemble score, by mode. A model that did not score
# an entrant contributes nothing.
_FUSION_TERMS = {
    "mean": "y_proba",
    "weighted": "weight * y_proba",
    "rank_rrf": f"weight / ({RANK_FUSION_OFFSET} + shared_rank)",
}
MODES = list(_FUSION_TERMS)
# A common misspelling of ``rank_rrf`` in existing config files.
MODE_ALIASES = {"rank_rff": "rank_rrf"}


def resolve_mode(mode: str) -> str:
    """Return the canonical name of an ensemble mode, or raise ``ValueError`` if it is unknown."""
    name = MODE_ALIASES.get(mode.lower(), mode.lower())
    if name not in MODES:
        raise ValueError(
            f"Unknown ensemble mode {mode!r}; choose from {', '.join(MODES)}"
        )
    return name


def ensemble_weights(scores: DataFrame, model_cards: DataFrame) -> DataFrame:
    """Weight the models that scored each event by their model cards' validation ``race_top1``.

    A missing metric defaults to 1. If an event's metrics do not sum to a positive number, its
    models are weighted equally. Model cards without a ``series_id`` column apply to every series.
    If ``scores`` has no event columns, the result is one global weight per model.
    """
    event_key = [name for name in EVENT_CODE_KEY if name in scores.columns]
    join_keys = [
        name for name in ("series_id", "model_name") if name in model_cards.columns
    ]
    hit_rate = extract_json_number("card_json", "validation.race_top1")
    metrics = model_cards.select(*join_keys, hit_rate.alias("figure"))
    models = (
        scores.select(*event_key, "model_name")
        .distinct()
        .join(metrics, join_keys, "left")
    )
    raw_weights = models.selectExpr(
        *event_key,
        "model_name",
        "figure IS NOT NULL AS from_card",
        "coalesce(figure, 1) AS raw_weight",
    )
    window = Window.partitionBy(*event_key)
    total = F.sum("raw_weight").over(window)
    weight = F.when(total > 0, F.col("raw_weight") / total).otherwise(
        1 / F.count("*").over(window)
    )
    return raw_weights.withColumn("weight", weight)


def get_weights_for_mode(
    mode: str, scores: DataFrame, model_cards: DataFrame
) -> DataFrame:
    """Return the model weights for an ensemble mode. ``mean`` ignores the model cards."""
    return ensemble_weights(
        scores, model_cards.limit(0) if mode == "mean" else model_cards
    )


def with_model_ranks(scores: DataFrame) -> DataFrame:
    """Add ``shared_rank`` (equal for ties) and ``strict_rank`` within each event and model."""
    return _with_rank_columns(
        group_rows(scores, EVENT_MODEL_KEY), "abbreviation"
    ).rows()


def with_minmax_scores(scores: DataFrame) -> DataFrame:
    """Add ``scaled_score``: each model's scores min-max scaled to [0, 1) within each event."""
    bounds = {"_low": "min(y_proba)", "_high": "max(y_proba)"}
    scores_with_bounds = group_rows(scores, EVENT_MODEL_KEY).with_figures(bounds).rows()
    scaled_score = F.expr(f"(y_proba - _low) / (_high - _low + {MINMAX_EPSILON}D)")
    return scores_with_bounds.withColumn("scaled_score", scaled_score).drop(*bounds)


def model_top_k(
    scores: DataFrame, k: int = DEFAULT_TOP_K, entrant: str = "abbreviation"
) -> DataFrame:
    """Return each model's top ``k`` entrants per event, ranked by ``pick_rank``."""
    return top_k_per_group(
        scores, EVENT_MODEL_KEY, descending_score_order(ties=[entrant]), k, "pick_rank"
    )


def ensemble_ranking(
    scores: DataFrame, mode: str, weights: DataFrame | None = None
) -> DataFrame:
    """Compute ``proba_ensemble`` and ``ensemble_rank`` per entrant. ``mean`` needs no weights."""
    agg_exprs = {"n_models": "count(*)", "proba_ensemble": _fusion_sql(mode)}
    by_event = group_rows(scores, EVENT_CODE_KEY)
    if mode == "rank_rrf":
        by_event = _with_shared_rank(by_event.regroup(EVENT_MODEL_KEY)).regroup(
            EVENT_CODE_KEY
        )
    fused_scores = by_event.transform(
        lambda df: _fuse_scores(df, weights, ["abbreviation"], agg_exprs)
    )
    return fused_scores.with_row_number(
        "ensemble_rank", _ensemble_sort_order("abbreviation")
    ).rows()


def ensemble_top_k(
    scores: DataFrame, weights: DataFrame, modes: Sequence[str], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` entrants per event and ``ensemble_mode``, ranked by ``pick_rank``."""
    group_keys = ["ensemble_mode", *EVENT_CODE_KEY]
    fused_scores = _fuse_by_mode(scores, weights, modes, {})
    top_k_df = top_k_per_group(
        fused_scores, group_keys, _ensemble_sort_order("abbreviation"), k, "pick_rank"
    )
    return top_k_df.select(*group_keys, "pick_rank", "abbreviation", "proba_ensemble")


def backtest_modes(
    labeled_scores: DataFrame, weights: DataFrame, ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Compute the hit rates of every ensemble mode on labeled scores."""
    fused_scores = _fuse_by_mode(
        labeled_scores, weights, MODES, {"y_true": "max(y_true)"}
    )
    rounded_scores = fused_scores.withColumn(
        "y_proba", F.round("proba_ensemble", TIE_DECIMALS)
    )
    rates = hit_rates(rounded_scores, ["ensemble_mode"], ks).drop("n_skipped")
    mode_col = F.explode(F.lit(MODES)).alias("ensemble_mode")
    modes_df = labeled_scores.sparkSession.range(1).select(mode_col)
    return modes_df.join(rates, "ensemble_mode", "left").fillna(0)


def prediction_report(
    scores: DataFrame,
    weights: DataFrame,
    mode: str,
    model_names: Sequence[str],
    entrant: str = "abbreviation",
    details: Sequence[str] = (),
    exact_ties: bool = False,
) -> DataFrame:
    """Return each entrant's ``proba_<m>`` and ``rank_proba_<m>`` for each model and the ensemble.

    ``details`` lists additional entrant columns. Models not in ``model_names`` contribute to the
    ensemble but get no columns. With ``exact_ties``, ensemble scores tie only when exactly equal,
    rather than when equal after rounding to ``TIE_DECIMALS``.
    """
    model_filters = {
        name: f"FILTER (WHERE model_name = '{name}')" for name in model_names
    }
    agg_exprs = {
        **{
            f"proba_{name}": f"max(y_proba) {clause}"
            for name, clause in model_filters.items()
        },
        "proba_ensemble": _fusion_sql(mode, repeatable=exact_ties),
        **{
            f"rank_proba_{name}": f"max(strict_rank) {clause}"
            for name, clause in model_filters.items()
        },
    }
    order = (
        descending_score_order("proba_ensemble", [entrant])
        if exact_ties
        else _ensemble_sort_order(entrant)
    )
    return (
        _with_rank_columns(
            group_rows(scores, EVENT_CODE_KEY).regroup(EVENT_MODEL_KEY), entrant
        )
        .regroup(EVENT_CODE_KEY)
        .transform(lambda df: _fuse_scores(df, weights, [entrant, *details], agg_exprs))
        .with_row_number("rank_proba_ensemble", order)
        .rows()
    )


def _fusion_sql(mode: str, repeatable: bool = False) -> str:
    """Build the SQL aggregate expression for the ensemble score.

    With ``repeatable``, the per-model terms are summed in sorted order, so the same terms always
    give a bit-identical result.
    """
    sorted_sum_sql = f"aggregate(sort_array(collect_list({_FUSION_TERMS[mode]})), 0D, (sum, x) -> sum + x)"
    sum_sql = sorted_sum_sql if repeatable else f"sum({_FUSION_TERMS[mode]})"
    return f"{sum_sql} / count(*)" if mode == "mean" else sum_sql


def _ensemble_sort_order(entrant: str) -> list[Column]:
    return descending_score_order(F.round("proba_ensemble", TIE_DECIMALS), [entrant])


def _with_shared_rank(by_model: Grouped) -> Grouped:
    return by_model.with_shared_rank("shared_rank", "y_proba", descending=True)


def _with_rank_columns(by_model: Grouped, entrant: str) -> Grouped:
    strict_order = descending_score_order(ties=[entrant])
    return _with_shared_rank(by_model).with_row_number("strict_rank", strict_order)


def _fuse_scores(
    scores: DataFrame,
    weights: DataFrame | None,
    entrant: Sequence[str],
    agg_exprs: dict[str, str],
) -> DataFrame:
    if weights is not None:
        join_keys = [name for name in EVENT_MODEL_KEY if name in weights.columns]
        scores = lookup_join(
            scores, weights.select(*join_keys, "weight"), join_keys, "inner"
        )
    return aggregate(scores, [*EVENT_CODE_KEY, *entrant], agg_exprs)


def _fuse_by_mode(
    scores: DataFrame,
    weights: DataFrame,
    modes: Sequence[str],
    extra_agg_exprs: dict[str, str],
) -> DataFrame:
    """Return one row per entrant and ``ensemble_mode``, computing all modes in one aggregation."""
    if "rank_rrf" in modes:
        scores = _with_shared_rank(group_rows(scores, EVENT_MODEL_KEY)).rows()
    agg_exprs = {mode: _fusion_sql(mode) for mode in modes}
    fused_scores = _fuse_scores(
        scores, weights, ["abbreviation"], agg_exprs | extra_agg_exprs
    )
    id_cols = [*EVENT_CODE_KEY, "abbreviation", *extra_agg_exprs]
    return fused_scores.unpivot(id_cols, list(modes), "ensemble_mode", "proba_ensemble")
