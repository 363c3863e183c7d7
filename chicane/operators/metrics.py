"""Binary classification metrics for race winner predictions.

The metric functions take labelled rows with ``y_true`` and ``y_proba``, and evaluate each group of
the ``by`` columns (for example, model and split) independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.operators.frames import aggregate, lookup_join
from chicane.operators.grouping import Grouped, group_rows
from chicane.runtime import checkpoint

DEFAULT_THRESHOLD = 0.5
# Clip scores this far from 0 and 1, where the log loss would otherwise be infinite.
LOG_LOSS_CLIP = 1e-6

CONFUSION_COUNTS = ["tp", "fp", "fn", "tn"]
THRESHOLD_METRICS = ["accuracy", "precision", "recall", "f1"]
RANKING_METRICS = ["roc_auc", "pr_auc"]
LOSS_METRICS = ["log_loss", "brier"]
CLASSIFICATION_METRICS = [*THRESHOLD_METRICS, *RANKING_METRICS, *LOSS_METRICS]

# Approximate metrics bin scores by log-odds, which range from -745 to 37 in double precision.
_BINS_PER_LOGIT = 128
_LOGIT_RANGE = (-746, 38)
ESTIMATE_TOLERANCES = {"roc_auc": 0.005, "pr_auc": 0.02}

# Each row is weighted by its ``pos`` (winner) and ``neg`` (non-winner) counts, so these aggregates
# work on both individual rows and a score histogram.
_RANKING_AGGREGATES = {
    "n_pos": "sum(pos)",
    "n_neg": "sum(neg)",
    "roc_auc": "try_divide(sum(neg * (running_pos - pos / 2)), double(sum(pos)) * sum(neg))",
    "pr_auc": "try_divide(sum(pos * (running_pos / (running_pos + running_neg))), sum(pos))",
}
_CLIPPED_PROBA = f"least(greatest(y_proba, {LOG_LOSS_CLIP}D), {1 - LOG_LOSS_CLIP}D)"
_LOSS_AGGREGATES = {
    "n_rows": "sum(pos + neg)",
    "log_loss": f"-sum(pos * ln({_CLIPPED_PROBA}) + neg * ln(1 - {_CLIPPED_PROBA})) / sum(pos + neg)",
    "brier": "sum(pos * pow(1 - y_proba, 2) + neg * pow(y_proba, 2)) / sum(pos + neg)",
}


def _threshold_aggregates(threshold: float) -> dict[str, str]:
    """Build SQL for the confusion counts and threshold metrics. Division by zero yields 0."""
    tp, fp = (
        f"sum(if(y_proba >= {threshold}D, {count}, 0))" for count in ("pos", "neg")
    )
    fn = f"(sum(pos) - {tp})"
    tn = f"(sum(neg) - {fp})"
    ratios = {
        "accuracy": (f"{tp} + {tn}", "sum(pos + neg)"),
        "precision": (tp, f"{tp} + {fp}"),
        "recall": (tp, "sum(pos)"),
        "f1": (f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
    metric_exprs = {
        name: f"coalesce(try_divide({num}, {denom}), 0)"
        for name, (num, denom) in ratios.items()
    }
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn, **metric_exprs}


def filter_labelled(predictions: DataFrame) -> DataFrame:
    """Keep rows with a non-null label."""
    return predictions.where("y_true IS NOT NULL")


def with_prediction(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``y_pred``: 1 for scores at or above the threshold, 0 for scores below it."""
    return scores.withColumn("y_pred", (F.col("y_proba") >= threshold).cast("int"))


def pointwise_metrics(
    predictions: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, threshold metrics and losses. Uses only sums, so supports streaming."""
    return aggregate(
        _to_class_indicators(predictions, by),
        by,
        _threshold_aggregates(threshold) | _LOSS_AGGREGATES,
    )


def reliability_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute calibration metrics: mean predicted probability, observed win rate and losses."""
    calibration_aggregates = {
        "n_rows": "sum(pos + neg)",
        "mean_proba": "sum((pos + neg) * y_proba) / sum(pos + neg)",
        "win_rate": "sum(pos) / sum(pos + neg)",
    }
    return aggregate(
        _to_class_indicators(predictions, by),
        by,
        calibration_aggregates | _LOSS_AGGREGATES,
    )


def ranking_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC (ties count as 0.5) and the step-wise average precision."""
    return aggregate(_cumulative_histogram(predictions, by), by, _RANKING_AGGREGATES)


def classification_metrics(
    predictions: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute both pointwise and ranking metrics from a single score histogram."""
    aggregates = (
        _threshold_aggregates(threshold) | _RANKING_AGGREGATES | _LOSS_AGGREGATES
    )
    return aggregate(_cumulative_histogram(predictions, by), by, aggregates)


def roc_curve(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score, numbered from the highest. The origin is point 0."""
    point = "struct(running_scores point_no, y_proba threshold, running_pos tp, running_neg fp)"
    origin = "struct(0L point_no, double(NULL) threshold, 0L tp, 0L fp)"
    points = _cumulative_histogram(predictions, by).selectExpr(
        *by,
        "total_pos",
        "total_neg",
        f"inline(if(running_scores = 1, array({origin}, {point}), array({point})))",
    )
    rates = {
        "tpr": F.try_divide("tp", "total_pos"),
        "fpr": F.try_divide("fp", "total_neg"),
    }
    return points.withColumns(rates).drop("total_pos", "total_neg")


def estimate_ranking_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``ranking_metrics`` within ``ESTIMATE_TOLERANCES`` from a one-pass bounded histogram.

    Binning loses the score order within each bin, and the bin counts bound the resulting error.
    Groups whose error bound exceeds a tolerance fall back to the exact computation.
    """
    min_logit, max_logit = _LOGIT_RANGE
    logit = f"coalesce(ln(y_proba) - log1p(-y_proba), if(y_proba < 0.5, {min_logit}, {max_logit}))"
    bins = _to_class_indicators(predictions, by).groupBy(
        *by, F.expr(f"floor({logit} * {_BINS_PER_LOGIT}) AS bin")
    )
    histogram = bins.agg(
        *_class_counts(), F.expr("int(min(y_proba) < max(y_proba)) AS mixed")
    )
    groups = Grouped.of_small_groups(histogram, by)
    cumulative = groups.with_running_totals([F.desc("bin")], ["pos", "neg"]).rows()

    best_precision = "running_pos / greatest(running_pos + running_neg - neg, 1)"
    worst_precision = "(running_pos - pos + 1) / (running_pos - pos + 1 + running_neg)"
    precision_range = f"({best_precision} - {worst_precision})"
    error_bounds = {
        "roc_auc_error": "try_divide(sum(mixed * pos / 2 * neg), double(sum(pos)) * sum(neg))",
        "pr_auc_error": f"try_divide(sum(mixed * pos * {precision_range}), sum(pos))",
    }
    estimates = checkpoint(
        aggregate(cumulative, by, _RANKING_AGGREGATES | error_bounds)
    )
    exceeds_tolerance = " OR ".join(
        f"{name}_error > {tolerance}" for name, tolerance in ESTIMATE_TOLERANCES.items()
    )
    within_tolerance = estimates.where(f"({exceeds_tolerance}) IS NOT TRUE").drop(
        *error_bounds
    )
    fallback_keys = estimates.where(exceeds_tolerance).select(*by)
    if fallback_keys.isEmpty():
        return within_tolerance
    return within_tolerance.unionByName(
        ranking_metrics(lookup_join(predictions, fallback_keys, by, "left_semi"), by)
    )


def score_histogram(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the winners (``pos``) and non-winners (``neg``) at each distinct score."""
    return (
        _to_class_indicators(predictions, by)
        .groupBy(*by, "y_proba")
        .agg(*_class_counts())
    )


def _to_class_indicators(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    return predictions.selectExpr(
        *by, "y_proba", "bigint(y_true) AS pos", "1L - y_true AS neg"
    )


def _class_counts() -> list[Column]:
    return [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")]


def _cumulative_histogram(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the score histogram with running totals in descending score order."""
    histogram = score_histogram(predictions, by).withColumn("scores", F.lit(1))
    groups = group_rows(histogram, by, counts=predictions.groupBy(*by).count())
    return groups.with_running_totals(
        [F.desc("y_proba")], ["pos", "neg", "scores"]
    ).rows()
