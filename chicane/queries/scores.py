"""Queries that evaluate and calibrate the logged scores of deployed models."""

from pyspark.sql import DataFrame, SparkSession

from chicane.keys import EVENT_CODE_KEY
from chicane.operators import metrics, race_metrics
from chicane.operators.splits import in_split
from chicane.plans import calibration
from chicane.plans.reports import metric_columns, publish_leaderboards
from chicane.runtime import scratch_folder
from chicane.sources.tables import MODEL_SCORES
from chicane.sources.timing import TimingFolder

SPLIT_MODEL = ["split_name", "model_name"]


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall and F1 per split."""
    metrics_df = metrics.pointwise_metrics(
        _read_labelled_scores(spark, data_dir), SPLIT_MODEL
    )
    return metrics_df.select(
        *SPLIT_MODEL, *metrics.CONFUSION_COUNTS, *metrics.THRESHOLD_METRICS
    )


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss and Brier score per split."""
    metrics_df = metrics.pointwise_metrics(
        _read_labelled_scores(spark, data_dir), SPLIT_MODEL
    )
    return metrics_df.select(*SPLIT_MODEL, "n_rows", *metrics.LOSS_METRICS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision per split."""
    return metrics.ranking_metrics(_read_labelled_scores(spark, data_dir), SPLIT_MODEL)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision per split, with a known error bound."""
    return metrics.estimate_ranking_metrics(
        _read_labelled_scores(spark, data_dir), SPLIT_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each model's ROC curve on the test split."""
    return metrics.roc_curve(
        _read_labelled_scores(spark, data_dir).where(in_split("test")), ["model_name"]
    )


def event_winner_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top pick per event and the predicted rank of the actual winner."""
    return race_metrics.winner_ranks(
        _read_labelled_scores(spark, data_dir), SPLIT_MODEL
    )


def top_k_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's top-1 and top-3 hit rates per split."""
    return race_metrics.hit_rates(_read_labelled_scores(spark, data_dir), SPLIT_MODEL)


def score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each split by hit rate, then ROC AUC, and report all ten metrics."""
    return publish_leaderboards(
        MODEL_SCORES.read(spark, data_dir), scratch_folder(spark).path
    )


def series_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate test-split leaderboard for each series."""
    group_cols = ["series_id", "model_name"]
    metrics_df = race_metrics.all_metrics(
        _read_labelled_scores(spark, data_dir).where(in_split("test")), group_cols
    )
    leaderboard_df = metrics_df.select(
        *group_cols, "n_rows", "n_events", *metric_columns()
    )
    return race_metrics.with_model_rank(leaderboard_df, ["series_id"])


def settle_live_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for scores published before each race against the actual results."""
    live_scores = MODEL_SCORES.read(spark, data_dir).where(in_split("live"))
    labelled_scores = race_metrics.label_scores(
        live_scores, TimingFolder(spark, data_dir).results
    )
    return race_metrics.hit_rates(labelled_scores, ["model_name", "season"])


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw and Platt-scaled scores, fitting on each model's validation rows."""
    return _calibrate(spark, data_dir, "sigmoid")


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw and isotonic-calibrated scores, fitting on each model's validation rows."""
    return _calibrate(spark, data_dir, "isotonic")


def calibration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test losses with sigmoid, isotonic and no calibration."""
    return calibration.compare_calibrations(MODEL_SCORES.read(spark, data_dir))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_labelled(MODEL_SCORES.read(spark, data_dir))


def _calibrate(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    scores = MODEL_SCORES.read(spark, data_dir)
    calibrated = calibration.calibrate_scores(
        scores, method, scratch_folder(spark).path
    )
    key_cols = [*EVENT_CODE_KEY, "abbreviation", "model_name", "split_name"]
    return calibrated.select(*key_cols, "y_proba", "fitted", "y_calibrated")
