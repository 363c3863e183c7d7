"""Queries that rank and ensemble the logged scores of deployed models."""

from pyspark.sql import DataFrame, SparkSession

from chicane.keys import EVENT_CODE_KEY
from chicane.operators import ensemble
from chicane.operators.metrics import filter_labelled
from chicane.operators.splits import in_split
from chicane.plans import reports
from chicane.runtime import scratch_folder
from chicane.sources.tables import MODEL_CARDS, MODEL_SCORES


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weight per event from the validation hit rate in its model card."""
    return ensemble.ensemble_weights(
        _load_scores(spark, data_dir), MODEL_CARDS.read(spark, data_dir)
    )


def model_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entrants per event and model, with and without tie-breaking."""
    return ensemble.with_model_ranks(_load_scores(spark, data_dir))


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each model's scores within each event."""
    return ensemble.with_minmax_scores(_load_scores(spark, data_dir))


def model_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top three entrants per event."""
    picks = ensemble.model_top_k(_load_scores(spark, data_dir))
    return picks.select(
        *ensemble.EVENT_MODEL_KEY, "pick_rank", "abbreviation", "y_proba"
    )


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entrants by the unweighted mean of the models' probabilities."""
    return ensemble.ensemble_ranking(_load_scores(spark, data_dir), "mean")


def ensemble_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entrants by the models' probabilities, weighted by validation hit rate."""
    weights = ensemble_weights(spark, data_dir)
    return ensemble.ensemble_ranking(_load_scores(spark, data_dir), "weighted", weights)


def ensemble_rank_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entrants by weighted reciprocal rank fusion, which is insensitive to calibration."""
    weights = ensemble_weights(spark, data_dir)
    return ensemble.ensemble_ranking(_load_scores(spark, data_dir), "rank_rrf", weights)


def ensemble_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three entrants per event for each ensemble mode."""
    weights = ensemble_weights(spark, data_dir)
    return ensemble.ensemble_top_k(
        _load_scores(spark, data_dir), weights, ensemble.MODES
    )


def compare_ensemble_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rates of each ensemble mode on the test split."""
    test_scores = filter_labelled(MODEL_SCORES.read(spark, data_dir)).where(
        in_split("test")
    )
    weights = ensemble.ensemble_weights(test_scores, MODEL_CARDS.read(spark, data_dir))
    return ensemble.backtest_modes(test_scores, weights)


def publish_event_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the report of per-model and ensemble probabilities and ranks."""
    scores = _load_scores(spark, data_dir)
    model_cards = MODEL_CARDS.read(spark, data_dir)
    return reports.publish_event_reports(
        scores, model_cards, scratch_folder(spark).path
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = MODEL_SCORES.read(spark, data_dir)
    return scores.select(*EVENT_CODE_KEY, "abbreviation", "model_name", "y_proba")
