"""Training, evaluation and inference queries for the race winner models.

Each query takes optional settings. The defaults train 500 to 1,000 trees per tree-based model.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.keys import EVENT_CODE_KEY, EVENT_KEY
from chicane.models.classifiers import FOREST, LEAFWISE_BOOSTING, LOGISTIC
from chicane.models.winner_model import WinnerModel, save_models
from chicane.operators.features import ALL_BLOCKS, get_required_blocks
from chicane.operators.labels import ROW_KEY, SPLIT
from chicane.plans import inference, own_table, studies
from chicane.plans.end_to_end import read_published_picks, run_stages
from chicane.plans.evaluation import evaluate_models
from chicane.plans.training import TrainingData, score_labelled, train_models
from chicane.queries.preparation import (
    DEFAULT_SETTINGS,
    normalize_entry_sheets,
    materialize_features,
)
from chicane.runtime import scratch_folder
from chicane.settings import Settings
from chicane.sources.tables import RAW_FILES, SESSION_RESULTS

# Treat the raw session results as a custom table, with column roles set explicitly.
SESSION_RESULTS_SETTINGS = Settings(
    label_column="won",
    finish_column="finish_order",
    group_columns=EVENT_KEY,
    leakage_guard=[
        "finish_order",
        "classified_position",
        "race_time",
        "status",
        "points",
        "laps_completed",
    ],
    drop_columns=["result_id", "issued_at", "q1", "q2", "q3"],
    categorical_hints=["driver_number"],
    models=[LOGISTIC],
)


def fit_and_save(
    data: TrainingData, settings: Settings
) -> tuple[list[WinnerModel], str]:
    """Fit and save the enabled models without calibration; return them and their scratch path."""
    folder = scratch_folder(data.rows.sparkSession)
    models = data.fit(settings)
    save_models(models, folder)
    return models, folder.path


def train_logistic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a class-weighted logistic regression model and score every driver."""
    return _train_single_model(spark, data_dir, settings.only(LOGISTIC))


def train_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a class-balanced random forest and score every driver."""
    return _train_single_model(spark, data_dir, settings.only(FOREST))


def train_boost_sampled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train boosted trees with row and feature subsampling and score every driver."""
    return _train_single_model(spark, data_dir, settings.only("boost_sampled"))


def train_boost_long(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train boosted trees with more iterations and no subsampling, and score every driver."""
    return _train_single_model(spark, data_dir, settings.only("boost_long"))


def train_boost_leafy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train leaf-wise (best-first) boosted trees with up to 63 leaves and score every driver."""
    return _train_single_model(spark, data_dir, settings.only(LEAFWISE_BOOSTING))


def train_all_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the training job and return the validation leaderboard for the five models."""
    return train_models(
        _features(spark, data_dir, settings), scratch_folder(spark).path, settings
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run training, evaluate the saved models and return the test leaderboard."""
    return evaluate_models(spark, _create_trained_run(spark, data_dir, settings))


def predict_entry_sheets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train, then score and rank all entry sheets with the saved models and their ensemble."""
    entries = normalize_entry_sheets(spark, data_dir)
    return inference.predict_entries(
        entries, _create_trained_run(spark, data_dir, settings), settings
    )


def predict_sheet_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train, then write prediction files for all entry sheet files and return the predictions."""
    run_dir = _create_trained_run(spark, data_dir, settings)
    output_dir = scratch_folder(spark).path
    return inference.predict_sheet_files(
        RAW_FILES.read(spark, data_dir), run_dir, output_dir, settings
    )


def timing_to_picks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the pipeline through training, resume it and return each upcoming event's top picks."""
    settings = replace(settings.only(LOGISTIC, FOREST), ensemble_mode="weighted")
    run_dir = scratch_folder(spark).path
    run_stages(spark, data_dir, run_dir, settings, stop_after="training")
    run_stages(spark, data_dir, run_dir, settings)
    return read_published_picks(spark, run_dir, settings.top_k)


def train_series_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train one logistic model per series and score that series' held-out rows."""
    features = _features(spark, data_dir, settings)
    return studies.train_series_models(features, scratch_folder(spark).path, settings)


def rescore_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore all rows with two reloaded models and join the scores computed before saving."""
    data = _load_training_data(spark, data_dir, settings)
    model_names = (LOGISTIC, FOREST)
    join_keys = ["result_id", "model_name"]
    fitted_models, models_dir = fit_and_save(data, settings.only(*model_names))
    original_scores = score_labelled(data.rows, fitted_models).selectExpr(
        *join_keys, "y_proba AS y_proba_before"
    )
    reloaded_scores = studies.rescore_history(
        data.rows, models_dir, scratch_folder(spark).path, only=model_names
    )
    return reloaded_scores.select(
        *join_keys, *EVENT_CODE_KEY, "abbreviation", "y_true", "y_proba"
    ).join(original_scores, join_keys)


def compare_leakage_guards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare test metrics with and without the features known only after the race starts."""
    return studies.compare_leakage_guards(
        materialize_features(spark, data_dir, ALL_BLOCKS), settings
    )


def backtest_seasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each season's metrics using a logistic model trained on the preceding seasons."""
    features = _features(spark, data_dir, settings)
    return studies.backtest_seasons(features, scratch_folder(spark).path, settings)


def train_own_table(
    spark: SparkSession, data_dir: str, settings: Settings = SESSION_RESULTS_SETTINGS
) -> DataFrame:
    """Train on the raw session results, with column roles from settings, and score every row."""
    results = spark.read.parquet(SESSION_RESULTS.path(data_dir))
    scored = own_table.train_custom_table(
        results, scratch_folder(spark).path, settings.only(LOGISTIC)
    )
    output_columns = [SPLIT, "y_true", "y_proba", "n_categorical", "n_numeric"]
    return scored.select(f"{own_table.SOURCE_ROW}.result_id", *output_columns)


def _train_single_model(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    data = _load_training_data(spark, data_dir, settings)
    [model], _ = fit_and_save(data, settings)
    model_stats = {"n_trees": model.n_trees}
    if model.name == LEAFWISE_BOOSTING:
        model_stats["max_leaves"] = model.classifier.max_leaves
    stat_columns = (
        F.lit(value).alias(name)
        for name, value in model_stats.items()
        if value is not None
    )
    return score_labelled(data.rows, [model]).select(
        *ROW_KEY, SPLIT, "y_true", "y_proba", *stat_columns
    )


def _features(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return materialize_features(
        spark, data_dir, get_required_blocks(settings.dropped_columns)
    )


def _load_training_data(
    spark: SparkSession, data_dir: str, settings: Settings
) -> TrainingData:
    return TrainingData.of(_features(spark, data_dir, settings), settings)


def _create_trained_run(spark: SparkSession, data_dir: str, settings: Settings) -> str:
    run_dir = scratch_folder(spark).path
    train_models(_features(spark, data_dir, settings), run_dir, settings)
    return run_dir
