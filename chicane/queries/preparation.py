"""Queries that prepare model inputs from the feature table and entry sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.keys import EVENT_CODE_KEY
from chicane.models.preparation import Preparation
from chicane.operators import entry_sheets, feature_statistics, labels, splits
from chicane.operators.estimates import estimate_medians
from chicane.operators.features import (
    QUALIFYING_LAPS,
    FeatureBlock,
    get_required_blocks,
    build_features,
)
from chicane.plans.run_folder import Holdout, load_roles, save_roles
from chicane.plans.training import TrainingData
from chicane.runtime import materialize, scratch_folder
from chicane.settings import Settings
from chicane.sources.tables import ENTRY_SHEETS
from chicane.sources.timing import TimingFolder

DEFAULT_SETTINGS = Settings()
PRE_RACE_BLOCKS = get_required_blocks(DEFAULT_SETTINGS.dropped_columns)


def materialize_features(
    spark: SparkSession, data_dir: str, blocks: Sequence[FeatureBlock] = PRE_RACE_BLOCKS
) -> DataFrame:
    """Materialize a temporary feature table, by default skipping blocks that training drops."""
    return materialize(build_features(TimingFolder(spark, data_dir), blocks))


def load_training_data(
    spark: SparkSession, data_dir: str, blocks: Sequence[FeatureBlock] = PRE_RACE_BLOCKS
) -> TrainingData:
    return TrainingData.of(
        materialize_features(spark, data_dir, blocks), DEFAULT_SETTINGS
    )


def normalize_entry_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry sheets with numeric positions, times in seconds and each entrant's best time."""
    return entry_sheets.normalize_entry_sheets(ENTRY_SHEETS.read(spark, data_dir))


def align_entry_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align entry sheet features to exactly match the saved pre-race feature lists."""
    folder = scratch_folder(spark)
    save_roles(labels.get_standard_roles(DEFAULT_SETTINGS.dropped_columns), folder)
    entries = normalize_entry_sheets(spark, data_dir)
    return entry_sheets.align_to_training(entries, load_roles(folder))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the winner label to the feature table and drop columns unknown before the race."""
    features = build_features(TimingFolder(spark, data_dir), PRE_RACE_BLOCKS)
    return labels.build_training_frame(features, DEFAULT_SETTINGS.dropped_columns)


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature column's role under both leakage guards and its non-null count."""
    return labels.build_role_report(
        build_features(TimingFolder(spark, data_dir)), labels.LEAKAGE_GUARDS
    )


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to an exact 70/15/15 split, with row and winner counts per event."""
    events = materialize(_event_sizes(spark, data_dir))
    split = splits.compute_exact_split(
        events,
        DEFAULT_SETTINGS.test_share,
        DEFAULT_SETTINGS.val_share,
        DEFAULT_SETTINGS.seed,
    )
    return split.assign(events).select(
        *EVENT_CODE_KEY, labels.SPLIT, "n_rows", "n_winners"
    )


def approx_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to an approximate 70/15/15 split that stays stable as events are added."""
    split = splits.stable_split(
        DEFAULT_SETTINGS.test_share, DEFAULT_SETTINGS.val_share, DEFAULT_SETTINGS.seed
    )
    return split.assign(_event_sizes(spark, data_dir)).select(
        *EVENT_CODE_KEY, labels.SPLIT, "n_rows"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that correct the class imbalance in the train split."""
    return splits.compute_class_weights(
        load_training_data(spark, data_dir, blocks=[]).part("train")
    )


def save_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the test rows with their feature lists and return the reloaded rows."""
    folder = scratch_folder(spark)
    load_training_data(spark, data_dir).holdout().save(folder)
    return Holdout.load(folder).rows


def fit_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each numeric feature's imputation value, centre and scale on the train split."""
    data = load_training_data(spark, data_dir)
    statistics = feature_statistics.numeric_statistics(
        data.part("train"), data.roles.numeric
    )
    return statistics.select("feature", "n_filled", "fill_value", "centre", "scale")


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the train-split medians used to impute numeric features."""
    data = load_training_data(spark, data_dir)
    medians = estimate_medians(data.part("train"), [], data.roles.numeric)
    return medians.toDF("feature", "n_filled", "fill_estimate")


def fit_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each categorical feature's one-hot vocabulary and imputation value on the train split."""
    data = load_training_data(spark, data_dir, blocks=[QUALIFYING_LAPS])
    statistics = feature_statistics.category_statistics(
        data.part("train"), data.roles.categorical
    )
    return statistics.select("feature", "category", "slot", "n_train", "is_fill")


def drop_constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each encoded feature's variance in the train split and whether it is retained."""
    data = load_training_data(spark, data_dir)
    return feature_statistics.encoded_variances(
        feature_statistics.numeric_statistics(data.part("train"), data.roles.numeric),
        feature_statistics.category_statistics(
            data.part("train"), data.roles.categorical
        ),
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in long format, imputed, encoded and standardised using train statistics."""
    data = load_training_data(spark, data_dir)
    preprocessor = Preparation.fit(data.part("train"), data.roles)
    long_df = preprocessor.cells(data.rows, ["result_id", labels.SPLIT])
    return long_df.select("result_id", "encoded_feature", labels.SPLIT, "feature_value")


def _event_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    training_df = labels.build_training_frame(
        build_features(TimingFolder(spark, data_dir), []), dropped=[]
    )
    return training_df.groupBy(EVENT_CODE_KEY).agg(
        F.count("*").alias("n_rows"), F.sum(labels.LABEL).alias("n_winners")
    )
