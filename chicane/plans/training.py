"""The training job: label, split by event, fit, calibrate, save and rank on validation events."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.models.calibration import apply_calibrators, fit_calibrators
from chicane.models.preparation import Preparation
from chicane.models.winner_model import WinnerModel, fit_models, save_models, score
from chicane.operators.labels import (
    LABEL,
    ROW_KEY,
    SPLIT,
    FeatureRoles,
    build_training_frame,
)
from chicane.operators.metrics import with_prediction
from chicane.operators.race_metrics import all_metrics, with_model_rank
from chicane.operators.splits import (
    ClassBalance,
    compute_exact_split,
    in_split,
    stable_split,
)
from chicane.plans.reports import (
    metric_columns,
    write_leaderboards,
    write_metrics_documents,
)
from chicane.plans.run_folder import Holdout, Training
from chicane.runtime import checkpoint, run_concurrently, materialize
from chicane.settings import Settings
from chicane.sources.output_table import OutputTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingData:
    """Labelled rows with leakage columns removed and a ``split_name`` assigned per event."""

    rows: DataFrame
    roles: FeatureRoles

    @classmethod
    def of(cls, features: DataFrame, settings: Settings) -> "TrainingData":
        """Label and split ``features``. Pass a stored table, as it is scanned several times."""
        return cls.of_frame(
            build_training_frame(features, settings.dropped_columns), settings
        )

    @classmethod
    def of_frame(
        cls, df: DataFrame, settings: Settings, carried: Sequence[str] = ()
    ) -> "TrainingData":
        """Split labelled rows. ``carried`` columns are passed through but not used as features."""
        split_args = (settings.test_share, settings.val_share, settings.seed)
        split = (
            stable_split(*split_args)
            if settings.stable_split
            else compute_exact_split(df, *split_args)
        )
        inputs = df.drop(*carried)
        roles = FeatureRoles.of(inputs, settings.categorical_hints)
        # Sheets store numbers as doubles. Cast to match, so car 7 is the same category in both.
        numeric_categoricals = set(FeatureRoles.of(inputs).numeric) - set(roles.numeric)
        df = df.withColumns(
            {name: F.col(name).cast("double") for name in numeric_categoricals}
        )
        return cls(split.assign(df), roles)

    def part(self, *splits: str) -> DataFrame:
        return self.rows.where(in_split(*splits))

    def holdout(self) -> Holdout:
        return Holdout(self.part("test").drop(SPLIT), self.roles)

    def fit(
        self, settings: Settings, balance: ClassBalance | None = None
    ) -> list[WinnerModel]:
        """Fit the enabled models on the train split, without calibration."""
        return fit_enabled_models(self.part("train"), self.roles, settings, balance)


def fit_enabled_models(
    train_df: DataFrame,
    roles: FeatureRoles,
    settings: Settings,
    balance: ClassBalance | None = None,
) -> list[WinnerModel]:
    """Fit preprocessing and the enabled models on ``train_df``. Fails if a class has no rows."""
    balance = balance or ClassBalance.of(train_df)
    preprocessor = Preparation.fit(
        train_df, roles, settings.approximate_medians, settings.max_categories
    )
    return fit_models(
        train_df, preprocessor, settings.model_overrides, settings.seed, balance
    )


def score_labelled(df: DataFrame, models: Sequence[WinnerModel]) -> DataFrame:
    """Score labelled rows with each model, returning ID columns, ``y_true`` and ``y_proba``."""
    id_columns = [
        name for name in (*ROW_KEY, "abbreviation", SPLIT) if name in df.columns
    ]
    return score(df, models, [*id_columns, LABEL]).withColumnRenamed(LABEL, "y_true")


def model_metrics(
    scores: DataFrame,
    threshold: float,
    ks: Sequence[int],
    by: Sequence[str] = ("model_name",),
) -> DataFrame:
    """Compute all metrics for the output of ``score_labelled``.

    Score ties are broken by ``abbreviation``, then ``result_id``.
    """
    tiebreakers = [
        name for name in ("abbreviation", "result_id") if name in scores.columns
    ]
    return all_metrics(scores, list(by), threshold, ks, tiebreakers)


def train_models(features: DataFrame, run_dir: str, settings: Settings) -> DataFrame:
    """Train a new version of the models in ``run_dir`` and return its validation leaderboard.

    Calibration and the leaderboard both use the validation split, so use the evaluation job to
    assess the losses of calibrated models. The test split is saved but not evaluated here.
    """
    return run_training(TrainingData.of(features, settings), run_dir, settings)


def run_training(data: TrainingData, run_dir: str, settings: Settings) -> DataFrame:
    """Run the training job on data that is already labelled and split. See ``train_models``."""
    spark = data.rows.sparkSession
    balance = ClassBalance.of(data.part("train"))
    models, val_scores = _calibrate(
        data.fit(settings, balance), data.part("val"), settings
    )

    training = Training.begin(spark, run_dir)
    reports_folder = training.validation_reports
    predictions = with_prediction(val_scores, settings.threshold)
    leaderboard, *_ = run_concurrently(
        spark,
        [
            lambda: checkpoint(
                _build_leaderboard(val_scores, models, balance, settings)
            ),
            lambda: save_models(models, training.models),
            lambda: data.holdout().save(training.holdout),
            lambda: OutputTable(reports_folder / "scores", ["model_name"]).write(
                predictions
            ),
        ],
    )
    write_leaderboards(leaderboard.withColumn(SPLIT, F.lit("val")), reports_folder)
    write_metrics_documents(
        _build_model_cards(leaderboard, models, settings),
        reports_folder,
        about=["model"],
    )
    training.version.commit(settings=asdict(settings))
    return leaderboard


def _calibrate(
    models: list[WinnerModel], val_df: DataFrame, settings: Settings
) -> tuple[list[WinnerModel], DataFrame]:
    """Calibrate the configured models and return all models with their final validation scores."""
    raw_scores = materialize(score_labelled(val_df, models))
    names_to_calibrate = [
        model.name for model in models if model.name in settings.calibrated_models
    ]
    calibrators = fit_calibrators(
        raw_scores.where(F.col("model_name").isin(names_to_calibrate)),
        settings.calibration,
    )
    for name in set(names_to_calibrate) - calibrators.keys():
        logger.warning(
            "%s stays uncalibrated: its validation labels or scores never vary", name
        )
    final_scores = apply_calibrators(raw_scores, calibrators, output="y_proba").drop(
        "fitted"
    )
    return [
        model.calibrated(calibrators.get(model.name)) for model in models
    ], final_scores


def _build_leaderboard(
    scores: DataFrame,
    models: list[WinnerModel],
    balance: ClassBalance,
    settings: Settings,
) -> DataFrame:
    calibrated_names = [model.name for model in models if model.calibrator]
    metrics = model_metrics(scores, settings.threshold, settings.ks).select(
        "model_name",
        F.col("model_name").isin(calibrated_names).alias("calibrated"),
        F.lit(balance.n_rows).cast("bigint").alias("n_train"),
        F.col("n_rows").alias("n_val"),
        F.lit(balance.pos_weight).alias("pos_weight"),
        *metric_columns(settings.ks),
    )
    return with_model_rank(metrics, [])


def _build_model_cards(
    leaderboard: DataFrame, models: list[WinnerModel], settings: Settings
) -> DataFrame:
    params = {model.name: dict(model.params) for model in models}
    params_by_model = F.parse_json(F.lit(json.dumps(params))).cast(
        "map<string, variant>"
    )
    return leaderboard.select(
        F.col("model_name").alias("model"),
        F.current_timestamp().alias("timestamp"),
        "pos_weight",
        F.struct(*metric_columns(settings.ks)).alias("validation"),
        params_by_model[F.col("model_name")].alias("params"),
    )
