"""A fitted race winner model: feature preprocessing, classifier and optional calibrator."""

from collections.abc import Collection, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from chicane.models.calibration import CALIBRATORS, Calibrator
from chicane.models.classifiers import Classifier, get_classifier_kind
from chicane.models.preparation import VECTORS, Preparation
from chicane.models.sparse_trees import SharedBins
from chicane.operators.labels import LABEL
from chicane.operators.splits import ClassBalance
from chicane.runtime import checkpoint, run_concurrently, heap_bytes
from chicane.sources.folders import Folder, iter_committed_versions, get_next_version


@dataclass(frozen=True)
class WinnerModel:
    name: str
    params: Mapping[str, Any]
    preparation: Preparation
    classifier: Classifier
    calibrator: Calibrator | None = None

    @property
    def n_trees(self) -> int | None:
        return get_classifier_kind(self.name).count_trees(self.classifier)

    def calibrated(self, calibrator: Calibrator | None) -> "WinnerModel":
        return replace(self, calibrator=calibrator)

    def save(self, models: Folder) -> None:
        """Save the model as a new version under its name, keeping earlier versions."""
        version = get_next_version(models / self.name)
        self.preparation.save(version.folder / "preparation")
        get_classifier_kind(self.name).save(
            self.classifier, version.folder / "classifier"
        )
        if self.calibrator:
            self.calibrator.save(version.folder / "calibration")
        method = self.calibrator.method if self.calibrator else None
        version.commit(params=dict(self.params), calibration=method)

    @classmethod
    def load(cls, models: Folder, name: str) -> "WinnerModel":
        """Load the latest committed version of the named model."""
        version, metadata = next(iter_committed_versions(models / name))
        method = metadata["calibration"]
        return cls(
            name,
            metadata["params"],
            Preparation.load(version.folder / "preparation"),
            get_classifier_kind(name).load(version.folder / "classifier"),
            (
                CALIBRATORS[method].load(version.folder / "calibration")
                if method
                else None
            ),
        )


def fit_models(
    train: DataFrame,
    preparation: Preparation,
    overrides: Mapping[str, Mapping[str, Any]],
    seed: int,
    balance: ClassBalance,
) -> list[WinnerModel]:
    """Fit the models named in ``overrides`` concurrently, with shared feature preprocessing.

    ``overrides`` maps each model name to the parameters that override its defaults.
    """
    spark, bins = train.sparkSession, SharedBins()
    kinds = {name: get_classifier_kind(name) for name in sorted(overrides)}
    params = {
        name: {**kind.defaults, **overrides[name]} for name, kind in kinds.items()
    }
    learners = {
        name: kind.learner(params[name], balance, preparation, bins)
        for name, kind in kinds.items()
    }
    for name, learner in learners.items():
        learner.require_room(
            params[name], balance, preparation.width, heap_bytes(spark)
        )
    vector_cols = sorted({learner.vector for learner in learners.values()})
    encoded_df = preparation.with_vectors(train).select(
        "result_id", LABEL, *vector_cols
    )
    # Deterministic partitioning and row order keep sampling reproducible, even when a lost
    # partition is recomputed.
    dfs_by_partition_count = {
        count: checkpoint(
            encoded_df.repartition(count, "result_id").sortWithinPartitions("result_id")
        )
        for count in {kind.partition_count(balance.n_rows) for kind in kinds.values()}
    }

    def fit_model(name: str) -> WinnerModel:
        vectors_df = dfs_by_partition_count[kinds[name].partition_count(balance.n_rows)]
        classifier = learners[name].fit(vectors_df, params[name], balance, seed)
        return WinnerModel(name, params[name], preparation, classifier)

    with closing(bins):
        return run_concurrently(spark, (partial(fit_model, name) for name in kinds))


def save_models(models: Sequence[WinnerModel], folder: Folder) -> None:
    run_concurrently(folder.spark, (partial(model.save, folder) for model in models))


def load_models(
    folder: Folder, only: Collection[str] | None = None
) -> list[WinnerModel]:
    """Load saved models in name order, optionally filtered by ``only``. Raise if none are found."""
    candidates = [name for name in folder.subfolders() if only is None or name in only]
    names = [name for name in candidates if any(iter_committed_versions(folder / name))]
    if not names:
        raise FileNotFoundError(f"No model found in {folder.path}")
    return run_concurrently(
        folder.spark, (partial(WinnerModel.load, folder, name) for name in names)
    )


def with_scores(rows: DataFrame, models: Sequence[WinnerModel]) -> DataFrame:
    """Add each model's win probability as ``proba_<name>``. Shared preprocessing runs once."""
    preparations = {
        model.preparation.preparation_id: model.preparation for model in models
    }
    for preparation_id, preparation in preparations.items():
        rows = preparation.with_vectors(rows)
        for model in models:
            if model.preparation.preparation_id == preparation_id:
                rows = _with_score(rows, model, f"proba_{model.name}")
        rows = rows.drop(*VECTORS)
    return rows


def score(
    rows: DataFrame, models: Sequence[WinnerModel], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, ``model_name`` and ``y_proba`` for each input row and model."""
    stack_args = ", ".join(f"'{model.name}', `proba_{model.name}`" for model in models)
    stack_sql = f"stack({len(models)}, {stack_args}) AS (model_name, y_proba)"
    return with_scores(rows, models).selectExpr(*keep, stack_sql)


def _with_score(vectors_df: DataFrame, model: WinnerModel, output: str) -> DataFrame:
    scored_df = get_classifier_kind(model.name).with_probability(
        vectors_df, model.classifier, "_raw"
    )
    if model.calibrator:
        return model.calibrator.apply(scored_df, "_raw", output).drop("_raw")
    return scored_df.withColumnRenamed("_raw", output)
