"""Calibrate logged scores, fitting each model's calibrator on its own validation rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chicane.models.calibration import (
    CALIBRATORS,
    Calibrator,
    apply_calibrators,
    fit_calibrators,
)
from chicane.operators.metrics import filter_labelled, reliability_metrics
from chicane.operators.splits import in_split
from chicane.runtime import run_concurrently
from chicane.sources.folders import Folder, iter_committed_versions, get_next_version


def calibrate_scores(
    scores_df: DataFrame, method: str, calibrators_dir: str
) -> DataFrame:
    """Fit and save a calibrator per model; return all scores with ``fitted`` and ``y_calibrated``.

    The saved version's commit metadata maps each model name to its subfolder.
    """
    calibrators = fit_calibrators(scores_df.where(in_split("val")), method)
    version = get_next_version(Folder(scores_df.sparkSession, calibrators_dir))
    folders = {name: f"model_{index}" for index, name in enumerate(sorted(calibrators))}
    save_tasks = (
        partial(calibrators[name].save, version.folder / subfolder)
        for name, subfolder in folders.items()
    )
    run_concurrently(scores_df.sparkSession, save_tasks)
    version.commit(method=method, folders=folders)
    return apply_calibrators(scores_df, calibrators)


def load_calibrators(
    spark: SparkSession, calibrators_dir: str
) -> dict[str, Calibrator]:
    """Load the latest calibrators committed by ``calibrate_scores``, keyed by model name."""
    for version, metadata in iter_committed_versions(Folder(spark, calibrators_dir)):
        calibrator_cls = CALIBRATORS[metadata["method"]]
        return {
            name: calibrator_cls.load(version.folder / subfolder)
            for name, subfolder in metadata["folders"].items()
        }
    raise FileNotFoundError(f"No calibrators in {calibrators_dir}")


def compare_calibrations(scores_df: DataFrame) -> DataFrame:
    """Compute test losses per model and ``calibration`` method, with ``none`` as the baseline."""
    fit_tasks = (
        partial(fit_calibrators, scores_df.where(in_split("val")), name)
        for name in CALIBRATORS
    )
    test_df = filter_labelled(scores_df).where(in_split("test"))
    for method, calibrators in zip(
        CALIBRATORS, run_concurrently(scores_df.sparkSession, fit_tasks)
    ):
        test_df = apply_calibrators(test_df, calibrators, output=method)
    unpivoted_df = test_df.withColumnRenamed("y_proba", "none").unpivot(
        ["model_name", "y_true"], ["none", *CALIBRATORS], "calibration", "y_proba"
    )
    return reliability_metrics(unpivoted_df, ["model_name", "calibration"])
