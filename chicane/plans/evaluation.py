"""The evaluation job: evaluate a run's saved models on the holdout set saved with them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.models.winner_model import load_models
from chicane.operators.labels import SPLIT
from chicane.operators.metrics import (
    CONFUSION_COUNTS,
    DEFAULT_THRESHOLD,
    roc_curve,
    with_prediction,
)
from chicane.operators.race_metrics import DEFAULT_KS, with_model_rank
from chicane.plans.reports import (
    metric_columns,
    write_leaderboards,
    write_metrics_documents,
)
from chicane.plans.run_folder import Holdout, Training
from chicane.plans.training import model_metrics, score_labelled
from chicane.runtime import checkpoint, run_concurrently
from chicane.sources.output_table import OutputTable


def evaluate_models(
    spark: SparkSession,
    run_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Write the test reports for the run's latest training, and return its test leaderboard."""
    training = Training.latest(spark, run_dir)
    reports_folder = training.test_reports
    model_keys = ["model_name"]
    scored_df = score_labelled(
        Holdout.load(training.holdout).rows, load_models(training.models)
    )
    predictions_df = with_prediction(scored_df, threshold)
    scored_df = OutputTable(reports_folder / "scores", model_keys).write(predictions_df)

    metrics_df = model_metrics(scored_df, threshold, ks).withColumnRenamed(
        "n_pos", "n_winners"
    )
    output_cols = [
        "n_rows",
        "n_winners",
        "n_events",
        *CONFUSION_COUNTS,
        *metric_columns(ks),
    ]
    leaderboard_df = checkpoint(
        with_model_rank(metrics_df.select(*model_keys, *output_cols), [])
    )
    confusion_df = leaderboard_df.select(*model_keys, *CONFUSION_COUNTS)
    run_concurrently(
        spark,
        [
            lambda: OutputTable(reports_folder / "roc", model_keys).write(
                roc_curve(scored_df, model_keys)
            ),
            lambda: OutputTable(reports_folder / "confusion", file_format="csv").write(
                confusion_df
            ),
            lambda: write_metrics_documents(
                leaderboard_df, reports_folder, about=model_keys
            ),
            lambda: write_leaderboards(
                leaderboard_df.withColumn(SPLIT, F.lit("test")), reports_folder
            ),
        ],
    )
    return leaderboard_df
