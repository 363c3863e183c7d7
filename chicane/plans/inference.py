"""The inference job: score entry sheets with a run's saved models and publish ranked picks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.keys import EVENT_CODE_KEY
from chicane.models.winner_model import load_models, score
from chicane.operators.ensemble import (
    model_top_k,
    prediction_report,
    resolve_mode,
    get_weights_for_mode,
)
from chicane.operators.entry_sheets import ENTRY_KEY, align_to_training
from chicane.plans.reports import EventFiles, EventReports, metrics_documents_table
from chicane.plans.run_folder import Training, load_roles
from chicane.runtime import (
    run_concurrently,
    materialize,
    planned_with,
    get_shuffle_partitions,
)
from chicane.settings import Settings
from chicane.sources.folders import Folder
from chicane.sources.sheet_files import read_sheet_files

ENTRANT_DETAILS = ["driver", "team", "grid_pos", "driver_number", "abbreviation"]
REPORTS_FOLDER = "events"
# Each row is a whole file, and by default a scan decodes 4,096 at once before filtering by path.
SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}
# By default, partition discovery on the export launches one task per event folder, up to 10,000.
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def predict_entries(
    entries_df: DataFrame,
    run_dir: str,
    settings: Settings,
    event_code: str | None = None,
) -> DataFrame:
    """Publish predictions for normalized sheet entries, and return the stored predictions.

    ``settings`` provides the ``ensemble_mode``, ``top_k`` and ``models`` to use. Raises an error if
    the run's latest training has none of those models. ``event_code`` overrides the event code of
    every entry. Existing predictions for other events are preserved.
    """
    if event_code is not None:
        entries_df = entries_df.withColumn("event_code", F.lit(event_code))
    reports = EventReports(Folder(entries_df.sparkSession, run_dir) / REPORTS_FOLDER)
    return _predict(entries_df, run_dir, settings, reports, ENTRY_KEY)


def predict_sheet_files(
    raw_files_df: DataFrame, run_dir: str, target: str, settings: Settings
) -> DataFrame:
    """Score the current sheet files, and export each event's predictions and picks as CSV files.

    Returns the predictions read back from ``target``. Exports for other events are preserved.
    """
    spark = raw_files_df.sparkSession
    reports = EventFiles(Folder(spark, target))
    id_cols = ["file_id", "record_no", *EVENT_CODE_KEY]
    with planned_with(spark, SMALL_READ_BATCH_CONF):
        entries_df = materialize(read_sheet_files(raw_files_df))
    with planned_with(
        spark, {LISTING_PARALLELISM_SETTING: str(get_shuffle_partitions(spark))}
    ):
        return _predict(entries_df, run_dir, settings, reports, id_cols)


def _predict(
    entries_df: DataFrame,
    run_dir: str,
    settings: Settings,
    reports: EventReports,
    id_cols: list[str],
) -> DataFrame:
    spark = entries_df.sparkSession
    mode = resolve_mode(settings.ensemble_mode)
    training = Training.latest(spark, run_dir)
    models = load_models(training.models, only=settings.models)

    detail_cols = [
        name for name in (*id_cols, *ENTRANT_DETAILS) if name not in ENTRY_KEY
    ]
    passthrough_cols = [*ENTRY_KEY, *detail_cols]
    roles = load_roles(training.holdout)
    aligned_df = align_to_training(
        entries_df, roles, passthrough_cols, settings.sheet_aliases
    )
    scores_df = materialize(score(aligned_df, models, passthrough_cols))
    metrics_df = metrics_documents_table(training.validation_reports).read()
    model_cards_df = metrics_df.selectExpr(
        "model AS model_name", "to_json(struct(validation)) AS card_json"
    )
    model_names = [model.name for model in models]
    # Every model scores every event, so one weight per model is enough. A per-event weights table
    # compresses so well that Spark would underestimate it and broadcast it at any size.
    model_names_df = spark.range(1).select(
        F.explode(F.lit(model_names)).alias("model_name")
    )
    weights_df = materialize(get_weights_for_mode(mode, model_names_df, model_cards_df))
    event_weights_df = (
        scores_df.select(EVENT_CODE_KEY).distinct().crossJoin(F.broadcast(weights_df))
    )

    report_df = prediction_report(
        scores_df,
        weights_df,
        mode,
        model_names,
        "entry_id",
        detail_cols,
        exact_ties=True,
    )
    report_df = report_df.select(
        *id_cols, *ENTRANT_DETAILS, *report_df.drop(*passthrough_cols).columns
    )
    model_picks_df = model_top_k(scores_df, settings.top_k, "entry_id")
    published_df, _ = run_concurrently(
        spark,
        [
            lambda: reports.publish(report_df, event_weights_df, mode, settings.top_k),
            lambda: reports.model_picks.replace(model_picks_df, EVENT_CODE_KEY),
        ],
    )
    return published_df
