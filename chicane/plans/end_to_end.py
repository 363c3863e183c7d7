"""Resumable end-to-end pipeline from timing tables to published picks."""

import json
import logging
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.keys import EVENT_CODE_KEY
from chicane.operators.entry_sheets import normalize_entry_sheets
from chicane.plans.evaluation import evaluate_models
from chicane.plans.feature_store import FeatureStore
from chicane.plans.inference import REPORTS_FOLDER, predict_entries
from chicane.plans.reports import EventReports
from chicane.plans.training import train_models
from chicane.settings import Settings
from chicane.sources.folders import Folder
from chicane.sources.tables import ENTRY_SHEETS
from chicane.sources.timing import TimingFolder

STAGES = ["features", "training", "evaluation", "inference"]

logger = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    settings: Settings,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Run the stages not yet marked as complete in ``run_dir``, and return their names.

    Each stage reads the persisted output of earlier stages. A run can only resume with its
    original settings, and new data requires a new run folder.
    """
    store = FeatureStore(spark, run_dir)
    markers_folder = Folder(spark, run_dir) / "stages"
    stage_runners = {
        "features": lambda: store.rebuild(TimingFolder(spark, data_dir)),
        "training": lambda: train_models(store.read(), run_dir, settings),
        "evaluation": lambda: evaluate_models(
            spark, run_dir, settings.threshold, settings.ks
        ),
        "inference": lambda: predict_entries(
            normalize_entry_sheets(ENTRY_SHEETS.read(spark, data_dir)),
            run_dir,
            settings,
        ),
    }
    current_settings = json.loads(json.dumps(asdict(settings)))
    markers = {stage: markers_folder.read_json(f"{stage}.json") for stage in STAGES}
    if any(
        marker and marker["settings"] != current_settings for marker in markers.values()
    ):
        raise ValueError(f"The run in {run_dir} began with other settings")

    requested_stages = STAGES[: STAGES.index(stop_after) + 1]
    pending_stages = [stage for stage in requested_stages if not markers[stage]]
    for stage in pending_stages:
        logger.info("Running stage %s in %s", stage, run_dir)
        stage_runners[stage]()
        marker = {
            "finished_at": datetime.now(UTC).isoformat(),
            "settings": current_settings,
        }
        markers_folder.write_json(f"{stage}.json", marker)
    return pending_stages


def read_published_picks(spark: SparkSession, run_dir: str, k: int) -> DataFrame:
    """Read the run's top ``k`` picks for each event, along with the event's entry count."""
    predictions_df = EventReports(
        Folder(spark, run_dir) / REPORTS_FOLDER
    ).predictions.read()
    entry_counts_df = predictions_df.groupBy(EVENT_CODE_KEY).agg(
        F.count("*").alias("n_entries")
    )
    ranked_df = predictions_df.withColumnRenamed("rank_proba_ensemble", "pick_rank")
    picks_df = ranked_df.where(F.col("pick_rank") <= k).join(
        entry_counts_df, EVENT_CODE_KEY
    )
    output_cols = ["pick_rank", "n_entries", "entry_id", "driver", "proba_ensemble"]
    return picks_df.select(*EVENT_CODE_KEY, *output_cols)
