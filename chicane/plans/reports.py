"""Write leaderboards, metrics documents and per-event predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.keys import EVENT_CODE_KEY
from chicane.models.classifiers import CLASSIFIERS
from chicane.operators.ensemble import (
    DEFAULT_TOP_K,
    prediction_report,
    resolve_mode,
    get_weights_for_mode,
)
from chicane.operators.labels import SPLIT
from chicane.operators.metrics import (
    CLASSIFICATION_METRICS,
    DEFAULT_THRESHOLD,
    filter_labelled,
)
from chicane.operators.race_metrics import (
    DEFAULT_KS,
    all_metrics,
    hit_rate_columns,
    with_model_rank,
)
from chicane.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    get_shuffle_partitions,
)
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable


def metric_columns(ks: Sequence[int] = DEFAULT_KS) -> list[str]:
    """Return the names of the leaderboard metric columns."""
    return [*CLASSIFICATION_METRICS, *hit_rate_columns(ks)]


def metrics_documents_table(folder: Folder) -> OutputTable:
    """Return the JSON metrics table, which has one partition per document."""
    return OutputTable(folder / "metrics", ["about"], "json")


def write_metrics_documents(
    documents: DataFrame, folder: Folder, about: Sequence[str]
) -> None:
    """Write each row as a JSON document, partitioned by the values of the ``about`` columns."""
    metrics_documents_table(folder).write(
        documents.withColumn("about", _safe_folder_name(about))
    )


def write_leaderboards(leaderboard: DataFrame, folder: Folder) -> None:
    """Write one CSV file per ``split_name``, with one row per model, sorted by rank."""
    keyed_df = leaderboard.withColumn("split", _safe_folder_name([SPLIT]))
    sorted_df = keyed_df.repartition("split").sortWithinPartitions(
        "split", SPLIT, "place"
    )
    OutputTable(folder / "leaderboard", ["split"], "csv").write(sorted_df)


def publish_leaderboards(
    scores: DataFrame,
    target: str,
    threshold: float = DEFAULT_THRESHOLD,
    ks: Sequence[int] = DEFAULT_KS,
) -> DataFrame:
    """Rank the models in a score log per split, and write leaderboards and metrics documents."""
    folder = Folder(scores.sparkSession, target)
    group_keys = [SPLIT, "model_name"]
    metrics = all_metrics(filter_labelled(scores), group_keys, threshold, ks)
    leaderboard = checkpoint(
        with_model_rank(metrics.select(*group_keys, *metric_columns(ks)), [SPLIT])
    )
    write_leaderboards(leaderboard, folder)
    write_metrics_documents(leaderboard, folder, about=group_keys)
    return leaderboard


class EventReports:
    """Output tables for event reports. Republishing an event overwrites only that event."""

    def __init__(self, folder: Folder) -> None:
        self.predictions = OutputTable(folder / "predictions")
        self.picks = OutputTable(folder / "picks", file_format="csv")
        self.weights = OutputTable(folder / "weights", file_format="json")
        self.model_picks = OutputTable(folder / "model_picks")

    def publish(
        self, report: DataFrame, weights: DataFrame, mode: str, k: int
    ) -> DataFrame:
        """Write a rank-sorted ``prediction_report``, its top ``k``, ensemble mode and weights."""
        stored_df = self.predictions.replace(self._arranged(report), EVENT_CODE_KEY)
        picks = self._arranged(stored_df.where(F.col("rank_proba_ensemble") <= k))
        weight_map_expr = (
            "map_from_entries(sort_array(collect_list(struct(model_name, weight))))"
        )
        ensemble_metadata = weights.groupBy(EVENT_CODE_KEY).agg(
            F.lit(mode).alias("ensemble_mode"), F.expr(weight_map_expr).alias("weights")
        )
        writes = [
            lambda: self.picks.replace(picks, EVENT_CODE_KEY),
            lambda: self.weights.replace(ensemble_metadata, EVENT_CODE_KEY),
        ]
        run_concurrently(report.sparkSession, writes)
        return stored_df.select(report.columns)

    def _arranged(self, report: DataFrame) -> DataFrame:
        return report.orderBy(*EVENT_CODE_KEY, "rank_proba_ensemble")


class EventFiles(EventReports):
    """Event reports with one predictions CSV and one picks CSV per event."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.predictions = OutputTable(folder / "predictions", ["event"], "csv")
        self.picks = OutputTable(folder / "picks", ["event"], "csv")

    def _arranged(self, report: DataFrame) -> DataFrame:
        keyed_df = report.withColumn("event", _safe_folder_name(EVENT_CODE_KEY))
        partitioned_df = keyed_df.repartition(
            get_shuffle_partitions(report.sparkSession), "event"
        )
        return partitioned_df.sortWithinPartitions("event", "rank_proba_ensemble")


def publish_event_reports(
    scores: DataFrame,
    model_cards: DataFrame,
    target: str,
    mode: str = "rank_rrf",
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Publish a report for each event in a score log and return the stored predictions."""
    mode = resolve_mode(mode)
    weights = materialize(get_weights_for_mode(mode, scores, model_cards))
    report = prediction_report(scores, weights, mode, list(CLASSIFIERS))
    return EventReports(Folder(scores.sparkSession, target)).publish(
        report, weights, mode, k
    )


def _safe_folder_name(columns: Sequence[str]) -> Column:
    """Build a filesystem-safe name from column values, appending a hash if they were altered."""
    sanitized_values = (
        F.regexp_replace(F.col(name).cast("string"), r"[^\w-]", "_") for name in columns
    )
    name = F.left(F.concat_ws(".", *sanitized_values), F.lit(100))
    original_values = F.array(*(F.col(name).cast("string") for name in columns))
    name_with_hash = F.concat_ws("~", name, F.md5(F.to_json(original_values)))
    return F.when(F.split(name, r"\.") == original_values, name).otherwise(
        name_with_hash
    )
