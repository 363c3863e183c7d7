"""Streaming jobs for entry sheets and model scores."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chicane.keys import EVENT_CODE_KEY
from chicane.models.winner_model import load_models, score
from chicane.operators import metrics
from chicane.operators.ensemble import (
    DEFAULT_TOP_K,
    ensemble_top_k,
    resolve_mode,
    get_weights_for_mode,
)
from chicane.operators.entry_sheets import (
    ENTRY_KEY,
    align_to_training,
    normalize_entry_sheets,
)
from chicane.operators.grouping import group_rows
from chicane.operators.race_metrics import descending_score_order
from chicane.sources.folders import Folder
from chicane.sources.tables import ENTRY_SHEETS, MODEL_SCORES
from chicane.streaming.live_job import StreamingJob


class SheetRanking(StreamingJob):
    """Scores entry sheet records with a saved model and updates each event's ranking."""

    source = ENTRY_SHEETS

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        models_dir: str,
        model_name: str,
        sheet_aliases: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, target)
        self.sheet_aliases = sheet_aliases
        [self.model] = load_models(Folder(spark, models_dir), only=[model_name])
        self.scores = self.table("scores", EVENT_CODE_KEY)
        self.rankings = self.table("rankings")

    def transform(self, stream: DataFrame) -> DataFrame:
        entries = normalize_entry_sheets(stream)
        roles = self.model.preparation.roles
        aligned = align_to_training(entries, roles, aliases=self.sheet_aliases)
        return score(aligned, [self.model], ENTRY_KEY).drop("model_name")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_scores = self.scores.append(batch, batch_id)
        ranked = (
            group_rows(
                self.scores.read_matching(new_scores, EVENT_CODE_KEY), EVENT_CODE_KEY
            )
            .with_figures({"n_entries": "count(*)"})
            .with_row_number("pick_rank", descending_score_order(ties=["entry_id"]))
            .rows()
        )
        rankings = ranked.select(*ENTRY_KEY, "n_entries", "y_proba", "pick_rank")
        self.rankings.replace(rankings, EVENT_CODE_KEY)

    def result(self) -> DataFrame:
        return self.rankings.read()


class EnsemblePicks(StreamingJob):
    """Maintains each event's top picks. A model's late scores change all weights for that event."""

    source = MODEL_SCORES

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        model_cards: DataFrame,
        mode: str = "weighted",
        k: int = DEFAULT_TOP_K,
    ) -> None:
        super().__init__(spark, target)
        self.cards = model_cards
        self.mode = resolve_mode(mode)
        self.k = k
        self.scores = self.table("scores", EVENT_CODE_KEY)
        self.picks = self.table("picks")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*EVENT_CODE_KEY, "abbreviation", "model_name", "y_proba")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        scores = self.scores.read_matching(
            self.scores.append(batch, batch_id), EVENT_CODE_KEY
        )
        weights = get_weights_for_mode(self.mode, scores, self.cards)
        picks = ensemble_top_k(scores, weights, [self.mode], self.k)
        self.picks.replace(picks.drop("ensemble_mode"), EVENT_CODE_KEY)

    def result(self) -> DataFrame:
        return self.picks.read()


class ModelMonitor(StreamingJob):
    """Maintains running confusion matrix counts and losses per model as labelled scores arrive."""

    source = MODEL_SCORES
    output_mode = "update"
    by = ["split_name", "model_name"]

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        threshold: float = metrics.DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(spark, target)
        self.threshold = threshold
        self.figures = self.table("metrics")

    def transform(self, stream: DataFrame) -> DataFrame:
        return metrics.pointwise_metrics(
            metrics.filter_labelled(stream), self.by, self.threshold
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.figures.replace(batch.drop("n_rows"), self.by)

    def result(self) -> DataFrame:
        return self.figures.read()
