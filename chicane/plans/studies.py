"""Auxiliary modelling jobs: per-series models, backtests, rescoring and leakage analysis."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chicane.keys import EVENT_CODE_KEY
from chicane.models.classifiers import LOGISTIC
from chicane.models.series_models import (
    fit_series_terms,
    score_by_series,
    summarize_series_training_data,
)
from chicane.models.winner_model import load_models
from chicane.operators.frames import (
    aggregate,
    lookup_join,
    union_by_name,
    add_missing_columns,
)
from chicane.operators.labels import (
    LABEL,
    LEAKAGE_GUARDS,
    ROW_KEY,
    SPLIT,
    FeatureRoles,
    build_training_frame,
)
from chicane.plans.reports import metric_columns
from chicane.plans.training import (
    TrainingData,
    fit_enabled_models,
    model_metrics,
    score_labelled,
)
from chicane.runtime import run_concurrently, materialize
from chicane.settings import Settings
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable


def train_series_models(
    features: DataFrame, target: str, settings: Settings
) -> DataFrame:
    """Fit a logistic model per series, and return the scores of each series' held-out rows.

    Writes two tables to ``target``: ``terms`` holds the models, and ``series`` flags the series
    that could not be fitted because a class is missing. Rows in those series get no score.
    """
    folder = Folder(features.sparkSession, target)
    data = TrainingData.of(features, settings)
    train_df = data.part("train")
    overrides = settings.params.get(LOGISTIC, {})
    fitted_terms = fit_series_terms(train_df, data.roles, overrides)
    terms = OutputTable(folder / "terms").write(fitted_terms)

    all_series = data.rows.select("series_id").distinct()
    series_stats = all_series.join(
        summarize_series_training_data(train_df), "series_id", "left"
    )
    default_stats = {"n_train": 0, "n_winners": 0, "has_model": False}
    series = OutputTable(folder / "series").write(series_stats.fillna(default_stats))
    scores = score_by_series(
        data.part("val", "test"), terms, data.roles, [*ROW_KEY, SPLIT, LABEL]
    )
    return lookup_join(scores, series, ["series_id"], "inner").selectExpr(
        *ROW_KEY, SPLIT, f"{LABEL} AS y_true", "y_proba", "n_train", "has_model"
    )


def backtest_seasons(features: DataFrame, target: str, settings: Settings) -> DataFrame:
    """Backtest each season with a logistic model trained only on earlier seasons.

    Writes ``scores`` and per-season ``metrics`` to ``target`` and returns the metrics. A season
    whose training data is missing a class has no model and null metrics.
    """
    folder = Folder(features.sparkSession, target)
    df = build_training_frame(features, set(settings.dropped_columns) - {"season"})
    roles = FeatureRoles.of(
        df.drop(*settings.dropped_columns), settings.categorical_hints
    )
    season_stats = materialize(_season_sizes(df))

    def backtest_season(season: int) -> DataFrame:
        models = fit_enabled_models(
            df.where(F.col("season") < season), roles, settings.only(LOGISTIC)
        )
        scored_df = score_labelled(df.where(F.col("season") == season), models)
        return scored_df.withColumn("season", F.lit(season))

    metric_names = metric_columns(settings.ks)
    if eligible_seasons := [
        row.season for row in season_stats.where("has_model").collect()
    ]:
        season_scores = run_concurrently(
            folder.spark,
            (partial(backtest_season, season) for season in eligible_seasons),
        )
        scores = OutputTable(folder / "scores", ["season"]).write(
            union_by_name(season_scores)
        )
        metrics = model_metrics(scores, settings.threshold, settings.ks, by=["season"])
        season_stats = season_stats.join(
            metrics.select("season", *metric_names), "season", "left"
        )
    report = add_missing_columns(season_stats, dict.fromkeys(metric_names, "double"))
    return OutputTable(folder / "metrics").write(report)


def rescore_history(
    df: DataFrame, models_dir: str, target: str, only: Collection[str] | None = None
) -> DataFrame:
    """Score every labelled row with saved models, and write and return the scores."""
    spark = df.sparkSession
    scores = score_labelled(df, load_models(Folder(spark, models_dir), only))
    return OutputTable(Folder(spark, target), ["model_name"]).write(scores)


def compare_leakage_guards(features: DataFrame, settings: Settings) -> DataFrame:
    """Return the logistic model's test metrics per guard to show how much leakage inflates them."""

    def evaluate_guard(guard: str) -> DataFrame:
        guard_settings = replace(settings, leakage_guard=guard).only(LOGISTIC)
        data = TrainingData.of(features, guard_settings)
        scores = materialize(
            score_labelled(data.part("test"), data.fit(guard_settings))
        )
        return model_metrics(scores, settings.threshold, settings.ks).select(
            F.lit(guard).alias("guard"),
            F.lit(len(data.roles.features)).alias("n_features"),
            "n_rows",
            F.col("n_pos").alias("n_winners"),
            *metric_columns(settings.ks),
        )

    evaluations = (partial(evaluate_guard, guard) for guard in LEAKAGE_GUARDS)
    return union_by_name(run_concurrently(features.sparkSession, evaluations))


def _season_sizes(df: DataFrame) -> DataFrame:
    event_stats = aggregate(
        df, ["season", *EVENT_CODE_KEY], {"n": "count(*)", "won": f"sum({LABEL})"}
    )
    count_exprs = {
        "n_rows": "sum(n)",
        "n_winners": "sum(won)",
        "n_events": "count_if(won > 0)",
    }
    history_window = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    n_train, n_positive = (
        F.zeroifnull(F.sum(name).over(history_window))
        for name in ("n_rows", "n_winners")
    )
    has_model = ((n_positive > 0) & (n_positive < n_train)).alias("has_model")
    season_stats = aggregate(event_stats, ["season"], count_exprs)
    return season_stats.select(
        "season", has_model, n_train.alias("n_train"), *count_exprs
    )
