"""Queries that run the streaming jobs by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from chicane.models.classifiers import LOGISTIC
from chicane.queries.models import fit_and_save
from chicane.queries.preparation import DEFAULT_SETTINGS, load_training_data
from chicane.runtime import scratch_folder
from chicane.sources.tables import MODEL_CARDS
from chicane.streaming import scoring, timing
from chicane.streaming.feeds import replay_table
from chicane.streaming.live_job import StreamingJob


def stream_land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest session files as they arrive and return the file catalog."""
    return _replay_stream(spark, data_dir, timing.FileLanding)


def stream_land_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each lap from the feed exactly once and return lap counts per session."""
    return _replay_stream(spark, data_dir, timing.LapLanding)


def stream_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each session's weather summary as samples arrive."""
    return _replay_stream(spark, data_dir, timing.WeatherBoard)


def stream_quali_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each car's best qualifying lap, position and gap as laps arrive."""
    return _replay_stream(spark, data_dir, timing.QualifyingBoard)


def stream_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each car's race pace, computed over valid laps, as new laps arrive."""
    return _replay_stream(spark, data_dir, timing.RacePaceBoard)


def stream_score_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming entry sheet rows with a saved logistic model and update each event's ranking."""
    _, models_dir = fit_and_save(
        load_training_data(spark, data_dir), DEFAULT_SETTINGS.only(LOGISTIC)
    )
    return _replay_stream(spark, data_dir, scoring.SheetRanking, models_dir, LOGISTIC)


def stream_ensemble_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each event's top three weighted ensemble picks as model predictions arrive."""
    return _replay_stream(
        spark, data_dir, scoring.EnsemblePicks, MODEL_CARDS.read(spark, data_dir)
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running confusion matrix counts and losses for each model."""
    return _replay_stream(spark, data_dir, scoring.ModelMonitor)


def _replay_stream(
    spark: SparkSession, data_dir: str, job_class: type[StreamingJob], *job_args
) -> DataFrame:
    job = job_class(spark, scratch_folder(spark).path, *job_args)
    return job.catch_up(replay_table(spark, job.source, data_dir))
