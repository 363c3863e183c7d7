"""The four typed source tables used to build features."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from chicane.operators.cleaning import parse_laps, parse_results, parse_weather
from chicane.sources.tables import (
    LAPS,
    SESSION_MANIFEST,
    SESSION_RESULTS,
    WEATHER_SAMPLES,
)


class TimingData(Protocol):
    """Typed results, laps and weather, and the manifest listing them by session and table kind."""

    manifest: DataFrame
    results: DataFrame
    laps: DataFrame
    weather: DataFrame


@dataclass(frozen=True)
class TimingFrames:
    """Timing data backed by existing DataFrames. Weather is optional if no feature needs it."""

    manifest: DataFrame
    results: DataFrame
    laps: DataFrame
    weather: DataFrame | None = None


@dataclass(frozen=True)
class TimingFolder:
    """Timing data backed by a folder of input tables, each loaded lazily on first access."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def manifest(self) -> DataFrame:
        return SESSION_MANIFEST.read(self.spark, self.data_dir)

    @cached_property
    def results(self) -> DataFrame:
        return parse_results(SESSION_RESULTS.read(self.spark, self.data_dir))

    @cached_property
    def laps(self) -> DataFrame:
        return parse_laps(LAPS.read(self.spark, self.data_dir))

    @cached_property
    def weather(self) -> DataFrame:
        return parse_weather(WEATHER_SAMPLES.read(self.spark, self.data_dir))
