"""Streaming jobs for timing data: files, laps and weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.functions.durations import convert_micros_to_seconds
from chicane.keys import (
    EVENT_KEY,
    EVENT_CAR_KEY,
    QUALIFYING,
    RACE,
    SESSION_KEY,
    in_session,
)
from chicane.operators.cleaning import parse_laps, parse_weather
from chicane.operators.grouping import group_rows, top_k_per_group
from chicane.operators.lap_features import race_pace
from chicane.operators.lap_filters import VALIDITY_TYPES, valid_qualifying_laps
from chicane.operators.weather import weather_summary
from chicane.plans.landing import LandingArea
from chicane.plans.session_tables import clean_laps
from chicane.sources.tables import LAPS, RAW_FILES, WEATHER_SAMPLES
from chicane.streaming.live_job import StreamingJob

LAP_TIMES = LAPS.select("driver_number", "lap_time", "deleted")


class FileLanding(StreamingJob):
    """Ingests session files as they arrive. A newer export replaces the older one."""

    source = RAW_FILES

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.area = LandingArea(spark, target)
        self.tables += self.area.all_tables

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.area.land(batch)

    def result(self) -> DataFrame:
        return self.area.catalogue()


class LapLanding(StreamingJob):
    """Appends laps to a typed table, dropping duplicates no matter how late they arrive.

    Laps are deduplicated against the output table, so the streaming query is stateless.
    """

    source = LAPS

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.laps = self.table("laps", EVENT_KEY, partition_by=["season"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_laps = top_k_per_group(
            clean_laps(batch), ["lap_id"], ["lap_id"], 1, "copy"
        ).drop("copy")
        if self.laps.exists():
            existing_laps = self.laps.read_matching(batch, [*EVENT_KEY, "lap_id"])
            new_laps = new_laps.join(existing_laps, "lap_id", "left_anti")
        self.laps.append(new_laps)

    def result(self) -> DataFrame:
        """Return lap counts and total lap time per session."""
        return (
            self.laps.read()
            .groupBy(SESSION_KEY)
            .agg(
                F.count("*").alias("n_laps"),
                F.count("lap_time_s").alias("n_timed"),
                F.count_if("deleted").alias("n_deleted"),
                F.sum("lap_time_s").alias("total_time_s"),
            )
        )


class WeatherBoard(StreamingJob):
    """Maintains each session's weather summary. The state is one row of aggregates per session."""

    source = WEATHER_SAMPLES
    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.summaries = self.table("summaries")

    def transform(self, stream: DataFrame) -> DataFrame:
        return weather_summary(parse_weather(stream))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.summaries.replace(batch, SESSION_KEY)

    def result(self) -> DataFrame:
        return self.summaries.read()


class QualifyingBoard(StreamingJob):
    """Maintains each car's best valid lap, position and gap to pole.

    Cars are keyed by driver number because session results are not available yet.
    """

    source = LAP_TIMES
    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.best_laps = self.table("best_laps", EVENT_KEY)
        self.boards = self.table("boards")

    def transform(self, stream: DataFrame) -> DataFrame:
        laps_by_car = valid_qualifying_laps(
            _get_laps_with_driver_number(stream, QUALIFYING)
        ).groupBy(EVENT_CAR_KEY)
        return laps_by_car.agg(
            F.count("*").alias("q_laps"), F.min("lap_time_us").alias("q_best_lap_us")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updated_laps = self.best_laps.replace(batch, EVENT_CAR_KEY)
        ranked = (
            group_rows(self.best_laps.read_matching(updated_laps, EVENT_KEY), EVENT_KEY)
            .with_figures({"pole_us": "min(q_best_lap_us)"})
            .with_shared_rank("place", "q_best_lap_us")
            .rows()
        )
        leaderboards = ranked.selectExpr(
            *batch.columns, "q_best_lap_us - pole_us AS gap_us", "place"
        )
        self.boards.replace(convert_micros_to_seconds(leaderboards), EVENT_KEY)

    def result(self) -> DataFrame:
        return self.boards.read()


class RacePaceBoard(StreamingJob):
    """Maintains each car's race pace over clean laps.

    A new lap shifts the car's outlier threshold, which can include or exclude earlier laps. Lap
    times are therefore stored in a table, and pace is recomputed for every car in a micro-batch.
    """

    source = LAP_TIMES

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.lap_times = self.table("lap_times", EVENT_KEY)
        self.paces = self.table("paces")

    def transform(self, stream: DataFrame) -> DataFrame:
        return _get_laps_with_driver_number(stream, RACE).select(
            *EVENT_CAR_KEY, *VALIDITY_TYPES
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_laps = self.lap_times.append(batch, batch_id)
        laps_by_car = group_rows(
            self.lap_times.read_matching(new_laps, EVENT_CAR_KEY), EVENT_CAR_KEY
        )
        self.paces.replace(race_pace(laps_by_car), EVENT_CAR_KEY, scope=new_laps)

    def result(self) -> DataFrame:
        return self.paces.read()


def _get_laps_with_driver_number(stream: DataFrame, session_code: str) -> DataFrame:
    return parse_laps(
        stream.where(in_session(session_code) & F.isnotnull("driver_number"))
    )
