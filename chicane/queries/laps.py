"""Lap queries for driver resolution, validation and pace features."""

from pyspark.sql import DataFrame, SparkSession

from chicane.functions.durations import convert_micros_to_seconds
from chicane.keys import EVENT_DRIVER_KEY, QUALIFYING, RACE, SESSION_KEY
from chicane.operators import estimates, identity, lap_features, lap_filters
from chicane.operators.grouping import Grouped
from chicane.plans.session_tables import write_clean_laps
from chicane.runtime import scratch_folder
from chicane.sources.tables import LAPS
from chicane.sources.timing import TimingFolder


def clean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lap feed as a typed table with durations in seconds, boolean flags and nulls."""
    return write_clean_laps(LAPS.read(spark, data_dir), scratch_folder(spark).path)


def driver_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map car numbers to drivers for each session, with the number of drivers per car."""
    return identity.build_driver_lookup(TimingFolder(spark, data_dir).results)


def harmonize_lap_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each qualifying and race lap's driver, looking it up by car number if missing."""
    timing = TimingFolder(spark, data_dir)
    laps = identity.resolve_lap_drivers(timing.laps, timing.results)
    return laps.select(
        "lap_id", *SESSION_KEY, "driver_number", "abbreviation", "named_by"
    )


def valid_quali_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid qualifying laps with each driver's best lap flagged."""
    valid_laps = _load_laps_by_driver(spark, data_dir, QUALIFYING).transform(
        lap_filters.valid_qualifying_laps
    )
    laps = convert_micros_to_seconds(lap_filters.with_best_lap_flag(valid_laps))
    return laps.select(
        "lap_id", *EVENT_DRIVER_KEY, "lap_number", "lap_time_s", "compound", "is_best"
    )


def race_lap_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier bounds (Tukey fences) for each driver's race lap times."""
    return convert_micros_to_seconds(
        lap_filters.compute_race_fences(_load_laps_by_driver(spark, data_dir, RACE))
    )


def valid_race_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race laps, excluding deleted laps and outliers (pit, caution and mistimed laps)."""
    keep_columns = ["lap_id", "lap_number", "stint", "compound"]
    laps = convert_micros_to_seconds(
        lap_filters.filter_valid_race_laps(
            _load_laps_by_driver(spark, data_dir, RACE), keep_columns
        ).rows()
    )
    return laps.select(
        "lap_id", *EVENT_DRIVER_KEY, "lap_number", "lap_time_s", "stint", "compound"
    )


def lap_rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each session's valid and rejected laps, broken down by rejection reason."""
    timing = TimingFolder(spark, data_dir)
    return lap_filters.build_rejection_audit(timing.laps, timing.results)


def race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace statistics over valid laps for each driver and race."""
    return lap_features.race_pace(_load_laps_by_driver(spark, data_dir, RACE))


def tyre_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stints, pit stops and tyre compounds for each driver and race."""
    return lap_features.tyre_strategy(_load_laps_by_driver(spark, data_dir, RACE))


def race_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 22 race lap features for each driver and event."""
    return lap_features.race_features(_load_laps_by_driver(spark, data_dir, RACE))


def quali_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13 qualifying features for each driver and event."""
    return lap_features.qualifying_features(
        _load_laps_by_driver(spark, data_dir, QUALIFYING)
    )


def approx_session_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the session medians used to impute missing lap values."""
    return estimates.estimate_session_medians(TimingFolder(spark, data_dir).laps)


def approx_field_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each race's pace statistics over the valid laps of all drivers."""
    valid_laps = lap_filters.filter_valid_race_laps(
        _load_laps_by_driver(spark, data_dir, RACE), keep=[]
    )
    return estimates.estimate_field_pace(valid_laps.rows())


def _load_laps_by_driver(
    spark: SparkSession, data_dir: str, session_code: str
) -> Grouped:
    timing = TimingFolder(spark, data_dir)
    return identity.laps_by_driver(timing.laps, timing.results, session_code)
