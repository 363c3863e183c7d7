"""Queries for results, weather, median imputation and the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.functions.durations import format_duration, convert_micros_to_seconds
from chicane.keys import SESSION_KEY
from chicane.operators import features, form, imputation, results, weather
from chicane.plans import session_tables
from chicane.plans.feature_store import FeatureStore
from chicane.runtime import scratch_folder
from chicane.sources.output_table import OutputTable
from chicane.sources.timing import TimingFolder


def normalize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race results with positions gained, gap to the leader and classification order."""
    return results.normalize_results(TimingFolder(spark, data_dir).results)


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 27 weather statistics for each session."""
    return weather.weather_summary(TimingFolder(spark, data_dir).weather)


def impute_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing result values with the driver median, falling back to the session median."""
    imputed_df = imputation.impute_results(TimingFolder(spark, data_dir).results)
    id_columns = ["result_id", *SESSION_KEY, "abbreviation", "driver_number"]
    return convert_micros_to_seconds(
        imputed_df.select(*id_columns, *imputation.IMPUTABLE_RESULT_COLUMNS)
    )


def impute_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing lap values and add a formatted lap time, which is null for negative times."""
    timing = TimingFolder(spark, data_dir)
    imputed_df = imputation.impute_laps(timing.laps, timing.results)
    id_columns = ["lap_id", *SESSION_KEY, "driver_number", "abbreviation"]
    lap_time_text = F.when(
        F.col("lap_time_us") >= 0, format_duration("lap_time_us")
    ).alias("lap_time")
    return convert_micros_to_seconds(
        imputed_df.select(*id_columns, *imputation.IMPUTABLE_LAP_COLUMNS, lap_time_text)
    )


def impute_session_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write imputed results and laps, and return the per-session imputation report."""
    return session_tables.impute_session_tables(
        spark, data_dir, scratch_folder(spark).path
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the result, race, qualifying and weather features for each race result."""
    return FeatureStore(spark, scratch_folder(spark).path).rebuild(
        TimingFolder(spark, data_dir)
    )


def features_after_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build result and lap features from median-imputed results and laps."""
    imputed_timing = features.impute_medians(TimingFolder(spark, data_dir))
    return features.build_features(
        imputed_timing, [features.RACE_LAPS, features.QUALIFYING_LAPS]
    )


def pre_race_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each starter's past record, recent form and qualifying gap to teammates."""
    timing = TimingFolder(spark, data_dir)
    form_df = form.pre_race_form(timing.results, timing.laps)
    return OutputTable(scratch_folder(spark), ["season"]).write(form_df)
