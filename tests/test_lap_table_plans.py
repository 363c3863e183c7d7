"""Tests for the physical plans used to write full lap tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chicane.queries import features, laps
from tests.support import data_dir


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture each write's physical plan and per-task limit on concurrent output file writers."""
    captured, original_save = [], DataFrameWriter.save

    def capture_and_save(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        captured.append(
            (plan, int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        )
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", capture_and_save)
    return captured


def test_driver_resolution_and_imputation_share_one_lap_shuffle(
    spark, configure, writes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    features.impute_session_tables(spark, data_dir("sf0.001"))
    [plan] = [plan for plan, _ in writes if "Window" in plan and "lap_id" in plan]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert (
        len(
            [keys for keys in shuffle_keys if not re.search("abbreviation|_car_", keys)]
        )
        == 1
    )


def test_typed_laps_are_partitioned_by_season_without_sorting(spark, writes):
    typed_laps = laps.clean_laps(spark, data_dir("sf0.001"))
    [(plan, max_writers)] = writes
    assert (
        "Exchange" not in plan
        and max_writers > typed_laps.select("season").distinct().count()
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
