"""Check physical plans for regressions that would be expensive at scale."""

import re
from unittest.mock import patch

import pytest

from chicane.operators import identity
from chicane.operators.features import build_features
from chicane.queries import ensembles, features, files, laps, preparation
from chicane.sources.timing import TimingFolder
from tests.support import data_dir


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        query(spark, data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_outlier_bounds_filter_and_features_share_one_lap_shuffle(plan_of):
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan_of(laps.race_features))
    assert len([keys for keys in shuffle_keys if "driver_number" not in keys]) == 1


def test_race_pace_prunes_columns_and_pushes_down_session_filter(plan_of):
    plan = plan_of(laps.race_pace)
    assert not re.search(r"ReadSchema:.*(sector|speed|compound)", plan)
    assert all(
        "EqualTo(session_code,R)" in line
        for line in re.findall("PushedFilters:.*", plan)
    )


def test_training_frame_skips_unused_race_features(plan_of):
    assert "Window" not in plan_of(preparation.training_frame)


def test_feature_table_counts_laps_once_and_scans_disjoint_subsets(plan_of):
    with patch.object(
        identity, "group_rows", wraps=identity.group_rows
    ) as group_rows_spy:
        plan = plan_of(
            lambda spark, folder: build_features(TimingFolder(spark, folder))
        )
    pushed_filters = re.findall(r"/laps\.parquet\]\n(PushedFilters:.*)", plan)
    scanned_subsets = [
        (
            re.search(r"EqualTo\(session_code,(\w)\)", filters)[1],
            "IsNull(driver)," in filters,
        )
        for filters in pushed_filters
    ]
    assert group_rows_spy.call_count == 1
    assert sorted(scanned_subsets) == [
        ("Q", False),
        ("Q", True),
        ("R", False),
        ("R", True),
    ]


def test_driver_and_session_medians_share_one_sort(plan_of):
    assert len(re.findall(r"\(\d+\) Sort\n", plan_of(features.impute_laps))) == 1


def test_latest_file_selection_does_not_shuffle_file_text(plan_of):
    shuffle_inputs = re.findall(
        r"\(\d+\) Exchange\n(Input.*)", plan_of(files.read_lap_files)
    )
    assert shuffle_inputs and not any(
        "file_text" in columns for columns in shuffle_inputs
    )


def test_top_k_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of(ensembles.model_top_k))


@pytest.mark.parametrize(
    "query",
    [
        files.read_lap_files,
        features.impute_laps,
        preparation.feature_roles,
        ensembles.ensemble_top_k,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_python_udfs_and_uses_only_equi_joins(plan_of, query):
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoop", plan_of(query)
    )
