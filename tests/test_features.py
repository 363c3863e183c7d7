import pytest
from pyspark.sql import functions as F

from chicane.keys import EVENT_KEY
from chicane.operators import features
from chicane.operators.labels import (
    LEAKAGE_GUARDS,
    FeatureRoles,
    get_standard_roles,
    build_training_frame,
)
from chicane.plans.feature_store import FeatureStore
from chicane.queries.files import features_from_files
from chicane.sources import tables
from chicane.sources.feature_files import read_feature_csv, write_feature_csv
from chicane.sources.timing import TimingFolder, TimingFrames
from tests.support import (
    assert_row_contains,
    assert_same_table,
    format_duration,
    values,
    write_input,
)


@pytest.fixture
def three_races(spark, tmp_path):
    """Create three identical races. The manifest lists all race 1 tables and only race 2's results."""
    races = [{"round_no": round_no} for round_no in (1, 2, 3)]
    manifest_rows = [
        {"table_kind": kind} for kind in ("results", "results", "laps", "weather")
    ]
    result_rows = [
        {**race, "abbreviation": driver}
        for race in races
        for driver in ("A", "A", "B", None)
    ]
    manifest_rows.append({"round_no": 2, "table_kind": "results"})
    lap_rows = [
        {**race, "driver": "A", "lap_time": format_duration(90)} for race in races
    ]
    write_input(tmp_path, tables.SESSION_MANIFEST, manifest_rows)
    write_input(tmp_path, tables.SESSION_RESULTS, result_rows)
    write_input(tmp_path, tables.LAPS, lap_rows)
    write_input(
        tmp_path, tables.WEATHER_SAMPLES, [{**race, "air_temp": 21} for race in races]
    )
    return TimingFolder(spark, str(tmp_path))


def test_features_use_only_events_and_tables_in_manifest(three_races):
    features_df = features.build_features(three_races)
    columns = [
        "round_no",
        "abbreviation",
        "race_best_lap_s",
        "wx_r_air_temp_mean",
        "wx_q_wx_samples",
    ]
    assert values(features_df, *columns) == [
        (1, None, None, 21, None),
        (1, "A", 90, 21, None),
        (1, "A", 90, 21, None),
        (1, "B", None, 21, None),
        *((2, driver, None, None, None) for driver in (None, "A", "A", "B")),
    ]


def test_feature_table_matches_declared_columns_and_roles(three_races):
    features_df = features.build_features(three_races)
    assert features_df.columns == features.FEATURE_COLUMNS
    for dropped_columns in LEAKAGE_GUARDS.values():
        assert FeatureRoles.of(
            build_training_frame(features_df, dropped_columns)
        ) == get_standard_roles(dropped_columns)


def test_csv_round_trip_preserves_feature_values_and_roles(spark, three_races, folder):
    features_df = features.build_features(three_races).withColumn("form", F.lit(0.5))
    write_feature_csv(features_df, (folder / "csv").path)
    loaded_df = read_feature_csv(spark, (folder / "csv").path)
    assert FeatureRoles.of(loaded_df) == FeatureRoles.of(features_df)
    assert values(loaded_df, *features_df.columns) == values(
        features_df, *features_df.columns
    )


def test_custom_feature_block_adds_columns(three_races):
    def count_laps(timing):
        return timing.laps.groupBy(EVENT_KEY).agg(F.count("*").alias("field_laps"))

    block = features.FeatureBlock("R", "laps", EVENT_KEY, ["field_laps"], count_laps)
    features_df = features.build_features(three_races, [block])
    assert set(values(features_df, "round_no", "field_laps")) == {(1, 1), (2, None)}


def test_features_from_exported_files(spark, tmp_path):
    csv_contents = {
        "R/results": "Abbreviation,DriverNumber,Position,Time\nA,1,1,01:00:00\nB,2,2,01:00:05",
        "Q/laps": "LapTime,DriverNumber\n00:01:20,2\n00:01:22,2",
        "R/weather": "AirTemp\n20\n22",
    }
    files = [
        {"file_path": f"data/raw/2025_3_{name}.csv", "file_text": text}
        for name, text in csv_contents.items()
    ]
    features_df = features_from_files(
        spark, write_input(tmp_path, tables.RAW_FILES, files)
    )
    first, second = features_df.orderBy("finish_pos").collect()
    assert_row_contains(
        first,
        event_code="2025_3",
        q_laps=None,
        wx_r_air_temp_mean=21,
        wx_r_rain_any=False,
    )
    assert_row_contains(second, race_gap_s=5, q_median_pace_s=81, q_pb_rate=None)


def test_missing_lap_columns_use_fallback_values(spark, tmp_path, either_path):
    csv_contents = {
        "1_R/laps": "Driver,LapTime,LapNumber,Stint,Compound\nA,00:01:30,1,,\nA,00:01:31,,,",
        "2_R/laps": "Driver,LapTime\nA,00:01:30\nA,00:01:31",
        **dict.fromkeys(["1_R/results", "2_R/results"], "Abbreviation\nA"),
    }
    files = [
        {"file_path": f"data/raw/2025_{n}.csv", "file_text": t}
        for n, t in csv_contents.items()
    ]
    features_df = features_from_files(
        spark, write_input(tmp_path, tables.RAW_FILES, files)
    )
    actual = values(
        features_df, "round_no", "race_laps", "stints", "pit_stop_count", "laps_soft"
    )
    assert actual == [(1, 1, 0, 0, None), (2, 2, 1, 0, 0)]


def test_update_rebuilds_event_with_new_result_rows(spark, three_races, folder):
    store = FeatureStore(spark, folder.path)
    partial_results_df = three_races.results.where("result_id != 1")
    store.rebuild(
        TimingFrames(
            three_races.manifest,
            partial_results_df,
            three_races.laps,
            three_races.weather,
        )
    )
    actions_df = store.update(three_races)
    assert values(actions_df, "round_no", "action") == [(1, "rebuilt"), (2, "reused")]
    assert_same_table(store.read(), features.build_features(three_races))


def test_update_builds_only_missing_and_corrupt_events(spark, championship, tmp_path):
    timing = TimingFolder(spark, championship)
    store = FeatureStore(spark, str(tmp_path))
    input_dfs = (timing.manifest, timing.results, timing.laps, timing.weather)

    def update_store(condition):
        actions_df = store.update(
            TimingFrames(*(df.where(condition) for df in input_dfs))
        )
        return set(values(actions_df, "season", "action"))

    def get_file_mtimes(season):
        paths = tmp_path.rglob(f"season={season}/*.parquet")
        return {path: path.stat().st_mtime_ns for path in paths}

    assert update_store("season < 2024") == {(2020, "built"), (2022, "built")}
    reused_mtimes = get_file_mtimes(2022)
    for path in get_file_mtimes(2020):
        # Simulate file corruption that leaves the Parquet footer intact.
        path.write_bytes(
            path.read_bytes()[:500] + bytes(2_000) + path.read_bytes()[2_500:]
        )

    assert update_store("true") == {
        (2020, "rebuilt"),
        (2022, "reused"),
        (2024, "built"),
    }
    assert get_file_mtimes(2022) == reused_mtimes
    assert_same_table(store.read(), features.build_features(timing))

    all_mtimes = get_file_mtimes("*")
    assert {action for _, action in update_store("true")} == {"reused"}
    assert get_file_mtimes("*") == all_mtimes


def test_repairing_season_partition_preserves_intact_events(
    spark, three_races, tmp_path
):
    store = FeatureStore(spark, str(tmp_path / "store"))
    input_dfs = (
        three_races.manifest,
        three_races.results,
        three_races.laps,
        three_races.weather,
    )

    def update_store(condition):
        actions_df = store.update(
            TimingFrames(*(df.where(condition) for df in input_dfs))
        )
        return values(actions_df, "round_no", "action")

    update_store("round_no = 1")
    first_race_files = list(tmp_path.rglob("season=*/*.parquet"))
    update_store("true")
    for path in first_race_files:
        # Simulate file corruption.
        path.write_bytes(b"no longer Parquet")

    assert update_store("round_no = 2") == [(1, "lost"), (2, "reused")]
    assert values(store.read(), "round_no") == [2] * 4
    assert update_store("true") == [(1, "rebuilt"), (2, "reused")]
    assert_same_table(store.read(), features.build_features(three_races))
