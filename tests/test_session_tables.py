import pytest

from chicane.operators.cleaning import parse_laps, parse_results, parse_weather
from chicane.operators.imputation import impute_laps, impute_results
from chicane.operators.results import normalize_results
from chicane.operators.weather import weather_summary
from chicane.plans.amendments import LatestResultsTable
from chicane.plans.session_tables import impute_session_tables
from chicane.sources.output_table import OutputTable
from chicane.sources.tables import LAPS, SESSION_RESULTS, WEATHER_SAMPLES
from tests.support import (
    assert_row_contains,
    format_duration,
    create_input_df,
    hours_after_start,
    collect_single_row,
    values,
    write_input,
)

NAN = float("nan")


def compute_weather_summary(spark, samples):
    return collect_single_row(
        weather_summary(parse_weather(create_input_df(spark, WEATHER_SAMPLES, samples)))
    )


def test_weather_summary(spark):
    samples = [
        {
            "wind_direction": 350.0,
            "air_temp": 20.0,
            "rainfall": "yes",
            "session_time": "00:01:00",
        },
        {"wind_direction": 30.0, "air_temp": NAN, "session_time": "-1 days +23:59:59"},
    ]
    summary = compute_weather_summary(spark, samples)
    assert_row_contains(
        summary, wx_samples=2, wx_span_s=61, rain_rate=0.5, rain_any=True
    )
    assert_row_contains(
        summary, air_temp_mean=20, air_temp_std=0, humidity_mean=None, humidity_std=0
    )
    assert_row_contains(
        summary,
        wind_dir_x_mean=0.925417,
        wind_dir_y_mean=0.163176,
        wind_dir_deg_mean=10,
    )


@pytest.mark.parametrize(
    ("directions", "mean"), [((90, 270), 0), ((350, 10), 0), ((None,), None)]
)
def test_mean_wind_direction_handles_opposing_wraparound_and_null_values(
    spark, directions, mean
):
    summary = compute_weather_summary(
        spark, [{"wind_direction": direction} for direction in directions]
    )
    assert summary["wind_dir_deg_mean"] == mean


def test_normalized_results(spark, either_path):
    race_results = [("R", 2, None), ("2", 1, 5405.5), ("1", 3, 5400), ("D", 0, 5401)]
    records = [
        {
            "classified_position": code,
            "grid_position": grid,
            "race_time": format_duration(time),
            "finish_order": 9,
        }
        for code, grid, time in race_results
    ]
    results_df = normalize_results(
        parse_results(create_input_df(spark, SESSION_RESULTS, records))
    )
    assert values(results_df, "list_order", "finish_pos", "pos_gain", "race_gap_s") == [
        (1, 1, 2, 0),
        (2, 2, -1, 5.5),
        (3, None, None, 1),
        (4, None, None, None),
    ]


def test_falls_back_to_finish_order_without_classified_position_column(spark):
    raw_df = create_input_df(spark, SESSION_RESULTS, [{"finish_order": 4}])
    results_df = normalize_results(
        parse_results(raw_df.drop("classified_position", "race_time"))
    )
    assert_row_contains(collect_single_row(results_df), finish_pos=4, race_gap_s=None)


def test_imputes_with_driver_median_then_session_median(spark, either_path):
    points = [("A", 10), ("A", 20), ("A", None), ("B", NAN), (None, 100), (None, None)]
    records = [
        {"abbreviation": name, "points": n, "grid_position": n} for name, n in points
    ]
    parsed_df = parse_results(
        create_input_df(spark, SESSION_RESULTS, [*records, {"round_no": 2}])
    )
    imputed_rows = (
        impute_results(parsed_df, exclude=["grid_position"])
        .orderBy("result_id")
        .collect()
    )
    assert [row.points for row in imputed_rows] == [10, 20, 15, 20, 100, 100, None]
    assert [row.grid_position for row in imputed_rows] == [
        10,
        20,
        None,
        None,
        100,
        None,
        None,
    ]


def test_lap_imputation_joins_drivers_within_same_session(spark):
    results = [{"driver_number": 1, "abbreviation": name} for name in ("A", "B")]
    results.append({"driver_number": 2, "abbreviation": "C", "session_code": "Q"})
    laps = [
        {"driver_number": 1, "stint": 1, "driver": "ignored"},
        {"driver_number": 2, "stint": 5},
        {"driver_number": 3},
    ]
    parsed_df = parse_laps(create_input_df(spark, LAPS, laps))
    imputed_df = impute_laps(
        parsed_df, create_input_df(spark, SESSION_RESULTS, results)
    )
    assert values(imputed_df, "lap_id", "abbreviation", "stint") == [
        (1, "A", 1),
        (1, "B", 1),
        (2, None, 5),
        (3, None, 5),
    ]


def test_imputation_job_writes_durations_and_is_idempotent(spark, folder, tmp_path):
    lap_times = [
        (1, format_duration(90)),
        (1, format_duration(90.000001)),
        (1, "NaT"),
        (9, None),
    ]
    laps = [
        {"driver_number": driver_number, "lap_time": time}
        for driver_number, time in lap_times
    ]
    write_input(tmp_path / "in", LAPS, laps)
    results = [{"driver_number": 1, "abbreviation": "A"}]
    input_dir = write_input(tmp_path / "in", SESSION_RESULTS, results)
    for _ in range(2):
        report_df = impute_session_tables(spark, input_dir, folder.path)
    counts = collect_single_row(report_df.where("table_kind = 'laps'"))
    assert_row_contains(counts, n_rows=4, n_unnamed=1)
    assert_row_contains(counts, n_missing=58, n_by_driver=1, n_by_session=1, n_left=56)
    assert "n_missing" not in OutputTable(folder / "laps").read().columns
    saved_lap_times = values(OutputTable(folder / "laps").read(), "lap_time")
    assert saved_lap_times == [format_duration(90)] * 3 + [format_duration(90.000001)]


def test_imputation_job_requires_driver_number_in_results(spark, folder):
    results_df = create_input_df(spark, SESSION_RESULTS, [{}]).drop("driver_number")
    results_df.write.parquet(SESSION_RESULTS.path(folder.path))
    with pytest.raises(ValueError, match="driver_number"):
        impute_session_tables(spark, folder.path, (folder / "out").path)


def test_merge_keeps_latest_issued_record_regardless_of_load_order(spark, folder):
    def make_result(result_id, abbreviation, hour, points):
        id_fields = {"result_id": result_id, "abbreviation": abbreviation}
        return {**id_fields, "issued_at": hours_after_start(hour), "points": points}

    first_batch = [
        make_result(1, "A", 5, 25),
        make_result(2, "B", 5, 18),
        make_result(3, "C", 5, 15),
    ]
    second_batch = [
        make_result(4, "A", 4, 0),
        make_result(5, "B", 5, None),
        make_result(6, "D", 1, NAN),
        make_result(7, None, 9, 1),
    ]
    latest_results = LatestResultsTable(spark, folder.path)
    for batch in (first_batch, second_batch, second_batch):
        latest_results.merge(create_input_df(spark, SESSION_RESULTS, batch))
    assert values(
        latest_results.lines.read(), "abbreviation", "result_id", "points"
    ) == [
        ("A", 1, 25),
        ("B", 5, None),
        ("C", 3, 15),
        ("D", 6, None),
    ]
    assert values(latest_results.unnamed_lines.read(), "result_id") == [7]
