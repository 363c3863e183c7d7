import pytest

from chicane.cli import main
from chicane.plans.feature_store import FeatureStore
from chicane.sources.output_table import OutputTable
from chicane.sources.tables import WEATHER_SAMPLES
from tests.support import data_dir, values, write_input


@pytest.fixture
def chicane(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_csv_to_predictions(spark, chicane, tmp_path):
    export_dir = tmp_path / "exports"
    landing_dir = tmp_path / "landed"
    run_dir = tmp_path / "run"
    # Synthetic races, each won from pole position.
    csv_contents = {
        "inference/2026_1.csv": "POS,DRIVER\n3,Third\n1,Pole Sitter\n2,Second"
    }
    for round_no in range(1, 11):
        lines = [
            f"D{(round_no + position) % 3},{position},{position},{position}"
            for position in (1, 2, 3)
        ]
        header = "Abbreviation,DriverNumber,GridPosition,Position"
        csv_contents[f"raw/2025_{round_no}_R/results.csv"] = "\n".join([header, *lines])
        csv_contents[f"raw/2025_{round_no}_R/laps.csv"] = (
            "DriverNumber,LapTime\n1,00:01:30\n2,"
        )
    for name, text in csv_contents.items():
        (export_dir / "data" / name).parent.mkdir(parents=True, exist_ok=True)
        (export_dir / "data" / name).write_text(text)

    assert "landed" in chicane("land", export_dir, landing_dir, "--csv-series", 5)
    chicane("features", landing_dir, run_dir, "--landed", "--filled")
    features_df = FeatureStore(spark, str(run_dir)).read()
    assert set(values(features_df, "grid_pos", "race_best_lap_s")) == {
        (1, 90),
        (2, 90),
        (3, None),
    }
    assert "logistic_regression" in chicane(
        "train", run_dir, "--models", "logistic_regression"
    )
    assert "race_top2" in chicane("evaluate", run_dir, "--ks", 1, 2)
    output = chicane("predict", export_dir, run_dir, "--csv-series", 5, "--top-k", 1)
    assert "Pole Sitter" in output
    assert "Second" not in output

    grid_csv = tmp_path / "this_weekend.csv"
    grid_csv.write_text("grid_pos,driver\n1,Lone Starter")
    output = chicane(
        "predict", grid_csv, run_dir, "--csv-series", 5, "--event", "2026_2"
    )
    assert "Lone Starter" in output
    assert "Pole Sitter" in output
    assert len(chicane("compact", run_dir / "events" / "picks").split()) == 2
    assert "Third" in chicane(
        "predict-files", export_dir, run_dir, tmp_path / "out", "--csv-series", 5
    )
    assert "false" in chicane("backtest", run_dir, tmp_path / "backtest")


def test_ingests_files_from_csv_manifest(chicane, tmp_path):
    (tmp_path / "laps.txt").write_text("Driver\nA")
    header = "manifest_id,series_id,season,round_no,session_code,table_kind,file_path"
    (tmp_path / "list.csv").write_text(
        f"{header}\n1,1,2025,1,R,laps,{tmp_path}/laps.txt"
    )
    assert "landed" in chicane(
        "land-listed", tmp_path / "list.csv", tmp_path, tmp_path / "out"
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("select-columns", "missing_columns"),
        ("process-files", "filled_sum"),
        ("form", "teammate_gap_s"),
        ("stitch-manifests", "declared_rows"),
        ("audit-seasons", "from_calendar"),
        ("clean-laps", "lap_time_s"),
        ("merge-results", "issued_at"),
        ("impute", "n_by_driver"),
    ],
)
def test_batch_jobs_print_results_and_write_parquet(chicane, tmp_path, command, shown):
    assert shown in chicane(command, data_dir("sf0.001"), tmp_path)
    assert any(tmp_path.rglob("*.parquet"))


def test_streaming_job_processes_available_input(chicane, tmp_path):
    input_dir = write_input(tmp_path / "inbox", WEATHER_SAMPLES, [{"air_temp": 21.5}])
    assert "21.5" in chicane("live", "weather", input_dir, tmp_path / "weather")


def test_query_command_writes_output_table(spark, chicane, tmp_path):
    input_dir = write_input(tmp_path / "in", WEATHER_SAMPLES, [{"air_temp": 21.5}])
    chicane(
        "query", "features.weather_summary", input_dir, "--output", tmp_path / "out"
    )
    assert values(
        OutputTable.open(spark, str(tmp_path / "out")).read(), "air_temp_max"
    ) == [21.5]
