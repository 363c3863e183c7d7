"""Tests for streaming jobs with late-arriving records and failure recovery.

Each test feeds its micro-batches one at a time. The job fails after writing the last batch but
before Spark commits it, and is then restarted, so that batch is processed twice.
"""

import pytest
from pyspark.errors import StreamingQueryException

from chicane.models.classifiers import LOGISTIC
from chicane.models.winner_model import score
from chicane.operators.entry_sheets import align_to_training
from chicane.queries import live, models, preparation
from chicane.settings import Settings
from chicane.sources import output_table
from chicane.sources.folders import Version
from chicane.sources.tables import MODEL_CARDS, WEATHER_SAMPLES
from chicane.streaming import scoring, timing
from chicane.streaming.feeds import read_feed, replay_table
from tests.championship import ENTRIES
from tests.support import (
    assert_row_contains,
    format_duration,
    create_input_df,
    hours_after_start,
    collect_single_row,
    values,
)

SINGLE_MODEL_SETTINGS = Settings(models=[LOGISTIC])


@pytest.fixture
def deliver(spark, tmp_path):
    def run_with_restart(job_cls, batches, *args):
        input_dir = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "job")

        class FailingJob(job_cls):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                if batch_id == len(batches) - 1:
                    raise RuntimeError("stopped")

        for rows in batches:
            create_input_df(spark, job_cls.source, rows).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        feed = read_feed(spark, job_cls.source, input_dir, files_per_batch=1)
        with pytest.raises(StreamingQueryException, match="stopped"):
            FailingJob(spark, output_dir, *args).catch_up(feed)
        job = job_cls(spark, output_dir, *args)
        job.catch_up(feed)
        return job

    return run_with_restart


def make_lap(driver_number, seconds, **overrides):
    return {
        "driver_number": driver_number,
        "lap_time": format_duration(seconds),
        **overrides,
    }


def test_file_ingestion_keeps_latest_version_regardless_of_arrival_order(deliver):
    def make_file(file_id, session_code, hour, text):
        metadata = {
            "file_id": file_id,
            "file_path": f"data/raw/2025_1_{session_code}/laps.csv",
        }
        return {**metadata, "modified_at": hours_after_start(hour), "file_text": text}

    first = [make_file(1, "R", 5, "Driver\nA"), make_file(2, "Q", 5, "Driver\nB")]
    second = [make_file(3, "R", 4, "Driver\nOLD"), make_file(4, "Q", 6, "Driver\nC\nD")]
    job = deliver(timing.FileLanding, [first, second])
    assert values(job.result(), "file_id", "n_rows") == [(1, 1), (4, 2)]
    assert values(job.area.tables["laps"].read(), "driver") == ["A", "C", "D"]


def test_lap_ingestion_deduplicates_laps(deliver):
    lap1 = make_lap(1, 90, lap_id=1)
    lap2 = make_lap(1, 91, lap_id=2, deleted="t")
    lap3 = make_lap(1, None, lap_id=3)
    job = deliver(timing.LapLanding, [[lap1, lap1, lap2], [lap3, lap1]])
    assert_row_contains(
        collect_single_row(job.result()),
        n_laps=3,
        n_timed=2,
        n_deleted=1,
        total_time_s=181,
    )


def test_late_sample_updates_session_weather(deliver):
    first = [
        {"air_temp": 20, "received_at": hours_after_start(500)},
        {"air_temp": 5, "session_code": "Q"},
    ]
    job = deliver(timing.WeatherBoard, [first, [{"air_temp": 30}]])
    summary = values(job.result(), "session_code", "wx_samples", "air_temp_mean")
    assert summary == [("Q", 1, 5), ("R", 2, 25)]


def test_new_best_lap_updates_gaps_and_ranks_of_other_cars(deliver):
    batches = [
        [make_lap(1, 81), make_lap(2, 81), make_lap(3, 85), make_lap(None, 40)],
        [make_lap(3, 80), make_lap(1, 29)],
    ]
    qualifying = [[{**row, "session_code": "Q"} for row in rows] for rows in batches]
    job = deliver(timing.QualifyingBoard, qualifying)
    leaderboard = values(job.result(), "driver_number", "q_laps", "gap_s", "place")
    assert leaderboard == [(1, 1, 1, 2), (2, 1, 1, 2), (3, 2, 0, 1)]


def test_race_pace_retroactively_excludes_outlier_laps_and_cars(deliver):
    first = [make_lap(1, 130), make_lap(1, 90), make_lap(2, 200), make_lap(3, 99)]
    second = [
        make_lap(1, 91),
        make_lap(1, 92),
        make_lap(1, 93),
        *[make_lap(2, 90, deleted="true")] * 4,
    ]
    job = deliver(timing.RacePaceBoard, [first, second])
    paces = values(job.result(), "driver_number", "n_laps", "race_median_pace_s")
    assert paces == [(1, 4, 91.5), (3, 1, 99)]


def test_late_model_scores_update_ensemble_picks(spark, deliver):
    def make_scores(model_name, **probabilities):
        return [
            {"model_name": model_name, "abbreviation": name, "y_proba": probability}
            for name, probability in probabilities.items()
        ]

    batches = [
        make_scores("early", A=0.5, B=0.4, C=0.3, D=0.2),
        make_scores("late", D=0.8),
    ]
    job = deliver(
        scoring.EnsemblePicks, batches, create_input_df(spark, MODEL_CARDS, [])
    )
    picks = values(job.result(), "pick_rank", "abbreviation", "proba_ensemble")
    assert picks == [(1, "D", 0.5), (2, "A", 0.25), (3, "B", 0.2)]


def test_running_metrics_average_over_rows_not_batches(deliver):
    first = [{"y_true": 1, "y_proba": 1.0}] * 3
    job = deliver(
        scoring.ModelMonitor, [first, [{"y_true": 0, "y_proba": 1.0}, {"y_proba": 0.5}]]
    )
    assert_row_contains(
        collect_single_row(job.result()), tp=3, fp=1, accuracy=0.75, brier=0.25
    )


def test_streaming_sheet_scores_match_batch_scores(spark, championship):
    ranked = (
        live.stream_score_sheets(spark, championship).toPandas().sort_values("entry_id")
    )
    fitted_models, _ = models.fit_and_save(
        preparation.load_training_data(spark, championship), SINGLE_MODEL_SETTINGS
    )
    batch_scores = score(
        preparation.align_entry_sheets(spark, championship), fitted_models, ["entry_id"]
    )
    expected = dict(values(batch_scores, "entry_id", "y_proba"))
    assert dict(zip(ranked.entry_id, ranked.y_proba)) == pytest.approx(
        expected, abs=1e-9
    )
    scores_by_event = ranked.groupby(["series_id", "event_code"]).y_proba
    assert list(ranked.pick_rank) == list(
        scores_by_event.rank(method="first", ascending=False)
    )
    assert list(ranked.n_entries) == list(scores_by_event.transform("size"))


def test_restarted_sheet_scoring_with_aliases_matches_batch(
    spark, championship, deliver
):
    fitted_models, model_dir = models.fit_and_save(
        preparation.load_training_data(spark, championship), SINGLE_MODEL_SETTINGS
    )
    rows = [
        {**entry, "entry_id": entry_id}
        for entry_id, entry in enumerate(ENTRIES, start=1)
    ]
    aliases = {"q_best_lap_s": "quali_best_s"}
    job = deliver(
        scoring.SheetRanking, [rows[::2], rows[1::2]], model_dir, LOGISTIC, aliases
    )

    def compute_batch_scores(aliases):
        entries = preparation.normalize_entry_sheets(spark, championship)
        aligned = align_to_training(
            entries, fitted_models[0].preparation.roles, aliases=aliases
        )
        return values(
            score(aligned, fitted_models, ["entry_id"]), "entry_id", "y_proba"
        )

    assert (
        values(job.result(), "entry_id", "y_proba")
        == compute_batch_scores(aliases)
        != compute_batch_scores({})
    )
    assert values(job.result().where("series_id = 2"), "pick_rank") == list(range(1, 9))


def test_failure_during_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(output_table, "MERGED_WRITES", 2)
    job_cls = timing.RacePaceBoard
    input_dir = str(tmp_path / "inbox")
    original_commit = Version.commit
    compactions = []

    def fail_first_and_third_compaction(version, **metadata):
        compactions.extend([version] * ("since" in metadata))
        if "since" in metadata and len(compactions) in (1, 3):
            raise RuntimeError("stopped")
        original_commit(version, **metadata)

    monkeypatch.setattr(Version, "commit", fail_first_and_third_compaction)
    for seconds in (90, 91, 92, 93):
        create_input_df(spark, job_cls.source, [make_lap(1, seconds)]).coalesce(
            1
        ).write.parquet(input_dir, "append")
    feed = read_feed(spark, job_cls.source, input_dir, files_per_batch=1)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped"):
            job_cls(spark, str(tmp_path / "job")).catch_up(feed)
    pace = collect_single_row(job_cls(spark, str(tmp_path / "job")).catch_up(feed))
    assert_row_contains(pace, n_laps=4, race_median_pace_s=91.5)


def test_multi_file_table_is_replayed_in_multiple_batches(spark, folder):
    samples = create_input_df(spark, WEATHER_SAMPLES, [{}] * 12)
    samples.repartitionByRange(6, "sample_id").write.parquet(
        WEATHER_SAMPLES.path(folder.path)
    )
    job = timing.WeatherBoard(spark, (folder / "job").path)
    query = job.start(replay_table(spark, WEATHER_SAMPLES, folder.path))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [4, 4, 4]
    assert collect_single_row(job.result())["wx_samples"] == 12
