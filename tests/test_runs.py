"""Integration tests for training, evaluation and inference sharing artifacts in a run folder."""

import csv
import json
from dataclasses import asdict, replace
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from chicane.models.classifiers import CLASSIFIERS, FOREST, LOGISTIC
from chicane.models.winner_model import load_models
from chicane.plans import end_to_end, inference
from chicane.plans.evaluation import evaluate_models
from chicane.plans.feature_store import FeatureStore
from chicane.plans.inference import predict_entries, predict_sheet_files
from chicane.plans.run_folder import Training
from chicane.plans.training import TrainingData, score_labelled
from chicane.queries import models
from chicane.queries.preparation import normalize_entry_sheets
from chicane.settings import Settings
from chicane.sources.output_table import OutputTable
from chicane.sources.tables import RAW_FILES
from tests.championship import ENTRIES, SMALL_ENSEMBLE_SETTINGS
from tests.support import assert_same_table, create_input_df, roc_auc, values

SETTINGS = Settings(
    models=[LOGISTIC, FOREST],
    params={FOREST: {"numTrees": 5, "maxDepth": 5}},
    calibration="isotonic",
)


@pytest.fixture(scope="module")
def run_dir(spark, championship, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    executed_stages = end_to_end.run_stages(
        spark, championship, path, SETTINGS, stop_after="training"
    )
    assert executed_stages == ["features", "training"]
    return path


def read_validation_documents(run_dir):
    paths = Path(run_dir).rglob("validation/metrics/*/about=*/*.json")
    return {
        document["model"]: document
        for document in (json.loads(p.read_text()) for p in paths)
    }


def test_training_writes_one_metrics_document_per_model(run_dir):
    documents = read_validation_documents(run_dir)
    assert documents.keys() == {LOGISTIC, FOREST}
    assert documents[FOREST].keys() == {
        "model",
        "timestamp",
        "pos_weight",
        "validation",
        "params",
    }
    assert documents[FOREST]["params"]["numTrees"] == 5
    assert len(documents[FOREST]["validation"]) == 10


def test_saved_models_reproduce_calibrated_validation_scores(spark, run_dir):
    training = Training.latest(spark, run_dir)
    loaded_models = load_models(training.models)
    assert [model.calibrator is not None for model in loaded_models] == [False, True]
    validation_df = TrainingData.of(FeatureStore(spark, run_dir).read(), SETTINGS).part(
        "val"
    )
    saved_scores_df = OutputTable(training.validation_reports / "scores").read()
    assert_same_table(
        saved_scores_df.drop("y_pred"), score_labelled(validation_df, loaded_models)
    )


def test_evaluation_metrics_match_saved_scores(spark, run_dir):
    leaderboard = evaluate_models(spark, run_dir, threshold=0.2, ks=[2]).collect()
    reports_dir = Training.latest(spark, run_dir).test_reports
    score_rows = OutputTable(reports_dir / "scores").read().collect()
    for metrics in leaderboard:
        labelled_scores = [
            (row.y_true, row.y_proba)
            for row in score_rows
            if row.model_name == metrics.model_name
        ]
        assert metrics.roc_auc == pytest.approx(roc_auc(labelled_scores))
        assert metrics.tp + metrics.fp == sum(
            score >= 0.2 for _, score in labelled_scores
        )
        assert 0.5 < metrics.race_top2 <= 1
    roc_df = OutputTable(reports_dir / "roc").read()
    assert values(roc_df.where("tpr = 1 AND fpr = 1"), "model_name") == [
        LOGISTIC,
        FOREST,
    ]


def test_inference_uses_validation_weights_for_rank_fusion(
    spark, championship, run_dir
):
    entries_df = normalize_entry_sheets(spark, championship)
    report_pdf = predict_entries(entries_df, run_dir, SETTINGS).toPandas()
    event_groups = report_pdf.groupby(["series_id", "event_code"])
    documents = read_validation_documents(run_dir)
    hit_rates = {
        name: document["validation"]["race_top1"]
        for name, document in documents.items()
    }
    ranks = {
        name: event_groups[f"proba_{name}"].rank(method="min", ascending=False)
        for name in hit_rates
    }
    fused_scores = sum(
        rate / sum(hit_rates.values()) / (60 + ranks[name])
        for name, rate in hit_rates.items()
    )
    assert np.allclose(report_pdf.proba_ensemble, fused_scores, rtol=1e-12)


def test_inference_joins_weights_per_model_and_writes_them_per_event(
    spark, championship, run_dir
):
    entries_df = normalize_entry_sheets(spark, championship)
    with patch.object(
        inference, "prediction_report", wraps=inference.prediction_report
    ) as report_spy:
        predict_entries(entries_df, run_dir, SETTINGS)
    model_weights = values(report_spy.call_args.args[1], "model_name", "weight")
    assert [name for name, _ in model_weights] == [LOGISTIC, FOREST]
    weight_rows = OutputTable.open(spark, f"{run_dir}/events/weights").read().collect()
    weights_by_event = {
        (row.series_id, row.event_code): row.weights for row in weight_rows
    }
    assert len(weights_by_event) == len(weight_rows)
    for event_key in values(entries_df, "series_id", "event_code"):
        assert weights_by_event[event_key] == dict(model_weights)


def test_inference_supports_event_override_and_model_allowlist(
    spark, championship, run_dir
):
    entries_df = normalize_entry_sheets(spark, championship).where("series_id = 1")
    settings = replace(SETTINGS.only(LOGISTIC), ensemble_mode="mean")
    report_pdf = predict_entries(
        entries_df, run_dir, settings, event_code="2025_1"
    ).toPandas()
    assert sorted(report_pdf.rank_proba_ensemble) == list(
        range(1, entries_df.count() + 1)
    )
    assert report_pdf.proba_ensemble.equals(report_pdf.proba_logistic_regression)
    with pytest.raises(FileNotFoundError, match="No model"):
        predict_entries(entries_df, run_dir, SETTINGS.only("boost_long"))


def test_predict_sheet_files_writes_one_csv_per_event(spark, run_dir, tmp_path):
    def predict(**sheets):
        file_records = [
            {"file_path": f"data/inference/2025_{name[1:]}.csv", "file_text": text}
            for name, text in sheets.items()
        ]
        raw_files_df = create_input_df(spark, RAW_FILES, file_records)
        return predict_sheet_files(raw_files_df, run_dir, str(tmp_path), SETTINGS)

    # Synthetic driver names that exercise CSV quoting, escaping and encoding edge cases.
    report_df = predict(
        r1='POS,DRIVER\n5," a, ""b"" "\nbroken\n1,é\\\n2,NA\n7,"#x\ry"',
        r2="POS\n1",
        r3="POS",
    )
    drivers = values(report_df.where("event_code = '2025_1'"), "record_no", "driver")
    assert drivers == [(1, ' a, "b" '), (2, "é\\"), (3, None), (4, "#x\ry")]
    for table, ranks in (("predictions", "1234"), ("picks", "123")):
        [path] = tmp_path.glob(f"{table}/*/event=1.2025_1/*.csv")
        with path.open(newline="") as file:
            assert [row["rank_proba_ensemble"] for row in csv.DictReader(file)] == list(
                ranks
            )

    predict(r1="POS\n3")
    predictions_df = OutputTable.open(spark, str(tmp_path / "predictions")).read()
    assert values(predictions_df, "event_code", "grid_pos") == [
        ("2025_1", 3),
        ("2025_2", 1),
    ]


def test_restart_resumes_at_first_incomplete_stage(spark, championship, run_dir):
    initial_training = Training.latest(spark, run_dir)
    resumed_stages = end_to_end.run_stages(spark, championship, run_dir, SETTINGS)
    assert resumed_stages == ["evaluation", "inference"]
    assert end_to_end.run_stages(spark, championship, run_dir, SETTINGS) == []
    assert Training.latest(spark, run_dir) == initial_training
    with pytest.raises(ValueError, match="other settings"):
        end_to_end.run_stages(spark, championship, run_dir, replace(SETTINGS, seed=1))


def test_training_leaderboard_ranks_models_by_validation_metrics(spark, championship):
    leaderboard = (
        models.train_all_models(spark, championship, SMALL_ENSEMBLE_SETTINGS)
        .orderBy("place")
        .collect()
    )
    assert {
        row.model_name for row in leaderboard if row.calibrated
    } == CLASSIFIERS.keys() - {LOGISTIC}
    metrics = [(row.race_top1, row.roc_auc) for row in leaderboard]
    assert metrics == sorted(metrics, reverse=True)
    assert min(row.roc_auc for row in leaderboard) > 0.7


def test_evaluation_leaderboard_reports_metrics_for_all_models(spark, championship):
    leaderboard = models.evaluate_saved_models(
        spark, championship, SMALL_ENSEMBLE_SETTINGS
    ).collect()
    assert sorted(row.model_name for row in leaderboard) == sorted(CLASSIFIERS)
    for row in leaderboard:
        assert (row.tp + row.fn, row.tp + row.fp + row.fn + row.tn) == (
            row.n_winners,
            row.n_rows,
        )
        assert row.roc_auc > 0.7


def test_every_entry_is_scored_and_ranked_by_every_model(spark, championship):
    report = models.predict_entry_sheets(spark, championship, SMALL_ENSEMBLE_SETTINGS)
    report = report.toPandas().sort_values("entry_id")
    assert list(report.entry_id) == list(range(1, len(ENTRIES) + 1))
    event_groups = report.groupby(["series_id", "event_code"])
    for name in (*CLASSIFIERS, "ensemble"):
        assert report[f"proba_{name}"].between(0, 1).all()
        ranks = event_groups[f"proba_{name}"].rank(method="first", ascending=False)
        assert list(report[f"rank_proba_{name}"]) == list(ranks)
    mean_score_by_pole = report.groupby(report.grid_pos == 1).proba_ensemble.mean()
    assert mean_score_by_pole[True] > mean_score_by_pole[False]


def test_end_to_end_run_picks_top_three_by_weighted_score(
    spark, championship, folder, monkeypatch
):
    monkeypatch.setattr(models, "scratch_folder", lambda _: folder)
    picks_df = models.timing_to_picks(spark, championship, SMALL_ENSEMBLE_SETTINGS)
    assert values(picks_df, "n_entries", "pick_rank") == [
        (n_entries, rank)
        for n_entries in (2, 8, 9)
        for rank in (1, 2, 3)
        if rank <= n_entries
    ]
    report_pdf = OutputTable(folder / "events" / "predictions").read().toPandas()
    documents = read_validation_documents(folder.path)
    hit_rates = {
        name: document["validation"]["race_top1"]
        for name, document in documents.items()
    }
    weighted_sum = sum(
        rate * report_pdf[f"proba_{name}"] for name, rate in hit_rates.items()
    )
    report_pdf["fused"] = weighted_sum / sum(hit_rates.values())
    event_keys = ["series_id", "event_code"]
    expected = report_pdf.sort_values(
        [*event_keys, "fused", "entry_id"], ascending=[True, True, False, True]
    )
    expected = expected.groupby(event_keys).head(3)
    actual = picks_df.orderBy(*event_keys, "pick_rank").toPandas()
    assert list(actual.entry_id) == list(expected.entry_id)
    assert np.allclose(actual.proba_ensemble, expected.fused, rtol=1e-12)


@pytest.mark.parametrize(
    "wrong",
    [
        {"models": ["neural_net"]},
        {"models": []},
        {"ensemble_mode": "vote"},
        {"calibration": "beta"},
        {"leakage_guard": "none"},
        {"test_share": 0.9},
        {"ks": [0]},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_example_settings_file_matches_defaults():
    example = Settings.from_toml(Path(__file__).parents[1] / "settings.example.toml")
    assert json.dumps(asdict(example)) == json.dumps(asdict(Settings()))
