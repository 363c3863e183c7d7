import math
import random

import numpy as np
import pytest

from chicane.operators import metrics, race_metrics
from chicane.operators.cleaning import parse_results
from chicane.plans.reports import publish_leaderboards
from chicane.queries.scores import approx_ranking_metrics
from chicane.sources.tables import MODEL_SCORES, SESSION_RESULTS
from tests.support import (
    assert_row_contains,
    create_df,
    create_input_df,
    collect_single_row,
    roc_auc,
    values,
    write_input,
)

GROUP_COLUMNS = ["model_name"]
WORKED_EXAMPLE = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.2), (0, 0.1)]


def make_score_rows(pairs, **overrides):
    return [
        {"abbreviation": f"D{n}", "y_true": label, "y_proba": score, **overrides}
        for n, (label, score) in enumerate(pairs)
    ]


def average_precision(pairs):
    labels, scores = np.array(pairs).T
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def test_metrics_match_worked_example(spark, either_path):
    scored = create_input_df(spark, MODEL_SCORES, make_score_rows(WORKED_EXAMPLE))
    actual = collect_single_row(metrics.classification_metrics(scored, GROUP_COLUMNS))
    assert_row_contains(actual, tp=2, fp=1, fn=1, tn=2)
    assert_row_contains(actual, accuracy=2 / 3, precision=2 / 3, recall=2 / 3, f1=2 / 3)
    assert_row_contains(
        actual, roc_auc=0.722222, pr_auc=0.755556, log_loss=0.668236, brier=0.238333
    )
    assert values(
        metrics.roc_curve(scored, GROUP_COLUMNS), "point_no", "threshold", "tp", "fp"
    ) == [
        (0, None, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.8, 2, 1),
        (3, 0.3, 2, 2),
        (4, 0.2, 3, 2),
        (5, 0.1, 3, 3),
    ]


def test_metrics_handle_single_class_and_extreme_scores(spark):
    rows = make_score_rows([(0, 0.0), (0, 0.4)], model_name="a") + make_score_rows(
        [(1, 0.0)], model_name="b"
    )
    actual = metrics.classification_metrics(
        create_input_df(spark, MODEL_SCORES, rows), GROUP_COLUMNS
    )
    all_negative, all_positive = actual.orderBy(GROUP_COLUMNS).collect()
    assert_row_contains(
        all_negative, precision=0, recall=0, f1=0, accuracy=1, roc_auc=None, pr_auc=None
    )
    assert_row_contains(
        all_positive, roc_auc=None, pr_auc=1, log_loss=-math.log(1e-6), brier=1
    )


def test_prediction_threshold_is_inclusive(spark):
    scored = create_input_df(
        spark, MODEL_SCORES, make_score_rows([(1, 0.3), (1, 0.29)])
    )
    predicted = metrics.with_prediction(scored, 0.3)
    assert values(predicted, "y_proba", "y_pred") == [(0.29, 0), (0.3, 1)]
    assert_row_contains(
        collect_single_row(metrics.pointwise_metrics(scored, GROUP_COLUMNS, 0.3)),
        tp=1,
        fn=1,
    )


def test_approximate_auc_is_within_tolerance_across_score_distributions(
    spark, tmp_path
):
    rng = random.Random(5)
    samples = [
        (int(rng.random() < x**6), x) for x in (rng.random() for _ in range(3_000))
    ]
    transforms = {
        "spread": lambda x: x,
        "tied": lambda x: round(x, 1),
        "near 0": lambda x: x * 1e-200,
        "near 1": lambda x: 1 - (1 - x) * 1e-9,
        "near the middle": lambda x: 0.4 + x * 1e-9,
    }
    pairs_by_model = {
        name: [(label, fn(x)) for label, x in samples]
        for name, fn in transforms.items()
    }
    rows = [
        row
        for name, pairs in pairs_by_model.items()
        for row in make_score_rows(pairs, model_name=name)
    ]
    rows += make_score_rows([(0, 0.5), (None, 0.7)], model_name="no winner")
    estimates = approx_ranking_metrics(spark, write_input(tmp_path, MODEL_SCORES, rows))
    metrics_by_model = {row.model_name: row for row in estimates.collect()}
    assert_row_contains(
        metrics_by_model["no winner"], n_pos=0, n_neg=1, roc_auc=None, pr_auc=None
    )
    for name, pairs in pairs_by_model.items():
        assert metrics_by_model[name].roc_auc == pytest.approx(
            roc_auc(pairs), abs=0.005
        )
        assert metrics_by_model[name].pr_auc == pytest.approx(
            average_precision(pairs), abs=0.02
        )


def test_hit_rates_and_winner_ranks(spark, either_path):
    races = {
        "first": [(1, 0.9), (1, 0.8), (0, 0.1)],
        "fourth": [(0, 0.9), (0, 0.8), (0, 0.7), (1, 0.1)],
        "no winner": [(0, 0.9)],
        "tie": [(0, 0.5), (1, 0.5)],
    }
    rows = [
        row
        for code, pairs in races.items()
        for row in make_score_rows(pairs, event_code=code)
    ]
    scored = create_input_df(spark, MODEL_SCORES, reversed(rows))
    rates = collect_single_row(
        race_metrics.hit_rates(scored, GROUP_COLUMNS, ks=[1, 3, 4])
    )
    assert_row_contains(
        rates, n_events=3, n_skipped=1, race_top1=1 / 3, race_top3=2 / 3, race_top4=1
    )
    ranks = race_metrics.winner_ranks(scored, GROUP_COLUMNS)
    assert values(ranks, "event_code", "top_pick", "winner", "winner_rank") == [
        ("first", "D0", "D0", 1),
        ("fourth", "D0", "D3", 4),
        ("tie", "D0", "D1", 2),
    ]


def test_model_rank_ignores_floating_point_error_and_sorts_null_auc_last(spark):
    rows = [("a", 0.3, None), ("b", 0.3, 0.7), ("c", 0.1 + 0.2, 0.7), ("d", 0.4, 0.1)]
    leaderboard = create_df(
        spark, "model_name string, race_top1 double, roc_auc double", rows
    )
    ranks = values(race_metrics.with_model_rank(leaderboard, []), "place", "model_name")
    assert [name for _, name in ranks] == ["d", "b", "c", "a"]


def test_live_scores_are_labelled_from_race_results(spark):
    score_rows = make_score_rows([(1, 0.9), (0, 0.1)]) + make_score_rows(
        [(1, 0.9)], event_code="2024_2"
    )
    result_rows = [{"abbreviation": "D1", "classified_position": "1.0"}] * 2
    result_rows.append(
        {"abbreviation": "D0", "classified_position": "1", "session_code": "Q"}
    )
    results = parse_results(create_input_df(spark, SESSION_RESULTS, result_rows))
    labelled = race_metrics.label_scores(
        create_input_df(spark, MODEL_SCORES, score_rows), results
    )
    assert values(labelled, "abbreviation", "season", "y_true") == [
        ("D0", 2024, 0),
        ("D1", 2024, 1),
    ]


def test_publishes_leaderboard_per_split_and_json_report_per_model(spark, tmp_path):
    weak_model, strong_model = "a", "b/" + "É" * 300
    pairs_by_model = {
        weak_model: [(1, 0.1), (0, 0.9)],
        strong_model: [(1, 0.9), (0, 0.1)],
    }
    rows = [
        row
        for split in ("val", "test")
        for name, pairs in pairs_by_model.items()
        for row in make_score_rows(pairs, model_name=name, split_name=split)
    ]
    publish_leaderboards(create_input_df(spark, MODEL_SCORES, rows), str(tmp_path))
    leaderboards = [path.read_text().splitlines() for path in tmp_path.rglob("*.csv")]
    assert [[line.split(",")[1] for line in lines[1:]] for lines in leaderboards] == [
        [strong_model, weak_model]
    ] * 2
    assert len(list(tmp_path.rglob("about=*/*.json"))) == 4


def test_sanitised_model_folder_names_do_not_collide(spark, tmp_path):
    names = ["a/b", "a_b", "a b", "a.b", "x" * 100 + "1", "x" * 100 + "2"]
    rows = [
        row for name in names for row in make_score_rows([(1, 0.9)], model_name=name)
    ]
    publish_leaderboards(create_input_df(spark, MODEL_SCORES, rows), str(tmp_path))
    assert len(list(tmp_path.rglob("about=*"))) == len(names)
