import json

import pytest
from pyspark.sql import functions as F

from chicane.operators import ensemble
from chicane.plans.reports import EventReports, publish_event_reports
from chicane.sources.tables import MODEL_CARDS, MODEL_SCORES
from tests.support import (
    assert_row_contains,
    assert_same_table,
    create_input_df,
    collect_single_row,
    values,
)

SCORES = {"random_forest": [0.6, 0.6, 0.1], "other": [0.2, 0.5, 0.9]}


def make_model_card(model_name, race_top1, **overrides):
    card_json = json.dumps({"validation": {"race_top1": race_top1}})
    return {"model_name": model_name, "card_json": card_json, **overrides}


@pytest.fixture
def scores(spark):
    rows = [
        {
            "model_name": model,
            "abbreviation": driver,
            "y_proba": score,
            "y_true": int(driver == "C"),
        }
        for model, model_scores in SCORES.items()
        for driver, score in zip("ABC", model_scores)
    ]
    return create_input_df(spark, MODEL_SCORES, reversed(rows))


@pytest.fixture
def cards(spark):
    return create_input_df(
        spark,
        MODEL_CARDS,
        [make_model_card("random_forest", 0.6), make_model_card("other", 0.2)],
    )


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (
            [make_model_card("random_forest", 0.25), make_model_card("unused", 9)],
            [(False, 0.8), (True, 0.2)],
        ),
        (
            [make_model_card("random_forest", 0), make_model_card("other", 0)],
            [(True, 0.5), (True, 0.5)],
        ),
        (
            [make_model_card("random_forest", 0), make_model_card("other", "0.4")],
            [(False, 1), (True, 0)],
        ),
        ([make_model_card("other", 0.1, series_id=2)], [(False, 0.5), (False, 0.5)]),
    ],
    ids=["absent card", "all zero", "figure is text", "card of another series"],
)
def test_ensemble_weights(spark, scores, given, expected):
    weights_df = ensemble.ensemble_weights(
        scores, create_input_df(spark, MODEL_CARDS, given)
    )
    assert (
        weights_df.orderBy("model_name").select("from_card", "weight").collect()
        == expected
    )


@pytest.mark.parametrize(
    ("mode", "fused", "ranks"),
    [
        ("mean", [0.4, 0.55, 0.5], [3, 1, 2]),
        ("weighted", [0.5, 0.575, 0.3], [2, 1, 3]),
        ("rank_rrf", [0.01626334, 0.01632734, 0.01600312], [2, 1, 3]),
    ],
)
def test_ensemble_scores_and_ranks(scores, cards, either_path, mode, fused, ranks):
    ranking_df = ensemble.ensemble_ranking(
        scores, mode, ensemble.ensemble_weights(scores, cards)
    )
    entrants = ranking_df.orderBy("abbreviation").collect()
    assert [row.proba_ensemble for row in entrants] == pytest.approx(fused, abs=1e-8)
    assert [row.ensemble_rank for row in entrants] == ranks


def test_rank_fusion_ignores_calibration(scores, cards):
    weights_df = ensemble.ensemble_weights(scores, cards)
    transformed_df = scores.withColumn("y_proba", F.pow("y_proba", 5))
    assert_same_table(
        ensemble.ensemble_ranking(transformed_df, "rank_rrf", weights_df),
        ensemble.ensemble_ranking(scores, "rank_rrf", weights_df),
    )


@pytest.mark.parametrize(("exact_ties", "order"), [(False, "ABC"), (True, "CAB")])
def test_tie_breaking_is_independent_of_summation_order(
    spark, cards, exact_ties, order
):
    probas_by_driver = {
        "A": [0.3, 0.2, 0.1],
        "B": [0.1, 0.2, 0.3],
        "C": [0.1, 0.2, 0.3 + 1e-14],
    }
    rows = [
        {"abbreviation": driver, "model_name": f"m{n}", "y_proba": proba}
        for driver, probas in probas_by_driver.items()
        for n, proba in enumerate(probas)
    ]
    scores_df = create_input_df(spark, MODEL_SCORES, rows)
    weights_df = ensemble.get_weights_for_mode("mean", scores_df, cards)
    report_df = ensemble.prediction_report(
        scores_df, weights_df, "mean", [], exact_ties=exact_ties
    )
    assert values(report_df, "rank_proba_ensemble", "abbreviation") == list(
        enumerate(order, 1)
    )


def test_model_ranks_top_k_and_minmax_scores(scores, either_path):
    forest_df = scores.where("model_name = 'random_forest'")
    ranks = values(
        ensemble.with_model_ranks(forest_df),
        "abbreviation",
        "shared_rank",
        "strict_rank",
    )
    assert ranks == [("A", 1, 1), ("B", 1, 2), ("C", 3, 3)]
    assert values(ensemble.model_top_k(forest_df, 1), "abbreviation") == ["A"]
    assert (
        values(ensemble.with_minmax_scores(forest_df), "scaled_score")
        == [0] + [0.5 / (0.5 + 1e-9)] * 2
    )


def test_backtest_returns_one_row_per_mode_for_empty_input(scores, cards):
    backtest_df = ensemble.backtest_modes(
        scores.limit(0), ensemble.ensemble_weights(scores, cards)
    )
    assert values(backtest_df, *backtest_df.columns) == [
        (mode, 0, 0, 0) for mode in sorted(ensemble.MODES)
    ]


def test_resolve_mode_accepts_alias_and_rejects_unknown_mode():
    assert ensemble.resolve_mode("RANK_RFF") == "rank_rrf"
    with pytest.raises(ValueError, match="Unknown ensemble mode"):
        ensemble.resolve_mode("median")


def test_republishing_event_overwrites_only_that_event(folder, scores, cards):
    both_events_df = scores.unionByName(
        scores.withColumn("event_code", F.lit("2024_2"))
    )
    publish_event_reports(both_events_df, cards, folder.path, k=2)
    republished_df = publish_event_reports(
        scores.where("abbreviation = 'C'"), cards, folder.path, "mean"
    )
    assert_row_contains(
        collect_single_row(republished_df),
        proba_random_forest=0.1,
        proba_boost_long=None,
        proba_ensemble=0.5,
    )

    reports = EventReports(folder)
    assert (
        values(reports.predictions.read(), "event_code") == ["2024_1"] + ["2024_2"] * 3
    )
    assert values(
        reports.picks.read(), "event_code", "rank_proba_ensemble", "abbreviation"
    ) == [
        ("2024_1", 1, "C"),
        ("2024_2", 1, "B"),
        ("2024_2", 2, "A"),
    ]
    first, second = reports.weights.read().orderBy("event_code").collect()
    assert (first.ensemble_mode, first.weights) == (
        "mean",
        {"other": 0.5, "random_forest": 0.5},
    )
    assert second.weights == pytest.approx({"other": 0.25, "random_forest": 0.75})
