import random

import numpy as np
import pytest

from chicane.models.calibration import apply_calibrators, fit_calibrators
from chicane.plans.calibration import calibrate_scores, load_calibrators
from chicane.queries import scores
from chicane.sources.tables import MODEL_SCORES
from tests.support import assert_row_contains, assert_same_table, create_df, write_input

rng = random.Random(11)
NOISY_SCORES = [
    (int(rng.random() < x**3), x) for x in (round(rng.random(), 2) for _ in range(400))
]
VALIDATION_SCORES = {
    "noisy": [*NOISY_SCORES, (1, 0.0), (0, 1.0), (None, 0.5)],
    "separable": [(0, 0.2)] * 300 + [(0, 0.3), (1, 0.31), (1, 0.8)],
    "inverted and crowded": [(label, 0.5 - x * 1e-3) for label, x in NOISY_SCORES],
    "one score": [(0, 0.4), (0, 0.4), (1, 0.4)],
    "one class": [(0, 0.1), (0, 0.9)],
    "no validation": [],
}
TEST_SCORES = [(0, 0.0), (0, 0.255), (1, 0.305), (0, 0.4995), (1, 1.0)]


@pytest.fixture(scope="module")
def score_log(tmp_path_factory):
    rows = [
        {"model_name": name, "split_name": split, "y_true": label, "y_proba": score}
        for name, validation in VALIDATION_SCORES.items()
        for split, pairs in (("val", validation), ("test", TEST_SCORES))
        for label, score in pairs
    ]
    driver_rows = [{**row, "abbreviation": f"D{n}"} for n, row in enumerate(rows)]
    return write_input(tmp_path_factory.mktemp("scores"), MODEL_SCORES, driver_rows)


@pytest.fixture(scope="module")
def calibrated(spark, score_log):
    queries = {
        "sigmoid": scores.calibrate_sigmoid,
        "isotonic": scores.calibrate_isotonic,
    }
    return {
        method: query(spark, score_log).toPandas() for method, query in queries.items()
    }


def labelled_arrays(name):
    return np.array([pair for pair in VALIDATION_SCORES[name] if pair[0] is not None]).T


def brute_force_isotonic(labels, raw_scores):
    """Fit isotonic regression using the max-min formula over all contiguous score intervals."""
    knots = np.unique(raw_scores)
    intervals = [
        [labels[(raw_scores >= min(a, b)) & (raw_scores <= max(a, b))] for b in knots]
        for a in knots
    ]
    means = np.array(
        [
            [interval.mean() for interval in knot_intervals]
            for knot_intervals in intervals
        ]
    )
    return knots, [means[: k + 1, k:].min(axis=1).max() for k in range(len(knots))]


@pytest.mark.parametrize("name", ["noisy", "separable", "inverted and crowded"])
def test_sigmoid_fit_minimises_cross_entropy(calibrated, name):
    labels, raw_scores = labelled_arrays(name)
    model_pdf = calibrated["sigmoid"].query(
        "model_name == @name and split_name == 'val'"
    )
    log_odds = np.log(model_pdf.y_calibrated / (1 - model_pdf.y_calibrated))
    coefficients = np.polyfit(model_pdf.y_proba, log_odds, 1)
    assert np.polyval(coefficients, model_pdf.y_proba) == pytest.approx(
        log_odds.to_numpy(), abs=1e-7
    )

    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    residuals = 1 / (1 + np.exp(-np.polyval(coefficients, raw_scores))) - targets
    gradient = [
        residuals.sum(),
        residuals @ ((raw_scores - raw_scores.mean()) / raw_scores.std()),
    ]
    assert gradient == pytest.approx([0, 0], abs=1e-7)


@pytest.mark.parametrize(
    "name", ["noisy", "separable", "inverted and crowded", "one score"]
)
def test_isotonic_fit_matches_brute_force(calibrated, name):
    model_pdf = calibrated["isotonic"].query("model_name == @name")
    expected = np.interp(
        model_pdf.y_proba, *brute_force_isotonic(*labelled_arrays(name))
    )
    assert model_pdf.fitted.all()
    assert model_pdf.y_calibrated.to_numpy() == pytest.approx(expected, abs=1e-9)


def test_isotonic_fit_is_independent_of_partitioning(spark, configure, score_log):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    model_pdf = (
        scores.calibrate_isotonic(spark, score_log)
        .where("model_name = 'noisy'")
        .toPandas()
    )
    expected = np.interp(
        model_pdf.y_proba, *brute_force_isotonic(*labelled_arrays("noisy"))
    )
    assert model_pdf.y_calibrated.to_numpy() == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("method", "also_skipped"), [("sigmoid", {"one score"}), ("isotonic", set())]
)
def test_skipped_models_keep_raw_scores(calibrated, method, also_skipped):
    skipped_pdf = calibrated[method].query("not fitted")
    assert set(skipped_pdf.model_name) == {"one class", "no validation"} | also_skipped
    assert skipped_pdf.y_calibrated.equals(skipped_pdf.y_proba)


def test_calibration_comparison_evaluates_test_split(spark, score_log, calibrated):
    rows = scores.calibration_comparison(spark, score_log).collect()
    labels, raw_scores = np.array(TEST_SCORES).T
    assert len(rows) == 3 * len(VALIDATION_SCORES)
    for row in rows:
        probas = raw_scores
        if row.calibration != "none":
            test_pdf = calibrated[row.calibration].query("split_name == 'test'")
            model_pdf = test_pdf[test_pdf.model_name == row.model_name]
            probas = model_pdf.sort_values("y_proba").y_calibrated
        brier = np.mean((probas - labels) ** 2)
        assert_row_contains(
            row, n_rows=5, win_rate=0.4, mean_proba=probas.mean(), brier=brier
        )


@pytest.mark.parametrize("method", ["sigmoid", "isotonic"])
def test_saved_calibrators_reproduce_scores(spark, folder, score_log, method):
    scores_df = MODEL_SCORES.read(spark, score_log)
    expected_df = calibrate_scores(scores_df, method, folder.path)
    assert_same_table(
        apply_calibrators(scores_df, load_calibrators(spark, folder.path)), expected_df
    )


def test_sigmoid_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("chicane.models.calibration.MAX_NEWTON_PASSES", 1)
    rows = [("m", 0, 0.1), ("m", 1, 0.4), ("m", 0, 0.5), ("m", 1, 0.9)]
    scores_df = create_df(spark, "model_name string, y_true int, y_proba double", rows)
    with pytest.raises(RuntimeError, match="did not converge for m"):
        fit_calibrators(scores_df, "sigmoid")
