"""Probability calibration: map raw scores to probabilities that match observed win rates.

Both methods fit on a histogram of labelled scores per ``model_name``, so tied scores add no cost.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chicane.operators.frames import aggregate
from chicane.operators.metrics import filter_labelled, score_histogram
from chicane.runtime import checkpoint, run_concurrently
from chicane.sources.folders import Folder

MAX_NEWTON_PASSES = 100
# Newton's method converges quadratically, so a step this small reaches machine precision.
STEP_TOLERANCE = 1e-7

_TRIAL_FIELDS = ["slope", "intercept", "centre", "width", "pos_target", "neg_target"]


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Platt scaling: ``1 / (1 + exp(-(slope * score + intercept)))``."""

    method: ClassVar[str] = "sigmoid"
    slope: float
    intercept: float

    @classmethod
    def fit_each(
        cls, histogram: DataFrame, model_stats: list[Row]
    ) -> dict[str, "SigmoidCalibrator"]:
        """Fit all calibrators with Newton's method, sharing one histogram scan per iteration."""
        solvers = {
            model.model_name: _PlattSolver(model)
            for model in model_stats
            if model.width > 0
        }
        n_passes = 0
        while unconverged := {
            name: solver for name, solver in solvers.items() if not solver.done
        }:
            if (n_passes := n_passes + 1) > MAX_NEWTON_PASSES:
                raise RuntimeError(
                    f"The sigmoid did not converge for {', '.join(unconverged)}"
                )
            for loss_stats in _aggregate_loss_derivatives(
                histogram, unconverged
            ).collect():
                solvers[loss_stats.model_name].advance(loss_stats)
        return {name: cls(*solver.line()) for name, solver in solvers.items()}

    @classmethod
    def load(cls, folder: Folder) -> "SigmoidCalibrator":
        return cls(**folder.read_json("sigmoid.json"))

    def save(self, folder: Folder) -> None:
        folder.write_json("sigmoid.json", asdict(self))

    def apply(self, df: DataFrame, score_col: str, output: str) -> DataFrame:
        margin = self.slope * F.col(score_col) + self.intercept
        return df.withColumn(output, 1 / (1 + F.exp(-margin)))


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression: non-decreasing, piecewise linear and clipped outside the fitted range."""

    method: ClassVar[str] = "isotonic"
    curve: IsotonicRegressionModel

    @classmethod
    def fit_each(
        cls, histogram: DataFrame, model_stats: list[Row]
    ) -> dict[str, "IsotonicCalibrator"]:
        win_rates = histogram.selectExpr(
            "model_name",
            "y_proba AS features",
            "pos / (pos + neg) AS label",
            "pos + neg AS weight",
        )

        def fit(name: str) -> IsotonicCalibrator:
            train_df = win_rates.where(F.col("model_name") == name)
            return cls(IsotonicRegression(weightCol="weight").fit(train_df))

        names = [model.model_name for model in model_stats]
        fit_tasks = (partial(fit, name) for name in names)
        return dict(zip(names, run_concurrently(histogram.sparkSession, fit_tasks)))

    @classmethod
    def load(cls, folder: Folder) -> "IsotonicCalibrator":
        return cls(IsotonicRegressionModel.load((folder / "isotonic").path))

    def save(self, folder: Folder) -> None:
        self.curve.save((folder / "isotonic").path)

    def apply(self, df: DataFrame, score_col: str, output: str) -> DataFrame:
        column_params = {
            self.curve.featuresCol: score_col,
            self.curve.predictionCol: output,
        }
        return self.curve.transform(df, column_params)


type Calibrator = SigmoidCalibrator | IsotonicCalibrator

CALIBRATORS = {
    calibrator.method: calibrator
    for calibrator in (SigmoidCalibrator, IsotonicCalibrator)
}


def fit_calibrators(validation_scores: DataFrame, method: str) -> dict[str, Calibrator]:
    """Fit one calibrator per ``model_name``.

    Skips models whose labels lack either class and, for the sigmoid method, constant-score models.
    """
    histogram = checkpoint(
        score_histogram(filter_labelled(validation_scores), ["model_name"])
    )
    agg_exprs = {
        "n_pos": "sum(pos)",
        "n_neg": "sum(neg)",
        "centre": "avg(y_proba)",
        "width": "max(y_proba) - min(y_proba)",
    }
    stats_df = aggregate(histogram, ["model_name"], agg_exprs)
    model_stats = stats_df.where("n_pos > 0 AND n_neg > 0").collect()
    return CALIBRATORS[method].fit_each(histogram, model_stats)


def apply_calibrators(
    scores: DataFrame,
    calibrators: Mapping[str, Calibrator],
    output: str = "y_calibrated",
) -> DataFrame:
    """Add the calibrated score and a ``fitted`` flag. Models with no calibrator keep raw scores."""
    df, calibrated = scores, F.col("y_proba")
    for index, (name, calibrator) in enumerate(calibrators.items()):
        df = calibrator.apply(df, "y_proba", f"_calibrated_{index}")
        model_score = F.when(F.col("model_name") == name, F.col(f"_calibrated_{index}"))
        calibrated = model_score.otherwise(calibrated)
    new_columns = {
        "fitted": F.col("model_name").isin(list(calibrators)),
        output: calibrated,
    }
    return df.withColumns(new_columns).select(
        *dict.fromkeys([*scores.columns, *new_columns])
    )


class _PlattSolver:
    """Newton solver for one model, on scores that are centred and scaled to a unit range.

    Uses the smoothed targets of Platt (1999), which keep the optimum finite even when the classes
    are perfectly separable. Backtracks by halving any step that increases the loss.
    """

    def __init__(self, model: Row) -> None:
        self.centre = model.centre
        self.width = model.width
        self.pos_target = (model.n_pos + 1) / (model.n_pos + 2)
        self.neg_target = 1 / (model.n_neg + 2)
        self.best = np.array([0.0, math.log((model.n_pos + 1) / (model.n_neg + 1))])
        self.best_loss = math.inf
        self.step = np.zeros(2)
        self.done = False

    def trial(self) -> list[float]:
        """Return the ``_TRIAL_FIELDS`` values to evaluate in the next iteration."""
        slope, intercept = (self.best + self.step).tolist()
        return [
            slope,
            intercept,
            self.centre,
            self.width,
            self.pos_target,
            self.neg_target,
        ]

    def advance(self, stats: Row) -> None:
        if stats.loss <= self.best_loss or math.isclose(
            stats.loss, self.best_loss, rel_tol=1e-11
        ):
            self.best, self.best_loss = self.best + self.step, stats.loss
            hessian = [
                [stats.curvature_xx, stats.curvature_x],
                [stats.curvature_x, stats.curvature],
            ]
            self.step = -np.linalg.lstsq(hessian, [stats.residual_x, stats.residual])[0]
        else:
            self.step = self.step / 2
        self.done = bool(
            np.all(np.abs(self.step) <= STEP_TOLERANCE * (1 + np.abs(self.best)))
        )

    def line(self) -> tuple[float, float]:
        """Return the slope and intercept on the original score scale."""
        slope, intercept = (self.best + self.step).tolist()
        return slope / self.width, intercept - slope * self.centre / self.width


def _aggregate_loss_derivatives(
    histogram: DataFrame, solvers: Mapping[str, _PlattSolver]
) -> DataFrame:
    """Compute each model's cross-entropy loss, gradient and Hessian at its trial coefficients."""
    pairs = ((F.lit(name), F.lit(solver.trial())) for name, solver in solvers.items())
    trial = F.create_map(*(item for pair in pairs for item in pair))[
        F.col("model_name")
    ]
    terms_df = (
        histogram.where(F.col("model_name").isin(list(solvers)))
        .withColumns({name: trial[index] for index, name in enumerate(_TRIAL_FIELDS)})
        .selectExpr(
            "model_name",
            "pos + neg AS n",
            "pos * pos_target + neg * neg_target AS wins",
            "(y_proba - centre) / width AS x",
            "slope * x + intercept AS margin",
            "1 / (1 + exp(-margin)) AS p",
        )
    )
    exprs = {
        "loss": "n * (greatest(margin, 0) + log1p(exp(-abs(margin)))) - wins * margin",
        "residual": "n * p - wins",
        "residual_x": "(n * p - wins) * x",
        "curvature": "n * p * (1 - p)",
        "curvature_x": "n * p * (1 - p) * x",
        "curvature_xx": "n * p * (1 - p) * x * x",
    }
    return aggregate(
        terms_df, ["model_name"], {name: f"sum({expr})" for name, expr in exprs.items()}
    )
