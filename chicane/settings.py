"""Settings for training, evaluation and inference."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from chicane.keys import EVENT_CODE_KEY
from chicane.models.calibration import CALIBRATORS
from chicane.models.classifiers import CLASSIFIERS, get_classifier_kind
from chicane.operators.ensemble import DEFAULT_TOP_K, resolve_mode
from chicane.operators.labels import LABEL, LEAKAGE_GUARDS
from chicane.operators.metrics import DEFAULT_THRESHOLD
from chicane.operators.race_metrics import DEFAULT_KS

TREE_MODELS = tuple(name for name, kind in CLASSIFIERS.items() if kind.size_param)


@dataclass(frozen=True)
class Settings:
    """All choices of a run, checked when they are made. ``settings.example.toml`` explains each."""

    seed: int = 42

    leakage_guard: str | Sequence[str] = "pre_race"
    drop_columns: Sequence[str] = ()
    categorical_hints: Sequence[str] = ()
    approximate_medians: bool = False
    max_categories: int = 0

    label_column: str = LABEL
    finish_column: str = "finish_pos"
    group_columns: Sequence[str] = tuple(EVENT_CODE_KEY)

    test_share: float = 0.15
    val_share: float = 0.15
    stable_split: bool = False

    models: Sequence[str] = tuple(CLASSIFIERS)
    params: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    calibration: str = "sigmoid"
    calibrated_models: Sequence[str] = TREE_MODELS

    threshold: float = DEFAULT_THRESHOLD
    ks: Sequence[int] = DEFAULT_KS

    ensemble_mode: str = "rank_rrf"
    top_k: int = DEFAULT_TOP_K
    sheet_aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name in (*self.models, *self.params, *self.calibrated_models):
            get_classifier_kind(name)
        resolve_mode(self.ensemble_mode)
        rules = {
            f"leakage_guard is a list of columns or one of {list(LEAKAGE_GUARDS)}": (
                not isinstance(self.leakage_guard, str)
                or self.leakage_guard in LEAKAGE_GUARDS
            ),
            "max_categories is not negative": self.max_categories >= 0,
            "there is a group column": len(self.group_columns) > 0,
            f"calibration is one of {list(CALIBRATORS)}": self.calibration
            in CALIBRATORS,
            "at least one model is enabled": len(self.models) > 0,
            "no share is negative": min(self.test_share, self.val_share) >= 0,
            "the shares leave events to train on": self.test_share + self.val_share < 1,
            "ks and top_k are positive": len(self.ks) > 0
            and min(*self.ks, self.top_k) > 0,
        }
        violations = [rule for rule, is_satisfied in rules.items() if not is_satisfied]
        if violations:
            raise ValueError(f"Settings must be such that {'; '.join(violations)}")

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        with open(path, "rb") as file:
            return cls(**tomllib.load(file))

    @property
    def dropped_columns(self) -> list[str]:
        """The feature columns excluded from all models."""
        guard = self.leakage_guard
        return [
            *(LEAKAGE_GUARDS[guard] if isinstance(guard, str) else guard),
            *self.drop_columns,
        ]

    @property
    def model_overrides(self) -> dict[str, Mapping[str, Any]]:
        """The hyperparameter overrides for each enabled model."""
        return {name: self.params.get(name, {}) for name in self.models}

    def only(self, *models: str) -> "Settings":
        return replace(self, models=models)
