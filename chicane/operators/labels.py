"""Label the feature table and select model inputs without target leakage."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.keys import EVENT_CODE_KEY
from chicane.operators.features import (
    FEATURE_COLUMNS,
    RACE_LAPS,
    RACE_WEATHER,
    TEXT_COLUMNS,
)
from chicane.operators.frames import require_columns

LABEL = "is_winner"
ROW_KEY = ["result_id", *EVENT_CODE_KEY]
SPLIT = "split_name"

# Columns that reveal the race outcome.
_OUTCOME_COLUMNS = ("finish_pos", "pos_gain", "points", "laps_completed", "race_gap_s")

# "basic" drops only the outcome columns; "pre_race" drops everything unknown before the start.
LEAKAGE_GUARDS = {
    "basic": _OUTCOME_COLUMNS,
    "pre_race": (
        *_OUTCOME_COLUMNS,
        "status",
        *RACE_LAPS.columns,
        *RACE_WEATHER.columns,
    ),
}


@dataclass(frozen=True)
class FeatureRoles:
    """The names of a model's numeric and categorical features, in column order."""

    numeric: list[str]
    categorical: list[str]

    @property
    def features(self) -> list[str]:
        return [*self.categorical, *self.numeric]

    @classmethod
    def of(
        cls, df: DataFrame, categorical_hints: Collection[str] = ()
    ) -> "FeatureRoles":
        """Classify string and hinted columns as categorical, and others (even booleans) as numeric."""
        dtypes = {
            name: dtype
            for name, dtype in df.dtypes
            if name not in (*ROW_KEY, LABEL, SPLIT)
        }
        categorical = [
            name
            for name, dtype in dtypes.items()
            if dtype == "string" or name in categorical_hints
        ]
        return cls([name for name in dtypes if name not in categorical], categorical)


def get_standard_roles(dropped: Collection[str]) -> FeatureRoles:
    """Return the standard feature table's roles, excluding ``dropped``, without building the table."""
    names = [
        name for name in FEATURE_COLUMNS if name not in ROW_KEY and name not in dropped
    ]
    categorical = [name for name in names if name in TEXT_COLUMNS]
    return FeatureRoles(
        [name for name in names if name not in categorical], categorical
    )


def build_training_frame(features: DataFrame, dropped: Collection[str]) -> DataFrame:
    """Add the winner label if it is absent, then drop the columns that leak the target."""
    require_columns(features, ROW_KEY, "the feature table")
    if LABEL not in features.columns:
        require_columns(features, ["finish_pos"], f"a feature table without {LABEL}")
        features = features.withColumn(LABEL, F.expr("int(finish_pos <=> 1)"))
    key_and_label = [*ROW_KEY, LABEL]
    feature_columns = (
        name
        for name in features.columns
        if name not in key_and_label and name not in dropped
    )
    return features.select(*key_and_label, *feature_columns)


def build_role_report(
    features: DataFrame, guards: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return one row per column with a ``<guard>_role`` per guard and its non-null and null counts."""
    categorical = FeatureRoles.of(features).categorical

    def get_role(name: str, dropped: Collection[str]) -> str:
        if name in ROW_KEY:
            return "key"
        if name in dropped:
            return "dropped"
        return "categorical" if name in categorical else "numeric"

    def build_profile_expr(name: str) -> str:
        roles = (
            f"'{get_role(name, dropped)}' AS {guard}_role"
            for guard, dropped in guards.items()
        )
        counts = f"count(`{name}`) AS n_filled, count(*) - count(`{name}`) AS n_missing"
        return f"struct('{name}' AS column_name, {', '.join(roles)}, {counts})"

    profiles = features.selectExpr(
        f"array({', '.join(map(build_profile_expr, features.columns))}) AS each"
    )
    return profiles.select(F.inline("each"))
