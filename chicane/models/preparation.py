"""Feature preprocessing, with parameters fitted on the training data only.

Imputes nulls, one-hot encodes categorical features, optionally standardises numeric features, and
drops constant features.
"""

import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.operators.feature_statistics import (
    category_statistics,
    most_frequent_categories,
    numeric_statistics,
)
from chicane.operators.frames import lookup_join
from chicane.operators.grouping import MAX_BROADCAST_ROWS
from chicane.operators.labels import FeatureRoles
from chicane.runtime import run_concurrently, materialize
from chicane.sources.folders import Folder

PLAIN_VECTOR = "_features"
SCALED_VECTOR = "_scaled_features"
# The unscaled vector as an array, with category indices instead of one-hot indicators.
COMPACT_VECTOR = "_compact_features"
VECTORS = (PLAIN_VECTOR, SCALED_VECTOR, COMPACT_VECTOR)
VOCABULARY_SCHEMA = "feature string, category string, slot int"


@dataclass(frozen=True)
class NumericRule:
    feature: str
    fill_value: float
    centre: float
    scale: float

    def filled_sql(self) -> str:
        return f"coalesce(nanvl(double(`{self.feature}`), NULL), {self.fill_value!r}D)"

    def scaled_sql(self) -> str:
        return f"({self.filled_sql()} - ({self.centre!r}D)) / {self.scale!r}D"

    def rounded(self) -> "NumericRule":
        """Return a copy with centre and scale rounded to remove noise from summation order.

        An iterative fit would amplify that noise, and the same data should yield the same model.
        """
        return replace(
            self, centre=float(f"{self.centre:.10g}"), scale=float(f"{self.scale:.8g}")
        )


@dataclass(frozen=True)
class CategoryEncoding:
    feature: str
    fill_category: str
    n_categories: int

    @property
    def value_column(self) -> str:
        return f"_category_{self.feature}"

    @property
    def slot_column(self) -> str:
        return f"_slot_{self.feature}"


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing rules. The vocabulary grows with the data, so it stays a lookup table.

    Feature vectors hold the one-hot indicators of each categorical rule, then the numeric features.
    """

    preparation_id: str
    roles: FeatureRoles
    numeric: list[NumericRule]
    categorical: list[CategoryEncoding]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        roles: FeatureRoles,
        approximate_medians: bool = False,
        max_categories: int = 0,
    ) -> "Preparation":
        """Fit the rules, encoding only the ``max_categories`` most frequent values if positive."""

        def fit_numeric() -> list[NumericRule]:
            stats_df = numeric_statistics(
                train_df, roles.numeric, approximate=approximate_medians
            )
            non_constant_df = stats_df.where("NOT is_constant")
            rows = non_constant_df.select(
                "feature", "fill_value", "centre", "scale"
            ).collect()
            return [NumericRule(*row) for row in sorted(rows)]

        def fit_categorical() -> tuple[list[CategoryEncoding], DataFrame]:
            stats_df = category_statistics(train_df, roles.categorical).where(
                "n_categories > 1"
            )
            if max_categories:
                stats_df = most_frequent_categories(stats_df, max_categories)
            stats_df = materialize(stats_df)
            rows = (
                stats_df.where("is_fill")
                .select("feature", "category", "n_categories")
                .collect()
            )
            vocabulary_df = stats_df.select("feature", "category", "slot")
            return [CategoryEncoding(*row) for row in sorted(rows)], vocabulary_df

        numeric, categorical = run_concurrently(
            train_df.sparkSession, [fit_numeric, fit_categorical]
        )
        return cls(uuid.uuid4().hex, roles, numeric, *categorical)

    @classmethod
    def load(cls, folder: Folder) -> "Preparation":
        rules = folder.read_json("rules.json")
        return cls(
            rules["preparation_id"],
            FeatureRoles(**rules["roles"]),
            [NumericRule(**rule) for rule in rules["numeric"]],
            [CategoryEncoding(**rule) for rule in rules["categorical"]],
            folder.spark.read.schema(VOCABULARY_SCHEMA).parquet(
                (folder / "vocabulary").path
            ),
        )

    def save(self, folder: Folder) -> None:
        self.vocabulary.write.parquet((folder / "vocabulary").path)
        rules = {
            "preparation_id": self.preparation_id,
            "roles": asdict(self.roles),
            "numeric": [asdict(rule) for rule in self.numeric],
            "categorical": [asdict(rule) for rule in self.categorical],
        }
        folder.write_json("rules.json", rules)

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(rule.n_categories for rule in self.categorical)

    def cells(self, df: DataFrame, keep_columns: list[str]) -> DataFrame:
        """Return the standardised feature matrix in long format, omitting zero indicators."""
        feature_exprs = [
            (f"'{rule.feature}'", rule.scaled_sql()) for rule in self.numeric
        ]
        feature_exprs += [
            (
                f"'{rule.feature}=' || {rule.value_column}",
                f"if({rule.slot_column} >= 0, 1D, NULL)",
            )
            for rule in self.categorical
        ]
        structs_sql = ", ".join(
            f"struct({name}, {value})" for name, value in feature_exprs
        )
        array_type = "array<struct<encoded_feature: string, feature_value: double>>"
        unpivot_sql = f"inline(CAST(array({structs_sql}) AS {array_type}))"
        long_df = self._with_slots(df).selectExpr(*keep_columns, unpivot_sql)
        return long_df.where("feature_value IS NOT NULL")

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the ``VECTORS`` columns. Unseen categories are one-hot encoded as all zeros."""
        if not self.numeric and not self.categorical:
            raise ValueError("No feature varies in the training rows")
        index_columns = [rule.slot_column for rule in self.categorical]
        one_hot_columns = [f"{column}_indicators" for column in index_columns]
        numeric_rules = [rule.rounded() for rule in self.numeric]
        unscaled = {
            f"_plain_{rule.feature}": F.expr(rule.filled_sql())
            for rule in numeric_rules
        }
        scaled = {
            f"_scaled_{rule.feature}": F.expr(rule.scaled_sql())
            for rule in numeric_rules
        }

        encoded = self._with_slots(df)
        for rule in self.categorical:
            # Map unseen categories to an extra last index, which the encoder drops.
            # Declaring the cardinality in the metadata saves the encoder a pass over the data.
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": rule.n_categories + 1}
            }
            encoded = encoded.fillna(rule.n_categories, rule.slot_column)
            encoded = encoded.withMetadata(rule.slot_column, metadata)
        if index_columns:
            encoder = OneHotEncoder(
                inputCols=index_columns, outputCols=one_hot_columns, dropLast=True
            )
            encoded = encoder.fit(encoded).transform(encoded)

        encoded = encoded.withColumns(unscaled | scaled)
        for vector, numeric_columns in (
            (PLAIN_VECTOR, unscaled),
            (SCALED_VECTOR, scaled),
        ):
            assembler = VectorAssembler(
                inputCols=[*one_hot_columns, *numeric_columns], outputCol=vector
            )
            encoded = assembler.transform(encoded)
        # Drop per-indicator names, which would be serialised with every task of every fit iteration.
        encoded = encoded.withMetadata(
            SCALED_VECTOR, {"ml_attr": {"num_attrs": self.width}}
        )
        compact = F.array(
            *(F.col(f"`{name}`").cast("double") for name in (*index_columns, *unscaled))
        )
        return encoded.withColumn(COMPACT_VECTOR, compact).select(*df.columns, *VECTORS)

    def _with_slots(self, df: DataFrame) -> DataFrame:
        for rule in self.categorical:
            lookup_df = self.vocabulary.where(
                F.col("feature") == rule.feature
            ).selectExpr(
                f"category AS {rule.value_column}", f"slot AS {rule.slot_column}"
            )
            imputed = F.coalesce(
                F.col(rule.feature).cast("string"), F.lit(rule.fill_category)
            )
            df = df.withColumn(rule.value_column, imputed)
            if rule.n_categories <= MAX_BROADCAST_ROWS:
                df = df.join(F.broadcast(lookup_df), rule.value_column, "left")
            else:
                df = lookup_join(df, lookup_df, [rule.value_column], "left")
        return df
