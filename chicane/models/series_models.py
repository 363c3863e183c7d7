"""One logistic regression model per racing series, all fitted in a single job.

Models are stored as a table with one row per term, so saving is a write and scoring is a join:

- ``intercept``: the constant term.
- ``number``: adds ``coefficient * (value - centre) / scale``, imputing nulls with ``fill_value``.
- ``category``: adds its coefficient to rows of that category. The null category holds the
  coefficient of the category used to impute nulls.
"""

import operator
from collections.abc import Mapping
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.models import series_solver
from chicane.models.classifiers import CLASSIFIERS, LOGISTIC
from chicane.models.series_solver import Block, minimise
from chicane.operators.feature_statistics import category_statistics, numeric_statistics
from chicane.operators.frames import aggregate, lookup_join, union_by_name
from chicane.operators.grouping import group_rows
from chicane.operators.labels import LABEL, FeatureRoles
from chicane.runtime import checkpoint, materialize, get_shuffle_partitions

cloudpickle.register_pickle_by_value(series_solver)

SERIES_KEY = ["series_id"]
SUPPORTED_PARAMS = {"C", "maxIter"}
BLOCK_ROWS = 20_000
_BLOCK_COLUMNS = ["place", "values", LABEL, "weight"]


def summarize_series_training_data(train_df: DataFrame) -> DataFrame:
    """Return ``n_train``, ``n_winners`` and ``has_model`` (both classes present) per series."""
    aggregations = {
        "n_train": "count(*)",
        "n_winners": f"sum({LABEL})",
        "has_model": f"min({LABEL}) < max({LABEL})",
    }
    return aggregate(train_df, SERIES_KEY, aggregations)


def fit_series_terms(
    train_df: DataFrame, roles: FeatureRoles, overrides: Mapping[str, Any]
) -> DataFrame:
    """Fit and return the model terms of every series whose training data has both classes.

    All series use the same solver. Those small enough are fitted within a single task, while
    oversized ones are fitted jointly using distributed aggregation. Overriding any parameter other
    than ``C`` or ``maxIter`` raises ``ValueError``.
    """
    if unsupported := sorted(overrides.keys() - SUPPORTED_PARAMS):
        raise ValueError(
            f"Models per series do not take the parameter(s) {', '.join(unsupported)}"
        )
    params = {**CLASSIFIERS[LOGISTIC].defaults, **overrides}
    eligible_df = checkpoint(
        summarize_series_training_data(train_df).where("has_model")
    )
    weight = params["C"] * F.expr(f"if({LABEL} = 1, n_train / n_winners - 1, 1)")
    train_df = lookup_join(train_df, eligible_df, SERIES_KEY, "inner").withColumn(
        "weight", weight
    )
    terms_df = materialize(_build_term_index(train_df, roles))

    encoded = _encoded(
        train_df, terms_df, roles, [*SERIES_KEY, "result_id", LABEL, "weight"], "place"
    )
    groups = group_rows(
        encoded, SERIES_KEY, counts=eligible_df.withColumnRenamed("n_train", "count")
    )
    fit_fns = (
        partial(fit, max_steps=params["maxIter"])
        for fit in (_fit_per_series, _fit_distributed)
    )
    return terms_df.join(
        groups.transform(*fit_fns).rows(), [*SERIES_KEY, "place"]
    ).drop("place")


def score_by_series(
    df: DataFrame, terms_df: DataFrame, roles: FeatureRoles, keep_columns: list[str]
) -> DataFrame:
    """Return ``keep_columns`` and ``y_proba``, which is null for series without a model."""
    products_sql = "zip_with(values, coefficient, (value, factor) -> value * factor)"
    margin_sql = f"aggregate({products_sql}, 0D, (total, product) -> total + product)"
    encoded = _encoded(df, terms_df, roles, keep_columns, "coefficient")
    return encoded.selectExpr(*keep_columns, f"1 / (1 + exp(-{margin_sql})) AS y_proba")


def _build_term_index(train_df: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Build the unfitted terms, each with its coefficient index (``place``) within its series."""
    intercepts_df = train_df.select(
        *SERIES_KEY, F.lit("intercept").alias("kind"), F.lit(0).alias("place")
    )
    numeric_df = numeric_statistics(train_df, roles.numeric, SERIES_KEY).where(
        "NOT is_constant"
    )
    categorical_df = category_statistics(train_df, roles.categorical, SERIES_KEY).where(
        "n_categories > 1"
    )
    position = F.array_position(
        F.lit([*roles.numeric, *roles.categorical]), F.col("feature")
    )
    numeric_df = numeric_df.withColumn("place", position)
    categorical_df = categorical_df.withColumn(
        "place", position + F.col("slot") * len(roles.categorical)
    )
    category_sql = (
        "explode(if(is_fill, array(category, NULL), array(category))) AS category"
    )
    common_columns = [*SERIES_KEY, "place", "feature"]
    return union_by_name(
        [
            intercepts_df.distinct(),
            categorical_df.selectExpr(
                *common_columns, "'category' AS kind", category_sql
            ),
            numeric_df.selectExpr(
                *common_columns, "'number' AS kind", "fill_value", "centre", "scale"
            ),
        ]
    )


def _encoded(
    df: DataFrame,
    terms_df: DataFrame,
    roles: FeatureRoles,
    keep_columns: list[str],
    field: str,
) -> DataFrame:
    """Return ``keep_columns`` plus ``values`` and ``field`` arrays for each row's matching terms."""
    term_sql = f"struct(feature, fill_value, centre, scale, {field})"
    linear_terms_df = aggregate(
        terms_df.where("kind != 'category'"),
        SERIES_KEY,
        {"_line": f"sort_array(collect_list({term_sql}))"},
    )
    joined_df = lookup_join(df, linear_terms_df, SERIES_KEY, "left")
    effect_columns = []
    for index, name in enumerate(roles.categorical):
        effect_columns.append(f"_effect_{index}")
        lookup_df = terms_df.where(
            (F.col("kind") == "category") & (F.col("feature") == name)
        )
        lookup_df = lookup_df.selectExpr(
            *SERIES_KEY, "category AS _category", f"{field} AS {effect_columns[-1]}"
        )
        joined_df = joined_df.withColumn("_category", F.col(name).cast("string"))
        joined_df = lookup_join(
            joined_df, lookup_df, [*SERIES_KEY, "_category"], "left"
        )

    map_args_sql = ", ".join(f"'{name}', double(`{name}`)" for name in roles.numeric)
    scaled_sql = (
        "(coalesce(_numbers[term.feature], term.fill_value) - term.centre) / term.scale"
    )
    linear_values_sql = (
        f"transform(_line, term -> if(term.feature IS NULL, 1D, {scaled_sql}))"
    )
    matched_effects_sql = f"array_compact(array({', '.join(effect_columns)}))"
    # Without explode, the map would be inlined into the lambda and rebuilt for every term.
    return joined_df.selectExpr(
        "*", f"explode(array(map({map_args_sql}))) AS _numbers"
    ).selectExpr(
        *keep_columns,
        f"{linear_values_sql} || transform({matched_effects_sql}, effect -> 1D) AS values",
        f"_line.{field} || {matched_effects_sql} AS {field}",
    )


def _fit_per_series(encoded: DataFrame, max_steps: int) -> DataFrame:
    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        block = Block(
            pdf.sort_values("result_id")[_BLOCK_COLUMNS].itertuples(index=False)
        )
        indices = np.arange(block.places.max() + 1)
        coefficients = minimise(lambda fn: fn(block), indices > 0, max_steps)
        return pd.DataFrame(
            {"series_id": key[0], "place": indices, "coefficient": coefficients}
        )

    # Fitting is expensive relative to its input size, so fix the partition count to prevent coalescing.
    grouped = encoded.repartition(
        get_shuffle_partitions(encoded.sparkSession), *SERIES_KEY
    ).groupBy(SERIES_KEY)
    return grouped.applyInPandas(
        fit_group, "series_id bigint, place bigint, coefficient double"
    )


def _fit_distributed(encoded: DataFrame, max_steps: int) -> DataFrame:
    """Fit all series as one model, giving each its own slice of the coefficient vector."""
    widths = dict(
        sorted(
            aggregate(encoded, SERIES_KEY, {"n": "max(array_max(place)) + 1"}).collect()
        )
    )
    indices = np.concatenate([np.arange(width) for width in widths.values()])
    offsets = dict(zip(widths, np.flatnonzero(indices == 0)))
    blocks = (
        encoded.repartition("result_id")
        .select(*SERIES_KEY, *_BLOCK_COLUMNS)
        .rdd.map(lambda row: (offsets[row.series_id] + np.array(row.place), *row[2:]))
        .mapPartitions(lambda rows: map(Block, batched(rows, BLOCK_ROWS)))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        coefficients = minimise(
            lambda fn: blocks.map(fn).treeReduce(operator.add), indices > 0, max_steps
        )
    finally:
        blocks.unpersist()
    series_ids = np.repeat(list(widths), list(widths.values()))
    coefficient_table = pa.table(
        {"series_id": series_ids, "place": indices, "coefficient": coefficients}
    )
    return encoded.sparkSession.createDataFrame(coefficient_table)
