"""Training set statistics used to impute, scale and encode features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.operators.estimates import SKETCH_ACCURACY
from chicane.operators.frames import aggregate, unpivot_features
from chicane.operators.grouping import (
    Grouped,
    group_rows,
    max_group_rows,
    quantile,
    top_k_per_group,
)


def numeric_statistics(
    train: DataFrame,
    features: Sequence[str],
    group_keys: Sequence[str] = (),
    approximate: bool = False,
) -> DataFrame:
    """Compute the median and the post-imputation mean, variance and scale per group and feature.

    The median is the imputation value. It is exact unless ``approximate`` is set, which uses a
    sketch to avoid a sort. Post-imputation moments are derived from those of the non-null values
    to avoid a second scan. All four statistics are null for an all-null feature.
    """
    long_df = unpivot_features(train, group_keys, features, "double")
    keys = [*group_keys, "feature"]
    agg_exprs = {
        "n_rows": "count(*)",
        "n_filled": "count(value)",
        "fill_value": f"approx_percentile(value, 0.5, {SKETCH_ACCURACY})",
        "is_constant": "min(value) = max(value)",
        "mean": "avg(value)",
        "spread": "var_pop(value)",
    }
    if approximate:
        observed_stats = aggregate(long_df, keys, agg_exprs)
    else:
        exact_agg_exprs = agg_exprs | {"fill_value": quantile("value", 0.5)}
        observed_stats = _group_values_by_feature(
            train, long_df, features, group_keys
        ).summarise(exact_agg_exprs)
    non_null_ratio = "(n_filled / n_rows)"
    mean_sql = f"{non_null_ratio} * mean + (1 - {non_null_ratio}) * fill_value"
    variance_sql = f"{non_null_ratio} * (spread + (1 - {non_null_ratio}) * pow(mean - fill_value, 2))"
    imputed_stats = observed_stats.selectExpr(
        *keys,
        "n_filled",
        "fill_value",
        "is_constant",
        f"if(is_constant, fill_value, {mean_sql}) AS centre",
        f"if(is_constant, 0, {variance_sql}) AS variance",
    )
    return imputed_stats.withColumn(
        "scale", F.expr("if(variance = 0, 1, sqrt(variance))")
    )


def category_statistics(
    train: DataFrame, features: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the one-hot index, frequency and imputation flag per group, feature and category.

    The index (``slot``) follows code point order. Nulls are imputed with the most frequent
    category, with ties going to the lowest index. ``share`` is the fraction of rows in the category
    after imputation.
    """
    long_df = unpivot_features(train, group_keys, features, "string")
    counts = long_df.groupBy(
        *group_keys, "feature", F.col("value").alias("category")
    ).agg(F.count("*").alias("n_train"))
    most_frequent_sql = "min_by(category, struct(category IS NULL, -n_train, category))"
    return (
        group_rows(counts, [*group_keys, "feature"])
        .with_figures({"n_rows": "sum(n_train)", "fill_category": most_frequent_sql})
        .where("category IS NOT NULL")
        .transform(lambda df: df.withColumn("categories", F.lit(1)))
        .with_running_totals(["category"], ["categories", "n_train"])
        .rows()
        .selectExpr(
            *group_keys,
            "feature",
            "category",
            "int(running_categories - 1) AS slot",
            "n_train",
            "category = fill_category AS is_fill",
            "(n_train + if(category = fill_category, n_rows - total_n_train, 0)) / n_rows AS share",
            "total_categories AS n_categories",
        )
    )


def most_frequent_categories(category_stats: DataFrame, limit: int) -> DataFrame:
    """Keep each feature's ``limit`` most frequent categories and reassign ``slot`` by rank."""
    ranked_df = top_k_per_group(
        category_stats, ["feature"], [F.desc("n_train"), "category"], limit, "slot"
    )
    n_categories = F.least("n_categories", F.lit(limit))
    return ranked_df.withColumns(
        {"slot": F.col("slot") - 1, "n_categories": n_categories}
    )


def encoded_variances(numeric_stats: DataFrame, category_stats: DataFrame) -> DataFrame:
    """Return each encoded feature's training variance, flagging non-constant ones as ``kept``."""
    numeric_variances = numeric_stats.where("n_filled > 0").selectExpr(
        "feature AS encoded_feature", "variance", "NOT is_constant AS kept"
    )
    one_hot_variances = category_stats.selectExpr(
        "concat(feature, '=', category) AS encoded_feature",
        "share * (1 - share) AS variance",
        "n_categories > 1 AS kept",
    )
    return numeric_variances.unionByName(one_hot_variances)


def _group_values_by_feature(
    train: DataFrame,
    long_df: DataFrame,
    features: Sequence[str],
    group_keys: Sequence[str],
) -> Grouped:
    """Group the unpivoted values by ``group_keys`` and feature.

    Without ``group_keys``, either all groups are oversized or none are, so no join is needed to
    separate them.
    """
    keys = [*group_keys, "feature"]
    if group_keys:
        group_sizes = (
            train.groupBy(*group_keys)
            .count()
            .withColumn("feature", F.explode(F.lit(list(features))))
        )
        return group_rows(long_df, keys, group_sizes)
    if train.count() > max_group_rows(train.sparkSession):
        return Grouped(keys, [], long_df)
    return Grouped.of_small_groups(long_df, keys)
