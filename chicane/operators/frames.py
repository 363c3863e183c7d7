"""General-purpose DataFrame helpers for schemas, aggregations, joins and reshaping."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_columns(
    df: DataFrame, required_cols: Iterable[str], input_name: str
) -> None:
    """Raise a ``ValueError`` naming ``input_name`` if any required column is missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{input_name} lacks the column(s) {', '.join(missing_cols)}")


def add_missing_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add any missing columns in ``dtypes`` as nulls of the given type."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in dtypes.items()
        if name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns so that aggregates skip it."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_cols}
    )


def aggregate(
    df: DataFrame, group_keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_keys`` and evaluate ``agg_exprs``, a mapping of output column to SQL."""
    return df.groupBy(*group_keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key. Null keys match.

    Spark broadcasts ``lookup_df`` if its measured size is small enough. Otherwise it splits skewed
    partitions, but only if the join does not share its shuffle with an adjacent aggregate, window
    or join. The null-safe comparison ensures this because it partitions by its own expressions.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    )
    return joined_df.drop(*key_aliases.values())


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str], dtype: str
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, the ``feature`` name and ``value`` cast to ``dtype``."""
    structs_sql = ", ".join(
        f"struct('{name}', CAST(`{name}` AS {dtype}))" for name in feature_cols
    )
    array_sql = (
        f"CAST(array({structs_sql}) AS array<struct<feature: string, value: {dtype}>>)"
    )
    return df.selectExpr(*id_cols, f"inline({array_sql})")
