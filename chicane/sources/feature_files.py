"""CSV import and export of feature tables for use with external tools."""

from pyspark.sql import DataFrame, SparkSession

from chicane.operators.frames import require_columns, replace_nan_with_null
from chicane.operators.labels import ROW_KEY, get_standard_roles
from chicane.sources.output_table import FORMAT_OPTIONS


def write_feature_csv(features: DataFrame, path: str) -> None:
    """Write a feature table to a new folder of CSV files."""
    features.write.options(**FORMAT_OPTIONS["csv"]).csv(path)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table from CSV files that share the same header.

    Standard columns keep their numeric or categorical roles even if they are empty or look like
    numbers. The types of any other columns are inferred.
    """
    reader = spark.read.options(**FORMAT_OPTIONS["csv"], enforceSchema=False)
    inferred_df = reader.csv(path, inferSchema=True)
    require_columns(inferred_df, ROW_KEY, path)
    roles = get_standard_roles(dropped=[])

    def resolve_dtype(name: str, dtype: str) -> str:
        if name in ("event_code", *roles.categorical):
            return "string"
        return "double" if name in roles.numeric and dtype == "string" else dtype

    schema = ", ".join(
        f"`{name}` {resolve_dtype(name, dtype)}" for name, dtype in inferred_df.dtypes
    )
    return replace_nan_with_null(reader.csv(path, schema=schema))


def read_any_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.csv`` path with a header and inferred schema, or any other path as Parquet."""
    if not path.lower().endswith(".csv"):
        return spark.read.parquet(path)
    return spark.read.options(**FORMAT_OPTIONS["csv"]).csv(
        path, inferSchema=True, nanValue="nan"
    )
