"""Train models on a custom table of contests, using the columns configured in the settings."""

import re
import zlib
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chicane.models.winner_model import load_models, score
from chicane.operators.frames import require_columns, replace_nan_with_null
from chicane.operators.labels import LABEL, ROW_KEY, SPLIT
from chicane.plans.run_folder import Training
from chicane.plans.training import TrainingData, run_training
from chicane.settings import Settings

SOURCE_ROW = "source_row"
_RESERVED_COLUMNS = {*ROW_KEY, LABEL, SPLIT, SOURCE_ROW}


def train_custom_table(df: DataFrame, run_dir: str, settings: Settings) -> DataFrame:
    """Train on ``df``, save the models as a new version in ``run_dir``, and score every row.

    ``group_columns`` identify a contest, whose rows always fall in the same split. The label is
    ``label_column`` or, if that is missing, whether ``finish_column`` equals 1. Every column is a
    feature except the label, group, leakage-guarded and dropped columns. Note that the finish
    column is also a feature unless the leakage guard excludes it.

    Returns one row per input row and model, with the ``source_row``, split, label, score and
    feature counts.
    """
    spark = df.sparkSession
    mapped_settings = replace(
        settings, categorical_hints=[*map(feature_name, settings.categorical_hints)]
    )
    data = TrainingData.of_frame(
        _to_training_frame(df, settings), mapped_settings, carried=[SOURCE_ROW]
    )
    run_training(data, run_dir, settings)
    models = load_models(Training.latest(spark, run_dir).models)
    feature_counts = {
        "n_categorical": len(data.roles.categorical),
        "n_numeric": len(data.roles.numeric),
    }
    return (
        score(data.rows, models, [SOURCE_ROW, SPLIT, LABEL])
        .withColumnRenamed(LABEL, "y_true")
        .withColumns({name: F.lit(count) for name, count in feature_counts.items()})
    )


def feature_name(column: str) -> str:
    """Return a column's feature name, sanitized if it is reserved or not a plain identifier."""
    if (
        re.fullmatch(r"[A-Za-z]\w*", column, re.ASCII)
        and column.lower() not in _RESERVED_COLUMNS
    ):
        return column
    return f"column_{re.sub(r'[^A-Za-z0-9]', '_', column)}_{zlib.crc32(column.encode()):08x}"


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _to_training_frame(df: DataFrame, settings: Settings) -> DataFrame:
    """Convert ``df`` to the training schema, with one event per contest and null ``series_id``."""
    require_columns(df, settings.group_columns, "the table")
    if settings.label_column in df.columns:
        label = _quoted_column(settings.label_column).cast("int")
    else:
        require_columns(
            df, [settings.finish_column], f"a table without {settings.label_column}"
        )
        label = (
            _quoted_column(settings.finish_column)
            .try_cast("double")
            .eqNullSafe(1)
            .cast("int")
        )

    group_keys = (
        F.coalesce(_quoted_column(name).cast("string"), F.lit(""))
        for name in settings.group_columns
    )
    excluded_columns = {
        settings.label_column,
        *settings.group_columns,
        *settings.dropped_columns,
    }
    features = (
        _cast_feature(_quoted_column(name), dtype).alias(feature_name(name))
        for name, dtype in df.dtypes
        if name not in excluded_columns
    )
    training_df = df.select(
        F.xxhash64(F.to_json(F.struct("*"))).alias("result_id"),
        F.lit(None).cast("bigint").alias("series_id"),
        F.concat_ws(":", *group_keys).alias("event_code"),
        label.alias(LABEL),
        *features,
        F.struct("*").alias(SOURCE_ROW),
    )
    return replace_nan_with_null(training_df)


def _cast_feature(column: Column, dtype: str) -> Column:
    if dtype == "date" or dtype.startswith("timestamp"):
        column = column.cast("timestamp")
    return column if dtype == "string" else column.cast("double")
