"""Convert qualifying entry sheets into model input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.durations import clock_seconds
from chicane.functions.text import number
from chicane.keys import EVENT_CODE_KEY
from chicane.operators.frames import add_missing_columns
from chicane.operators.labels import FeatureRoles
from chicane.sources.tables import ENTRY_SHEETS, QUALIFYING_SEGMENTS

ENTRY_KEY = ["entry_id", *EVENT_CODE_KEY]

# Placeholder value for a categorical column that is missing from a sheet's schema.
MISSING_CATEGORY = "missing"


def with_best_qualifying_time(entries: DataFrame) -> DataFrame:
    """Add ``quali_best_s``, the entrant's fastest non-null qualifying segment time."""
    return entries.withColumn(
        "quali_best_s", F.least(*(f"{q}_s" for q in QUALIFYING_SEGMENTS))
    )


def normalize_entry_sheets(sheets: DataFrame) -> DataFrame:
    """Parse entry sheet strings, converting positions to numbers and clock times to seconds."""
    if "abbreviation" not in sheets.columns:
        sheets = sheets.withColumn("abbreviation", F.lit(MISSING_CATEGORY))
    entries = add_missing_columns(sheets, ENTRY_SHEETS.types).select(
        *ENTRY_KEY,
        number("grid_pos").alias("grid_pos"),
        number("driver_number").alias("driver_number"),
        "driver",
        "team",
        "abbreviation",
        "quali_laps",
        *(
            clock_seconds(segment).alias(f"{segment}_s")
            for segment in QUALIFYING_SEGMENTS
        ),
    )
    return with_best_qualifying_time(entries)


def align_to_training(
    entries: DataFrame,
    roles: FeatureRoles,
    passthrough_cols: Sequence[str] = ENTRY_KEY,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``passthrough_cols`` and exactly the features in ``roles``, categorical ones first.

    Absent features are set to ``missing`` (categorical) or null (numeric) for the models to impute.
    ``aliases`` maps features to differently named sheet columns, such as ``q_best_lap_s`` to
    ``quali_best_s``.
    """
    source_cols = {name: name for name in entries.columns} | dict(aliases or {})

    def build_feature_sql(name: str, dtype: str, default_sql: str) -> str:
        value_sql = f"`{source_cols[name]}`" if name in source_cols else default_sql
        return f"CAST({value_sql} AS {dtype}) AS `{name}`"

    return entries.selectExpr(
        *(name for name in passthrough_cols if name not in roles.features),
        *(
            build_feature_sql(name, "string", f"'{MISSING_CATEGORY}'")
            for name in roles.categorical
        ),
        *(build_feature_sql(name, "double", "NULL") for name in roles.numeric),
    )
