"""Maintain the latest results by upserting amended and reloaded records."""

from pyspark.sql import DataFrame, SparkSession

from chicane.keys import SESSION_KEY
from chicane.operators.frames import require_columns, replace_nan_with_null
from chicane.operators.grouping import get_latest_rows
from chicane.operators.results import RECENCY_COLUMNS
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable

SESSION_DRIVER_KEY = [*SESSION_KEY, "abbreviation"]


class LatestResultsTable:
    """A persisted table of the most recently issued result for each driver and session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self.lines = OutputTable(folder / "lines", ["season"])
        self.unnamed_lines = OutputTable(folder / "quarantine")

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of results. The merge is idempotent and independent of batch order.

        A newer record replaces the entire stored row. Rows without an abbreviation are quarantined.
        """
        require_columns(
            batch_df, [*SESSION_DRIVER_KEY, *RECENCY_COLUMNS], "a load of results"
        )
        batch_df = replace_nan_with_null(batch_df)
        self.unnamed_lines.replace(
            batch_df.where("abbreviation IS NULL"), ["result_id"]
        )
        valid_df = batch_df.where("abbreviation IS NOT NULL")
        updates_df = get_latest_rows(valid_df, SESSION_DRIVER_KEY, RECENCY_COLUMNS)
        if self.lines.exists():
            recency_sql = f"struct({', '.join(RECENCY_COLUMNS)})"
            stored_df = self.lines.read_matching(valid_df, SESSION_DRIVER_KEY)
            stored_recency_df = stored_df.selectExpr(
                *SESSION_DRIVER_KEY, f"{recency_sql} AS stored_recency"
            )
            joined_df = updates_df.join(stored_recency_df, SESSION_DRIVER_KEY, "left")
            updates_df = joined_df.where(
                f"({recency_sql} <= stored_recency) IS NOT TRUE"
            )
        self.lines.replace(updates_df.select(batch_df.columns), SESSION_DRIVER_KEY)
