"""Streaming readers for input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from chicane.runtime import scratch_folder
from chicane.sources.tables import InputTable

REPLAY_BATCHES = 3
MAX_REPLAY_FILE_ROWS = 50_000


def read_feed(
    spark: SparkSession,
    table: InputTable,
    source_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.schema).options(**options).parquet(source_path)


def replay_table(
    spark: SparkSession,
    table: InputTable,
    data_dir: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first split into smaller files in
    a scratch folder.
    """
    source_path = table.path(data_dir)
    source_df = table.read(spark, data_dir)
    if len(source_df.inputFiles()) < n_batches:
        source_path = (scratch_folder(spark) / "inbox").path
        rows_per_file = min(
            math.ceil(source_df.count() / n_batches), MAX_REPLAY_FILE_ROWS
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_path)
    n_files = len(spark.read.schema(table.schema).parquet(source_path).inputFiles())
    return read_feed(spark, table, source_path, math.ceil(n_files / n_batches))
