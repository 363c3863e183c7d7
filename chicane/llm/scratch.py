"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from chicane.runtime import materialize, materialized

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Store = Callable[[DataFrame], DataFrame]


@contextmanager
def temporary_tables() -> Iterator[Store]:
    """Yield a function that writes a DataFrame and reads it back. Tables are deleted on exit."""
    with ExitStack() as stack:

        def store(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(rows.sparkSession):
                return stack.enter_context(materialized(rows))

        yield store


def lasting_table(rows: DataFrame) -> DataFrame:
    """Materialize rows that a lazy result depends on. They are deleted when the application ends."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup right after each write to limit disk usage."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
