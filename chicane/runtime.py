"""Spark session setup and fault-tolerant storage for intermediate results."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chicane.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-driver aggregations follow a window, so a sort-based aggregate can reuse its sort order.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Wide projections can generate methods above this size, which the JVM does not JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any other session also works."""
    builder = SparkSession.builder.appName("chicane").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def planned_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for jobs run inside the context and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the cluster's shared folder for intermediate data, ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="chicane-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a subfolder of the checkpoint folder that is deleted when the application exits."""
    return TemporaryFolder(get_checkpoint_folder(spark)).folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow or small DataFrame to shared storage, preserving its partitioning."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    Unlike a checkpoint, this supports column pruning and gives accurate sizes for join planning.
    """
    return _written(rows, scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running jobs do not accumulate files."""
    with closing(
        TemporaryFolder(get_checkpoint_folder(rows.sparkSession))
    ) as temp_folder:
        yield _written(rows, temp_folder.folder)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _written(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)
