"""Persisted feature table with incremental updates and recovery from corrupt files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.keys import EVENT_KEY
from chicane.operators.catalog import get_manifest_events
from chicane.operators.features import build_features
from chicane.operators.frames import lookup_join, add_missing_columns
from chicane.operators.results import classification_order, filter_race_results
from chicane.runtime import materialize, planned_with
from chicane.sources.folders import Folder
from chicane.sources.output_table import OutputTable
from chicane.sources.timing import TimingData, TimingFrames

# Shuffle files for laps are larger than the input, and would stay on disk while later jobs run.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ACTION_SQL = """CASE
    WHEN n_recorded = n_readable AND n_recorded = coalesce(n_rows, n_recorded) THEN 'reused'
    WHEN n_rows IS NULL THEN 'lost'
    WHEN n_recorded IS NULL AND n_readable IS NULL THEN 'built'
    ELSE 'rebuilt'
END"""


class FeatureStore:
    """The feature table, partitioned by season, and a ledger of expected row counts per event."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self.features = OutputTable(folder / "features", ["season"])
        self._ledger = OutputTable(folder / "ledger")

    def read(self) -> DataFrame:
        return self.features.read()

    def rebuild(self, timing: TimingData) -> DataFrame:
        """Run a full refresh, overwriting any stored features, and return the table."""
        with planned_with(self.features.folder.spark, SHUFFLE_CLEANUP_CONF):
            self._ledger.write(_buildable_events(timing))
            return self.features.write(_sort_for_output(build_features(timing)))

    def update(self, timing: TimingData) -> DataFrame:
        """Build only the events that are missing, unreadable or whose result row count changed.

        Returns each event's ``action``: ``reused``, ``built``, ``rebuilt``, or ``lost`` for an
        unreadable event that is no longer in ``timing``.
        """
        plan_df = materialize(self._plan(timing))
        pending_actions = (
            plan_df.where("action != 'reused'")
            .select("season", "action")
            .distinct()
            .collect()
        )
        if not self.features.exists():
            self.rebuild(timing)
        elif pending_actions:
            seasons = sorted({season for season, _ in pending_actions})
            seasons_to_rewrite = sorted(
                {season for season, action in pending_actions if action != "built"}
            )
            self._complete(timing, plan_df, seasons, seasons_to_rewrite)
        return plan_df.select(*EVENT_KEY, "action")

    def _plan(self, timing: TimingData) -> DataFrame:
        plan_df = _buildable_events(timing)
        if self._ledger.exists():
            ledger_df = self._ledger.read(skip_corrupt_files=True)
            plan_df = plan_df.join(
                ledger_df.withColumnRenamed("n_rows", "n_recorded"), EVENT_KEY, "full"
            )
        if self.features.exists():
            # The checksum forces the scan to decode every column, exposing corruption in any one.
            stored_by_event = self.features.read(skip_corrupt_files=True).groupBy(
                EVENT_KEY
            )
            readable_counts_df = stored_by_event.agg(
                F.count("*").alias("n_readable"),
                F.expr("bit_xor(xxhash64(*)) AS checksum"),
            )
            plan_df = plan_df.join(readable_counts_df, EVENT_KEY, "full")
        plan_df = add_missing_columns(
            plan_df, {"n_recorded": "bigint", "n_readable": "bigint"}
        )
        return plan_df.withColumn("action", F.expr(_ACTION_SQL))

    def _complete(
        self,
        timing: TimingData,
        plan_df: DataFrame,
        seasons: list[int],
        seasons_to_rewrite: list[int],
    ) -> None:
        """Build the pending events, preserving intact events in partitions that are rewritten."""
        pending_df = plan_df.where("action IN ('built', 'rebuilt')").select(
            *EVENT_KEY, "n_rows"
        )

        def filter_pending_events(df: DataFrame) -> DataFrame:
            return _filter_by_events(df, pending_df, seasons)

        inputs = (timing.manifest, timing.results, timing.laps, timing.weather)
        features_df = build_features(TimingFrames(*map(filter_pending_events, inputs)))
        if seasons_to_rewrite:
            stored_df = self.features.read(skip_corrupt_files=True)
            features_df = features_df.unionByName(
                _filter_by_events(
                    stored_df, plan_df.where("action = 'reused'"), seasons_to_rewrite
                )
            )
        # Write the ledger first so incomplete events are detected if the job stops between writes.
        self._ledger.replace(pending_df, EVENT_KEY)
        self.features.replace_partitions(
            _sort_for_output(features_df), "season", seasons_to_rewrite
        )


def _buildable_events(timing: TimingData) -> DataFrame:
    row_counts_df = (
        filter_race_results(timing.results)
        .groupBy(EVENT_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    return row_counts_df.join(get_manifest_events(timing.manifest), EVENT_KEY)


def _filter_by_events(
    df: DataFrame, events_df: DataFrame, seasons: list[int]
) -> DataFrame:
    """Filter to the given events within ``seasons``. Other seasons are pruned from the scan."""
    filtered_df = df.where(F.col("season").isin(seasons))
    return lookup_join(filtered_df, events_df.select(EVENT_KEY), EVENT_KEY, "left_semi")


def _sort_for_output(features_df: DataFrame) -> DataFrame:
    return features_df.sortWithinPartitions(
        "season", "series_id", "round_no", *classification_order()
    )
