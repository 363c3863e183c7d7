"""Queries on the manifest, the catalog of tables stored for each session."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.functions.text import forward_slashes
from chicane.keys import (
    EVENT_KEY,
    QUALIFYING,
    RACE,
    SESSION_KEY,
    TABLE_KINDS,
    event_code,
)
from chicane.operators.frames import aggregate, union_by_name

SEASON_KEY = ["series_id", "season"]
SESSION_TABLE_KEY = [*SESSION_KEY, "table_kind"]

# The number of rounds assumed for a season that has no calendar.
DEFAULT_SEASON_LENGTH = 24

# Source tables for an event's features, as (session code, table kind).
EVENT_INPUTS = [
    (QUALIFYING, "laps"),
    (RACE, "laps"),
    (RACE, "results"),
    (QUALIFYING, "weather"),
    (RACE, "weather"),
]


def manifest_flag_name(session_code: str, table_kind: str) -> str:
    """Return the name of the ``get_manifest_events`` column that flags this table as listed."""
    return f"has_{session_code.lower()}_{table_kind}"


def get_manifest_events(
    manifest: DataFrame, tables: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """Return events with race results in the manifest, flagging which ``tables`` are listed too."""
    flags = {
        manifest_flag_name(*table): f"bool_or({_table_predicate_sql(*table)})"
        for table in tables
    }
    return _aggregate_events_with_results(manifest, flags)


def get_event_input_paths(manifest: DataFrame) -> DataFrame:
    """Return the five input paths for each event with race results.

    If a table has duplicate manifest entries, the one with the lowest ``manifest_id`` is used.
    """
    first_path_sql = "min_by(file_path, manifest_id)"
    path_exprs = {
        f"{code.lower()}_{kind}_path": f"{first_path_sql} FILTER (WHERE {_table_predicate_sql(code, kind)})"
        for code, kind in EVENT_INPUTS
    }
    normalized_paths = (forward_slashes(name).alias(name) for name in path_exprs)
    return _aggregate_events_with_results(manifest, path_exprs).select(
        *EVENT_KEY, event_code(), *normalized_paths
    )


def season_coverage(
    calendar: DataFrame,
    manifest: DataFrame,
    seasons: Sequence[int] | None = None,
    session_codes: Sequence[str] = (QUALIFYING, RACE),
) -> DataFrame:
    """List the stored tables for each scheduled session, or an ``ERROR`` row if it has none.

    By default, all seasons in either the calendar or the manifest are audited.
    """
    scheduled_events = calendar.select(
        *EVENT_KEY, F.lit(True).alias("from_calendar")
    ).distinct()
    default_rounds = F.explode(F.sequence(F.lit(1), F.lit(DEFAULT_SEASON_LENGTH)))
    fallback_events = (
        manifest.select(SEASON_KEY)
        .distinct()
        .join(calendar.select(SEASON_KEY).distinct(), SEASON_KEY, "left_anti")
        .select(
            *SEASON_KEY,
            default_rounds.alias("round_no"),
            F.lit(False).alias("from_calendar"),
        )
    )
    events = scheduled_events.where("round_no IS NOT NULL").unionByName(fallback_events)
    if seasons is not None:
        events = events.where(F.col("season").isin(list(seasons)))
    sessions = events.withColumn(
        "session_code", F.explode(F.lit(sorted(set(session_codes))))
    )
    return sessions.join(
        _summarize_manifest_tables(manifest), SESSION_KEY, "left"
    ).selectExpr(
        *SESSION_KEY,
        "coalesce(table_kind, 'ERROR') AS table_kind",
        "if(n_lines IS NULL, 0, declared_rows) AS declared_rows",
        "from_calendar",
    )


def count_stored_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per session and table as ``found_rows``. ``tables`` is keyed by table kind."""
    return union_by_name(
        df.groupBy(SESSION_KEY).agg(
            F.lit(kind).alias("table_kind"), F.count("*").alias("found_rows")
        )
        for kind, df in tables.items()
    )


def reconcile_manifest(
    manifest: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile declared and actual row counts: ``ok``, ``unlisted``, ``absent`` or ``differs``."""
    status_sql = """CASE
        WHEN n_lines = 0 THEN 'unlisted'
        WHEN declared_rows = found_rows THEN 'ok'
        WHEN found_rows = 0 THEN 'absent'
        ELSE 'differs'
    END"""
    joined_df = _summarize_manifest_tables(manifest).join(
        count_stored_rows(tables), SESSION_TABLE_KEY, "full"
    )
    return joined_df.fillna(0, ["n_lines", "found_rows"]).withColumn(
        "verdict", F.expr(status_sql)
    )


def _aggregate_events_with_results(
    manifest: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    has_results = {"_has_results": f"bool_or({_table_predicate_sql(RACE, 'results')})"}
    events = aggregate(manifest, EVENT_KEY, {**has_results, **agg_exprs})
    return events.where("_has_results").drop("_has_results")


def _summarize_manifest_tables(manifest: DataFrame) -> DataFrame:
    """Return each table's manifest entry count and the row count declared by its first entry."""
    entries = manifest.where(F.col("table_kind").isin(TABLE_KINDS))
    return entries.groupBy(SESSION_TABLE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.min_by("declared_rows", "manifest_id").alias("declared_rows"),
    )


def _table_predicate_sql(session_code: str, table_kind: str) -> str:
    return f"session_code = '{session_code}' AND table_kind = '{table_kind}'"
