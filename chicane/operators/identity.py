"""Resolve the driver of each lap. Car numbers are only meaningful within an event."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.keys import (
    EVENT_KEY,
    EVENT_CAR_KEY,
    EVENT_DRIVER_KEY,
    QUALIFYING,
    RACE,
    SESSION_KEY,
    in_session,
)
from chicane.operators.frames import aggregate, lookup_join, add_missing_columns
from chicane.operators.grouping import Grouped, group_rows

SESSION_CAR_KEY = [*SESSION_KEY, "driver_number"]
SESSION_DRIVER_KEY = [*SESSION_KEY, "abbreviation"]
LAP_IDENTITY_TYPES = {"driver": "string", "driver_number": "bigint"}
SESSION_HASH = "_session_hash"
# Lets Spark join on session and car without a reshuffle when both sides are partitioned by session.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def get_car_driver_pairs(results: DataFrame) -> DataFrame:
    """Return the distinct pairs of car number and driver abbreviation in each session."""
    results = add_missing_columns(results, {"driver_number": "bigint"})
    identified = results.where("driver_number IS NOT NULL AND abbreviation IS NOT NULL")
    return identified.select(*SESSION_CAR_KEY, "abbreviation").distinct()


def build_driver_lookup(results: DataFrame) -> DataFrame:
    """Return the car-driver pairs with ``n_drivers``, which is greater than 1 for a shared car."""
    pairs = get_car_driver_pairs(results)
    driver_counts = aggregate(pairs, SESSION_CAR_KEY, {"n_drivers": "count(*)"})
    return lookup_join(pairs, driver_counts, SESSION_CAR_KEY, "inner")


def resolve_lap_drivers(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Return qualifying and race laps with a driver ``abbreviation`` and its source, ``named_by``.

    A lap's ``driver`` takes precedence. Only laps without one are joined to the event's race results
    on car number. A shared car's lap yields one row per driver; an unmatched lap has no abbreviation.
    """
    if LAP_IDENTITY_TYPES.keys().isdisjoint(laps.columns):
        raise ValueError("laps need a driver or a driver_number column")
    laps = add_missing_columns(laps, LAP_IDENTITY_TYPES).where(
        in_session(QUALIFYING, RACE)
    )
    driver_lookup = get_car_driver_pairs(results.where(in_session(RACE))).drop(
        "session_code"
    )
    by_name = laps.where("driver IS NOT NULL OR driver_number IS NULL").selectExpr(
        "*",
        "driver AS abbreviation",
        "if(driver IS NULL, 'none', 'driver') AS named_by",
    )
    by_number = (
        laps.where("driver IS NULL AND driver_number IS NOT NULL")
        .join(driver_lookup, EVENT_CAR_KEY, "left")
        .selectExpr("*", "if(abbreviation IS NULL, 'none', 'number') AS named_by")
    )
    return by_name.unionByName(by_number)


def laps_by_driver(laps: DataFrame, results: DataFrame, session_code: str) -> Grouped:
    """Group qualifying or race laps by event and driver, dropping laps with no resolved driver."""
    return filter_by_session_code(
        group_laps_by_session_and_driver(laps, results, [session_code]), session_code
    )


def group_laps_by_session_and_driver(
    laps: DataFrame, results: DataFrame, session_codes: Sequence[str]
) -> Grouped:
    """Group qualifying and/or race laps by session and resolved driver, counting all in one pass."""

    def get_resolved_laps(rows: DataFrame) -> DataFrame:
        return resolve_lap_drivers(rows, results).where("abbreviation IS NOT NULL")

    laps = laps.where(in_session(*session_codes))
    # A driver cannot have more laps than the session, so only oversized sessions need driver counts.
    oversized = group_rows(laps, SESSION_KEY).oversized
    if oversized is None:
        return Grouped.of_small_groups(get_resolved_laps(laps), SESSION_DRIVER_KEY)
    return group_rows(
        get_resolved_laps(laps),
        SESSION_DRIVER_KEY,
        counts=get_resolved_laps(_count_laps_by_identity(oversized)),
    )


def filter_by_session_code(driver_laps: Grouped, session_code: str) -> Grouped:
    """Filter ``group_laps_by_session_and_driver`` to one session type, keyed by event and driver."""
    return driver_laps.where(in_session(session_code)).regroup(EVENT_DRIVER_KEY)


def named_by_car(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Add ``abbreviation`` by joining to results on session and car number; null if unmatched."""
    laps = add_missing_columns(laps, LAP_IDENTITY_TYPES)
    # A session's laps with a null car number share one join key; this join can split the skewed key.
    return lookup_join(laps, get_car_driver_pairs(results), SESSION_CAR_KEY, "left")


def group_laps_by_session(laps: DataFrame, results: DataFrame) -> Grouped:
    """Resolve drivers as in ``named_by_car`` and group all laps by session and ``SESSION_HASH``.

    With ``COPARTITIONED_JOIN_CONF`` set, sessions that fit in a task stay partitioned by that hash.
    """
    counts = named_by_car(_count_laps_by_identity(laps.drop("driver")), results)
    hashed = _with_session_hash(add_missing_columns(laps, LAP_IDENTITY_TYPES))
    sessions = group_rows(hashed, SESSION_KEY, counts=counts).regroup(
        [SESSION_HASH, *SESSION_KEY]
    )
    return sessions.transform(
        partial(_resolve_drivers_within_sessions, results=results),
        partial(named_by_car, results=results),
    )


def _with_session_hash(rows: DataFrame) -> DataFrame:
    """Add a session hash. Unlike the session keys it is never null, so it needs no null-safe join."""
    return rows.withColumn(SESSION_HASH, F.xxhash64(*SESSION_KEY))


def _resolve_drivers_within_sessions(laps: DataFrame, results: DataFrame) -> DataFrame:
    aliases = {key: f"_car_{key}" for key in (SESSION_HASH, *SESSION_CAR_KEY)}
    driver_lookup = _with_session_hash(
        get_car_driver_pairs(results)
    ).withColumnsRenamed(aliases)
    same_car = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in SESSION_CAR_KEY]
    same_hash = F.col(SESSION_HASH) == F.col(aliases[SESSION_HASH])
    joined = laps.repartition(SESSION_HASH).join(
        driver_lookup.repartition(aliases[SESSION_HASH]), [same_hash, *same_car], "left"
    )
    return joined.drop(*aliases.values())


def _count_laps_by_identity(laps: DataFrame) -> DataFrame:
    """Pre-aggregate lap counts by session and driver identifiers, leaving far fewer rows to join."""
    identity_columns = [
        column for column in LAP_IDENTITY_TYPES if column in laps.columns
    ]
    return laps.groupBy(*SESSION_KEY, *identity_columns).count()
