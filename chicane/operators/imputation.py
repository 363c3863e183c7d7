"""Impute missing values with the driver's median, falling back to the session median."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.keys import SESSION_KEY
from chicane.operators.frames import aggregate, require_columns, add_missing_columns
from chicane.operators.grouping import (
    Grouped,
    group_rows,
    quantile,
    join_group_aggregates,
)
from chicane.operators.identity import (
    LAP_IDENTITY_TYPES,
    SESSION_HASH,
    group_laps_by_session,
    named_by_car,
)
from chicane.operators.slicing import OrderStatistic
from chicane.sources.tables import (
    LAP_DURATIONS,
    LAP_MEASURES,
    RESULT_DURATIONS,
    RESULT_MEASURES,
)

IMPUTABLE_RESULT_COLUMNS = [f"{name}_us" for name in RESULT_DURATIONS] + RESULT_MEASURES
IMPUTABLE_LAP_COLUMNS = [f"{name}_us" for name in LAP_DURATIONS] + LAP_MEASURES

# The missing value count and its breakdown by imputation outcome. The last three sum to the first.
IMPUTATION_COUNT_COLUMNS = ["n_missing", "n_by_driver", "n_by_session", "n_left"]


def impute_with_medians(sessions: Grouped, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in ``columns`` with the driver or session median, skipping absent columns.

    Both medians are exact and use only original values. A session's rows without a driver form one
    group. The session median is computed only for columns that are entirely null for some driver.
    """
    columns = [name for name in columns if name in sessions.columns]
    if not columns:
        return sessions.rows()
    with_medians = sessions.narrow(sessions.columns).transform(
        partial(_with_small_session_medians, sessions.keys, columns),
        partial(_with_oversized_session_medians, sessions.keys, columns),
    )
    imputed_columns = {
        name: F.expr(f"coalesce({name}, _own_{name}, _field_{name})")
        for name in columns
    }
    return with_medians.rows().withColumns(imputed_columns).select(sessions.columns)


def impute_results(results: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Impute result times, positions, points and lap counts, except for columns in ``exclude``."""
    require_columns(results, ["abbreviation"], "results")
    columns = _exclude_columns(IMPUTABLE_RESULT_COLUMNS, exclude)
    return impute_with_medians(group_rows(results, SESSION_KEY), columns)


def impute_laps(
    laps: DataFrame, results: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """Resolve drivers by car number and impute the lap times and measures not in ``exclude``."""
    require_columns(results, ["abbreviation", "driver_number"], "results")
    columns = _exclude_columns(IMPUTABLE_LAP_COLUMNS, exclude)
    return impute_with_medians(group_laps_by_session(laps, results), columns).drop(
        SESSION_HASH
    )


def build_column_imputation_report(
    rows: DataFrame,
    table_kind: str,
    keys: Sequence[str] = SESSION_KEY,
    exclude: Sequence[str] = (),
    named_by: DataFrame | None = None,
) -> DataFrame:
    """Report total rows, rows without a driver and ``IMPUTATION_COUNT_COLUMNS`` per session and column.

    ``rows`` is the data before imputation. Counts show which medians exist, so none are computed.
    For laps whose drivers are not yet resolved, pass the results as ``named_by``: the laps are
    pre-aggregated per car and only the counts are joined.
    """
    imputable_columns = (
        IMPUTABLE_LAP_COLUMNS if table_kind == "laps" else IMPUTABLE_RESULT_COLUMNS
    )
    columns = [
        name
        for name in _exclude_columns(imputable_columns, exclude)
        if name in rows.columns
    ]
    counts = {"n": "count(*)", **{f"n_{name}": f"count({name})" for name in columns}}
    if named_by is not None:
        laps = add_missing_columns(rows, LAP_IDENTITY_TYPES)
        rows = named_by_car(aggregate(laps, [*keys, "driver_number"], counts), named_by)
        counts = {name: f"sum({name})" for name in counts}
    counts_by_driver = aggregate(rows, [*keys, "abbreviation"], counts)
    column_structs = ", ".join(
        f"struct('{name}', sum(n - n_{name}), sum(if(n_{name} = 0, n, 0)))"
        for name in columns
    )
    array_type = (
        "array<struct<column_name: string, missing: bigint, without_own: bigint>>"
    )
    aggregates = {
        "n_rows": "sum(n)",
        "n_unnamed": "sum(if(abbreviation IS NULL, n, 0))",
        "cells": f"CAST(array({column_structs}) AS {array_type})",
    }
    by_column = aggregate(counts_by_driver, keys, aggregates).selectExpr(
        "*", "inline_outer(cells)"
    )
    return by_column.selectExpr(
        *keys,
        "column_name",
        "n_rows",
        "n_unnamed",
        "coalesce(missing, 0) AS n_missing",
        "coalesce(missing - without_own, 0) AS n_by_driver",
        "if(missing < n_rows, without_own, 0) AS n_by_session",
        "if(missing = n_rows, without_own, 0) AS n_left",
    )


def build_imputation_report(
    rows: DataFrame,
    table_kind: str,
    exclude: Sequence[str] = (),
    named_by: DataFrame | None = None,
) -> DataFrame:
    """Aggregate ``build_column_imputation_report`` to one row per session."""
    by_column = build_column_imputation_report(
        rows, table_kind, exclude=exclude, named_by=named_by
    )
    return by_column.groupBy(*SESSION_KEY, F.lit(table_kind).alias("table_kind")).agg(
        *(F.max(name).alias(name) for name in ("n_rows", "n_unnamed")),
        *(F.sum(name).alias(name) for name in IMPUTATION_COUNT_COLUMNS),
    )


def _with_small_session_medians(
    keys: list[str], columns: list[str], rows: DataFrame
) -> DataFrame:
    """Add medians for sessions that fit in a task. All windows share one shuffle and one sort."""
    partition_keys = [SESSION_HASH] if SESSION_HASH in keys else keys
    return (
        Grouped.of_small_groups(
            rows.repartition(*partition_keys), [*keys, "abbreviation"]
        )
        .with_figures(_driver_medians(columns))
        .regroup(keys)
        .with_figures(
            {f"_lacked_{name}": f"bool_or(_own_{name} IS NULL)" for name in columns}
        )
        .transform(partial(_with_session_median_inputs, columns))
        .with_figures(_session_medians(columns))
        .rows()
    )


def _with_oversized_session_medians(
    keys: list[str], columns: list[str], rows: DataFrame
) -> DataFrame:
    """Add medians for oversized sessions. Counts determine which columns need a session-wide sort."""
    driver_keys = [*keys, "abbreviation"]
    driver_flag_exprs = {f"_lacked_{name}": f"count({name}) = 0" for name in columns}
    session_flag_exprs = {flag: f"bool_or({flag})" for flag in driver_flag_exprs}
    fallback_flags = aggregate(
        aggregate(rows, driver_keys, driver_flag_exprs), keys, session_flag_exprs
    )
    median_inputs = _with_session_median_inputs(
        columns, join_group_aggregates(rows, fallback_flags, keys)
    )
    session_medians = Grouped(keys, [], median_inputs).summarise(
        _session_medians(columns)
    )
    with_driver_medians = (
        group_rows(rows, driver_keys).with_figures(_driver_medians(columns)).rows()
    )
    return join_group_aggregates(with_driver_medians, session_medians, keys)


def _driver_medians(columns: list[str]) -> dict[str, OrderStatistic]:
    return {f"_own_{name}": quantile(name, 0.5) for name in columns}


def _session_medians(columns: list[str]) -> dict[str, OrderStatistic]:
    return {f"_field_{name}": quantile(f"_needed_{name}", 0.5) for name in columns}


def _with_session_median_inputs(columns: list[str], rows: DataFrame) -> DataFrame:
    input_exprs = (
        f"if(_lacked_{name}, {name}, NULL) AS _needed_{name}" for name in columns
    )
    return rows.selectExpr("*", *input_exprs)


def _exclude_columns(columns: Sequence[str], exclude: Sequence[str]) -> list[str]:
    """Remove the columns in ``exclude``, which uses source column names without the ``_us`` suffix."""
    return [name for name in columns if name.removesuffix("_us") not in exclude]
