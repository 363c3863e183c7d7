"""Exact per-group ranks, quantiles and running totals on skewed data.

Most races have a dozen cars, but one endurance race can hold a third of all laps. ``group_rows``
computes group sizes first. Groups that fit in a task use standard window functions, at the cost of
one shuffle. Oversized groups are distributed across the cluster by ``chicane.operators.slicing``.
Both paths produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chicane.operators import slicing
from chicane.operators.frames import aggregate, lookup_join, union_by_name
from chicane.operators.slicing import Order, OrderStatistic
from chicane.runtime import checkpoint, materialize

MAX_GROUP_ROWS_SETTING = "spark.chicane.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
# Up to this many oversized groups are selected with a pushdown filter instead of a join.
MAX_FILTERED_GROUPS = 16
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_VERSIONS = 1_000_000

type Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class DistinctCount:
    """The number of distinct non-null values in a column."""

    column: str


# A per-group aggregation: a SQL aggregate with fixed-size state, or one that needs all values.
type Figure = str | OrderStatistic | DistinctCount


def quantile(column: str, fraction: float) -> OrderStatistic:
    return OrderStatistic(column, fraction=fraction)


def nth_smallest(column: str, n: int) -> OrderStatistic:
    return OrderStatistic(column, offset=n - 1)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def group_rows(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> "Grouped":
    """Split rows into small and oversized groups, using a count job that reads only the keys.

    ``counts`` is an optional, cheaper source of group sizes: the keys and a ``count`` column to sum.
    """
    keys = list(keys)
    counts = rows.select(*keys, F.lit(1).alias("count")) if counts is None else counts
    sizes = aggregate(counts, keys, {"count": "sum(count)"})
    oversized_keys = sizes.where(
        F.col("count") > max_group_rows(rows.sparkSession)
    ).select(keys)
    collected_keys = oversized_keys.take(MAX_FILTERED_GROUPS + 1)
    if not collected_keys:
        return Grouped.of_small_groups(rows, keys)
    if len(collected_keys) <= MAX_FILTERED_GROUPS:
        is_oversized = reduce(or_, map(_matches_key, collected_keys))
        return Grouped(keys, [rows.where(~is_oversized)], rows.where(is_oversized))
    oversized_keys = _broadcast_if_small(checkpoint(oversized_keys))
    small_groups = lookup_join(rows, oversized_keys, keys, "left_anti")
    return Grouped(
        keys, [small_groups], lookup_join(rows, oversized_keys, keys, "left_semi")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in column ``name``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so skew is not a concern.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).where(F.col(name) <= k)


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_columns`` values."""
    latest_first = [F.desc(name) for name in version_columns]
    return top_k_per_group(rows, keys, latest_first, 1, "_position").drop("_position")


def get_latest_wide_rows(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``get_latest_rows``, but avoid shuffling wide rows such as whole files.

    A job that reads only the key and version columns finds the keys with multiple versions. The
    full rows are shuffled only if there are too many such keys to broadcast, or a version is
    duplicated.
    """
    version = f"struct({', '.join(version_columns)})"
    version_counts = aggregate(rows, [*keys, *version_columns], {"n": "count(*)"})
    aggregates = {
        "_newest": f"max({version})",
        "n_rows": "sum(n)",
        "repeats": "max(n) > 1",
    }
    duplicate_keys = checkpoint(
        aggregate(version_counts, keys, aggregates).where("n_rows > 1")
    )
    n_duplicate_keys, has_duplicate_versions = duplicate_keys.selectExpr(
        "count(*)", "bool_or(repeats)"
    ).first()
    if has_duplicate_versions or n_duplicate_keys > MAX_BROADCAST_VERSIONS:
        return get_latest_rows(rows, keys, version_columns)
    joined = lookup_join(
        rows, F.broadcast(duplicate_keys.select(*keys, "_newest")), keys, "left"
    )
    return joined.where(f"_newest IS NULL OR {version} = _newest").drop("_newest")


def join_group_aggregates(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join oversized groups to their aggregates (at most one row per group, computed once)."""
    return lookup_join(rows, _broadcast_if_small(checkpoint(per_group)), keys, "left")


@dataclass(frozen=True)
class Grouped:
    """Grouped rows, split into groups that fit in a task (``whole``) and ``oversized`` groups.

    The split is preserved across transformations so that consecutive steps share one shuffle.
    """

    keys: list[str]
    whole: list[DataFrame]
    oversized: DataFrame | None

    @classmethod
    def of_small_groups(cls, rows: DataFrame, keys: Sequence[str]) -> "Grouped":
        """Group rows without checking group sizes. Use only when no group can be oversized."""
        return cls(list(keys), [rows], None)

    @property
    def columns(self) -> list[str]:
        return self.whole[0].columns

    def rows(self) -> DataFrame:
        parts = self.whole if self.oversized is None else [*self.whole, self.oversized]
        return union_by_name(parts)

    def transform(self, step: Step, oversized_step: Step | None = None) -> "Grouped":
        """Apply a transformation, which must not mix groups or increase their size."""
        oversized = (
            None if self.oversized is None else (oversized_step or step)(self.oversized)
        )
        return Grouped(self.keys, [step(part) for part in self.whole], oversized)

    def where(self, condition: Column | str) -> "Grouped":
        return self.transform(lambda rows: rows.where(condition))

    def narrow(self, columns: Sequence[str]) -> "Grouped":
        """Select the keys and any ``columns`` that exist, then materialize the oversized groups.

        Aggregating oversized groups takes several passes. This avoids rescanning the other groups
        and columns on each pass.
        """
        selected_columns = [
            name for name in self.columns if name in self.keys or name in columns
        ]
        projected = self.transform(lambda rows: rows.select(selected_columns))
        return projected.transform(lambda rows: rows, materialize)

    def regroup(self, keys: Sequence[str]) -> "Grouped":
        """Replace the grouping keys. The new keys must include those used to compute group sizes."""
        return replace(self, keys=list(keys))

    def subdivide(self, key: str) -> "Grouped":
        """Add a grouping key and recheck which subgroups are still oversized."""
        keys = [*self.keys, key]
        if self.oversized is None:
            return self.regroup(keys)
        subgroups = group_rows(self.oversized, keys)
        return Grouped(keys, self.whole + subgroups.whole, subgroups.oversized)

    def with_figures(self, aggregates: Mapping[str, str | OrderStatistic]) -> "Grouped":
        """Add per-group aggregates and exact quantiles to every row."""

        def join_aggregates(rows: DataFrame) -> DataFrame:
            return join_group_aggregates(
                rows,
                _summarise_oversized_groups(rows, self.keys, aggregates),
                self.keys,
            )

        window = self._window()
        window_columns = {
            name: _window_function(agg).over(window) for name, agg in aggregates.items()
        }
        return self.transform(
            lambda rows: rows.withColumns(window_columns), join_aggregates
        )

    def with_running_totals(self, order: Order, counts: Sequence[str]) -> "Grouped":
        """Add ``running_<c>`` (inclusive cumulative sum) and ``total_<c>`` for each count column."""
        window = self._window()
        running_window = window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_columns = {
            f"running_{name}": F.sum(name).over(running_window) for name in counts
        }
        window_columns |= {f"total_{name}": F.sum(name).over(window) for name in counts}
        return self.transform(
            lambda rows: rows.withColumns(window_columns),
            lambda rows: slicing.running_totals(rows, self.keys, order, counts),
        )

    def with_row_number(self, name: str, order: Order) -> "Grouped":
        """Add a 1-based row number within each group."""

        def number_oversized_rows(rows: DataFrame) -> DataFrame:
            with_ones = rows.withColumn("one", F.lit(1))
            numbered = slicing.running_totals(with_ones, self.keys, order, ["one"])
            return numbered.select(
                *rows.columns, F.col("running_one").cast("int").alias(name)
            )

        row_number = F.row_number().over(self._window().orderBy(*order))
        return self.transform(
            lambda rows: rows.withColumn(name, row_number), number_oversized_rows
        )

    def with_shared_rank(
        self, name: str, column: str, descending: bool = False
    ) -> "Grouped":
        """Rank each group's rows by a column. Ties share the lowest rank and leave a gap."""
        order = [F.desc(column) if descending else F.asc(column)]

        def rank_oversized_rows(rows: DataFrame) -> DataFrame:
            value_counts = rows.groupBy(*self.keys, column).count()
            ranks = slicing.running_totals(
                value_counts, self.keys, order, ["count"]
            ).select(
                *self.keys, column, F.expr("int(running_count - count + 1)").alias(name)
            )
            return lookup_join(rows, ranks, [*self.keys, column], "inner")

        rank = F.rank().over(self._window().orderBy(*order))
        return self.transform(
            lambda rows: rows.withColumn(name, rank), rank_oversized_rows
        )

    def summarise(self, aggregates: Mapping[str, Figure]) -> DataFrame:
        """Return one row per group with its keys and the named aggregates."""
        summaries = self.transform(
            lambda rows: _summarise_small_groups(rows, self.keys, aggregates),
            lambda rows: _summarise_oversized_groups(rows, self.keys, aggregates),
        )
        return summaries.rows()

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)


def _matches_key(key: Row) -> Column:
    return reduce(
        and_, (F.col(name).eqNullSafe(value) for name, value in key.asDict().items())
    )


def _broadcast_if_small(per_group: DataFrame) -> DataFrame:
    """Add a broadcast hint if the per-group DataFrame has at most ``MAX_BROADCAST_ROWS`` rows."""
    return (
        F.broadcast(per_group) if per_group.count() <= MAX_BROADCAST_ROWS else per_group
    )


def _window_function(agg: str | OrderStatistic) -> Column:
    match agg:
        case str(sql):
            return F.expr(sql)
        case OrderStatistic(column, fraction, offset=0):
            return F.expr(f"percentile(`{column}`, {fraction!r}D)")
    raise ValueError(f"{agg} is available in summaries only")


def _summarise_small_groups(
    rows: DataFrame, keys: list[str], aggregates: Mapping[str, Figure]
) -> DataFrame:
    """Aggregate groups that are small enough to safely collect their values into arrays."""
    agg_exprs, select_exprs = {}, []
    for name, agg in aggregates.items():
        select_expr = name
        match agg:
            case OrderStatistic(column):
                values = f"_sorted_{column}"
                agg_exprs[values] = f"sort_array(collect_list({column}))"
                position = agg.position_sql(f"size({values})")
                lower, upper = (
                    f"get({values}, int({f}({position})))" for f in ("floor", "ceil")
                )
                select_expr = (
                    f"{slicing.interpolation_sql(position, lower, upper)} AS {name}"
                )
            case DistinctCount(column):
                agg_exprs[name] = f"bigint(size(collect_set({column})))"
            case _:
                agg_exprs[name] = agg
        select_exprs.append(select_expr)
    return aggregate(rows, keys, agg_exprs).selectExpr(*keys, *select_exprs)


def _summarise_oversized_groups(
    rows: DataFrame, keys: list[str], aggregates: Mapping[str, Figure]
) -> DataFrame:
    agg_exprs, order_stats = {}, {}
    for name, agg in aggregates.items():
        match agg:
            case OrderStatistic():
                order_stats[name] = agg
            case DistinctCount(column):
                agg_exprs[name] = f"count(DISTINCT {column})"
            case _:
                agg_exprs[name] = agg
    parts = [aggregate(rows, keys, agg_exprs)] if agg_exprs else []
    if order_stats:
        parts.append(slicing.order_statistics(rows, keys, order_stats))
    summary = reduce(lambda left, right: lookup_join(left, right, keys, "inner"), parts)
    return summary.select(*keys, *aggregates)
