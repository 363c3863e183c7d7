"""Exact running totals and order statistics for groups that are too large for one task.

Rows are range-partitioned by the sort order into slices, one per partition. Each slice is summed
independently, and only the subtotals at slice boundaries are exchanged between tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.operators.frames import aggregate, lookup_join
from chicane.runtime import checkpoint, get_shuffle_partitions

type Order = Sequence[Column | str]


@dataclass(frozen=True)
class OrderStatistic:
    """The value at position ``fraction * (n - 1) + offset`` of a column's n sorted non-null values.

    Positions are zero-based. Fractional positions are interpolated; those past the end yield null.
    """

    column: str
    fraction: float = 0.0
    offset: int = 0

    def position_sql(self, count_sql: str) -> str:
        return f"({self.fraction!r}D * ({count_sql} - 1) + {self.offset})"


def interpolation_sql(position: str, lower: str, upper: str) -> str:
    """Build SQL that linearly interpolates between the values at a position's floor and ceiling."""
    lower_weight = f"ceil({position}) - {position}"
    upper_weight = f"{position} - floor({position})"
    weighted_sum = f"({lower_weight}) * {lower} + ({upper_weight}) * {upper}"
    return f"if({lower} = {upper}, double({lower}), {weighted_sum})"


def running_totals(
    df: DataFrame, keys: Sequence[str], sort_order: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Add each count column's inclusive ``running_<c>`` and overall ``total_<c>`` per group."""
    n_slices = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled; checkpoint so both downstream branches see the same slices.
    partitioned_df = df.repartitionByRange(n_slices, *keys, *sort_order)
    sliced_df = checkpoint(partitioned_df.withColumn("_slice", F.spark_partition_id()))

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *keys,
            "_slice",
            F.count("*").over(group_window).alias("_n_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in count_cols
            ),
        )
        .where("_n_slices > 1")
        .drop("_n_slices")
    )

    # Only a slice's first and last groups can span slices, so we broadcast at most two rows each.
    repartitioned_df = sliced_df.repartitionById(n_slices, "_slice")
    joined_df = lookup_join(
        repartitioned_df, F.broadcast(offsets_df), [*keys, "_slice"], "left"
    )
    slice_window = Window.partitionBy("_slice", *keys)
    running_window = slice_window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_exprs = {}
    for name in count_cols:
        total_exprs[f"running_{name}"] = F.zeroifnull(f"_before_{name}") + F.sum(
            name
        ).over(running_window)
        total_exprs[f"total_{name}"] = F.coalesce(
            f"total_{name}", F.sum(name).over(slice_window)
        )
    return joined_df.withColumns(total_exprs).drop(
        "_slice", *(f"_before_{name}" for name in count_cols)
    )


def order_statistics(
    df: DataFrame, keys: Sequence[str], statistics: Mapping[str, OrderStatistic]
) -> DataFrame:
    """Compute one row of order statistics per group. Only distinct values are shuffled."""
    columns = sorted({statistic.column for statistic in statistics.values()})
    value_counts_df = (
        df.select(*keys, *(F.col(name).cast("double") for name in columns))
        .unpivot(list(keys), columns, "_column", "_value")
        .groupBy(*keys, "_column", "_value")
        .agg(F.count("_value").alias("count"))
    )
    cumulative_df = running_totals(
        value_counts_df, [*keys, "_column"], ["_value"], ["count"]
    )

    def build_statistic_sql(statistic: OrderStatistic) -> str:
        column_filter = f"_column = '{statistic.column}'"
        position = statistic.position_sql("total_count")
        lower, upper = (
            f"min(_value) FILTER (WHERE {column_filter} AND running_count > {round_func}({position}))"
            for round_func in ("floor", "ceil")
        )
        return interpolation_sql(
            f"max({position}) FILTER (WHERE {column_filter})", lower, upper
        )

    return aggregate(
        cumulative_df,
        keys,
        {
            name: build_statistic_sql(statistic)
            for name, statistic in statistics.items()
        },
    )
