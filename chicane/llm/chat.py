"""Repair conversation roles at minimum cost and render the result with a chat template.

Long conversations are split into *parts*, and each part is reduced to a small cost table. The
tables are combined within each range partition and then across partitions. This determines the
state at every part boundary, so each part can be repaired independently. The result is optimal for
the whole conversation, without any task having to load all of it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chicane.llm.batches import limit_arrow_batch_size
from chicane.llm.corpus import MAX_LONG, whole_text
from chicane.llm.expressions import prefix_scan
from chicane.llm.role_repair import (
    ASSISTANT,
    SYSTEM,
    USER,
    RepairCosts,
    RoleRepair,
    Segment,
)
from chicane.llm.scratch import lasting_table, temporary_tables
from chicane.operators.frames import lookup_join
from chicane.runtime import get_shuffle_partitions

# Role names used in common chat datasets.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "gpt", "bot", "model"),
}

_COST_TABLE_TYPE = pa.list_(pa.list_(pa.float64()))
_STATES_TYPE = pa.list_(pa.int32())
_SEGMENTS_TYPE = pa.list_(
    pa.struct(zip(Segment._fields, [pa.string(), pa.int32(), pa.bool_(), pa.bool_()]))
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening`` + role + ``after_role`` + text + ``closing``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, a zero-based ``part``, ``n_parts``, the rendered ``text``, its
    ``segments``, the counts ``n_turns``, ``n_merged``, ``n_relabelled`` and ``n_inserted``, and
    ``repair_cost``. A conversation of up to ``part_turns`` rows forms a single part. In longer
    conversations, each part spans ``part_turns`` turn numbers, or fewer where they repeat.
    Concatenating the parts' text in order gives the full conversation.

    Null text is treated as empty, and null or unknown roles are assigned the lowest-cost role. Null
    turn numbers sort last, ties are broken by role and text hash, and identical rows are
    deduplicated. Rows with a null ``conv_id`` form one conversation. Template markers that appear
    in message text are escaped.
    """
    repair = RoleRepair(costs)
    keyed_turns = _assign_parts(limit_arrow_batch_size(turns), part_turns)
    part_states = _resolve_part_states(
        _group_into_parts(keyed_turns, "turn", "role", "tie"), repair
    )
    kwargs_sql = "turns.role AS roles, entry, goal, part = n_parts - 1 AS is_last"
    repaired = (
        _group_into_parts(keyed_turns, "turn", "role", "tie", "text")
        .join(part_states, "place")
        .withColumn(
            "segments", _apply_row_udf(repair.segments, _SEGMENTS_TYPE, kwargs_sql)
        )
    )
    return _render_parts(repaired, costs, template)


def _apply_row_udf(
    function: Callable, return_type: pa.DataType, kwargs_sql: str
) -> Column:
    """Apply a function to each row, passing aliased SQL expressions as keyword arguments."""

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return pa.array([function(**row) for row in batch.to_pylist()], return_type)

    return F.arrow_udf(apply_to_batch, from_arrow_type(return_type))(
        F.expr(f"struct({kwargs_sql})")
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``place``, the key that identifies each turn's part and orders it in its conversation."""
    role_name = F.lower(F.trim(F.col("role").cast("string")))
    role = F.coalesce(
        *(
            F.when(role_name.isin(*aliases), role)
            for role, aliases in ROLE_ALIASES.items()
        )
    )
    df = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(MAX_LONG)).alias("turn"),
        role.alias("role"),
        F.xxhash64(whole_text()).alias("tie"),
        whole_text().alias("text"),
    ).withColumn("block", F.expr(f"turn DIV {part_turns}"))

    long_conv_ids = (
        df.groupBy("conv_id").count().where(F.col("count") > part_turns).drop("count")
    )
    n_slices = F.ceil(F.count("*") / part_turns).alias("n_slices")
    blocks = df.groupBy("conv_id", "block").agg(n_slices)
    blocks = lasting_table(lookup_join(blocks, long_conv_ids, ["conv_id"], "left_semi"))
    # If duplicate turn numbers make a block too large, split it while preserving the sort order.
    hash_bucket = "shiftright(shiftright(tie, 32) * n_slices, 32)"
    slice_key = f"if(n_slices > 1, struct(turn, role, {hash_bucket} AS slice), NULL)"
    part_key = F.expr(
        f"struct(conv_id, if(n_slices > 0, block, NULL) AS block, {slice_key} AS within)"
    )
    return lookup_join(df, blocks, ["conv_id", "block"], "left").withColumn(
        "place", part_key
    )


def _group_into_parts(keyed_turns: DataFrame, *fields: str) -> DataFrame:
    return keyed_turns.groupBy("place").agg(_collect_sorted(*fields).alias("turns"))


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_set(F.struct(*fields)))


def _resolve_part_states(parts: DataFrame, repair: RoleRepair) -> DataFrame:
    """Compute ``part``, ``n_parts`` and the ``entry`` and ``goal`` states for each ``place``.

    A ``stretch`` groups a conversation's parts within one range partition, so each conversation
    has at most one per partition.
    """
    part_costs = _apply_row_udf(
        repair.cost_table, _COST_TABLE_TYPE, "turns.role AS roles"
    )
    range_costs = _apply_row_udf(
        repair.chained, _COST_TABLE_TYPE, "items.costs AS tables"
    )
    outer_states = _apply_row_udf(
        repair.border_states, _STATES_TYPE, "items.costs AS tables"
    )
    inner_states = _apply_row_udf(
        repair.border_states, _STATES_TYPE, "items.costs AS tables, entry, goal"
    )
    state_exprs = ["states[pos] AS entry", "states[pos + 1] AS goal"]
    with temporary_tables() as store:
        cost_tables = store(parts.select("place", part_costs.alias("costs")))
        part_ranges = store(
            cost_tables.repartitionByRange(
                get_shuffle_partitions(parts.sparkSession), "place"
            )
            .withColumn("range", F.spark_partition_id())
            .groupBy(F.struct("place.conv_id", "range").alias("stretch"))
            .agg(_collect_sorted("place", "costs").alias("items"))
        )
        range_boundaries = (
            part_ranges.select(
                "stretch", F.size("items").alias("n"), range_costs.alias("costs")
            )
            .groupBy("stretch.conv_id")
            .agg(_collect_sorted("stretch", "n", "costs").alias("items"))
            .withColumns(
                {"states": outer_states, "ends": prefix_scan(F.col("items.n"), add)}
            )
            .selectExpr(
                "states", "ends", "posexplode_outer(items.stretch) AS (pos, stretch)"
            )
            .selectExpr(
                "stretch",
                "ends[pos] AS end",
                "element_at(ends, -1) AS n_parts",
                *state_exprs,
            )
        )
        return lasting_table(
            part_ranges.join(range_boundaries, "stretch")
            .withColumns({"states": inner_states, "first": F.expr("end - size(items)")})
            .selectExpr("states", "first", "n_parts", "posexplode_outer(items.place)")
            .selectExpr("col AS place", "first + pos AS part", "n_parts", *state_exprs)
        )


def _render_parts(
    parts: DataFrame, costs: RepairCosts, template: ChatTemplate
) -> DataFrame:
    def with_text(segment: Column) -> Column:
        text = F.coalesce(F.get("turns", segment["source"])["text"], F.lit(""))
        return F.struct(
            segment["role"].alias("role"),
            text.alias("text"),
            segment["merged"].alias("merged"),
            segment["relabelled"].alias("relabelled"),
            segment["source"].isNull().alias("inserted"),
        )

    def render_segment(segment: Column, index: Column) -> Column:
        text = segment["text"]
        for marker in (template.opening.strip(), template.closing.strip()):
            if len(marker) > 1:
                text = F.replace(
                    text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")
                )
        closing = F.when((index == 0) & (F.col("part") == 0), "").otherwise(
            template.closing
        )
        prefix = F.concat(
            closing,
            F.lit(template.opening),
            segment["role"],
            F.lit(template.after_role),
        )
        return F.concat(
            F.when(segment["merged"], template.between_merged).otherwise(prefix), text
        )

    def count_segments(flag: str) -> Column:
        return F.size(F.filter("segments", lambda segment: segment[flag]))

    suffix = F.when(F.col("part") == F.col("n_parts") - 1, template.closing).otherwise(
        ""
    )
    n_missing_roles = F.size(F.filter("turns", lambda turn: turn["role"].isNull()))
    cost = (
        n_missing_roles * costs.label
        + (count_segments("relabelled") - n_missing_roles) * costs.relabel
        + count_segments("merged") * costs.merge
        + count_segments("inserted") * costs.insert
    )
    return parts.withColumn("segments", F.transform("segments", with_text)).select(
        F.col("place.conv_id").alias("conv_id"),
        "part",
        "n_parts",
        F.concat(
            F.array_join(F.transform("segments", render_segment), ""), suffix
        ).alias("text"),
        "segments",
        F.size("turns").alias("n_turns"),
        *(
            count_segments(flag).alias(f"n_{flag}")
            for flag in ("merged", "relabelled", "inserted")
        ),
        cost.cast("double").alias("repair_cost"),
    )
