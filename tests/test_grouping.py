"""Compare grouped aggregates with plain Python when no, one or all groups are oversized."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from chicane.operators import grouping, slicing
from chicane.operators.frames import lookup_join
from chicane.operators.grouping import DistinctCount, group_rows, nth_smallest, quantile
from tests.support import assert_row_contains, create_df, values

rng = random.Random(3)
KEYS = (
    ["hot"] * 300
    + [None] * 40
    + ["tied"] * 40
    + ["blank"] * 5
    + ["pair"] * 2
    + ["single"]
)
ROWS = [
    (row_id, key, {"tied": 1.0, "blank": None}.get(key, rng.choice([None, *range(60)])))
    for row_id, key in enumerate(rng.sample(KEYS, len(KEYS)))
]
GROUPS = defaultdict(list)
for row_id, key, value in ROWS:
    GROUPS[key] += [] if value is None else [(value, row_id)]


@pytest.fixture
def rows(spark):
    return create_df(spark, "id int, key string, value double", ROWS)


@pytest.fixture(
    params=[1_000, 100, 0], ids=["none oversized", "one oversized", "all oversized"]
)
def grouped(request, configure, rows):
    configure(grouping.MAX_GROUP_ROWS_SETTING, request.param)
    return group_rows(rows, ["key"])


def test_only_groups_over_row_limit_are_oversized(configure, rows):
    assert group_rows(rows, ["key"]).oversized is None
    configure(grouping.MAX_GROUP_ROWS_SETTING, 5)
    groups = group_rows(rows, ["key"])
    assert set(values(groups.oversized, "key")) == {"hot", "tied", None}
    assert values(groups.rows(), "id") == list(range(len(ROWS)))


def test_summary(grouped):
    aggregates = {
        "n": "count(value)",
        "p95": quantile("value", 0.95),
        "third": nth_smallest("value", 3),
        "middle_id": quantile("id", 0.5),
        "kinds": DistinctCount("value"),
    }
    summary = {row.key: row for row in grouped.summarise(aggregates).collect()}
    assert summary.keys() == GROUPS.keys()
    for key, pairs in GROUPS.items():
        group_values = sorted(value for value, _ in pairs)
        assert_row_contains(
            summary[key],
            n=len(group_values),
            p95=np.quantile(group_values, 0.95) if group_values else None,
            third=group_values[2] if len(group_values) > 2 else None,
            middle_id=np.median(
                [row_id for row_id, row_key, _ in ROWS if row_key == key]
            ),
            kinds=len(set(group_values)),
        )


def test_aggregates_and_quantiles_are_added_to_every_row(grouped):
    enriched = grouped.with_figures({"n": "count(value)", "q": quantile("value", 0.25)})
    expected = [
        (
            row_id,
            len(pairs),
            np.quantile([value for value, _ in pairs], 0.25) if pairs else None,
        )
        for row_id, key, _ in ROWS
        for pairs in [GROUPS[key]]
    ]
    assert values(enriched.rows(), "id", "n", "q") == expected


def test_ranks(grouped):
    ranked = (
        grouped.where("value IS NOT NULL")
        .with_shared_rank("shared", "value", descending=True)
        .with_row_number("strict", ["value", "id"])
    )
    expected = [
        (row_id, 1 + sum(other > value for other, _ in pairs), row_number)
        for pairs in GROUPS.values()
        for row_number, (value, row_id) in enumerate(sorted(pairs), start=1)
    ]
    assert values(ranked.rows(), "id", "shared", "strict") == sorted(expected)


def test_running_totals(grouped):
    totals = (
        grouped.where("value IS NOT NULL").with_running_totals(["id"], ["value"]).rows()
    )
    expected = [
        (row_id, running_total, sum(value for value, _ in pairs))
        for pairs in GROUPS.values()
        for (_, row_id), running_total in zip(
            pairs, accumulate(value for value, _ in pairs)
        )
    ]
    assert values(totals, "id", "running_value", "total_value") == sorted(expected)


@pytest.mark.parametrize("max_broadcast_rows", [2, 100])
def test_many_oversized_groups_fall_back_to_join(
    configure, monkeypatch, rows, max_broadcast_rows
):
    configure(grouping.MAX_GROUP_ROWS_SETTING, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(grouping, "MAX_FILTERED_GROUPS", 2)
    monkeypatch.setattr(grouping, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    with_counts = group_rows(rows, ["key"]).with_figures({"n": "count(*)"}).rows()
    assert dict(values(with_counts, "key", "n")) == Counter(KEYS)


def test_sliced_group_is_distributed_across_partitions(spark):
    single_group = spark.range(8_000).selectExpr("id", "'hot' AS key", "1 AS one")
    totals = slicing.running_totals(single_group, ["key"], ["id"], ["one"])
    partition_counts = (
        totals.where("running_one = id + 1").groupBy(F.spark_partition_id()).count()
    )
    sizes = values(partition_counts, "count")
    assert sum(sizes) == 8_000
    assert max(sizes) < 2_000


def test_lookup_join_handles_skew_without_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed = spark.range(0, 8_000, 1, 8).selectExpr(
        "id", "if(id % 4 = 0, id, -1) AS key"
    )
    joined = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "inner")
    sizes = Counter(
        row.task for row in joined.withColumn("task", F.spark_partition_id()).collect()
    )
    assert sizes.total() == 8_000
    assert max(sizes.values()) < 2_000


def test_top_k_and_latest_rows(rows):
    top_k = grouping.top_k_per_group(rows, ["key"], ["id"], 2, "place")
    assert Counter(values(top_k, "key")) == {
        key: min(n, 2) for key, n in Counter(KEYS).items()
    }
    latest = grouping.get_latest_rows(rows, ["key"], ["id"])
    assert dict(values(latest, "key", "id")) == {key: row_id for row_id, key, _ in ROWS}


@pytest.mark.parametrize(("n_copies", "max_broadcast"), [(1, 100), (1, 0), (2, 100)])
def test_latest_wide_rows_match_across_code_paths(
    spark, monkeypatch, n_copies, max_broadcast
):
    monkeypatch.setattr(grouping, "MAX_BROADCAST_VERSIONS", max_broadcast)
    latest_rows = [
        ("a", 2, 1),
        ("b", 1, 4),
        ("c", None, 5),
        ("d", None, 7),
        (None, 1, 8),
    ]
    stale_rows = [("a", 1, 2), ("b", 1, 3), ("d", None, 6), (None, None, 9)]
    df = create_df(
        spark, "path string, day int, id int", stale_rows + latest_rows * n_copies
    )
    latest = grouping.get_latest_wide_rows(df, ["path"], ["day", "id"])
    assert latest.columns == df.columns
    assert values(latest, "id") == [1, 4, 5, 7, 8]
