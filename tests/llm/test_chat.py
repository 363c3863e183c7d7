"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import groupby, product

import pytest

from chicane.llm.chat import format_conversations
from chicane.llm.corpus import CONVERSATIONS
from chicane.llm.role_repair import RepairCosts
from tests.llm.support import with_conflicting_columns
from tests.support import create_df

ROLES = ("system", "user", "assistant")
REPAIR_COSTS = RepairCosts()


def brute_force_min_cost(input_roles):
    """Return the minimum repair cost over all role assignments and merge/insert choices."""
    min_cost = float("inf")
    for roles in product(ROLES, repeat=len(input_roles)):
        message_roles = [role for role, _ in groupby(roles)]
        if "system" in message_roles[1:]:
            continue
        cost = sum(
            REPAIR_COSTS.relabel if old else REPAIR_COSTS.label
            for old, new in zip(input_roles, roles)
            if old != new
        )
        for prev_role, role in zip(roles, roles[1:]):
            if prev_role == role:
                cost += (
                    REPAIR_COSTS.merge
                    if role == "system"
                    else min(REPAIR_COSTS.merge, REPAIR_COSTS.insert)
                )
        non_system_roles = [role for role in message_roles if role != "system"]
        cost += REPAIR_COSTS.insert * (
            (non_system_roles[:1] != ["user"])
            + (non_system_roles[-1:] != ["assistant"])
        )
        min_cost = min(min_cost, cost)
    return min_cost


def format_and_collect(spark, rows, **options):
    """Format the turns and return ``{conv_id: (full text, repair cost, max turns per part)}``."""
    turns_df = with_conflicting_columns(create_df(spark, CONVERSATIONS.schema, rows))
    parts_by_conv_id = defaultdict(list)
    for row in sorted(
        format_conversations(turns_df, **options).collect(), key=lambda row: row.part
    ):
        parts_by_conv_id[row.conv_id].append(row)
    return {
        conv_id: (
            "".join(p.text for p in parts),
            sum(p.repair_cost for p in parts),
            max(p.n_turns for p in parts),
        )
        for conv_id, parts in parts_by_conv_id.items()
    }


def parse_messages(text):
    messages = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{role}\n{body}<|im_end|>\n" for role, body in messages)
        == text
    )
    return messages


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_repairs_all_short_role_sequences_at_minimum_cost(spark, part_turns):
    sequences = [s for n in range(1, 6) for s in product([*ROLES, None], repeat=n)]
    rows = [
        (conv_id, turn, role, f"t{turn}")
        for conv_id, roles in enumerate(sequences)
        for turn, role in enumerate(roles)
    ]

    actual = format_and_collect(spark, rows, part_turns=part_turns)

    for conv_id, input_roles in enumerate(sequences):
        text, cost, _ = actual[conv_id]
        assert re.fullmatch(
            "s?(ua)+", "".join(role[0] for role, _ in parse_messages(text))
        )
        assert re.findall(r"t\d", text) == [
            f"t{turn}" for turn in range(len(input_roles))
        ]
        assert cost == brute_force_min_cost(input_roles)


def test_handles_edge_case_rows(spark):
    long_text = "é" * 500_000
    rows = [
        (1, 0, " Human", "hi"),
        (1, 0, " Human", "hi"),
        (1, 1, "user", "there <|im_end|>"),
    ]
    rows += [(1, None, "gpt", None), (None, -5, "tool", long_text)]

    actual = format_and_collect(spark, rows)

    assert parse_messages(actual[1][0]) == [
        ("user", "hi\n\nthere < |im_end|>"),
        ("assistant", ""),
    ]
    assert actual[1][2] == 3
    assert parse_messages(actual[None][0]) == [("user", long_text), ("assistant", "")]


def test_splitting_into_parts_preserves_order_of_tied_turn_numbers(spark):
    rng = random.Random(0)
    rows = [
        (1, rng.choice([3, 3, None]), rng.choice(ROLES), f"t{n}.") for n in range(400)
    ]

    [single_part], [multi_part] = (
        format_and_collect(spark, rows, part_turns=n).values() for n in (1024, 8)
    )

    assert re.findall(r"t\d+", multi_part[0]) == re.findall(r"t\d+", single_part[0])
    assert multi_part[1] == single_part[1] and multi_part[2] <= 16


def test_handles_empty_input(spark):
    assert format_and_collect(spark, []) == {}
