"""Minimum-cost repair of conversation role sequences using dynamic programming.

A valid conversation has an optional system message followed by alternating user and assistant
messages, and ends with the assistant. In this state machine, the state is the role of the current
message. A turn can be merged into that message, relabelled, or preceded by an empty message.

A *cost table* holds the minimum cost of a run of consecutive turns for each pair of start and end
states. Tables compose like individual turns, so a long conversation can be solved in chunks.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
REQUIRED_CLOSING_ROLES = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}

CostTable = list[list[float]]


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. ``label`` applies when a role is null or unknown."""

    label: float = 1.0
    merge: float = 2.0
    insert: float = 3.0
    relabel: float = 6.0


class Segment(NamedTuple):
    """A turn or an inserted message. ``source`` is the turn's index within its chunk."""

    role: str
    source: int | None = None
    merged: bool = False
    relabelled: bool = False


class RoleRepair:
    def __init__(self, costs: RepairCosts) -> None:
        self._costs = costs
        self._turn_tables = {
            input_role: [
                [self._step(state, role, input_role)[0] for role in STATES]
                for state in STATES
            ]
            for input_role in (None, *ROLE_NAMES)
        }

    def cost_table(self, roles: list[int | None]) -> CostTable:
        return self.chained([self._turn_tables[input_role] for input_role in roles])

    def chained(self, tables: list[CostTable]) -> CostTable:
        return [_min_cost_paths(start_state, tables)[0] for start_state in STATES]

    def border_states(
        self,
        tables: list[CostTable],
        start_state: int = START,
        end_state: int | None = None,
    ) -> list[int]:
        """Return the state at each table boundary on the minimum-cost path to ``end_state``.

        If ``end_state`` is None, use the cheapest path that can be completed to a valid ending.
        """
        costs, backpointers = _min_cost_paths(start_state, tables)
        if end_state is None:
            closing_costs = {
                state: len(roles) * self._costs.insert
                for state, roles in REQUIRED_CLOSING_ROLES.items()
            }
            end_state = min(
                closing_costs, key=lambda state: costs[state] + closing_costs[state]
            )
        states = [end_state]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[::-1]

    def segments(
        self, roles: list[int | None], start_state: int, end_state: int, is_last: bool
    ) -> list[Segment]:
        """Repair the turns between two states, appending required closing roles if ``is_last``."""
        states = self.border_states(
            [self._turn_tables[input_role] for input_role in roles],
            start_state,
            end_state,
        )
        segments = []
        for turn_index, (input_role, state, role) in enumerate(
            zip(roles, states, states[1:])
        ):
            _, merged, inserted_roles = self._step(state, role, input_role)
            segments += [Segment(ROLE_NAMES[inserted]) for inserted in inserted_roles]
            segments.append(
                Segment(ROLE_NAMES[role], turn_index, merged, role != input_role)
            )
        if is_last:
            segments += [
                Segment(ROLE_NAMES[inserted])
                for inserted in REQUIRED_CLOSING_ROLES[end_state]
            ]
        return segments

    def _step(
        self, state: int, role: int, input_role: int | None
    ) -> tuple[float, bool, tuple]:
        """Return ``(cost, merged, inserted_roles)`` for the cheapest transition to ``role``."""
        candidates = [(math.inf, False, ())]
        if role in ALLOWED_TRANSITIONS[state]:
            candidates.append((0.0, False, ()))
        if role == state != START:
            candidates.append((self._costs.merge, True, ()))
        intermediate_roles = (
            inserted
            for inserted in ALLOWED_TRANSITIONS[state]
            if role in ALLOWED_TRANSITIONS[inserted]
        )
        candidates += [
            (self._costs.insert, False, (inserted,)) for inserted in intermediate_roles
        ]
        cost, merged, inserted_roles = min(candidates)
        if role != input_role:
            cost += self._costs.label if input_role is None else self._costs.relabel
        return cost, merged, inserted_roles


def _min_cost_paths(
    start_state: int, tables: Iterable[CostTable]
) -> tuple[list[float], list[tuple]]:
    """Return the minimum cost of reaching each state and the backpointers for each step."""
    costs, backpointers = [
        0.0 if state == start_state else math.inf for state in STATES
    ], []
    for table in tables:
        best = [
            min((costs[prev] + table[prev][state], prev) for prev in STATES)
            for state in STATES
        ]
        costs, predecessors = zip(*best)
        backpointers.append(predecessors)
    return list(costs), backpointers
