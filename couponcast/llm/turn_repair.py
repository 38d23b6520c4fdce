"""Minimum-cost repair of conversation role sequences, using dynamic programming over a state machine.

The state is the role of the previous message. Each turn either starts a new message or is merged into the previous
one, and may be relabelled or preceded by empty messages. Turns are never deleted.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

START_STATE = ""
# Valid next roles for each state.
ROLE_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
}
# Common aliases for the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

# Source state -> reachable target state -> cost.
TransitionCosts = Mapping[str, Mapping[str, int]]


class TurnEdit(NamedTuple):
    """The edit for one turn: empty messages to insert before it, its role, and whether to merge it with the last."""

    cost: int
    inserted: tuple[str, ...]
    role: str
    relabelled: bool
    merged: bool


@dataclass(frozen=True)
class TurnRules:
    """Valid role transitions, the required final role, and the cost of each edit.

    ``name_cost`` is the cost of assigning a role to a turn whose role is null or unknown.
    """

    follows: Mapping[str, Sequence[str]] = field(default_factory=ROLE_TRANSITIONS.copy)
    last_role: str = "assistant"
    merge_cost: int = 2
    insert_cost: int = 3
    relabel_cost: int = 5
    name_cost: int = 1

    def known_role(self, role: str | None) -> str | None:
        """Normalize case, whitespace and aliases to a canonical role. Return None if the role is unknown."""
        role = (role or START_STATE).strip().lower()
        role = role if role in self.follows else ROLE_ALIASES.get(role)
        return role if role and role in self.follows else None

    def ending(self, state: str) -> tuple[str, ...]:
        """Return the roles of the empty messages needed to reach a valid ending from ``state``."""
        return (
            ()
            if state == self.last_role
            else (*self._detours[state][self.last_role], self.last_role)
        )

    def crossing(self, roles: Sequence[str | None]) -> TransitionCosts:
        """Compute the minimum cost of repairing these turns for each pair of start and end states."""
        transitions = [self._steps[self.known_role(role)] for role in roles]
        return {start: _min_cost_paths(start, transitions)[0] for start in self.follows}

    def route(
        self,
        transitions: Iterable[TransitionCosts],
        start: str = START_STATE,
        goal: str | None = None,
    ) -> list[str]:
        """Return the states on the minimum-cost path from ``start`` to ``goal``, or to a valid ending if it is None.

        Ties are broken by state order in ``follows``, comparing from the last state backwards.
        """
        costs, backpointers = _min_cost_paths(start, transitions)
        if goal is None:
            end_states = (state for state in self.follows if state in costs)
            goal = min(
                end_states,
                key=lambda state: costs[state]
                + self.insert_cost * len(self.ending(state)),
            )
        states = [goal]
        for predecessors in reversed(backpointers):
            states.append(predecessors[states[-1]])
        return states[::-1]

    def repair(
        self,
        roles: Sequence[str | None],
        start: str = START_STATE,
        goal: str | None = None,
    ) -> list[TurnEdit]:
        """Return one edit per turn along the minimum-cost path found by ``route``."""
        normalized_roles = [self.known_role(role) for role in roles]
        states = self.route(
            (self._steps[role] for role in normalized_roles), start, goal
        )
        return [self._move(*step) for step in zip(states, normalized_roles, states[1:])]

    def _move(self, state: str, original: str | None, role: str) -> TurnEdit:
        role_cost = (
            0 if role == original else self.relabel_cost if original else self.name_cost
        )
        edits = (
            [TurnEdit(role_cost + self.merge_cost, (), role, role != original, True)]
            if role == state
            else []
        )
        if (inserted := self._detours[state].get(role)) is not None:
            edits.append(
                TurnEdit(
                    role_cost + self.insert_cost * len(inserted),
                    inserted,
                    role,
                    role != original,
                    False,
                )
            )
        return min(edits)

    @functools.cached_property
    def _steps(self) -> dict[str | None, TransitionCosts]:
        """Transition costs for a single turn, keyed by its original role."""
        roles = [role for role in self.follows if role != START_STATE]
        targets = {
            state: [role for role in roles if role in (state, *paths)]
            for state, paths in self._detours.items()
        }
        return {
            original: {
                state: {
                    role: self._move(state, original, role).cost
                    for role in targets[state]
                }
                for state in targets
            }
            for original in [None, *roles]
        }

    @functools.cached_property
    def _detours(self) -> dict[str, dict[str, tuple[str, ...]]]:
        """Intermediate roles on the shortest path from each state to each reachable role (breadth-first search)."""
        shortest_paths = {state: {} for state in self.follows}
        for state, paths in shortest_paths.items():
            queue = deque((role, ()) for role in self.follows[state])
            while queue:
                role, path = queue.popleft()
                if role not in paths:
                    paths[role] = path
                    queue.extend(
                        (next_role, (*path, role)) for next_role in self.follows[role]
                    )
        return shortest_paths


def _min_cost_paths(
    start: str, transitions: Iterable[TransitionCosts]
) -> tuple[dict[str, int], list[dict[str, str]]]:
    """Return the minimum cost of reaching each end state, and the backpointers for each step."""
    costs, backpointers = {start: 0}, []
    for transition in transitions:
        next_costs, predecessors = {}, {}
        for state in (state for state in transition if state in costs):
            for next_state, cost in transition[state].items():
                if (
                    next_state not in next_costs
                    or costs[state] + cost < next_costs[next_state]
                ):
                    next_costs[next_state], predecessors[next_state] = (
                        costs[state] + cost,
                        state,
                    )
        costs = next_costs
        backpointers.append(predecessors)
    return costs, backpointers
