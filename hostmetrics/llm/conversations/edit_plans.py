"""Minimum-cost edits that make a conversation match (system? (user assistant)+)?, by run-length dynamic programming.

The pattern is a four-state automaton. Each turn is encoded as a symbol, and each symbol has a matrix of state
transition costs. In the (min, +) semiring, a run of n equal symbols is the n-th power of that matrix, so the run is
processed with one cached power for each set bit of n. A backward pass computes the remaining costs, and a forward pass
expands each power into the lexicographically smallest edit sequence that achieves the minimum cost.

An audit string encodes each edit by its initial: Delete, Insert, Keep and Rerole.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import groupby
from math import inf
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the expected role, the state after a turn in that role, and the inserts needed for a valid ending.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_CLOSING_INSERTS = ("", "II", "I", "")

# Indexed by state: the minimum cost from a given position to the end, up to an additive constant.
_RemainingCosts = tuple[float, ...]


class EditCosts(NamedTuple):
    """The cost of each edit. Keeping a turn is free. ``truncated`` is added for a truncated turn that isn't deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class TurnSymbol(NamedTuple):
    """A turn's role initial (s, u or a, otherwise None) and its fault, if any."""

    initial: str | None
    fault: str | None


class EditPlan(NamedTuple):
    audit: str
    cost: int
    state: int


def find_min_cost_plan(
    symbols: Iterable[TurnSymbol],
    costs: EditCosts,
    start_state: int = START,
    end_state: int | None = None,
) -> EditPlan | None:
    """Return the minimum-cost plan to reach ``end_state`` (by default any valid ending), or None if unreachable."""
    runs = ((symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols))
    blocks = [
        (symbol, level)
        for symbol, length in runs
        for level in range(length.bit_length())
        if length >> level & 1
    ]
    remaining_costs = [
        (
            _closing_costs(costs)
            if end_state is None
            else tuple(0 if state == end_state else inf for state in STATES)
        )
    ]
    for block in reversed(blocks):
        remaining_costs.append(
            _propagate_costs_backward(costs, *block, remaining_costs[-1])
        )
    if remaining_costs.pop()[start_state] == inf:
        return None
    plans = [EditPlan("", 0, start_state)]
    for block in blocks:
        plans.append(
            _reconstruct_plan(costs, *block, plans[-1].state, remaining_costs.pop())
        )
    if end_state is None and (inserts := _CLOSING_INSERTS[plans[-1].state]):
        plans.append(EditPlan(inserts, len(inserts) * costs.insert, AFTER_ASSISTANT))
    return _concat_plans(plans)


def compute_state_transitions(
    symbols: Sequence[TurnSymbol], costs: EditCosts
) -> list[tuple[int, int, int]]:
    """Return (start state, end state, cost) for each feasible transition over a conversation part, sorted by audit."""
    plans = (
        (find_min_cost_plan(symbols, costs, start, end), start)
        for start in STATES
        for end in STATES
    )
    return [
        (start, plan.state, plan.cost)
        for plan, start in sorted(candidate for candidate in plans if candidate[0])
    ]


def resolve_boundary_states(
    part_transitions: Sequence[Sequence[tuple[int, int, int]]], costs: EditCosts
) -> list[int]:
    """Return each part's start state in the overall minimum-cost plan, given its ``compute_state_transitions``."""
    remaining_costs = [_closing_costs(costs)]
    for transitions in reversed(part_transitions[1:]):
        remaining_costs.append(
            [
                min(
                    cost + remaining_costs[-1][end]
                    for start, end, cost in transitions
                    if start == state
                )
                for state in STATES
            ]
        )
    states = [START]
    for transitions, remaining in zip(part_transitions[:-1], reversed(remaining_costs)):
        totals = {
            end: cost + remaining[end]
            for start, end, cost in transitions
            if start == states[-1]
        }
        states.append(min(totals, key=totals.get))
    return states


def apply_edits(
    turns: Iterable[tuple], audit: str, state: int = START
) -> Iterator[tuple]:
    """Apply the edits in ``audit`` to (number, role, text) turns. Inserted turns have no number and empty text."""
    turns = iter(turns)
    for edit in audit:
        number, role, text = (None, None, "") if edit == "I" else next(turns)
        if edit != "D":
            yield number, role if edit == "K" else _EXPECTED_ROLE[state], text
            state = (
                AFTER_SYSTEM
                if edit == "K" and role[0] == "s"
                else _STATE_AFTER_EXPECTED_ROLE[state]
            )


def _closing_costs(costs: EditCosts) -> _RemainingCosts:
    return tuple(len(inserts) * costs.insert for inserts in _CLOSING_INSERTS)


@cache
def _candidate_edits(
    costs: EditCosts, symbol: TurnSymbol, state: int
) -> list[EditPlan]:
    """Return all plans that consume one turn, sorted by audit. A third insert would only form a cycle."""
    candidates = []
    for inserts in ("", "I", "II"):
        base_cost = len(inserts) * costs.insert
        candidates.append(EditPlan(f"{inserts}D", base_cost + costs.delete, state))
        if symbol.fault in (None, "truncated"):
            base_cost += costs.truncated if symbol.fault else 0
            candidates.append(
                EditPlan(
                    f"{inserts}R",
                    base_cost + costs.rerole,
                    _STATE_AFTER_EXPECTED_ROLE[state],
                )
            )
            if symbol.initial == _EXPECTED_ROLE[state][0]:
                candidates.append(
                    EditPlan(
                        f"{inserts}K", base_cost, _STATE_AFTER_EXPECTED_ROLE[state]
                    )
                )
            elif (symbol.initial, state) == ("s", START):
                candidates.append(EditPlan("K", base_cost, AFTER_SYSTEM))
        state = _STATE_AFTER_EXPECTED_ROLE[state]
    return sorted(candidates)


@cache
def _cost_matrix_power(
    costs: EditCosts, symbol: TurnSymbol, level: int
) -> list[list[float]]:
    """Return the matrix of minimum state transition costs over 2 ** level turns with the same symbol."""
    if level == 0:
        rows = (_candidate_edits(costs, symbol, state) for state in STATES)
        return [
            [
                min((plan.cost for plan in row if plan.state == end), default=inf)
                for end in STATES
            ]
            for row in rows
        ]
    half_power = _cost_matrix_power(costs, symbol, level - 1)
    return [
        [min(row[via] + half_power[via][end] for via in STATES) for end in STATES]
        for row in half_power
    ]


@lru_cache(maxsize=2**16)
def _propagate_costs_backward(
    costs: EditCosts, symbol: TurnSymbol, level: int, ahead: _RemainingCosts
) -> _RemainingCosts:
    """Return normalized remaining costs. Only relative costs matter, and few occur, so most calls hit the cache."""
    totals = [
        min(row[end] + ahead[end] for end in STATES)
        for row in _cost_matrix_power(costs, symbol, level)
    ]
    return tuple(total - min(totals) for total in totals)


@lru_cache(maxsize=2**16)
def _reconstruct_plan(
    costs: EditCosts, symbol: TurnSymbol, level: int, state: int, ahead: _RemainingCosts
) -> EditPlan:
    if level == 0:
        return min(
            _candidate_edits(costs, symbol, state),
            key=lambda plan: plan.cost + ahead[plan.state],
        )
    first_half = _reconstruct_plan(
        costs,
        symbol,
        level - 1,
        state,
        _propagate_costs_backward(costs, symbol, level - 1, ahead),
    )
    return _concat_plans(
        [
            first_half,
            _reconstruct_plan(costs, symbol, level - 1, first_half.state, ahead),
        ]
    )


def _concat_plans(plans: Sequence[EditPlan]) -> EditPlan:
    audits, costs, states = zip(*plans)
    return EditPlan("".join(audits), sum(costs), states[-1])
