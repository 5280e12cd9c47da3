"""All conversations in this module are synthetic test data."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product, zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostmetrics.llm.conversations import edit_plans
from hostmetrics.llm.conversations.edit_plans import (
    EditCosts,
    TurnSymbol,
    resolve_boundary_states,
    find_min_cost_plan,
    compute_state_transitions,
)
from hostmetrics.llm.conversations.repair import (
    FAULTS,
    METRIC_COLUMNS,
    audit_repairs,
    repair_conversations,
)
from hostmetrics.session import SLICE_ROWS_CONF, configured
from tests.llm.corpora import collect_by_id, with_conflicting_columns
from tests.support import make_table, get_physical_plan, values

REPORT_COLUMNS = (*METRIC_COLUMNS, "audit", "repaired_sha256")
SYMBOLS = [
    TurnSymbol(*pair) for pair in product(["s", "u", "a", None], [None, "truncated"])
] + [TurnSymbol(None, "blank")]
COSTS_STRATEGY = st.builds(
    EditCosts,
    st.integers(0, 6),
    st.integers(0, 6),
    st.integers(1, 6),
    st.integers(0, 6),
)


def make_turns(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def find_cheapest_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find a valid repair of (role, text, fault) turns by uniform-cost search, breaking ties lexicographically."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        visited.add((position, initials[-1:]))
        edits = [("I", costs.insert, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in turns[position : position + 1]:
            edits.append(("D", costs.delete, []))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * bool(fault)
                edits += [
                    ("R", costs.rerole + penalty, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
                edits.append(("K", penalty, [(role, text)]))
        for edit, edit_cost, added in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + (edit != "I"),
                    (*repaired, *added),
                ),
            )


def brute_force_report(rows: list[tuple]) -> dict:
    conversations, report = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turn_numbers, classified = {
            turn for has_number, turn, *_ in turns if has_number
        }, []
        for *_, role, text in sorted(turns):
            stripped = re.sub(r"[ \x09-\x0d]", "", text)
            fault_flags = (
                not stripped,
                any(prev[:2] == (role, text) for prev in classified),
                not re.search(r"[.!?]\Z", stripped),
            )
            classified.append(
                (
                    role,
                    text,
                    next(
                        (fault for fault, flag in zip(FAULTS, fault_flags) if flag),
                        None,
                    ),
                )
            )
        cost, audit, repaired = find_cheapest_repair(classified)
        report[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(sum(turn[2] == fault for turn in classified) for fault in FAULTS),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(classified)
            ),
            cost,
            audit,
            sha256(
                "\n".join(f"{role}:{text}" for role, text in repaired).encode()
            ).hexdigest(),
        )
    return report


def make_malformed_turns() -> list[tuple]:
    rng = random.Random(0)
    roles = (
        ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", "User", "agent", "", None]
    )
    rows = []
    for conv_id in [*rng.choices(range(1, 120), k=600), *[0] * 300, *[None] * 60]:
        text = f"line {rng.randrange(150)}" + rng.choice(
            [".", ".", "?", "! \n", "", "…", ". "]
        )
        turn = rng.choice([None, *range(-2, 9 if conv_id else 400)])
        rows.append(
            (
                conv_id,
                turn,
                rng.choice(roles),
                rng.choice([text] * 12 + [None, "", " \t\v"]),
            )
        )
    rows += rows[::9] + [(0, 7, "user", "Again.")] * 100
    return [*rows, (500, 0, "user", "é" * 10**6), (500, 3, "user", "Ok.")]


@pytest.mark.parametrize("part_bytes", [2**22, 2000])
def test_reports_match_brute_force_for_any_chunk_size(spark, part_bytes):
    with configured(spark, {SLICE_ROWS_CONF: 100}):
        repairs = repair_conversations(
            make_turns(spark, make_malformed_turns()), part_bytes=part_bytes
        )
        assert collect_by_id(
            audit_repairs(repairs), *REPORT_COLUMNS
        ) == brute_force_report(make_malformed_turns())
    assert max(map(len, values(repairs, "audit"))) <= part_bytes // 100


def test_repairs_turns_with_single_shuffle(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 2, "user", " "),
        (1, 5, "user", "Why?"),
    ]
    repairs = repair_conversations(
        make_turns(spark, rows), EditCosts(rerole=9, delete=9, insert=1)
    )
    expected_turns = [
        rows[0][1:],
        (None, "user", ""),
        rows[1][1:],
        rows[3][1:],
        (None, "assistant", ""),
    ]
    assert values(repairs, "audit", "cost", "gaps", "turns") == [
        ("KIKDKI", 11, 2, expected_turns)
    ]
    assert (
        get_physical_plan(repairs).partition("Initial Plan")[0].count("Exchange") == 1
    )
    assert audit_repairs(repair_conversations(make_turns(spark, []))).count() == 0


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 9)), max_size=6),
    COSTS_STRATEGY,
    st.integers(1, 9),
)
def test_run_length_and_chunked_plans_match_reference_search(runs, costs, chunk_size):
    symbols = [symbol for symbol, length in runs for _ in range(length)]
    turns = [
        (symbol.initial or "other", str(index), symbol.fault)
        for index, symbol in enumerate(symbols)
    ]
    cost, audit, repaired = find_cheapest_repair(turns, costs)
    assert find_min_cost_plan(symbols, costs)[:2] == (audit, cost)
    assert (
        tuple(
            turn[1:]
            for turn in edit_plans.apply_edits(
                [(0, *turn[:2]) for turn in turns], audit
            )
        )
        == repaired
    )
    chunks = [
        symbols[start : start + chunk_size]
        for start in range(0, len(symbols), chunk_size)
    ]
    states = resolve_boundary_states(
        [compute_state_transitions(chunk, costs) for chunk in chunks], costs
    )
    plans = (
        find_min_cost_plan(chunk, costs, *boundaries)
        for chunk, boundaries in zip(chunks, zip_longest(states, states[1:]))
    )
    assert "".join(plan.audit for plan in plans) == audit


def test_long_run_is_planned_in_logarithmic_steps():
    edit_plans._reconstruct_plan.cache_clear()
    plan = find_min_cost_plan([TurnSymbol("u", None)] * 2_000_001, EditCosts())
    assert plan[:2] == ("D" + "KR" * 1_000_000, 1_000_002)
    assert edit_plans._reconstruct_plan.cache_info().misses < 200
