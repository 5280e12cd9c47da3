"""Repair faulty turns and make user and assistant alternate in each conversation, after at most one system turn.

A typical conversation is shuffled once and repaired in a single pass. An oversized one is split into parts of bounded
size. Each part is summarized by its transition costs between all pairs of states, these small summaries determine the
boundary states, and all parts are then repaired in parallel. The result doesn't depend on the split points.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby, pairwise, zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostmetrics.llm.batches import map_rows
from hostmetrics.llm.conversations import edit_plans
from hostmetrics.llm.conversations.edit_plans import START, EditCosts, TurnSymbol
from hostmetrics.operators.scans import SUM, running
from hostmetrics.operators.series import Series
from hostmetrics.sources.scratch import (
    broadcast_if_small,
    materialize_and_clean_shuffles,
)

PART_BYTES = 4 * 2**20
FAULTS = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_TURN_COLUMNS = ("turn", "role", "text")
_BYTES_PER_TURN = 100
_PARTS_PER_BATCH = 32
_WHITESPACE = " \t\n\v\f\r"
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_MAX_LONG = 2**63 - 1

_METRICS_SCHEMA = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
_TURNS_SCHEMA = "array<struct<turn long, role string, text string>>"
# Context for repairing a part independently: its index, the part count, its start and end state, and the previous turn.
_BOUNDARY_SCHEMA = (
    "struct<part long, parts long, first int, last int, turn long, role string>"
)
_SINGLE_PART_BOUNDARY = {"part": 0, "parts": 1, "first": START, "last": None}


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` with minimum-cost edits (see ``edit_plans``).

    Returns one row per conversation, or one for each ``part`` of its ``parts`` if it exceeds ``part_bytes``. Each row
    has the repaired ``turns``, the ``audit`` of edits with its ``cost``, and data quality counts: ``gaps`` (missing
    turn numbers), ``illegal`` (adjacent turns whose role initials are not su, ua or au), and turns whose first fault is
    ``blank`` (whitespace only), ``duplicate`` (role and text seen before) or ``truncated`` (not ending in ``.!?``).
    Blank and duplicate turns are always deleted. Cost ties are broken by the lexicographically smallest audit.

    Turns are ordered by number, nulls first, then by role and text, so a repeated row is a duplicate. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Long texts are compared and kept
    in full. Other columns are ignored, and empty input produces empty output.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            "no edit can cost less than nothing, and an insert must cost something"
        )
    string_columns = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    turns = _add_null_safe_key(
        turns.select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"), *string_columns
        )
    )
    sizes = turns.groupBy("conv_id").agg(F.sum(_size()).alias("size"))
    oversized_keys = _add_null_safe_key(
        materialize_and_clean_shuffles(sizes.where(F.col("size") > part_bytes))
    ).select("key")
    single_part_columns = {
        "part": F.lit(0).cast("long"),
        "came_before": F.lit(False),
        "border": F.lit(None).cast(_BOUNDARY_SCHEMA),
    }
    if oversized_keys.isEmpty():
        parts = turns.withColumns(single_part_columns)
    else:
        oversized_keys = broadcast_if_small(oversized_keys)
        split_turns = _add_boundary_states(
            _split_into_parts(
                turns.join(oversized_keys, "key", "left_semi"), part_bytes
            ),
            costs,
        )
        parts = (
            turns.join(oversized_keys, "key", "left_anti")
            .withColumns(single_part_columns)
            .unionByName(split_turns)
        )
    schema = f"conv_id long, part long, parts long, {_METRICS_SCHEMA}, audit string, turns {_TURNS_SCHEMA}"
    return map_rows(
        _repartition_and_sort(parts, "border"),
        partial(_repair_parts, costs),
        schema,
        _PARTS_PER_BATCH,
    )


def audit_repairs(repairs: DataFrame) -> DataFrame:
    """Return each conversation's metrics, full ``audit``, and the ``repaired_sha256`` of its ``role:text`` lines.

    The digest must be computed sequentially, so a long conversation's parts stream through one task in small batches.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn.role, turn.text)), "\n"
    )
    digest_or_lines = (
        F.when(F.col("parts") == 1, F.sha2(lines, 256))
        .otherwise(lines)
        .alias("repaired_sha256")
    )
    part_audits = materialize_and_clean_shuffles(
        repairs.select(
            "part", "parts", "conv_id", *METRIC_COLUMNS, "audit", digest_or_lines
        )
    )
    single_part = part_audits.where("parts = 1").drop("part", "parts")
    multi_part = (
        part_audits.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        map_rows(
            multi_part.select(single_part.columns),
            _merge_part_audits,
            single_part.schema.simpleString(),
            _PARTS_PER_BATCH,
        )
    )


def _add_null_safe_key(rows: DataFrame) -> DataFrame:
    """Add a null-safe join ``key`` by wrapping ``conv_id`` in a struct."""
    return rows.withColumn("key", F.struct("conv_id"))


def _size() -> Column:
    return (
        F.octet_length("text").cast("long") + F.octet_length("role") + _BYTES_PER_TURN
    )


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add an ascending ``part`` and a ``came_before`` flag for turns whose role and text occur in an earlier part."""
    with_row_ids = materialize_and_clean_shuffles(
        turns.withColumn("row", F.monotonically_increasing_id())
    )
    with_running_size = (
        Series.of(with_row_ids, ["conv_id"], [*_TURN_COLUMNS, "row"])
        .annotate(filled=running(SUM, _size()))
        .rows
    )
    content_hash = "unhex(sha2(concat(length(role), ':', role, text), 256)) AS content"
    with_parts = materialize_and_clean_shuffles(
        with_running_size.selectExpr(
            *turns.columns, f"filled div {part_bytes} AS part", content_hash
        )
    )
    part_hashes = with_parts.select("key", "content", "part").distinct()
    is_duplicate = (
        F.row_number().over(Window.partitionBy("key", "content").orderBy("part")) > 1
    )
    duplicates = part_hashes.withColumn("came_before", is_duplicate).where(
        "came_before"
    )
    return materialize_and_clean_shuffles(
        with_parts.join(
            duplicates.hint("shuffle_hash"), part_hashes.columns, "left"
        ).drop("content")
    )


def _add_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    schema = "conv_id long, part long, ways array<long>, turn long, role string"
    summaries = map_rows(
        _repartition_and_sort(parts), partial(_summarize_parts, costs), schema
    )
    sorted_summaries = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    boundaries = materialize_and_clean_shuffles(
        map_rows(
            sorted_summaries,
            partial(_resolve_boundaries, costs),
            f"conv_id long, part long, border {_BOUNDARY_SCHEMA}",
        )
    )
    return parts.join(
        _add_null_safe_key(boundaries).drop("conv_id").hint("shuffle_hash"),
        ["key", "part"],
    )


def _repartition_and_sort(parts: DataFrame, *extra_columns: str) -> DataFrame:
    rows = parts.select(
        "conv_id", "part", *_TURN_COLUMNS, "came_before", *extra_columns
    )
    return rows.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *_TURN_COLUMNS
    )


def _parts(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    return (list(part) for _, part in groupby(rows, key=lambda row: row[:2]))


def _encode_turns(part: Sequence[tuple]) -> list[TurnSymbol]:
    symbols, seen = [], set()
    for _, _, _, role, text, seen_in_earlier_part, *_ in part:
        last_char = text.rstrip(_WHITESPACE)[-1:]
        if not last_char:
            symbols.append(TurnSymbol(None, "blank"))
        elif seen_in_earlier_part or (role, text) in seen:
            symbols.append(TurnSymbol(None, "duplicate"))
        else:
            initial = role[0] if role.startswith(("s", "u", "a")) else None
            symbols.append(
                TurnSymbol(initial, None if last_char in ".!?" else "truncated")
            )
            seen.add((role, text))
    return symbols


def _summarize_parts(costs: EditCosts, rows: Iterator[tuple]) -> Iterator[tuple]:
    for part in _parts(rows):
        conv_id, part_id, turn, role, *_ = part[-1]
        yield conv_id, part_id, np.ravel(
            edit_plans.compute_state_transitions(_encode_turns(part), costs)
        ), turn, role[:1]


def _resolve_boundaries(
    costs: EditCosts, summaries: Iterator[tuple]
) -> Iterator[tuple]:
    for conv_id, parts in groupby(summaries, key=lambda summary: summary[0]):
        _, part_ids, part_transitions, turns, roles = zip(*parts)
        states = edit_plans.resolve_boundary_states(
            [transitions.reshape(-1, 3) for transitions in part_transitions], costs
        )
        boundaries = zip(
            zip_longest(states, states[1:]), [(None, None), *zip(turns, roles)]
        )
        for part_index, (boundary_states, previous_turn) in enumerate(boundaries):
            yield conv_id, part_ids[part_index], (
                part_index,
                len(part_ids),
                *boundary_states,
                *previous_turn,
            )


def _repair_parts(costs: EditCosts, rows: Iterator[tuple]) -> Iterator[tuple]:
    for part in _parts(rows):
        boundary, turns, symbols = (
            part[0][-1] or _SINGLE_PART_BOUNDARY,
            [row[2:5] for row in part],
            _encode_turns(part),
        )
        plan = edit_plans.find_min_cost_plan(
            symbols, costs, boundary["first"], boundary["last"]
        )
        adjacent_turns = list(
            pairwise(
                [(boundary["turn"], boundary["role"]), *turns]
                if boundary["part"]
                else turns
            )
        )
        gaps = sum(
            max(curr[0] - prev[0] - 1, 0)
            for prev, curr in adjacent_turns
            if prev[0] is not None
        )
        illegal = sum(
            (prev[1][:1], curr[1][:1]) not in _VALID_ROLE_TRANSITIONS
            for prev, curr in adjacent_turns
        )
        fault_counts = Counter(symbol.fault for symbol in symbols)
        metrics = (
            min(gaps, _MAX_LONG),
            *(fault_counts[name] for name in FAULTS),
            illegal,
            plan.cost,
        )
        repaired = list(edit_plans.apply_edits(turns, plan.audit, boundary["first"]))
        yield part[0][0], boundary["part"], boundary[
            "parts"
        ], *metrics, plan.audit, repaired


def _merge_part_audits(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, key=lambda part: part[0]):
        totals, audits, digest, separator = [0] * len(METRIC_COLUMNS), [], sha256(), b""
        for _, *metrics, audit, lines in conv_parts:
            totals = [
                min(total + metric, _MAX_LONG) for total, metric in zip(totals, metrics)
            ]
            audits.append(audit)
            if lines:
                digest.update(separator + lines.encode())
                separator = b"\n"
        yield conv_id, *totals, "".join(audits), digest.hexdigest()
