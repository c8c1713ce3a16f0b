"""Test conversation repair against an exhaustive search of edit sequences. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from feedwright.llm.repair_grammar import EditCosts, RepairParser, best_start_symbol
from tests.llm.corpus import with_clashing_columns
from tests.support import get_executed_plan, create_df

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}


def reference_min_cost_edits(
    terminals: str, costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    """Return the minimum ``(cost, audit)`` by row-wise dynamic programming on the last role, without using spans."""

    def with_insertions(best: dict[str, tuple[int, str]]) -> dict[str, tuple[int, str]]:
        for _, prev_role in product(range(2), ROLE_TRANSITIONS):
            if prev_role in best:
                role = ROLE_TRANSITIONS[prev_role][-1]
                extended = (best[prev_role][0] + costs.insert, best[prev_role][1] + "I")
                best[role] = min(best.get(role, extended), extended)
        return best

    best = with_insertions({"": (0, "")})
    for terminal in terminals:
        candidates = defaultdict(list)
        for prev_role, (cost, audit) in best.items():
            candidates[prev_role].append((cost + costs.delete, audit + "D"))
            cost += costs.truncated * terminal.isupper()
            for role in ROLE_TRANSITIONS[prev_role] * (terminal != "x"):
                candidates[role] += [(cost, audit + "K")] * (role == terminal.lower())
                candidates[role] += [(cost + costs.rerole, audit + "R")] * (role != "s")
        best = with_insertions(
            {role: min(paths) for role, paths in candidates.items() if paths}
        )
    return min(best[""], best["a"])


def reference_repair(rows: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the report and repaired ``(role, text)`` messages for one conversation's ``(turn, role, text)`` rows."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[0] is not None,
            row[0],
            row[1],
            row[2][:64],
            hashlib.sha256(row[2].encode()).digest(),
        )

    rows, seen, defects = (
        sorted(
            ((turn, role or "", text or "") for turn, role, text in rows), key=sort_key
        ),
        set(),
        [],
    )
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        defects.append(
            "b"
            if not last_char
            else "d" if (role, text) in seen else "" if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    role_codes = [
        role[:1] if role[:1] in ("s", "u", "a") else "o" for _, role, _ in rows
    ]
    cost, audit = reference_min_cost_edits(
        "".join(
            {"": c, "t": c.upper()}.get(d, "x") for c, d in zip(role_codes, defects)
        )
    )
    remaining, messages = iter(rows), []
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(remaining)
        expected_role = (
            "assistant" if messages and messages[-1][0].startswith("u") else "user"
        )
        messages += [(role if edit == "K" else expected_role, text)] * (edit != "D")
    turns = {turn for turn, _, _ in rows} - {None}
    n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_illegal_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(role_codes)
    )
    return (
        n_gaps,
        *map(defects.count, "bdt"),
        n_illegal_transitions,
        cost,
        audit,
    ), messages


def parse_min_cost_edits(terminals: str, parser: RepairParser) -> tuple[int, str]:
    cell = parser.parse(terminals)
    return cell[best_start_symbol(cell)]


def test_parser_finds_min_cost_edit_sequence():
    def compute_cost(audit: str, terminals: str) -> float:
        n_turns = len(audit.replace("D", ""))
        roles = iter("s" * (n_turns % 2) + "ua" * (n_turns // 2))
        remaining = iter(terminals)
        cost = 0
        for edit in audit:
            terminal = next(remaining) if edit != "I" else ""
            role = next(roles) if edit != "D" else ""
            if role and (
                n_turns == 1
                or terminal == "x"
                or (role != terminal.lower() if edit == "K" else role == "s")
            ):
                return float("inf")
            cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (
                terminal.isupper() and edit != "D"
            )
        return cost

    parser = RepairParser()
    for n_rows in range(4):
        audits = [
            "".join(edits)
            for n in range(n_rows, n_rows + 4)
            for edits in product("DIKR", repeat=n)
        ]
        audits = [audit for audit in audits if len(audit.replace("I", "")) == n_rows]
        for terminals in map("".join, product("suaoUAx", repeat=n_rows)):
            assert parse_min_cost_edits(terminals, parser) == min(
                (compute_cost(audit, terminals), audit) for audit in audits
            )


EDIT_COSTS_STRATEGY = st.just(EditCosts()) | st.builds(
    EditCosts, *(st.integers(min_cost, 4) for min_cost in (0, 0, 1, 0))
)


@settings(deadline=None, max_examples=300)
@given(st.text("suaoSUAOx", max_size=40), st.integers(1, 14), EDIT_COSTS_STRATEGY)
def test_repair_is_independent_of_chart_size(terminals, chart_rows, costs):
    assert parse_min_cost_edits(
        terminals, RepairParser(costs, chart_rows)
    ) == reference_min_cost_edits(terminals, costs)


def generate_edge_case_conversations(n_conversations: int = 150) -> list[tuple]:
    rng, rows = random.Random(5), []
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \n\x0b",
        "Hi.",
        "Hi",
        "ok!\t\n",
        "Why? ",
        "\U0001f600?",
        "x" * 70 + "1.",
        "x" * 9_000 + ".",
    ]
    for conv_id in range(n_conversations):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 30])):
            text = rng.choice(texts) if rng.random() < 0.4 else f"Line {turn}."
            row = (
                conv_id,
                rng.choice([turn, turn, turn, 2 * turn - 3, None]),
                rng.choice(roles),
                text,
            )
            rows += [row] * rng.choice([1] * 12 + [2, 7])
    return rows


@pytest.mark.parametrize("section_rows", [1_024, 3])
def test_edge_case_repairs_match_reference_across_section_sizes(
    spark, as_if_large, section_rows
):
    rows = generate_edge_case_conversations()
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    turns_df = with_clashing_columns(
        create_df(spark, TURNS_SCHEMA, [*rows, (None, 0, "user", "Hi.")]),
        "facts",
        "place",
        "cost",
    )
    sections_df = repair_conversations(turns_df, section_rows=section_rows)
    reports = {row[0]: row[1:] for row in repair_report(sections_df).collect()}
    messages = defaultdict(list)
    for row in sorted(repaired_turns(sections_df).collect()):
        assert row.turn == len(messages[row.conv_id])
        messages[row.conv_id].append((row.role, row.text))
    assert {key: (report, messages[key]) for key, report in reports.items()} == {
        key: reference_repair(conv_rows) for key, conv_rows in conversations.items()
    }
    assert all(
        re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns))
        for turns in messages.values()
    )


def test_repairs_example_conversation_with_one_shuffle(spark):
    rows = [
        (1, 0, "assistant", "Hello."),
        (1, 1, "user", " "),
        (1, 4, "user", "And"),
        (1, 5, "user", "Yes."),
    ]
    sections_df = repair_conversations(create_df(spark, TURNS_SCHEMA, rows))
    assert repair_report(sections_df).collect() == [(1, 2, 1, 0, 1, 2, 8, "IKDKR")]
    assert [row[1:] for row in sorted(repaired_turns(sections_df).collect())] == [
        (0, "user", "", "I", None),
        (1, "assistant", "Hello.", "K", 0),
        (2, "user", "And", "K", 4),
        (3, "assistant", "Yes.", "R", 5),
    ]
    assert get_executed_plan(sections_df).count("Exchange") == 1


def test_splits_large_conversation_with_many_duplicates_into_bounded_sections(spark):
    turns_df = spark.range(6_000).selectExpr(
        "7 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    sections_df = repair_conversations(
        turns_df.unionAll(turns_df.selectExpr("7", "0", "'user'", "'0.'")),
        section_rows=500,
    )
    assert sections_df.agg(F.count("*"), F.max(F.length("audit"))).first() == (24, 500)
    assert repair_report(sections_df).first()[-2:] == (
        18_000,
        "K" + "D" * 6_000 + "K" * 5_999,
    )


def test_merges_sections_of_long_malformed_conversation_over_multiple_levels(spark):
    rng = random.Random(9)
    roles = ["user", "assistant"] * 5 + ["system", "tool"]
    rows = [
        (turn, rng.choice(roles), rng.choice([f"{turn}.", f"{turn}.", str(turn), " "]))
        for turn in range(1_500)
    ]
    sections_df = repair_conversations(
        create_df(spark, TURNS_SCHEMA, [(3, *row) for row in rows]), section_rows=7
    )
    report, messages = reference_repair(rows)
    assert repair_report(sections_df).collect() == [(3, *report)]
    assert sorted(row[1:4] for row in repaired_turns(sections_df).collect()) == [
        (turn, *message) for turn, message in enumerate(messages)
    ]


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert repair_report(
        repair_conversations(create_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
