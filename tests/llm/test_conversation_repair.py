"""Test streaming conversation repair against a brute-force edit search. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import compress, pairwise, product

import pytest

from crawlprep.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    apply_conversation_repairs,
)
from crawlprep.llm.turn_alignment import TurnAligner, EditCosts, SpillingStack
from tests.helpers import create_df, get_physical_plan, collect_tuples
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = "user", "assistant"
FAULTS = "blank", "duplicate", "truncated"


def find_min_cost_edits(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find the cheapest edits that give the (role, text, fault) turns a valid role sequence.

    Uses uniform-cost search, breaking ties by the lexicographically smallest audit string.
    """
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_consumed, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (n_consumed, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((n_consumed, initials[-1:]))
        if n_consumed == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        transitions = [(costs.insert, "I", 0, ((role, ""),)) for role in ROLES]
        for role, text, fault in turns[n_consumed : n_consumed + 1]:
            transitions.append((costs.delete, "D", 1, ()))
            if fault in (None, "truncated"):
                penalty = costs.truncated * (fault == "truncated")
                transitions.append((penalty, "K", 1, ((role, text),)))
                transitions += [
                    (penalty + costs.rerole, "R", 1, ((new_role, text),))
                    for new_role in ROLES
                ]
        for edit_cost, edit, step, new_turns in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    n_consumed + step,
                    repaired + new_turns,
                ),
            )


def reference_repairs(rows: list[tuple]) -> dict[int | None, tuple[tuple, tuple]]:
    """Return the expected report row and repaired turns for each conversation ID."""
    conversations, repairs = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
            fault_flags = (
                not stripped,
                (role, text) in seen,
                not stripped.endswith((".", "!", "?")),
            )
            turns.append((role, text, next(compress(FAULTS, fault_flags), None)))
            seen.add((role, text))
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [sum(turn[2] == fault for turn in turns) for fault in FAULTS]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired = find_min_cost_edits(turns)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        repairs[conv_id] = (
            conv_id,
            gaps,
            *fault_counts,
            n_invalid_transitions,
            cost,
            audit,
            digest,
        ), repaired
    return repairs


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 3, 1, 0), EditCosts(1, 1, 1, 1)], ids=str
)
def test_aligner_matches_brute_force_on_all_short_conversations(tmp_path, costs):
    aligner = TurnAligner(costs, tmp_path.as_uri(), 1_000)
    turn_variants = [*product("suax", [""], [None, "truncated"]), ("u", "", "blank")]
    for turns in (
        turns for length in range(5) for turns in product(turn_variants, repeat=length)
    ):
        for role, _, fault in turns:
            aligner.add(role, fault == "blank", fault == "truncated")
        assert "".join(aligner.finish()) == find_min_cost_edits(turns, costs)[1]


def test_spilling_stack_keeps_one_page_in_memory_and_deletes_spill_files(tmp_path):
    stack = SpillingStack(tmp_path.as_uri(), page_size=4)
    for value in range(18):
        stack.push(value)
    assert [page.stat().st_size for page in tmp_path.iterdir()] == [8] * 4
    assert list(stack.pop_all()) == list(reversed(range(18))) and not list(
        tmp_path.iterdir()
    )


def make_edge_case_conversations() -> list[tuple]:
    rng = random.Random(4)
    roles = [*ROLES * 4, "system", "system", "tool", "User", "unknown", "", None]
    texts = [
        None,
        "",
        " \t\n",
        "Yes.",
        "Yes.",
        "Why? \r\n",
        "cut off",
        "é😀!",
        "\xa0",
        "end.\x1c",
    ]

    def make_turn(conv_id, turn) -> tuple:
        text = rng.choice(texts) if rng.random() < 0.3 else f"Turn {rng.random()}."
        return conv_id, turn, rng.choice(roles), text

    conv_ids = [None, 2**62 + 1, 2**62 + 2, -1, *range(150)]
    turn_numbers = [None, 2**62 + 1, *range(-2, 9)]
    rows = [
        make_turn(rng.choice(conv_ids), rng.choice(turn_numbers)) for _ in range(900)
    ]
    long_conversation = [make_turn(7_000, turn) for turn in range(500)]
    return (
        rows
        + rows[::9]
        + long_conversation
        + [(8_000, 1, "assistant", "long " * 2_000_000 + "end.")]
    )


def test_repairs_match_reference_across_arrow_batches_and_spilled_pages(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = make_edge_case_conversations()
    expected = reference_repairs(rows)
    turns_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "fault", "tie", "last", "cost"
    )
    report_df = build_repair_report(turns_df, page_turns=16)
    assert get_physical_plan(report_df).count("Exchange") == 1
    assert sorted(collect_tuples(report_df), key=str) == sorted(
        (report_row for report_row, _ in expected.values()), key=str
    )

    edits = defaultdict(str)
    repaired_turns = defaultdict(tuple)
    result_df = repair_conversations(turns_df.repartition(3), page_turns=16).orderBy(
        "step"
    )
    for conv_id, step, edit, turn, fault, role, text in collect_tuples(result_df):
        assert step == len(edits[conv_id]) and (edit != "I" or turn is fault is None)
        edits[conv_id] += edit
        repaired_turns[conv_id] += ((role, text),) * (edit != "D")
    assert all(
        (edits[i], repaired_turns[i]) == (report_row[-2], expected_turns)
        for i, (report_row, expected_turns) in expected.items()
    )


def test_repaired_turns_are_numbered_consecutively_and_reference_source_turn(spark):
    rows = make_edge_case_conversations()
    repaired_turns = defaultdict(tuple)
    source_turns = {(conv_id, turn, text) for conv_id, turn, _, text in rows}
    result_rows = sorted(
        collect_tuples(apply_conversation_repairs(create_df(spark, rows, SCHEMA))),
        key=lambda row: row[1],
    )
    for (
        conv_id,
        turn,
        role,
        text,
        source_turn,
        is_inserted,
        is_truncated,
    ) in result_rows:
        assert turn == len(repaired_turns[conv_id]) and is_inserted == (text == "")
        assert (
            source_turn is None
            if is_inserted
            else (conv_id, source_turn, text) in source_turns
        )
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        assert is_truncated == (last_char not in ("", ".", "!", "?"))
        repaired_turns[conv_id] += ((role, text),)
    assert repaired_turns == {
        conv_id: turns
        for conv_id, (_, turns) in reference_repairs(rows).items()
        if turns
    }


def test_report_preserves_id_type_and_caps_gaps_at_max_long(spark):
    rows = [("é", -(2**63), "user", "Hi."), ("é", 2**63 - 1, "assistant", "Hello.")]
    turns_df = create_df(spark, rows, SCHEMA.replace("conv_id long", "conv_id string"))
    report_df = build_repair_report(turns_df).select("conv_id", "gaps", "audit")
    assert collect_tuples(report_df) == [("é", 2**63 - 1, "KK")]


def test_empty_conversation_is_reported_only_if_in_expected_ids(spark):
    empty_df = create_df(spark, [], SCHEMA)
    expected_ids_df = create_df(spark, [(3,), (3,)], "conv_id long")
    assert repair_conversations(empty_df).count() == 0
    expected_row = (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert collect_tuples(build_repair_report(empty_df, expected_ids_df)) == [
        expected_row
    ]
