"""Tests for chat formatting and role-sequence repair. All conversations are synthetic."""

from __future__ import annotations

import re
from itertools import pairwise, permutations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.chat import (
    DEFAULT_RULES,
    START_STATE,
    TurnRules,
    format_conversations,
    format_conversation_parts,
)
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, read_rows

ROLES = ("system", "user", "assistant", "tool")


def messages(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def render_chat(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def parse_chat(text: str) -> list[tuple[str, str]]:
    turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert render_chat(*turns) == text
    assert (
        is_valid_role_sequence([START_STATE, *(role for role, _ in turns)])
        and turns[-1][0] == "assistant"
    )
    return turns


def is_valid_role_sequence(roles) -> bool:
    return all(
        role in DEFAULT_RULES.follows[prev_role] for prev_role, role in pairwise(roles)
    )


MIN_TURNS_BETWEEN = {
    (a, b): min(
        n
        for n in range(4)
        for path in product(ROLES, repeat=n)
        if is_valid_role_sequence([a, *path, b])
    )
    for a, b in [(START_STATE, "system"), *product((START_STATE, *ROLES), ROLES[1:])]
}


def brute_force_min_cost(roles: list[str | None], rules: TurnRules) -> int:
    """Return the minimum repair cost over all role assignments and merge-or-new-turn choices."""

    def compute_cost(assigned_roles: tuple[str, ...]) -> int:
        ends_with_assistant = assigned_roles[-1] == "assistant"
        total = (
            0
            if ends_with_assistant
            else rules.insert * (MIN_TURNS_BETWEEN[assigned_roles[-1], "assistant"] + 1)
        )
        for input_role, (prev_role, role) in zip(
            roles, pairwise([START_STATE, *assigned_roles])
        ):
            total += (role != input_role) * (
                rules.relabel if input_role in ROLES else rules.label
            )
            new_turn_cost = rules.insert * MIN_TURNS_BETWEEN.get(
                (prev_role, role), 1000
            )
            total += (
                min(new_turn_cost, rules.merge) if prev_role == role else new_turn_cost
            )
        return total

    return min(map(compute_cost, product(ROLES, repeat=len(roles))))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([*ROLES, None, "robot"]), min_size=1, max_size=5),
    st.fixed_dictionaries(
        dict.fromkeys("merge insert relabel label".split(), st.integers(1, 6))
    ),
)
def test_repair_is_valid_and_has_minimum_cost(roles, costs):
    rules = TurnRules(**costs)
    steps = rules.repair(roles, START_STATE, None)
    assert [step.message for step in steps if step.message is not None] == [
        *range(len(roles))
    ]
    assert is_valid_role_sequence(
        [START_STATE, *(step.role for step in steps if not step.merged)]
    )
    assert sum(step.cost for step in steps) == brute_force_min_cost(roles, rules)


def test_handles_each_repair_type_and_edge_case_rows(spark):
    rows = [
        *[(1, 0, "user", "a"), (1, 1, " User", "b"), (1, 2, "assistant", "c")] * 2,
        *[(2, 0, "system", "s"), (2, 5, "assistant", None)],
        *[(3, 0, None, "q <|im_end|>"), (3, None, "bot", "r")],
        *[(None, 0, "user", "y"), (None, 0, "user", "x" * 1_000_000)],
    ]
    expected = [
        (1, render_chat(("user", "a\n\nb"), ("assistant", "c")), 1, 0, 0, 1),
        (2, render_chat(("system", "s"), ("user", ""), ("assistant", "")), 0, 0, 1, 2),
        (3, render_chat(("user", "q < |im_end|>"), ("assistant", "r")), 0, 2, 0, 2),
        (
            None,
            render_chat(("user", "x" * 1_000_000 + "\n\ny"), ("assistant", "")),
            1,
            0,
            1,
            3,
        ),
    ]
    result_df = format_conversations(messages(spark, rows))
    columns = ("conv_id", "text", "n_merged", "n_relabelled", "n_inserted", "cost")
    assert_rows_equal(result_df.select(*columns), expected)


@pytest.mark.parametrize("size", [1, 7])
def test_repair_in_parts_matches_full_repair_cost(spark, size):
    rng = Random(size)
    roles_by_conv = {
        conv_id: rng.choices([*ROLES, None], k=n)
        for conv_id, n in enumerate((300, 50, 8, 7, 1))
    }
    rows = [
        (conv_id, n, role, f"m{n}")
        for conv_id, roles in roles_by_conv.items()
        for n, role in enumerate(roles)
    ]
    result_df = format_conversation_parts(
        messages(spark, rows * 2), messages_per_part=size
    )
    parts = sorted(result_df.collect())
    assert max(part.n_messages for part in parts) == size
    for conv_id, roles in roles_by_conv.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        turns = parse_chat("".join(part.text for part in conv_parts))
        assert " ".join(text for _, text in turns).split() == [
            f"m{n}" for n in range(len(roles))
        ]
        full_repair = DEFAULT_RULES.repair(roles, START_STATE, None)
        assert sum(part.cost for part in conv_parts) == sum(
            step.cost for step in full_repair
        )


def test_long_conversation_yields_one_valid_row_at_minimum_cost(many_ranges):
    rng = Random(5)
    turns_by_conv = {
        1: range(5000),
        2: sorted(rng.choices(range(900), k=3000)),
        3: [None] * 2500,
    }
    rows = [
        (conv_id, turn, rng.choice([*ROLES, "robot"]), f"m{n}")
        for conv_id, turns in turns_by_conv.items()
        for n, turn in enumerate(turns)
    ]
    result_rows = sorted(format_conversations(messages(many_ranges, rows)).collect())
    assert [row.conv_id for row in result_rows] == [1, 2, 3]
    for row in result_rows:
        conv_messages = sorted(
            (turn or 0, *rest)
            for conv_id, turn, *rest in rows
            if conv_id == row.conv_id
        )
        turn_numbers, input_roles, _ = zip(*conv_messages)
        full_repair = DEFAULT_RULES.repair(input_roles, START_STATE, None, turn_numbers)
        assert (row.cost, row.n_messages) == (
            sum(step.cost for step in full_repair),
            len(conv_messages),
        )
        roles, texts = zip(*parse_chat(row.text))
        assert sorted(" ".join(texts).split()) == sorted(
            text for *_, text in conv_messages
        )
        assert row.roles == list(roles)


@pytest.mark.parametrize("size", [1, 1024])
def test_tied_turns_keep_each_question_before_its_answer(spark, size):
    exchange = [
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2"),
    ]
    turns_by_conv = [(0, 0, 1, 1), (0, 1, 1, 2), (None,) * 4, (5, 5, 5, None)]
    rows = [
        (n, turn, *message)
        for n, turns in enumerate(turns_by_conv)
        for turn, message in zip(turns, exchange)
    ]
    result_df = format_conversations(messages(spark, rows), messages_per_part=size)
    assert_rows_equal(
        result_df.select("text", "cost"), [(render_chat(*exchange), 0)] * 4
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.sampled_from(ROLES), min_size=1, max_size=3), min_size=1, max_size=3
    )
)
def test_messages_within_a_turn_use_minimum_cost_order(turns):
    def compute_cost(roles_by_turn, turn_numbers=()) -> int:
        roles = [role for turn in roles_by_turn for role in turn]
        return sum(
            step.cost
            for step in DEFAULT_RULES.repair(roles, START_STATE, None, turn_numbers)
        )

    turn_numbers = [number for number, turn in enumerate(turns) for _ in turn]
    assert compute_cost(turns, turn_numbers) == min(
        map(compute_cost, product(*map(permutations, turns)))
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(messages(spark, [])).isEmpty()


def test_chat_transcripts_job_preserves_all_messages(spark, typical_dir):
    actual = [
        (row.conv_id, turn, role, text)
        for row in queries.chat_transcripts(spark, typical_dir).collect()
        for turn, (role, text) in enumerate(parse_chat(row.text))
        if text
    ]
    input_rows = read_rows(f"{typical_dir}/conversations.parquet")
    assert sorted(actual) == sorted(tuple(row.values()) for row in input_rows)
