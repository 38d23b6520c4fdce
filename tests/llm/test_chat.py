"""Tests for chat rendering and for role repair against a brute-force search. All chat turns are synthetic."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from couponcast.llm import queries
from couponcast.llm.chat import ChatFormatter, ChatTemplate
from couponcast.llm.turn_repair import ROLE_TRANSITIONS, START_STATE, TurnRules
from tests.llm.made_up import documents

TURN_COLUMNS = queries.CONVERSATIONS.columns
COMPACT_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", joiner="+")
ROLES = ("system", "user", "assistant", "tool", None)


def brute_force_min_edit_cost(rules, roles, state=START_STATE, num_inserted=0):
    """Find the minimum repair cost by exhaustive search, inserting at most three consecutive empty messages."""
    costs = [0 if not roles and state == "assistant" else math.inf]
    if num_inserted < 3:
        costs += (
            rules.insert_cost
            + brute_force_min_edit_cost(rules, roles, role, num_inserted + 1)
            for role in ROLE_TRANSITIONS[state]
        )
    for role in {*ROLE_TRANSITIONS[state], state} - {START_STATE} if roles else ():
        label_cost = (
            0
            if role == roles[0]
            else rules.relabel_cost if roles[0] else rules.name_cost
        )
        costs.append(
            label_cost
            + rules.merge_cost * (role == state)
            + brute_force_min_edit_cost(rules, roles[1:], role)
        )
    return min(costs)


@pytest.mark.parametrize(
    "rules", [TurnRules(), TurnRules(merge_cost=9, insert_cost=4, relabel_cost=2)]
)
def test_repairs_are_valid_and_have_minimum_cost(rules):
    triples = random.Random(0).sample(list(itertools.product(ROLES, repeat=3)), 12)
    for roles in [
        *itertools.product(ROLES),
        *itertools.product(ROLES, repeat=2),
        *triples,
    ]:
        steps = rules.repair(roles)
        trailing_roles = rules.ending(steps[-1].role)
        repaired_roles = [
            *(
                role
                for step in steps
                if not step.merged
                for role in (*step.inserted, step.role)
            ),
            *trailing_roles,
        ]
        assert all(
            role in ROLE_TRANSITIONS[state]
            for state, role in itertools.pairwise([START_STATE, *repaired_roles])
        )
        assert repaired_roles[-1] == "assistant"
        assert sum(step.cost for step in steps) + rules.insert_cost * len(
            trailing_roles
        ) == brute_force_min_edit_cost(rules, roles)


def test_repairs_and_renders_malformed_conversations(spark):
    conversations = {
        1: (
            [(0, "system", "s"), (5, " Human", "q😀"), (9, "GPT", "a")],
            "[system:s][user:q😀][assistant:a]",
            (0, 0, 0),
        ),
        2: (
            [(0, "user", "q"), (0, "user", "q"), (1, "assistant", None)],
            "[user:q+q][assistant:]",
            (1, 0, 0),
        ),
        3: (
            [(0, "assistant", "a"), (1, "user", "q")],
            "[user:][assistant:a][user:q][assistant:]",
            (0, 0, 2),
        ),
        4: (
            [(None, None, "a"), (7, "narrator", "q")],
            "[user:q][assistant:a]",
            (0, 2, 0),
        ),
        5: ([(0, "user", "q"), (1, "system", "a")], "[user:q][assistant:a]", (0, 1, 0)),
        None: (
            [(0, "user", "x" * 300_000)],
            f"[user:{'x' * 300_000}][assistant:]",
            (0, 0, 1),
        ),
    }
    rows = [
        (conv_id, *turn)
        for conv_id, (turns, *_) in conversations.items()
        for turn in turns
    ][::-1]
    formatted = ChatFormatter(template=COMPACT_TEMPLATE).format(
        documents(spark, rows, TURN_COLUMNS)
    )
    actual = {row.conv_id: row for row in formatted.collect()}
    for conv_id, (turns, text, edits) in conversations.items():
        row = actual[conv_id]
        assert (
            row.text,
            row.n_turns,
            (row.n_merged, row.n_relabelled, row.n_inserted),
        ) == (text, len(turns), edits)
    assert [actual[1].text[start:end] for _, start, end in actual[1].messages] == [
        "s",
        "q😀",
        "a",
    ]


def test_splitting_a_conversation_preserves_repair_cost(spark):
    rng = random.Random(1)
    rows = [
        (conv_id, turn // 2, rng.choice(ROLES), f"t{turn}.")
        for conv_id in (1, None)
        for turn in range(150)
    ]
    rows += [
        (2, turn, ("user", "assistant")[turn // 10 % 2], f"t{turn}.")
        for turn in range(50)
    ] + [(3, 0, "user", "")]
    turns = documents(spark, rows, TURN_COLUMNS)
    parts = (
        ChatFormatter(template=COMPACT_TEMPLATE, part_turns=7)
        .format(turns)
        .orderBy("part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 7
    for unsplit in ChatFormatter(template=COMPACT_TEMPLATE).format(turns).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        text = "".join(part.text for part in conv_parts)
        messages = [message.split(":") for message in text[1:-1].split("][")]
        assert all(
            role in ROLE_TRANSITIONS[state]
            for state, role in itertools.pairwise(
                [START_STATE, *(m[0] for m in messages)]
            )
        )
        assert (sum(part.cost for part in conv_parts), text.count(".")) == (
            unsplit.cost,
            unsplit.text.count("."),
        )
        assert text == unsplit.text or unsplit.conv_id in (1, None)


def test_empty_input_returns_no_conversations(spark):
    assert ChatFormatter().format(documents(spark, [], TURN_COLUMNS)).collect() == []


def test_valid_conversations_are_unchanged_except_for_missing_final_assistant_turn(
    spark, usual_data
):
    turns = sorted(queries.CONVERSATIONS.read(spark, usual_data).collect())
    rendered = dict(
        queries.formatted_chats(spark, usual_data).select("conv_id", "text").collect()
    )
    for conv_id, conv_turns in itertools.groupby(turns, lambda turn: turn.conv_id):
        messages = [(turn.role, turn.text) for turn in conv_turns]
        messages += [("assistant", "")] * (messages[-1][0] != "assistant")
        assert rendered.pop(conv_id) == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )
    assert not rendered
