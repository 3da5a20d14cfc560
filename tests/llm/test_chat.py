"""Chat formatting tests on synthetic turns: the state machine against a reference loop, and exact round trips."""

import random
from dataclasses import replace
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from ratehouse.llm.chat import (
    CHAT_ML,
    ChatTemplate,
    validate_turn_order,
    format_conversations,
    format_turns,
    parse_turns,
)
from ratehouse.llm.queries import conversation_digests, read_table
from tests.llm.made_up import table, with_clashing_columns
from tests.support import to_multiset, get_physical_plan, records

BRACKET_TEMPLATE = ChatTemplate(
    "[turn ",
    "]",
    "[end]",
    ("[turn", "[end]"),
    {"any": {"bot": "any"}},
    ["any"],
    ["bot"],
    True,
    escape="~",
)


def make_turns_df(spark, rows):
    rows = table(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return with_clashing_columns(rows).withColumns(
        dict.fromkeys(("segments", "fault", "packed_key"), lit(1))
    )


def reference_role_error(roles: tuple) -> tuple:
    state = "new"
    for index, role in enumerate(roles):
        if not (state := CHAT_ML.transitions[state].get(role)):
            return "unexpected_turn", 3 * index - 4
    return (None if state in CHAT_ML.final_states else "unfinished"), None


@pytest.mark.parametrize("stretch_turns", [4096, 5])
def test_state_machine_matches_reference_implementation(spark, stretch_turns):
    role_sequences = [
        roles
        for length in range(1, 6)
        for roles in product(("system", "user", "assistant", "tool"), repeat=length)
    ]
    role_sequences += [
        ("user", "assistant") * 3000,
        ("user", "assistant") * 2000 + ("assistant",),
        ("user", None),
    ]
    rows = [
        (conv_id, 3 * index - 4, role, "")
        for conv_id, roles in enumerate(role_sequences)
        for index, role in enumerate(roles)
    ]
    random.Random(0).shuffle(rows)
    result_df = validate_turn_order(make_turns_df(spark, rows), CHAT_ML, stretch_turns)
    assert to_multiset(result_df) == {
        (conv_id, *reference_role_error(roles)): 1
        for conv_id, roles in enumerate(role_sequences)
    }


def test_segments_and_loss_flags(spark):
    turns_df = make_turns_df(spark, [(1, 1, "bot", "b[end]"), (1, 0, "user", "a")])
    (example,) = records(format_conversations(turns_df, BRACKET_TEMPLATE))
    assert example["text"] == "[turn user]a[end][turn bot]b~2[end]"
    assert [segment["text"] for segment in example["segments"] if segment["loss"]] == [
        "b~2",
        "[end]",
    ]

    formatted_turns = records(format_turns(turns_df, BRACKET_TEMPLATE).orderBy("turn"))
    assert [
        segment for turn in formatted_turns for segment in turn["segments"]
    ] == example["segments"]
    assert to_multiset([*formatted_turns, example], "fault", "fault_turn") == {
        ("unexpected_turn", 0): 3
    }


@pytest.mark.parametrize("template", [CHAT_ML, BRACKET_TEMPLATE])
def test_text_and_roles_containing_markers_round_trip(spark, template):
    rng = random.Random(1)
    markers = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        template.escape,
    ]
    fragments = [
        *markers,
        *(fragment for marker in markers for fragment in (marker[:3], marker[3:])),
        *"0123 🪙",
    ]
    turns = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(2)]
        for _ in range(900)
    ]
    turns.append(["user", "long " * 400_000])
    examples_df = format_conversations(
        make_turns_df(
            spark, [(index // 3, index, *turn) for index, turn in enumerate(turns)]
        ),
        template,
    )
    parsed_rows = (
        examples_df.orderBy("conv_id")
        .select(parse_turns(col("text"), template))
        .collect()
    )
    assert [
        list(turn) for (conversation,) in parsed_rows for turn in conversation
    ] == turns


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        *[(1, 0, "user", None), (1, 1, "assistant", "")],
        *[
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 1, "assistant", "c"),
            (2, 1, "assistant", "c"),
        ],
        *[(None, 4, None, "d"), (None, None, "user", "e")],
    ]
    expected = [
        (1, 2, "user\n\nassistant\n\n", 0, None, None),
        (
            2,
            4,
            "user\na\nuser\nb\nassistant\nc\nassistant\nc\n",
            2,
            "unexpected_turn",
            0,
        ),
        (None, 2, "user\ne\n\nd\n", 0, "unexpected_turn", None),
    ]
    result_df = conversation_digests(make_turns_df(spark, rows)).drop(
        "loss_sha256", "formatted_chars"
    )
    assert to_multiset(result_df) == {
        (*row[:2], sha256(row[2].encode()).hexdigest(), *row[3:]): 1 for row in expected
    }


def test_empty_table(spark):
    assert conversation_digests(make_turns_df(spark, [])).collect() == []


def test_physical_plan_has_no_python_operators(spark, sample_dir):
    plan = get_physical_plan(
        conversation_digests(read_table(spark, sample_dir, "conversations"))
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow", "RDD"))


@pytest.mark.parametrize(
    "change",
    [{"escape": "|"}, {"escape": "7"}, {"controls": ["<x>"]}, {"final_states": ["?"]}],
)
def test_rejects_invalid_template(change):
    with pytest.raises(ValueError):
        replace(CHAT_ML, **change)
