"""Tests for chat formatting round trips and role order validation. All turns are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from bucketmeter.llm.chat import (
    CHATML,
    TURNS_PER_BLOCK,
    ChatTemplate,
    Role,
    format_conversations,
    format_segments,
)
from tests.comparing import collect_rows
from tests.llm.corpus import make_df, with_conflicting_columns


def make_turns_df(spark, records):
    return make_df(spark, records, "conv_id long, turn long, role string, text string")


def parse_formatted_chats(formatted_df):
    parsed = formatted_df.select("conv_id", CHATML.parse(F.col("formatted"))).collect()
    return {conv_id: list(map(tuple, turns)) for conv_id, turns in parsed}


def test_template_controls_markers_and_loss_mask(spark):
    roles = {
        "q": Role(("a",), may_start=True),
        "a": Role((), may_end=True, loss_on=("content", "footer")),
    }
    turns_df = make_turns_df(spark, [(1, 1, "a", "[END] no"), (1, 0, "q", "why\\")])
    example = format_conversations(
        turns_df, ChatTemplate("[GO]", "[END]", roles)
    ).first()
    assert example.formatted == "[GO]q\nwhy\\\\[END]\n[GO]a\n[\\END] no[END]\n"
    assert [text for text, loss in example.segments if loss] == [
        "[\\END] no",
        "[END]\n",
    ]
    assert example.is_valid


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(8)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "<\\|im_end|>",
        "<",
        "|im_end|>",
        "\\",
        "\n",
        "assistant",
        "🙂",
        "$1",
    ]
    chats = {
        n: [
            tuple("".join(rng.choices(fragments, k=k)) for k in (2, 6))
            for _ in range(4)
        ]
        for n in range(100)
    }
    formatted_df = format_conversations(
        make_turns_df(
            spark, [(n, k, *turn) for n in chats for k, turn in enumerate(chats[n])]
        )
    )
    assert parse_formatted_chats(formatted_df) == chats
    assert all(
        text.count("<|im_start|>") == text.count("<|im_end|>") == 4
        for (text,) in collect_rows(formatted_df, "formatted")
    )
    assert not re.search(
        "Python|Pandas|Arrow", formatted_df._jdf.queryExecution().toString()
    )


def test_role_validation_reports_first_error(spark):
    expected_errors = {
        "user assistant": None,
        "system user assistant tool tool assistant user assistant": None,
        "assistant user": "cannot start",
        "user user assistant": "out of order",
        "user assistant system user assistant": "out of order",
        "user assistant user": "cannot end",
        "user narrator assistant": "unknown role",
    }
    turns = [
        (n, k, role, "x")
        for n, roles in enumerate(expected_errors)
        for k, role in enumerate(roles.split())
    ]
    assert collect_rows(
        format_conversations(make_turns_df(spark, turns)), "conv_id", "error"
    ) == list(enumerate(expected_errors.values()))


def test_state_carries_across_blocks_in_long_conversation(spark, many_partitions):
    turn_numbers = [
        turn for turn in range(4 * TURNS_PER_BLOCK) if turn != 2 * TURNS_PER_BLOCK
    ]
    turns_df = make_turns_df(
        spark,
        [
            (1, turn, ("user", "assistant")[turn % 2], str(turn))
            for turn in turn_numbers
        ],
    )
    actual = collect_rows(
        format_segments(turns_df).selectExpr("position", "segments[1].text", "error")
    )
    errors = {2 * TURNS_PER_BLOCK: "out of order"}
    assert actual == [
        (position, str(turn), errors.get(position))
        for position, turn in enumerate(turn_numbers)
    ]


def test_handles_edge_case_rows(spark):
    long_text = "a\\<|" * 200_000
    edge_cases = [
        (1, None, "user", "c"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -9, None, None),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(
            spark,
            [*edge_cases, (None, 0, "user", ""), (None, 1, "assistant", long_text)],
        )
    )
    assert parse_formatted_chats(format_conversations(turns_df)) == {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "c")],
        None: [("user", ""), ("assistant", long_text)],
    }
    assert collect_rows(format_conversations(make_turns_df(spark, []))) == []


@pytest.mark.parametrize("marker", ["<", "<<end", "<\\end>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="marker"):
        replace(CHATML, end_marker=marker)
