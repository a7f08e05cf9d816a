"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, rows
from vidlake.llm.chats import ChatTemplate, format_chats

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn="$", after_turn=" "
)


def collect_formatted_chats(spark, records, **options):
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, records), "part", "message"
    )
    table = format_chats(turns_df, SIMPLE_TEMPLATE, **options).toArrow()
    return table.sort_by([("conv_id", "ascending"), ("part", "ascending")]).to_pylist()


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_drops_only_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(1)
    choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    chats = [rng.choices(choices, [5, 1, 1], k=rng.randint(1, 8)) for _ in range(120)]
    long_chat = rng.choices(choices, k=400)
    chats += [long_chat[:300], long_chat, long_chat]
    records = [
        (n, 2 * i + n, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    actual = defaultdict(str)
    for row in collect_formatted_chats(
        spark, rng.sample(records, len(records)), turns_per_part=turns_per_part
    ):
        assert row["n_turns"] <= turns_per_part
        actual[row["conv_id"]] += row["text"]
    assert actual == {
        chats.index(chat): "".join(f"[{role}]{content}$ " for role, content in chat)
        for chat in chats
        if not any(other[:-1][: len(chat)] == chat for other in chats)
    }


def test_orders_edge_case_turns_and_limits_loss_spans_to_assistant_turns(spark):
    answer = "😀 [user]$ " + "é" * 200_000
    records = [(1, None, "assistant", None), (1, 0, "user", "b"), (1, 0, "user", "a")]
    records += [
        (1, 1, "assistant", answer),
        (1, 1, "assistant", answer),
        (1, 2, None, ""),
    ]
    (row,) = collect_formatted_chats(spark, [*records, (None, 0, "user", "lost")])
    assert (
        row["text"]
        == f"[user]a$ [user]b$ [assistant]{answer}$ [unknown]$ [assistant]$ "
    )
    loss_texts = [
        row["text"][span["start"] : span["end"]] for span in row["loss_spans"]
    ]
    assert loss_texts == [f"{answer}$", "$"]


def test_empty_input_returns_no_chats(spark):
    assert rows(format_chats(make_df(spark, TURNS_SCHEMA, []))) == []
