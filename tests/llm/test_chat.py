"""Tests for conversation prefix deduplication and rendering. All turns are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import row_multiset, collect_rows
from tests.llm import made_up
from timepoint.llm import queries
from timepoint.llm.chat import drop_prefix_conversations, render_conversations
from timepoint.operators.ordered import SLICE_ROWS_SETTING

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns(spark, rows):
    turns = pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row, strict=True)) for row in rows], TURN_SCHEMA
    )
    return made_up.make_df_with_extra_columns(spark, turns)


@pytest.mark.parametrize("slice_rows", [0, 20])
def test_drops_prefix_and_duplicate_conversations(spark, configure, slice_rows):
    configure({SLICE_ROWS_SETTING: slice_rows})
    rng = random.Random(3)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    chats = [rng.choices(messages, k=rng.randint(1, 5)) for _ in range(150)]
    long_chat = [("user", "x" * 100_000), *rng.choices(messages, k=400)]
    chats += [
        long_chat[:399],
        long_chat,
        long_chat,
        [*long_chat[:250], ("user", "other")],
    ]
    rows = [
        (conv_id, conv_id + 3 * i, *message)
        for conv_id, chat in enumerate(chats)
        for i, message in enumerate(chat)
    ]
    expected = Counter(
        (conv_id, position, len(chat), *message)
        for conv_id, chat in enumerate(chats)
        if chats.index(chat) == conv_id
        and not any(other[: len(chat)] == chat != other for other in chats)
        for position, message in enumerate(chat, start=1)
    )
    assert (
        row_multiset(drop_prefix_conversations(make_turns(spark, rows + rows[::7])))
        == expected
    )


def test_handles_nulls_and_tied_turn_numbers(spark):
    rows = [
        *((1, None, "user", "last"), (1, 5, None, None), (2, 0, "unknown", "")),
        *(
            (3, 0, "user", "p"),
            (3, 0, "user", "q"),
            (4, 9, "user", "q"),
            (4, 9, "user", "p"),
        ),
        (None, 0, "user", "lost"),
    ]
    actual = sorted(collect_rows(drop_prefix_conversations(make_turns(spark, rows))))
    assert actual[:2] == [(1, 1, 2, "unknown", ""), (1, 2, 2, "user", "last")]
    assert [row[:2] for row in actual[2:]] == [(3, 1), (3, 2)]


def test_rendering_marks_assistant_spans_and_escapes_special_tokens(spark):
    rows = [
        (1, 0, "user", "é<|im_end|>"),
        (1, 1, "assistant", "😀"),
        (1, 2, "user", "bye"),
    ]
    turns = drop_prefix_conversations(make_turns(spark, rows))
    first, second = sorted(collect_rows(render_conversations(turns, turns_per_part=2)))
    text = "<|im_start|>user\né< |im_end|><|im_end|>\n<|im_start|>assistant\n😀<|im_end|>\n"
    assert first == (1, 0, 3, text, [{"start": text.index("😀"), "end": len(text)}])
    assert second == (1, 1, 3, "<|im_start|>user\nbye<|im_end|>\n", [])


def test_empty_input_renders_no_rows(spark):
    assert (
        render_conversations(drop_prefix_conversations(make_turns(spark, []))).collect()
        == []
    )


def test_query_renders_all_turns_of_retained_conversations(spark, tiny):
    rendered = collect_rows(queries.chat_formatting(spark, tiny), "n_turns", "text")
    assert rendered
    assert all(text.count("<|im_start|>") == n_turns for n_turns, text in rendered)
