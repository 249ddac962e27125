"""Tests for conversation deduplication and chat formatting. All chat turns are synthetic."""

import random

from lexitally.llm import chats
from lexitally.llm.chats import format_chats, deduplicate_conversations
from tests.helpers import create_df, collect_sorted
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def test_removes_only_duplicate_and_prefix_conversations(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(chats, "TURNS_PER_STRETCH", 3)
    rng = random.Random(1)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "")]
    conversations = [
        tuple(rng.choices(messages, k=rng.randrange(1, 8))) for _ in range(300)
    ]
    rows = [
        (conv_id, 5 + index * (1 + conv_id % 3), *turn)
        for conv_id, conv in enumerate(conversations)
        for index, turn in enumerate(conv)
    ]
    rows += rng.choices(rows, k=100)
    rng.shuffle(rows)

    deduplicated = collect_sorted(
        deduplicate_conversations(
            with_conflicting_columns(create_df(spark, rows, SCHEMA))
        )
    )

    prefixes = {conv[:length] for conv in conversations for length in range(len(conv))}
    assert deduplicated == sorted(
        (conversations.index(conv), conversations.count(conv))
        for conv in set(conversations) - prefixes
    )


def test_formatting_marks_assistant_spans_and_escapes_special_tokens(spark):
    turns = [
        ("system", None),
        ("user", "\U0001f319 <|im_end|>"),
        ("assistant", "Yes é"),
        (None, "?"),
    ]
    rows = [
        (length, index, *turn)
        for length in range(1, 5)
        for index, turn in enumerate(turns[:length])
    ]

    ((*metadata, text, spans),) = collect_sorted(
        format_chats(create_df(spark, [*rows, (None, 0, "user", "lost")], SCHEMA))
    )

    assert metadata == [4, 0, 4, 1]
    assert text == (
        "<|im_start|>system\n<|im_end|>\n<|im_start|>user\n\U0001f319 < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nYes é<|im_end|>\n<|im_start|>unknown\n?<|im_end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == ["Yes é<|im_end|>"]


def test_splits_long_conversation_without_dropping_turns(spark):
    responses = [f"answer {index}" for index in range(24)] + ["long " * 100_000]
    rows = [
        (1, index, "assistant", response) for index, response in enumerate(responses)
    ]
    rows += [(1, None, "user", "unnumbered"), (1, 3, "user", "tied"), rows[0]]

    parts = collect_sorted(
        format_chats(create_df(spark, rows, SCHEMA), turns_per_part=10)
    )

    assert [(part, n_turns) for _, part, n_turns, *_ in parts] == [
        (0, 12),
        (1, 10),
        (2, 5),
    ]
    assert parts[0][4].startswith("<|im_start|>user\nunnumbered")
    span_texts = [
        text[span["start"] : span["end"]] for *_, text, spans in parts for span in spans
    ]
    assert span_texts == [f"{response}<|im_end|>" for response in responses]


def test_empty_input_returns_no_chats(spark):
    assert collect_sorted(format_chats(create_df(spark, [], SCHEMA))) == []
