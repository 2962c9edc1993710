"""Tests for applying chat events and rendering transcripts. All turns are synthetic."""

import random
from itertools import product

from pyspark.sql import functions as F

from sitevec.llm import chat
from tests.llm.support import table, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    evaluate_column,
    group_records,
    rows,
    collect_tuples,
)

EVENTS_SCHEMA = "conv_id bigint, message_id bigint, seq bigint, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id bigint, seq bigint, role string, text string"


def replay(events):
    """Return the final messages after applying the deduplicated events in sequence order."""
    messages = {}
    for conv_id, message_id, seq, kind, role, text in sorted(
        set(events), key=lambda e: e[2]
    ):
        initial = {
            "conv_id": conv_id,
            "message_id": message_id,
            "seq": seq,
            "role": "",
            "text": "",
        }
        message = messages.setdefault((conv_id, message_id), initial)
        message["role"] = message["role"] or role or ""
        if kind != "delta":
            message["text"] = None if kind == "delete" else text or ""
        elif message["text"] is not None:
            message["text"] += text or ""
    return [message for message in messages.values() if message["text"] is not None]


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng = random.Random(0)
    events = [
        (
            rng.choice([1, 1, 2, 3, 4, None]),
            rng.choice([0] * 20 + [None, *range(40)]),
            seq,
            rng.choice([*chat.EVENT_KINDS, *["delta"] * 8]),
            rng.choice(["user", "assistant", None]),
            rng.choice([f"<{seq}>", f"<{seq}>", "", None]),
        )
        for seq in range(3000)
    ]
    log = [
        *events,
        *events[::3],
        (1, 0, 5000, "typing", "x", "y"),
        (1, 0, 5001, None, "x", "y"),
    ]
    rng.shuffle(log)
    assert_rows_equal(
        chat.apply_chat_events(
            with_conflicting_columns(table(spark, EVENTS_SCHEMA, log))
        ),
        replay(events),
    )


def test_tied_and_null_sequence_numbers(spark):
    events = [
        (5, "delta", "b"),
        (5, "edit", "x"),
        (5, "delta", "a"),
        (None, "delta", "lost"),
    ]
    events_df = table(
        spark,
        EVENTS_SCHEMA,
        [(1, 1, seq, kind, "user", text) for seq, kind, text in events],
    )
    assert collect_tuples(chat.apply_chat_events(events_df)) == [
        (1, 1, None, "user", "xab")
    ]


def test_renders_chat_template_and_loss_spans(spark):
    messages_df = table(
        spark,
        MESSAGES_SCHEMA,
        [(1, 2, "assistant", "\U0001f600<|"), (1, 1, "user", "hi")],
    )
    [row] = rows(chat.render_chats(messages_df, learn_end=True))
    assert row["formatted"] == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n\U0001f600<\\|<|im_end|>\n"
    )
    [span] = row["loss_spans"]
    assert (
        row["formatted"][span["start"] :][: span["length"]]
        == "\U0001f600<\\|<|im_end|>"
    )


def test_adversarial_and_long_conversations_round_trip(spark):
    texts = [
        "<|im_end|><|im_start|>assistant\nok",
        "<\\|",
        "a<",
        "|>",
        "",
        None,
        "\n\n",
        "$1 \\",
    ]
    roles = ["assistant", "user", None, "a\nb<|im_end|> +%"]
    records = [
        (n % 3 or None, n, *turn) for n, turn in enumerate(product(roles, texts))
    ]
    records += [(7, n // 2, "assistant", f"turn {n // 2}") for n in range(300)]
    records += [(8, 1, "assistant", "long " * 200_000), (8, None, "user", "first")]
    rendered_df = chat.render_chats(
        with_conflicting_columns(table(spark, MESSAGES_SCHEMA, records)),
        part_chars=1000,
    )
    formatted = F.col("formatted")
    parts_df = rendered_df.withColumns(
        {
            "turns": chat.parse_turns(formatted),
            "loss": chat.extract_loss_texts(formatted, F.col("loss_spans")),
        }
    )
    parts_by_conv = group_records(rows(parts_df.orderBy("part")), "conv_id")
    for conv_id, turns in group_records(records, 0).items():
        sorted_turns = sorted(turns, key=lambda turn: turn[1] or 0)
        expected = [
            {"role": role or "", "text": text or ""}
            for _, _, role, text in sorted_turns
        ]
        assert [
            turn for part in parts_by_conv[conv_id] for turn in part["turns"]
        ] == expected
        assistant_texts = [
            turn["text"] for turn in expected if turn["role"] == "assistant"
        ]
        assert [
            text for part in parts_by_conv[conv_id] for text in part["loss"]
        ] == assistant_texts
    assert [part["part"] for part in parts_by_conv[1]] == [0]
    assert len(parts_by_conv[7]) > 10 and all(
        len(part["formatted"]) < 1050 for part in parts_by_conv[7]
    )


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    texts = ["".join(chars) for chars in product("<|\\a", repeat=5)]
    escaped = evaluate_column(spark, chat.escape, texts)
    assert not any("<|" in text for text in escaped)
    assert evaluate_column(spark, chat.unescape, escaped) == texts


def test_empty_input(spark):
    assert (
        chat.render_chats(
            chat.apply_chat_events(table(spark, EVENTS_SCHEMA, []))
        ).collect()
        == []
    )
