"""Folding chat events and rendering them. The conversations are made up for the tests."""

import random

from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import create_df, collect_dicts, collect_tuples
from tonewatch.llm.chat import (
    EVENT_KINDS,
    replay_events,
    format_chat_parts,
    format_chats,
    extract_loss_text,
    parse_turns,
)

EVENTS_SCHEMA = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"


def test_replay_handles_out_of_order_and_duplicate_events(spark):
    rng, events, messages = random.Random(7), [], {}
    for seq in range(1500):
        conv_id = rng.choice([None, 0, 0, *range(30)])
        turn = rng.randrange(6)
        kind, text = rng.choice(
            [*EVENT_KINDS, "delta", "delta", None, "typing"]
        ), rng.choice([None, "", "a", "b ", "𠀀"])
        events.append((conv_id, turn, None, seq, kind, f"role {turn}", text))
        if kind == "delta":
            current_text = messages.get((conv_id, turn), "")
            messages[conv_id, turn] = (
                None if current_text is None else current_text + (text or "")
            )
        elif kind != "typing":
            messages[conv_id, turn] = None if kind == "delete" else text or ""
    events += events[:500]
    rng.shuffle(events)

    messages_df = replay_events(
        corpus.with_conflicting_columns(create_df(spark, EVENTS_SCHEMA, events)),
        turns_per_part=4,
    )
    actual = {
        (row["conv_id"], row["turn"]): (row["role"], row["text"])
        for row in collect_dicts(messages_df)
    }
    assert actual == {
        key: (f"role {key[1]}", text)
        for key, text in messages.items()
        if text is not None
    }


def test_formats_chat_template_with_loss_mask(spark):
    events = [
        (1, 1, 8, 3, "delta", None, "lo"),
        (1, 1, 8, 1, "message", "assistant", "Go away"),
        (1, 1, 8, 2, "regenerate", None, "Hel"),
        (1, 0, 7, 0, "message", "user", "Hi"),
    ]
    chats_df = format_chats(create_df(spark, EVENTS_SCHEMA, events))
    text = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert collect_tuples(chats_df) == [
        (1, 2, text, [{"start": text.index("Hello"), "length": 5}])
    ]
    assert corpus.has_no_python_udfs_or_cross_joins(corpus.get_executed_plan(chats_df))
    assert (
        corpus.get_executed_plan(
            format_chat_parts(create_df(spark, EVENTS_SCHEMA, events))
        ).count("Exchange")
        == 1
    )


def test_regeneration_with_new_id_supersedes_only_earlier_responses_in_same_turn(spark):
    events = [
        (1, 1023, 1, 1, "message", "assistant", "another turn"),
        (1, 1024, 2, 2, "message", "user", "another role"),
        (1, 1024, 3, 3, "message", "assistant", "rejected"),
        (1, 1024, 4, 4, "regenerate", "assistant", "rejected too"),
        (1, 1024, 5, 5, "regenerate", None, "acc"),
        (1, 1024, 3, 6, "delta", None, " late"),
        (1, 1024, 5, 7, "edit", None, "accepted"),
        (1, 1024, 6, 8, "message", "assistant", "afterthought"),
    ]
    [(texts,)] = collect_tuples(
        format_chats(create_df(spark, EVENTS_SCHEMA, events)).select(
            parse_turns(F.col("formatted"))["text"]
        )
    )
    assert texts == ["another turn", "accepted", "afterthought", "another role"]


def test_large_conversation_produces_single_row(spark):
    text = F.concat("id", F.repeat(F.lit("é"), 5000)).alias("text")
    events_df = (
        spark.range(2100)
        .select("*", text)
        .selectExpr(
            "1 AS conv_id",
            "id AS turn",
            "id AS message_id",
            "0 AS seq",
            "'message' AS kind",
            "'assistant' AS role",
            "text",
        )
    )
    result_df = format_chats(events_df).select(
        "n_turns", extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    )
    assert collect_tuples(result_df) == [
        (2100, "".join(f"{turn}{'é' * 5000}" for turn in range(2100)))
    ]


def test_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(8)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        "%",
        "+",
        " ",
        "𠀀",
    ]

    def random_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (
            rng.choice(["assistant", random_adversarial_text()]),
            random_adversarial_text(),
        )
        for _ in range(600)
    ]
    turns += [(None, text) for text in corpus.EDGE_CASE_TEXTS]
    events = [
        (1, turn, 0, None, None, role, text) for turn, (role, text) in enumerate(turns)
    ]
    chats_df = format_chats(
        create_df(spark, EVENTS_SCHEMA, events), turns_per_part=50
    ).withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": extract_loss_text(F.col("formatted"), F.col("loss_spans")),
        }
    )
    [chat] = collect_dicts(chats_df)
    parts = collect_dicts(
        format_chat_parts(
            create_df(spark, EVENTS_SCHEMA, events), turns_per_part=50
        ).sort("part")
    )
    assert (
        len(parts) == 13
        and "".join(part["formatted"] for part in parts) == chat["formatted"]
    )
    assert chat["formatted"].count("<|") == 2 * len(turns)
    assert [tuple(turn.values()) for turn in chat["turns"]] == [
        (role or "", text or "") for role, text in turns
    ]
    assert chat["loss"] == "".join(text for role, text in turns if role == "assistant")


def test_keeps_all_messages_in_turn_sorted_by_role_and_text(spark):
    messages = [("user", "b"), ("user", "a"), ("system", "z"), ("user", "a")]
    events = [
        (None, None, message_id, None, None, role, text)
        for message_id, (role, text) in enumerate(messages)
    ]
    [(turns,)] = collect_tuples(
        format_chats(create_df(spark, EVENTS_SCHEMA, events)).select(
            parse_turns(F.col("formatted"))
        )
    )
    assert [(turn["role"], turn["text"]) for turn in turns] == sorted(messages)


def test_empty_input_returns_no_chats(spark):
    assert collect_tuples(format_chats(create_df(spark, EVENTS_SCHEMA, []))) == []
