"""Test chat formatting against a pure-Python event replay. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewear.llm import chat, queries
from tests.building import table
from tests.llm.corpus import uses_python_worker, with_conflicting_columns

EVENTS_SCHEMA = "conv_id BIGINT, sequence BIGINT, message_id STRING, kind STRING, role STRING, text STRING"
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEMPLATE = chat.ChatTemplate()


def parse_segments(segments) -> dict:
    turns = defaultdict(list)
    parsed = segments.withColumn("turns", TEMPLATE.parse(col("formatted"))).collect()
    for row in sorted(parsed, key=lambda row: row.segment):
        assert row.n_turns == len(row.turns)
        turns[row.conv_id] += map(tuple, row.turns)
    return turns


def replay_events(events) -> dict:
    conversations = defaultdict(dict)
    for conv_id, _, message_id, kind, role, text in sorted(
        set(events), key=lambda e: e[1]
    ):
        message = conversations[conv_id].setdefault(
            message_id, {"role": "", "text": ""}
        )
        message["role"] = role or message["role"]
        message["text"] = (message["text"] if kind == "delta" else "") + (text or "")
        if kind != "delta":
            message["deleted"] = kind == "delete"
    remaining_turns = {
        conv_id: [
            (m["role"], m["text"]) for m in messages.values() if not m.get("deleted")
        ]
        for conv_id, messages in conversations.items()
    }
    return {conv_id: turns for conv_id, turns in remaining_turns.items() if turns}


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark, capsys):
    events = [
        (1, 1, "q", "message", "user", "2+3?"),
        (1, 2, "a", "delta", "assistant", "It is"),
        (1, 3, "a", "delta", None, " 5"),
        (1, 4, "q", "edit", None, "2+2?"),
        (1, 5, "a", "regenerate", None, None),
        (1, 6, "a", "delta", None, "Fo"),
        (1, 6, "a", "delta", None, "Fo"),
        (1, 7, "a", "delta", None, "ur 🛢"),
        (1, 8, "x", None, "user", "oops"),
        (1, 9, "x", "delete", None, None),
        (1, 10, "y", "typing", "user", "..."),
    ]
    segments = chat.format_conversations(table(spark, EVENTS_SCHEMA, events[::-1]))
    (row,) = segments.collect()
    assert row.formatted == (
        "<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\nFour 🛢<|im_end|>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "Four 🛢"
    ]
    assert not uses_python_worker(segments, capsys)


def test_splits_skewed_conversation_into_segments_losslessly(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(chat, "_EVENTS_PER_PARTIAL_FOLD", 50)
    rng = random.Random(1)
    events = [
        (
            rng.choice([7, 7, None, rng.randrange(100, 160)]),
            sequence,
            str(rng.choice([0, rng.randrange(40)])),
            rng.choice([*chat.EVENT_KINDS, *["delta"] * 8]),
            rng.choice(["user", "assistant", None]),
            rng.choice([None, f"t{sequence}"]),
        )
        for sequence in range(-200, 700)
    ]
    events += events[::5]
    events_df = with_conflicting_columns(
        table(spark, EVENTS_SCHEMA, events), "effect", "key", "count", "turn", "segment"
    )
    segments = chat.format_conversations(events_df.repartition(3), segment_turns=8)
    assert parse_segments(segments) == replay_events(events)
    assert segments.agg(F.max("n_turns"), F.max("segment") > 2).first() == (8, True)


def test_arbitrary_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(2)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "%",
        "%0A",
        "$1",
        "é🛢",
        TEMPLATE.start,
        TEMPLATE.end,
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    messages = [
        (rng.choice(["assistant", make_random_text()]), make_random_text())
        for _ in range(300)
    ]
    messages.append(("assistant", "<" + "\\" * 200_000 + "|"))
    turns = table(
        spark,
        TURNS_SCHEMA,
        [(1, position, *turn) for position, turn in enumerate(messages)],
    )
    segments = chat.format_conversations(
        chat.to_message_events(turns), segment_turns=100
    )
    assert parse_segments(segments) == {1: messages}
    assert sum(row.formatted.count("<|") for row in segments.collect()) == 2 * len(
        messages
    )

    (digests,) = chat.compute_conversation_digests(segments).collect()
    loss_text = "".join(text for role, text in messages if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    assert (digests.n_turns, digests.loss_chars) == (len(messages), len(loss_text))
    assert digests.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()
    assert digests.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()


def test_handles_nulls_ties_and_duplicate_turns(spark):
    turns = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    turns += [(1, 1, None, None), (1, 1, None, None), (None, 5, "assistant", None)]
    assert parse_segments(
        chat.format_conversations(
            chat.to_message_events(table(spark, TURNS_SCHEMA, turns))
        )
    ) == {
        1: [("user", "a"), ("user", "b"), ("", ""), ("", ""), ("user", "last")],
        None: [("assistant", "")],
    }


def test_empty_log_returns_no_rows(spark):
    segments = chat.format_conversations(table(spark, EVENTS_SCHEMA, []))
    assert chat.compute_conversation_digests(segments).collect() == []


def test_rejects_delimiters_not_protected_by_escaping():
    with pytest.raises(ValueError, match="form"):
        chat.ChatTemplate(start="[INST]")


def test_job_formats_every_turn(spark, data_dir):
    turn_count = (
        queries.formatted_conversations(spark, data_dir)
        .agg(F.sum("n_turns"))
        .first()[0]
    )
    assert turn_count == spark.read.parquet(f"{data_dir}/conversations.parquet").count()
