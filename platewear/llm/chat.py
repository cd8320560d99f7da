"""Build training text by replaying chat log events, using only built-in Spark functions.

An event has ``conv_id``, an integer ``sequence`` number, ``message_id``, ``kind``, ``role`` and
``text``. Events are applied to their message in sequence order, according to their kind:

=================  ========================================================
``message``, null  sets the text
``delta``          appends a streamed chunk
``edit``           replaces the text
``regenerate``     discards the response and restarts with the given text
``delete``         removes the message, unless its text is set again later
=================  ========================================================

A message keeps the position of its first event and takes the latest non-null role.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from platewear.functions.sql import to_agg_columns
from platewear.llm.tables import join_lookup
from platewear.operators.ordering import add_group_row_numbers
from platewear.workspace import materialize

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_EVENTS_PER_PARTIAL_FOLD = 1024

# The effect of one or more consecutive events on a message. Effects sort chronologically.
_EFFECT_STRUCT = """struct(
    sequence IS NULL AS unordered, sequence, kind = 'delta' AS appends, kind = 'delete' AS deletes,
    role, nvl(text, '') AS text)"""
_FOLD_EFFECTS_EXPR = """aggregate(
    slice(effects, 2, size(effects)), effects[0],
    (past, next) -> struct(
        past.unordered AS unordered,
        past.sequence AS sequence,
        past.appends AND next.appends AS appends,
        IF(next.appends, past.deletes, next.deletes) AS deletes,
        nvl(next.role, past.role) AS role,
        IF(next.appends, past.text || next.text, next.text) AS text))"""


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats each turn as ``start``, role, newline, text, ``end``, newline.

    Both special tokens have the form ``<|name|>``. In message text, ``<|`` is escaped as ``<\|``,
    ``<\|`` as ``<\\|`` and so on, which prevents token injection and is fully reversible. In roles,
    ``%``, ``<`` and newlines are percent-encoded.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        valid_tokens = {
            token
            for token in (self.start, self.end)
            if re.fullmatch(r"<\|\w+\|>", token)
        }
        if len(valid_tokens) != 2:
            raise ValueError("start and end must differ and have the form <|name|>")

    def render(self, turns: Column) -> Column:
        """Render an array of ``(role, text)`` structs as a single string."""
        rendered_turns = transform(
            turns,
            lambda turn: concat(self._head(turn), _escape(turn.text), self._tail()),
        )
        return array_join(rendered_turns, "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the 0-based ``(start, length)``, in code points, of each ``loss_roles`` text."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.offset + F.length(self._head(turn))
            length = F.length(_escape(turn.text))
            span = struct(start.alias("start"), length.alias("length"))
            spans = when(
                turn.role.isin(*self.loss_roles), array_append(acc.spans, span)
            )
            return build_state(
                start + length + F.length(self._tail()), spans.otherwise(acc.spans)
            )

        def build_state(offset: Column, spans: Column) -> Column:
            return struct(offset.alias("offset"), spans.alias("spans"))

        empty_spans = array().cast("ARRAY<STRUCT<start: INT, length: INT>>")
        return aggregate(
            turns,
            build_state(lit(0), empty_spans),
            accumulate_spans,
            lambda acc: acc.spans,
        )

    def parse(self, formatted: Column) -> Column:
        """Parse the output of :meth:`render` back into an array of ``(role, text)`` structs."""

        def parse_turn(rendered_turn: Column) -> Column:
            parts = split(substring_index(rendered_turn, self.end, 1), "\n", 2)
            return struct(
                _decode_role(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
            )

        rendered_turns = split(formatted, re.escape(self.start))
        return transform(F.filter(rendered_turns, lambda part: part != ""), parse_turn)

    def loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return all text covered by the loss mask, unescaped and concatenated."""
        texts = transform(
            spans, lambda s: _unescape(substr(formatted, s.start + 1, s.length))
        )
        return array_join(texts, "")

    def _head(self, turn: Column) -> Column:
        return concat(lit(self.start), _encode_role(turn.role), lit("\n"))

    def _tail(self) -> Column:
        return lit(self.end + "\n")


def to_message_events(turns_df: DataFrame) -> DataFrame:
    """Convert each completed turn (``conv_id``, ``turn``, ``role``, ``text``) to one event."""
    return turns_df.selectExpr(
        "conv_id",
        "turn AS sequence",
        "bigint(NULL) AS message_id",
        "'message' AS kind",
        "role",
        "text",
    )


def format_conversations(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), segment_turns: int = 512
) -> DataFrame:
    """Rebuild conversations from ``events`` and render them with ``template``.

    Returns ``conv_id``, ``segment``, ``n_segments``, ``n_turns``, ``formatted`` and ``loss_spans``,
    with one row per conversation. A conversation with more than ``segment_turns`` messages is split
    across tasks and returned as segments, numbered from 0, that concatenate to the full text.

    A null role or text is treated as empty. Each event without a ``message_id`` is a separate
    message, even if it is a duplicate; other events are deduplicated. Events of unknown kinds are
    ignored. Null sequence numbers sort last. On ties, events that set the text precede appends,
    with role and text as further tiebreakers. All events with a null ``conv_id`` form one
    conversation. Empty input, or a conversation with no remaining messages, produces no rows.
    """
    effects_df = (
        events.selectExpr(
            "conv_id",
            "sequence",
            "message_id",
            "nvl(kind, 'message') AS kind",
            "role",
            "text",
        )
        .filter(col("kind").isin(*EVENT_KINDS))
        .withColumn(
            "alone", expr("IF(message_id IS NULL, monotonically_increasing_id(), NULL)")
        )
        .selectExpr(
            "conv_id",
            "struct(message_id, alone) AS message",
            f"{_EFFECT_STRUCT} AS effect",
        )
    )
    join_key = xxhash64("conv_id").alias("key")
    oversized_df = materialize(
        events.groupBy(join_key).count().filter(col("count") > segment_turns)
    )
    if oversized_df.isEmpty():
        segments_df = _build_whole_conversations(effects_df)
    else:
        effects_df = join_lookup(
            effects_df.select("*", join_key), oversized_df, "key", "effect"
        )
        segments_df = _build_whole_conversations(
            effects_df.filter("count IS NULL")
        ).unionByName(
            _build_segmented_conversations(
                effects_df.filter("count IS NOT NULL"), segment_turns
            )
        )
    return segments_df.select(
        "conv_id",
        "segment",
        "n_segments",
        size("turns").alias("n_turns"),
        template.render(col("turns")).alias("formatted"),
        template.loss_spans(col("turns")).alias("loss_spans"),
    )


def compute_conversation_digests(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from the formatted output alone.

    ``turns_sha256`` hashes role, newline, text, newline for each turn, and ``loss_sha256`` hashes
    the text covered by the loss mask. A digest cannot be computed in parts, so unlike formatting,
    this audit requires each conversation to fit in one row.
    """
    transcript_expr = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    parsed_df = (
        segments_df.withColumn("turns", template.parse(col("formatted")))
        .withColumn("said", expr(transcript_expr))
        .withColumn("learned", template.loss_text(col("formatted"), col("loss_spans")))
    )

    def build_digest_expr(text: str) -> str:
        """Hash single-segment conversations map-side to avoid shuffling their text."""
        part_expr = (
            f"struct(segment, IF(n_segments = 1, sha2({text}, 256), {text}) AS part)"
        )
        concat_expr = f"array_join(sort_array(collect_list({part_expr})).part, '')"
        return f"IF(max(n_segments) = 1, {concat_expr}, sha2({concat_expr}, 256))"

    agg_exprs = {
        "n_turns": "sum(size(turns))",
        "turns_sha256": build_digest_expr("said"),
        "loss_chars": "sum(length(learned))",
        "loss_sha256": build_digest_expr("learned"),
        "formatted_chars": "sum(length(formatted))",
    }
    return parsed_df.groupBy("conv_id").agg(*to_agg_columns(agg_exprs))


def _build_whole_conversations(effects_df: DataFrame) -> DataFrame:
    """Fold events and assemble conversations with a single shuffle on ``conv_id``."""
    messages_df = _resolve_messages(effects_df.repartition("conv_id"))
    return _assemble_segments(
        messages_df.selectExpr("*", "0L AS segment", "1L AS n_segments")
    )


def _build_segmented_conversations(
    effects_df: DataFrame, segment_turns: int
) -> DataFrame:
    """Build segments, pre-aggregating each message's events in chunks (the fold is associative)."""
    runs_df = effects_df.withColumn(
        "run", expr(f"effect.sequence DIV {_EVENTS_PER_PARTIAL_FOLD}")
    )
    messages_df = _resolve_messages(_fold_effects(runs_df, "run")).withColumn(
        "conversation", struct("conv_id")
    )
    numbered_df = add_group_row_numbers(
        messages_df, ["conversation"], ["turn"], "place", "places"
    )
    segment, last_segment = (
        f"({name} - 1) DIV {segment_turns}" for name in ("place", "places")
    )
    return _assemble_segments(
        numbered_df.selectExpr(
            "*", f"{segment} AS segment", f"{last_segment} + 1 AS n_segments"
        )
    )


def _fold_effects(effects_df: DataFrame, *extra_keys: str) -> DataFrame:
    keys = ["conv_id", "message", *extra_keys]
    grouped_df = effects_df.groupBy(*keys).agg(
        sort_array(collect_set("effect")).alias("effects")
    )
    return grouped_df.selectExpr(*keys, f"{_FOLD_EFFECTS_EXPR} AS effect")


def _resolve_messages(effects_df: DataFrame) -> DataFrame:
    turn_expr = "struct(effect.unordered, effect.sequence, nvl(effect.role, '') AS role, effect.text)"
    turns_expr = f"transform(filter(array(effect), effect -> NOT effect.deletes), effect -> {turn_expr})"
    return _fold_effects(effects_df).selectExpr(
        "conv_id", f"explode({turns_expr}) AS turn"
    )


def _assemble_segments(messages_df: DataFrame) -> DataFrame:
    turns = sort_array(collect_list("turn")).alias("turns")
    return messages_df.groupBy("conv_id", "segment", "n_segments").agg(turns)


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _encode_role(role: Column) -> Column:
    for character in "%<\n":
        role = replace(role, lit(character), lit(f"%{ord(character):02X}"))
    return role


def _decode_role(role: Column) -> Column:
    for character in "\n<%":
        role = replace(role, lit(f"%{ord(character):02X}"), lit(character))
    return role
