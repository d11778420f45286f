"""Reconstruct conversations from event logs and render them for training.

An event has the columns ``conv_id, turn, seq, kind, attempt, role, text``. It applies to the message at position
``turn`` in its conversation, and ``seq`` gives the order in which events occurred. The event kinds are:

``message``     starts a message from ``role`` with ``text``, after any existing messages in the turn
``delta``       appends streamed text to the turn's latest message
``edit``        replaces that message's text
``regenerate``  discards that text and starts a new ``attempt``; late deltas from earlier attempts are ignored
``delete``      removes that message

A message is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent marker injection, every ``<|`` in its
content is escaped by inserting a backslash between the two characters, even if backslashes already separate them.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greengold.llm.tasks import (
    Batches,
    rows_to_batches,
    map_batches,
    iter_rows,
    text_or_empty,
)
from greengold.operators.joins import semi_join, anti_join
from greengold.sources.scratch import stage_with_metric

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SECTION_TURNS = 4096

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PARTS_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("section", pa.int64()),
        ("part", pa.int64()),
        ("text", pa.string()),
        ("loss_spans", pa.list_(_SPAN_TYPE)),
    ]
)


class Event(NamedTuple):
    turn: int | None
    seq: int | None
    kind: str
    attempt: int
    role: str
    text: str


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation, or one part of it, into ``(role, text)`` pairs."""
    turns = (
        turn.removesuffix(TURN_END).split("\n", 1)
        for turn in rendered.split(TURN_START)[1:]
    )
    return [
        (unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
        for role, text in turns
    ]


def messages_to_events(messages_df: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to an event log with one complete message per row."""
    return messages_df.selectExpr(
        "conv_id",
        "turn",
        "bigint(NULL) AS seq",
        "'message' AS kind",
        "0L AS attempt",
        "role",
        "text",
    )


def format_conversations(
    events_df: DataFrame,
    *,
    trained_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
    part_chars: int = 2**22,
) -> DataFrame:
    """Render each conversation's final messages in turn order, as ``conv_id, section, part, text, loss_spans``.

    ``loss_spans`` are the ``[start, end)`` code point ranges in ``text`` of the content from ``trained_role``.
    A conversation normally produces one row. Very long ones are distributed across tasks in sections of
    ``section_turns`` turns, and each section is split at message boundaries into parts of about ``part_chars``
    characters. Concatenating the rows in ``section, part`` order gives the full conversation.

    A null role or text is treated as empty, a null kind defaults to ``message``, and unknown kinds are ignored.
    A null turn sorts last, a null ``seq`` sorts first, and rows with a null ``conv_id`` form one conversation. Ties
    are broken by the remaining columns. Events are deduplicated unless their ``seq`` is null. An update to a message
    that does not exist creates it. Extra columns are ignored, and conversations without messages produce no rows.
    """
    typed_df = events_df.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn", "seq")),
        F.expr("coalesce(string(kind), 'message') AS kind"),
        F.expr("coalesce(bigint(attempt), 0) AS attempt"),
        *(
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    section = _section_index(section_turns).alias("section")
    partitioned_df = typed_df.select("conv_id", section, *Event._fields).repartition(
        "conv_id", "section"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *partitioned_df.columns[:4],
        F.expr("kind != 'message'"),
        *partitioned_df.columns[4:],
    )

    def render_parts(batches: Batches) -> Iterator[tuple]:
        for key, rows in groupby(iter_rows(batches), lambda row: row[:2]):
            turns = groupby((Event(*row[2:]) for row in rows), lambda event: event.turn)
            messages = (
                message
                for _, turn_events in turns
                for message in replay_events(turn_events)
            )
            for part_index, part in enumerate(
                _render(messages, trained_role, part_chars)
            ):
                yield *key, part_index, *part

    return map_batches(
        sorted_df,
        lambda batches: rows_to_batches(
            render_parts(batches), _PARTS_SCHEMA, lambda row: len(row[3])
        ),
        _PARTS_SCHEMA,
    )


def _section_index(section_turns: int) -> Column:
    return F.expr(f"coalesce(bigint(turn) div {section_turns}, {2**63 - 1})")


def format_conversations_sorted(
    events_df: DataFrame,
    *,
    trained_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Run :func:`format_conversations`, keeping each conversation's rows sorted within a single partition.

    Use this for consumers that stream whole conversations. Single-section conversations are already sorted,
    so only the few remaining ones need a second shuffle.
    """

    def format_events(df: DataFrame) -> DataFrame:
        return format_conversations(
            df, trained_role=trained_role, section_turns=section_turns
        )

    # Use the hash as the join key because, unlike the id itself, it is never null.
    keyed_df = events_df.select(
        "conv_id", *Event._fields, F.expr("xxhash64(bigint(conv_id)) AS key")
    )
    multi_section_keys_df, key_count = stage_with_metric(
        keyed_df.filter(_section_index(section_turns) != 0).select("key").distinct(),
        F.count("*"),
    )
    if not key_count:
        return format_events(events_df)
    multi_section_df = format_events(
        semi_join(keyed_df, multi_section_keys_df, ["key"])
    ).repartition("conv_id")
    single_section_df = format_events(
        anti_join(keyed_df, multi_section_keys_df, ["key"])
    )
    return single_section_df.union(
        multi_section_df.sortWithinPartitions("conv_id", "section", "part")
    )


def replay_events(events: Iterable[Event]) -> Iterator[tuple[str, str]]:
    """Replay one turn's ordered events and yield the role and final text of each remaining message."""
    role = ""
    chunks = []
    attempt = 0
    is_deleted = False
    prev_event = None
    for event in events:
        if event == prev_event and event.seq is not None:
            continue
        prev_event = event
        if event.kind == "message":
            if chunks and not is_deleted:
                yield role, "".join(chunks)
            role = event.role
            chunks = [event.text]
            attempt = event.attempt
            is_deleted = False
        elif event.kind == "delta" and event.attempt >= attempt:
            role = role or event.role
            chunks.append(event.text)
        elif event.kind in ("edit", "regenerate"):
            role = role or event.role
            chunks = [event.text]
            attempt = max(attempt, event.attempt)
            is_deleted = False
        elif event.kind == "delete":
            is_deleted = True
    if chunks and not is_deleted:
        yield role, "".join(chunks)


def _render(
    messages: Iterable[tuple[str, str]], trained_role: str, max_chars: int
) -> Iterator[tuple[str, list]]:
    chunks, loss_spans, size = [], [], 0
    for role, text in messages:
        # Percent-encode newlines, which would otherwise terminate the role early.
        header = (
            TURN_START + escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"
        )
        body = escape(text)
        if role == trained_role:
            loss_spans.append((size + len(header), size + len(header) + len(body)))
        chunks.append(header + body + TURN_END)
        size += len(chunks[-1])
        if size >= max_chars:
            yield "".join(chunks), loss_spans
            chunks, loss_spans, size = [], [], 0
    if chunks:
        yield "".join(chunks), loss_spans
