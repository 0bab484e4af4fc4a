"""Deduplicate logged chat conversations and render them as training text.

A chat service receives the full history with every request, so its log contains a snapshot of the
conversation after each turn. A rolling hash over the turns identifies conversations that are a
prefix of another, and an anti-join removes them before rendering.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    max_by,
    pmod,
    replace,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from timepoint.execution import materialize
from timepoint.operators.ordered import OrderedGroups


class ChatTemplate(NamedTuple):
    """Delimiters placed before a turn's role, between the role and text, and after the text."""

    opening: str
    divider: str
    closing: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
_END_TURN_SENTINEL = 2**63 - 1
_TURN_KEY_COLUMNS = ["conv_id", "turn", "digest"]


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Return the turns of conversations that are not a prefix of a longer conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversations are compared by their
    ordered roles and full texts, not by turn numbers. Among duplicates, the smallest id is kept.
    Returns ``conv_id``, ``position`` (1-based), ``n_turns``, ``role`` and ``text``.

    Duplicate rows count once, and ties on turn number are broken by digest. Null turn numbers sort
    last, null roles become ``unknown`` and null text is treated as empty. Rows with a null
    ``conv_id`` are dropped, other columns are ignored, and empty input produces empty output.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce("turn", lit(_END_TURN_SENTINEL)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    content = concat_ws(":", length("role"), "role", "text")
    turns = turns.withColumn("digest", unhex(sha2(content, 256)))
    prefixes = _with_prefix_hashes(
        materialize(turns.select(_TURN_KEY_COLUMNS).distinct())
    )

    conversations = prefixes.groupBy("conv_id").agg(
        F.max("position").alias("n_turns"), max_by("prefix", "position").alias("prefix")
    )
    proper_prefixes = prefixes.selectExpr(
        "position - 1 AS n_turns", "prefix - term AS prefix"
    ).distinct()
    deduped = conversations.groupBy("n_turns", "prefix").agg(
        F.min("conv_id").alias("conv_id")
    )
    maximal_convs = materialize(deduped).join(
        proper_prefixes, ["n_turns", "prefix"], "left_anti"
    )
    retained_keys = materialize(
        prefixes.select(*_TURN_KEY_COLUMNS, "position").join(maximal_convs, "conv_id")
    )
    return (
        turns.join(retained_keys, _TURN_KEY_COLUMNS)
        .dropDuplicates(_TURN_KEY_COLUMNS)
        .select("conv_id", "position", "n_turns", "role", "text")
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Materialize each turn with its ``position`` and the hash of the ``prefix`` ending at it.

    The hash is a running sum of a 93-bit ``term`` derived from each turn's content and position.
    Using a sum allows very long conversations to be processed in slices.
    """
    conversations = OrderedGroups.of(turns, ["conv_id"], ["turn", "digest"])
    high_bits = xxhash64("position", "digest").cast("decimal(19, 0)")
    low_bits = pmod(F.hash("position", "digest"), lit(2**29))
    turns = conversations.running_sum(turns, "position", lit(1))
    turns = turns.withColumn(
        "term", (high_bits * 2**29 + low_bits).cast("decimal(28, 0)")
    )
    return materialize(conversations.running_sum(turns, "prefix", col("term")))


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to the output of ``drop_prefix_conversations``.

    Returns ``conv_id``, ``part`` (0-based), ``n_turns``, ``text`` and ``trained_spans``: the
    ``start`` and ``end``, in code points, of each ``trained_role`` text plus its closing delimiter.
    Conversations are split every ``turns_per_part`` turns to limit row size. Template markers
    inside a role or text are escaped with a space to prevent turn injection.
    """

    def escape_markers(value: Column) -> Column:
        for marker in filter(
            None, (template.opening.strip(), template.closing.strip())
        ):
            value = replace(value, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return value

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_trained"], appended).otherwise(acc["spans"])
        return struct(end.alias("end"), spans.alias("spans"))

    opening, divider, closing = map(lit, template)
    turn = struct(
        "position",
        concat(opening, escape_markers(col("role")), divider).alias("head"),
        concat(escape_markers(col("text")), closing).alias("body"),
        (col("role") == trained_role).alias("is_trained"),
    )
    part = expr(f"(position - 1) DIV {turns_per_part} AS part")
    parts = turns.groupBy("conv_id", part, "n_turns").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    empty_spans = array().cast("ARRAY<STRUCT<start: INT, end: INT>>")
    initial_state = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    return parts.select(
        *("conv_id", "part", "n_turns"),
        expr(
            "array_join(transform(turns, turn -> turn.head || turn.body), '') AS text"
        ),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
