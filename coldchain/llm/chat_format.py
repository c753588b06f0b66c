r"""Chat formatting that reads back exactly.

A turn becomes ``<|turn|>role<|text|>text<|end|>``. Each rendered conversation is parsed
again and compared with its source. Content that the parser takes for something else is
escaped and the conversation rendered anew, until what is read back is identical: a
backslash goes between ``<`` and ``|``, before any that stand there, and the parser removes
one. Escaped content holds no mark, so this ends. All of it is built-in SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TARGET_ROLE = "assistant"


def escape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*)\|", r"<\\$1|")


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<\\(\\*)\|", "<$1|")


def render(turns: Column) -> Column:
    """The segments of a conversation: ``text``, and whether a model learns from it (``loss``)."""
    def segment(text, loss=F.lit(False)):
        return F.struct(text.alias("text"), loss.alias("loss"))

    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(F.concat(F.lit(TURN), t.role, F.lit(TEXT))), segment(t.text, t.role == TARGET_ROLE), segment(F.lit(END)))))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def parse(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text holds."""
    turns = F.filter(F.split(formatted, re.escape(END)), lambda part: part != "")
    parts = F.transform(turns, lambda part: F.split(part, re.escape(TEXT), 2))
    return F.transform(parts, lambda part: F.struct(
        unescape(F.replace(part[0], F.lit(TURN), F.lit(""))).alias("role"), unescape(F.get(part, F.lit(1))).alias("text")))


def loss_text(segments: Column) -> Column:
    """All text that a model learns from, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def _reads_back(turns: Column, rendered: Column | None = None) -> Column:
    return parse(formatted_text(render(turns if rendered is None else rendered))) == turns


def _escaped(turn: Column) -> Column:
    return F.struct(escape(turn.role).alias("role"), escape(turn.text).alias("text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) for training.

    One row per ``conv_id`` with its ``segments`` in order (``text``, ``loss``). Joined, they are the
    formatted text, from which ``parse`` gives back all turns; ``loss`` marks the assistant's texts.

    Turns are ordered by ``turn``, null first, then role and text. Null roles and texts count as
    empty, repeated rows as turns of their own, and rows with a null conv_id as one conversation.
    Other columns are ignored. A conversation is one value, so its texts must fit in 2 GB.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("source"))
    # Only conversations that don't read back are tried again: first with the turns escaped
    # that conflict by themselves, then with all of them.
    once = whole.withColumn("plain", _reads_back(F.col("source")))
    some = F.transform("source", lambda t: F.when(_reads_back(F.array(t)), t).otherwise(_escaped(t)))
    twice = once.withColumn("written", F.when(F.col("plain"), F.col("source")).otherwise(some))
    exact = F.col("plain") | _reads_back(F.col("source"), F.col("written"))
    return twice.select("conv_id", render(
        F.when(exact, F.col("written")).otherwise(F.transform("source", _escaped))).alias("segments"))
