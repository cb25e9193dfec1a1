"""Formats conversations as training text, with a mask of what the model learns.

All turns of a conversation are collected and sorted by turn, role and text. Adjacent turns of one role become one
block:

    <|start|>role<|text|>first text<|next|>second text<|end|>

Control strings inside roles and texts (these markers and those of common chat
templates) get a backslash after their first character, and one that already
has backslashes there gets one more, so every text can be read back exactly.
``loss`` lists the spans of the texts of the learned role, in code points, end
exclusive. Everything is a Spark expression.

A null text or role counts as empty; rows without a turn number come first.
Repeated rows are turns of their own. Rows without a conversation id form one
conversation. An empty table gives an empty result. Other columns are ignored.
A conversation becomes one value, so it must fit into a task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstack.llm.expressions import bind

LEARNED_ROLE = "assistant"
START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"

#: What follows the first character of a control string: <| <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
TAIL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + TAIL, "$1$2$3")


def _pieces(turns: Column) -> Column:
    """Per turn the markers before its text, and the text; a turn whose role is the last one's joins its block."""

    def piece(turn: Column, i: Column) -> Column:
        before = F.get(turns, i - 1)["role"]
        opening = F.concat(F.lit(START), turn["role"], F.lit(TEXT))
        marks = F.when(i == 0, opening).when(before == turn["role"], NEXT).otherwise(F.concat(F.lit(END), opening))
        return F.struct(marks.alias("marks"), turn["text"].alias("text"), turn["role"].alias("role"))

    return F.transform(turns, piece)


def _loss_spans(pieces: Column, learned_role: str) -> Column:
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    first = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["marks"])
        end = start + F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(piece["role"] == learned_role, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(pieces, first, add, lambda done: done["spans"])


def format_conversations(rows: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``formatted`` text and the spans of ``loss``."""
    text, role = (escape(F.coalesce(name, F.lit(""))).alias(name) for name in ("text", "role"))
    turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    pieces = rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", bind(F.col("turns"), _pieces).alias("pieces"))
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["marks"], p["text"])), "")
    return pieces.select(
        "conv_id", F.concat(joined, F.lit(END)).alias("formatted"), _loss_spans(F.col("pieces"), learned_role).alias("loss")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""

    def block_turns(block: Column) -> Column:
        def turns(parts: Column) -> Column:
            role = unescape(F.substring(parts[0], len(START) + 1, 2**31 - 1))
            texts = F.slice(parts, 2, F.size(parts) - 1)
            return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

        return bind(F.split(block, r"<\|text\|>|<\|next\|>"), turns)

    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda block: block != "")
    return F.flatten(F.transform(blocks, block_turns))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    texts = F.transform(loss, lambda span: unescape(F.substring(formatted, span["start"] + 1, span["end"] - span["start"])))
    return F.array_join(texts, "")
