"""Conversations as training examples, one for each reply of the assistant.

A turn is written as ``### role: text</turn>`` and a newline.  Each assistant
turn becomes an example of its own: all turns before it are context, and only
its text is to be learned.  Control strings inside texts are escaped, so any
text comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>\n"
# Each control string and its escape.  The backslash comes first, so that
# escaping adds no ambiguity and unescaping in reverse order undoes it.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
ROLE_ESCAPES = (*ESCAPES, (": ", "\\c"))


def escape(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, code in escapes:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, code in reversed(escapes):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def expand_replies(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``example`` (from 0), ``text``, ``learn_from`` and ``learn_to`` (code points
    of ``text`` that the loss covers) and ``last``, true for the example with all turns.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are empty.
    Turns with equal numbers, repeated rows too, are all kept, in the order of role
    and text.  Turns after the last reply end in an example with nothing to learn, so
    that no turn is lost.  A conversation must fit one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = (conversations.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 "turn", role.alias("role"), text.alias("text")))).alias("turns")))
    heads = F.transform("turns", lambda t: F.struct(
        (t["role"] == learned_role).alias("learned"),
        F.concat(F.lit(START), escape(t["role"], ROLE_ESCAPES), F.lit(": ")).alias("head"),
        escape(t["text"]).alias("text")))
    written = turns.select("conv_id", heads.alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        F.element_at("turns", i)["learned"] | (i == F.size("turns"))))
    examples = written.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    reply = F.element_at("turns", F.col("end"))
    pieces = F.transform(F.slice("turns", F.lit(1), F.col("end")),
                         lambda t: F.concat(t["head"], t["text"], F.lit(END)))
    learned = F.when(reply["learned"], F.length(reply["text"])).otherwise(0)
    full = examples.select("conv_id", "example", F.array_join(pieces, "").alias("text"),
                           learned.alias("learned"), (F.col("end") == F.size("turns")).alias("last"))
    learn_to = F.length("text") - len(END)
    return full.select("conv_id", "example", "text", (learn_to - F.col("learned")).alias("learn_from"),
                       learn_to.alias("learn_to"), "last")


def learned_text(text: Column, learn_from: Column, learn_to: Column) -> Column:
    """The original text under the loss of an example."""
    return unescape(F.substring(text, learn_from + 1, learn_to - learn_from))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text."""
    written = F.filter(F.split(text, END, -1), lambda t: t != "")

    def turn(t: Column) -> Column:
        role = F.substring_index(F.substring(t, F.lit(len(START) + 1), F.length(t)), ": ", 1)
        start = F.length(role) + len(START) + 3
        return F.struct(unescape(role, ROLE_ESCAPES).alias("role"),
                        unescape(F.substring(t, start, F.length(t))).alias("text"))

    return F.transform(written, turn)
