"""Format conversations as training text, and read them back.

A turn is written as a header line, its text and an end line. Neighbouring turns
of one role share a header, with a line between their texts::

    ### user
    How do I
    <and>
    sort a list?
    </turn>

In roles and texts, a backslash precedes every ``\\``, ``<`` and ``#``. So a
control line, which has a ``<`` right after a line break, can't come from a text.
A line break in a role is written as ``\\n``, so that its header stays one line.
Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT = "\n<and>\n"
END = "\n</turn>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<#])", r"\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\<#])", "$1")


def header_line(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\n"))


def read_header(line: Column) -> Column:
    """The role of a header line. Escaped backslashes are set apart first, as one may stand before an n."""
    parts = F.transform(F.split(line, r"\\\\", -1), lambda part: unescaped(F.replace(part, F.lit("\\n"), F.lit("\n"))))
    return F.array_join(parts, "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) for each conversation of ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``; those with the same number in the
    order of role and text. A null role or text is empty, and a null conv_id is a
    conversation of its own. ``segments`` are the parts of ``formatted`` in
    order, each with ``loss``: true for the text of an assistant's turn.
    """
    line = F.coalesce("role", F.lit("")).alias("role")
    turn = F.struct("turn", line, F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def parts(item: Column, at: Column) -> Column:
        before, after = F.get("turns", at - 1)["role"], F.get("turns", at + 1)["role"]
        header = F.when(before.eqNullSafe(item["role"]), "").otherwise(F.concat(F.lit("### "), header_line(item["role"]), F.lit("\n")))
        closing = F.when(after.eqNullSafe(item["role"]), NEXT).otherwise(END)
        pieces = [(header, F.lit(False)), (escaped(item["text"]), item["role"] == "assistant"), (closing, F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces])

    segments = F.filter(F.flatten(F.transform("turns", parts)), lambda part: part["text"] != "")
    made = collected.select("conv_id", segments.alias("segments"))
    return made.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, those of one role set apart again."""

    def turns(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = read_header(F.substr(header, F.lit(5)))
        texts = F.split(F.substr(block, F.char_length(header) + 2), NEXT, -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    blocks = F.split(formatted, END, -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text that bears loss.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    The first digest is over role, line break, text and line break of each turn,
    the second over the assistant's texts in order.
    """
    made = format_conversations(turns)
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda part: part["loss"]), lambda part: unescaped(part["text"]))
    read = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(loss, "").alias("loss"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
