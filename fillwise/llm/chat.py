"""Render conversations as training text that parses back into the same turns.

A turn is rendered as::

    ### role
    text
    </turn>

The role stands on the header's line (``%`` and line feeds in it are
percent-encoded).  ``###`` and ``</turn>`` are control strings.  A conversation is
first rendered as it is and parsed again; the parser rejects texts in which a
control string stands bare.  If it does not recover exactly the source turns,
control strings inside the texts get a backslash in front and the result is
parsed once more.  Removing one backslash before each control string
restores the text, whatever backslashes it held before.

Null roles and texts count as empty.  Turns are ordered by turn number (nulls
first), then role and text; repeated rows stay repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, END = "###", "</turn>"
BREAK = f"\n{END}\n"


def escape_text(text: Column) -> Column:
    for control in (HEADER, END):
        text = F.replace(text, F.lit(control), F.lit("\\" + control))
    return text


def unescape_text(text: Column) -> Column:
    """The source text, or null where a control string stands bare."""
    plain, rest = text, text
    for control in (HEADER, END):
        plain = F.replace(plain, F.lit("\\" + control), F.lit(control))
        rest = F.replace(rest, F.lit("\\" + control), F.lit(" "))
    return F.when(~rest.contains(HEADER) & ~rest.contains(END), plain)


def _render(turns: Column, text) -> Column:
    """``text`` maps a turn's text to what stands in the rendered turn."""
    def one(t):
        role = F.replace(F.replace(t["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
        return F.concat(F.lit(HEADER + " "), role, F.lit("\n"), text(t["text"]), F.lit(BREAK))
    return F.array_join(F.transform(turns, one), "")


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as ``array<struct<role,text>>``."""
    pieces = F.split(formatted, BREAK)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def one(piece):
        header = F.substring_index(piece, "\n", 1)
        role = F.substring(header, len(HEADER) + 2, F.length(header))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        body = F.substring(piece, F.length(header) + 2, F.length(piece))
        return F.struct(role.alias("role"), unescape_text(body).alias("text"))
    return F.transform(pieces, one)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, the turns parsed back from it
    (``turns``), the texts to compute the loss on (``loss_texts``) and whether
    control strings had to be escaped (``escaped``).

    A conversation that still does not parse back raises an error.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("text"))
    source = F.transform(F.array_sort(F.collect_list(row)), lambda t: F.struct(t["role"], t["text"]))
    plain = (turns.groupBy(F.col(conversation).alias(conversation)).agg(source.alias("source"))
             .withColumn("plain", _render(F.col("source"), lambda t: t)))
    checked = (plain.withColumn("escaped", parse_turns(F.col("plain")) != F.col("source"))
               .withColumn("formatted", F.when(F.col("escaped"), _render(F.col("source"), escape_text))
                           .otherwise(F.col("plain")))
               .withColumn("turns", parse_turns(F.col("formatted"))))
    same = F.when(F.col("turns") == F.col("source"), F.col("turns")).otherwise(
        F.raise_error(F.lit("a rendered conversation does not parse back into its turns")))
    return (checked.withColumn("turns", same)
            .withColumn("loss_texts", F.transform(F.filter("turns", lambda t: t["role"] == learn_role), lambda t: t["text"]))
            .select(conversation, "formatted", "turns", "loss_texts", "escaped"))
