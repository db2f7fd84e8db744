"""Chat formatting with Spark expressions only, with a loss mask and a way back.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``.  Neighbouring
turns of one role share one such block; ``<|im_sep|>`` stands between their
texts.  Control strings of this and of other common templates are escaped
inside texts by a backslash after their first character, one more if there
are some already, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates, after their first character.
CONTROL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|\|eot_id\|>|/?s>|/?INST\]|/?SYS>>)"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def escape_role(role: Column) -> Column:
    """A role on one line: the line end closes it, so line ends and backslashes inside are written as ``\\n`` and ``\\\\``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    pieces = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(pieces, lambda piece: F.replace(piece, F.lit("\\n"), F.lit("\n"))), "\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row (conv_id, formatted, segments) per conversation.

    ``segments`` cuts ``formatted`` into pieces with a flag ``learned``, true
    for exactly the assistant texts: the loss mask.  Turns come in order of
    ``turn``, NULL first; equal turns by role and text.  A NULL text or role is
    empty.  Rows with a NULL conversation id form one conversation.
    """
    turns = rows.select(
        F.col(conv_id).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            escape_role(F.coalesce(F.col(role), F.lit(""))).alias("role"),
            escape(F.coalesce(F.col(text), F.lit(""))).alias("text"),
        ).alias("turn"),
    )

    def pieces(sorted_turns: Column) -> Column:
        def of_turn(item: Column, i: Column) -> Column:
            follows = (i > 0) & (F.get(sorted_turns, i - 1)["role"] == item["role"])
            goes_on = F.coalesce(F.get(sorted_turns, i + 1)["role"] == item["role"], F.lit(False))
            opening = F.when(follows, F.lit(SEPARATOR)).otherwise(F.concat(F.lit(START), item["role"], F.lit("\n")))
            return F.array(
                F.struct(opening.alias("text"), F.lit(False).alias("learned")),
                F.struct(item["text"].alias("text"), (item["role"] == LEARNED_ROLE).alias("learned")),
                F.struct(F.when(goes_on, F.lit("")).otherwise(F.lit(END + "\n")).alias("text"), F.lit(False).alias("learned")),
            )

        return F.flatten(F.transform(sorted_turns, of_turn))

    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    # A one-element array binds the sorted turns to a name, so that they are sorted once.
    merged = collected.select("conv_id", F.explode(F.transform(F.array("turns"), pieces)).alias("segments"))
    return merged.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda block: block != "")

    def of_block(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.call_function("substring", block, F.length(role) + 2, F.length(block) - F.length(role) - len("\n" + END + "\n"))
        return F.transform(
            F.split(body, r"<\|im_sep\|>"), lambda text: F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, of_block))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    learned = F.filter(segments, lambda piece: piece["learned"])
    return F.array_join(F.transform(learned, lambda piece: unescape(piece["text"])), "")


def conversation_digest(rows: DataFrame) -> DataFrame:
    """Counts and digests per conversation, taken from what reading back the formatted text gives."""
    back = format_conversations(rows).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")
    )
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
