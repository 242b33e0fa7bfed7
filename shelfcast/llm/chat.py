"""Chat formatting: rebuild conversations from their event log and render them for training.

A conversation arrives as a log of events: text streamed in pieces, edits and regenerations. The log
is folded into one final message per turn, and the messages are rendered into one training string per
conversation in which every turn is marked and only assistant text bears loss. Everything here is
built from native column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LOSS_ROLE = "assistant"

#: Strings that chat models read as control: any <|name|>, <s>, </s>, [INST] and [/INST]. An escaped one has
#: backslashes after its first character.
_CONTROL = r"(\|\w+\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one backslash into every control string, so that none is left; ``unescape`` takes it out again.

    A control string that already holds backslashes gets one more, which keeps the step reversible.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) from events (conv_id, turn, seq, kind, role, text).

    Events of a turn apply in order of ``seq``: ``delta`` appends its text, ``edit`` replaces what is there,
    ``regenerate`` discards what is there and starts again with its own text. Any other kind, null too,
    appends. An event delivered twice counts once. A null text is empty; the role is that of the last
    event that names one, else empty. Null ``conv_id`` or ``turn`` is a value like any other; null sorts
    first. Other columns are ignored. No events, no messages.
    """
    event = F.struct(
        F.col("seq").alias("seq"),
        F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False)).alias("resets"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.col("role").alias("role"),
    )
    log = events.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_set(event)).alias("log"))
    start = F.array_max(F.transform("log", lambda e, i: F.when(e["resets"], i + 1).otherwise(1)))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    return log.select(
        "conv_id", "turn",
        F.coalesce(F.try_element_at(roles, F.lit(-1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(F.slice("log", start, F.size("log")), lambda e: e["text"]), "").alias("text"),
    )


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``formatted`` holds each turn as ``<|im_start|>role<|im_sep|>text<|im_end|>`` in order of ``turn`` (ties by
    role, then text), with control strings inside roles and texts escaped. ``loss_spans`` lists the
    (start, end) code points of assistant texts, the only text that bears loss. Equal rows are separate
    turns. Null role or text is empty.
    """
    blank = lambda c: escape(F.coalesce(F.col(c), F.lit("")))
    escaped = messages.select("conv_id", "turn", blank("role").alias("role"), blank("text").alias("text"))
    rendered = escaped.withColumn("formatted", F.concat(F.lit(TURN), "role", F.lit(TEXT), "text", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("formatted")).over(before).cast("int") - len(END)
    span = F.when(F.col("role") == LOSS_ROLE, F.struct((F.col("end") - F.length("text")).alias("start"), "end"))
    turns = rendered.withColumn("end", end).select("conv_id", F.struct("end", "formatted", span.alias("span")).alias("turn"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return chats.select("conv_id", F.array_join("turns.formatted", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: conv_id, formatted, turns (array of role, text), loss_text.

    ``loss_text`` is the text under the loss mask, all spans joined with nothing between them.
    """
    parts = F.filter(F.split("formatted", _quoted(END)), lambda t: t != "")
    turns = F.transform(parts, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))
    # Each span ends where its turn does, so it is cut from the end of the turn, not counted from the start of the chat.
    bearing = F.filter(parts, lambda t: t.startswith(TURN + LOSS_ROLE + TEXT))
    loss = F.zip_with(bearing, "loss_spans", lambda t, s: unescape(F.right(t, s["end"] - s["start"])))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(loss, "").alias("loss_text"))


def _quoted(marker: str) -> str:
    return rf"\Q{marker}\E"


def chat_digests(events: DataFrame) -> DataFrame:
    """Format every conversation of an event log and digest what reads back from the formatted text.

    Per conversation: number of turns, SHA-256 of all turns (role and text, each followed by a newline),
    length and SHA-256 of the text that bears loss, and the formatted length, all in code points.
    """
    read = read_chats(render_chats(fold_events(events)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
