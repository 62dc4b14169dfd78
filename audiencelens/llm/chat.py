"""Training text from chat logs, rebuilt from their events.

A log holds events (conv_id, seq, kind, role, text). Each conversation's
events are taken in order of ``seq`` and folded into final messages:

* ``message`` starts a message;
* ``delta`` adds text to the latest message, as a streamed answer does;
* ``edit`` and ``regenerate`` replace the latest message's text; the deltas
  that follow add to the new text.

Messages are then rendered with a template. Control strings inside texts and
roles are escaped, so a text can neither end its turn nor start another, and
the rendered text can be read back without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The template's own control strings and common ones of other templates,
#: as a first character and the rest.
CONTROL = r"([<\[])(\\*)(\|(?:turn|text|end)\|>|/?s>|/?INST\])"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put a backslash behind the first character of each control string.

    Control strings that already hold backslashes there get one more, so
    taking one away restores every text.
    """
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """conv_id, message (1, 2, ...), role and text after all edits.

    A null text or role counts as empty and an unknown or null kind as
    ``message``. Equal ``seq`` values are ordered by kind, role and text.
    Changes before a conversation's first message make a message of their
    own. Other columns are not read; no events give no messages.
    """
    kind = F.when(F.col("kind").isin("delta", "edit", "regenerate"), F.col("kind")).otherwise("message")
    read = events.select("conv_id", "seq", kind.alias("kind"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = W.partitionBy("conv_id").orderBy("seq", "kind", "role", "text")
    so_far = order.rowsBetween(W.unboundedPreceding, W.currentRow)
    numbered = read.select(
        "conv_id", "role", "text",
        F.row_number().over(order).alias("n"),
        F.count(F.when(F.col("kind") == "message", 1)).over(so_far).alias("message"),
        F.count(F.when(F.col("kind") != "delta", 1)).over(so_far).alias("version"),
    )
    folded = numbered.groupBy("conv_id", "message").agg(
        F.min(F.struct("n", "role"))["role"].alias("role"),
        F.sort_array(F.collect_list(F.struct("n", "version", "text"))).alias("parts"),
        F.max("version").alias("last"),
    )
    last = F.filter("parts", lambda part: part["version"] == F.col("last"))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(last, lambda part: part["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """conv_id, the formatted conversation and its loss spans.

    ``loss_spans`` holds the start (from 0) and length, in characters of
    ``formatted``, of each assistant text. A conversation becomes one text,
    so it has to fit in a task's memory.
    """
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    size = F.char_length("head") + F.char_length("body") + len(END)
    before = W.partitionBy("conv_id").orderBy("message").rowsBetween(W.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("head")
    span = F.when(F.col("role") == TRAINED_ROLE, F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length")))
    turn = F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn"))
    return (
        turns.select("conv_id", turn.alias("turn"), span.alias("span"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.sort_array(F.collect_list("span")).alias("loss_spans"))
        .select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold every conversation's events and render the final messages."""
    return render(final_messages(events))


def parsed_turns(formatted: Column) -> Column:
    """Turns (role, text) read back from formatted text."""
    parts = F.split(formatted, F.lit(r"<\|turn\|>"))
    turns = F.slice(parts, F.lit(2), F.size(parts))
    body_start = F.lit(len(TEXT) + 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        start = F.char_length(role) + body_start
        body = F.substring(part, start, F.char_length(part) - start + 1 - len(END))
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    return F.transform(turns, turn)


def spanned_text(formatted: Column, spans: Column) -> Column:
    """The texts that the spans mark in formatted text, unescaped and joined."""

    mark = F.lit(b"\x00\x00\xfe\xff")

    def cut(wide: Column) -> Column:
        def text(span: Column) -> Column:
            start, length = ((span[name] * 4).cast("int") for name in ("start", "length"))
            # The decoder drops one leading mark, so that a text's own U+FEFF stays.
            return unescaped(F.decode(F.concat(mark, F.substring(wide, start + 1, length)), "UTF-32"))

        return F.array_join(F.transform(spans, text), "")

    # Four bytes for each character, so that no cut has to count characters from the start.
    return F.transform(F.array(F.encode(formatted, "UTF-32")), cut)[0]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted text and loss spans."""
    loss = spanned_text(F.col("formatted"), F.col("loss_spans"))
    turns = formatted.select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(told, "").alias("told"),
        "loss",
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", "n_turns",
        F.sha2(F.col("told").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
