"""Rebuild conversations from an event log and render them as training text.

A log holds the events of messages in sequence: ``delta`` appends to a
message, ``edit`` replaces its text, and ``regenerate`` discards it and starts
anew.  A message's final text is what its events hold from the last edit or
regeneration on, so messages are folded one by one, and a conversation only
gathers its final messages.

Rendered text marks each turn; control strings inside texts are escaped so
that they can't end a turn, and reading back restores them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Control strings of common chat templates, with the backslashes that escaping has put into them.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash behind the first character of each control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Events of a table of finished turns (conv_id, turn, role, text).

    Each row is a message of one event.  Rows of a conversation that share a
    turn number keep their own messages, in order of role and text.
    """
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint")
    return turns.select("conv_id", order.alias("message"), order.alias("sequence"), F.lit("delta").alias("action"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """One row per message of the log: conv_id, message, role and final text.

    ``events`` has conv_id, message, sequence, action, role and text.  Null
    texts are empty; the role is that of the message's last event that has one.
    Events of equal sequence are taken in order of action and text, so repeated
    events repeat their text.  Unknown actions count as deltas.
    """
    step = F.struct("sequence", "action", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.when(F.col("action").isin("edit", "regenerate"), F.struct("sequence", "action"))
    folded = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(step)).alias("steps"),
        F.max(restart).alias("restart"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("sequence"))).alias("role"),
    )
    kept = F.filter("steps", lambda s: F.col("restart").isNull() | (F.struct(s["sequence"], s["action"]) >= F.col("restart")))
    return folded.select("conv_id", "message", "role", F.array_join(F.transform(kept, lambda s: s["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``segments`` and the ``formatted`` text they make.

    A segment is a piece of text and whether the model learns from it, which
    it does from the texts of assistant messages.  A null role is an empty one.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"), "text")
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.transform(
        F.array_sort(F.collect_list(turn)),
        lambda t: F.array(
            segment(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit("\n")), F.lit(False)),
            segment(escape(t["text"]), t["role"] == "assistant"),
            segment(F.lit(CLOSE), F.lit(False)),
        ),
    )
    rendered = messages.groupBy("conv_id").agg(F.flatten(pieces).alias("segments"))
    return rendered.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    heads = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.substring_index(p, "\n", 1))
    return F.zip_with(
        F.slice(parts, 1, F.size(parts) - 1),
        heads,
        lambda part, head: F.struct(
            F.url_decode(F.replace(head, F.lit(OPEN), F.lit(""))).alias("role"),
            unescape(F.substr(part, F.length(head) + 2)).alias("text"),
        ),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what reading the result back gives.

    Per conversation: turns and a digest of them; length and digest of all text
    the model learns from; length of the formatted text.
    """
    rendered = render(final_messages(turns_as_events(turns)))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = rendered.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"), F.length("formatted").alias("size"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.col("size").cast("bigint").alias("formatted_chars"),
    )
