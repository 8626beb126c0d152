"""Conversations as one training string each, with the part that is learned marked.

A message opens with ``<|im_start|>role`` and a line break and closes with
``<|im_end|>`` and a line break. Adjacent turns of one role share a message, with
``<|im_sep|>`` between them. Control strings inside texts get a backslash between
``<`` and ``|`` (one more for each that is there), so they can't end or start anything
and the original text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SEPARATOR, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learned: str = "assistant") -> DataFrame:
    """``(conversation, segments, formatted)``: one row per conversation id.

    ``segments`` is an array of ``(text, in_loss)`` that joins to ``formatted``; only the
    texts of the ``learned`` role are in the loss. Turns are taken in order of turn, then
    role, then text (null first); repeated rows are kept, null role and text read as
    empty, a null conversation id is a conversation of its own, and an empty table gives
    no rows. Roles are URL-encoded, which leaves plain names as they are. A conversation
    becomes one value, so it must fit into one row.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.struct(F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                 F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).alias("item"))
    sorted_turns = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("item")).alias("turns"))
    t = F.col("turns")
    starts = F.filter(F.sequence(F.lit(0), F.size(t) - 1), lambda i: (i == 0) | (F.get(t, i)["role"] != F.get(t, i - 1)["role"]))
    found = sorted_turns.withColumn("starts", starts)
    s = F.col("starts")
    messages = F.transform(s, lambda begin, i: F.struct(
        F.get(t, begin)["role"].alias("role"),
        F.transform(F.slice(t, begin + 1, F.coalesce(F.get(s, i + 1), F.size(t)) - begin), lambda x: escape(x["text"])).alias("texts")))
    found = found.select("conversation", messages.alias("messages"))

    def segment(value: Column, in_loss: Column) -> Column:
        return F.struct(value.alias("text"), in_loss.alias("in_loss"))

    def pieces(message: Column) -> Column:
        head = F.concat(F.lit(OPEN), F.url_encode(message["role"]), F.lit("\n"))
        body = F.flatten(F.transform(message["texts"], lambda x, i: F.array(
            segment(F.when(i == 0, head).otherwise(F.lit(SEPARATOR)), F.lit(False)), segment(x, message["role"] == learned))))
        return F.concat(body, F.array(segment(F.lit(CLOSE), F.lit(False))))

    found = found.select("conversation", F.flatten(F.transform("messages", pieces)).alias("segments"))
    return found.select(F.col("conversation").alias(conversation), "segments", F.array_join(F.col("segments")["text"], "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    def turns(message: Column) -> Column:
        role = F.url_decode(F.substring_index(message, "\n", 1))
        body = F.substring(message, F.instr(message, "\n") + 1, F.length(message))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    messages = F.split(formatted, r"<\|im_end\|>\n(?:<\|im_start\|>)?")
    inner = F.slice(messages, 1, F.size(messages) - 1)
    return F.flatten(F.transform(inner, lambda m: turns(F.regexp_replace(m, r"^<\|im_start\|>", ""))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned text, read back from the formatted string.

    ``turns`` has the columns ``conv_id, turn, role, text``.
    """
    found = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.filter("segments", lambda s: s["in_loss"])
    found = found.withColumn("learned", F.array_join(F.transform(learned, lambda s: unescape(s["text"])), ""))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
