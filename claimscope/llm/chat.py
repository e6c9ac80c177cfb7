"""Chat conversations rebuilt from an event log and rendered for training.

The log holds what happened to each message: text streamed in pieces, edits that
replace it, and regenerations that start it again. Events are gathered by message
(so a long conversation is shared between tasks), put in order and folded into
the final text. The template marks each turn with control strings; inside texts
the same strings are escaped, so a text can't forge a turn, and ``turns`` reads
the exact texts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """One backslash more between every "<" and "|" that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into one row per message: conv_id, message, role, text.

    ``events``: conv_id, message (its place in the conversation), seq (order of
    events), role, kind and text. "delta" appends its text, "edit" replaces all
    text so far, "regenerate" drops it; other kinds change nothing. An event that
    was delivered twice counts once. Null texts are empty; the role is the last
    one given, or empty.
    """
    one = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(one)).alias("log"))
    resets = F.transform("log", lambda e, k: F.when(e["kind"].isin("edit", "regenerate"), k).otherwise(-1))
    last = F.array_max(resets)
    kept = F.filter("log", lambda e, k: ((k > F.col("last")) & (e["kind"] == "delta")) | ((k == F.col("last")) & (e["kind"] == "edit")))
    roles = F.filter(F.col("log.role"), lambda role: role.isNotNull())
    return logs.withColumn("last", last).select(
        "conv_id", "message", F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Render messages (conv_id, message, role, text), in order of message, as one
    row per conversation: conv_id, formatted and loss, the spans (start, length;
    in code points) of what the model is to learn: the assistant's texts."""
    role = F.url_encode(F.coalesce("role", F.lit("")))
    text = escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("message", "role", "text")
    parts = messages.select("conv_id", "message", "role", "text", head.alias("head"), text.alias("body"))
    parts = parts.withColumns({"piece": F.concat("head", "body", F.lit(END)), "at": F.row_number().over(order)})
    before = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.length("piece")
    parts = parts.withColumn("loss", F.when(F.col("role") == LEARNED_ROLE, F.struct(
        (before + F.length("head")).cast("int").alias("start"), F.length("body").alias("length"))))
    rows = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "loss"))).alias("parts"))
    return rows.select("conv_id", F.array_join("parts.piece", "").alias("formatted"),
                       F.filter("parts.loss", lambda span: span.isNotNull()).alias("loss"))


def turns(formatted: Column) -> Column:
    """Read a formatted conversation back: an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        F.url_decode(F.substring(F.substring_index(piece, "\n", 1), len(START) + 1, 1 << 30)).alias("role"),
        unescaped(F.substring(piece, F.length(F.substring_index(piece, "\n", 1)) + 2, F.length(piece))).alias("text")))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped, nothing between."""
    return F.array_join(F.transform(loss, lambda span: unescaped(
        F.substring(formatted, span["start"] + 1, span["length"]))), "")
