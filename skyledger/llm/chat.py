"""Chat transcripts from event logs, rendered for training.

A log holds one row per event of a conversation. Events are folded in sequence order:
``message`` starts a message, ``delta`` appends to it, ``edit`` replaces its text, and
``regenerate`` clears it for the deltas that follow. The final messages are rendered
between turn marks. Marks that occur inside texts are escaped reversibly, so a
transcript can be read back exactly. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """No ``<|`` is left: a backslash goes between, one more than the text has there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role fills one line, so its line feeds are written with a backslash."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id``, ``position``, ``role`` and ``text`` of each message after all its events.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``.
    Messages stand in the order of their first event. An event delivered twice counts
    once. Null roles and texts are empty; the last role given holds.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    resets = F.transform(F.filter("log", lambda e: e["kind"] != "delta"), lambda e: e["seq"])
    roles = F.transform(F.filter("log", lambda e: e["role"].isNotNull()), lambda e: e["role"])
    return folded.withColumn("since", F.coalesce(F.array_max(resets), F.col("log")[0]["seq"])).select(
        "conv_id",
        F.col("log")[0]["seq"].alias("position"),
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(F.filter("log", lambda e: e["seq"] >= F.col("since")), lambda e: e["text"]), "").alias("text"),
    )


def render(events: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss``: the spans (``start``, ``length``) to learn from.

    Spans count code points of ``formatted`` and cover the assistant's texts alone.
    """
    by_conversation = events.repartition("conv_id")  # all further steps keep this partitioning
    before = Window.partitionBy("conv_id").orderBy("position", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    turns = (
        final_messages(by_conversation)
        .select("*", opening.alias("opening"), escape(F.col("text")).alias("body"))
        .withColumn("turn", F.concat("opening", "body", F.lit(END + "\n")))
        .withColumn("at", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)))
    )
    span = F.struct((F.col("at") + F.length("opening")).alias("start"), F.length("body").alias("length"))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "turn"))), lambda t: t["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == LEARNED_ROLE, span))).alias("loss"),
    )


def read_turns(formatted: Column | str) -> Column:
    """The turns (``role``, ``text``) of a rendered transcript."""
    marked = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(marked, 1, F.size(marked) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            _unescape_role(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text"),
        ),
    )


def learned_text(formatted: Column | str, loss: Column | str) -> Column:
    """The text under the loss spans, unescaped and joined."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (formatted, loss))
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), s["length"]))), "")
