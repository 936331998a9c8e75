"""Chat formatting in turn-aligned windows of bounded length, with loss spans.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings that
occur inside roles or texts get a backslash after their first character (one
more if they have some already), so that they can't be mistaken for the
template's own marks and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow.llm.common import running_total

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What follows the first character of a control string: this template's marks
# and the sentence, instruction and system marks of other common templates.
CONTROL_TAIL = r"(\||/?s>|/?INST\]|</?SYS>>)"
TURNS_PER_BUCKET = 1000


def escape(text: Column) -> Column:
    """``text`` without any live control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, r"$1$2$3")


def token_estimate(text: Column) -> Column:
    """Tokens of a turn, taken as one per four characters plus the marks."""
    return F.ceil(F.char_length(text) / 4) + 4


def chat_windows(turns: DataFrame, budget: int = 2048) -> DataFrame:
    """Format conversations as training windows of about ``budget`` tokens.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Prefix sums of turn tokens assign every turn to one window, a quarter of
    the budget each, so turns are never cut.  A window starts with the
    conversation's system turn (if its first turn is one) and the turns that
    lie within a quarter of the budget before it, at least the turn directly
    before it, so that a reply never lacks its prompt; all are repeats and bear
    no loss.  The budget holds when no turn takes over a quarter of it; a longer
    turn is kept whole and its windows are as long as they need to be.

    Returns one row per window: ``conv_id, window, n_repeated`` (leading turns
    that are repeats), ``formatted`` and ``loss_spans``, an array of ``(start,
    length)`` in characters from 0 that covers each new assistant text.

    NULL roles and texts are empty; NULL turns come first; turns with equal
    numbers are ordered by role and text, and repeated rows stay; an empty
    table gives no windows."""
    part = budget // 4
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", token_estimate(F.col("text")))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    bucket = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BUCKET), F.lit(-(2**62)))
    rows = running_total(rows, "conv_id", bucket, order, F.col("tokens"), "before")
    rows = rows.withColumn("own", F.floor(F.col("before") / part))
    # A turn may be repeated in the next window, as history is as long as a window,
    # and in the window of the turn after it, which is farther on after a long turn.
    rows = rows.withColumn("after", F.col("before") + F.col("tokens"))
    placed = rows.withColumn("window", F.explode(F.array_distinct(F.array(
        F.col("own"), F.col("own") + 1, F.floor(F.col("after") / part))))).withColumn(
        "new", F.col("window") == F.col("own"))
    item = F.struct("before", "role", "text", "new", "after")
    windows = placed.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(item)).alias("items")).where(
        F.exists("items", lambda t: t["new"]))
    start = F.filter("items", lambda t: t["new"])[0]["before"]
    windows = windows.withColumn("start", start).withColumn("items", F.filter(
        "items", lambda t: t["new"] | (t["before"] >= F.col("start") - part) | (t["after"] == F.col("start"))))
    first = rows.where("before = 0 and role = 'system'").groupBy(F.col("conv_id").alias("of")).agg(
        F.min("text").alias("system"))
    windows = windows.join(first, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    lead = F.col("system").isNotNull() & (F.col("items")[0]["before"] > 0)
    system = F.struct(F.lit(0).cast("long").alias("before"), F.lit("system").alias("role"),
                      F.col("system").alias("text"), F.lit(False).alias("new"), F.lit(0).cast("long").alias("after"))
    windows = windows.withColumn("items", F.when(lead, F.concat(F.array(system), "items")).otherwise(F.col("items")))
    # Each turn in three pieces, so that the place of its text is known.
    pieces = F.transform("items", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("body"),
        (t["new"] & (t["role"] == "assistant")).alias("loss")))
    windows = windows.withColumn("pieces", pieces)
    empty = F.array().cast("array<struct<start:bigint,length:bigint>>")
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + F.char_length(p["head"]) + F.char_length(p["body"]) + len(END)).alias("at"),
            F.when(p["loss"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.char_length(p["head"])).alias("start"),
                F.char_length(p["body"]).cast("long").alias("length"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return windows.select(
        "conv_id", "window", F.size(F.filter("items", lambda t: ~t["new"])).alias("n_repeated"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted window, as an array of ``(role, text)``."""
    parts = F.transform(F.filter(F.split(formatted, r"<\|turn\|>"), lambda x: x != ""),
                        lambda x: F.split(x, r"<\|text\|>|<\|end\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Digests per conversation, read back from its formatted windows: all turns
    (role, line break, text, line break) and all text under the loss mask."""
    own = F.slice(parse_turns(F.col("formatted")), F.col("n_repeated") + 1, F.size(parse_turns(F.col("formatted"))) + 1)
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    turns = F.array_join(F.transform("own", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read_back = windows.withColumn("own", own).select(
        "conv_id", "window", F.size("own").alias("n"), turns.alias("turns"), learnt.alias("learnt"),
        F.char_length("formatted").alias("chars"))
    whole = read_back.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_windows"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "learnt"))).alias("windows"))
    text, loss = F.array_join("windows.turns", ""), F.array_join("windows.learnt", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(text, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")
