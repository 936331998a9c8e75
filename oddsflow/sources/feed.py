"""Landed price-stream lines: validity, classification and distinct messages.

Input rows are ``(batch_id, source_file, line_no, received_at, line)``.  A
file landed twice yields identical rows; a message resent verbatim or with
its members reordered yields different lines with the same JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow import schemas
from oddsflow.functions.json import (
    canonical_json,
    is_single_object,
    is_single_object_text,
    parse_document,
    wrapped_document,
)

# Case-sensitive substrings that mark control and heartbeat messages.
CONTROL_TOKENS = ("HEARTBEAT", "connection", "status")

# Narrow view of a line, enough to classify it.
_LINE_HEAD = "initialClk string, clk string, pt bigint, ct string, mc array<struct<id: string>>"


def with_validity(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``is_object`` (exactly one JSON object), ``canonical`` (its canonical
    text, NULL otherwise) and ``has_markets`` (its ``mc`` member is an array),
    all from a single parse of the text.

    Filter on these columns only after an aggregation: a filter directly above
    would be pushed below this projection and parse every line again."""
    w = wrapped_document(F.col(text))
    return (
        lines.withColumn("__w", w)
        .withColumn("is_object", is_single_object(F.col(text), F.col("__w")))
        .withColumn("canonical", F.when(F.col("is_object"), canonical_json(F.col(text), F.col("__w"))))
        .withColumn(
            "has_markets",
            F.coalesce(
                F.col("is_object")
                & F.try_variant_get(F.col("__w"), "$[0].mc", "array<variant>").isNotNull(),
                F.lit(False),
            ),
        )
        .drop("__w")
    )


def may_hold_markets(text: Column) -> Column:
    """Cheap necessary test for a member named ``mc``: the raw text holds
    ``"mc"`` or spells a name with a unicode escape."""
    return text.contains('"mc"') | text.contains("\\u")


def line_head(lines: DataFrame) -> DataFrame:
    """Add ``head``: the members that classify a line (valid objects only)."""
    return lines.withColumn(
        "head", F.when(F.col("is_object"), parse_document(F.col("line"), _LINE_HEAD))
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); landed copies are identical rows."""
    return lines.dropDuplicates(["source_file", "line_no"])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Kind of every distinct line: image, change, heartbeat, control or reject,
    with its clock token and integer publish time."""
    head = line_head(with_validity(lines))
    h = F.col("head")
    kind = (
        F.when(~F.col("is_object"), "reject")
        .when(h["initialClk"].isNotNull(), "image")
        .when(F.col("has_markets"), "change")
        .when(h["ct"] == "HEARTBEAT", "heartbeat")
        .otherwise("control")
    )
    classified = head.select(
        "batch_id", "source_file", "line_no",
        kind.alias("kind"),
        F.when(kind == "image", h["initialClk"]).when(F.col("is_object"), h["clk"]).alias("token"),
        F.when(F.col("is_object"), h["pt"]).alias("pt"),
    )
    return distinct_lines(classified)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines that are not exactly one JSON object, text unchanged."""
    flagged = lines.filter(~is_single_object_text(F.col("line")))
    return distinct_lines(flagged.select("batch_id", "source_file", "line_no", "line"))


def has_control_token(text: Column) -> Column:
    """True when the text contains any control token (case-sensitive)."""
    cond = F.lit(False)
    for token in CONTROL_TOKENS:
        cond = cond | text.contains(token)
    return cond


def drop_control_messages(lines: DataFrame) -> DataFrame:
    """Valid lines kept as data: any line with an array ``mc``, and any other line
    free of control tokens.  A market definition mentioning ``status`` inside a
    data message does not drop it."""
    v = with_validity(lines)
    keep = F.col("is_object") & (F.col("has_markets") | ~has_control_token(F.col("line")))
    per_line = v.groupBy("source_file", "line_no").agg(
        F.first("batch_id").alias("batch_id"), F.bool_or(keep).alias("__keep")
    )
    return per_line.filter("__keep").select("batch_id", "source_file", "line_no")


def distinct_messages(lines: DataFrame, first_line: bool = False, all_batches: bool = False) -> DataFrame:
    """One row per distinct message (equal JSON values count once).

    Columns: ``msg_key`` (a digest of the canonical text), ``canonical``,
    ``batch_id`` (smallest batch holding it), ``msg`` (the message read with the
    declared feed schema) and, with ``first_line``,
    ``line`` of its first landed line (smallest source_file, then line_no);
    with ``all_batches``, ``batches``: every batch holding it.  Only lines that
    are one JSON object with an array ``mc`` count as messages.

    Each line is parsed once.  Messages are grouped by their digest, so that rows
    are sorted and compared by a short key whatever their length, and each
    message leaves a task once.  The message test is an aggregate output so it
    is not re-evaluated below the parse."""
    cand = with_validity(lines.filter(may_hold_markets(F.col("line"))))
    cand = cand.withColumn("msg_key", F.sha2("canonical", 256))
    aggs = [F.first("canonical").alias("canonical"), F.min("batch_id").alias("batch_id"), F.bool_or("has_markets").alias("__keep")]
    if first_line:
        aggs.append(F.min(F.struct("source_file", "line_no", "line")).alias("first"))
    if all_batches:
        aggs.append(F.collect_set("batch_id").alias("batches"))
    grouped = cand.groupBy("msg_key").agg(*aggs).filter("__keep")
    # Tie the parsed message to the aggregate's flag: a filter inferred from a
    # later explode of ``msg`` then refers to an aggregate output and stays
    # above the aggregation instead of re-parsing every landed line.
    parsed = grouped.withColumn(
        "msg", F.when(F.col("__keep"), parse_document(F.col("canonical"), schemas.FEED_MESSAGE))
    ).drop("__keep")
    if first_line:
        parsed = parsed.withColumn("line", F.col("first")["line"]).drop("first")
    return parsed


def data_batches(lines: DataFrame) -> DataFrame:
    """Batch ids holding at least one data message (a line that is one JSON
    object with an array ``mc``).  One narrow row per batch leaves the
    aggregation, and the test is its output, so it is not re-evaluated below
    the parse."""
    cand = with_validity(lines.filter(may_hold_markets(F.col("line"))))
    return cand.groupBy("batch_id").agg(F.bool_or("has_markets").alias("__data")).filter("__data").select(
        "batch_id"
    )


def message_token(msg: Column) -> Column:
    """initialClk for a snapshot (image), else clk."""
    return F.coalesce(msg["initialClk"], msg["clk"])


def message_sizes(messages: DataFrame) -> DataFrame:
    """Per distinct message: batch, token, pt, market count, runner change count."""
    m = F.col("msg")
    return messages.select(
        "batch_id",
        message_token(m).alias("token"),
        m["pt"].alias("pt"),
        m["initialClk"].isNotNull().alias("is_image"),
        F.size(m["mc"]).cast("int").alias("markets"),
        F.aggregate(
            m["mc"], F.lit(0), lambda acc, e: acc + F.coalesce(F.size(e["rc"]), F.lit(0))
        ).cast("int").alias("runners"),
    )


def batch_window_start_ms(batch_id: Column) -> Column:
    """Capture window start of a batch id ``YYYYMMDDTHHMMSS`` in epoch ms (UTC)."""
    return F.unix_millis(F.try_to_timestamp(batch_id, F.lit("yyyyMMdd'T'HHmmss")))


def first_message_images(lines: DataFrame) -> DataFrame:
    """Per batch, the earliest data line counted as the batch's snapshot: smallest
    pt (NULL last), then source_file, then line_no."""
    head = line_head(with_validity(lines))
    h = F.col("head")
    cand = F.when(
        F.col("has_markets"),
        F.struct(
            h["pt"].isNull().alias("pt_missing"), h["pt"].alias("pt"),
            F.col("source_file"), F.col("line_no"),
            message_token(h).alias("token"),
        ),
    )
    first = head.groupBy("batch_id").agg(F.min(cand).alias("o")).filter(F.col("o").isNotNull())
    return first.select(
        "batch_id", F.col("o.token").alias("token"), F.col("o.pt").alias("pt"),
        F.col("o.source_file").alias("source_file"), F.col("o.line_no").alias("line_no"),
    )


def feed_lateness(lines: DataFrame) -> DataFrame:
    """Per batch: data messages with an integer pt, how many precede the capture
    window start, and the largest lag in ms."""
    head = line_head(with_validity(lines))
    pt = F.when(F.col("has_markets"), F.col("head")["pt"])
    per_line = head.groupBy("source_file", "line_no").agg(
        F.first("batch_id").alias("batch_id"), F.max(pt).alias("pt")
    ).filter(F.col("pt").isNotNull())
    ws = batch_window_start_ms(F.col("batch_id"))
    lag = ws - F.col("pt")
    late = F.col("pt") < ws
    return per_line.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.max(F.when(late, lag)).alias("max_late_ms"),
    )
