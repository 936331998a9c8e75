"""Price-stream lines to ticks, and the feed-level reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import schemas, session
from oddsflow.functions.time import utc_day
from oddsflow.operators import feed as feed_ops
from oddsflow.sources import feed as feed_src
from oddsflow.sources.sinks import materialize, replace_table
from oddsflow.sources.tables import FEED_LINES, read_table


def odds_ticks(lines: DataFrame, grain: str = "runner", with_flag: bool = False,
               with_batch: bool = False) -> DataFrame:
    """Landed lines to one best back and lay price row per distinct message,
    market change and runner change (``grain="runner"``), or per message and
    market change with runner fields maximised as text (``grain="message"``).

    Lines that are not exactly one JSON object, and objects without an array
    ``mc`` (control and heartbeat messages), give nothing.  ``with_flag`` adds
    ``is_image``; ``with_batch`` adds the smallest batch holding the message."""
    messages = feed_src.distinct_messages(lines)
    if grain == "runner":
        return feed_ops.ticks_from_messages(messages, with_flag, with_batch)
    if grain == "message":
        return feed_ops.message_grain_ticks(messages)
    raise ValueError(f"unknown grain {grain!r}")


def tick_day(ticks: DataFrame) -> DataFrame:
    """Add ``tick_day``, the UTC date of the epoch-ms ``timestamp``."""
    return ticks.withColumn("tick_day", utc_day("timestamp"))


def store_ticks(ticks: DataFrame, path: str) -> DataFrame:
    """Write ticks partitioned by tick day and return the stored table."""
    stored = materialize(tick_day(ticks), path, ["tick_day"])
    return stored.drop("tick_day")


def quarantine_rejects(lines: DataFrame, path: str) -> None:
    """Write lines that are not one JSON object to a quarantine table."""
    replace_table(feed_src.rejected_lines(lines), path)


def load_ticks(spark: SparkSession, root: str, work: str, with_flag: bool = False,
               with_batch: bool = False, quarantine: bool = False) -> DataFrame:
    """The tick job on the landed feed: optionally quarantine malformed lines,
    drop control messages, write the tick table under ``work`` partitioned by
    day and return it."""
    lines = read_table(spark, root, FEED_LINES)
    if quarantine:
        quarantine_rejects(lines, f"{work}/feed_rejects")
    ticks = odds_ticks(lines, with_flag=with_flag, with_batch=with_batch)
    return store_ticks(ticks, f"{work}/ticks")


def run_odds_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of the whole landed feed, as stored in the tick table."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "odds_ticks")
    return load_ticks(spark, root, work, quarantine=True).select(*schemas.TICK_COLUMNS)


def run_odds_ticks_message_grain(spark: SparkSession, root: str) -> DataFrame:
    """The collapsed message-grain tick table."""
    session.prepare(spark)
    return odds_ticks(read_table(spark, root, FEED_LINES), grain="message")


def run_scan_feed(spark: SparkSession, root: str) -> DataFrame:
    """Kind, clock token and publish time of every distinct landed line."""
    session.prepare(spark)
    return feed_src.classify_lines(read_table(spark, root, FEED_LINES))


def run_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not exactly one JSON object, written to a quarantine table."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "feed_rejects")
    rejects = feed_src.rejected_lines(read_table(spark, root, FEED_LINES))
    return materialize(rejects, f"{work}/feed_rejects")


def run_drop_control_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines kept as data messages."""
    session.prepare(spark)
    return feed_src.drop_control_messages(read_table(spark, root, FEED_LINES))


def run_first_message_images(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the earliest data message taken as the batch's snapshot."""
    session.prepare(spark)
    return feed_src.first_message_images(read_table(spark, root, FEED_LINES))


def _message_sizes(spark: SparkSession, root: str, images: bool) -> DataFrame:
    sizes = feed_src.message_sizes(feed_src.distinct_messages(read_table(spark, root, FEED_LINES)))
    return sizes.filter(F.col("is_image") == F.lit(images)).select(
        "batch_id", "token", "pt", "markets", "runners"
    )


def run_feed_images(spark: SparkSession, root: str) -> DataFrame:
    """Distinct snapshot messages with their size."""
    session.prepare(spark)
    return _message_sizes(spark, root, images=True)


def run_feed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change messages with their size."""
    session.prepare(spark)
    return _message_sizes(spark, root, images=False)


def run_market_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every market change of every distinct message."""
    session.prepare(spark)
    messages = feed_src.distinct_messages(read_table(spark, root, FEED_LINES))
    return feed_ops.market_changes(messages)


def run_feed_ladder_levels(spark: SparkSession, root: str) -> DataFrame:
    """Ladder entries of runner changes cut to the best level."""
    session.prepare(spark)
    messages = feed_src.distinct_messages(read_table(spark, root, FEED_LINES))
    return feed_ops.limit_ladder(messages, levels=1)


def run_unique_markets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct markets with ticks, replacing the distinct-markets table."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "unique_markets")
    ticks = odds_ticks(read_table(spark, root, FEED_LINES))
    return materialize(feed_ops.distinct_markets(ticks), f"{work}/unique_markets")


def run_feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, data messages published before the capture window began."""
    session.prepare(spark)
    return feed_src.feed_lateness(read_table(spark, root, FEED_LINES))


def run_runner_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Every member of every runner change, unknown members included, spelled as
    in the message's first landed line."""
    from oddsflow.operators.runner_fields import unpivot_runner_fields

    session.prepare(spark)
    messages = feed_src.distinct_messages(read_table(spark, root, FEED_LINES), first_line=True)
    return unpivot_runner_fields(messages)


# Plain SQL (DuckDB, over the landed tables as views) for the line-level
# reports; each states the same result as the job above it in plain SQL.
_VALID_LINES_SQL = """
WITH l AS (SELECT DISTINCT batch_id, source_file, line_no, line FROM feed_lines),
v AS (
  SELECT *, coalesce(json_valid(trim(line, ' \t\r\n'))
                     AND try(json_type(trim(line, ' \t\r\n'))) = 'OBJECT', false) AS ok
  FROM l
),
h AS (
  SELECT *,
    CASE WHEN ok THEN json_type(line, '$.mc') = 'ARRAY' ELSE false END AS has_mc,
    CASE WHEN ok AND json_type(line, '$.pt') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(line, '$.pt') AS BIGINT) END AS pt_int,
    CASE WHEN ok THEN json_extract_string(line, '$.initialClk') END AS initial_clk,
    CASE WHEN ok THEN json_extract_string(line, '$.clk') END AS clk
  FROM v
)
"""

SCAN_FEED_SQL = _VALID_LINES_SQL + """
SELECT batch_id, source_file, line_no,
  CASE WHEN NOT ok THEN 'reject'
       WHEN initial_clk IS NOT NULL THEN 'image'
       WHEN has_mc THEN 'change'
       WHEN json_extract_string(line, '$.ct') = 'HEARTBEAT' THEN 'heartbeat'
       ELSE 'control' END AS kind,
  CASE WHEN initial_clk IS NOT NULL THEN initial_clk ELSE clk END AS token,
  pt_int AS pt
FROM h
"""

FEED_REJECTS_SQL = _VALID_LINES_SQL + """
SELECT batch_id, source_file, line_no, line FROM h WHERE NOT ok
"""

DROP_CONTROL_MESSAGES_SQL = _VALID_LINES_SQL + """
SELECT batch_id, source_file, line_no FROM h
WHERE ok AND (has_mc OR NOT (contains(line, 'HEARTBEAT') OR contains(line, 'connection')
                              OR contains(line, 'status')))
"""

FIRST_MESSAGE_IMAGES_SQL = _VALID_LINES_SQL + """
SELECT batch_id, coalesce(initial_clk, clk) AS token, pt_int AS pt, source_file, line_no
FROM h WHERE has_mc
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY pt_int NULLS LAST, source_file, line_no) = 1
"""

FEED_LATENESS_SQL = _VALID_LINES_SQL + """,
c AS (
  SELECT batch_id, pt_int AS pt, epoch_ms(strptime(batch_id, '%Y%m%dT%H%M%S')) AS ws
  FROM h WHERE has_mc AND pt_int IS NOT NULL
)
SELECT batch_id, count(*) AS messages, count(*) FILTER (WHERE pt < ws) AS late,
       max(ws - pt) FILTER (WHERE pt < ws) AS max_late_ms
FROM c GROUP BY batch_id
"""

# Markets with ticks: ids of market changes carrying at least one runner
# change, in lines that are one JSON object with an array mc.
UNIQUE_MARKETS_SQL = _VALID_LINES_SQL + """
SELECT DISTINCT json_extract_string(e, '$.id') AS market_id
FROM (SELECT unnest(CAST(json_extract(line, '$.mc') AS JSON[])) AS e FROM h WHERE has_mc) x
WHERE json_type(e, '$.rc') = 'ARRAY' AND json_array_length(e, '$.rc') > 0
"""
