"""Streaming jobs over the landed feed: ticks, wide table and minute activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import session
from oddsflow.operators.status import ticks_in_status
from oddsflow.plans.ticks import load_ticks
from oddsflow.sources import landing
from oddsflow.sources.sinks import materialize
from oddsflow.sources.tables import CATALOGUE_LINES, DEFINITION_LINES, FEED_LINES, read_table
from oddsflow.streaming import feed_stream


def land_feed(spark: SparkSession, root: str, work: str) -> str:
    """Land the feed lines packed under ``work``, as the capture has thousands of small
    batches; returns the landing root the stream reads."""
    landed = f"{work}/landed"
    docs = landing.feed_documents(read_table(spark, root, FEED_LINES))
    landing.pack_lines(spark, docs, landed, "feed")
    return landed


def run_stream_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of the landed feed produced by the streaming tick job."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "stream_ticks")
    landed = land_feed(spark, root, work)
    return feed_stream.stream_ticks(spark, landed, f"{work}/ticks", f"{work}/checkpoint")


def run_stream_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide table produced by the streaming job, re-reading the catalogue
    table on every micro-batch."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "stream_wide_table")
    landed = land_feed(spark, root, work)
    return feed_stream.stream_wide_table(
        spark, landed, lambda: read_table(spark, root, CATALOGUE_LINES), work
    )


def run_stream_tick_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute market activity produced by the streaming job."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "stream_tick_counts_per_minute")
    landed = land_feed(spark, root, work)
    return feed_stream.stream_tick_counts_per_minute(spark, landed, work)


def run_stream_odds_at(spark: SparkSession, root: str) -> DataFrame:
    """Current odds of every runner, kept by the streaming job."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "stream_odds_at")
    return feed_stream.stream_odds_at(spark, land_feed(spark, root, work), work)


def market_suspensions(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Status periods of every market from the definition stream, each with the
    number of ticks in it.  All ticks are stored under ``work``, marked with the
    status in force; called again, it goes on from the stream's checkpoint."""
    landed = f"{work}/landed"
    docs = landing.feed_documents(read_table(spark, root, DEFINITION_LINES))
    landing.pack_lines(spark, docs, landed, "definitions")
    periods = materialize(feed_stream.stream_status_periods(spark, landed, work), f"{work}/periods")
    marked = materialize(ticks_in_status(load_ticks(spark, root, work), periods), f"{work}/marked_ticks")
    counts = marked.filter("from_ms IS NOT NULL").groupBy(
        F.col("market_id").alias("of"), F.col("from_ms").alias("since")).agg(F.count(F.lit(1)).alias("n"))
    return periods.join(counts, (F.col("market_id") == F.col("of")) & (F.col("from_ms") == F.col("since")), "left").select(
        "market_id", "status", "from_ms", "to_ms", F.coalesce("n", F.lit(0)).cast("bigint").alias("ticks"))


def run_market_suspensions(spark: SparkSession, root: str) -> DataFrame:
    """Status periods of every market and the ticks in each."""
    session.prepare(spark)
    return market_suspensions(spark, root, session.new_work_dir(spark, "market_suspensions"))
