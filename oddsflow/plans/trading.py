"""Captured prices against market status: how incidents moved the odds, and how much
of the trading the captures recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import session
from oddsflow.operators.scan import last_non_null, next_value, running_sum
from oddsflow.operators.status import HOUR_MS, status_observations, status_periods, ticks_in_status
from oddsflow.plans.ticks import load_ticks
from oddsflow.sources.feed import distinct_messages
from oddsflow.sources.sinks import materialize
from oddsflow.sources.tables import DEFINITION_LINES, FEED_LINES, read_table

# Length of one capture of the price stream.
CAPTURE_MS = 30000


def _hour(time: str) -> Column:
    return F.floor(F.col(time) / HOUR_MS)


def suspension_price_reactions(ticks: DataFrame, periods: DataFrame) -> DataFrame:
    """Every runner's last back odds before its market was suspended beside the first
    ones after it reopened, for suspensions between two open periods.

    Quotes are reduced to the first and last of each period and runner before periods
    are joined, by the times at which they meet."""
    quotes = ticks.filter("batb_odds > 0 AND timestamp IS NOT NULL").select("market_id", "id", "timestamp", "batb_odds")
    ends = ticks_in_status(quotes, periods).filter("status = 'OPEN'").groupBy("market_id", "id", "from_ms").agg(
        F.min(F.struct("timestamp", (-F.col("batb_odds")).alias("less"))).alias("first"),
        F.max(F.struct("timestamp", "batb_odds")).alias("last"))
    opened = periods.filter("status = 'OPEN'")
    suspended = periods.filter("status = 'SUSPENDED'").select(
        "market_id", F.col("from_ms").alias("suspended_ms"), F.col("to_ms").alias("reopened_ms"))
    before = opened.join(ends, ["market_id", "from_ms"]).select(
        "market_id", "id", F.col("to_ms").alias("suspended_ms"), F.col("last.timestamp").alias("before_ms"),
        F.col("last.batb_odds").alias("odds_before"))
    after = ends.select(
        "market_id", "id", F.col("from_ms").alias("reopened_ms"), F.col("first.timestamp").alias("after_ms"),
        (-F.col("first.less")).alias("odds_after"))
    return suspended.join(before, ["market_id", "suspended_ms"]).join(after, ["market_id", "id", "reopened_ms"]).select(
        "market_id", "suspended_ms", "reopened_ms", "id", "before_ms", "odds_before", "after_ms", "odds_after",
        (F.lit(1.0) / F.col("odds_after") - F.lit(1.0) / F.col("odds_before")).alias("chance_change"))


def in_play_trading(observations: DataFrame) -> DataFrame:
    """Closed stretches ``market_id, from_ms, to_ms`` in which a market was open after it
    had first been seen in play."""
    live = observations.filter("seen.in_play").groupBy("market_id").agg(F.min("pt").alias("live_from"))
    return status_periods(observations).filter("status = 'OPEN' AND to_ms IS NOT NULL").join(live, "market_id").select(
        "market_id", F.greatest("from_ms", "live_from").alias("from_ms"), "to_ms").filter("from_ms < to_ms")


def captures(feed_lines: DataFrame) -> DataFrame:
    """``market_id, start_ms`` of every capture that holds a snapshot of the market."""
    images = distinct_messages(feed_lines, all_batches=True).filter("msg.initialClk IS NOT NULL")
    batches = images.select(F.explode(F.array_distinct("msg.mc.id")).alias("market_id"), "batches").select(
        "market_id", F.explode("batches").alias("batch_id")).distinct()
    start = F.unix_millis(F.try_to_timestamp("batch_id", F.lit("yyyyMMdd'T'HHmmss")))
    return batches.select("market_id", start.alias("start_ms")).filter("market_id IS NOT NULL AND start_ms IS NOT NULL")


def capture_coverage(trading: DataFrame, captured: DataFrame) -> DataFrame:
    """How much of each market's ``trading`` lies within the captures.

    The trading time before a moment grows with the moment, so a capture holds the
    difference between its end and its start; where the next capture begins earlier,
    it ends there.  No capture is compared with more than one stretch of trading."""
    stretches = running_sum(trading.withColumn("hour", _hour("from_ms")), ["market_id"], "hour", ["from_ms"],
                            F.col("to_ms") - F.col("from_ms"), "earlier", before=True)
    starts = stretches.select("market_id", F.col("from_ms").alias("at"), F.struct("from_ms", "to_ms", "earlier").alias("stretch"))
    moments = captured.select("market_id", "start_ms", F.explode(F.array(
        F.col("start_ms"), F.col("start_ms") + CAPTURE_MS)).alias("at")).unionByName(starts, allowMissingColumns=True)
    moments = last_non_null(moments.withColumn("hour", _hour("at")), ["market_id"], "hour", ["at"], F.col("stretch"), "latest")
    traded = F.coalesce(F.col("latest.earlier") + F.least("at", "latest.to_ms") - F.col("latest.from_ms"), F.lit(0))
    held = moments.filter("start_ms IS NOT NULL").withColumn("traded", traded).groupBy("market_id", "start_ms").agg(
        F.min("traded").alias("start"), F.max("traded").alias("end"))
    held = next_value(held.withColumn("hour", _hour("start_ms")), ["market_id"], "hour", ["start_ms"], F.col("start"), "next")
    sums = held.groupBy("market_id").agg(
        F.sum(F.least("end", "next") - F.col("start")).alias("captured_ms"), F.count_if(F.col("end") > F.col("start")).alias("captures"))
    total = trading.groupBy("market_id").agg(F.sum(F.col("to_ms") - F.col("from_ms")).alias("trading_ms"))
    return total.join(sums, "market_id", "left").select(
        "market_id", "trading_ms", F.coalesce("captured_ms", F.lit(0)).alias("captured_ms"),
        F.coalesce("captures", F.lit(0)).alias("captures"))


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return materialize(status_observations(read_table(spark, root, DEFINITION_LINES)), session.new_work_dir(spark, "observations"))


def run_suspension_price_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Odds of every runner before and after each suspension of its market."""
    session.prepare(spark)
    periods = materialize(status_periods(_observations(spark, root)), session.new_work_dir(spark, "periods"))
    return suspension_price_reactions(load_ticks(spark, root, session.new_work_dir(spark, "reaction_ticks")), periods)


def run_capture_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Trading time of every market and how much of it was captured."""
    session.prepare(spark)
    trading = materialize(in_play_trading(_observations(spark, root)), session.new_work_dir(spark, "trading"))
    return capture_coverage(trading, captures(read_table(spark, root, FEED_LINES)))
