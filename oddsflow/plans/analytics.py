"""Market analytics on ticks and on the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import session
from oddsflow.operators.catalogue import subscribed_markets
from oddsflow.functions.time import utc_day
from oddsflow.operators.ranking import top_k
from oddsflow.operators.scan import last_non_null, running_max
from oddsflow.plans.ticks import odds_ticks
from oddsflow.plans.wide import wide_table
from oddsflow.sources import responses
from oddsflow.sources.sinks import materialize
from oddsflow.sources.tables import CATALOGUE_LINES, FEED_LINES, MARKET_ATTRS, read_table

# Moment of the point-in-time price queries, epoch ms (2026-02-16T00:00:00Z).
AT_MS = 1771200000000
# One hour in ms: the time bucket of the carry-forward windows.
HOUR_MS = 3600000
PRICE_COLUMNS = ["batb_odds", "batb_amount", "batl_odds", "batl_amount"]


def _ticks(spark: SparkSession, root: str, **kw) -> DataFrame:
    return odds_ticks(read_table(spark, root, FEED_LINES), **kw)


def odds_at(ticks: DataFrame, at_ms: int) -> DataFrame:
    """Best back and lay price of every runner at ``at_ms``: from the market's
    latest snapshot at or before that moment, the latest non-NULL price of each
    side up to it (ties on time go to the greater odds, then amount)."""
    timed = ticks.filter(F.col("timestamp").isNotNull() & (F.col("timestamp") <= F.lit(at_ms)))
    t0 = timed.filter("is_image").groupBy("market_id").agg(F.max("timestamp").alias("t0"))
    window = timed.join(t0, "market_id").filter(F.col("timestamp") >= F.col("t0"))

    def side(odds: str, amount: str):
        order = F.when(F.col(odds).isNotNull(), F.struct("timestamp", odds, amount))
        return F.max_by(F.struct(odds, amount), order)

    per_runner = window.groupBy("market_id", "id").agg(
        side("batb_odds", "batb_amount").alias("b"), side("batl_odds", "batl_amount").alias("l")
    )
    return per_runner.select(
        "market_id", "id",
        F.col("b.batb_odds").alias("back_odds"), F.col("b.batb_amount").alias("back_amount"),
        F.col("l.batl_odds").alias("lay_odds"), F.col("l.batl_amount").alias("lay_amount"),
    )


def book_percentage(prices: DataFrame) -> DataFrame:
    """Overround per market: 100 times the sum of 1 / best back odds over the
    runners that have one.  A price of 0 offers nothing and does not count."""
    priced = prices.filter(F.col("back_odds") > 0)
    return priced.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("priced_runners"),
        (F.lit(100.0) * F.sum(F.lit(1.0) / F.col("back_odds"))).alias("book_percentage"),
    )


def price_timeline(ticks: DataFrame) -> DataFrame:
    """For every tick the prevailing back and lay odds of its runner after it,
    carried forward from earlier ticks but not from before the market's latest
    snapshot at or before the tick; NULL while the market has no snapshot."""
    t = ticks.filter(F.col("timestamp").isNotNull()).withColumn(
        "__hour", F.floor(F.col("timestamp") / F.lit(HOUR_MS))
    )
    t = running_max(t, ["market_id"], "__hour", "timestamp",
                    F.when(F.col("is_image"), F.col("timestamp")), "__t0")
    order = ["timestamp", "image", "batb_odds", "batl_odds", "batb_amount", "batl_amount"]
    for odds, out in (("batb_odds", "__back"), ("batl_odds", "__lay")):
        t = last_non_null(t, ["market_id", "id"], "__hour", order,
                          F.when(F.col(odds).isNotNull(), F.struct(F.col("timestamp").alias("ts"), F.col(odds).alias("v"))),
                          out)

    def prevailing(c: str):
        return F.when(F.col(c)["ts"] >= F.col("__t0"), F.col(c)["v"])

    return t.select(
        "market_id", "id", "image", "timestamp",
        prevailing("__back").alias("back_odds"), prevailing("__lay").alias("lay_odds"),
    )


def odds_summary(ticks: DataFrame) -> DataFrame:
    """Per market runner: tick count, first and last quote time, back price range
    and the last back and lay odds (latest time, ties to the greater odds)."""
    def last(odds: str):
        order = F.when(F.col(odds).isNotNull() & F.col("timestamp").isNotNull(), F.struct("timestamp", odds))
        return F.max_by(F.col(odds), order)

    return ticks.groupBy("market_id", "id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("timestamp").alias("first_ms"), F.max("timestamp").alias("last_ms"),
        F.min("batb_odds").alias("min_back"), F.max("batb_odds").alias("max_back"),
        last("batb_odds").alias("last_back"), last("batl_odds").alias("last_lay"),
    )


def price_moves(ticks: DataFrame) -> DataFrame:
    """Per market runner and UTC day of publish time: the first and last best
    back odds quoted that day and the move between them in percent.  Ties on
    time go to the greater odds.  Shortening prices (negative moves) mark money
    coming in, lengthening ones a drift.  There is no move from a price of 0."""
    quoted = ticks.filter(F.col("timestamp").isNotNull() & F.col("batb_odds").isNotNull())
    day = utc_day("timestamp").alias("day")
    moves = quoted.groupBy("market_id", "id", day).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min_by("batb_odds", F.struct(F.col("timestamp"), -F.col("batb_odds"))).alias("first_back"),
        F.max_by("batb_odds", F.struct("timestamp", "batb_odds")).alias("last_back"),
    )
    return moves.withColumn(
        "move_pct", F.try_divide(F.lit(100.0) * (F.col("last_back") - F.col("first_back")), F.col("first_back"))
    )


def tick_spreads(ticks: DataFrame) -> DataFrame:
    """Back-lay spread of ticks quoting both sides; negative means crossed."""
    both = ticks.filter(F.col("batb_odds").isNotNull() & F.col("batl_odds").isNotNull())
    spread = F.col("batl_odds") - F.col("batb_odds")
    return both.select(
        "market_id", "image", "timestamp", "id", "batb_odds", "batl_odds",
        spread.alias("spread"), (spread < 0).alias("crossed"),
    )


def run_odds_at(spark: SparkSession, root: str) -> DataFrame:
    """Prices of every runner at a fixed moment."""
    session.prepare(spark)
    return odds_at(_ticks(spark, root, with_flag=True), AT_MS)


def run_book_percentage_at(spark: SparkSession, root: str) -> DataFrame:
    """Market overround at a fixed moment."""
    session.prepare(spark)
    return book_percentage(odds_at(_ticks(spark, root, with_flag=True), AT_MS))


def run_runner_price_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Prevailing prices after every tick.  The ticks are stored first, as each
    running value reads them twice."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "runner_price_timeline")
    return price_timeline(materialize(_ticks(spark, root, with_flag=True), f"{work}/ticks"))


def run_market_odds_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per market runner quote statistics."""
    session.prepare(spark)
    return odds_summary(_ticks(spark, root))


def run_runner_price_moves(spark: SparkSession, root: str) -> DataFrame:
    """Daily first-to-last back price move of every runner."""
    session.prepare(spark)
    return price_moves(_ticks(spark, root))


def run_tick_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Spread of every two-sided tick."""
    session.prepare(spark)
    return tick_spreads(_ticks(spark, root))


def run_busiest_markets(spark: SparkSession, root: str) -> DataFrame:
    """The ten markets with the most ticks."""
    session.prepare(spark)
    counts = _ticks(spark, root).groupBy("market_id").agg(F.count(F.lit(1)).alias("ticks"))
    ranked = top_k(counts, [F.col("ticks").desc(), F.col("market_id").asc()], 10)
    return ranked.select("rank", "market_id", "ticks")


def run_subscribed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of markets matching the stream subscription."""
    session.prepare(spark)
    markets = subscribed_markets(read_table(spark, root, MARKET_ATTRS))
    return _ticks(spark, root).join(markets, "market_id", "left_semi")


def run_late_catalogue_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Markets whose ticks arrived before their first catalogue entry."""
    session.prepare(spark)
    # Count ticks per market and batch first: the join then sees one row per
    # (market, batch), however many ticks a busy market has.
    per_batch = _ticks(spark, root, with_batch=True).groupBy("market_id", "batch_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = responses.catalogue_entries(read_table(spark, root, CATALOGUE_LINES)).groupBy(
        F.col("entry")["marketId"].alias("market_id")
    ).agg(F.min("batch_id").alias("first_catalogue"))
    joined = per_batch.join(first, "market_id").filter(F.col("batch_id") < F.col("first_catalogue"))
    return joined.groupBy("market_id", "first_catalogue").agg(
        F.sum("n").cast("bigint").alias("waiting_ticks")
    ).select("market_id", "waiting_ticks", "first_catalogue")


def run_approx_distinct_markets_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct markets quoted per UTC day, estimated with a mergeable sketch."""
    session.prepare(spark)
    ticks = _ticks(spark, root).filter(F.col("timestamp").isNotNull())
    day = utc_day("timestamp")
    return ticks.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("market_id", rsd=0.01).alias("markets")
    )


def run_daily_sport_activity(spark: SparkSession, root: str) -> DataFrame:
    """Ticks, markets and runners per sport and display day of the wide table."""
    session.prepare(spark)
    w = wide_table(spark, root)
    return w.groupBy("eventtype_name", F.to_date("change_time").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_distinct("mkt_id").alias("markets"),
        F.count_distinct("mkt_id", "selection_id").alias("runners"),
    )


def run_approx_price_quantiles_by_sport(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of best back odds per sport."""
    session.prepare(spark)
    w = wide_table(spark, root).filter(F.col("batb_odds").isNotNull())
    q = F.percentile_approx("batb_odds", [0.5, 0.9], 10000)
    return w.groupBy("eventtype_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "eventtype_name", "n", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")
    )
