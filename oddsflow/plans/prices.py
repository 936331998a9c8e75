"""Price studies over time: arbitrage windows, betting returns, requested books against the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow import session
from oddsflow.operators.scan import last_non_null, running_max
from oddsflow.operators.status import runner_results, status_observations, status_periods, ticks_in_status
from oddsflow.plans.ticks import load_ticks
from oddsflow.sources.responses import book_entries
from oddsflow.sources.tables import BOOK_LINES, DEFINITION_LINES, read_table

HOUR_MS = 3600000
# A book whose percentage is below this pays more than it costs, rounding aside.
CERTAIN_PAYOUT = 99.999999
# Lower bounds of the odds bands in the report of betting returns.
ODDS_BANDS = [1.0, 1.5, 2.0, 3.0, 5.0, 10.0, 20.0, 50.0, 100.0]


def _hour(time: str) -> Column:
    return F.floor(F.col(time) / HOUR_MS)


def market_states(ticks: DataFrame) -> DataFrame:
    """Per market and tick time from its first snapshot on: ``market_id,
    timestamp, runners, unpriced, cost``, where ``cost`` is the sum of 1 / best back
    odds over the runners quoted since the latest snapshot.

    Each runner's changes are summed along time, in decimals, so that the sum
    doesn't depend on the order of the changes before."""
    timed = ticks.filter("timestamp IS NOT NULL").withColumn("hour", _hour("timestamp"))
    timed = running_max(timed, ["market_id"], "hour", "timestamp", F.when(F.col("is_image"), F.col("timestamp")), "t0")
    quotes = timed.filter("t0 IS NOT NULL").groupBy("market_id", "t0", "id", "hour", "timestamp").agg(F.max("batb_odds").alias("odds"))
    quotes = last_non_null(quotes, ["market_id", "t0", "id"], "hour", ["timestamp"], F.col("odds"), "now")
    cost = F.when(F.col("now") > 0, (F.lit(1.0) / F.col("now")).try_cast("decimal(38,18)"))
    quotes = quotes.withColumn("state", F.struct(
        F.lit(1).alias("runners"), cost.isNull().cast("int").alias("unpriced"), F.coalesce(cost, F.lit(0).cast("decimal(38,18)")).alias("cost")))
    quotes = last_non_null(quotes, ["market_id", "t0", "id"], "hour", ["timestamp"], F.col("state"), "old", before=True)
    parts = ("runners", "unpriced", "cost")
    steps = quotes.groupBy("market_id", "t0", "timestamp").agg(
        *[F.sum(F.col("state")[c] - F.coalesce(F.col("old")[c], F.lit(0))).alias(c) for c in parts])
    along = Window.partitionBy("market_id", "t0").orderBy("timestamp")
    return steps.select("market_id", "timestamp", *[F.sum(c).over(along).alias(c) for c in parts])


def arbitrage_windows(ticks: DataFrame) -> DataFrame:
    """Longest unbroken runs of tick times at which backing all runners of a
    market costs less than the certain payout."""
    percentage = F.lit(100.0) * F.col("cost").cast("double")
    states = market_states(ticks).select(
        "market_id", "timestamp", _hour("timestamp").alias("hour"), percentage.alias("percentage"),
        ((F.col("runners") >= 2) & (F.col("unpriced") == 0) & (percentage < CERTAIN_PAYOUT)).alias("open"))
    order = (["market_id"], "hour", ["timestamp"])
    states = last_non_null(states, *order, F.col("open"), "was_open", before=True)
    was_open = F.coalesce("was_open", F.lit(False))
    states = last_non_null(states, *order, F.when(F.col("open") & ~was_open, F.col("timestamp")), "from_ms")
    return states.filter(F.col("open") | was_open).groupBy("market_id", "from_ms").agg(
        F.min(F.when(~F.col("open"), F.col("timestamp"))).alias("to_ms"),
        F.min(F.when(F.col("open"), F.col("percentage"))).alias("low_percentage"))


def back_bet_returns(ticks: DataFrame, definition_lines: DataFrame) -> DataFrame:
    """What one unit backed at every price offered while its market was open
    returned, per sport and odds band."""
    bets = ticks.filter("batb_odds >= 1 AND batb_amount > 0 AND timestamp IS NOT NULL")
    bets = ticks_in_status(bets, status_periods(status_observations(definition_lines))).filter("status = 'OPEN'")
    band = F.array_max(F.filter(F.array(*map(F.lit, ODDS_BANDS)), lambda low: low <= F.col("batb_odds")))
    groups = bets.join(runner_results(definition_lines), ["market_id", "id"]).groupBy("event_type_id", band.alias("odds_from")).agg(
        F.count(F.lit(1)).alias("bets"), F.count_if("won").alias("won"),
        F.sum(F.lit(1.0) / F.col("batb_odds")).alias("expected_won"),
        F.sum(F.when(F.col("won"), F.col("batb_odds")).otherwise(0.0)).alias("returned"))
    return groups.withColumn("return_rate", F.col("returned") / F.col("bets"))


def book_feed_differences(ticks: DataFrame, book_lines: DataFrame) -> DataFrame:
    """Best prices of every active runner in each requested book beside the odds
    the stream gives for the moment the book was received.

    Books are merged into the ticks in order of time and take the latest prices
    before them, so that many books of a busy market need no range join."""
    received = book_lines.groupBy(F.col("source_file").alias("file")).agg(F.unix_millis(F.min("received_at")).alias("timestamp"))
    entries = book_entries(book_lines, distinct_files=True).join(received, F.col("source_file") == F.col("file"))
    books = entries.select(
        "source_file", "position", "timestamp", F.col("entry.marketId").alias("market_id"),
        F.posexplode("entry.runners").alias("runner_position", "r")).filter("r.status = 'ACTIVE'").select(
        "source_file", "position", "runner_position", "timestamp", "market_id", F.col("r.selectionId").cast("string").alias("id"),
        F.get("r.ex.availableToBack", F.lit(0))["price"].alias("book_back"),
        F.get("r.ex.availableToLay", F.lit(0))["price"].alias("book_lay"))
    rows = ticks.filter("timestamp IS NOT NULL").select("market_id", "id", "timestamp", "is_image", "batb_odds", "batl_odds")
    rows = rows.unionByName(books, allowMissingColumns=True).withColumn("hour", _hour("timestamp"))
    rows = running_max(rows, ["market_id"], "hour", "timestamp", F.when(F.col("is_image"), F.col("timestamp")), "t0")

    def latest(odds: str) -> Column:
        return F.when(F.col(odds).isNotNull(), F.struct("timestamp", F.col(odds).alias("odds")))

    tick = F.when(F.col("is_image").isNotNull(), F.col("timestamp"))
    for value, name in ((tick, "tick"), (latest("batb_odds"), "back"), (latest("batl_odds"), "lay")):
        rows = running_max(rows, ["market_id", "id"], "hour", "timestamp", value, name)
    in_feed = F.coalesce(F.col("tick") >= F.col("t0"), F.lit(False))

    def since(side: str) -> Column:
        return F.when(F.col(side)["timestamp"] >= F.col("t0"), F.col(side)["odds"])

    compared = rows.filter("source_file IS NOT NULL").select(
        "source_file", "position", F.col("runner_position").cast("int").alias("runner_position"), "market_id", "id",
        "book_back", since("back").alias("feed_back"), "book_lay", since("lay").alias("feed_lay"), in_feed.alias("in_feed"))
    return compared.withColumn("agrees", F.col("in_feed") & F.col("book_back").eqNullSafe(F.col("feed_back"))
                               & F.col("book_lay").eqNullSafe(F.col("feed_lay")))


def _stored_ticks(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.prepare(spark)
    return load_ticks(spark, root, session.new_work_dir(spark, name), with_flag=True)


def run_arbitrage_windows(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a market's best back prices left a certain profit."""
    return arbitrage_windows(_stored_ticks(spark, root, "arbitrage_windows"))


def run_back_bet_returns(spark: SparkSession, root: str) -> DataFrame:
    """Returns of backing every offered price, by sport and odds band."""
    return back_bet_returns(_stored_ticks(spark, root, "back_bet_returns"), read_table(spark, root, DEFINITION_LINES))


def run_book_feed_differences(spark: SparkSession, root: str) -> DataFrame:
    """Requested market books against the stream's odds."""
    return book_feed_differences(_stored_ticks(spark, root, "book_feed_differences"), read_table(spark, root, BOOK_LINES))
