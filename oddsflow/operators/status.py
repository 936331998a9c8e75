"""Market status from the definition stream: observations, periods, final results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow import schemas
from oddsflow.functions.json import parse_document
from oddsflow.operators.scan import last_non_null
from oddsflow.sources.feed import distinct_messages

HOUR_MS = 3600000


def definitions(lines: DataFrame) -> DataFrame:
    """Every market definition with a status, in a message with a publish time:
    ``market_id, pt, definition``."""
    messages = distinct_messages(lines).select(parse_document("canonical", schemas.DEFINITION_MESSAGE).alias("m"))
    entries = messages.select(F.col("m.pt").alias("pt"), F.explode("m.mc").alias("e"))
    return entries.select(F.col("e.id").alias("market_id"), "pt", F.col("e.marketDefinition").alias("definition")).filter(
        "pt IS NOT NULL AND definition.status IS NOT NULL")


def status_observations(lines: DataFrame) -> DataFrame:
    """One row per market and publish time: of several definitions the greatest
    version holds (a missing one is lowest), then the greatest status text, then one in play."""
    return definitions(lines).groupBy("market_id", "pt").agg(
        F.max(F.struct(F.col("definition.version").alias("version"), F.col("definition.status").alias("status"),
                       F.col("definition.inPlay").alias("in_play"))).alias("seen"))


def status_periods(observations: DataFrame) -> DataFrame:
    """Consecutive equal statuses of a market as one period: ``market_id, status,
    from_ms, to_ms``; the last period is open (``to_ms`` NULL)."""
    rows = observations.select("market_id", "pt", F.col("seen.status").alias("status")).withColumn(
        "hour", F.floor(F.col("pt") / HOUR_MS))
    rows = last_non_null(rows, ["market_id"], "hour", ["pt"], F.col("status"), "previous", before=True)
    starts = rows.filter(~F.col("status").eqNullSafe(F.col("previous"))).select(
        "market_id", "status", F.col("pt").alias("from_ms"), (-F.col("pt")).alias("back"), (-F.col("hour")).alias("hour"))
    return last_non_null(starts, ["market_id"], "hour", ["back"], F.col("from_ms"), "to_ms", before=True).select(
        "market_id", "status", "from_ms", "to_ms")


def ticks_in_status(ticks: DataFrame, periods: DataFrame) -> DataFrame:
    """``ticks`` with ``status`` and ``from_ms`` of the period they fall in, NULL
    before the first one and for ticks without a time.

    Period starts are merged into the ticks in order of time and carried
    forward, so a market with many ticks and periods needs no range join."""
    starts = periods.select("market_id", F.col("from_ms").alias("timestamp"), F.struct("from_ms", "status").alias("start"))
    rows = ticks.withColumn("start", F.lit(None).cast("struct<from_ms: bigint, status: string>")).withColumn(
        "is_tick", F.lit(True)).unionByName(starts.withColumn("is_tick", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("hour", F.floor(F.col("timestamp") / HOUR_MS))
    timed = last_non_null(rows.filter("timestamp IS NOT NULL"), ["market_id"], "hour", ["timestamp", "is_tick"], F.col("start"), "period")
    untimed = ticks.filter("timestamp IS NULL").select(
        *ticks.columns, F.lit(None).cast("string").alias("status"), F.lit(None).cast("bigint").alias("from_ms"))
    return timed.filter("is_tick").select(
        *ticks.columns, F.col("period.status").alias("status"), F.col("period.from_ms").alias("from_ms")).unionByName(untimed)


def runner_results(lines: DataFrame) -> DataFrame:
    """Final result of every runner of a closed market: ``market_id, id,
    event_type_id, won``, from the market's last definition."""
    last = definitions(lines).groupBy("market_id").agg(F.max_by("definition", F.struct(
        "pt", F.col("definition.version").alias("version"), F.col("definition.status").alias("status"))).alias("d"))
    runners = last.filter("d.status = 'CLOSED'").select(
        "market_id", F.col("d.eventTypeId").alias("event_type_id"), F.explode("d.runners").alias("r"))
    return runners.filter("r.status IN ('WINNER', 'LOSER')").groupBy(
        "market_id", F.col("r.id").alias("id"), "event_type_id").agg(F.bool_or(F.expr("r.status = 'WINNER'")).alias("won"))
