"""The capture loop as daily runs over tables that live from run to run.

Below one target folder lie the ticks, the catalogue entries of each day, the market
dimension, the ticks that wait for a catalogue entry, the wide table and a log with
one row per finished day.
Every call writes to folders of its own, and only days in the log are read:
what a stopped call left behind is never seen, and its first unfinished day is
run again by the next call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from oddsflow import schemas, session
from oddsflow.operators import catalogue as cat
from oddsflow.operators import quality as q
from oddsflow.operators.feed import ticks_from_messages
from oddsflow.plans.catalogue import AS_OF, merge_dimension
from oddsflow.plans.wide import WIDE_SCHEMA, one_big_table
from oddsflow.sources import responses
from oddsflow.sources.feed import distinct_messages
from oddsflow.sources.sinks import append_table, publish_view, read_or_empty
from oddsflow.sources.tables import CATALOGUE_LINES, CHECK_HISTORY, FEED_LINES, read_table

TICK_SCHEMA = (
    "market_id string, image string, timestamp bigint, id string, batb_odds double, batb_amount double, "
    "batl_odds double, batl_amount double, message string"
)
RUN_SCHEMA = (
    "run_day string, new_ticks bigint, waiting_ticks bigint, wide_rows bigint, max_timestamp bigint, "
    "growth_passed boolean, freshness_passed boolean"
)
RUNNER = ["market_id", "id"]
# Files that the catalogue entries of one day are spread over.
FILES_PER_DAY = 8


class DailyTables:
    """The tables below ``target``, as its finished runs left them."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark, self.target = spark, target.rstrip("/")

    def runs(self) -> DataFrame:
        """One row per finished day."""
        return read_or_empty(self.spark, f"{self.target}/runs", f"{RUN_SCHEMA}, call string")

    def path(self, table: str, call: str, day: str) -> str:
        return f"{self.target}/{table}/call={call}/run_day={day}"

    def rows(self, table: str, schema: str | StructType, runs: list[tuple[str, str]]) -> DataFrame:
        """What the given ``(call, day)`` runs stored; both are partition columns,
        so other folders aren't read."""
        full = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema.fields))
        full = full.add("call", StringType()).add("run_day", StringType())
        stored = read_or_empty(self.spark, f"{self.target}/{table}", full)
        return stored.where(F.concat("call", "run_day").isin([call + day for call, day in runs])).drop("call")

    def publish(self) -> None:
        """Name the ticks and the wide table for SQL in this session."""
        runs = [(r["call"], r["run_day"]) for r in self.runs().collect()]
        publish_view(self.rows("ticks", TICK_SCHEMA, runs).select(*schemas.TICK_COLUMNS), "stored_ticks")
        publish_view(self.rows("wide", WIDE_SCHEMA, runs).select(*schemas.WIDE_COLUMNS), "stored_wide_table")


def _store_ticks(tables: DailyTables, feed_lines: DataFrame, call: str, days: list[str], runs: list) -> None:
    """Store the ticks of all messages first seen on one of ``days``, by day."""
    day = F.substring("batch_id", 1, 8)
    messages = distinct_messages(feed_lines.where(day.isin(days))).withColumn("run_day", day).withColumnRenamed(
        "msg_key", "message")
    ticks = ticks_from_messages(messages, carry=("message", "run_day"))
    if runs:
        seen = tables.rows("ticks", TICK_SCHEMA, runs).select("message").distinct()
        ticks = ticks.join(seen, "message", "left_anti")
    ticks.write.partitionBy("run_day").parquet(f"{tables.target}/ticks/call={call}")


def _store_entries(tables: DailyTables, catalogue_lines: DataFrame, call: str, days: list[str]) -> StructType:
    """Store the catalogue entries of ``days`` by day, so that each day's run reads its
    own only; returns their schema."""
    day = F.substring("batch_id", 1, 8)
    entries = responses.catalogue_entries(catalogue_lines.where(day.isin(days)))
    by_day = entries.withColumn("run_day", day).repartition("run_day", F.pmod(F.xxhash64("source_file"), F.lit(FILES_PER_DAY)))
    by_day.write.partitionBy("run_day").parquet(f"{tables.target}/entries/call={call}")
    return entries.schema


def _run_day(tables: DailyTables, entry_schema: StructType, call: str, day: str, runs: list,
             previous: dict, as_of: int) -> dict:
    """One day: merge its catalogue, join new and waiting ticks, append what is
    new to the wide table, and compare with the run before."""

    def store(df: DataFrame, table: str) -> DataFrame:
        path = tables.path(table, call, day)
        df.write.parquet(path)
        return tables.spark.read.schema(df.schema).parquet(path)

    entries = tables.rows("entries", entry_schema, [(call, day)]).drop("run_day")
    before = tables.rows("dimension", responses.latest_entries(entries).schema, runs[-1:])
    dimension = store(merge_dimension(before, entries), "dimension")
    info = cat.explode_catalogue_runners(cat.project_catalogue(dimension, as_of)).select(*schemas.MARKET_INFO_COLUMNS)
    runners = info.select(F.col("mkt_id").alias("market_id"), F.col("selection_id").alias("id")).distinct()

    today = tables.rows("ticks", TICK_SCHEMA, [(call, day)]).select(*schemas.TICK_COLUMNS)
    # Ticks that waited leave together once their runner is catalogued.
    left = tables.rows("late", TICK_SCHEMA, runs).groupBy(*RUNNER).agg(F.max("run_day").alias("left_on"))
    waiting = tables.rows("waiting", TICK_SCHEMA, runs).join(left, RUNNER, "left").where(
        "left_on is null or left_on <= run_day")
    late = store(waiting.join(runners, RUNNER, "left_semi").select(*schemas.TICK_COLUMNS), "late")
    unmatched = store(today.join(runners, RUNNER, "left_anti").select(*schemas.TICK_COLUMNS), "waiting")

    kinds = [df.select("timestamp", F.lit(kind).alias("kind")) for kind, df in
             (("new", today), ("late", late), ("waiting", unmatched))]
    n = kinds[0].unionByName(kinds[1]).unionByName(kinds[2]).agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("new", "late", "waiting")],
        F.min("timestamp").alias("low"), F.max("timestamp").alias("high")).first()
    # Equal keys have equal tick times, so older rows outside the span can't clash.
    existing = tables.rows("wide", WIDE_SCHEMA, runs).where(
        F.col("timestamp").isNull() | F.col("timestamp").between(F.lit(n["low"]), F.lit(n["high"])))
    added = store(one_big_table(today.unionByName(late), info, existing), "wide").agg(
        F.count("*").alias("rows"), F.max("timestamp").alias("newest")).first()

    rows = (previous["wide_rows"] if runs else 0) + added["rows"]
    times = [t for t in (previous["max_timestamp"] if runs else None, added["newest"]) if t is not None]
    newest = max(times, default=None)
    return {
        "run_day": day, "new_ticks": n["new"],
        "waiting_ticks": previous["waiting_ticks"] + n["waiting"] - n["late"],
        "wide_rows": rows, "max_timestamp": newest,
        "growth_passed": rows > (previous["wide_rows"] or 0),
        "freshness_passed": (newest or 0) > (previous["max_timestamp"] or 0), "call": call,
    }


def daily_runs(feed_lines: DataFrame, catalogue_lines: DataFrame, history: DataFrame, target: str,
               last_day: str | None = None, as_of: int = AS_OF) -> DataFrame:
    """Run every capture day (up to ``last_day``) that ``target`` doesn't hold yet
    and return the log of all finished days.

    A message counts on the first day that holds it.  Each day is compared with
    the run before it, the first one with the last row of ``history``.  Calling
    again with the same lines changes nothing; lines that arrive for a finished
    day are not read again.  The session then has the views ``stored_ticks`` and
    ``stored_wide_table``.  One caller at a time may write to a target."""
    spark = feed_lines.sparkSession
    tables, call = DailyTables(spark, target), uuid.uuid4().hex
    finished = sorted((r.asDict() for r in tables.runs().collect()), key=lambda r: r["run_day"])  # one row a day
    runs = [(r["call"], r["run_day"]) for r in finished]
    day = F.substring("batch_id", 1, 8).alias("day")
    landed = {r["day"] for r in feed_lines.select(day).union(catalogue_lines.select(day)).distinct().collect()}
    days = sorted(d for d in landed - {d for _, d in runs} if last_day is None or d <= last_day)
    if days:
        _store_ticks(tables, feed_lines, call, days, runs)
        entry_schema = _store_entries(tables, catalogue_lines, call, days)
    if finished:
        previous = finished[-1]
    else:
        last = q.previous_stats(history).first()
        previous = {"wide_rows": last and last["last_count"], "max_timestamp": last and last["last_time"], "waiting_ticks": 0}
    for d in days:
        previous = _run_day(tables, entry_schema, call, d, runs, previous, as_of)
        append_table(spark.createDataFrame([previous], f"{RUN_SCHEMA}, call string").coalesce(1), f"{tables.target}/runs")
        runs.append((call, d))
    tables.publish()
    return tables.runs().drop("call")


def run_daily_capture_runs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily runs over the landed inputs.  ``target`` names the lasting tables;
    without it they start afresh below the checkpoint folder."""
    session.prepare(spark)
    return daily_runs(
        read_table(spark, root, FEED_LINES), read_table(spark, root, CATALOGUE_LINES),
        read_table(spark, root, CHECK_HISTORY), target or session.new_work_dir(spark, "daily_runs"))
