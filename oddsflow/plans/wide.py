"""The wide table: ticks joined to market info, appended once per natural key."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import schemas, session
from oddsflow.functions.time import epoch_to_local
from oddsflow.operators.joins import new_rows_only, one_row_per_key
from oddsflow.plans.catalogue import AS_OF, market_info
from oddsflow.plans.ticks import load_ticks
from oddsflow.sources.sinks import append_table, in_touched, materialize, path_exists, read_or_empty
from oddsflow.sources.tables import CATALOGUE_LINES, read_table

# Hours added to as_of, opendate and the tick time for display.
DISPLAY_OFFSETS = (16, 8, 8)

WIDE_SCHEMA = (
    "as_of_time timestamp_ntz, match_start_time timestamp_ntz, change_time timestamp_ntz, "
    "competition_name string, as_of bigint, opendate bigint, eventtype_name string, mkt_id string, "
    "runner_name string, selection_id string, total_matched double, market_id string, image string, "
    "timestamp bigint, id string, batb_odds double, batb_amount double, batl_odds double, "
    "batl_amount double"
)

# Wide-table partition column: the calendar date of change_time.
PARTITION = "change_date"


def join_ticks_info(ticks: DataFrame, info: DataFrame) -> DataFrame:
    """Inner join on ``selection_id = id`` and ``mkt_id = market_id``; both
    copies of the keys stay."""
    return info.join(
        ticks, (info["selection_id"] == ticks["id"]) & (info["mkt_id"] == ticks["market_id"]), "inner"
    )


def with_display_times(joined: DataFrame, offsets: Sequence[int] = DISPLAY_OFFSETS,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Prefix the three display times and order the 19 wide columns, followed
    by any ``extra`` columns."""
    as_of_h, start_h, change_h = offsets
    return joined.select(
        epoch_to_local(F.col("as_of"), "SECOND", as_of_h).alias("as_of_time"),
        epoch_to_local(F.col("opendate"), "SECOND", start_h).alias("match_start_time"),
        epoch_to_local(F.col("timestamp"), "MILLISECOND", change_h).alias("change_time"),
        *[F.col(c) for c in schemas.MARKET_INFO_COLUMNS + schemas.TICK_COLUMNS],
        *[F.col(c) for c in extra],
    )


def wide_rows(ticks: DataFrame, info: DataFrame, offsets: Sequence[int] = DISPLAY_OFFSETS) -> DataFrame:
    """Every joined tick with display times, repeats kept."""
    return with_display_times(join_ticks_info(ticks, info), offsets)


def one_big_table(ticks: DataFrame, info: DataFrame, existing: DataFrame | None = None,
                  key: Sequence[str] = tuple(schemas.WIDE_KEY), null_safe: bool = True,
                  dedupe_batch: bool = True, offsets: Sequence[int] = DISPLAY_OFFSETS) -> DataFrame:
    """The new rows of the wide table: one row per key not yet in ``existing``.

    The default key is market, selection, change time and clock token with
    NULLs equal.  ``dedupe_batch=False, null_safe=False`` with the key
    ``(mkt_id, total_matched, change_time)`` reproduces a plain NOT EXISTS
    append that keeps repeats within one load."""
    rows = wide_rows(ticks, info, offsets)
    if dedupe_batch:
        rows = one_row_per_key(rows, list(key))
    if existing is not None:
        rows = new_rows_only(rows, existing, list(key), null_safe)
    return rows


def with_partition(rows: DataFrame) -> DataFrame:
    """Add the partition column of the wide table."""
    return rows.withColumn(PARTITION, F.to_date(F.col("change_time")))


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """The wide table at ``path`` (empty when it does not exist yet)."""
    return read_or_empty(spark, path, WIDE_SCHEMA + f", {PARTITION} date").select(*schemas.WIDE_COLUMNS)


def append_new_rows(spark: SparkSession, ticks: DataFrame, info: DataFrame, target: str,
                    key: Sequence[str] = tuple(schemas.WIDE_KEY), null_safe: bool = True,
                    dedupe_batch: bool = True) -> DataFrame:
    """Append this load's new wide rows to the table at ``target``.

    The anti join reads only the target partitions within the span of the
    candidates' dates, so an append costs the size of the days it touches, not the
    size of the table.  The candidates are written to a staging table first:
    the anti join reads the target, which the append then changes."""
    candidates = with_partition(one_big_table(ticks, info, None, key, null_safe, dedupe_batch))
    if not path_exists(spark, target):
        # Nothing stored yet: every candidate is new.
        append_table(candidates.select(*schemas.WIDE_COLUMNS, PARTITION), target, [PARTITION])
        return candidates
    staged_path = f"{target}_staging/{uuid.uuid4().hex}"
    candidates.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    existing = read_or_empty(spark, target, WIDE_SCHEMA + f", {PARTITION} date").filter(in_touched(staged, PARTITION))
    new = new_rows_only(staged, existing, list(key), null_safe)
    append_table(new.select(*schemas.WIDE_COLUMNS, PARTITION), target, [PARTITION])
    return new


def run_one_big_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide table from an empty target and return its rows.  The tick
    table stays stored, so ticks of markets without a catalogue entry can be
    joined by a later rerun."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "one_big_table")
    ticks = load_ticks(spark, root, work)
    info = market_info(read_table(spark, root, CATALOGUE_LINES), ticks, AS_OF)
    append_new_rows(spark, ticks, info, f"{work}/wide")
    return read_wide(spark, f"{work}/wide")


def wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The wide table of the landed inputs, computed without writing it; used by
    the quality checks and reports that read the wide table.  The ticks are stored
    first, as the market details and the join both read them."""
    session.prepare(spark)
    from oddsflow.plans.ticks import odds_ticks
    from oddsflow.sources.tables import FEED_LINES

    work = session.new_work_dir(spark, "wide_table")
    ticks = materialize(odds_ticks(read_table(spark, root, FEED_LINES)), f"{work}/ticks")
    info = market_info(read_table(spark, root, CATALOGUE_LINES), ticks, AS_OF)
    return one_big_table(ticks, info)


def run_named_runner_prices(spark: SparkSession, root: str) -> DataFrame:
    """Best back and lay prices of each named runner and when they were quoted."""
    session.prepare(spark)
    from oddsflow.plans.ticks import odds_ticks
    from oddsflow.sources.tables import FEED_LINES

    ticks = odds_ticks(read_table(spark, root, FEED_LINES))
    info = market_info(read_table(spark, root, CATALOGUE_LINES), ticks, AS_OF)
    joined = join_ticks_info(ticks, info)
    return joined.select(
        "mkt_id", "selection_id", "runner_name",
        epoch_to_local(F.col("timestamp"), "MILLISECOND", 8).alias("change_time"),
        "image", "batb_odds", "batb_amount", "batl_odds", "batl_amount",
    )


def run_one_big_table_volume_key(spark: SparkSession, root: str) -> DataFrame:
    """The wide-table append keyed on market, matched volume and change time
    without NULL safety and without removing repeats within a load, run twice
    over the same input; returns the table after both runs."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "one_big_table_volume_key")
    ticks = load_ticks(spark, root, work)
    info = market_info(read_table(spark, root, CATALOGUE_LINES), ticks, AS_OF)
    key = ("mkt_id", "total_matched", "change_time")
    for _ in range(2):
        append_new_rows(spark, ticks, info, f"{work}/wide", key=key, null_safe=False, dedupe_batch=False)
    return read_wide(spark, f"{work}/wide")
