"""Quality report on the wide table, with a checkpoint history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import schemas, session
from oddsflow.operators import quality as q
from oddsflow.plans.wide import wide_table
from oddsflow.sources.sinks import append_table, materialize
from oddsflow.sources.tables import CHECK_HISTORY, read_table


def stored_wide(spark: SparkSession, root: str, purpose: str) -> DataFrame:
    """The wide table of the landed inputs, written once (from a stored tick
    table) so that several checks can read it without recomputing it."""
    from oddsflow.plans.catalogue import AS_OF, market_info
    from oddsflow.plans.ticks import load_ticks
    from oddsflow.plans.wide import one_big_table
    from oddsflow.sources.tables import CATALOGUE_LINES

    work = session.new_work_dir(spark, purpose)
    ticks = load_ticks(spark, root, work)
    info = market_info(read_table(spark, root, CATALOGUE_LINES), ticks, AS_OF)
    return materialize(one_big_table(ticks, info), f"{work}/wide")


def quality_report(wide: DataFrame, history: DataFrame) -> DataFrame:
    """All checks in one table: ``(check, passed, violations)``."""
    stats = q.table_stats(wide)
    prev = q.previous_stats(history)
    growth = q.check_row_growth(stats, prev).select(
        F.lit("row_growth").alias("check"), "passed"
    )
    fresh = q.check_freshness(stats, prev).select(F.lit("freshness").alias("check"), "passed")
    flags = growth.unionByName(fresh).withColumn(
        "violations", F.when(F.col("passed"), 0).otherwise(1).cast("bigint")
    )
    non_null = [c for c in wide.columns if c not in schemas.PRICE_COLUMNS]
    counted = wide.agg(
        sum((F.count_if(F.col(c).isNull()) for c in non_null), F.lit(0)).alias("not_null"),
        F.count_if(q.bad_market_id(F.col("mkt_id"))).alias("market_id"),
        q.epoch_violations(wide).alias("epoch_range"),
    )
    dups = q.check_duplicates(wide).agg(F.count(F.lit(1)).alias("duplicates"))
    outliers = q.quartile_fences(wide, ["batb_odds"]).select(F.col("outliers").alias("outliers_batb_odds"))
    one = counted.crossJoin(dups).crossJoin(outliers)
    names = ["not_null", "duplicates", "market_id", "epoch_range", "outliers_batb_odds"]
    parts = [one.select(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("violations")) for n in names]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.withColumn("passed", F.col("violations") == 0)
    return flags.unionByName(counts).select("check", "passed", "violations")


def record_checkpoint(spark: SparkSession, wide: DataFrame, history: DataFrame, path: str) -> None:
    """Write the history plus this run's checkpoint under the next run_id."""
    nxt = history.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("m"))
    row = q.table_stats(wide).crossJoin(nxt).select(
        (F.col("m") + 1).cast("bigint").alias("run_id"),
        F.col("max_timestamp").alias("last_time"), F.col("row_count").alias("last_count"),
        F.current_timestamp().alias("checked_at"),
    )
    materialize(history.select("run_id", "last_time", "last_count", "checked_at"), path)
    append_table(row, path)


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All checks compared with the last checkpoint; records the new checkpoint."""
    session.prepare(spark)
    wide = stored_wide(spark, root, "quality_report")
    history = read_table(spark, root, CHECK_HISTORY)
    report = quality_report(wide, history)
    work = session.new_work_dir(spark, "check_history")
    stored = materialize(report, f"{work}/report")
    record_checkpoint(spark, wide, history, f"{work}/history")
    return stored


def run_table_stats(spark: SparkSession, root: str) -> DataFrame:
    """Newest tick time and row count of the wide table."""
    session.prepare(spark)
    return q.table_stats(wide_table(spark, root))


def run_previous_stats(spark: SparkSession, root: str) -> DataFrame:
    """The last recorded checkpoint."""
    session.prepare(spark)
    return q.previous_stats(read_table(spark, root, CHECK_HISTORY))


def run_check_row_growth(spark: SparkSession, root: str) -> DataFrame:
    """Row growth since the last checkpoint."""
    session.prepare(spark)
    stats = q.table_stats(wide_table(spark, root))
    return q.check_row_growth(stats, q.previous_stats(read_table(spark, root, CHECK_HISTORY)))


def run_check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Tick-time advance since the last checkpoint."""
    session.prepare(spark)
    stats = q.table_stats(wide_table(spark, root))
    return q.check_freshness(stats, q.previous_stats(read_table(spark, root, CHECK_HISTORY)))


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per wide-table column."""
    session.prepare(spark)
    return q.check_not_null(wide_table(spark, root))


def run_check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (market, selection, tick time) keys."""
    session.prepare(spark)
    return q.check_duplicates(wide_table(spark, root))


def run_check_market_id(spark: SparkSession, root: str) -> DataFrame:
    """Malformed market ids."""
    session.prepare(spark)
    return q.check_market_id(wide_table(spark, root))


def run_check_epoch_range(spark: SparkSession, root: str) -> DataFrame:
    """Epoch columns outside their expected ranges."""
    session.prepare(spark)
    return q.check_epoch_range(wide_table(spark, root))


def run_check_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartile-fence outliers per price column."""
    session.prepare(spark)
    return q.quartile_fences(stored_wide(spark, root, "check_outliers"), schemas.PRICE_COLUMNS)


def run_approx_outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartile fences per price column."""
    session.prepare(spark)
    return q.quartile_fences(stored_wide(spark, root, "approx_outlier_fences"), schemas.PRICE_COLUMNS,
                             approximate=True)


# Plain SQL (DuckDB) for the last recorded checkpoint.
PREVIOUS_STATS_SQL = """
SELECT run_id, last_time, last_count FROM check_history
ORDER BY run_id DESC, checked_at DESC LIMIT 1
"""
