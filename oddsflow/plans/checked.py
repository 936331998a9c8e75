"""The checked wide table: every row is judged before it gets in, and rows that fail a
check are set aside with the names of the checks they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow import schemas, session
from oddsflow.operators import quality as q
from oddsflow.operators.joins import new_rows_only
from oddsflow.plans.quality import stored_wide
from oddsflow.plans.wide import PARTITION, WIDE_SCHEMA, with_partition
from oddsflow.sources.sinks import append_table, in_touched, materialize, read_or_empty
from oddsflow.sources.tables import CHECK_HISTORY, read_table

CHECKED_SCHEMA = f"{WIDE_SCHEMA}, failed array<string>, {PARTITION} date"
LOAD_SCHEMA = f"{schemas.HISTORY}, row_growth boolean, freshness boolean"


def failed_checks(wide: DataFrame) -> DataFrame:
    """``wide`` with ``failed``: the names of the checks each row fails, in order.

    Of rows with the same market, selection and tick time, only the one with the smallest
    clock token (NULL first) passes as no duplicate.  Price fences come from all rows."""
    group = Window.partitionBy("mkt_id", "selection_id", "timestamp")
    token = F.struct(F.col("image").isNotNull(), F.col("image"))
    needed = [c for c in schemas.WIDE_COLUMNS if c not in schemas.PRICE_COLUMNS]
    checks = {
        "duplicates": token > F.min(token).over(group),
        "epoch_range": q.outside_epochs(),
        "market_id": q.bad_market_id(F.col("mkt_id")),
        "not_null": F.greatest(*(F.col(c).isNull() for c in needed)),
        "outliers_batb_odds": (F.col("batb_odds") < F.col("lower")) | (F.col("batb_odds") > F.col("upper")),
    }
    fences = q.quartile_fences(wide, ["batb_odds"]).select("lower", "upper")
    names = F.array(*(F.when(failed, F.lit(name)) for name, failed in checks.items()))
    return wide.crossJoin(F.broadcast(fences)).withColumn("failed", F.array_compact(names)).drop("lower", "upper")


def load_checked(spark: SparkSession, wide: DataFrame, history: DataFrame, tables: str) -> DataFrame:
    """Judge the rows of ``wide`` and add those that are new to the tables below ``tables``.

    Rows that pass go to ``checked``, the others to ``quarantine``; a row that either table
    holds isn't added again.  Then the checked table's newest tick time and row count are
    compared with those that the previous load left in ``loads``, or with ``history`` on
    the first load, and stored there with the outcome.  Returns all rows of ``wide`` with
    their ``failed`` checks.  A load that was stopped can be repeated."""
    judged = materialize(with_partition(failed_checks(wide)), session.new_work_dir(spark, "judged"))
    touched = in_touched(judged, PARTITION)
    table = lambda name: read_or_empty(spark, f"{tables}/{name}", CHECKED_SCHEMA)
    stored = table("checked").filter(touched).unionByName(table("quarantine").filter(touched))
    new = materialize(new_rows_only(judged, stored, schemas.WIDE_KEY), session.new_work_dir(spark, "new_rows"))
    append_table(new.filter("size(failed) > 0"), f"{tables}/quarantine", [PARTITION])
    append_table(new.filter("size(failed) = 0"), f"{tables}/checked", [PARTITION])

    loads = read_or_empty(spark, f"{tables}/loads", LOAD_SCHEMA)
    previous = q.previous_stats(history if loads.isEmpty() else loads)
    stats = q.table_stats(table("checked"))
    growth = q.check_row_growth(stats, previous).select(F.col("passed").alias("row_growth"))
    fresh = q.check_freshness(stats, previous).select(F.col("passed").alias("freshness"))
    last = previous.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("last"))
    checkpoint = stats.crossJoin(last).crossJoin(growth).crossJoin(fresh).select(
        (F.col("last") + 1).alias("run_id"), F.col("max_timestamp").alias("last_time"), F.col("row_count").alias("last_count"),
        F.current_timestamp().alias("checked_at"), "row_growth", "freshness")
    append_table(materialize(checkpoint, session.new_work_dir(spark, "checkpoint")), f"{tables}/loads")
    return judged.select(*schemas.WIDE_COLUMNS, "failed")


def run_checked_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The failed checks of every row of the wide table, loaded into new checked tables."""
    session.prepare(spark)
    wide = stored_wide(spark, root, "checked_wide_table")
    judged = load_checked(spark, wide, read_table(spark, root, CHECK_HISTORY), session.new_work_dir(spark, "checked_tables"))
    return judged.select("mkt_id", "selection_id", "change_time", "image", "failed")


# Plain SQL (DuckDB) for the failed checks of the rows of a table ``wide``.
FAILED_CHECKS_SQL = r"""
WITH fences AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM (SELECT quantile_cont(batb_odds, 0.25) AS q1, quantile_cont(batb_odds, 0.75) AS q3 FROM wide)
)
SELECT mkt_id, selection_id, change_time, image, list_filter([
  CASE WHEN row_number() OVER (PARTITION BY mkt_id, selection_id, "timestamp" ORDER BY image NULLS FIRST) > 1 THEN 'duplicates' END,
  CASE WHEN "timestamp" NOT BETWEEN 1.7e12 AND 2.0e12 OR as_of NOT BETWEEN 1.7e9 AND 2.0e9
         OR opendate NOT BETWEEN 1.7e9 AND 2.0e9 THEN 'epoch_range' END,
  CASE WHEN mkt_id IS NULL OR NOT regexp_full_match(mkt_id, '1\.[0-9]+') THEN 'market_id' END,
  CASE WHEN as_of_time IS NULL OR match_start_time IS NULL OR change_time IS NULL OR competition_name IS NULL
         OR as_of IS NULL OR opendate IS NULL OR eventtype_name IS NULL OR mkt_id IS NULL OR runner_name IS NULL
         OR selection_id IS NULL OR total_matched IS NULL OR market_id IS NULL OR image IS NULL
         OR "timestamp" IS NULL OR id IS NULL THEN 'not_null' END,
  CASE WHEN batb_odds < lower OR batb_odds > upper THEN 'outliers_batb_odds' END
], lambda x: x IS NOT NULL) AS failed
FROM wide, fences
"""
