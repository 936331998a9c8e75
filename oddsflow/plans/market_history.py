"""A lasting history of the catalogue details of every market.

Below one target folder lie the files read so far with the error codes of failed
responses, the details that each capture gave a market, and the versions made from them.
A load reads only new files and rewrites only the versions of markets in them.  Its rows
count once it stands in ``loads``, so a stopped load can be repeated."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import schemas, session
from oddsflow.functions.time import iso_to_epoch
from oddsflow.operators.scan import last_non_null, next_value
from oddsflow.sources import responses
from oddsflow.sources.sinks import append_table, materialize, read_or_empty
from oddsflow.sources.tables import CATALOGUE_LINES, read_table

DETAILS = (
    "competition_name string, opendate bigint, eventtype_name string, event_name string, market_start_time string, "
    "runners array<struct<selection_id string, runner_name string>>"
)
FILES_SCHEMA = "batch_id string, source_file string, ok boolean, error_code bigint, load string"
ENTRIES_SCHEMA = f"mkt_id string, batch_id string, source_file string, position int, details struct<{DETAILS}>, load string"
VERSIONS_SCHEMA = f"mkt_id string, from_batch string, to_batch string, {DETAILS}, load string"


def market_details(entries: DataFrame) -> DataFrame:
    """Details of each market entry, as one struct beside its market and file."""
    e = F.col("entry")
    runners = F.transform(F.coalesce(e["runners"], F.array()), lambda r: F.struct(
        r["selectionId"].cast("string").alias("selection_id"), F.trim(r["runnerName"]).alias("runner_name")))
    return entries.filter(e["marketId"].isNotNull()).select(
        e["marketId"].alias("mkt_id"), "batch_id", "source_file", "position", F.struct(
            e["competition"]["name"].alias("competition_name"), iso_to_epoch(e["event"]["openDate"]).alias("opendate"),
            e["eventType"]["name"].alias("eventtype_name"), e["event"]["name"].alias("event_name"),
            e["marketStartTime"].alias("market_start_time"), runners.alias("runners")).alias("details"))


def last_of_batch(details: DataFrame) -> DataFrame:
    """The entry that counts for each market and capture: the last one of the last file."""
    last = details.groupBy("mkt_id", "batch_id").agg(F.max_by(
        F.struct("source_file", "position", "details"), F.struct("source_file", "position")).alias("e"))
    return last.select("mkt_id", "batch_id", "e.*")


def market_versions(details: DataFrame) -> DataFrame:
    """Consecutive captures with equal details as one version of a market."""
    rows = last_of_batch(details).withColumn("day", F.substring("batch_id", 1, 8))
    rows = last_non_null(rows, ["mkt_id"], "day", ["batch_id"], F.col("details"), "previous", before=True)
    starts = rows.filter(~F.col("details").eqNullSafe(F.col("previous")))
    starts = next_value(starts, ["mkt_id"], "day", ["batch_id"], F.col("batch_id"), "to_batch")
    return starts.select("mkt_id", F.col("batch_id").alias("from_batch"), "to_batch", "details.*")


def load_market_history(spark: SparkSession, catalogue_lines: DataFrame, target: str) -> DataFrame:
    """Merge the catalogue files that ``target`` doesn't hold yet and return all versions.

    The result doesn't depend on how files are spread over loads, nor on their order."""
    target = target.rstrip("/")
    loads = read_or_empty(spark, f"{target}/loads", "load string")

    def table(name: str, schema: str, finished: DataFrame) -> DataFrame:
        return read_or_empty(spark, f"{target}/{name}", schema).join(finished, "load", "left_semi")

    number = int((loads.agg(F.max("load")).first()[0] or "0").split("-")[0]) + 1
    load = f"{number:012d}-{uuid.uuid4().hex}"
    new = catalogue_lines.join(table("files", FILES_SCHEMA, loads), "source_file", "left_anti")
    parsed = responses.parse_bodies(new, schemas.CATALOGUE_BODY).dropDuplicates(["source_file"])
    parsed.select("batch_id", "source_file", "ok", F.when(F.col("valid") & ~F.col("ok"), F.col("doc")["error"]["code"]).alias(
        "error_code")).write.parquet(f"{target}/files/load={load}")
    fresh = materialize(last_of_batch(market_details(responses.catalogue_entries(new))), f"{target}/entries/load={load}")
    known = table("entries", ENTRIES_SCHEMA, loads).select(*fresh.columns).join(fresh.select("mkt_id").distinct(), "mkt_id", "left_semi")
    market_versions(known.unionByName(fresh)).write.parquet(f"{target}/versions/load={load}")
    append_table(spark.createDataFrame([(load,)], "load string"), f"{target}/loads")
    return market_history(spark, target)


def market_history(spark: SparkSession, target: str) -> DataFrame:
    """All versions of all markets: those that the last load of each market wrote."""
    loads = read_or_empty(spark, f"{target}/loads", "load string")
    versions = read_or_empty(spark, f"{target}/versions", VERSIONS_SCHEMA).join(loads, "load", "left_semi")
    last = versions.groupBy("mkt_id").agg(F.max("load").alias("load"))
    return versions.join(last, ["mkt_id", "load"], "left_semi").drop("load")


def run_market_dimension_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every version of each market's catalogue details, kept below ``target`` from run to
    run, or in a new folder."""
    session.prepare(spark)
    return load_market_history(spark, read_table(spark, root, CATALOGUE_LINES), target or session.new_work_dir(spark, "market_history"))
