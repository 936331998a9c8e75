"""Landed request/response bodies: catalogue, market books and sports lists.

Each input row is ``(batch_id, source_file, received_at, body)``, one row per
landed response; a file landed twice gives identical rows.  A body succeeds
when it is exactly one JSON object whose ``result`` is an array; every other
body (error, truncated, not JSON) is set aside with its integer error code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow import schemas
from oddsflow.functions.json import is_single_object_text, parse_document


def parse_bodies(bodies: DataFrame, schema: str) -> DataFrame:
    """Add ``doc`` (the body read with a declared schema), ``valid`` (exactly one
    JSON object) and ``ok`` (valid with an array ``result``)."""
    return bodies.select(
        "batch_id", "source_file",
        parse_document(F.col("body"), schema).alias("doc"),
        is_single_object_text(F.col("body")).alias("valid"),
    ).withColumn("ok", F.col("valid") & F.col("doc")["result"].isNotNull())


def split_responses(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successful bodies, error bodies) of ``parse_bodies`` output.  Error rows
    carry ``error_code``: the integer ``error.code``, NULL when absent or when
    the body does not parse."""
    ok = parsed.filter(F.col("ok"))
    errors = parsed.filter(~F.col("ok")).select(
        "batch_id", "source_file",
        F.when(F.col("valid"), F.col("doc")["error"]["code"]).alias("error_code"),
    )
    return ok, errors


def response_errors(bodies: DataFrame, schema: str) -> DataFrame:
    """One row per distinct source_file whose body is not a successful response."""
    _, errors = split_responses(parse_bodies(bodies, schema))
    return errors.dropDuplicates(["source_file"])


def response_entries(bodies: DataFrame, schema: str, distinct_files: bool = False) -> DataFrame:
    """One row per element of ``result`` of every successful body:
    ``batch_id, source_file, position, entry``.

    With ``distinct_files`` landed copies of one file count once; without it
    copies stay, which is harmless for latest-entry selection."""
    parsed = parse_bodies(bodies, schema).filter(F.col("ok"))
    if distinct_files:
        parsed = parsed.dropDuplicates(["source_file"])
    return parsed.select(
        "batch_id", "source_file",
        F.posexplode(F.col("doc")["result"]).alias("position", "entry"),
    ).withColumn("position", F.col("position").cast("int"))


def catalogue_entries(catalogue_lines: DataFrame, distinct_files: bool = False) -> DataFrame:
    """Market entries of successful catalogue responses."""
    return response_entries(catalogue_lines, schemas.CATALOGUE_BODY, distinct_files)


def book_entries(book_lines: DataFrame, distinct_files: bool = False) -> DataFrame:
    """Book entries of successful market-book responses."""
    return response_entries(book_lines, schemas.BOOK_BODY, distinct_files)


def sport_entries(sport_lines: DataFrame, distinct_files: bool = False) -> DataFrame:
    """Sport entries of successful sports-list responses."""
    return response_entries(sport_lines, schemas.SPORTS_BODY, distinct_files)


def latest_entries(entries: DataFrame, key: str = "marketId") -> DataFrame:
    """Per market the current entry: greatest batch_id, then source_file, then
    last position in its result list.  ``max_by`` aggregates map-side first, so
    a market present in many responses does not gather in one task."""
    order = F.struct("batch_id", "source_file", "position")
    keyed = entries.withColumn("market_id", F.col("entry")[key])
    latest = keyed.groupBy("market_id").agg(
        F.max_by(F.struct("batch_id", "source_file", "position", "entry"), order).alias("e")
    )
    return latest.select(
        "market_id",
        F.col("e.batch_id").alias("batch_id"),
        F.col("e.source_file").alias("source_file"),
        F.col("e.position").alias("position"),
        F.col("e.entry").alias("entry"),
    ).filter(F.col("market_id").isNotNull())
