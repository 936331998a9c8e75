"""Landing raw documents into immutable per-batch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsflow import session
from oddsflow.sources import landing


def land_raw_documents(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Land every kind of document from the tables under ``root`` into
    ``target`` and report the documents per kind and batch as read back."""
    landing.land_all(spark, root, target)
    return landing.landing_report(spark, target)


def run_land_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Land all documents into a fresh folder and report what was landed."""
    session.prepare(spark)
    target = session.new_work_dir(spark, "landed")
    return land_raw_documents(spark, root, target)
