"""How rows are dealt out to tasks: by the whole key and in bounded sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oddsflow import session
from oddsflow.operators.joins import one_row_per_key


@pytest.fixture()
def uncoalesced(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def test_rows_of_a_busy_runner_are_reduced_in_several_tasks(uncoalesced):
    ticks = uncoalesced.range(400).select(F.lit("1.1").alias("mkt_id"), (F.col("id") % 200).alias("time"), F.col("id").alias("price"))
    joined = ticks.repartition("mkt_id")
    kept = one_row_per_key(joined, ["mkt_id", "time"]).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.time, r.price) for r in kept) == [(i, i) for i in range(200)]
    assert len({r.task for r in kept}) > 1


def test_partition_size_is_bounded_unless_named(spark):
    fresh, named = spark.newSession(), spark.newSession()
    named.conf.set(session.PARTITION_SIZE, "8m")
    assert session.prepare(fresh).conf.get(session.PARTITION_SIZE) == "16m"
    assert session.prepare(named).conf.get(session.PARTITION_SIZE) == "8m"
