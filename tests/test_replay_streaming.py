"""Batch replay and the streaming jobs against their batch definitions."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

import brute
from oddsflow.plans import catalogue as cat_plans
from oddsflow.plans import wide
from oddsflow.plans.ticks import odds_ticks
from oddsflow.sources.tables import CATALOGUE_LINES, FEED_LINES, read_table
from oddsflow.streaming import feed_stream


def tick_rows(df):
    return Counter(tuple(r) for r in df.select(*[c for c in df.columns]).collect())


def test_waiting_ticks_join_when_their_catalogue_arrives(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, root, FEED_LINES)
    catalogue = read_table(spark, root, CATALOGUE_LINES)
    batches = sorted(r[0] for r in catalogue.select("batch_id").distinct().collect())
    early = catalogue.filter(F.col("batch_id") < batches[len(batches) // 2])
    ticks = feed_stream.new_ticks(spark, lines, 0, f"{scratch}/ticks")
    feed_stream.wide_step(spark, ticks, 0, lambda: early, scratch)
    partial = feed_stream.read_or_empty(spark, f"{scratch}/wide", wide.WIDE_SCHEMA + ", change_date date, epoch bigint")
    first = partial.count()
    # Nothing new arrives on the feed; only the catalogue grows.
    empty = spark.createDataFrame([], ticks.select(*wide.schemas.TICK_COLUMNS).schema)
    feed_stream.wide_step(spark, empty, 1, lambda: catalogue, scratch)
    final = feed_stream.read_or_empty(spark, f"{scratch}/wide", wide.WIDE_SCHEMA + ", change_date date, epoch bigint")
    batch_ticks = odds_ticks(lines)
    batch = wide.one_big_table(batch_ticks, cat_plans.market_info(catalogue, batch_ticks))
    key = ["mkt_id", "selection_id", "change_time", "image"]
    assert first < final.count()
    assert Counter(tuple(r) for r in final.select(*key).collect()) == Counter(tuple(r) for r in batch.select(*key).collect())


def test_replayed_micro_batch_adds_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, root, FEED_LINES)
    catalogue = read_table(spark, root, CATALOGUE_LINES)
    ticks = feed_stream.new_ticks(spark, lines, 0, f"{scratch}/ticks")
    feed_stream.wide_step(spark, ticks, 0, lambda: catalogue, scratch)
    schema = wide.WIDE_SCHEMA + ", change_date date, epoch bigint"
    once = Counter(tuple(r) for r in feed_stream.read_or_empty(spark, f"{scratch}/wide", schema).collect())
    # The same micro-batch again, as after a failure before its commit.
    again_ticks = feed_stream.new_ticks(spark, lines, 0, f"{scratch}/ticks")
    feed_stream.wide_step(spark, again_ticks, 0, lambda: catalogue, scratch)
    twice = Counter(tuple(r) for r in feed_stream.read_or_empty(spark, f"{scratch}/wide", schema).collect())
    assert once == twice and sum(once.values()) > 0


def test_landing_report_counts_documents(spark, data_dir, scratch):
    from oddsflow.plans.landing import land_raw_documents
    from oddsflow.sources.tables import BOOK_LINES, SPORT_LINES

    root = os.path.join(data_dir, "odd")
    expected: Counter = Counter()
    seen = set()
    for r in read_table(spark, root, FEED_LINES).collect():
        if r.line.strip(" \t\r\n") and (r.source_file, r.line_no) not in seen:
            seen.add((r.source_file, r.line_no))
            expected[("feed", r.batch_id)] += 1
    for kind, table in (("catalogue", CATALOGUE_LINES), ("books", BOOK_LINES), ("sports", SPORT_LINES)):
        files = {(r.source_file, r.batch_id) for r in read_table(spark, root, table).collect()}
        for _sf, b in files:
            expected[(kind, b)] += 1
    report = land_raw_documents(spark, root, scratch)
    assert {(r.kind, r.batch_id): r.documents for r in report.collect()} == dict(expected)
    again = land_raw_documents(spark, root, scratch)
    assert {(r.kind, r.batch_id): r.documents for r in again.collect()} == dict(expected)
