"""Streams over packed lines.  The messages are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

from conftest import body_frame, feed_frame
from oddsflow.plans import streams
from oddsflow.plans.ticks import odds_ticks
from oddsflow.streaming import feed_stream

DAY_MS = 86_400_000


def tick(i, day=0):
    name = "initialClk" if i < 9 else "clk"
    return f'{{"{name}":"c{i}","pt":{1_770_000_000_000 + day * DAY_MS + i},"mc":[{{"id":"1.{i % 9}","rc":[{{"id":{i % 4},"batb":[[0,{i % 90 + 2}.5,10]]}}]}}]}}'


def captured(spark, batches, first=0):
    """One line a batch, and a broken one in the first."""
    rows = [(f"b{i:05d}", f"feed/b{i:05d}/c.jsonl", 1, tick(i)) for i in range(first, batches)]
    rows.append((f"b{first:05d}", f"feed/b{first:05d}/c.jsonl", 2, '{"mc":['))
    return spark.createDataFrame(rows, "batch_id string, source_file string, line_no bigint, line string")


def parquet_files(folder):
    """Data files, without those of manifests."""
    return [p for p in Path(folder).rglob("*.parquet") if not any(x.startswith("_") for x in p.relative_to(folder).parts)]


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_small_batches_share_files_and_micro_batches(spark, scratch):
    captured(spark, 600).write.parquet(f"{scratch}/feed_lines.parquet")
    landed = streams.land_feed(spark, scratch, scratch)
    assert len(parquet_files(landed)) <= 16
    found = feed_stream.stream_odds_at(spark, landed, scratch)
    assert found.count() == 36
    assert len([n for n in os.listdir(f"{scratch}/checkpoint/commits") if n.isdigit()]) == 1


def test_minute_counts_of_packed_lines(spark, scratch):
    captured(spark, 600).write.parquet(f"{scratch}/feed_lines.parquet")
    found = feed_stream.stream_tick_counts_per_minute(spark, streams.land_feed(spark, scratch, scratch), scratch).collect()
    assert len(found) == 9 and sum(r["ticks"] for r in found) == 600
    assert len([n for n in os.listdir(f"{scratch}/checkpoint/commits") if n.isdigit()]) == 1


def test_a_day_gets_few_files_from_a_micro_batch(spark, scratch):
    lines = feed_frame(spark, [tick(i, i % 5) for i in range(2000)]).repartition(40)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert feed_stream.new_ticks(spark, lines, 0, f"{scratch}/ticks").count() == 2000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(parquet_files(f"{scratch}/ticks")) <= 5 * 8


def test_a_bucket_of_waiting_ticks_gets_one_file(spark, scratch):
    ticks = feed_stream.new_ticks(spark, feed_frame(spark, [tick(i) for i in range(900)]), 0, f"{scratch}/ticks").repartition(8)
    feed_stream.wide_step(spark, ticks, 0, lambda: body_frame(spark, ['{"result":[]}']), scratch)
    assert feed_stream.waiting_ticks(spark, f"{scratch}/pending_0", 1, None).count() == 900
    assert len(parquet_files(f"{scratch}/pending_0")) <= 9
