"""Large, quiet and malformed inputs that once lost rows or stopped a job.  All
lines are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from conftest import body_frame, feed_frame
from pyspark.sql import functions as F
from oddsflow.plans import analytics, catalogue, ladders, quality, ticks, wide
from oddsflow.sources import responses
from oddsflow.sources.sinks import in_touched
from oddsflow.streaming.feed_stream import new_ticks, stream_wide_table, waiting_ticks


def change(pt, odds="1.5", clk="c1", runner='"id":7,', market="1.1"):
    return f'{{"op":"mcm","clk":"{clk}","pt":{pt},"mc":[{{"id":"{market}","rc":[{{{runner}"batb":[[0,{odds},10]]}}]}}]}}'


@pytest.fixture(scope="module")
def quiet(spark, data_dir, tmp_path_factory):
    """The smallest tables, with a feed of heartbeats and control lines only."""
    root = str(tmp_path_factory.mktemp("quiet"))
    for table in ("catalogue_lines", "book_lines", "sport_lines", "market_attrs", "check_history"):
        os.symlink(f"{data_dir}/sf0.001/{table}.parquet", f"{root}/{table}.parquet")
    lines = ['{"op":"connection","connectionId":"x"}', '{"op":"mcm","clk":"a","pt":1770000000000,"ct":"HEARTBEAT"}']
    feed_frame(spark, lines).withColumn("received_at", F.lit("2026-02-02").cast("timestamp")).write.parquet(
        f"{root}/feed_lines.parquet")
    return root


@pytest.mark.parametrize("job", [
    ticks.run_odds_ticks, wide.run_one_big_table, quality.run_quality_report, quality.run_check_outliers,
    ])
def test_quiet_feed(spark, quiet, job):
    job(spark, quiet).collect()


@pytest.mark.parametrize("spellings", [
    ("100", "100.0", "1e2"), ("10000000", "1e7", "1.0E+7"), ("0.0001", "1e-4", "0.00010"), ("12345678.5", "1.23456785e7"),
    ("0", "-0", "-0.0", "0e3")])
def test_equal_numbers_are_one_message(spark, spellings):
    feed = feed_frame(spark, [change(1770000000000, odds) for odds in (*spellings, "101")])
    found = ticks.odds_ticks(feed).select("batb_odds").collect()
    assert sorted(r[0] for r in found) == sorted([float(spellings[0]), 101.0])


def test_number_spelling_inside_strings_stays(spark):
    feed = feed_frame(spark, [change(1770000000000, clk=clk) for clk in ("a,1.0,b", "a,1,b")])
    assert ticks.odds_ticks(feed).count() == 2


def test_publish_time_in_nanoseconds(spark, scratch):
    feed = feed_frame(spark, [change(1770000000000), change(1770000000000000000, "2.5")])
    days = ticks.tick_day(ticks.odds_ticks(feed)).select("batb_odds", F.col("tick_day").cast("string")).collect()
    assert sorted(map(tuple, days)) == [(1.5, "2026-02-02"), (2.5, None)]


def test_price_of_zero(spark):
    prices = spark.createDataFrame([("1.1", 1, 0.0), ("1.1", 2, 2.0)], "market_id string, id long, back_odds double")
    assert tuple(analytics.book_percentage(prices).first()) == ("1.1", 1, 50.0)


def test_timeline_of_a_runner_without_id(spark):
    hour = 3_600_000
    rows = [("1.1", "i", 10, None, True, 2.0), ("1.1", "c", 10 + hour, None, False, None)]
    t = spark.createDataFrame(rows, "market_id string, image string, timestamp long, id string, is_image boolean, "
                                    "batb_odds double").withColumns(
        {c: F.lit(None).cast("double") for c in ("batb_amount", "batl_odds", "batl_amount")})
    assert [r["back_odds"] for r in analytics.price_timeline(t).orderBy("timestamp").collect()] == [2.0, 2.0]


def test_volume_history_keeps_entries_without_market(spark):
    body = json.dumps({"jsonrpc": "2.0", "result": [{"totalMatched": 5.0}, {"marketId": "1.1", "totalMatched": 6.0}], "id": 1})
    entries = responses.catalogue_entries(body_frame(spark, [body]), distinct_files=True)
    assert sorted(r["total_matched"] for r in catalogue.volume_history(entries).collect()) == [5.0, 6.0]


def test_upcoming_markets_are_ranked_without_gaps(spark, data_dir):
    ranks = [r["start_rank"] for r in ladders.run_upcoming_markets(spark, f"{data_dir}/sf0.001").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_appends_read_only_the_days_they_touch(spark, scratch):
    """One wrong publish time doesn't make an append read all days between."""
    day = 86_400_000
    store = f"{scratch}/ticks"
    lines = [change(1770000000000 + d * day, f"{d + 1}.5", clk=f"c{d}") for d in range(9)]
    new_ticks(spark, feed_frame(spark, lines), 0, store)
    late = [change(1770000000000 + 8 * day + 1, "7.5"), change(1770000000000, "1.6", clk="c0"), lines[8]]
    batch = feed_frame(spark, late)
    days = ticks.tick_day(ticks.odds_ticks(batch))
    stored = spark.read.parquet(store).where(in_touched(days, "tick_day"))
    assert stored.select("tick_day").distinct().count() == 2
    assert "PartitionFilters" in stored._jdf.queryExecution().toString()
    assert sorted(r["batb_odds"] for r in new_ticks(spark, feed_frame(spark, late), 1, store).collect()) == [1.6, 7.5]
