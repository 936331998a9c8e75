"""Daily runs over lasting tables.  All lines are made up for the tests."""

from __future__ import annotations

import json

from conftest import body_frame, feed_frame

from oddsflow.plans.daily import daily_runs, run_daily_capture_runs
from oddsflow.plans.ticks import run_odds_ticks


def tick(market, pt, runner=7):
    return json.dumps({"op": "mcm", "clk": "c", "pt": pt, "mc": [
        {"id": market, "rc": [{"id": runner, "batb": [[0, 1.5, 10]]}]}]})


def entry(market):
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": [
        {"marketId": market, "marketName": "Match Odds", "marketStartTime": "2026-02-02T10:00:00.000Z",
         "event": {"id": "1", "name": "A v B", "openDate": "2026-02-02T10:00:00.000Z"},
         "eventType": {"id": "4", "name": "Cricket"}, "runners": [{"selectionId": 7, "runnerName": "A"}]}]})


def inputs(spark):
    days = [f"2026020{d}T000000" for d in (2, 3, 4, 5)]
    t = 1770000000000
    feed = feed_frame(spark, [tick("1.1", t), tick("1.2", t + 1), tick("1.3", t + 1)], days[0], "feed/a").union(
        feed_frame(spark, [tick("1.1", t), tick("1.1", t + 2)], days[1], "feed/b")).union(
        feed_frame(spark, [tick("1.2", t + 1), tick("1.2", t + 3)], days[3], "feed/d"))
    catalogue = body_frame(spark, [entry("1.1")], days[0]).union(body_frame(spark, [entry("1.2")], days[1])).union(
        body_frame(spark, [entry("1.1")], days[2]))
    history = spark.createDataFrame([(1, None, 1, None)], "run_id long, last_time long, last_count long, checked_at timestamp")
    return feed, catalogue, history


def test_runs_chain_resume_and_repeat(spark, scratch):
    t = 1770000000000
    expected = [
        ("20260202", 3, 2, 1, t, False, True),       # one row, as many as the recorded checkpoint
        ("20260203", 1, 1, 3, t + 2, True, True),    # the waiting tick of market 1.2 joins; the repeat doesn't count
        ("20260204", 0, 1, 3, t + 2, False, False),  # a day with catalogue responses only
        ("20260205", 1, 1, 4, t + 3, True, True),
    ]
    tables = inputs(spark)
    for last_day, n in (("20260202", 1), ("20260203", 2), (None, 4), (None, 4)):
        log = daily_runs(*tables, f"{scratch}/stepwise", last_day)
        assert sorted(map(tuple, log.collect())) == expected[:n]
    assert spark.table("stored_wide_table").count() == 4
    assert spark.table("stored_ticks").count() == 5
    assert sorted(map(tuple, daily_runs(*tables, f"{scratch}/at_once").collect())) == expected


def test_catalogue_is_not_read_again_for_each_day(spark, scratch):
    feed, catalogue, history = inputs(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return tuple(row)

    rows = spark.sparkContext.parallelize([tuple(r) for r in catalogue.collect()], 1).map(counted)
    log = daily_runs(feed, spark.createDataFrame(rows, catalogue.schema), history, scratch)
    assert log.count() == 4
    assert read.value == 2 * 3  # once for the days there are, once for the entries


def test_every_tick_is_stored_once(spark, data_dir):
    log = run_daily_capture_runs(spark, f"{data_dir}/sf0.001").collect()
    assert sum(r["new_ticks"] for r in log) == run_odds_ticks(spark, f"{data_dir}/sf0.001").count()
    assert max(r["wide_rows"] for r in log) == spark.table("stored_wide_table").count()
