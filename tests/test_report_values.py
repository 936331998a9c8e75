"""Values of the small reports on one capture.  All lines are made up for the tests."""

from __future__ import annotations

import datetime
import json

import pytest
from conftest import body_frame, feed_frame
from pyspark.sql import functions as F

from oddsflow.operators.catalogue import SUBSCRIBED_SPORT_IDS
from oddsflow.plans import analytics, wide
from oddsflow.plans.ticks import odds_ticks

START = 1770000000000
DAY = datetime.date(2026, 2, 2)


def message(pt, market, *runners, token="clk"):
    changes = [{"id": i, "batb": [[0, back, 10]], **({"batl": [[0, lay, 10]]} if lay else {})} for i, back, lay in runners]
    return json.dumps({"op": "mcm", token: "c", "pt": pt, "mc": [{"id": market, "rc": changes}]})


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("capture"))
    feed = feed_frame(spark, [
        message(START, "1.1", (7, 2.0, 2.5), (8, 4.0, None), token="initialClk"),
        message(START + 1, "1.1", (7, 2.0, 1.5)), message(START + 1, "1.9", (7, 3.0, None))])
    entry = {"marketId": "1.1", "marketName": "Match Odds", "marketStartTime": "2026-02-02T10:00:00.000Z",
             "event": {"id": "1", "name": "A v B", "openDate": "2026-02-02T10:00:00.000Z"},
             "eventType": {"id": "4", "name": "Cricket"},
             "runners": [{"selectionId": 7, "runnerName": "A"}, {"selectionId": 8, "runnerName": "B"}]}
    catalogue = body_frame(spark, [json.dumps({"jsonrpc": "2.0", "id": 1, "result": [entry]})])
    attrs = spark.createDataFrame([("1.1", SUBSCRIBED_SPORT_IDS[0], "MATCH_ODDS", True), ("1.9", "0", "MATCH_ODDS", True)],
                                  "market_id string, event_type_id string, market_type string, in_play boolean")
    now = F.lit("2026-02-02").cast("timestamp")
    for name, rows in (("feed_lines", feed.withColumn("received_at", now)), ("market_attrs", attrs.withColumn("observed_at", now)),
                       ("catalogue_lines", catalogue.withColumn("received_at", now))):
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(("job", "columns", "expected"), [
    (analytics.run_tick_spreads, ["id", "spread", "crossed"], [("7", -0.5, True), ("7", 0.5, False)]),
    (analytics.run_subscribed_ticks, ["market_id", "id"], [("1.1", "7"), ("1.1", "7"), ("1.1", "8")]),
    (analytics.run_approx_distinct_markets_per_day, ["day", "markets"], [(DAY, 2)]),
    (analytics.run_daily_sport_activity, ["eventtype_name", "day", "ticks", "markets", "runners"], [("Cricket", DAY, 3, 1, 2)]),
    (analytics.run_approx_price_quantiles_by_sport, ["eventtype_name", "n", "median", "p90"], [("Cricket", 3, 2.0, 4.0)]),
    (wide.run_named_runner_prices, ["runner_name", "batb_odds"], [("A", 2.0), ("A", 2.0), ("B", 4.0)]),
])
def test_report(spark, root, job, columns, expected):
    assert sorted(map(tuple, job(spark, root).select(*columns).collect())) == expected


def test_book_percentage(spark, root):
    prices = analytics.odds_at(odds_ticks(spark.read.parquet(f"{root}/feed_lines.parquet"), with_flag=True), START + 1)
    assert [tuple(r) for r in analytics.book_percentage(prices).collect()] == [("1.1", 2, 75.0)]
