"""Ladder report and data-quality checks."""

from __future__ import annotations

from conftest import body_frame, feed_frame
from oddsflow.plans import catalogue as cat_plans
from oddsflow.plans import ladders, wide
from oddsflow.plans.quality import quality_report
from oddsflow.plans.ticks import odds_ticks
from test_catalogue_wide import AS_OF, GOLDEN_CATALOGUE
from test_feed import GOLDEN_BATCH

# Made-up sports list and market books: one book sits exactly on the volume
# threshold and one response is an error.
SPORTS = (
    '{"result":[{"eventType":{"id":"2","name":"Tennis"}},{"eventType":{"id":"4","name":"Cricket"}},'
    '{"eventType":{"id":"61420","name":"Australian Rules"}},{"eventType":{"id":"999","name":"Other"}}]}'
)
BOOKS = [
    '{"result":[{"marketId":"1.100","totalMatched":15000.5,"runners":[{"selectionId":9001,"status":"ACTIVE",'
    '"ex":{"availableToBack":[{"price":1.5,"size":20},{"price":1.49,"size":40}],'
    '"availableToLay":[{"price":1.52,"size":35}]}},{"selectionId":100001,"status":"REMOVED",'
    '"ex":{"availableToBack":[],"availableToLay":[]}}]}]}',
    '{"result":[{"marketId":"1.200","totalMatched":10000.0,"runners":[{"selectionId":501,"status":"ACTIVE",'
    '"ex":{"availableToBack":[{"price":10.5,"size":4}],"availableToLay":[]}}]}]}',
    '{"error":{"code":-1}}',
]


def test_price_ladders(spark):
    report = ladders.price_ladders(
        body_frame(spark, [SPORTS], prefix="sports"), body_frame(spark, [GOLDEN_CATALOGUE]),
        body_frame(spark, BOOKS, prefix="books"),
    ).orderBy("level").collect()
    assert [r.market_id for r in report] == ["1.100"] * 3
    assert [(r.level, r.backs, r.backs_sizes, r.lays, r.lays_sizes) for r in report] == [
        (0, 1.5, 20.0, 1.52, 35.0), (1, 1.49, 40.0, None, None), (2, None, None, None, None)
    ]
    assert {(r.market_start_time, r.home, r.away) for r in report} == {("01/04/24 19:30", "Avery", "Blake")}


def test_no_liquid_market_gives_empty_report(spark):
    report = ladders.price_ladders(
        body_frame(spark, [SPORTS], prefix="sports"), body_frame(spark, [GOLDEN_CATALOGUE]),
        body_frame(spark, BOOKS[1:], prefix="books"),
    )
    assert report.count() == 0


def test_book_errors(spark):
    from oddsflow import schemas
    from oddsflow.sources.responses import response_errors

    errs = response_errors(body_frame(spark, BOOKS + ['{"result":[]}', '{"result":'], prefix="books"),
                           schemas.BOOK_BODY).collect()
    assert sorted((r.error_code is None, r.error_code) for r in errs) == [(False, -1), (True, None)]


def golden_wide(spark):
    ticks = odds_ticks(feed_frame(spark, GOLDEN_BATCH))
    catalogue = body_frame(spark, [GOLDEN_CATALOGUE])
    return wide.one_big_table(ticks, cat_plans.market_info(catalogue, ticks, AS_OF))


def history(spark, rows):
    return spark.createDataFrame(
        [(i + 1, t, c, None) for i, (t, c) in enumerate(rows)],
        "run_id bigint, last_time bigint, last_count bigint, checked_at timestamp",
    )


def test_quality_report_rows(spark):
    report = {r.check: (r.passed, r.violations) for r in quality_report(golden_wide(spark), history(spark, [])).collect()}
    assert report["row_growth"] == (True, 0)
    assert report["not_null"] == (False, 2)
    assert report["outliers_batb_odds"] == (False, 1)
    assert set(report) == {"row_growth", "freshness", "not_null", "duplicates", "market_id",
                           "epoch_range", "outliers_batb_odds"}
