"""Reports read the feed once.  The messages are made up for the tests."""

from __future__ import annotations

from conftest import body_frame, feed_frame
from oddsflow import session
from oddsflow.plans.analytics import run_runner_price_timeline
from oddsflow.plans.wide import wide_table

LINES = [f'{{"initialClk":"c{i}","pt":{1_770_000_000_000 + i},"mc":[{{"id":"1.1","rc":[{{"id":7,"batb":[[0,{i + 2},10]]}}]}}]}}' for i in range(3)]
BODY = '{"result":[{"marketId":"1.1","runners":[{"selectionId":7,"runnerName":"A"}]}]}'


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_wide_table_reads_stored_ticks(spark, scratch):
    feed_frame(spark, LINES).write.parquet(f"{scratch}/feed_lines.parquet")
    body_frame(spark, [BODY]).write.parquet(f"{scratch}/catalogue_lines.parquet")
    wide = wide_table(session.prepare(spark), scratch)
    assert "initialClk" not in plan(wide)
    assert sorted(r["batb_odds"] for r in wide.collect()) == [2.0, 3.0, 4.0]


def test_timeline_reads_stored_ticks(spark, scratch):
    feed_frame(spark, LINES).write.parquet(f"{scratch}/feed_lines.parquet")
    found = run_runner_price_timeline(spark, scratch)
    assert "initialClk" not in plan(found)
    assert sorted(r["back_odds"] for r in found.collect()) == [2.0, 3.0, 4.0]
