"""Market analytics against plain-Python definitions."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import brute
from oddsflow.plans import analytics
from oddsflow.plans.ticks import odds_ticks
from oddsflow.sources.tables import FEED_LINES, read_table


@pytest.fixture(scope="module")
def odd_lines(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "odd"), FEED_LINES)


@pytest.fixture(scope="module")
def flagged(odd_lines):
    rows = [tuple(r) for r in odd_lines.select("batch_id", "source_file", "line_no", "line").collect()]
    return brute.flagged_ticks(rows)


def counted(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_price_timeline(odd_lines, flagged):
    got = counted(analytics.price_timeline(odds_ticks(odd_lines, with_flag=True)))
    expected = Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in brute.price_timeline(flagged))
    assert got == expected


def test_odds_at(odd_lines, flagged):
    got = counted(analytics.odds_at(odds_ticks(odd_lines, with_flag=True), analytics.AT_MS))
    expected = Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in brute.odds_at(flagged, analytics.AT_MS))
    assert got == expected and sum(got.values()) > 0


def test_price_moves(odd_lines, flagged):
    import datetime as dt

    got = {(r.market_id, r.id, r.day): (r.quotes, r.first_back, r.last_back) for r in
           analytics.price_moves(odds_ticks(odd_lines)).collect()}
    groups: dict = {}
    for t in flagged:
        if t[2] is None or t[4] is None:
            continue
        day = dt.datetime.fromtimestamp(t[2] / 1000, dt.timezone.utc).date()
        groups.setdefault((t[0], t[3], day), []).append((t[2], t[4]))
    expected = {
        k: (len(v), min(v, key=lambda x: (x[0], -x[1]))[1], max(v)[1]) for k, v in groups.items()
    }
    assert got == expected


def catalogue_first_batches(spark, data_dir):
    from oddsflow.sources.tables import CATALOGUE_LINES

    first: dict = {}
    lines = read_table(spark, os.path.join(data_dir, "odd"), CATALOGUE_LINES)
    for batch, body in lines.select("batch_id", "body").collect():
        doc = brute.single_object(body)
        if doc is None or not isinstance(doc.get("result"), list):
            continue
        for e in doc["result"]:
            if isinstance(e, dict) and e.get("marketId") is not None:
                m = e["marketId"]
                first[m] = min(first.get(m, batch), batch)
    return first


def test_late_and_uncatalogued_markets(spark, data_dir, odd_lines):
    rows = [tuple(r) for r in odd_lines.select("batch_id", "source_file", "line_no", "line").collect()]
    ticks = brute.ticks(rows, with_batch=True)
    first = catalogue_first_batches(spark, data_dir)
    late: dict = {}
    for t in ticks:
        if t[0] in first and t[8] < first[t[0]]:
            late[t[0]] = late.get(t[0], 0) + 1
    got = {r.market_id: (r.waiting_ticks, r.first_catalogue)
           for r in analytics.run_late_catalogue_ticks(spark, os.path.join(data_dir, "odd")).collect()}
    assert got == {m: (n, first[m]) for m, n in late.items()}

    from oddsflow.plans.catalogue import run_uncatalogued_markets

    unknown: dict = {}
    for t in ticks:
        if t[0] not in first:
            n, lo, hi = unknown.get(t[0], (0, None, None))
            ts = [x for x in (lo, hi, t[2]) if x is not None]
            unknown[t[0]] = (n + 1, min(ts) if ts else None, max(ts) if ts else None)
    got = {r.market_id: (r.ticks, r.first_ms, r.last_ms)
           for r in run_uncatalogued_markets(spark, os.path.join(data_dir, "odd")).collect()}
    assert got == unknown
