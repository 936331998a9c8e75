"""Market status, arbitrage, betting returns, book comparison and streamed odds
against plain versions on the odd table."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from oddsflow.plans import prices, streams, trading
from oddsflow.plans.ticks import odds_ticks
from oddsflow.sources.tables import BOOK_LINES, DEFINITION_LINES, FEED_LINES, read_table
from oddsflow.streaming import feed_stream


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def ticks(spark, root):
    return [r.asDict() for r in odds_ticks(read_table(spark, root, FEED_LINES), with_flag=True).collect()]


def parsed(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def definitions(spark, root):
    """Last definition per market and publish time, in order of time."""
    seen = defaultdict(dict)
    for row in read_table(spark, root, DEFINITION_LINES).select("line").collect():
        message = parsed(row.line) or {}
        for entry in message.get("mc") or []:
            d = entry.get("marketDefinition") or {}
            if type(message.get("pt")) is int and d.get("status") is not None:
                key = (d.get("version", -1), d["status"])
                seen[entry["id"]][message["pt"]] = max(seen[entry["id"]].get(message["pt"], ((-2, ""), None)), (key, d), key=lambda x: x[0])
    return {m: [(pt, d) for pt, (_, d) in sorted(by.items())] for m, by in seen.items()}


def periods(definitions):
    out = []
    for market, seen in definitions.items():
        starts = [(pt, d["status"]) for i, (pt, d) in enumerate(seen) if not i or seen[i - 1][1]["status"] != d["status"]]
        ends = [pt for pt, _ in starts[1:]] + [None]
        out += [(market, status, pt, end) for (pt, status), end in zip(starts, ends, strict=True)]
    return out


def within(tick, start, end):
    return tick["timestamp"] is not None and start <= tick["timestamp"] and (end is None or tick["timestamp"] < end)


def odds_at(ticks, at):
    """Latest back and lay odds per runner of one market's ticks."""
    past = [t for t in ticks if t["timestamp"] is not None and t["timestamp"] <= at]
    t0 = max((t["timestamp"] for t in past if t["is_image"]), default=None)
    out = {}
    for t in past if t0 is not None else []:
        if t["timestamp"] >= t0:
            sides = out.setdefault(t["id"], [None, None])
            for i, side in enumerate(("batb", "batl")):
                if t[f"{side}_odds"] is not None:
                    sides[i] = max(sides[i] or (-1,), (t["timestamp"], t[f"{side}_odds"]))
    return {k: tuple(s and s[1] for s in v) for k, v in out.items()}


def by_market(ticks):
    out = defaultdict(list)
    for t in ticks:
        out[t["market_id"]].append(t)
    return out


def test_market_suspensions_and_restart(spark, root, scratch, ticks, definitions):
    markets = by_market(ticks)
    expected = sorted((m, s, a, b, sum(within(t, a, b) for t in markets[m])) for m, s, a, b in periods(definitions))
    for _ in range(2):
        assert sorted(map(tuple, streams.market_suspensions(spark, root, scratch).collect())) == expected
    assert sum(row[-1] for row in expected) > 0


def test_back_bet_returns(spark, root, ticks, definitions):
    opened, groups = defaultdict(list), defaultdict(list)
    for market, status, start, end in periods(definitions):
        if status == "OPEN":
            opened[market].append((start, end))
    for t in ticks:
        last = definitions.get(t["market_id"], [(0, {"status": None})])[-1][1]
        result = {str(r["id"]): r["status"] for r in last.get("runners", [])}.get(t["id"])
        if (last["status"] == "CLOSED" and result in ("WINNER", "LOSER") and (t["batb_odds"] or 0) >= 1
                and (t["batb_amount"] or 0) > 0 and any(within(t, *p) for p in opened[t["market_id"]])):
            low = max(b for b in (1, 1.5, 2, 3, 5, 10, 20, 50, 100) if b <= t["batb_odds"])
            groups[last.get("eventTypeId"), low].append((t["batb_odds"], result == "WINNER"))
    found = prices.run_back_bet_returns(spark, root).collect()
    assert {(r.event_type_id, r.odds_from) for r in found} == set(groups) and groups
    for r in found:
        bets = groups[r.event_type_id, r.odds_from]
        returned = sum(o for o, won in bets if won)
        assert (r.bets, r.won) == (len(bets), sum(won for _, won in bets))
        assert (r.expected_won, r.returned, r.return_rate) == pytest.approx(
            (sum(1 / o for o, _ in bets), returned, returned / len(bets)))


def test_arbitrage_windows(spark, root, ticks):
    expected = {}
    for market, own in by_market(ticks).items():
        start = None
        for at in sorted({t["timestamp"] for t in own if t["timestamp"] is not None}):
            backs = [b for b, _ in odds_at(own, at).values()]
            cost = 100 * sum(1 / b for b in backs) if backs and all(backs) else None
            if len(backs) > 1 and cost is not None and cost < 99.999999:
                start = at if start is None else start
                low = min(cost, expected.get((market, start), (0, cost))[1])
                expected[market, start] = (None, low)
            elif start is not None:
                expected[market, start] = (at, expected[market, start][1])
                start = None
    found = {(r.market_id, r.from_ms): (r.to_ms, r.low_percentage) for r in prices.run_arbitrage_windows(spark, root).collect()}
    assert found.keys() == expected.keys() and expected
    for key, (end, low) in expected.items():
        assert found[key][0] == end and found[key][1] == pytest.approx(low)


def test_book_feed_differences(spark, root, ticks):
    markets, expected = by_market(ticks), {}
    for row in read_table(spark, root, BOOK_LINES).selectExpr("source_file", "body", "unix_millis(received_at) AS at").collect():
        for i, book in enumerate((parsed(row.body) or {}).get("result") or []):
            feed = odds_at(markets[book.get("marketId")], row["at"])
            for j, r in enumerate(book.get("runners") or []):
                if r.get("status") == "ACTIVE":
                    own = [((r.get("ex") or {}).get(k) or [{}])[0].get("price") for k in ("availableToBack", "availableToLay")]
                    back, lay = feed.get(str(r["selectionId"]), (None, None))
                    known = str(r["selectionId"]) in feed
                    expected[row.source_file, i, j] = (own[0], back, own[1], lay, known, known and own == [back, lay])
    found = {tuple(r)[:3]: tuple(r)[5:] for r in prices.run_book_feed_differences(spark, root).collect()}
    assert found == expected and any(v[4] for v in expected.values())


def test_streamed_odds_and_restart(spark, root, scratch, ticks):
    expected = {}
    for market, own in by_market(ticks).items():
        rows = odds_at(own, 2**62)
        priced = [1 / b for b, _ in rows.values() if b]
        for runner, sides in rows.items():
            last = max(t["timestamp"] for t in own if t["id"] == runner and t["timestamp"] is not None)
            expected[market, runner] = (*sides, last, pytest.approx(100 * sum(priced)) if priced else None)
    landed = streams.land_feed(spark, root, scratch)
    for _ in range(2):
        found = feed_stream.stream_odds_at(spark, landed, scratch, max_files=60).collect()
        assert {(r.market_id, r.id): (r.back_odds, r.lay_odds, r.updated_ms, r.book_percentage) for r in found} == expected


def test_suspension_price_reactions(spark, root, ticks, definitions):
    markets, own, expected = by_market(ticks), defaultdict(list), {}
    for period in periods(definitions):
        own[period[0]].append(period[1:])
    for market, spans in own.items():
        for before, stop, after in zip(spans, spans[1:], spans[2:], strict=False):
            if [p[0] for p in (before, stop, after)] == ["OPEN", "SUSPENDED", "OPEN"]:
                for runner in {t["id"] for t in markets[market]}:
                    quotes = [t for t in markets[market] if t["id"] == runner and (t["batb_odds"] or 0) > 0]
                    last = [(t["timestamp"], t["batb_odds"]) for t in quotes if within(t, *before[1:])]
                    first = [(t["timestamp"], -t["batb_odds"]) for t in quotes if within(t, *after[1:])]
                    if last and first:
                        (a, was), (b, now) = max(last), min(first)
                        expected[market, stop[1], stop[2], runner] = (a, was, b, -now, pytest.approx(-1 / now - 1 / was))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in trading.run_suspension_price_reactions(spark, root).collect()}
    assert found == expected and expected


def coverage(spans, starts):
    """Trading, captured time and captures of one market, counted stretch by stretch."""
    merged = []
    for start in sorted(starts):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = start + 30000
        else:
            merged.append([start, start + 30000])
    shared = lambda a, b: sum(max(0, min(b, y) - max(a, x)) for x, y in spans)
    return sum(b - a for a, b in spans), sum(shared(a, b) for a, b in merged), sum(shared(a, a + 30000) > 0 for a in set(starts))


def test_capture_coverage(spark, root, definitions):
    spans, starts = defaultdict(list), defaultdict(set)
    for market, status, start, end in periods(definitions):
        live = min((pt for pt, d in definitions[market] if d.get("inPlay") is True), default=None)
        if status == "OPEN" and end is not None and live is not None and max(start, live) < end:
            spans[market].append((max(start, live), end))
    for row in read_table(spark, root, FEED_LINES).select("batch_id", "line").collect():
        message = parsed(row.line) or {}
        if message.get("initialClk") is not None:
            start = datetime.strptime(row.batch_id, "%Y%m%dT%H%M%S").replace(tzinfo=timezone.utc)
            for entry in message.get("mc") or []:
                starts[entry["id"]].add(int(start.timestamp()) * 1000)
    found = {r[0]: tuple(r)[1:] for r in trading.run_capture_coverage(spark, root).collect()}
    assert found == {m: coverage(s, starts[m]) for m, s in spans.items()} and any(v[1] for v in found.values())


def test_overlapping_captures_count_once(spark):
    """Two hours of trading with a break, and captures that overlap each other and its edges."""
    spans = [(1_000_000, 4_000_000), (4_010_000, 9_000_000), (9_000_000, 9_000_500)]
    starts = [0, 980_000, 985_000, 3_590_000, 3_595_000, 3_990_000, 4_001_000, 8_999_999, 20_000_000]
    trading_rows = spark.createDataFrame([("m", a, b) for a, b in spans] + [("none", 5, 9)], "market_id string, from_ms long, to_ms long")
    captured = spark.createDataFrame([("m", a) for a in starts] + [("other", 5)], "market_id string, start_ms long")
    found = {r[0]: tuple(r)[1:] for r in trading.capture_coverage(trading_rows, captured).collect()}
    assert found == {"m": coverage(spans, starts), "none": (4, 0, 0)}
