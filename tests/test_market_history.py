"""Versions of catalogue details against a plain version, and over several loads."""

from __future__ import annotations

import json
from datetime import datetime

from conftest import body_frame

from oddsflow.plans import market_history
from oddsflow.sources.tables import CATALOGUE_LINES, read_table


def details(market):
    text = (market.get("event") or {}).get("openDate")
    opened = int(datetime.fromisoformat(text).timestamp()) if text else None
    runners = tuple((None if r.get("selectionId") is None else str(r["selectionId"]),
                     None if r.get("runnerName") is None else r["runnerName"].strip(" ")) for r in market.get("runners") or [])
    return ((market.get("competition") or {}).get("name"), opened, (market.get("eventType") or {}).get("name"),
            (market.get("event") or {}).get("name"), market.get("marketStartTime"), runners)


def versions(rows):
    last = {}
    for row in rows:
        try:
            body = json.loads(row.body)
        except ValueError:
            continue
        result = body.get("result") if isinstance(body, dict) else None
        for i, market in enumerate(result if isinstance(result, list) else []):
            if market.get("marketId") is not None:
                key = (market["marketId"], row.batch_id)
                last[key] = max(last.get(key, ("", -1, None)), (row.source_file, i, details(market)), key=lambda x: x[:2])
    out = []
    for (market, batch), (_, _, now) in sorted(last.items()):
        if out and out[-1][0] == market and out[-1][3:] == now:
            continue
        if out and out[-1][0] == market:
            out[-1] = (*out[-1][:2], batch, *out[-1][3:])
        out.append((market, batch, None, *now))
    return sorted(out, key=lambda x: x[:2])


def rows_of(df):
    return sorted(((*r[:8], tuple(map(tuple, r[8]))) for r in df.collect()), key=lambda x: x[:2])


def test_history_of_the_odd_table(spark, data_dir):
    root = f"{data_dir}/odd"
    expected = versions(read_table(spark, root, CATALOGUE_LINES).collect())
    assert rows_of(market_history.run_market_dimension_history(spark, root)) == expected
    assert any(v[2] for v in expected)


def test_late_and_repeated_files_give_the_same_history(spark, scratch):
    def body(name, *runners):
        return json.dumps({"result": [{"marketId": "1.5", "event": {"name": name}, "runners": [
            {"selectionId": i, "runnerName": n} for i, n in enumerate(runners)]}, {"marketName": "no id"}]})

    days = [f"202602{d:02}T000000" for d in range(1, 8)]
    texts = [body("a"), body("a"), body("b", " x ", None), body("a"), "broken", body("a"), body("c")]
    frames = [body_frame(spark, [text], batch_id=day) for day, text in zip(days, texts, strict=True)]
    both = frames[0]
    for frame in frames[1:]:
        both = both.unionByName(frame)
    expected = versions(both.collect())
    assert [(v[1][:8], (v[2] or "")[:8]) for v in expected] == [
        ("20260201", "20260203"), ("20260203", "20260204"), ("20260204", "20260207"), ("20260207", "")]
    for part in ([6, 0], [0, 3, 4], [5], [2, 1]):
        lines = both.filter(both.batch_id.isin([days[i] for i in part]))
        found = market_history.load_market_history(spark, lines, f"{scratch}/history")
    assert rows_of(found) == expected
    assert rows_of(market_history.load_market_history(spark, both, f"{scratch}/history")) == expected
    files = spark.read.parquet(f"{scratch}/history/files")
    assert files.count() == 7 and files.filter("not ok").count() == 1
