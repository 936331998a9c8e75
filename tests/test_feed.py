"""Feed lines to messages and ticks."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import feed_frame
from oddsflow import session
from oddsflow.functions.json import canonical_json, is_single_object, is_single_object_text
from oddsflow.operators import feed as feed_ops
from oddsflow.plans.ticks import odds_ticks
from oddsflow.sources import feed as feed_src
from oddsflow.sources.tables import FEED_LINES, read_table

# A made-up capture batch: control lines, a two-runner snapshot, a resend with
# reordered members, a heartbeat, an empty ladder, a zero amount, a market
# change without runner changes and a truncated line.
GOLDEN_BATCH = [
    '{"op":"connection"}',
    '{"op":"status"}',
    '{"initialClk":"I1","clk":"C0","pt":1712000000000,"mc":[{"id":"1.100","rc":[{"id":9001,"batb":[[0,1.5,20]],"batl":[[0,1.52,35]]},{"id":100001,"batb":[[0,2.9,12]],"batl":[[0,3.05,8]]}]},{"id":"1.200","rc":[{"id":501,"batb":[[0,10.5,4]]}]}]}',
    '{"clk":"C1","pt":1712000001250,"mc":[{"id":"1.100","rc":[{"id":9001,"batb":[[0,1.55,18]]}]}]}',
    '{"pt":1712000001250,"clk":"C1","mc":[{"id":"1.100","rc":[{"id":9001,"batb":[[0,1.55,18]]}]}]}',
    '{"ct":"HEARTBEAT","clk":"C2","pt":1712000005000}',
    '{"clk":"C3","pt":1712000006000,"mc":[{"id":"1.200","rc":[{"id":501,"batl":[]}]},{"id":"1.300","rc":[{"id":77,"batl":[[0,4.2,0]]}]},{"id":"1.400"}]}',
    '{"clk":"C4","pt":17120000',
]

GOLDEN_TICKS = [
    ("1.100", "I1", 1712000000000, "9001", 1.5, 20.0, 1.52, 35.0),
    ("1.100", "I1", 1712000000000, "100001", 2.9, 12.0, 3.05, 8.0),
    ("1.200", "I1", 1712000000000, "501", 10.5, 4.0, None, None),
    ("1.100", "C1", 1712000001250, "9001", 1.55, 18.0, None, None),
    ("1.200", "C3", 1712000006000, "501", None, None, None, None),
    ("1.300", "C3", 1712000006000, "77", None, None, 4.2, 0.0),
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_single_object_is_exact(spark):
    cases = [
        '{"a":1}', '  {"a":1}\r', '{"a":1}{"a":2}', '{"a":1} {"a":2}', '{"a":1}]', '{"a":1},{}]',
        '{"a":1},{} ]{}', '{"a":{}}', '{"a":[{}, {}]}', '{ }', '{}', '[1,2]', '"x"', 'null', '',
        '{"a":', '{"a":1}}', '{"a":1},', '{"a":1}  x', '{"a":1,"a":2}', '{"a":"}"}', '\t{"a":"{}"}\n',
    ]
    session.prepare(spark)
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    got = df.select("line", is_single_object(F.col("line")).alias("ok"),
                    is_single_object_text(F.col("line")).alias("scan")).collect()
    for r in got:
        assert r.ok == r.scan == (brute.single_object(r.line) is not None), r.line


def test_golden_ticks(spark):
    ticks = odds_ticks(feed_frame(spark, GOLDEN_BATCH))
    assert rows(ticks) == Counter(GOLDEN_TICKS)


def test_golden_message_grain(spark):
    ticks = odds_ticks(feed_frame(spark, GOLDEN_BATCH), grain="message")
    got = rows(ticks)
    assert sum(got.values()) == 5
    # Runner 9001 carries the other runner's prices: the ladders compare as text.
    assert got[("1.100", "I1", 1712000000000, "9001", 2.9, 12.0, 3.05, 8.0)] == 1
    # An empty ladder text beats any ladder, so its prices are NULL.
    assert got[("1.200", "C3", 1712000006000, "501", None, None, None, None)] == 1


def test_golden_classification(spark):
    kinds = Counter(r.kind for r in feed_src.classify_lines(feed_frame(spark, GOLDEN_BATCH)).collect())
    assert kinds == Counter({"control": 2, "image": 1, "change": 3, "heartbeat": 1, "reject": 1})


def test_control_messages_keep_market_changes(spark):
    lines = GOLDEN_BATCH + ['{"clk":"C9","pt":1,"mc":[{"id":"1.9","marketDefinition":{"status":"OPEN"}}]}']
    kept = feed_src.drop_control_messages(feed_frame(spark, lines)).collect()
    assert sorted(r.line_no for r in kept) == [3, 4, 5, 7, 9]


def test_ticks_match_brute_force_on_odd_rows(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "odd"), FEED_LINES)
    expected = Counter(brute.ticks(
        [tuple(r) for r in lines.select("batch_id", "source_file", "line_no", "line").collect()]
    ))
    got = rows(odds_ticks(lines))
    assert got == expected


def test_ticks_do_not_depend_on_partitioning(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), FEED_LINES)
    a = rows(odds_ticks(lines.repartition(1)))
    b = rows(odds_ticks(lines.repartition(7)))
    assert a == b and sum(a.values()) > 0


@pytest.mark.parametrize("levels", [1, 2])
def test_ladder_levels_cut_to_depth(spark, levels):
    from oddsflow.operators.feed import limit_ladder

    line = '{"clk":"C1","pt":5,"mc":[{"id":"1.1","rc":[{"id":7,"batb":[[0,2,1],[1,1.9,3],[2,1.8,0]],"batl":[]}]}]}'
    msgs = feed_src.distinct_messages(feed_frame(spark, [line, line]))
    got = limit_ladder(msgs, levels).collect()
    assert sorted(r.level for r in got) == list(range(levels))


def test_single_object_on_random_text(spark):
    import json
    import random

    rnd = random.Random(11)

    def value(depth=0):
        kinds = ["num", "str", "null", "bool"] + (["arr", "obj"] * 2 if depth < 3 else [])
        k = rnd.choice(kinds)
        if k == "num":
            return rnd.choice([0, 19, -3, 37.4, 1.5e3, 2.50])
        if k == "str":
            return rnd.choice(["", "a", "}", "]", "{}", ",{}]", "v ", "é"])
        if k == "null":
            return None
        if k == "bool":
            return rnd.random() < 0.5
        if k == "arr":
            return [value(depth + 1) for _ in range(rnd.randint(0, 3))]
        return {rnd.choice("abcmk"): value(depth + 1) for _ in range(rnd.randint(0, 3))}

    suffixes = ["", "", "", " ", "\r", "]", "}", ",", ",{}]", ",{} ]", ",{}]{}", "{}", "x", " {\"a\":1}", ",0]"]
    texts = []
    for _ in range(3000):
        doc = value() if rnd.random() < 0.2 else {rnd.choice("abcm"): value(1) for _ in range(rnd.randint(0, 4))}
        text = json.dumps(doc, separators=(",", ":") if rnd.random() < 0.5 else (", ", ": "))
        if rnd.random() < 0.1:
            text = text[: rnd.randint(0, len(text))]
        texts.append(rnd.choice(["", " ", "\t"]) + text + rnd.choice(suffixes))
    session.prepare(spark)
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = df.select("line", is_single_object(F.col("line")).alias("ok"),
                    is_single_object_text(F.col("line")).alias("scan")).collect()
    wrong = [r.line for r in got if not (r.ok == r.scan == (brute.single_object(r.line) is not None))]
    assert wrong == []


def test_ticks_parse_each_message_once(spark):
    line = '{"clk":"c","pt":1,"mc":[{"id":"1.1","rc":[{"id":7,"batb":[[0,2.5,10]]}]},null,{"id":"1.2"}]}'
    messages = feed_src.distinct_messages(feed_frame(spark, [line, '{"clk":"d","mc":[]}']))
    ticks = feed_ops.ticks_from_messages(messages)
    assert ticks._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [(r["market_id"], r["id"]) for r in ticks.collect()] == [("1.1", "7")]
    assert sorted(str(r["market_id"]) for r in feed_ops.market_changes(messages).collect()) == ["1.1", "1.2", "None"]


def test_canonical_text_of_rare_spellings(spark):
    texts = {
        '{"b":-0,"a":[1.50,-0.0,3.00,1e-3,2.0E2]}': '{"a":[1.5,0,3,0.001,200],"b":0}',
        '{"s":"-0] x.0,","d":"2026-02-02","n":7.0}': '{"d":"2026-02-02","n":7,"s":"-0] x.0,"}',
        '{"clk":"A5E7","odds":1.05}': '{"clk":"A5E7","odds":1.05}',
    }
    found = spark.createDataFrame([(t,) for t in texts], "line string").select("line", canonical_json("line"))
    assert {r[0]: r[1] for r in found.collect()} == texts
