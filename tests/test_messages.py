"""Message-level reports against plain-Python definitions on the odd table."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from oddsflow.operators import feed as feed_ops
from oddsflow.operators.runner_fields import runner_members, unpivot_runner_fields
from oddsflow.plans.ticks import odds_ticks
from oddsflow.sources import feed as feed_src
from oddsflow.sources.tables import FEED_LINES, read_table


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "odd"), FEED_LINES)


@pytest.fixture(scope="module")
def rows(lines):
    return [tuple(r) for r in lines.select("batch_id", "source_file", "line_no", "line").collect()]


def bag(values):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in values)


def test_runner_members_keep_spelling():
    line = '{"mc":[{"id":"1.1","rc":[{"id":7,"batb":[[0, 37.40,19]],"ltp":2.50,"x":null,"o":{"k":[1.10]}}]}]}'
    got = {(m["field"], m["value"]) for m in runner_members(line)}
    assert got == {("id", "7"), ("batb", "[[0,37.40,19]]"), ("ltp", "2.50"), ("x", None), ("o", '{"k":[1.10]}')}


def test_runner_field_values(lines, rows):
    got = bag(unpivot_runner_fields(feed_src.distinct_messages(lines, first_line=True)).collect())
    assert got == bag(brute.runner_field_values(rows))


def test_message_grain(lines, rows):
    assert bag(odds_ticks(lines, grain="message").collect()) == bag(brute.message_grain(rows))


def test_message_sizes(lines, rows):
    sizes = feed_src.message_sizes(feed_src.distinct_messages(lines))
    got = bag(sizes.select("batch_id", "token", "pt", "markets", "runners", "is_image").collect())
    assert got == bag(brute.message_sizes(rows))


def test_market_changes(lines, rows):
    got = bag(feed_ops.market_changes(feed_src.distinct_messages(lines)).collect())
    assert got == bag(brute.market_changes(rows))


def test_snapshot_rules(spark, lines):
    msgs = feed_src.distinct_messages(lines)
    images = feed_ops.pick_images(msgs).count()
    changes = feed_ops.changes_except_images(msgs).count()
    assert images + changes == msgs.count()
    first = feed_ops.pick_images(msgs, lines, rule="first")
    assert first.select("batch_id").distinct().count() == first.count()
    assert first.filter(F.col("token").isNull()).count() == 0
