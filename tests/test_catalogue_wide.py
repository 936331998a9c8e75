"""Catalogue, market info, the wide table and its idempotent append."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import body_frame, feed_frame
from oddsflow.operators import catalogue as cat
from oddsflow.plans import catalogue as cat_plans
from oddsflow.plans import wide
from oddsflow.plans.ticks import odds_ticks
from test_feed import GOLDEN_BATCH

AS_OF = 1712000100

# A made-up catalogue response: a trimmed runner name, a market without a
# competition and a market that never appears in the feed.
GOLDEN_CATALOGUE = (
    '{"result":[{"marketId":"1.100","marketName":"Match Odds","marketStartTime":"2024-04-01T19:30:00.000Z",'
    '"totalMatched":15000.5,"competition":{"name":"Harbour Open"},"event":{"name":"Avery v Blake",'
    '"openDate":"2024-04-01T19:00:00.000Z"},"eventType":{"id":"2","name":"Tennis"},"runners":['
    '{"selectionId":9001,"runnerName":" Avery "},{"selectionId":100001,"runnerName":"Blake"}]},'
    '{"marketId":"1.200","marketName":"Match Odds","marketStartTime":"2024-03-31T09:00:00.000Z",'
    '"totalMatched":10000.0,"event":{"name":"North v South","openDate":"2024-03-31T09:00:00.000Z"},'
    '"eventType":{"id":"4","name":"Cricket"},"runners":[{"selectionId":501,"runnerName":"North"},'
    '{"selectionId":502,"runnerName":"South"},{"selectionId":503,"runnerName":"The Draw"}]},'
    '{"marketId":"1.500","marketName":"Match Odds","marketStartTime":"2024-04-02T01:00:00.000Z",'
    '"totalMatched":50.0,"competition":{"name":"Invitational"},"event":{"name":"Solo Event",'
    '"openDate":"2024-04-02T01:00:00.000Z"},"eventType":{"id":"999","name":"Other"},'
    '"runners":[{"selectionId":1,"runnerName":"Solo"}]}]}'
)


def inputs(spark):
    return feed_frame(spark, GOLDEN_BATCH), body_frame(spark, [GOLDEN_CATALOGUE])


def test_market_info(spark):
    lines, catalogue = inputs(spark)
    info = cat_plans.market_info(catalogue, odds_ticks(lines), AS_OF).collect()
    assert len(info) == 5
    assert {r.mkt_id for r in info} == {"1.100", "1.200"}
    assert {r.runner_name for r in info if r.selection_id == "9001"} == {"Avery"}
    assert all(r.as_of == AS_OF for r in info)


def test_runner_lists_round_trip(spark):
    lines, catalogue = inputs(spark)
    lists = cat.runner_lists(cat_plans.latest_catalogue(catalogue))
    row = lists.filter(F.col("mkt_id") == "1.200").first()
    assert row.runners_names == "North-verse-South-verse-The Draw"
    assert row.runners_ids == "501-502-503"
    direct = {tuple(r) for r in cat_plans.market_info(catalogue, odds_ticks(lines), AS_OF).collect()}
    delimited = {tuple(r) for r in cat_plans.market_info_delimited(catalogue, odds_ticks(lines), AS_OF).collect()}
    assert direct == delimited


def test_wide_table_times_and_inner_join(spark):
    lines, catalogue = inputs(spark)
    ticks = odds_ticks(lines)
    rows = wide.one_big_table(ticks, cat_plans.market_info(catalogue, ticks, AS_OF)).collect()
    assert len(rows) == 5
    assert "1.300" not in {r.market_id for r in rows}
    c1 = [r for r in rows if r.image == "C1"][0]
    assert c1.as_of_time == dt.datetime(2024, 4, 2, 11, 35)
    assert c1.match_start_time == dt.datetime(2024, 4, 2, 3, 0)
    assert c1.change_time == dt.datetime(2024, 4, 2, 3, 33, 21, 250000)
    assert sum(r.competition_name is None for r in rows) == 2


def test_second_load_adds_nothing(spark, scratch):
    lines, catalogue = inputs(spark)
    ticks = odds_ticks(lines)
    info = cat_plans.market_info(catalogue, ticks, AS_OF)
    target = f"{scratch}/wide"
    wide.append_new_rows(spark, ticks, info, target)
    first = wide.read_wide(spark, target).count()
    wide.append_new_rows(spark, ticks, info, target)
    assert wide.read_wide(spark, target).count() == first == 5


def test_volume_key_reinserts_on_volume_change(spark, scratch):
    lines, catalogue = inputs(spark)
    ticks = odds_ticks(lines)
    info = cat_plans.market_info(catalogue, ticks, AS_OF)
    key = ("mkt_id", "total_matched", "change_time")
    target = f"{scratch}/wide_ref"
    wide.append_new_rows(spark, ticks, info, target, key=key, null_safe=False, dedupe_batch=False)
    base = wide.read_wide(spark, target).count()
    changed = info.withColumn(
        "total_matched", F.when(F.col("mkt_id") == "1.100", F.lit(16000.0)).otherwise(F.col("total_matched"))
    )
    wide.append_new_rows(spark, ticks, changed, target, key=key, null_safe=False, dedupe_batch=False)
    assert wide.read_wide(spark, target).count() == base + 3
    default_target = f"{scratch}/wide_default"
    wide.append_new_rows(spark, ticks, info, default_target)
    wide.append_new_rows(spark, ticks, changed, default_target)
    assert wide.read_wide(spark, default_target).count() == 5


def test_dimension_merge_batch_by_batch(spark, data_dir):
    import os

    from oddsflow.sources import responses
    from oddsflow.sources.tables import CATALOGUE_LINES, read_table

    lines = read_table(spark, os.path.join(data_dir, "odd"), CATALOGUE_LINES)
    entries = responses.catalogue_entries(lines)
    batches = sorted(r[0] for r in entries.select("batch_id").distinct().collect())[:5]
    some = entries.filter(F.col("batch_id").isin(batches)).cache()
    dim = some.limit(0).withColumn("market_id", F.col("entry")["marketId"])
    for b in batches:
        dim = cat_plans.merge_dimension(dim, some.filter(F.col("batch_id") == b)).cache()
    stepwise = {tuple(r) for r in cat_plans.dimension_rows(dim).collect()}
    at_once = {tuple(r) for r in cat_plans.dimension_rows(cat_plans.merge_dimension(some.limit(0), some)).collect()}
    assert stepwise == at_once and stepwise
    replayed = cat_plans.merge_dimension(dim, some.filter(F.col("batch_id") == batches[1]))
    assert {tuple(r) for r in cat_plans.dimension_rows(replayed).collect()} == stepwise
