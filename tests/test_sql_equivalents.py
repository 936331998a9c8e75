"""Jobs compared with plain SQL stating the same result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from oddsflow.plans import catalogue, ladders, quality, ticks

CASES = {
    "scan_feed": (ticks.run_scan_feed, ticks.SCAN_FEED_SQL),
    "feed_rejects": (ticks.run_feed_rejects, ticks.FEED_REJECTS_SQL),
    "drop_control_messages": (ticks.run_drop_control_messages, ticks.DROP_CONTROL_MESSAGES_SQL),
    "first_message_images": (ticks.run_first_message_images, ticks.FIRST_MESSAGE_IMAGES_SQL),
    "feed_lateness": (ticks.run_feed_lateness, ticks.FEED_LATENESS_SQL),
    "catalogue_markets": (catalogue.run_catalogue_markets, catalogue.CATALOGUE_MARKETS_SQL),
    "catalogue_errors": (catalogue.run_catalogue_errors, catalogue.CATALOGUE_ERRORS_SQL),
    "capped_catalogue": (catalogue.run_capped_catalogue, catalogue.CAPPED_CATALOGUE_SQL),
    "start_window_markets": (catalogue.run_start_window_markets, catalogue.START_WINDOW_MARKETS_SQL),
    "head_to_head_markets": (catalogue.run_head_to_head_markets, catalogue.HEAD_TO_HEAD_MARKETS_SQL),
    "market_volume_history": (catalogue.run_market_volume_history, catalogue.MARKET_VOLUME_HISTORY_SQL),
    "market_runner_lists": (catalogue.run_market_runner_lists, catalogue.MARKET_RUNNER_LISTS_SQL),
    "market_books": (ladders.run_market_books, ladders.MARKET_BOOKS_SQL),
    "book_errors": (ladders.run_book_errors, ladders.BOOK_ERRORS_SQL),
    "liquid_books": (ladders.run_liquid_books, ladders.LIQUID_BOOKS_SQL),
    "home_selection": (ladders.run_home_selection, ladders.HOME_SELECTION_SQL),
    "event_types": (ladders.run_event_types, ladders.EVENT_TYPES_SQL),
    "previous_stats": (quality.run_previous_stats, quality.PREVIOUS_STATS_SQL),
    "unique_markets": (ticks.run_unique_markets, ticks.UNIQUE_MARKETS_SQL),
    "market_info": (catalogue.run_market_info, catalogue.MARKET_INFO_SQL),
    "markets_for_sports": (catalogue.run_markets_for_sports, catalogue.MARKETS_FOR_SPORTS_SQL),
    "upcoming_markets": (ladders.run_upcoming_markets, ladders.UPCOMING_MARKETS_SQL),
    "runner_prices": (ladders.run_runner_prices, ladders.RUNNER_PRICES_SQL),
    "price_ladders": (ladders.run_price_ladders, ladders.PRICE_LADDERS_SQL),
    "market_dimension_upsert": (catalogue.run_market_dimension_upsert, catalogue.MARKET_DIMENSION_UPSERT_SQL),
    "market_info_delimited": (catalogue.run_market_info_delimited, catalogue.MARKET_INFO_DELIMITED_SQL),
}
TABLES = ["feed_lines", "catalogue_lines", "book_lines", "sport_lines", "market_attrs", "check_history"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_plain_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    got = Counter(tuple(norm(v) for v in r) for r in job(spark, root).collect())
    expected = Counter(tuple(norm(v) for v in r) for r in duck(root, sql))
    assert sum(got.values()) == sum(expected.values())
    assert got == expected
