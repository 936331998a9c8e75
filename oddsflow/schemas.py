"""Declared schemas for landed documents and derived tables.

Raw inputs are JSON text; every reader applies one of these schemas with
``from_json`` instead of inferring one.  Market ids stay text (``1.100`` is
not a number), epoch values are 64-bit, and prices are doubles.
"""

# One price-stream message.  A ladder entry is [level, odds, amount].  The
# runner id is read as text so it keeps its decimal spelling.  The market
# definition is kept as JSON text: only its presence matters here.
FEED_MESSAGE = (
    "op string, initialClk string, clk string, pt bigint, ct string, "
    "mc array<struct<id: string, marketDefinition: string, "
    "rc: array<struct<id: string, batb: array<array<double>>, "
    "batl: array<array<double>>>>>>"
)

# The same message with each runner's ladders kept as compact JSON text,
# for the collapsed message-grain tick table that compares ladders as text.
FEED_MESSAGE_LADDER_TEXT = (
    "initialClk string, clk string, pt bigint, "
    "mc array<struct<id: string, rc: array<struct<id: string, batb: string, batl: string>>>>"
)

# A message of the market-definition stream.
DEFINITION_MESSAGE = (
    "pt bigint, mc array<struct<id: string, marketDefinition: struct<status: string, version: bigint, "
    "inPlay: boolean, marketType: string, eventTypeId: string, runners: array<struct<id: string, status: string>>>>>"
)

# A market-catalogue response body.
CATALOGUE_BODY = (
    "result array<struct<marketId: string, marketName: string, marketStartTime: string, "
    "totalMatched: double, competition: struct<id: string, name: string>, "
    "event: struct<id: string, name: string, countryCode: string, timezone: string, openDate: string>, "
    "eventType: struct<id: string, name: string>, "
    "runners: array<struct<selectionId: bigint, runnerName: string, handicap: double, sortPriority: int>>>>, "
    "error struct<code: bigint>"
)

# A market-book response body (best offers).
BOOK_BODY = (
    "result array<struct<marketId: string, status: string, inplay: boolean, totalMatched: double, "
    "totalAvailable: double, runners: array<struct<selectionId: bigint, status: string, "
    "lastPriceTraded: double, totalMatched: double, "
    "ex: struct<availableToBack: array<struct<price: double, size: double>>, "
    "availableToLay: array<struct<price: double, size: double>>>>>>>, "
    "error struct<code: bigint>"
)

# A sports-list response body.
SPORTS_BODY = (
    "result array<struct<eventType: struct<id: string, name: string>, marketCount: bigint>>, "
    "error struct<code: bigint>"
)

# Column order of the per-runner tick table.
TICK_COLUMNS = [
    "market_id", "image", "timestamp", "id",
    "batb_odds", "batb_amount", "batl_odds", "batl_amount",
]

# Column order of the market/runner dimension.
MARKET_INFO_COLUMNS = [
    "competition_name", "as_of", "opendate", "eventtype_name", "mkt_id",
    "runner_name", "selection_id", "total_matched",
]

# Column order of the wide table: display times, market info, tick.
WIDE_COLUMNS = ["as_of_time", "match_start_time", "change_time"] + MARKET_INFO_COLUMNS + TICK_COLUMNS

# Natural key of a wide-table row; NULLs compare equal.
WIDE_KEY = ["mkt_id", "selection_id", "change_time", "image"]

# The four price columns, the only wide-table columns allowed to be NULL.
PRICE_COLUMNS = ["batb_odds", "batb_amount", "batl_odds", "batl_amount"]

# Quality-check history table.
HISTORY = "run_id bigint, last_time bigint, last_count bigint, checked_at timestamp"
