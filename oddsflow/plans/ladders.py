"""Sports, catalogue and market books to the price-ladder report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import schemas, session
from oddsflow.operators import books as bk
from oddsflow.operators import catalogue as cat
from oddsflow.operators.ranking import global_rank
from oddsflow.plans import catalogue as catalogue_plans
from oddsflow.plans.catalogue import latest_catalogue
from oddsflow.sources import responses
from oddsflow.sources.tables import BOOK_LINES, CATALOGUE_LINES, SPORT_LINES, read_table

LADDER_COLUMNS = [
    "market_id", "level", "backs", "backs_sizes", "lays", "lays_sizes", "market_start_time",
    "total_matched", "competition_name", "event_type_name", "home", "away",
]


def upcoming_markets(sport_lines: DataFrame, catalogue_lines: DataFrame) -> DataFrame:
    """Current entries of the chosen sports with display start time and the
    home and away names."""
    sports = cat.filter_sports(responses.sport_entries(sport_lines))
    markets = cat.markets_for_sports(latest_catalogue(catalogue_lines), sports)
    return cat.project_upcoming(markets)


def liquid_latest_books(book_lines: DataFrame, min_matched: float = bk.MIN_MATCHED) -> DataFrame:
    """Per market the latest book among those above the liquidity threshold."""
    return bk.latest_book(bk.filter_liquid(responses.book_entries(book_lines), min_matched))


def price_ladders(sport_lines: DataFrame, catalogue_lines: DataFrame, book_lines: DataFrame,
                  depth: int = bk.REPORT_DEPTH, min_matched: float = bk.MIN_MATCHED) -> DataFrame:
    """Back and lay ladders of the home runner of each liquid market of the
    chosen sports, at least ``depth`` levels each, with start time and names.
    No liquid market gives an empty report."""
    homes = bk.first_runner(liquid_latest_books(book_lines, min_matched))
    rows = bk.ladder_rows(bk.ladder_arrays(homes), depth)
    markets = upcoming_markets(sport_lines, catalogue_lines).drop("start_instant")
    return rows.join(markets, "market_id", "inner").select(*LADDER_COLUMNS)


def run_price_ladders(spark: SparkSession, root: str) -> DataFrame:
    """The price-ladder report; error responses of the three inputs are set
    aside in their own tables."""
    from oddsflow.plans.catalogue import set_aside_errors

    session.prepare(spark)
    work = session.new_work_dir(spark, "price_ladders")
    sports = read_table(spark, root, SPORT_LINES)
    catalogue = read_table(spark, root, CATALOGUE_LINES)
    books = read_table(spark, root, BOOK_LINES)
    for name, bodies, schema in (("sport_errors", sports, schemas.SPORTS_BODY),
                                 ("catalogue_errors", catalogue, schemas.CATALOGUE_BODY),
                                 ("book_errors", books, schemas.BOOK_BODY)):
        set_aside_errors(bodies, schema, f"{work}/{name}")
    return price_ladders(sports, catalogue, books)


def run_upcoming_markets(spark: SparkSession, root: str) -> DataFrame:
    """Markets of the chosen sports ranked by start time."""
    session.prepare(spark)
    up = upcoming_markets(read_table(spark, root, SPORT_LINES), read_table(spark, root, CATALOGUE_LINES))
    ranked = global_rank(
        up, [F.col("start_instant").asc_nulls_last(), F.col("market_id").asc()], "start_rank"
    )
    return ranked.select(
        "market_id", "start_rank", "market_start_time", "total_matched", "competition_name",
        "event_type_name", "home", "away",
    )


def run_liquid_books(spark: SparkSession, root: str) -> DataFrame:
    """The latest liquid book of each market."""
    session.prepare(spark)
    latest = liquid_latest_books(read_table(spark, root, BOOK_LINES))
    return latest.select(
        "market_id", "batch_id", F.col("entry")["totalMatched"].alias("total_matched"),
        F.coalesce(F.size(F.col("entry")["runners"]), F.lit(0)).cast("int").alias("runner_count"),
    )


def run_home_selection(spark: SparkSession, root: str) -> DataFrame:
    """The first runner of each market's latest liquid book."""
    session.prepare(spark)
    homes = bk.first_runner(liquid_latest_books(read_table(spark, root, BOOK_LINES)))
    return homes.select(
        "market_id", F.col("home")["selectionId"].alias("selection_id"), F.col("home")["status"].alias("status")
    )


def run_runner_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every runner of each market's latest book with its best prices."""
    session.prepare(spark)
    latest = bk.latest_book(responses.book_entries(read_table(spark, root, BOOK_LINES)))
    return bk.runner_prices(latest)


def run_market_books(spark: SparkSession, root: str) -> DataFrame:
    """Every landed book flattened with volume, status and runner counts."""
    session.prepare(spark)
    return bk.book_summary(responses.book_entries(read_table(spark, root, BOOK_LINES), distinct_files=True))


def run_book_errors(spark: SparkSession, root: str) -> DataFrame:
    """Book responses without a result list."""
    session.prepare(spark)
    return responses.response_errors(read_table(spark, root, BOOK_LINES), schemas.BOOK_BODY)


def run_event_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sports offered, with the number of distinct bodies listing each."""
    from oddsflow.functions.json import is_single_object_text, parse_document

    session.prepare(spark)
    bodies = read_table(spark, root, SPORT_LINES).select("body")
    doc = parse_document(F.col("body"), schemas.SPORTS_BODY)
    ok = bodies.filter(is_single_object_text(F.col("body")) & doc["result"].isNotNull())
    rows = ok.select("body", F.explode(doc["result"]).alias("s"))
    return rows.select(
        F.col("s")["eventType"]["id"].alias("event_type_id"), F.col("s")["eventType"]["name"].alias("name"), "body"
    ).groupBy("event_type_id", "name").agg(F.count_distinct("body").alias("responses"))


# Plain SQL (DuckDB, over the landed tables as views) for the book and
# sports reports; each states the same result as its job in plain SQL.
_BOOK_ENTRIES_SQL = """
WITH b AS (SELECT DISTINCT batch_id, source_file, body FROM book_lines),
v AS (
  SELECT *, coalesce(json_valid(trim(body, ' \t\r\n'))
                     AND try(json_type(trim(body, ' \t\r\n'))) = 'OBJECT', false) AS valid
  FROM b
),
ok AS (
  SELECT batch_id, source_file, CAST(json_extract(body, '$.result') AS JSON[]) AS res
  FROM v WHERE valid AND json_type(body, '$.result') = 'ARRAY'
),
e AS (
  SELECT batch_id, source_file, generate_subscripts(res, 1) - 1 AS position, unnest(res) AS m FROM ok
),
f AS (
  SELECT batch_id, source_file, CAST(position AS INTEGER) AS position, m,
    json_extract_string(m, '$.marketId') AS market_id,
    CASE WHEN json_type(m, '$.totalMatched') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(m, '$.totalMatched') AS DOUBLE) END AS total_matched
  FROM e
)
"""

_LIQUID_LATEST_SQL = _BOOK_ENTRIES_SQL + """,
liquid AS (
  SELECT * FROM f WHERE total_matched > 10000.0 AND market_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY batch_id DESC, source_file DESC, position DESC) = 1
)
"""

MARKET_BOOKS_SQL = _BOOK_ENTRIES_SQL + """
SELECT batch_id, source_file, position, market_id, total_matched,
  json_extract_string(m, '$.status') AS status,
  CAST(json_extract(m, '$.inplay') AS BOOLEAN) AS inplay,
  CAST(coalesce(json_array_length(m, '$.runners'), 0) AS INTEGER) AS runner_count,
  CAST(coalesce(len(list_filter(CAST(json_extract(m, '$.runners') AS JSON[]),
                                lambda r: json_extract_string(r, '$.status') = 'ACTIVE')), 0) AS INTEGER) AS active_runners,
  CAST(coalesce(json_array_length(m, '$.runners[0].ex.availableToBack'), 0) AS INTEGER) AS back_levels
FROM f
"""

BOOK_ERRORS_SQL = """
WITH b AS (SELECT DISTINCT batch_id, source_file, body FROM book_lines),
v AS (
  SELECT *, coalesce(json_valid(trim(body, ' \t\r\n'))
                     AND try(json_type(trim(body, ' \t\r\n'))) = 'OBJECT', false) AS valid
  FROM b
)
SELECT batch_id, source_file,
  CASE WHEN valid AND json_type(body, '$.error.code') IN ('UBIGINT', 'BIGINT')
       THEN CAST(json_extract(body, '$.error.code') AS BIGINT) END AS error_code
FROM v WHERE NOT (valid AND coalesce(json_type(body, '$.result') = 'ARRAY', false))
"""

LIQUID_BOOKS_SQL = _LIQUID_LATEST_SQL + """
SELECT market_id, batch_id, total_matched,
  CAST(coalesce(json_array_length(m, '$.runners'), 0) AS INTEGER) AS runner_count
FROM liquid
"""

HOME_SELECTION_SQL = _LIQUID_LATEST_SQL + """
SELECT market_id, CAST(json_extract(m, '$.runners[0].selectionId') AS BIGINT) AS selection_id,
  json_extract_string(m, '$.runners[0].status') AS status
FROM liquid WHERE coalesce(json_array_length(m, '$.runners'), 0) > 0
"""

EVENT_TYPES_SQL = """
WITH b AS (SELECT DISTINCT source_file, body FROM sport_lines),
v AS (
  SELECT body FROM b
  WHERE coalesce(json_valid(trim(body, ' \t\r\n'))
                 AND try(json_type(trim(body, ' \t\r\n'))) = 'OBJECT', false)
    AND json_type(body, '$.result') = 'ARRAY'
),
e AS (SELECT body, unnest(CAST(json_extract(body, '$.result') AS JSON[])) AS s FROM v)
SELECT json_extract_string(s, '$.eventType.id') AS event_type_id,
       json_extract_string(s, '$.eventType.name') AS name,
       count(DISTINCT body) AS responses
FROM e GROUP BY 1, 2
"""

RUNNER_PRICES_SQL = _BOOK_ENTRIES_SQL + """,
latest AS (
  SELECT * FROM f WHERE market_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY batch_id DESC, source_file DESC, position DESC) = 1
),
r AS (
  SELECT market_id, unnest(CAST(json_extract(m, '$.runners') AS JSON[])) AS r FROM latest
),
a AS (
  SELECT market_id, r, coalesce(json_extract_string(r, '$.status') = 'ACTIVE', false) AS active FROM r
)
SELECT market_id,
  CASE WHEN json_type(r, '$.selectionId') IN ('UBIGINT', 'BIGINT')
       THEN CAST(json_extract(r, '$.selectionId') AS BIGINT) END AS selection_id,
  json_extract_string(r, '$.status') AS status, active,
  CASE WHEN active THEN CAST(json_extract(r, '$.ex.availableToBack[0].price') AS DOUBLE) END AS best_back,
  CASE WHEN active THEN CAST(json_extract(r, '$.ex.availableToLay[0].price') AS DOUBLE) END AS best_lay,
  CAST(CASE WHEN active THEN coalesce(json_array_length(r, '$.ex.availableToBack'), 0) ELSE 0 END AS INTEGER) AS back_levels,
  CAST(CASE WHEN active THEN coalesce(json_array_length(r, '$.ex.availableToLay'), 0) ELSE 0 END AS INTEGER) AS lay_levels
FROM a
"""

# Markets of the chosen sports ranked by start time, in plain SQL.
UPCOMING_MARKETS_SQL = catalogue_plans._LATEST_CATALOGUE_SQL + "," + catalogue_plans._CHOSEN_SPORTS_CTE + """,
u AS (
  SELECT market_id, m, try_cast(json_extract_string(m, '$.marketStartTime') AS TIMESTAMPTZ) AS start_ts,
    json_extract_string(m, '$.event.name') AS event_name, total_matched
  FROM chosen
)
SELECT market_id,
  CAST(row_number() OVER (ORDER BY start_ts ASC NULLS LAST, market_id) AS INTEGER) AS start_rank,
  strftime(start_ts, '%d/%m/%y %H:%M') AS market_start_time, total_matched,
  json_extract_string(m, '$.competition.name') AS competition_name,
  json_extract_string(m, '$.eventType.name') AS event_type_name,
  CASE WHEN strpos(event_name, ' v ') > 0 THEN substr(event_name, 1, strpos(event_name, ' v ') - 1)
       ELSE event_name END AS home,
  CASE WHEN strpos(event_name, ' v ') > 0 THEN substr(event_name, strpos(event_name, ' v ') + 3) END AS away
FROM u
"""

# The ladder report in plain SQL: liquid latest books, home runner ladders
# padded to at least three levels, joined to chosen-sport catalogue markets.
PRICE_LADDERS_SQL = """
WITH cb AS (SELECT DISTINCT batch_id, source_file, body FROM catalogue_lines),
cok AS (
  SELECT batch_id, source_file, CAST(json_extract(body, '$.result') AS JSON[]) AS res FROM cb
  WHERE coalesce(json_valid(trim(body, ' \t\r\n')) AND try(json_type(trim(body, ' \t\r\n'))) = 'OBJECT', false)
    AND json_type(body, '$.result') = 'ARRAY'
),
ce AS (SELECT batch_id, source_file, generate_subscripts(res, 1) - 1 AS position, unnest(res) AS m FROM cok),
clatest AS (
  SELECT *, json_extract_string(m, '$.marketId') AS market_id FROM ce
  WHERE json_extract_string(m, '$.marketId') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(m, '$.marketId')
                             ORDER BY batch_id DESC, source_file DESC, position DESC) = 1
),
sport_ids AS (
  SELECT DISTINCT json_extract_string(s, '$.eventType.id') AS event_type_id
  FROM (
    SELECT unnest(CAST(json_extract(body, '$.result') AS JSON[])) AS s FROM sport_lines
    WHERE coalesce(json_valid(trim(body, ' \t\r\n')) AND try(json_type(trim(body, ' \t\r\n'))) = 'OBJECT', false)
      AND json_type(body, '$.result') = 'ARRAY'
  ) x
  WHERE json_extract_string(s, '$.eventType.name') IN ('Tennis', 'Cricket', 'Australian Rules')
),
markets AS (
  SELECT market_id, m FROM clatest
  WHERE json_extract_string(m, '$.eventType.id') IN (SELECT event_type_id FROM sport_ids)
),
bb AS (SELECT DISTINCT batch_id, source_file, body FROM book_lines),
bok AS (
  SELECT batch_id, source_file, CAST(json_extract(body, '$.result') AS JSON[]) AS res FROM bb
  WHERE coalesce(json_valid(trim(body, ' \t\r\n')) AND try(json_type(trim(body, ' \t\r\n'))) = 'OBJECT', false)
    AND json_type(body, '$.result') = 'ARRAY'
),
be AS (SELECT batch_id, source_file, generate_subscripts(res, 1) - 1 AS position, unnest(res) AS m FROM bok),
liquid AS (
  SELECT json_extract_string(m, '$.marketId') AS market_id, m FROM be
  WHERE json_extract_string(m, '$.marketId') IS NOT NULL
    AND json_type(m, '$.totalMatched') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND CAST(json_extract(m, '$.totalMatched') AS DOUBLE) > 10000.0
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(m, '$.marketId')
                             ORDER BY batch_id DESC, source_file DESC, position DESC) = 1
),
home AS (
  SELECT market_id, json_extract(m, '$.runners[0]') AS h FROM liquid
  WHERE coalesce(json_type(m, '$.runners[0]'), 'NULL') <> 'NULL'
),
lad AS (
  SELECT market_id,
    coalesce(CAST(json_extract(h, '$.ex.availableToBack') AS JSON[]), []::JSON[]) AS back,
    coalesce(CAST(json_extract(h, '$.ex.availableToLay') AS JSON[]), []::JSON[]) AS lay
  FROM home
),
lv AS (SELECT market_id, back, lay, unnest(range(greatest(3, len(back), len(lay)))) AS level FROM lad)
SELECT lv.market_id, CAST(level AS INTEGER) AS level,
  CAST(json_extract(back[level + 1], '$.price') AS DOUBLE) AS backs,
  CAST(json_extract(back[level + 1], '$.size') AS DOUBLE) AS backs_sizes,
  CAST(json_extract(lay[level + 1], '$.price') AS DOUBLE) AS lays,
  CAST(json_extract(lay[level + 1], '$.size') AS DOUBLE) AS lays_sizes,
  strftime(try_cast(json_extract_string(markets.m, '$.marketStartTime') AS TIMESTAMPTZ), '%d/%m/%y %H:%M')
    AS market_start_time,
  CASE WHEN json_type(markets.m, '$.totalMatched') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
       THEN CAST(json_extract(markets.m, '$.totalMatched') AS DOUBLE) END AS total_matched,
  json_extract_string(markets.m, '$.competition.name') AS competition_name,
  json_extract_string(markets.m, '$.eventType.name') AS event_type_name,
  CASE WHEN strpos(json_extract_string(markets.m, '$.event.name'), ' v ') > 0
       THEN substr(json_extract_string(markets.m, '$.event.name'), 1,
                   strpos(json_extract_string(markets.m, '$.event.name'), ' v ') - 1)
       ELSE json_extract_string(markets.m, '$.event.name') END AS home,
  CASE WHEN strpos(json_extract_string(markets.m, '$.event.name'), ' v ') > 0
       THEN substr(json_extract_string(markets.m, '$.event.name'),
                   strpos(json_extract_string(markets.m, '$.event.name'), ' v ') + 3) END AS away
FROM lv JOIN markets ON lv.market_id = markets.market_id
"""
