"""Catalogue responses to the market/runner dimension and market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow import schemas, session
from oddsflow.operators import catalogue as cat
from oddsflow.operators.feed import distinct_markets
from oddsflow.operators.joins import lookup
from oddsflow.operators.scan import join_carry
from oddsflow.plans.ticks import odds_ticks
from oddsflow.sources import responses
from oddsflow.sources.sinks import materialize, replace_table
from oddsflow.sources.tables import CATALOGUE_LINES, FEED_LINES, MARKET_ATTRS, SPORT_LINES, read_table

# Epoch seconds stamped on market info rows by the registered queries.
AS_OF = 1772409600


def latest_catalogue(catalogue_lines: DataFrame) -> DataFrame:
    """Each market's current catalogue entry."""
    return responses.latest_entries(responses.catalogue_entries(catalogue_lines))


def market_info(catalogue_lines: DataFrame, ticks: DataFrame, as_of: int | None = None) -> DataFrame:
    """One row per runner of the current entry of every market seen in the
    ticks: names, sport, competition and matched volume."""
    return market_info_from_latest(latest_catalogue(catalogue_lines), ticks, as_of)


def market_info_from_latest(latest: DataFrame, ticks: DataFrame, as_of: int | None = None) -> DataFrame:
    """Market info from already selected current entries (``market_id, entry``)."""
    seen = lookup(latest, distinct_markets(ticks))
    runners = cat.explode_catalogue_runners(cat.project_catalogue(seen, as_of))
    return runners.select(*schemas.MARKET_INFO_COLUMNS)


def market_info_delimited(catalogue_lines: DataFrame, ticks: DataFrame, as_of: int | None = None) -> DataFrame:
    """Market info rebuilt through delimited runner lists split and paired by index."""
    lists = cat.runner_lists(latest_catalogue(catalogue_lines))
    seen = distinct_markets(ticks).withColumnRenamed("market_id", "mkt_id")
    return cat.zip_runner_lists(lookup(lists, seen, "mkt_id"), as_of).select(*schemas.MARKET_INFO_COLUMNS)


def merge_dimension(dimension: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge catalogue entries into a market/runner dimension: each market keeps
    its latest entry (greatest batch_id, source_file, position), whose runner
    rows replace the market's old ones.  Merging an older or repeated batch
    changes nothing, and merges can be applied in any grouping."""
    cols = ["batch_id", "source_file", "position", "entry"]
    return responses.latest_entries(dimension.select(*cols).unionByName(entries.select(*cols)))


def dimension_rows(dimension: DataFrame) -> DataFrame:
    """Runner rows of a merged dimension."""
    proj = cat.project_catalogue(dimension, carry=("batch_id",))
    rows = cat.explode_catalogue_runners(proj)
    return rows.select(
        "mkt_id", "selection_id", "runner_name", "competition_name", "eventtype_name",
        "opendate", "total_matched", "batch_id",
    )


def set_aside_errors(bodies: DataFrame, schema: str, path: str) -> None:
    """Write the responses without a result list to an errors table."""
    replace_table(responses.response_errors(bodies, schema), path)


def run_market_info(spark: SparkSession, root: str) -> DataFrame:
    """Replace the market info table for the markets seen in the feed; error
    responses are set aside in their own table."""
    session.prepare(spark)
    work = session.new_work_dir(spark, "market_info")
    catalogue = read_table(spark, root, CATALOGUE_LINES)
    set_aside_errors(catalogue, schemas.CATALOGUE_BODY, f"{work}/catalogue_errors")
    ticks = odds_ticks(read_table(spark, root, FEED_LINES))
    info = market_info(catalogue, ticks, AS_OF)
    return materialize(info, f"{work}/market_info")


def run_market_info_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Market info through the delimited runner lists."""
    session.prepare(spark)
    ticks = odds_ticks(read_table(spark, root, FEED_LINES))
    return market_info_delimited(read_table(spark, root, CATALOGUE_LINES), ticks, AS_OF)


def run_market_runner_lists(spark: SparkSession, root: str) -> DataFrame:
    """Delimited runner lists of every market's current entry."""
    session.prepare(spark)
    return cat.runner_lists(latest_catalogue(read_table(spark, root, CATALOGUE_LINES)))


def run_catalogue_markets(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue entry flattened, repeats kept."""
    session.prepare(spark)
    entries = responses.catalogue_entries(read_table(spark, root, CATALOGUE_LINES), distinct_files=True)
    return cat.entry_fields(entries)


def run_catalogue_errors(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue responses without a result list."""
    session.prepare(spark)
    return responses.response_errors(read_table(spark, root, CATALOGUE_LINES), schemas.CATALOGUE_BODY)


def run_uncatalogued_markets(spark: SparkSession, root: str) -> DataFrame:
    """Tick markets that no catalogue entry names."""
    session.prepare(spark)
    ticks = odds_ticks(read_table(spark, root, FEED_LINES))
    per_market = ticks.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
    )
    known = responses.catalogue_entries(read_table(spark, root, CATALOGUE_LINES)).select(
        F.col("entry")["marketId"].alias("market_id")
    ).distinct()
    return per_market.join(known, "market_id", "left_anti")


def run_head_to_head_markets(spark: SparkSession, root: str) -> DataFrame:
    """Current entries of markets observed as head-to-head."""
    session.prepare(spark)
    latest = latest_catalogue(read_table(spark, root, CATALOGUE_LINES))
    kept = cat.filter_market_types(latest, read_table(spark, root, MARKET_ATTRS))
    e = F.col("entry")
    return kept.select(
        "market_id", e["event"]["name"].alias("event_name"),
        e["competition"]["name"].alias("competition_name"),
        e["marketStartTime"].alias("market_start_time"),
        e["eventType"]["id"].alias("event_type_id"), e["eventType"]["name"].alias("event_type_name"),
        F.coalesce(F.size(e["runners"]), F.lit(0)).cast("int").alias("runner_count"),
    )


def chosen_sport_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the sports chosen by name in any successful sports response."""
    return cat.filter_sports(responses.sport_entries(read_table(spark, root, SPORT_LINES)))


def run_markets_for_sports(spark: SparkSession, root: str) -> DataFrame:
    """Current entries of markets of the chosen sports."""
    session.prepare(spark)
    latest = latest_catalogue(read_table(spark, root, CATALOGUE_LINES))
    kept = cat.markets_for_sports(latest, chosen_sport_ids(spark, root))
    e = F.col("entry")
    return kept.select(
        "market_id", e["eventType"]["id"].alias("event_type_id"),
        e["eventType"]["name"].alias("event_type_name"),
        e["marketStartTime"].alias("market_start_time"),
    )


def run_start_window_markets(spark: SparkSession, root: str) -> DataFrame:
    """Current entries starting from 3 h before to 9 h after a fixed moment."""
    session.prepare(spark)
    latest = latest_catalogue(read_table(spark, root, CATALOGUE_LINES))
    kept = cat.filter_start_window(latest, "2026-02-16T00:00:00Z", back_hours=3, span_hours=12)
    e = F.col("entry")
    return kept.select(
        "market_id", e["marketStartTime"].alias("market_start_time"), e["event"]["name"].alias("event_name")
    )


def run_capped_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 smallest market ids of the current catalogue."""
    session.prepare(spark)
    latest = latest_catalogue(read_table(spark, root, CATALOGUE_LINES))
    e = F.col("entry")
    capped = cat.cap_catalogue(
        latest.select("market_id", e["marketName"].alias("market_name"), e["totalMatched"].alias("total_matched")),
        1000,
    )
    return capped


def run_market_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The market/runner dimension after merging every catalogue batch."""
    session.prepare(spark)
    entries = responses.catalogue_entries(read_table(spark, root, CATALOGUE_LINES))
    return dimension_rows(merge_dimension(entries.limit(0), entries))


def volume_history(entries: DataFrame) -> DataFrame:
    """Matched volume of each market entry with the previous entry's volume and
    the change.  The lag runs per (market, capture day); the first entry of a
    day takes the last entry of the market's previous day with entries, from a
    window over one row per (market, day), so a market present in many
    responses never gathers in one task."""
    from pyspark.sql import Window

    rows = entries.select(
        F.col("entry")["marketId"].alias("market_id"), "batch_id", "source_file", "position",
        F.col("entry")["totalMatched"].alias("total_matched"),
    ).withColumn("__day", F.substring("batch_id", 1, 8))
    order = ["batch_id", "source_file", "position"]
    within = Window.partitionBy("market_id", "__day").orderBy(*order)
    rows = rows.withColumn("__prev", F.lag("total_matched").over(within)).withColumn(
        "__first", F.row_number().over(within) == 1
    )
    last_of_day = rows.groupBy("market_id", "__day").agg(
        F.max_by("total_matched", F.struct(*order)).alias("__last")
    )
    days = Window.partitionBy("market_id").orderBy("__day")
    carry = last_of_day.withColumn("__carry", F.lag("__last").over(days)).select("market_id", "__day", "__carry")
    joined = join_carry(rows, carry, ["market_id", "__day"])
    previous = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    return joined.select(
        "market_id", "batch_id", "source_file", "position", "total_matched",
        previous.alias("previous"), (F.col("total_matched") - previous).alias("change"),
    )


def run_market_volume_history(spark: SparkSession, root: str) -> DataFrame:
    """Matched volume of each market across its catalogue snapshots."""
    session.prepare(spark)
    entries = responses.catalogue_entries(read_table(spark, root, CATALOGUE_LINES), distinct_files=True)
    return volume_history(entries)

# Plain SQL (DuckDB, over the landed tables as views) for the catalogue
# reports; each states the same result as its job in plain SQL.
_CATALOGUE_ENTRIES_SQL = """
WITH b AS (SELECT DISTINCT batch_id, source_file, body FROM catalogue_lines),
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
         THEN CAST(json_extract(m, '$.totalMatched') AS DOUBLE) END AS total_matched,
    CAST(epoch(try_cast(json_extract_string(m, '$.event.openDate') AS TIMESTAMPTZ)) AS BIGINT) AS open_date
  FROM e
)
"""

_LATEST_CATALOGUE_SQL = _CATALOGUE_ENTRIES_SQL + """,
latest AS (
  SELECT * FROM f WHERE market_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY batch_id DESC, source_file DESC, position DESC) = 1
)
"""

CATALOGUE_MARKETS_SQL = _CATALOGUE_ENTRIES_SQL + """
SELECT batch_id, source_file, position, market_id,
  json_extract_string(m, '$.marketName') AS market_name,
  json_extract_string(m, '$.marketStartTime') AS market_start_time,
  total_matched,
  json_extract_string(m, '$.competition.name') AS competition_name,
  json_extract_string(m, '$.event.name') AS event_name,
  open_date,
  json_extract_string(m, '$.eventType.id') AS event_type_id,
  json_extract_string(m, '$.eventType.name') AS event_type_name,
  CAST(coalesce(json_array_length(m, '$.runners'), 0) AS INTEGER) AS runner_count
FROM f
"""

CATALOGUE_ERRORS_SQL = """
WITH b AS (SELECT DISTINCT batch_id, source_file, body FROM catalogue_lines),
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

CAPPED_CATALOGUE_SQL = _LATEST_CATALOGUE_SQL + """
SELECT market_id, json_extract_string(m, '$.marketName') AS market_name, total_matched
FROM latest ORDER BY market_id LIMIT 1000
"""

START_WINDOW_MARKETS_SQL = _LATEST_CATALOGUE_SQL + """
SELECT market_id, json_extract_string(m, '$.marketStartTime') AS market_start_time,
       json_extract_string(m, '$.event.name') AS event_name
FROM latest
WHERE try_cast(json_extract_string(m, '$.marketStartTime') AS TIMESTAMPTZ)
      BETWEEN TIMESTAMPTZ '2026-02-15 21:00:00+00' AND TIMESTAMPTZ '2026-02-16 09:00:00+00'
"""

HEAD_TO_HEAD_MARKETS_SQL = _LATEST_CATALOGUE_SQL + """
SELECT market_id, json_extract_string(m, '$.event.name') AS event_name,
  json_extract_string(m, '$.competition.name') AS competition_name,
  json_extract_string(m, '$.marketStartTime') AS market_start_time,
  json_extract_string(m, '$.eventType.id') AS event_type_id,
  json_extract_string(m, '$.eventType.name') AS event_type_name,
  CAST(coalesce(json_array_length(m, '$.runners'), 0) AS INTEGER) AS runner_count
FROM latest
WHERE market_id IN (SELECT market_id FROM market_attrs WHERE market_type IN ('MATCH_ODDS'))
"""

MARKET_VOLUME_HISTORY_SQL = _CATALOGUE_ENTRIES_SQL + """
SELECT market_id, batch_id, source_file, position, total_matched,
  lag(total_matched) OVER w AS previous,
  total_matched - lag(total_matched) OVER w AS change
FROM f
WINDOW w AS (PARTITION BY market_id ORDER BY batch_id, source_file, position)
"""

MARKET_RUNNER_LISTS_SQL = _LATEST_CATALOGUE_SQL + """,
r AS (
  SELECT market_id, generate_subscripts(CAST(json_extract(m, '$.runners') AS JSON[]), 1) AS i,
         unnest(CAST(json_extract(m, '$.runners') AS JSON[])) AS runner
  FROM latest
),
lists AS (
  SELECT market_id,
    string_agg(json_extract_string(runner, '$.runnerName'), '-verse-' ORDER BY i) AS runners_names,
    string_agg(CAST(json_extract(runner, '$.selectionId') AS VARCHAR), '-' ORDER BY i)
      FILTER (WHERE json_type(runner, '$.selectionId') IN ('UBIGINT', 'BIGINT')) AS runners_ids
  FROM r GROUP BY market_id
)
SELECT json_extract_string(m, '$.competition.name') AS competition_name, open_date AS opendate,
  json_extract_string(m, '$.eventType.id') AS eventtype_id,
  json_extract_string(m, '$.eventType.name') AS eventtype_name,
  latest.market_id AS mkt_id, json_extract_string(m, '$.marketName') AS market_name,
  lists.runners_names, lists.runners_ids, total_matched
FROM latest LEFT JOIN lists ON latest.market_id = lists.market_id
"""

_TICK_MARKETS_CTE = """
tick_lines AS (
  SELECT DISTINCT line FROM feed_lines
  WHERE coalesce(json_valid(trim(line, ' \t\r\n'))
                 AND try(json_type(trim(line, ' \t\r\n'))) = 'OBJECT', false)
),
tick_markets AS (
  SELECT DISTINCT json_extract_string(e, '$.id') AS market_id
  FROM (SELECT unnest(CAST(json_extract(line, '$.mc') AS JSON[])) AS e FROM tick_lines
        WHERE json_type(line, '$.mc') = 'ARRAY') x
  WHERE json_type(e, '$.rc') = 'ARRAY' AND json_array_length(e, '$.rc') > 0
)
"""

MARKET_INFO_SQL = _LATEST_CATALOGUE_SQL + "," + _TICK_MARKETS_CTE + f""",
runners AS (
  SELECT latest.*, unnest(CAST(json_extract(m, '$.runners') AS JSON[])) AS r
  FROM latest WHERE market_id IN (SELECT market_id FROM tick_markets)
)
SELECT json_extract_string(m, '$.competition.name') AS competition_name,
  CAST({AS_OF} AS BIGINT) AS as_of, open_date AS opendate,
  json_extract_string(m, '$.eventType.name') AS eventtype_name, market_id AS mkt_id,
  trim(json_extract_string(r, '$.runnerName'), ' ') AS runner_name,
  CASE WHEN json_type(r, '$.selectionId') IN ('UBIGINT', 'BIGINT')
       THEN CAST(CAST(json_extract(r, '$.selectionId') AS BIGINT) AS VARCHAR) END AS selection_id,
  total_matched
FROM runners
"""

_CHOSEN_SPORTS_CTE = """
sport_ids AS (
  SELECT DISTINCT json_extract_string(s, '$.eventType.id') AS event_type_id
  FROM (
    SELECT unnest(CAST(json_extract(body, '$.result') AS JSON[])) AS s FROM sport_lines
    WHERE coalesce(json_valid(trim(body, ' \t\r\n'))
                   AND try(json_type(trim(body, ' \t\r\n'))) = 'OBJECT', false)
      AND json_type(body, '$.result') = 'ARRAY'
  ) x
  WHERE json_extract_string(s, '$.eventType.name') IN ('Tennis', 'Cricket', 'Australian Rules')
),
chosen AS (
  SELECT * FROM latest WHERE json_extract_string(m, '$.eventType.id') IN (SELECT event_type_id FROM sport_ids)
)
"""

MARKETS_FOR_SPORTS_SQL = _LATEST_CATALOGUE_SQL + "," + _CHOSEN_SPORTS_CTE + """
SELECT market_id, json_extract_string(m, '$.eventType.id') AS event_type_id,
  json_extract_string(m, '$.eventType.name') AS event_type_name,
  json_extract_string(m, '$.marketStartTime') AS market_start_time
FROM chosen
"""

# The merged market/runner dimension: every market's latest entry, one row per runner.
MARKET_DIMENSION_UPSERT_SQL = _LATEST_CATALOGUE_SQL + """,
runners AS (SELECT latest.*, unnest(CAST(json_extract(m, '$.runners') AS JSON[])) AS r FROM latest)
SELECT market_id AS mkt_id,
  CASE WHEN json_type(r, '$.selectionId') IN ('UBIGINT', 'BIGINT')
       THEN CAST(CAST(json_extract(r, '$.selectionId') AS BIGINT) AS VARCHAR) END AS selection_id,
  trim(json_extract_string(r, '$.runnerName'), ' ') AS runner_name,
  json_extract_string(m, '$.competition.name') AS competition_name,
  json_extract_string(m, '$.eventType.name') AS eventtype_name,
  open_date AS opendate, total_matched, batch_id
FROM runners
"""

# Market info through the delimited lists: split, trim and pair by index.
MARKET_INFO_DELIMITED_SQL = "WITH " + _TICK_MARKETS_CTE + ", rl AS (" + MARKET_RUNNER_LISTS_SQL + ")" + f"""
, parts AS (
  SELECT *, list_transform(string_split(runners_names, '-verse-'), lambda x: trim(x, ' ')) AS names,
            list_transform(string_split(runners_ids, '-'), lambda x: trim(x, ' ')) AS ids
  FROM rl
  WHERE runners_names IS NOT NULL AND runners_ids IS NOT NULL
    AND mkt_id IN (SELECT market_id FROM tick_markets)
),
pairs AS (SELECT *, unnest(range(1, least(len(names), len(ids)) + 1)) AS i FROM parts)
SELECT competition_name, CAST({AS_OF} AS BIGINT) AS as_of, opendate, eventtype_name, mkt_id,
  names[i] AS runner_name, ids[i] AS selection_id, total_matched
FROM pairs
"""
