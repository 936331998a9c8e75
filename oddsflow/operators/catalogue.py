"""Market catalogue: entry fields, runners, runner lists and market filters.

Inputs are rows with an ``entry`` struct as produced by
``oddsflow.sources.responses.catalogue_entries`` or ``latest_entries``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsflow.functions.text import split_home_away, split_trim
from oddsflow.functions.time import as_of_epoch, format_start_time, iso_to_epoch, iso_to_timestamp

# Sports chosen by exact name for the ladder report.
CHOSEN_SPORTS = ("Tennis", "Cricket", "Australian Rules")
# Sport ids of the price-stream subscription.
SUBSCRIBED_SPORT_IDS = ("2", "4", "61420")
# Head-to-head market type.
HEAD_TO_HEAD = ("MATCH_ODDS",)


def entry_fields(entries: DataFrame) -> DataFrame:
    """Main fields of each catalogue entry, keeping every row."""
    e = F.col("entry")
    return entries.select(
        "batch_id", "source_file", "position",
        e["marketId"].alias("market_id"),
        e["marketName"].alias("market_name"),
        e["marketStartTime"].alias("market_start_time"),
        e["totalMatched"].alias("total_matched"),
        e["competition"]["name"].alias("competition_name"),
        e["event"]["name"].alias("event_name"),
        iso_to_epoch(e["event"]["openDate"]).alias("open_date"),
        e["eventType"]["id"].alias("event_type_id"),
        e["eventType"]["name"].alias("event_type_name"),
        F.coalesce(F.size(e["runners"]), F.lit(0)).cast("int").alias("runner_count"),
    )


def project_catalogue(markets: DataFrame, as_of: int | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Competition, open date, sport, market and volume fields of each entry,
    plus the ``as_of`` epoch of the run and any ``carry`` columns."""
    e = F.col("entry")
    return markets.select(
        F.col("market_id"),
        e["competition"]["name"].alias("competition_name"),
        as_of_epoch(as_of).alias("as_of"),
        iso_to_epoch(e["event"]["openDate"]).alias("opendate"),
        e["eventType"]["id"].alias("eventtype_id"),
        e["eventType"]["name"].alias("eventtype_name"),
        e["marketId"].alias("mkt_id"),
        e["marketName"].alias("market_name"),
        e["totalMatched"].alias("total_matched"),
        e["runners"].alias("runners"),
        *[F.col(c) for c in carry],
    )


def explode_catalogue_runners(projected: DataFrame) -> DataFrame:
    """One row per runner element with its position, name trimmed of outer
    spaces (NULL stays NULL) and selection id as decimal text."""
    rows = projected.select("*", F.posexplode("runners").alias("runner_position", "runner")).drop("runners")
    return rows.withColumn("runner_name", F.trim(F.col("runner")["runnerName"])).withColumn(
        "selection_id", F.col("runner")["selectionId"].cast("string")
    ).drop("runner")


def runner_lists(latest: DataFrame) -> DataFrame:
    """Per market its runner names joined with ``-verse-`` and ids joined with
    ``-``, in runner order; NULL names are skipped, nothing is trimmed, and a
    market with nothing to join gets NULL."""
    e = F.col("entry")
    names = F.filter(F.transform(e["runners"], lambda r: r["runnerName"]), lambda x: x.isNotNull())
    ids = F.filter(F.transform(e["runners"], lambda r: r["selectionId"].cast("string")), lambda x: x.isNotNull())

    def joined(values: Column, sep: str) -> Column:
        return F.when(F.size(values) > 0, F.array_join(values, sep))

    return latest.select(
        e["competition"]["name"].alias("competition_name"),
        iso_to_epoch(e["event"]["openDate"]).alias("opendate"),
        e["eventType"]["id"].alias("eventtype_id"),
        e["eventType"]["name"].alias("eventtype_name"),
        F.col("market_id").alias("mkt_id"),
        e["marketName"].alias("market_name"),
        joined(names, "-verse-").alias("runners_names"),
        joined(ids, "-").alias("runners_ids"),
        e["totalMatched"].alias("total_matched"),
    )


def zip_runner_lists(lists: DataFrame, as_of: int | None = None) -> DataFrame:
    """Split the delimited lists and pair names with ids by index; pieces beyond
    the shorter list are dropped, so a skipped NULL name or a name containing
    the separator shifts the pairing, as the delimited form implies."""
    names = split_trim(F.col("runners_names"), "-verse-")
    ids = split_trim(F.col("runners_ids"), "-")
    n = F.least(F.size(names), F.size(ids))
    paired = lists.select(
        "competition_name", "opendate", "eventtype_name", "mkt_id", "total_matched",
        F.when(n > 0, F.arrays_zip(F.slice(names, 1, n), F.slice(ids, 1, n))).alias("pairs"),
    )
    rows = paired.select("*", F.explode("pairs").alias("p")).drop("pairs")
    fields = rows.schema["p"].dataType.fieldNames()
    return rows.select(
        "competition_name", as_of_epoch(as_of).alias("as_of"), "opendate", "eventtype_name", "mkt_id",
        F.col("p")[fields[0]].alias("runner_name"), F.col("p")[fields[1]].alias("selection_id"),
        "total_matched",
    )


def filter_market_types(markets: DataFrame, attrs: DataFrame,
                        market_types: Sequence[str] = HEAD_TO_HEAD) -> DataFrame:
    """Markets having an observed attribute row of one of the given types."""
    wanted = attrs.filter(F.col("market_type").isin(list(market_types))).select("market_id").distinct()
    return markets.join(wanted, "market_id", "left_semi")


def subscribed_markets(attrs: DataFrame, sport_ids: Sequence[str] = SUBSCRIBED_SPORT_IDS,
                       market_types: Sequence[str] = HEAD_TO_HEAD, in_play: bool = True) -> DataFrame:
    """Market ids with an attribute row matching the subscription: sport, market
    type and in-play state, compared exactly; NULLs never match."""
    return attrs.filter(
        F.col("event_type_id").isin(list(sport_ids))
        & F.col("market_type").isin(list(market_types))
        & (F.col("in_play") == F.lit(in_play))
    ).select("market_id").distinct()


def filter_sports(sports: DataFrame, names: Sequence[str] = CHOSEN_SPORTS) -> DataFrame:
    """Distinct sport ids whose name is one of ``names`` exactly."""
    e = F.col("entry")["eventType"]
    return sports.filter(e["name"].isin(list(names))).select(e["id"].alias("event_type_id")).distinct()


def markets_for_sports(markets: DataFrame, sport_ids: DataFrame) -> DataFrame:
    """Catalogue markets whose sport id is one of the chosen sports."""
    keyed = markets.withColumn("event_type_id", F.col("entry")["eventType"]["id"])
    return keyed.join(sport_ids, "event_type_id", "left_semi")


def filter_start_window(markets: DataFrame, now: str, back_hours: int = 3, span_hours: int = 12) -> DataFrame:
    """Markets whose start lies in [now - back_hours, now - back_hours + span_hours],
    both ends included; unparsable start times are excluded."""
    start = iso_to_timestamp(F.col("entry")["marketStartTime"])
    lo = F.timestamp_add("HOUR", F.lit(-back_hours), F.to_timestamp(F.lit(now)))
    hi = F.timestamp_add("HOUR", F.lit(span_hours - back_hours), F.to_timestamp(F.lit(now)))
    return markets.filter(start.between(lo, hi))


def project_upcoming(markets: DataFrame) -> DataFrame:
    """Start time formatted for display, volume, competition, sport and the
    home and away names split from the event name."""
    e = F.col("entry")
    home, away = split_home_away(e["event"]["name"])
    return markets.select(
        "market_id",
        iso_to_timestamp(e["marketStartTime"]).alias("start_instant"),
        format_start_time(e["marketStartTime"]).alias("market_start_time"),
        e["totalMatched"].alias("total_matched"),
        e["competition"]["name"].alias("competition_name"),
        e["eventType"]["name"].alias("event_type_name"),
        home.alias("home"), away.alias("away"),
    )


def cap_catalogue(markets: DataFrame, n: int | None = 1000) -> DataFrame:
    """At most ``n`` markets, the smallest market ids in text order."""
    if n is None:
        return markets
    return markets.orderBy("market_id").limit(n)
