"""Flattening distinct feed messages into markets, runner changes and ticks.

Input is the output of ``oddsflow.sources.feed.distinct_messages``: one row per
distinct message with its parsed ``msg``.  Every flatten is inner: a NULL or
empty list gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow import schemas
from oddsflow.functions.json import parse_document
from oddsflow.functions.prices import best_price
from oddsflow.sources.feed import message_token


def project_envelope(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per message: ``image`` (its clock token), ``timestamp`` (pt), ``is_image``,
    ``batch_id``, the list of market changes ``markets`` and ``carry`` columns."""
    m = F.col("msg")
    return messages.select(
        "batch_id", *carry,
        message_token(m).alias("image"),
        m["pt"].alias("timestamp"),
        m["initialClk"].isNotNull().alias("is_image"),
        m["mc"].alias("markets"),
    )


def explode_markets(envelopes: DataFrame) -> DataFrame:
    """One row per market change: ``market_id``, ``rc``, ``has_definition``.

    A plain explode adds a filter on its list, which moves below the parse and reads every
    message twice more; the outer form doesn't."""
    e = envelopes.select("*", F.posexplode_outer("markets").alias("market_position", "m")).filter(
        "market_position IS NOT NULL").drop("markets", "market_position")
    return e.select(
        "*",
        F.col("m")["id"].alias("market_id"),
        F.col("m")["rc"].alias("rc"),
        F.col("m")["marketDefinition"].isNotNull().alias("has_definition"),
    ).drop("m")


def explode_runners(markets: DataFrame) -> DataFrame:
    """One row per runner change with its 0-based position; markets without
    runner changes vanish."""
    return markets.select(
        "*", F.posexplode("rc").alias("runner_position", "r")
    ).drop("rc")


def runner_ticks(runners: DataFrame, with_flag: bool = False, with_batch: bool = False,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Best back and lay price per runner change.  A side that is absent, NULL
    or empty gives NULLs; it is not carried forward."""
    back_odds, back_amount = best_price(F.col("r")["batb"])
    lay_odds, lay_amount = best_price(F.col("r")["batl"])
    cols = [
        F.col("market_id"), F.col("image"), F.col("timestamp"),
        F.col("r")["id"].alias("id"),
        back_odds.alias("batb_odds"), back_amount.alias("batb_amount"),
        lay_odds.alias("batl_odds"), lay_amount.alias("batl_amount"),
    ]
    if with_flag:
        cols.append(F.col("is_image"))
    if with_batch:
        cols.append(F.col("batch_id"))
    cols += [F.col(c) for c in carry]
    return runners.select(*cols)


def ticks_from_messages(messages: DataFrame, with_flag: bool = False, with_batch: bool = False,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Runner-grain ticks: one row per message, market change and runner change."""
    return runner_ticks(
        explode_runners(explode_markets(project_envelope(messages, carry))), with_flag, with_batch, carry
    )


def message_grain_ticks(messages: DataFrame) -> DataFrame:
    """The collapsed tick table: one row per message and market change with at
    least one runner change.  Over that change's runners the greatest id text
    and the greatest ladder text (compact JSON, compared by code point) are
    taken separately, so a runner can carry another runner's prices."""
    m = parse_document(F.col("canonical"), schemas.FEED_MESSAGE_LADDER_TEXT).alias("lm")
    env = messages.select(
        message_token(F.col("msg")).alias("image"),
        F.col("msg")["pt"].alias("timestamp"),
        m,
    )
    per_market = env.select(
        "image", "timestamp", F.explode(F.col("lm")["mc"]).alias("e")
    ).filter(F.size(F.col("e")["rc"]) > 0)
    rc = F.col("e")["rc"]
    picked = per_market.select(
        F.col("e")["id"].alias("market_id"), "image", "timestamp",
        F.array_max(F.transform(rc, lambda r: r["id"])).alias("id"),
        F.array_max(F.transform(rc, lambda r: r["batb"])).alias("batb"),
        F.array_max(F.transform(rc, lambda r: r["batl"])).alias("batl"),
    )
    back_odds, back_amount = best_price(F.from_json(F.col("batb"), "array<array<double>>"))
    lay_odds, lay_amount = best_price(F.from_json(F.col("batl"), "array<array<double>>"))
    return picked.select(
        "market_id", "image", "timestamp", "id",
        back_odds.alias("batb_odds"), back_amount.alias("batb_amount"),
        lay_odds.alias("batl_odds"), lay_amount.alias("batl_amount"),
    )


def market_changes(messages: DataFrame) -> DataFrame:
    """One row per distinct message and market change, with or without runner
    changes: runner change count and whether a market definition came along."""
    mk = explode_markets(project_envelope(messages))
    return mk.select(
        "market_id", "image", "timestamp", "is_image",
        F.coalesce(F.size("rc"), F.lit(0)).cast("int").alias("runner_changes"),
        "has_definition",
    ).withColumn(
        "runner_changes", F.when(F.col("runner_changes") < 0, 0).otherwise(F.col("runner_changes"))
    )


def limit_ladder(messages: DataFrame, levels: int = 1, sides: tuple[str, ...] = ("batb", "batl")) -> DataFrame:
    """Best offers only: ladder entries whose level is below ``levels``, one row
    per entry.  Entries at or beyond the depth are dropped, never re-levelled."""
    runners = explode_runners(explode_markets(project_envelope(messages)))
    side_rows = [
        runners.select(
            "market_id", "image", F.col("r")["id"].alias("id"), F.lit(side).alias("side"),
            F.explode(F.col("r")[side]).alias("entry"),
        )
        for side in sides
    ]
    rows = side_rows[0]
    for extra in side_rows[1:]:
        rows = rows.unionByName(extra)
    level = F.get(F.col("entry"), 0)
    return rows.filter(level < F.lit(levels)).select(
        "market_id", "image", "id", "side",
        level.cast("int").alias("level"),
        F.get(F.col("entry"), 1).alias("odds"),
        F.get(F.col("entry"), 2).alias("amount"),
    )


def distinct_markets(ticks: DataFrame) -> DataFrame:
    """Distinct market ids that have ticks, compared as exact text."""
    return ticks.select("market_id").distinct()


def pick_images(messages: DataFrame, lines: DataFrame | None = None, rule: str = "initial_clk") -> DataFrame:
    """Snapshot messages.  ``initial_clk``: every distinct message carrying an
    initialClk, whatever the batching.  ``first``: per landed batch its
    earliest data line (needs ``lines``), the literal one-row-per-load rule."""
    if rule == "initial_clk":
        return messages.filter(F.col("msg")["initialClk"].isNotNull())
    if rule == "first":
        from oddsflow.sources.feed import first_message_images

        if lines is None:
            raise ValueError("rule 'first' needs the landed lines")
        return first_message_images(lines)
    raise ValueError(f"unknown rule {rule!r}")


def changes_except_images(messages: DataFrame) -> DataFrame:
    """Distinct messages that are not snapshots."""
    return messages.filter(F.col("msg")["initialClk"].isNull())


def sort_ticks(ticks: DataFrame, for_write: bool = False) -> DataFrame:
    """Order ticks by market for output, or only within partitions before a
    write (no global sort, no extra shuffle)."""
    if for_write:
        return ticks.sortWithinPartitions("market_id", "timestamp")
    return ticks.orderBy("market_id", "timestamp", "id")
