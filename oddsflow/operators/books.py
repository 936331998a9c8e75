"""Market books (best offers): liquidity filter, latest book, runners, ladders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsflow.functions.prices import ladder_field, pad_ladder

# Matched volume a book must exceed, strictly, to count as liquid.
MIN_MATCHED = 10000.0
# Report depth: ladders are padded to at least this many levels.
REPORT_DEPTH = 3


def filter_liquid(books: DataFrame, min_matched: float = MIN_MATCHED) -> DataFrame:
    """Books whose matched volume is strictly above ``min_matched``; a missing
    volume fails."""
    return books.filter(F.col("entry")["totalMatched"] > F.lit(min_matched))


def latest_book(books: DataFrame) -> DataFrame:
    """Per market the book with the greatest batch_id, then source_file, then
    position; aggregated map-side first."""
    keyed = books.withColumn("market_id", F.col("entry")["marketId"])
    latest = keyed.groupBy("market_id").agg(
        F.max_by(F.struct("batch_id", "source_file", "position", "entry"),
                 F.struct("batch_id", "source_file", "position")).alias("b")
    )
    return latest.filter(F.col("market_id").isNotNull()).select(
        "market_id", F.col("b.batch_id").alias("batch_id"), F.col("b.source_file").alias("source_file"),
        F.col("b.position").alias("position"), F.col("b.entry").alias("entry"),
    )


def first_runner(books: DataFrame) -> DataFrame:
    """The first runner element of each book as the home selection, whatever its
    status; books without runners give nothing."""
    return books.withColumn("home", F.get(F.col("entry")["runners"], 0)).filter(F.col("home").isNotNull())


def runner_prices(books: DataFrame) -> DataFrame:
    """Every runner of each book: best back and lay prices and ladder depths for
    active runners; inactive ones get NULL prices and zero depth."""
    rows = books.select("market_id", F.explode(F.col("entry")["runners"]).alias("r"))
    r = F.col("r")
    active = F.coalesce(r["status"] == "ACTIVE", F.lit(False))
    back = r["ex"]["availableToBack"]
    lay = r["ex"]["availableToLay"]
    return rows.select(
        "market_id", r["selectionId"].alias("selection_id"), r["status"].alias("status"),
        active.alias("active"),
        F.when(active, F.get(back, 0)["price"]).alias("best_back"),
        F.when(active, F.get(lay, 0)["price"]).alias("best_lay"),
        F.when(active, F.coalesce(F.size(back), F.lit(0))).otherwise(0).cast("int").alias("back_levels"),
        F.when(active, F.coalesce(F.size(lay), F.lit(0))).otherwise(0).cast("int").alias("lay_levels"),
    )


def book_summary(books: DataFrame) -> DataFrame:
    """One row per book: volume, status, in-play flag and runner counts."""
    e = F.col("entry")
    runners = e["runners"]
    return books.select(
        "batch_id", "source_file", "position",
        e["marketId"].alias("market_id"), e["totalMatched"].alias("total_matched"),
        e["status"].alias("status"), e["inplay"].alias("inplay"),
        F.coalesce(F.size(runners), F.lit(0)).cast("int").alias("runner_count"),
        F.coalesce(F.size(F.filter(runners, lambda r: r["status"] == "ACTIVE")), F.lit(0)).cast("int").alias("active_runners"),
        F.coalesce(F.size(F.get(runners, 0)["ex"]["availableToBack"]), F.lit(0)).cast("int").alias("back_levels"),
    )


def ladder_arrays(homes: DataFrame) -> DataFrame:
    """The home runner's ladders as four lists: back prices and sizes, lay
    prices and sizes, in list order; a missing list is empty."""
    ex = F.col("home")["ex"]
    return homes.select(
        "market_id",
        ladder_field(ex["availableToBack"], "price").alias("backs"),
        ladder_field(ex["availableToBack"], "size").alias("backs_sizes"),
        ladder_field(ex["availableToLay"], "price").alias("lays"),
        ladder_field(ex["availableToLay"], "size").alias("lays_sizes"),
    )


def ladder_rows(ladders: DataFrame, depth: int = REPORT_DEPTH) -> DataFrame:
    """One row per level 0..n-1 with n = max(depth, longest list); shorter lists
    are NULL-padded, nothing is truncated."""
    n = F.greatest(F.lit(depth), F.size("backs"), F.size("lays"))
    padded = ladders.select(
        "market_id",
        *[pad_ladder(F.col(c), n).alias(c) for c in ("backs", "backs_sizes", "lays", "lays_sizes")],
    )
    zipped = padded.select(
        "market_id",
        F.posexplode(F.arrays_zip("backs", "backs_sizes", "lays", "lays_sizes")).alias("level", "z"),
    )
    return zipped.select(
        "market_id", F.col("level").cast("int").alias("level"),
        *[F.col("z")[c].alias(c) for c in ("backs", "backs_sizes", "lays", "lays_sizes")],
    )


def books_for_markets(books: DataFrame, markets: DataFrame) -> DataFrame:
    """Books of the listed markets (one request per market, as a semi join)."""
    keyed = books.withColumn("market_id", F.col("entry")["marketId"])
    return keyed.join(markets.select("market_id").distinct(), "market_id", "left_semi")
