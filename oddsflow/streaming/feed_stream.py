"""Structured Streaming over landed feed files.

Feed files land as text under ``<landed>/feed/batch_id=<id>/``, or packed, many
batches to a file, under ``<landed>/feed_packed/``.  The file source reads them as a
stream, and each micro-batch runs the batch code of
``oddsflow.sources.feed`` and ``oddsflow.operators.feed`` inside
``foreachBatch``:

* Messages repeated within a micro-batch collapse in ``distinct_messages``;
  messages already stored by an earlier micro-batch are removed by an anti
  join against the tick store, read only for the publish days this
  micro-batch touches (equal messages have equal publish times).
* Every output is written into partitions keyed by the micro-batch id with
  dynamic partition overwrite, so a micro-batch replayed after a failure
  replaces its own output instead of adding to it.  Together with the file
  source checkpoint this makes a restart lose nothing and repeat nothing.
* No streaming state grows with the feed: the stores themselves, partitioned
  by day, are the memory of what has been seen.  Only the current odds are
  Spark's own streaming state, one row per runner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddsflow import schemas
from oddsflow.operators import feed as feed_ops
from oddsflow.operators.joins import new_rows_only
from oddsflow.operators.status import status_observations, status_periods
from oddsflow.plans.catalogue import AS_OF, latest_catalogue, market_info_from_latest
from oddsflow.plans.wide import PARTITION, WIDE_SCHEMA, one_big_table, with_partition
from oddsflow.functions.json import canonical_json, is_single_object_text, parse_document
from oddsflow.functions.time import utc_day
from oddsflow.sources import feed as feed_src
from oddsflow.sources.landing import LANDED_SCHEMA, PACKED_SCHEMA, packed_folder
from oddsflow.sources.sinks import (
    append_table, in_partitions, in_touched, path_exists, read_or_empty, replace_table, touched_partitions)

TICK_STORE_SCHEMA = (
    "market_id string, image string, timestamp bigint, id string, batb_odds double, "
    "batb_amount double, batl_odds double, batl_amount double, is_image boolean, msg_key string, "
    "tick_day date, epoch bigint"
)
MINUTE_SCHEMA = "market_id string, window_start timestamp, id string, ticks bigint, epoch bigint"


def read_feed_stream(spark: SparkSession, landed: str, max_files: int | None = 500, kind: str = "feed") -> DataFrame:
    """Landed lines of the price or the definition stream: ``batch_id`` and ``line``, from the packed
    files if there are any.  Lines split on ``\\n`` only, so text is read back exactly as landed."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_exists(spark, packed_folder(landed, kind)):
        lines = reader.schema(PACKED_SCHEMA).parquet(packed_folder(landed, kind))
    else:
        lines = reader.schema(LANDED_SCHEMA).option("lineSep", "\n").text(f"{landed.rstrip('/')}/{kind}")
    return lines.select("batch_id", F.col("value").alias("line"))


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], files: int = 8) -> None:
    """Replace the partitions that ``df`` has rows for.  Rows of a day or bucket meet in up to
    ``files`` tasks first; else every task would add a file to every one of them."""
    if len(partition_by) > 1:
        df = df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(files)))
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def quarantine(lines: DataFrame, epoch: int, path: str) -> None:
    """Write this micro-batch's lines that are not one JSON object (blank lines
    excepted, which landing already dropped) under partition ``epoch``."""
    bad = lines.filter(~is_single_object_text(F.col("line"))).select(
        "batch_id", "line", F.lit(epoch).cast("bigint").alias("epoch")
    )
    _overwrite_partitions(bad, path, ["epoch"])


def new_ticks(spark: SparkSession, lines: DataFrame, epoch: int, store: str) -> DataFrame:
    """Ticks of this micro-batch's messages not stored by an earlier micro-batch,
    written to the tick store under partition ``epoch``; returns them.  Lines
    that are not one JSON object go to a quarantine beside the store."""
    quarantine(lines, epoch, f"{store}_rejects")
    msgs = feed_src.distinct_messages(lines)
    ticks = feed_ops.ticks_from_messages(msgs, with_flag=True, carry=("msg_key",))
    ticks = ticks.withColumn("tick_day", utc_day("timestamp"))
    ticks = ticks.persist()
    seen = read_or_empty(spark, store, TICK_STORE_SCHEMA).filter(
        (F.col("epoch") < F.lit(epoch)) & in_touched(ticks, "tick_day")
    ).select("msg_key").distinct()
    fresh = ticks.join(seen, "msg_key", "left_anti").withColumn("epoch", F.lit(epoch).cast("bigint"))
    _overwrite_partitions(fresh, store, ["tick_day", "epoch"])
    ticks.unpersist()
    return spark.read.schema(TICK_STORE_SCHEMA).parquet(store).filter(F.col("epoch") == F.lit(epoch))


def start_stream(spark: SparkSession, landed: str, checkpoint: str, handle: Callable[[DataFrame, int], None],
                 max_files: int | None = 500, kind: str = "feed", interval: str | None = None) -> StreamingQuery:
    """Start the stream of one kind, calling ``handle(lines, epoch)`` for every non-empty
    micro-batch.  With an ``interval`` such as ``30 seconds`` it runs until it is stopped
    and takes in what has landed each time; else it ends with the files there are."""
    def each(batch: DataFrame, epoch: int) -> None:
        # Several actions read the micro-batch; read its files once.
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                handle(batch, epoch)
        finally:
            batch.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return read_feed_stream(spark, landed, max_files, kind).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint).trigger(**trigger).start()


def run_stream(spark: SparkSession, landed: str, checkpoint: str,
               handle: Callable[[DataFrame, int], None], max_files: int | None = 500, kind: str = "feed") -> None:
    """Run a stream until all landed files are processed."""
    start_stream(spark, landed, checkpoint, handle, max_files, kind).awaitTermination()


def start_tick_stream(spark: SparkSession, landed: str, store: str, checkpoint: str,
                      interval: str = "30 seconds") -> StreamingQuery:
    """Keep the tick store up to date until the returned query is stopped.  It may share
    its checkpoint with ``stream_ticks``, one after the other."""
    return start_stream(spark, landed, checkpoint, lambda b, e: new_ticks(spark, b, e, store), interval=interval)


def stream_ticks(spark: SparkSession, landed: str, store: str, checkpoint: str,
                 max_files: int | None = 500) -> DataFrame:
    """Stream landed feed files into the tick store; returns the stored ticks."""
    run_stream(spark, landed, checkpoint, lambda b, e: new_ticks(spark, b, e, store), max_files)
    return read_or_empty(spark, store, TICK_STORE_SCHEMA).select(*schemas.TICK_COLUMNS)


# Pending ticks are bucketed by market so a retry reads only the buckets of
# the markets it retries.
PENDING_BUCKETS = 64
# Epochs above this belong to the retries after a stream has caught up.
FINAL_EPOCHS = 2**40
PENDING_SCHEMA = (
    "market_id string, image string, timestamp bigint, id string, batb_odds double, "
    "batb_amount double, batl_odds double, batl_amount double, bucket int, epoch bigint"
)
RUNNER_SETS_SCHEMA = "market_id string, runner_set array<bigint>, epoch bigint"


def _bucket(market: Column) -> Column:
    return F.pmod(F.xxhash64(market), F.lit(PENDING_BUCKETS)).cast("int")


def runner_sets(latest: DataFrame) -> DataFrame:
    """Per market the sorted selection ids of its current entry: whether a
    waiting tick can match depends on nothing else."""
    ids = F.transform(F.coalesce(F.col("entry")["runners"], F.array()), lambda r: r["selectionId"])
    return latest.select("market_id", F.array_sort(ids).alias("runner_set"))


def changed_markets(spark: SparkSession, current: DataFrame, store: str, epoch: int) -> DataFrame:
    """Markets whose runner set is new or differs from the last one recorded
    before ``epoch``; recorded under ``epoch`` (append-only, one row per
    change, so the store grows with catalogue changes, not with ticks)."""
    before = read_or_empty(spark, store, RUNNER_SETS_SCHEMA).filter(F.col("epoch") < F.lit(epoch))
    last = before.groupBy("market_id").agg(F.max_by("runner_set", "epoch").alias("runner_set"))
    changed = current.join(last, ["market_id", "runner_set"], "left_anti")
    _overwrite_partitions(changed.withColumn("epoch", F.lit(epoch).cast("bigint")), store, ["epoch"])
    return spark.read.schema(RUNNER_SETS_SCHEMA).parquet(store).filter(F.col("epoch") == F.lit(epoch)).select(
        "market_id"
    )


def pending_store(spark: SparkSession, work: str, after: int = 0) -> str:
    """The folder of the waiting ticks, or of the generation ``after`` it.

    A generation is a store without the ticks that have matched meanwhile, in few files.
    Two folders take turns: the next generation is written whole into the one that isn't
    in use, and counts once it is in the log."""
    number = read_or_empty(spark, f"{work}/pending_generations", "generation bigint").agg(
        F.coalesce(F.max("generation"), F.lit(0))).first()[0]
    return f"{work}/pending_{(number + after) % 2}"


def compact_pending(spark: SparkSession, waiting: DataFrame, work: str) -> None:
    """Make ``waiting`` the next generation of the waiting ticks."""
    rows = waiting.select(*schemas.TICK_COLUMNS, _bucket(F.col("market_id")).alias("bucket"), F.lit(-1).cast("bigint").alias("epoch"))
    replace_table(rows.repartition("bucket"), pending_store(spark, work, after=1), ["bucket", "epoch"])
    log = f"{work}/pending_generations"
    latest = read_or_empty(spark, log, "generation bigint").agg(F.coalesce(F.max("generation"), F.lit(0))).first()[0]
    append_table(spark.range(latest + 1, latest + 2).select(F.col("id").alias("generation")).coalesce(1), log)


def waiting_ticks(spark: SparkSession, pending: str, epoch: int, markets: DataFrame | None) -> DataFrame:
    """Stored ticks that waited for a catalogue entry, for ``markets`` only
    (reading just their buckets), or all of them when ``markets`` is None."""
    stored = read_or_empty(spark, pending, PENDING_SCHEMA).filter(F.col("epoch") != F.lit(epoch))
    if markets is not None:
        buckets = touched_partitions(markets.select(_bucket(F.col("market_id")).alias("bucket")), "bucket")
        stored = stored.filter(in_partitions("bucket", buckets)).join(markets, "market_id", "left_semi")
    return stored.select(*schemas.TICK_COLUMNS)


def wide_step(spark: SparkSession, ticks: DataFrame, epoch: int, catalogue: Callable[[], DataFrame],
              work: str, as_of: int = AS_OF, retry_all: bool = False) -> None:
    """One micro-batch of the wide table: this batch's new ticks, plus waiting
    ticks of markets whose runner list changed, joined to the current
    catalogue; new keys are appended and this batch's unmatched ticks wait.
    ``retry_all`` tries every waiting tick and keeps only those still waiting."""
    target, pending, sets = f"{work}/wide", pending_store(spark, work), f"{work}/runner_sets"
    latest = latest_catalogue(catalogue()).persist()
    changed = None if retry_all else changed_markets(spark, runner_sets(latest), sets, epoch)
    retry = waiting_ticks(spark, pending, epoch, changed)
    fresh = ticks.select(*schemas.TICK_COLUMNS)
    cand = fresh.unionByName(retry).persist()
    info = market_info_from_latest(latest, cand, as_of).persist()
    rows = with_partition(one_big_table(cand, info)).persist()
    existing = read_or_empty(spark, target, WIDE_SCHEMA + f", {PARTITION} date, epoch bigint").filter(
        (F.col("epoch") != F.lit(epoch)) & in_touched(rows, PARTITION)
    )
    new = new_rows_only(rows, existing, schemas.WIDE_KEY).withColumn("epoch", F.lit(epoch).cast("bigint"))
    _overwrite_partitions(new.select(*schemas.WIDE_COLUMNS, PARTITION, "epoch"), target, [PARTITION, "epoch"])
    matched = info.select(F.col("mkt_id").alias("market_id"), F.col("selection_id").alias("id")).distinct()
    if retry_all:
        compact_pending(spark, cand.join(matched, ["market_id", "id"], "left_anti"), work)
    else:
        unmatched = fresh.join(matched, ["market_id", "id"], "left_anti").select(
            "*", _bucket(F.col("market_id")).alias("bucket"), F.lit(epoch).cast("bigint").alias("epoch"))
        _overwrite_partitions(unmatched, pending, ["bucket", "epoch"], files=1)
    for df in (rows, info, cand, latest):
        df.unpersist()


def stream_wide_table(spark: SparkSession, landed: str, catalogue: Callable[[], DataFrame], work: str,
                      max_files: int | None = 500, as_of: int = AS_OF) -> DataFrame:
    """Stream landed feed files into the wide table: per micro-batch new ticks,
    a fresh read of the catalogue, the join and the append of new rows.
    Ticks without a catalogue entry wait and are retried when their market's
    runner list changes, and all of them once more after the stream has
    caught up.  Returns the wide table."""
    store = f"{work}/ticks"

    def handle(batch: DataFrame, epoch: int) -> None:
        wide_step(spark, new_ticks(spark, batch, epoch, store), epoch, catalogue, work, as_of)

    run_stream(spark, landed, f"{work}/checkpoint", handle, max_files)
    # Rows of a final retry get an epoch that neither a micro-batch nor an
    # earlier retry has, so that nothing stored is ever replaced.
    stored = read_or_empty(spark, f"{work}/wide", WIDE_SCHEMA + f", {PARTITION} date, epoch bigint").agg(
        F.max("epoch")).first()[0]
    final_epoch = max(FINAL_EPOCHS, stored if stored is not None else 0) + 1
    empty = spark.createDataFrame([], ", ".join(PENDING_SCHEMA.split(", ")[:8]))
    wide_step(spark, empty, final_epoch, catalogue, work, as_of, retry_all=True)
    return read_or_empty(spark, f"{work}/wide", WIDE_SCHEMA + f", {PARTITION} date, epoch bigint").select(
        *schemas.WIDE_COLUMNS
    )


def minute_counts_step(spark: SparkSession, ticks: DataFrame, epoch: int, partials: str) -> None:
    """Per market, minute and runner tick counts of this micro-batch's new ticks."""
    timed = ticks.filter(F.col("timestamp").isNotNull())
    start = F.timestamp_seconds(F.floor(F.col("timestamp") / F.lit(60000)) * F.lit(60))
    counts = timed.groupBy("market_id", start.alias("window_start"), "id").agg(
        F.count(F.lit(1)).alias("ticks")
    ).withColumn("epoch", F.lit(epoch).cast("bigint"))
    _overwrite_partitions(counts, partials, ["epoch"])


def minute_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Current per-minute activity: ticks and distinct runners per market and
    minute, merged from the per-micro-batch counts."""
    p = read_or_empty(spark, partials, MINUTE_SCHEMA)
    return p.groupBy("market_id", "window_start").agg(
        F.sum("ticks").cast("bigint").alias("ticks"), F.count_distinct("id").alias("runners")
    )


def stream_tick_counts_per_minute(spark: SparkSession, landed: str, work: str,
                                  max_files: int | None = 500) -> DataFrame:
    """Stream landed feed files into per-minute activity counts."""
    store, partials = f"{work}/ticks", f"{work}/minute_counts"

    def handle(batch: DataFrame, epoch: int) -> None:
        minute_counts_step(spark, new_ticks(spark, batch, epoch, store), epoch, partials)

    run_stream(spark, landed, f"{work}/checkpoint", handle, max_files)
    return minute_counts(spark, partials)


OBSERVATION_SCHEMA = "market_id string, pt bigint, seen struct<version: bigint, status: string>, epoch bigint"


def stream_status_periods(spark: SparkSession, landed: str, work: str, max_files: int | None = 500) -> DataFrame:
    """Stream landed market definitions into a store of status observations and
    return the status periods of all markets.  Observations merge by their
    maximum, so repeated lines and replayed micro-batches change nothing."""
    store = f"{work}/observations"

    def handle(batch: DataFrame, epoch: int) -> None:
        seen = status_observations(batch).select("market_id", "pt", "seen", F.lit(epoch).cast("bigint").alias("epoch"))
        _overwrite_partitions(seen, store, ["epoch"])

    run_stream(spark, landed, f"{work}/checkpoint", handle, max_files, "definitions")
    stored = read_or_empty(spark, store, OBSERVATION_SCHEMA)
    return status_periods(stored.groupBy("market_id", "pt").agg(F.max("seen").alias("seen")))


CURRENT_SCHEMA = (
    "market_id string, id string, image_ms bigint, updated_ms bigint, "
    "back struct<timestamp: bigint, odds: double, amount: double>, "
    "lay struct<timestamp: bigint, odds: double, amount: double>, epoch bigint, turn int"
)


def latest_prices(lines: DataFrame) -> DataFrame:
    """Per runner the latest snapshot, tick and price of each side.  All are maxima, so
    resent messages need no removal, a late tick never replaces a newer price, and a
    stream can keep them as its state."""
    valid = lines.filter(feed_src.may_hold_markets(F.col("line")) & is_single_object_text("line"))
    messages = valid.select("batch_id", parse_document(canonical_json("line"), schemas.FEED_MESSAGE).alias("msg"))
    ticks = feed_ops.ticks_from_messages(messages, with_flag=True)

    def side(name: str) -> Column:
        odds = F.col(f"{name}_odds")
        return F.max(F.when(odds.isNotNull(), F.struct("timestamp", odds.alias("odds"), F.col(f"{name}_amount").alias("amount"))))

    return ticks.filter(F.col("timestamp").isNotNull()).groupBy("market_id", "id").agg(
        F.max(F.when(F.col("is_image"), F.col("timestamp"))).alias("image_ms"), F.max("timestamp").alias("updated_ms"),
        side("batb").alias("back"), side("batl").alias("lay"),
    )


def keep_current_odds(latest: DataFrame, epoch: int, store: str) -> None:
    """Store the state after a micro-batch.  Two partitions take turns, so readers always
    find a whole one and the store is as large as two rows a runner."""
    _overwrite_partitions(latest.withColumns({"epoch": F.lit(epoch).cast("bigint"), "turn": F.lit(epoch % 2)}), store, ["turn"])


def current_odds(spark: SparkSession, store: str) -> DataFrame:
    """Current odds of every runner seen since its market's latest snapshot, with
    the market's book percentage."""
    stored = read_or_empty(spark, store, CURRENT_SCHEMA)
    newest = stored.agg(F.max("epoch")).first()[0]
    runners = stored.filter(F.col("epoch") == F.lit(newest))
    market = Window.partitionBy("market_id")
    since = runners.withColumn("t0", F.max("image_ms").over(market)).filter("updated_ms >= t0")

    def price(side: str, field: str) -> Column:
        return F.when(F.col(side)["timestamp"] >= F.col("t0"), F.col(side)[field]).alias(f"{side}_{field}")

    return since.select(
        "market_id", "id", price("back", "odds"), price("back", "amount"), price("lay", "odds"), price("lay", "amount"),
        "updated_ms",
    ).withColumn("book_percentage", F.lit(100.0) * F.sum(
        F.when(F.col("back_odds") > 0, F.lit(1.0) / F.col("back_odds"))).over(market))


def start_current_odds(spark: SparkSession, landed: str, work: str, max_files: int | None = 500,
                       interval: str | None = None) -> StreamingQuery:
    """Keep the current odds of every runner as the state of a streaming aggregation,
    stored under ``work`` after each micro-batch; ``interval`` as in ``start_stream``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return latest_prices(read_feed_stream(spark, landed, max_files)).writeStream.outputMode("complete").foreachBatch(
        lambda latest, epoch: keep_current_odds(latest, epoch, f"{work}/current_odds")).option(
        "checkpointLocation", f"{work}/checkpoint").trigger(**trigger).start()


def stream_odds_at(spark: SparkSession, landed: str, work: str, max_files: int | None = 500) -> DataFrame:
    """Stream landed feed files into the current odds of every runner."""
    start_current_odds(spark, landed, work, max_files).awaitTermination()
    return current_odds(spark, f"{work}/current_odds")
