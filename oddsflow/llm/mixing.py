"""Mixing document sources to target weights with a low-discrepancy schedule."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow.llm.common import read, running_total, stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
LEAST_TURNS = 1024
ROWS_PER_BUCKET = 5000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Target words per source from ``(source, source_size, n_docs)``.

    Sources in code-point order, NULL last, weigh 1, 2, 3, repeating.  They
    share the total size by weight; a source never gets more than
    ``max_repeats`` times its own size, and what it leaves is shared by weight
    among the others.  The common level is found in one pass over the sources
    sorted by the level at which each is full.  One row per source is all that
    these windows see."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    ranked = ranked.withColumn("full", F.lit(float(max_repeats)) * F.col("source_size"))
    rising = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("full").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = ranked.withColumn("level", left / weights)
    # The level is the first at which its source is not full yet.
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.struct(
        (F.col("full") / F.col("weight")).alias("at"), (-F.col("level")).alias("minus_level")))).over(everything)
    return level.select(
        "source", "source_size", "n_docs",
        F.coalesce(F.least(F.col("full"), -fits["minus_level"] * F.col("weight")), F.col("full")).alias("target"))


def schedule(spark: SparkSession, sources: DataFrame) -> DataFrame:
    """The order in which sources supply blocks, ``(slot, source)``, from
    ``(source, turns)``: how many blocks each should supply.

    Slot i stands at the fractional part of i times the golden ratio; the
    source whose share of the cumulative turns covers that point supplies it.
    Every stretch of the schedule thus holds each source nearly in proportion,
    and over the whole of it a source is only a few turns off."""
    slots = math.ceil(sources.agg(F.sum("turns")).first()[0] or 0)
    # Points meet shares by equal bins, so this is an ordinary join.  No share is
    # much smaller than a bin, so a bin meets few sources however many there are.
    bins = max(1, slots // LEAST_TURNS)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    whole = F.sum("turns").over(Window.partitionBy())
    shares = sources.where("turns > 0").select(
        "source",
        (F.coalesce(F.sum("turns").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
         / whole).alias("low"),
        (F.sum("turns").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) / whole).alias("high"))
    binned = shares.withColumn("bin", F.explode(F.sequence(
        F.floor(F.col("low") * bins), F.floor(F.col("high") * bins))))
    points = spark.range(slots).select(
        F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0).alias("point"))
    points = points.withColumn("bin", F.floor(F.col("point") * bins))
    return points.join(binned, "bin").where("point >= low and point < high").select("slot", "source")


def scheduled(docs: DataFrame, slots: int, max_repeats: int) -> tuple[DataFrame, DataFrame]:
    """Every document's place in its source's stream of words, with what the source
    supplies, and the blocks in the order of the mix: ``(of, turn, slot)`` says which slot
    a source's next block fills."""
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", F.lit("order")).alias("place"))
    sized = stored(sized, "sizes")
    targets = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")),
        max_repeats), "targets")
    block = (targets.agg(F.sum("target")).first()[0] or 0) / slots or 1.0
    turns = F.when(F.col("target") > 0, F.greatest(F.col("target") / block, F.lit(float(LEAST_TURNS))))
    planned = targets.withColumn("turns", turns)
    # A source's turns are no more than the slots, whose number doesn't grow with the documents.
    nth = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    blocks = stored(schedule(spark, planned.select("source", "turns")).select(
        F.col("source").alias("of"), nth.alias("turn"), "slot"), "schedule")
    supplied = blocks.groupBy(F.col("of").alias("used")).agg(F.count("*").alias("supplied"))
    words = F.least(F.round(F.col("supplied") * F.col("target") / F.col("turns")), max_repeats * F.col("source_size"))
    # Stored, so that its small size is known and documents needn't be gathered by source.
    named = stored(planned.join(supplied, F.col("source").eqNullSafe(F.col("used")), "left").select(
        F.col("source").alias("of"), "source_size", "n_docs", "target", "supplied", (F.col("target") / F.col("turns")).alias("block"),
        F.coalesce(words, F.lit(0)).cast("long").alias("words")), "supplies")
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    # Buckets are ranges of the shuffled order, more of them for larger sources.
    share = (F.col("place") / F.lit(float(2**64)) + 0.5)
    bucket = F.floor(share * F.ceil(F.col("n_docs") / ROWS_PER_BUCKET))
    placed = running_total(rows, "source", bucket, [F.col("place"), F.col("doc_id"), F.col("size")],
                           F.col("size"), "start")
    # Whole passes over the stream take every word, the last one those up to its end.
    rest = F.col("words") % F.nullif("source_size", F.lit(0)) - F.col("start")
    taken = F.col("size") * F.floor(F.col("words") / F.nullif("source_size", F.lit(0))) + F.greatest(
        F.lit(0), F.least(F.col("size"), rest))
    return placed.withColumn("taken", F.when(F.col("size") > 0, taken).otherwise(0).cast("long")), blocks


def in_slots(placed: DataFrame, blocks: DataFrame, passes: Column) -> DataFrame:
    """Add ``slot``: where the mix has the block in which a document begins, after so many
    ``passes`` over its source's stream; NULL if the source supplies nothing."""
    begins = F.col("start") + passes * F.col("source_size")
    turn = F.least(F.floor(begins / F.col("block")), F.col("supplied") - 1)
    rows = placed.withColumn("next", turn)
    return rows.join(blocks.withColumnRenamed("turn", "nth"), F.col("source").eqNullSafe(F.col("of")) & (
        F.col("next") == F.col("nth")), "left").drop("of", "nth", "next")


def mix_sources(docs: DataFrame, slots: int = 1 << 17, max_repeats: int = 3) -> DataFrame:
    """How many words of each document a mix of its sources takes, and where.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Each source's documents, in an order shuffled by hash, form one
    stream of words, which starts again at its end, at most ``max_repeats``
    times in all.  A schedule of slots decides whose stream supplies the next
    block.  Blocks are the total target divided by ``slots``; a source whose
    target spans fewer than ``LEAST_TURNS`` of them has as many shorter ones, so
    that a few turns more or less are under one percent of any source's target,
    whatever the size of the others.

    Returns ``doc_id, source, size, source_size, target, taken, slot``, one row
    per input row; ``slot`` is the place in the schedule at which the document
    first begins.  NULL or empty texts have size 0 and nothing is taken from
    them; NULL is a source like any other; repeated ids are kept apart; an empty
    table gives an empty result.  Reruns give the same rows."""
    placed, blocks = scheduled(docs, slots, max_repeats)
    return in_slots(placed, blocks, F.lit(0)).select(
        "doc_id", "source", "size", "source_size", "target", "taken", F.when(F.col("taken") > 0, F.col("slot")).alias("slot"))


def run_mix_sources(spark: SparkSession, tables_root: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(read(spark, tables_root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "slot")


def mixed_documents(docs: DataFrame, slots: int = 1 << 17, max_repeats: int = 3) -> DataFrame:
    """The documents of the mix in the order of its schedule, with the input's columns.

    A document comes as often as its taken words make up whole copies (rounded), up to
    ``max_repeats`` times, each copy in the slot that its pass over the source has reached.
    Documents without words stay once.  Every partition holds the next stretch of slots in
    order, so any part of the output holds the sources nearly in proportion."""
    placed, blocks = scheduled(docs, slots, max_repeats)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    # One place for each id, also where it is repeated.
    place = ["source", "start", "source_size", "block", "supplied"]
    times = placed.withColumn("copies", copies).groupBy("doc_id").agg(F.max(F.struct("copies", *place)).alias("most")).where(
        "most.copies > 0").select("doc_id", "most.*", F.explode(F.sequence(F.lit(1), F.col("most.copies"))).alias("copy"))
    ordered = in_slots(times, blocks, F.col("copy") - 1).select(F.struct("doc_id", "slot").alias("__mixed"))
    ordered = stored(ordered, "order")
    last = (ordered.agg(F.max("__mixed.slot")).first()[0] or 0) + 1
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.floor(F.coalesce("__mixed.slot", F.lit(0)) * parts / last).cast("int")
    return docs.join(ordered, F.col("doc_id").eqNullSafe(F.col("__mixed.doc_id"))).repartitionById(parts, stretch).sortWithinPartitions(
        "__mixed.slot", "__mixed.doc_id").drop("__mixed")
