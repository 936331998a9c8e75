"""Helpers shared by the text and vector operators: stored work tables, running
totals that split hot groups, and connected components over link tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow.session import new_work_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The Parquet table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, so that
    later uses neither recompute it nor depend on lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_at(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """As ``stored``, with the folder, so that the caller can ``forget`` it."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def forget(spark: SparkSession, path: str) -> None:
    """Delete a work table that ``stored_at`` made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def without_rejected(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` without those whose id ``judged (doc_id, good)`` rejects in every
    row.  Documents without an id can't be told apart, so they stay."""
    rejected = judged.groupBy(F.col("doc_id").alias("__rejected")).agg(F.max("good").alias("any_good")).where(
        "not any_good").select("__rejected")
    return docs.join(rejected, F.col("doc_id") == F.col("__rejected"), "left_anti")


def running_total(df: DataFrame, group: str, bucket: Column, order: Sequence[Column], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group``
    that come before a row.

    ``bucket`` is a coarse prefix of ``order``: rows are summed within
    (group, bucket) and each bucket then gets the total of the buckets before
    it, so a group that holds a large share of all rows is spread over many
    tasks.  A NULL group is a group of its own."""
    rows = df.withColumn("__bucket", bucket).withColumn("__value", value)
    inner = Window.partitionBy(group, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(F.col(group).alias("__group"), F.col("__bucket").alias("__b")).agg(
        F.sum("__value").alias("__sum"))
    outer = Window.partitionBy("__group").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("__group", "__b", F.coalesce(F.sum("__sum").over(outer), F.lit(0)).alias("__offset"))
    local = rows.withColumn("__inner", F.coalesce(F.sum("__value").over(inner), F.lit(0)))
    return (
        local.join(offsets, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__bucket") == F.col("__b")))
        .withColumn(name, F.col("__offset") + F.col("__inner"))
        .drop("__bucket", "__value", "__inner", "__group", "__b", "__offset")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``.

    Returns ``(node, component)`` for every linked node that is not itself the
    smallest of its component; ``component`` is that smallest node.  Each round
    points every neighbour at the smallest node seen next to it (the large-star
    and small-star steps); rounds grow with the logarithm of the longest chain.
    Every round is stored, and nothing but a checksum reaches the driver."""
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = stored(links, "links")
    seen = None
    while True:
        check = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if check == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = check
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        large = (
            both.where("v > u").join(least, F.col("u") == F.col("w"))
            .select(F.col("v").alias("u"), F.least("m", "w").alias("v")).distinct()
        )
        least = large.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        small = (
            large.join(least, F.col("u") == F.col("w"))
            .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                      F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u <> v").distinct()
        )
        links = stored(small, "links")
