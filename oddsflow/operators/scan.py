"""Running values along an ordered key, split by time bucket.

A plain window partitioned by market or runner puts every row of that key in
one task, and a busy market can hold a large share of all ticks.  These
helpers run the window per (key, bucket) instead, take one summary row per
bucket, carry the summaries across buckets with a small window (one row per
bucket), and join the carry-in back.  The result equals the unbucketed window
as long as the bucket is non-decreasing along the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_carry(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring each bucket's ``__carry`` to its rows; NULL keys match each other."""
    carry = carry.select(*[F.col(k).alias(f"__key_{k}") for k in keys], "__carry")
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    return rows.join(carry, same, "left").drop(*[f"__key_{k}" for k in keys])


def last_non_null(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                  value: Column, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row (ROWS
    order ``order``) among rows sharing ``keys``; with ``before``, the row's own
    value does not count."""
    order_cols = [F.col(c) for c in order]
    tagged = df.withColumn("__v", value)
    within = Window.partitionBy(*keys, bucket).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1 if before else 0)
    tagged = tagged.withColumn("__in", F.last("__v", ignorenulls=True).over(within))
    per_bucket = tagged.groupBy(*keys, bucket).agg(
        F.max_by("__v", F.when(F.col("__v").isNotNull(), F.struct(*order_cols))).alias("__last")
    )
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.last("__last", ignorenulls=True).over(across)).drop("__last")
    joined = join_carry(tagged, carry, [*keys, bucket])
    return joined.withColumn(name, F.coalesce("__in", "__carry")).drop("__v", "__in", "__carry")


def running_max(df: DataFrame, keys: Sequence[str], bucket: str, order: str,
                value: Column, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` over rows whose ``order`` is at or
    before this row's (ties included) among rows sharing ``keys``."""
    tagged = df.withColumn("__v", value)
    within = Window.partitionBy(*keys, bucket).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("__in", F.max("__v").over(within))
    per_bucket = tagged.groupBy(*keys, bucket).agg(F.max("__v").alias("__bmax"))
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.max("__bmax").over(across)).drop("__bmax")
    joined = join_carry(tagged, carry, [*keys, bucket])
    return joined.withColumn(name, F.greatest("__in", "__carry")).drop("__v", "__in", "__carry")


def running_sum(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                value: Column, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows at or before each row (ROWS
    order ``order``) among rows sharing ``keys``; with ``before``, without its own."""
    tagged = df.withColumn("__v", value)
    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    tagged = tagged.withColumn("__in", F.sum("__v").over(within))
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = tagged.groupBy(*keys, bucket).agg(F.sum("__v").alias("__all")).withColumn(
        "__carry", F.sum("__all").over(across)).drop("__all")
    joined = join_carry(tagged, carry, [*keys, bucket])
    return joined.withColumn(name, F.coalesce("__in", F.lit(0)) + F.coalesce("__carry", F.lit(0))).drop("__v", "__in", "__carry")


def next_value(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
               value: Column, name: str) -> DataFrame:
    """Add ``name``: the ``value``, never NULL, of the next row in ``order`` among rows
    sharing ``keys``; NULL for the last one."""
    tagged = df.withColumn("__v", value)
    tagged = tagged.withColumn("__in", F.lead("__v").over(Window.partitionBy(*keys, bucket).orderBy(*order)))
    firsts = tagged.groupBy(*keys, bucket).agg(F.min_by("__v", F.struct(*order)).alias("__first"))
    carry = firsts.withColumn("__carry", F.lead("__first").over(Window.partitionBy(*keys).orderBy(bucket))).drop("__first")
    return join_carry(tagged, carry, [*keys, bucket]).withColumn(name, F.coalesce("__in", "__carry")).drop("__v", "__in", "__carry")
