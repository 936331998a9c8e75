"""Writing tables: append, replace, partitioned writes and named views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole content of the table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the table at ``path``; columns are matched by name."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when it does not
    exist yet (a missing target means empty)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table with the same columns.

    Cuts the lineage so a result used twice is computed once, and leaves a
    table a later run can read.  It is read with the frame's schema, as an empty
    partitioned table holds no file to take one from."""
    replace_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a result for later SQL in this session."""
    df.createOrReplaceTempView(name)
    return df


def touched_partitions(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in ``df``: the partitions a write
    of ``df`` touches.  Only for columns with a fixed number of values, such as
    buckets; for days use ``in_span``."""
    return [r[0] for r in df.select(column).distinct().collect()]


def in_span(df: DataFrame, column: str) -> Column:
    """A static predicate on a partition column: between the smallest and the
    greatest value in ``df``, or NULL.  Two values reach the driver however many
    days a wrong publish time adds."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return F.col(column).isNull() | F.col(column).between(F.lit(low), F.lit(high))


# Partitions that a scan names one by one; beyond, it takes the span between them.
LISTED_MOST = 400


def in_touched(df: DataFrame, column: str) -> Column:
    """A static predicate on a partition column: the partitions that ``df`` touches, so
    that one wrong value doesn't widen the scan.  At most ``LISTED_MOST`` values are
    listed; a wider ``df`` gets their span."""
    values = [r[0] for r in df.select(column).distinct().limit(LISTED_MOST + 1).collect()]
    return in_partitions(column, values) if len(values) <= LISTED_MOST else in_span(df, column)


def in_partitions(column: str, values: list) -> Column:
    """A static predicate on a partition column, so the scan lists only those
    partitions (NULL stands for the default partition)."""
    present = [v for v in values if v is not None]
    cond = F.col(column).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (a file-system lookup, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
