"""Reading the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed input tables: feed lines, market-definition lines, three kinds of response bodies, observed
# market attributes and the quality-check history.
FEED_LINES = "feed_lines"
DEFINITION_LINES = "definition_lines"
CATALOGUE_LINES = "catalogue_lines"
BOOK_LINES = "book_lines"
SPORT_LINES = "sport_lines"
MARKET_ATTRS = "market_attrs"
CHECK_HISTORY = "check_history"

# Setting that names how many partitions to spread the landed JSON text over.
INPUT_PARTITIONS = "spark.oddsflow.inputPartitions"

# Tables whose rows carry JSON text that every job parses.
PARSED_TABLES = frozenset({FEED_LINES, DEFINITION_LINES, CATALOGUE_LINES, BOOK_LINES})


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``.

    Parquet splits at row-group boundaries, so a table written as one row group
    is parsed by one task.  Whoever runs the jobs on such files can set
    ``spark.oddsflow.inputPartitions`` to spread the tables of JSON text over that
    many partitions first, at the cost of a shuffle."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions and name in PARSED_TABLES else df
