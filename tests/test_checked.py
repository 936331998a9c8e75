"""The checked wide table against plain SQL, and repeated and growing loads."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from oddsflow.plans import checked
from oddsflow.plans.quality import stored_wide
from oddsflow.sources.tables import CHECK_HISTORY, read_table


def test_checked_table_over_three_loads(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    wide = stored_wide(spark, root, "test_checked").persist()
    # Faulty copies of some rows, made up for the test: same tick under another clock token, wrong id and times.
    broken = wide.limit(40).withColumns({
        "image": F.concat(F.lit("zz"), "image"), "mkt_id": F.when(F.col("timestamp") % 2 == 0, F.col("mkt_id")).otherwise("1.x"),
        "as_of": F.when(F.col("timestamp") % 3 == 0, F.lit(5)).otherwise(F.col("as_of"))})
    rows = wide.unionByName(broken)
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    sql = duckdb.connect()
    sql.execute(f"CREATE VIEW wide AS SELECT * FROM read_parquet('{scratch}/rows/*.parquet')")
    key = lambda r: (r[0], r[1], r[2] and r[2].replace(tzinfo=None), r[3], tuple(r[4]))
    expected = Counter(map(key, sql.execute(checked.FAILED_CHECKS_SQL).fetchall()))

    history = read_table(spark, root, CHECK_HISTORY)
    sizes = lambda: [spark.read.schema(checked.CHECKED_SCHEMA).parquet(f"{scratch}/t/{t}").count() for t in ("checked", "quarantine")]
    part = rows.filter("pmod(xxhash64(mkt_id), 2) = 0")
    checked.load_checked(spark, part, history, f"{scratch}/t")
    first = sizes()
    judged = checked.load_checked(spark, rows, history, f"{scratch}/t")
    got = Counter(map(key, judged.select("mkt_id", "selection_id", "change_time", "image", "failed").collect()))
    assert got == expected
    assert {c for k in got for c in k[4]} >= {"duplicates", "epoch_range", "market_id", "not_null", "outliers_batb_odds"}
    second = sizes()
    assert sum(second) == rows.count() >= sum(first)
    checked.load_checked(spark, rows, history, f"{scratch}/t")
    assert sizes() == second

    loads = spark.read.parquet(f"{scratch}/t/loads").orderBy("run_id").collect()
    last = history.agg(F.max("run_id")).first()[0]
    assert [r["run_id"] - last for r in loads] == [1, 2, 3]
    assert [r["last_count"] for r in loads] == [first[0], second[0], second[0]]
    assert loads[1]["row_growth"] == (second[0] > first[0]) and not loads[2]["row_growth"] and not loads[2]["freshness"]
