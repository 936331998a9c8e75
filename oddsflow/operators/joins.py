"""Key-based joins: lookups, idempotent appends and key reduction.

Join strategy is left to adaptive execution: a side whose measured size is
under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast at run
time, anything larger is sort-merge joined with skewed partitions split.  No
side is forced into a broadcast, because the catalogue and the wide table grow
with the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_condition(left: DataFrame, right: DataFrame, key: Sequence[str], null_safe: bool) -> Column:
    """Equality on every key column; with ``null_safe`` NULL equals NULL."""
    parts = [
        left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        for k in key
    ]
    return reduce(lambda a, b: a & b, parts)


def new_rows_only(candidates: DataFrame, target: DataFrame, key: Sequence[str],
                  null_safe: bool = True) -> DataFrame:
    """Candidates whose key is not yet in ``target`` (a NOT EXISTS anti join)."""
    t = target.select(*key)
    return candidates.join(t, key_condition(candidates, t, key, null_safe), "left_anti")


def one_row_per_key(rows: DataFrame, key: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """One row per key, NULLs forming their own key.  Among rows sharing a key
    the smallest by ``prefer`` and then by the remaining columns is kept, so
    the choice is repeatable.

    Rows are dealt out by the whole key first.  Behind a join on a part of the key they
    would stay where the join left them, and a busy runner's rows be sorted in one task."""
    rest = list(prefer) + [c for c in rows.columns if c not in key and c not in prefer]
    reduced = rows.repartition(*key).groupBy(*key).agg(F.min(F.struct(*rest)).alias("__r"))
    return reduced.select(*key, *[F.col("__r")[c].alias(c) for c in rest]).select(*rows.columns)


def lookup(markets: DataFrame, ids: DataFrame, on: str = "market_id") -> DataFrame:
    """Rows of ``markets`` whose key appears in ``ids``, without collecting ids."""
    return markets.join(ids.select(on).distinct(), on, "left_semi")
