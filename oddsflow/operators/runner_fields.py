"""Unpivot runner changes into one row per member, spelled as landed.

Spark's JSON readers re-spell numbers inside nested values (``37.40`` becomes
``37.4``), and a struct schema drops members it does not name.  This module
keeps the landed text: a small tokenizer, run per Arrow batch inside a pandas
UDF, returns each runner member's key and its JSON text with white space
removed.  Spark still does the distribution, deduplication and joins; the
helper only sees one message at a time.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsflow.sources.feed import message_token

# JSON tokens: strings, punctuation, and bare words (numbers, true, false, null).
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]:,]|[^\s{}\[\]:,"]+')

# One member of a runner change: market position, runner position, key, text.
RUNNER_FIELD = T.ArrayType(T.StructType([
    T.StructField("m", T.IntegerType()), T.StructField("r", T.IntegerType()),
    T.StructField("field", T.StringType()), T.StructField("value", T.StringType()),
]))

# Ship this module's helpers with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _skip(toks: list[str], k: int) -> int:
    """Index just after the value starting at token k."""
    if toks[k] not in ("{", "["):
        return k + 1
    depth = 0
    while True:
        t = toks[k]
        if t in ("{", "["):
            depth += 1
        elif t in ("}", "]"):
            depth -= 1
            if depth == 0:
                return k + 1
        k += 1


def _members(toks: list[str], k: int):
    """(key, value start, value end) of each member of the object at token k."""
    k += 1
    while toks[k] != "}":
        key = json.loads(toks[k])
        start = k + 2
        end = _skip(toks, start)
        yield key, start, end
        k = end + 1 if toks[end] == "," else end


def _elements(toks: list[str], k: int):
    """(start, end) of each element of the array at token k."""
    k += 1
    while toks[k] != "]":
        end = _skip(toks, k)
        yield k, end
        k = end + 1 if toks[end] == "," else end


def runner_members(line: str) -> list[dict]:
    """Every member of every runner change in a message line, as
    ``{m, r, field, value}`` with market and runner positions."""
    toks = _TOKEN.findall(line)
    out: list[dict] = []
    if not toks or toks[0] != "{":
        return out
    for key, start, _ in _members(toks, 0):
        if key != "mc" or toks[start] != "[":
            continue
        for m, (ms, _me) in enumerate(_elements(toks, start)):
            if toks[ms] != "{":
                continue
            for mkey, rs, _re in _members(toks, ms):
                if mkey != "rc" or toks[rs] != "[":
                    continue
                for r, (es, _ee) in enumerate(_elements(toks, rs)):
                    if toks[es] != "{":
                        continue
                    for field, vs, ve in _members(toks, es):
                        text = "".join(toks[vs:ve])
                        if text == "null":
                            value = None
                        elif field == "id" and text.startswith('"'):
                            value = json.loads(text)
                        else:
                            value = text
                        out.append({"m": m, "r": r, "field": field, "value": value})
    return out


@F.pandas_udf(RUNNER_FIELD)
def runner_members_udf(lines: pd.Series) -> pd.Series:
    return lines.map(lambda s: runner_members(s) if isinstance(s, str) else [])


def unpivot_runner_fields(messages: DataFrame) -> DataFrame:
    """One row per distinct message, market change, runner change and member of
    that runner object, known or not.  Input: distinct messages with their
    first landed ``line`` (``distinct_messages(lines, first_line=True)``)."""
    rows = messages.select(
        message_token(F.col("msg")).alias("image"),
        F.col("msg")["pt"].alias("timestamp"),
        F.col("msg")["mc"].alias("mc"),
        F.explode(runner_members_udf(F.col("line"))).alias("f"),
    )
    return rows.select(
        F.get(F.col("mc"), F.col("f.m"))["id"].alias("market_id"),
        "image", "timestamp",
        F.col("f.r").alias("runner_position"),
        F.col("f.field").alias("field"),
        F.col("f.value").alias("value"),
    )
