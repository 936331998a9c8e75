"""Time conversions.  The session time zone is UTC (see ``oddsflow.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_timestamp(text: Column | str) -> Column:
    """ISO-8601 text such as ``2026-02-02T11:30:00.000Z`` as an instant; NULL if
    it does not parse."""
    return F.try_to_timestamp(_col(text))


def iso_to_epoch(text: Column | str) -> Column:
    """ISO-8601 text to epoch seconds (UTC); NULL if it does not parse."""
    return F.unix_seconds(iso_to_timestamp(text))


def as_of_epoch(now: int | None = None) -> Column:
    """Epoch seconds of a fixed moment, or of the query's start time."""
    if now is not None:
        return F.lit(int(now)).cast("bigint")
    return F.unix_seconds(F.current_timestamp())


def epoch_to_local(epoch: Column | str, unit: str, hours: int) -> Column:
    """Epoch value in ``unit`` (SECOND or MILLISECOND) shifted by ``hours`` as a
    timestamp without time zone counted from the Unix epoch.  Milliseconds are
    kept; the result does not depend on the session time zone."""
    base = F.timestamp_add(unit, _col(epoch), F.expr(_NTZ_EPOCH))
    return F.timestamp_add("HOUR", F.lit(hours), base)


def format_start_time(text: Column | str) -> Column:
    """ISO start time as ``dd/MM/yy HH:mm`` in UTC; NULL if it does not parse."""
    return F.date_format(iso_to_timestamp(text), "dd/MM/yy HH:mm")


def utc_day(epoch_ms: Column | str) -> Column:
    """UTC date of epoch milliseconds; NULL beyond the year 9999, where a value
    was meant in a finer unit."""
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.when(F.abs(ms) < F.lit(253402300800000), F.to_date(F.timestamp_millis(ms)))
