"""Text expressions for names and ids."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_home_away(event_name: Column | str) -> tuple[Column, Column]:
    """(home, away) split at the first ``" v "``; away is NULL without one, so
    ``A v B v C`` gives ``A`` and ``B v C``."""
    parts = F.split(_col(event_name), " v ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def split_trim(text: Column | str, separator: str) -> Column:
    """Split on a literal separator and trim spaces from every piece."""
    return F.transform(F.split(_col(text), re.escape(separator)), lambda x: F.trim(x))
