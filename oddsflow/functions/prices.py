"""Price-ladder expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def best_price(ladder: Column | str) -> tuple[Column, Column]:
    """(odds, amount) of a feed ladder's first entry ``[level, odds, amount]``.

    NULL when the ladder is absent, NULL or empty; an amount of 0 is kept.
    ``get`` returns NULL out of range instead of failing under ANSI mode.
    """
    first = F.get(_col(ladder), 0)
    return F.get(first, 1), F.get(first, 2)


def ladder_field(ladder: Column | str, field: str) -> Column:
    """One field (``price`` or ``size``) of each ``{price, size}`` entry, in order;
    a missing ladder becomes an empty list."""
    return F.transform(F.coalesce(_col(ladder), F.array()), lambda x: x[field])


def pad_ladder(values: Column | str, depth: Column | int) -> Column:
    """Right-pad a list with NULL up to ``depth`` entries; never truncates."""
    v = F.coalesce(_col(values), F.array().cast("array<double>"))
    d = depth if isinstance(depth, Column) else F.lit(depth)
    missing = F.greatest(F.lit(0), d - F.size(v))
    return F.concat(v, F.array_repeat(F.lit(None).cast("double"), missing))
