"""JSON text access: validity, canonical form and typed reading.

Spark's JSON readers stop after the first complete value, so text such as
``{"a":1}{"a":2}`` or ``{"a":1}]`` would look valid to any single call.  The
validity test here is exact: it parses ``[text,{}]`` once as a VARIANT, which
fails or changes shape whenever anything but white space follows the first
value, with one shape it cannot tell apart from a valid line (text that goes
on with ``,{}]``).  Only lines that contain an empty object are checked again,
with two streaming passes whose blind spots do not overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, carriage return, line feed.
_STARTS_WITH_OBJECT = r"^[ \t\r\n]*\{"
_HAS_EMPTY_OBJECT = r"\{[ \t\r\n]*\}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrapped_document(text: Column | str) -> Column:
    """VARIANT of ``[text,{}]``: element 0 is the document, element 1 a marker."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(",{}]")))


def is_single_object(text: Column | str, wrapped: Column | None = None) -> Column:
    """True when the text, ignoring surrounding JSON white space, is exactly one
    JSON object: not blank, not truncated, not two documents, not a bare value.
    Use it where the parse ``wrapped`` is reused (a projection); in a filter
    prefer ``is_single_object_text``, which needs no VARIANT."""
    t = _col(text)
    w = wrapped if wrapped is not None else wrapped_document(t)
    marker_intact = (
        w.isNotNull()
        & F.try_variant_get(w, "$[2]", "variant").isNull()
        & (F.to_json(F.try_variant_get(w, "$[1]", "variant")) == F.lit("{}"))
    )
    recheck = (
        (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == F.lit(1))
        & F.json_object_keys(F.concat(F.lit('{"k":'), t, F.lit("}"))).isNotNull()
    )
    return F.coalesce(
        t.rlike(_STARTS_WITH_OBJECT)
        & marker_intact
        & (~t.rlike(_HAS_EMPTY_OBJECT) | recheck),
        F.lit(False),
    )


def is_single_object_text(text: Column | str) -> Column:
    """The same test as ``is_single_object`` from two streaming scans and no
    parse: ``[text]`` must hold one element, which fails for anything after the
    first value except a closing bracket, and ``{"k":text}`` must be an object,
    which fails for a closing bracket.  Suited to filters, where a VARIANT parse
    would be repeated for every reference."""
    t = _col(text)
    return F.coalesce(
        t.rlike(_STARTS_WITH_OBJECT)
        & (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == F.lit(1))
        & F.json_object_keys(F.concat(F.lit('{"k":'), t, F.lit("}"))).isNotNull(),
        F.lit(False),
    )


# A string, which stays as it is, or a whole number spelt with a fraction.
_WHOLE_DOUBLE = r'("(?:[^"\\]++|\\.)*+")|(-?\d+)\.0+(?=[,\]}]|$)'


# Numbers that a canonical text would spell in two ways: with an exponent, or as minus zero.
_EXPONENT = r"(-?)(\d+)(?:\.(\d+))?E(-?\d+)"
_RARE_NUMBER = rf"[:,\[](?:{_EXPONENT}|-0)(?=[,\]}}])"
# Quick tests that few texts pass, as the exact patterns above take long on every message.
_MAYBE_WHOLE = r"\.0+(?:[,\]}]|$)"
_MAYBE_RARE = r"\dE-?\d|-0"
# A string, a number, or anything between them.
_PIECE = r'"(?:[^"\\]++|\\.)*+"|-?\d[^,\]}]*|[^"\d-]+'


def plain_number(text: Column) -> Column:
    """A number with an exponent, such as ``1.5E-3``, in plain digits: ``0.0015``."""
    sign, whole, fraction = (F.regexp_extract(text, f"^{_EXPONENT}$", i) for i in (1, 2, 3))
    power = F.regexp_extract(text, f"^{_EXPONENT}$", 4).cast("int")
    # Digits that the point passes, filled up with zeros.
    right = F.rpad(fraction, F.greatest(F.length(fraction), power), F.lit("0"))
    left = F.concat(F.repeat(F.lit("0"), -power), whole)
    moved = F.when(power >= 0, F.concat(whole, F.substring(right, F.lit(1), power), F.lit("."), F.substring(right, power + 1, F.length(right)))
                   ).otherwise(F.concat(F.substring(left, F.lit(1), F.length(whole)), F.lit("."), F.substring(left, F.length(whole) + 1, -power), fraction))
    return F.concat(sign, F.rtrim(F.rtrim(moved, F.lit("0")), F.lit(".")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, as the element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def canonical_json(text: Column | str, wrapped: Column | None = None) -> Column:
    """Canonical text of the first JSON value: members sorted by name, no white
    space, numbers in plain digits without needless zeros (``37.40`` and ``37.4``, ``19``
    and ``19.0``, ``10000000`` and ``1e7`` spell alike).  Two documents that are equal as
    JSON values get equal text."""
    w = wrapped if wrapped is not None else wrapped_document(_col(text))

    def plain(piece: Column) -> Column:
        return F.when(piece.rlike(f"^{_EXPONENT}$"), plain_number(piece)).when(piece == "-0", F.lit("0")).otherwise(piece)

    def without_rare(t: Column) -> Column:
        return F.when(t.rlike(_RARE_NUMBER), F.array_join(F.transform(F.regexp_extract_all(t, F.lit(_PIECE), F.lit(0)), plain), "")).otherwise(t)

    def respelt(t: Column) -> Column:
        short = F.regexp_replace(t, _WHOLE_DOUBLE, "$1$2")
        return F.when(t.rlike(_MAYBE_WHOLE) | t.rlike(_MAYBE_RARE), _once(short, without_rare)).otherwise(t)

    return _once(F.to_json(F.try_variant_get(w, "$[0]", "variant")), respelt)


def parse_document(text: Column | str, schema: str) -> Column:
    """Read JSON text with a declared schema; a member of the wrong type is NULL
    on its own and does not void the rest of the document."""
    return F.from_json(_col(text), schema)
