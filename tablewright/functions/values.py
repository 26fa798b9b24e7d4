"""Value-level fixes: numeric text, prefixes, flags, labels and spelling fixes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whole_number(col: Column | str) -> Column:
    """Text holding only digits (white space around them allowed) as a long.

    Anything else -- signs, decimals, letters, empty text, a value too large
    for a long -- gives null.
    """
    text = _c(col).cast("string")
    digits = F.regexp_extract(text, r"^\s*(\d+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def is_whole_number(col: Column | str) -> Column:
    """True when the text is digits, optionally surrounded by white space."""
    return F.coalesce(_c(col).cast("string").rlike(r"^\s*\d+\s*$"), F.lit(False))


def leading_integer(col: Column | str) -> Column:
    """The run of digits at the start of the text, after leading white space.

    ``'34 glasses'`` gives 34; text starting with anything but a digit, or
    null, gives null.
    """
    digits = F.regexp_extract(_c(col), r"^\s*(\d+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def strip_prefix(col: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` when present."""
    c = _c(col)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def encode_flag(col: Column | str, mapping: Mapping[str, int] | None = None) -> Column:
    """Map flag letters to integers (``N`` to 0 and ``Y`` to 1 by default).

    Values outside the mapping become null.
    """
    mapping = mapping or {"N": 0, "Y": 1}
    c = _c(col)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == key, F.lit(value)) if expr is None else expr.when(c == key, F.lit(value))
    return expr.cast("int")


def replace_whole(col: Column | str, fixes: Mapping[str, str]) -> Column:
    """Replace whole values found in ``fixes``; other values pass unchanged."""
    c = _c(col)
    expr = None
    for old, new in fixes.items():
        expr = F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new))
    return c if expr is None else expr.otherwise(c)


def range_label(lo: Column | str, hi: Column | str) -> Column:
    """``'lo - hi'`` with plain integers."""
    return F.concat(_c(lo).cast("long").cast("string"), F.lit(" - "), _c(hi).cast("long").cast("string"))


def is_nan_safe_null(col: Column | str) -> Column:
    """True for null and, on floating columns, NaN."""
    c = _c(col)
    return c.isNull() | F.isnan(c)
