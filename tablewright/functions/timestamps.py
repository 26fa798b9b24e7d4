"""Timestamp parsing and calendar helpers, all on wall-clock time.

Feeds write times in several layouts. ``parse_wall_clock`` accepts a list of
Spark datetime patterns made of fixed-width numeric fields and literals; a
value is parsed by the first pattern whose shape matches the whole string.
The fields are cut out by position and assembled with
``try_make_timestamp_ntz``, so no time zone is ever applied and an invalid
calendar value (such as 30 February) gives null instead of an error.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-width numeric fields understood in patterns, with their widths.
_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2, "SSS": 3}
_TOKEN = re.compile(r"'[^']*'|yyyy|MM|dd|HH|mm|ss|SSS|.", re.S)


@dataclass(frozen=True)
class _Layout:
    regex: str
    positions: dict[str, tuple[int, int]]  # field -> (1-based start, width)


def _layout(pattern: str) -> _Layout:
    regex, positions, offset = ["^"], {}, 1
    for token in _TOKEN.findall(pattern):
        if token in _FIELDS:
            width = _FIELDS[token]
            # Second 60 would roll over into the next minute.
            regex.append(r"[0-5]\d" if token == "ss" else r"\d{%d}" % width)
            positions[token] = (offset, width)
            offset += width
        else:
            literal = token[1:-1] if token.startswith("'") else token
            regex.append(re.escape(literal))
            offset += len(literal)
    missing = {"yyyy", "MM", "dd"} - positions.keys()
    if missing:
        raise ValueError(f"pattern {pattern!r} lacks {sorted(missing)}")
    regex.append(r"\z")
    return _Layout("".join(regex), positions)


def _field(col: Column, layout: _Layout, name: str) -> Column:
    if name not in layout.positions:
        return F.lit(0)
    start, width = layout.positions[name]
    return F.substring(col, start, width).cast("int")


def _parse_one(col: Column, pattern: str) -> Column:
    layout = _layout(pattern)
    seconds = _field(col, layout, "ss").cast("decimal(8,6)")
    if "SSS" in layout.positions:
        whole, frac = layout.positions.get("ss", (0, 0)), layout.positions["SSS"]
        seconds = F.concat(
            F.substring(col, whole[0], whole[1]) if whole[1] else F.lit("0"),
            F.lit("."),
            F.substring(col, frac[0], frac[1]),
        ).cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        _field(col, layout, "yyyy"),
        _field(col, layout, "MM"),
        _field(col, layout, "dd"),
        _field(col, layout, "HH"),
        _field(col, layout, "mm"),
        seconds.cast("decimal(8,6)"),
    )
    return F.when(col.rlike(layout.regex), stamp)


def parse_wall_clock(col: Column | str, patterns: tuple[str, ...] | list[str]) -> Column:
    """Parse text as ``timestamp_ntz`` by the first pattern matching it whole.

    Null, empty and unmatched strings give null.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[_parse_one(col, p) for p in patterns]) if len(patterns) > 1 else _parse_one(col, patterns[0])


def weekday_monday0(ts: Column | str) -> Column:
    """Day of week with Monday as 0 and Sunday as 6."""
    return F.weekday(ts)


def seconds_between(start: Column | str, end: Column | str, wrap_days: bool = True) -> Column:
    """Seconds from ``start`` to ``end``.

    With ``wrap_days`` the result is taken modulo one day into [0, 86399],
    which is what the seconds part of a time difference holds: whole days are
    dropped and a negative difference wraps around.
    """
    diff = F.timestamp_diff("SECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)
    return F.pmod(diff, F.lit(86400)) if wrap_days else diff


def format_duration(seconds: Column | str) -> Column:
    """Seconds as ``H:MM:SS``, preceded by ``1 day, `` or ``N days, ``.

    Hours run 0 to 23 and are not padded; a negative input is written the
    way a day count below zero would be, with the clock part in [0, 86399].
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    days = F.floor(s / F.lit(86400))
    rest = F.pmod(s, F.lit(86400))
    clock = F.format_string(
        "%d:%02d:%02d",
        F.floor(rest / 3600).cast("int"),
        F.floor(F.pmod(rest, F.lit(3600)) / 60).cast("int"),
        F.pmod(rest, F.lit(60)).cast("int"),
    )
    prefix = (
        F.when(days == 0, F.lit(""))
        .when(F.abs(days) == 1, F.format_string("%d day, ", days.cast("long")))
        .otherwise(F.format_string("%d days, ", days.cast("long")))
    )
    return F.concat(prefix, clock)
