"""Row filters and value corrections used by the cleaning jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_row(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when none of ``columns`` is null and no floating one is NaN."""
    columns = list(columns) if columns is not None else df.columns
    kinds = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for name in columns:
        c = F.col(name)
        checks.append(c.isNotNull())
        if isinstance(kinds[name], (T.DoubleType, T.FloatType)):
            checks.append(~F.isnan(c))
    out = checks[0]
    for check in checks[1:]:
        out = out & check
    return out


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``columns`` (all by default)."""
    return df.filter(complete_row(df, columns))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key columns hold a null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def within_box(lon: Column | str, lat: Column | str, box: Mapping[str, float]) -> Column:
    """Inclusive bounding-box test; ``box`` has lon_min, lon_max, lat_min, lat_max."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return lon.between(box["lon_min"], box["lon_max"]) & lat.between(box["lat_min"], box["lat_max"])


def hour_band(hour: Column | str, width: int = 4, closed: str = "neither") -> Column:
    """Band number ``floor(hour / width)`` for hours strictly inside a band.

    With ``closed="neither"`` an hour on a band edge (a multiple of
    ``width``) belongs to no band and gives null; ``closed="left"`` puts it
    in the band it starts.
    """
    h = F.col(hour) if isinstance(hour, str) else hour
    band = F.floor(h / width).cast("int")
    if closed == "left":
        return band
    if closed != "neither":
        raise ValueError("closed must be 'neither' or 'left'")
    return F.when(F.pmod(h, F.lit(width)) != 0, band)
