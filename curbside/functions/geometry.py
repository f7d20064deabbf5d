"""Coordinates from WKT point text, and distances between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

# Exactly 'POINT (x y)' with single spaces; x and y of digits, '-' and '.'.
STRICT_POINT = r"^POINT \(([-\d.]+) ([-\d.]+)\)\z"
# Any spaces around the parentheses and one or more between the numbers.
TOLERANT_POINT = r"^\s*POINT\s*\(\s*([-\d.]+)\s+([-\d.]+)\s*\)\s*\z"


def _number(c: Column, pattern: str, group: int) -> Column:
    text = F.regexp_extract(c, pattern, group)
    return F.when(text != "", text.try_cast("double"))


def point(c: Column | str, strict: bool = True) -> tuple[Column, Column]:
    """(longitude, latitude) of a WKT point; x is longitude.

    The strict form reads each number on its own: an unparsable one is NULL.
    The tolerant form gives NULL for both unless both parse.
    """
    c = F.col(c) if isinstance(c, str) else c
    if strict:
        return _number(c, STRICT_POINT, 1), _number(c, STRICT_POINT, 2)
    x = _number(c, TOLERANT_POINT, 1)
    y = _number(c, TOLERANT_POINT, 2)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def metres_between(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    lat, lon, to_lat, to_lon = (F.radians(c) for c in (lat, lon, to_lat, to_lon))
    half = F.pow(F.sin((to_lat - lat) / 2), 2) + F.cos(lat) * F.cos(to_lat) * F.pow(F.sin((to_lon - lon) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def geometry_class(c: Column | str) -> Column:
    """'strict', 'tolerant', 'unparsed' or 'missing' for a WKT point text."""
    c = F.col(c) if isinstance(c, str) else c
    sx, sy = point(c, strict=True)
    tx, ty = point(c, strict=False)
    strict_ok = c.rlike(STRICT_POINT) & sx.isNotNull() & sy.isNotNull()
    return (
        F.when(c.isNull(), "missing")
        .when(strict_ok, "strict")
        .when(tx.isNotNull(), "tolerant")
        .otherwise("unparsed")
    )
