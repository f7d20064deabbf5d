"""Geocoder query text: '{house} {street}, {area}, {city}'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Area names per county code, per query style (exact, case-sensitive codes).
CONSOLE_AREAS = {"K": "Brooklyn", "M": "Manhattan", "Q": "Queens", "B": "Bronx", "R": "Staten Island"}
CACHED_AREAS = {"K": "Brooklyn", "M": "Manhattan", "Q": "Queens", "BX": "Bronx", "R": "Staten Island"}
STYLES = {
    "console": (CONSOLE_AREAS, "New York City"),
    "cached": (CACHED_AREAS, "NYC"),
    "raw": (None, "NYC"),
}


def lookup_wanted(house: Column, street: Column) -> Column:
    """A geocoder lookup needs a house and a street that are neither NULL nor empty."""
    return house.isNotNull() & street.isNotNull() & (house != "") & (street != "")


def geocode_query(house: Column | str, street: Column | str, county: Column | str, style: str = "cached") -> Column:
    """Query text in ``style``; NULL when house or street is NULL or empty."""
    house, street, county = (F.col(x) if isinstance(x, str) else x for x in (house, street, county))
    areas, city = STYLES[style]
    if areas is None:
        area = F.coalesce(county, F.lit("None"))
    else:
        area = F.lit("NY")
        for code, name in reversed(list(areas.items())):
            area = F.when(county == code, name).otherwise(area)
    text = F.concat(house, F.lit(" "), street, F.lit(", "), area, F.lit(", " + city))
    return F.when(lookup_wanted(house, street), text)
