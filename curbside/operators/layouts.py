"""Address-point layouts and the canonical address dimension.

Address points arrive in several layouts (a portal export with WKT, a CSV
export with spaced headers, a flat CSV with separate coordinates, records
decoded from point files). :func:`address_dimension` turns any of them into
one layout: address_id (when present), house_number, street_name,
borough_code, longitude, latitude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.borough import BOROUGHS
from curbside.functions.geometry import point

# Source column names per layout.
LAYOUTS = {
    "portal": {"id": "address_id", "house": "house_number", "street": "full_street_name",
               "code": "boroughcode", "geom": "the_geom"},
    "export": {"house": "House Number", "street": "Street Name", "code": "Borough Code", "geom": "the_geom"},
    "flat": {"house": "HOUSE_NUMBER", "street": "STREET_NAME", "name": "BOROUGH", "lat": "LATITUDE", "lon": "LONGITUDE"},
    "points": {"id": "address_id", "house": "h_no", "street": "st_name", "lat": "lat", "lon": "lon"},
}


def borough_code_of_name(name) -> F.Column:
    """1-5 for the five borough names (trimmed, any case), else NULL."""
    text = F.upper(F.trim(name))
    out = None
    for i, borough in enumerate(BOROUGHS, start=1):
        out = F.when(text == borough, i) if out is None else out.when(text == borough, i)
    return out


def address_dimension(addresses: DataFrame, layout: str = "portal", strict: bool = False) -> DataFrame:
    """The canonical address dimension of ``addresses`` given in ``layout``.

    WKT coordinates use the tolerant form unless ``strict``; separate
    coordinate columns are read as doubles (NULL when unreadable). The
    borough code is read as a whole number, or derived from a borough name.
    """
    cols = LAYOUTS[layout]
    if "geom" in cols:
        lon, lat = point(F.col(f"`{cols['geom']}`"), strict=strict)
    else:
        lon = F.col(f"`{cols['lon']}`").try_cast("double")
        lat = F.col(f"`{cols['lat']}`").try_cast("double")
    if "code" in cols:
        code = F.col(f"`{cols['code']}`").try_cast("int")
    elif "name" in cols:
        code = borough_code_of_name(F.col(f"`{cols['name']}`"))
    else:
        code = F.lit(None).cast("int")
    selected = [F.col(f"`{cols['id']}`").alias("address_id")] if "id" in cols else []
    return addresses.select(
        *selected,
        F.col(f"`{cols['house']}`").cast("string").alias("house_number"),
        F.col(f"`{cols['street']}`").cast("string").alias("street_name"),
        code.alias("borough_code"),
        lon.alias("longitude"),
        lat.alias("latitude"),
    )
