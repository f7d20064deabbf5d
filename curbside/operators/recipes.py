"""Exact-match recipes: which keys a ticket and an address point must share.

A recipe names a house profile, a street profile and whether the borough
takes part (by a county profile on tickets and the borough code on
addresses). ``v7`` is the cascade's exact tier; the others are earlier,
simpler key sets kept for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.borough import borough_of_code, county_to_borough
from curbside.functions.house import house_key
from curbside.functions.street import street_key
from curbside.operators.joins import broadcast_if_small

# recipe: (house profile, street profile, county profile or None, NULL keys become '')
RECIPES = {
    "basic": ("basic", "basic", "v7", False),
    "compact": ("compact", "compact", None, True),
    "stopword": ("first", "stopword", None, False),
    "v6": ("digits", "v6", "v6", False),
    "v7": ("digits", "v7", "v7", False),
}


def recipe_columns(recipe: str) -> list[str]:
    return ["_h", "_s"] + (["_b"] if RECIPES[recipe][2] else [])


def ticket_recipe_keys(tickets: DataFrame, recipe: str) -> DataFrame:
    """``tickets`` with the recipe's keys _h, _s (and _b) added."""
    house, street, county, fill = RECIPES[recipe]
    src = tickets.fillna({"house_number": "", "street_name": ""}) if fill else tickets
    keys = {"_h": house_key("house_number", house), "_s": street_key("street_name", street)}
    if county:
        keys["_b"] = county_to_borough("violation_county", county)
    return src.withColumns(keys)


def address_recipe_keys(dimension: DataFrame, recipe: str) -> DataFrame:
    """Keys _h, _s (and _b) plus coordinates of an address dimension."""
    house, street, county, fill = RECIPES[recipe]
    src = dimension.fillna({"house_number": "", "street_name": ""}) if fill else dimension
    cols = [house_key("house_number", house).alias("_h"), street_key("street_name", street).alias("_s")]
    if county:
        cols.append(borough_of_code(F.col("borough_code").cast("string")).alias("_b"))
    return src.select(*cols, "longitude", "latitude")


def match_exact(tickets: DataFrame, dimension: DataFrame, recipe: str = "v7", how: str = "left") -> DataFrame:
    """Join tickets to address points on the recipe's keys, one row per matching point.

    A key with several points repeats the ticket (fan-out); plain equality,
    so NULL keys match nothing. ``how`` is ``left`` (unmatched tickets kept
    with NULL coordinates) or ``inner``. Ticket columns come first, then the
    address longitude and latitude.
    """
    keyed = ticket_recipe_keys(tickets, recipe)
    keys = recipe_columns(recipe)
    addr = broadcast_if_small(address_recipe_keys(dimension, recipe).select(
        *[F.col(k).alias(f"_a{k}") for k in keys], "longitude", "latitude"
    ))
    cond = None
    for k in keys:
        part = keyed[k] == addr[f"_a{k}"]
        cond = part if cond is None else cond & part
    joined = keyed.join(addr, cond, how)
    return joined.select(*tickets.columns, addr["longitude"], addr["latitude"])
