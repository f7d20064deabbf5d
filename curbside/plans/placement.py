"""Jobs that put more tickets on the map than the match cascade alone.

Every job takes a session and the warehouse folder that holds the ``parking_tickets``,
``address_points`` and ``geo_cache`` tables.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.geometry import EARTH_RADIUS_M
from curbside.functions.street import INTERSECTION, street_key
from curbside.operators import link
from curbside.operators.aliases import suggest_names
from curbside.operators.enrich import KEYS, best_cache_rows, distinct_triples, null_safe_on, triple_keys
from curbside.operators.joins import broadcast_if_small
from curbside.operators.reports import officer
from curbside.operators.silver import eligible_addresses
from curbside.plans.geocoding import cache_rows, cache_table, publish_stored
from curbside.plans.linkage import address_rows, gold_frame, overwrite, silver_addresses_frame, silver_tickets_frame, tickets_table
from curbside.schemas import ADDRESS_TRIPLE, MATCH_COLUMNS, TICKET_FIELDS
from curbside.session import new_output, ship_library
from curbside.sources.current import current_path

STREET = ["boro_norm", "st_name_norm"]


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the work folder and read back, so that later steps share it."""
    path = new_output(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def corrected_streets(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    """The official street behind each misspelled one in ``keys`` (boro_norm, st_name_norm; repeats allowed)."""
    known = eligible_addresses(silver_addresses_frame(spark, root)).select(
        F.col("boro_name").alias("boro_norm"), F.col("st_name").alias("st_name_norm")).distinct()
    known = stored(spark, known, "known_streets")
    wanted = keys.select(*STREET).where("st_name_norm <> '' AND boro_norm <> 'UNKNOWN'").distinct()
    return suggest_names(wanted.join(known, STREET, "left_anti"), known, *STREET)


def suggest_street_aliases(spark: SparkSession, root: str) -> DataFrame:
    """The official street name behind each misspelled one, and how many tickets it would place."""
    tickets = silver_tickets_frame(spark, root).groupBy(*STREET, "h_num_norm").agg(F.count(F.lit(1)).alias("tickets"))
    tickets = stored(spark, tickets, "ticket_keys")
    aliases = broadcast_if_small(stored(spark, corrected_streets(spark, root, tickets), "street_aliases"))
    renamed = tickets.join(aliases, STREET).withColumnsRenamed({"st_name_norm": "written", "suggested_name": "st_name_norm"})
    placed = link.match_cascade(renamed, silver_addresses_frame(spark, root), address_rows=address_rows(spark, root))
    return placed.groupBy("boro_norm", F.col("written").alias("st_name_norm"), F.col("st_name_norm").alias("suggested_name"), "edits").agg(
        F.sum("tickets").alias("tickets"),
        F.sum(F.when(F.col("match_type") == "NONE", 0).otherwise(F.col("tickets"))).cast("bigint").alias("placeable"))


def best_ticket_locations(spark: SparkSession, root: str, target: str | dict | None = None) -> DataFrame:
    """Every officer ticket that any source can place, as published map documents.

    ``placed_by`` names the first source that knows the address: the cascade (EXACT or FUZZY), the cascade
    with the street name CORRECTED, then the geocode CACHE. Each source is only asked for what the ones before left.
    """
    gold = gold_frame(spark, root).where(officer()).select(*TICKET_FIELDS, *STREET, "h_num_norm", *MATCH_COLUMNS)
    gold = stored(spark, gold, "officer_gold")
    open_ = F.col("match_type") == "NONE"
    aliases = broadcast_if_small(stored(spark, corrected_streets(spark, root, gold.where(open_)), "street_aliases"))
    aliases = aliases.select(F.col("boro_norm").alias("_boro"), F.col("st_name_norm").alias("_written"), F.col("suggested_name").alias("_street"))
    named = gold.join(aliases, open_ & (F.col("boro_norm") == F.col("_boro")) & (F.col("st_name_norm") == F.col("_written")), "left")

    houses = link.served_houses(silver_addresses_frame(spark, root))
    houses = broadcast_if_small(houses, bound=5 * address_rows(spark, root))
    corrected = named.join(
        houses,
        (F.col("_street") == houses["st_name"]) & (F.col("_boro") == houses["boro_name"]) & (F.col("h_num_norm") == houses["served"]),
        "left")

    cache = cache_table(spark, root).where("coords.lat IS NOT NULL AND coords.lon IS NOT NULL")
    cache = broadcast_if_small(best_cache_rows(cache), bound=cache_rows(spark, root))
    cache = cache.select(*[F.col(c).alias(f"_c_{c}") for c in ADDRESS_TRIPLE], F.col("coords").alias("_cached"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in ADDRESS_TRIPLE])
    asked = corrected.join(cache, same & open_ & F.col("best").isNull(), "left")

    place = lambda lat, lon: F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    location = F.when(~open_, place("latitude", "longitude")).when(
        F.col("best").isNotNull(), place("best.latitude", "best.longitude")).otherwise(F.col("_cached"))
    source = F.when(~open_, F.col("match_type")).when(F.col("best").isNotNull(), "CORRECTED").otherwise("CACHE")
    documents = asked.select(*TICKET_FIELDS, location.alias("location"), source.alias("placed_by")).where("location IS NOT NULL")
    return publish_stored(documents, target or current_path(spark, root, "best_map_documents"))


def nearest_corner(lon: np.ndarray, lat: np.ndarray, cross_lon: np.ndarray, cross_lat: np.ndarray) -> tuple[float, float, float]:
    """The position of the first street nearest to any of the second, and their distance in metres.

    Ties go to the lower longitude, then latitude. Distances are taken a block at a time.
    """
    order = np.lexsort((lat, lon))
    best = (np.inf, 0)
    y, to_y = np.radians(lat[order]), np.radians(cross_lat)
    block = max(1, 1_000_000 // len(cross_lat))
    for lo in range(0, len(order), block):
        part = slice(lo, lo + block)
        half = np.sin((to_y - y[part, None]) / 2) ** 2 + np.cos(y[part, None]) * np.cos(to_y) * np.sin(
            np.radians(cross_lon - lon[order[part], None]) / 2) ** 2
        near = half.min(axis=1)
        best = min(best, (near.min(), lo + int(near.argmin())))
    at = order[best[1]]
    return float(lon[at]), float(lat[at]), 2 * EARTH_RADIUS_M * float(np.arcsin(np.sqrt(min(best[0], 1.0))))


def place_corners(corners: DataFrame, addresses: DataFrame) -> DataFrame:
    """(boro_norm, main_street, cross_street) of ``corners`` with the main street's address nearest to the other.

    Adds longitude, latitude and corner_m, the distance between the two; corners with an unknown street are left out.
    A street's positions travel as one array, so each pair of streets is one row however many addresses they have.
    """
    streets = eligible_addresses(addresses).groupBy("boro_name", "st_name").agg(
        F.collect_set(F.struct("longitude", "latitude")).alias("places"))
    side = lambda name: streets.select(F.col("boro_name").alias("boro_norm"), F.col("st_name").alias(f"{name}_street"),
                                       F.col("places.longitude").alias(f"{name}_lon"), F.col("places.latitude").alias(f"{name}_lat"))
    both = corners.join(side("main"), ["boro_norm", "main_street"]).join(side("cross"), ["boro_norm", "cross_street"])

    @F.pandas_udf("longitude double, latitude double, corner_m double")
    def place(lon: pd.Series, lat: pd.Series, cross_lon: pd.Series, cross_lat: pd.Series) -> pd.DataFrame:
        found = [nearest_corner(*arrays) for arrays in zip(lon, lat, cross_lon, cross_lat)]
        return pd.DataFrame(found, columns=["longitude", "latitude", "corner_m"])

    placed = both.withColumn("place", place("main_lon", "main_lat", "cross_lon", "cross_lat"))
    return placed.select("boro_norm", "main_street", "cross_street", "place.*")


def place_corner_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets without a usable house whose street text names a corner, at the main street's address nearest to it."""
    ship_library(spark)
    gold = gold_frame(spark, root).where(F.col("match_type") == "NONE")
    after = F.get(F.split(F.upper(F.trim("street_name")), INTERSECTION, 2), F.lit(1))
    tickets = gold.where(after.isNotNull()).select(
        "summons_number", "street_name", "boro_norm", "issuer_type", F.col("st_name_norm").alias("main_street"), after.alias("after"))
    tickets = stored(spark, tickets, "corner_tickets")
    names = stored(spark, tickets.select("after").distinct().withColumn("cross_street", street_key("after")), "cross_streets")
    tickets = tickets.join(broadcast_if_small(names), "after").where("main_street <> cross_street")
    corners = tickets.select("boro_norm", "main_street", "cross_street").distinct()
    places = broadcast_if_small(stored(spark, place_corners(corners, silver_addresses_frame(spark, root)), "corners"))
    return tickets.join(places, ["boro_norm", "main_street", "cross_street"]).select(
        "summons_number", "street_name", "boro_norm", "issuer_type", "main_street", "cross_street", "longitude", "latitude", "corner_m")


def shared_positions(triples: DataFrame, cache: DataFrame) -> DataFrame:
    """The addresses in ``triples`` without a cached position, with that of another spelling of the same address.

    Spellings are the same if their street and house keys and their borough are, none of them empty or unknown.
    Of several positions, the one with the smallest lat, then lon, is taken.
    """
    located = cache.where("coords.lat IS NOT NULL AND coords.lon IS NOT NULL")
    keyed = lambda df: df.select("*", *triple_keys()).where("_st <> '' AND _h <> '' AND _b <> 'UNKNOWN'")
    known = keyed(located).groupBy(*KEYS).agg(F.min(F.struct("coords.lat", "coords.lon")).alias("coords"))
    own = broadcast_if_small(distinct_triples(located))
    open_ = triples.join(own, null_safe_on(triples, own), "left_anti")
    return keyed(open_).join(broadcast_if_small(known), KEYS).select(*ADDRESS_TRIPLE, "coords")


def share_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Cache rows that pass known positions on to other spellings on tickets; the new cache table holds them too."""
    cache = cache_table(spark, root)
    rows = stored(spark, shared_positions(distinct_triples(tickets_table(spark, root)), cache), "shared_positions")
    overwrite(spark, root, cache.unionByName(rows), "geo_cache_shared")
    return rows
