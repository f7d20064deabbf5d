"""Jobs that keep the city's address list current and bring the map in line with it.

Every job takes a session and the warehouse folder that holds the ``address_points``,
``address_shapes`` and ``parking_tickets`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.geometry import metres_between, point
from curbside.operators import link
from curbside.operators.joins import broadcast_if_small
from curbside.operators.reports import officer
from curbside.operators.silver import prepare_addresses, prepare_tickets
from curbside.plans.linkage import addresses_table, overwrite, silver_addresses_frame, tickets_table
from curbside.schemas import TICKET_FIELDS
from curbside.session import new_output
from curbside.sources.current import CurrentTable, current_path
from curbside.sources.tables import publish_documents, read_csv, read_named

# The city's address list as its CSV files hold it. Codes and house numbers are text: '71-05' is no date.
ADDRESS_LIST = (
    "address_id bigint, house_number string, full_street_name string, boroughcode string, street_code string, "
    "the_geom string, created timestamp, modified timestamp")


def land_address_list(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Land the address CSV files in ``source`` as the current version of the table at ``path``; returns it."""
    return CurrentTable(spark, path).replace(read_csv(spark, source, ADDRESS_LIST))


def combine_addresses(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """One row per address_id of the address list ``points`` and the point-file records ``shapes``.

    House number, street and position each come from the id's newest record that has one: latest
    modified, then created, then the address list first, then the smallest lon, lat, house
    number and street with NULL last. Codes come from the address list alone.
    """
    lon, lat = point(F.col("the_geom"), strict=False)
    listed = points.select(
        "address_id", F.col("house_number").alias("house"), F.col("full_street_name").alias("street"), "boroughcode", "street_code",
        lon.alias("lon"), lat.alias("lat"), "created", "modified", F.lit(0).alias("source"))
    text = F.lit(None).cast("string")
    decoded = shapes.select(
        "address_id", F.col("h_no").alias("house"), F.col("st_name").alias("street"), text.alias("boroughcode"), text.alias("street_code"),
        "lon", "lat", "created", "modified", F.lit(1).alias("source"))
    newest = lambda c: F.coalesce(-F.unix_micros(c), F.lit((1 << 63) - 1))
    last = [part for c in ("lon", "lat", "house", "street") for part in (F.col(c).isNull(), F.col(c))]
    age = F.struct(newest(F.col("modified")), newest(F.col("created")), "source", *last)
    first = lambda value, given: F.min_by(value, F.when(given, age))
    located = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    rows = listed.unionByName(decoded).groupBy("address_id").agg(
        first(F.col("house"), F.col("house").isNotNull()).alias("house_number"),
        first(F.col("street"), F.col("street").isNotNull()).alias("street_name"),
        first(F.col("boroughcode"), F.col("source") == 0).alias("boroughcode"),
        first(F.col("street_code"), F.col("source") == 0).alias("street_code"),
        first(F.struct("lon", "lat"), located).alias("position"),
        first(F.col("modified"), F.lit(True)).alias("modified"))
    return rows.select(
        "address_id", "house_number", "street_name", "boroughcode", "street_code",
        F.col("position.lon").alias("longitude"), F.col("position.lat").alias("latitude"), "modified")


def current_address_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest that the address list and the point files say about each address; overwrites the address table."""
    rows = combine_addresses(addresses_table(spark, root), read_named(spark, root, "address_shapes"))
    return overwrite(spark, root, rows, "current_addresses")


HOUSE = ["st_name", "boro_name", "served"]


def changed_places(before: DataFrame, after: DataFrame, metres: float = 1.0) -> DataFrame:
    """House keys that two silver address tables place differently.

    Columns: st_name, boro_name, served (house key), old and new (the address that serves it, NULL if none) and
    change: 'added', 'removed' or 'moved' by more than ``metres``. The cascade places a ticket by its keys
    alone, so no ticket needs to be looked at to find out what changes.
    """
    old = link.served_houses(before).withColumnRenamed("best", "old")
    new = link.served_houses(after).withColumnRenamed("best", "new")
    both = old.join(new, HOUSE, "full_outer")
    gap = metres_between(F.col("old.latitude"), F.col("old.longitude"), F.col("new.latitude"), F.col("new.longitude"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(gap > metres, "moved")
    return both.withColumn("change", change).where("change IS NOT NULL")


def update_map_addresses(spark: SparkSession, root: str, target: str | dict | None = None) -> DataFrame:
    """The officer tickets that appear, move or vanish with the current address table; changes only their documents."""
    before = silver_addresses_frame(spark, root)
    after = prepare_addresses(current_address_table(spark, root), street="street_name", position=("longitude", "latitude"))
    path = new_output(spark, "changed_places")
    changed_places(before, after).write.parquet(path)
    places = broadcast_if_small(spark.read.parquet(path))
    tickets = prepare_tickets(tickets_table(spark, root)).where(officer())
    on = lambda houses: (
        (F.col("st_name_norm") == houses["st_name"]) & (F.col("boro_norm") == houses["boro_name"]) & (F.col("h_num_norm") == houses["served"]))
    path = new_output(spark, "changed_tickets")
    tickets.join(places, on(places)).select(*TICKET_FIELDS, "change", "old", "new").write.parquet(path)
    changed = spark.read.parquet(path)

    # A document stays while any row of its ticket is still placed.
    gone = changed.where("change = 'removed'").select("summons_number").distinct()
    rows = tickets.join(broadcast_if_small(gone), "summons_number", "left_semi")
    houses = link.served_houses(after)
    placed = rows.join(houses, on(houses)).select("summons_number").distinct()
    location = F.struct(F.col("new.latitude").alias("lat"), F.col("new.longitude").alias("lon")).alias("location")
    publish_documents(
        changed.where("change <> 'removed'").select(*TICKET_FIELDS, location),
        target or current_path(spark, root, "address_map_documents"), removed=gone.join(placed, "summons_number", "left_anti"))
    return changed.select(
        "summons_number", "change", F.col("old.longitude").alias("old_longitude"), F.col("old.latitude").alias("old_latitude"),
        F.col("new.longitude").alias("longitude"), F.col("new.latitude").alias("latitude"))
