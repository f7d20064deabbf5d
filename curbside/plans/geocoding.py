"""Geocoding jobs: cache coverage and misses, incremental refresh, map publishing.

The address points stand in for the external geocoder: a raw triple resolves
to the coordinates of the lowest-id usable address point with the same v7
street, digits house and borough keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.borough import county_to_borough
from curbside.functions.geocode import geocode_query, lookup_wanted
from curbside.functions.geometry import metres_between
from curbside.operators import enrich as geo
from curbside.operators.joins import broadcast_if_small
from curbside.plans.linkage import address_rows, addresses_table, gold_frame, overwrite, tickets_table
from curbside.schemas import ADDRESS_TRIPLE, CACHE_SCHEMA, TICKET_FIELDS
from curbside.session import new_output
from curbside.sources.current import CurrentTable, current_path
from curbside.sources.messages import decode_json, decoded_ok
from curbside.sources.tables import publish_documents, read_named, read_or_empty, table_path


def cache_table(spark: SparkSession, root: str) -> DataFrame:
    """The persistent geocode cache of the warehouse; empty before the first run."""
    return read_or_empty(spark, table_path(root, "geo_cache"), CACHE_SCHEMA)


def resolver(spark: SparkSession, root: str) -> DataFrame:
    """The table resolver built from the warehouse's address points."""
    return geo.table_resolver(addresses_table(spark, root))


def cache_rows(spark: SparkSession, root: str) -> int:
    """Row count of the cache: an upper bound for every table derived from it."""
    return cache_table(spark, root).count()


def geocode_cache_misses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw ticket addresses the cache does not hold yet: the geocoder's work list."""
    return geo.cache_misses(tickets_table(spark, root), cache_table(spark, root), cache_rows(spark, root))


def enrich_with_cache(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket row with the cached coordinates of its raw address (NULL when the cache has none)."""
    return geo.enrich(tickets_table(spark, root), cache_table(spark, root), cache_rows(spark, root))


def geocode_cache_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows whose address the cache locates, knows as a miss, or lacks."""
    return geo.coverage(tickets_table(spark, root), cache_table(spark, root), cache_rows(spark, root))


def approx_geocode_workload(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per borough, a sketch estimate of distinct uncached triples left to resolve.

    Uncached rows are found with an anti join against the cache; their
    distinct triples are counted with HyperLogLog++ per borough, so no
    shuffle of the triples themselves is needed.
    """
    tickets = tickets_table(spark, root)
    known = geo.broadcast_if_small(geo.distinct_triples(cache_table(spark, root)), bound=cache_rows(spark, root))
    uncached = tickets.join(known, geo.null_safe_on(tickets, known), "left_anti")
    marker = F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0000")) for c in ADDRESS_TRIPLE])
    return uncached.groupBy(county_to_borough("violation_county", "v7").alias("boro_norm")).agg(
        F.approx_count_distinct(marker, rsd).cast("double").alias("approx_addresses")
    )


def geocode_query_strings(spark: SparkSession, root: str) -> DataFrame:
    """Geocoder query text of every distinct raw address in the console, cached and raw styles."""
    triples = geo.distinct_triples(tickets_table(spark, root))
    return triples.select(
        *ADDRESS_TRIPLE,
        *[geocode_query("house_number", "street_name", "violation_county", s).alias(f"query_{s}") for s in ("console", "cached", "raw")],
    )


def geocode_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw ticket triple resolved once."""
    triples = geo.distinct_triples(tickets_table(spark, root))
    return geo.resolve(triples, resolver(spark, root), address_rows(spark, root))


def geocode_message_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Address fields of every decodable message, resolved once per distinct triple.

    The distinct triples are resolved into a staged table first, so a retried
    or recomputed task never asks the resolver again; the table is then
    joined back to every message.
    """
    messages = read_named(spark, root, "summons_messages")
    decoded = decoded_ok(decode_json(messages, ADDRESS_TRIPLE, [], id_field=None, keep=[])).select(*ADDRESS_TRIPLE)
    located = geo.geocode(
        decoded, resolver(spark, root), staging=new_output(spark, "resolved"), resolver_rows=address_rows(spark, root)
    )
    return located.select(*ADDRESS_TRIPLE, F.col("coords.lat").alias("lat"), F.col("coords.lon").alias("lon"))


def placement_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Distance in metres between matched tickets and the cached position of the same address."""
    keys = ["house_number", "street_name", "violation_county"]
    position = F.struct(F.col("coords.lat").alias("lat"), F.col("coords.lon").alias("lon"))
    known = cache_table(spark, root).where("coords.lat IS NOT NULL AND coords.lon IS NOT NULL")
    known = broadcast_if_small(known.groupBy(*keys).agg(F.min(position).alias("cached")))
    gold = gold_frame(spark, root).where(F.col("match_type") != "NONE")
    same = [gold[c].eqNullSafe(known[c]) for c in keys]
    pairs = gold.join(known, same).select("match_type", "boro_norm", "latitude", "longitude", "cached")
    metres = metres_between(F.col("latitude"), F.col("longitude"), F.col("cached.lat"), F.col("cached.lon"))
    return pairs.withColumn("metres", metres).groupBy("match_type", "boro_norm").agg(
        F.count(F.lit(1)).alias("compared"), F.avg("metres").alias("mean_m"),
        F.median("metres").alias("median_m"), F.max("metres").alias("max_m"))


def refresh_geocode_cache(spark: SparkSession, root: str) -> DataFrame:
    """The cache with a row for every ticket address: the given rows and the newly resolved ones.

    Only the new rows are written, to the work folder; the given table stays as it is.
    """
    cache = cache_table(spark, root)
    new_rows = geo.resolve_missing(
        tickets_table(spark, root), cache, resolver(spark, root), new_output(spark, "geocoded"), address_rows(spark, root)
    )
    return cache.unionByName(new_rows)


def geocode_by_service(spark: SparkSession, root: str, lookup: Callable[[str], tuple | None]) -> DataFrame:
    """Ask a service for every ticket address that the cache lacks, and tell how each lookup ended.

    ``lookup`` gets the query text and returns (lat, lon) or None, or raises. Addresses are asked in portions and
    the answers are kept, so only failed lookups and those cut off by a stop are asked again by the next run.
    ``status`` is 'no_address' (not asked), 'found', 'not_found' or 'error'. The cache with all answers
    but errors becomes the current version of ``geo_cache_answered``.
    """
    query = geocode_query("house_number", "street_name", "violation_county", "cached")
    answers = CurrentTable(spark, current_path(spark, root, "geocode_answers"), key=tuple(ADDRESS_TRIPLE))
    asked = geo.ask_in_portions(geocode_cache_misses(spark, root).withColumn("query", query), lookup, ["query"], answers)
    status = (
        F.when(~lookup_wanted(F.col("house_number"), F.col("street_name")), "no_address")
        .when(F.col("error").isNotNull(), "error")
        .when(F.col("coords").isNull(), "not_found")
        .otherwise("found")
    )
    results = asked.select(*ADDRESS_TRIPLE, status.alias("status"), "coords")
    stored = new_output(spark, "lookups")
    results.write.parquet(stored)
    results = spark.read.schema(results.schema).parquet(stored)
    overwrite(spark, root, cache_table(spark, root).unionByName(answered(results)), "geo_cache_answered")
    return results


def answered(results: DataFrame) -> DataFrame:
    """Cache rows of :func:`geocode_by_service`: all but the failed lookups, which the next run repeats."""
    return results.where("status <> 'error'").select(*ADDRESS_TRIPLE, "coords")


def publish_map_documents(spark: SparkSession, root: str, target: str | dict | None = None) -> DataFrame:
    """Refresh the cache, attach coordinates, keep located rows and publish them."""
    cache = refresh_geocode_cache(spark, root)
    documents = geo.with_location(geo.enrich(tickets_table(spark, root), cache, cache.count()))
    return publish_stored(documents, target or current_path(spark, root, "map_documents"))


def publish_stored(documents: DataFrame, target: str | dict) -> DataFrame:
    """Store the documents once, publish them from there and return them."""
    spark = documents.sparkSession
    stored = new_output(spark, "located")
    documents.write.parquet(stored)
    documents = spark.read.schema(documents.schema).parquet(stored)
    publish_documents(documents, target)
    return documents


def publish_map_uncached(spark: SparkSession, root: str, target: str | dict | None = None) -> DataFrame:
    """Resolve each distinct triple once at run time, attach locations and publish."""
    tickets = tickets_table(spark, root)
    located = geo.geocode(
        tickets, resolver(spark, root), staging=new_output(spark, "resolved"), resolver_rows=address_rows(spark, root)
    )
    documents = geo.with_location(located).select(*TICKET_FIELDS, "location")
    return publish_stored(documents, target or current_path(spark, root, "map_documents_uncached"))
