"""Geocoding through a persistent cache.

A *resolver* turns a raw address triple (house, street, county) into
``coords struct<lat, lon>`` or NULL. Two kinds exist:

* a table resolver (:func:`table_resolver`): a DataFrame keyed by the
  normalized keys, applied with a join;
* a function resolver: a Python callable for an external service, applied
  with ``mapInPandas`` to distinct triples only, so each address is looked up
  once per run. Task retries may call it again, so it must be idempotent.

Triples compare null-safely throughout: NULL equals NULL.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from curbside.functions.borough import borough_of_code, county_to_borough
from curbside.functions.geocode import lookup_wanted
from curbside.functions.geometry import point
from curbside.functions.house import house_key
from curbside.functions.street import street_key
from curbside.operators.joins import broadcast_if_small
from curbside.schemas import ADDRESS_TRIPLE, CACHE_SCHEMA
from curbside.session import new_output, ship_library
from curbside.sources.current import CurrentTable
from curbside.sources.tables import read_or_empty

KEYS = ["_st", "_h", "_b"]


def triple_keys() -> list[Column]:
    """v7 street key, digits house key and v7 borough of a raw triple."""
    return [
        street_key(F.col("street_name"), "v7").alias("_st"),
        house_key(F.col("house_number"), "digits").alias("_h"),
        county_to_borough(F.col("violation_county"), "v7").alias("_b"),
    ]


def table_resolver(addresses: DataFrame) -> DataFrame:
    """Normalized keys -> coords of the lowest address_id among usable address points.

    Usable: non-empty street and house keys, borough code 1-5, strict WKT
    coordinates.
    """
    lon, lat = point(F.col("the_geom"), strict=True)
    usable = addresses.select(
        street_key(F.col("full_street_name"), "v7").alias("_st"),
        house_key(F.col("house_number"), "digits").alias("_h"),
        borough_of_code(F.col("boroughcode")).alias("_b"),
        F.col("address_id"), lon.alias("lon"), lat.alias("lat"),
    ).where(
        (F.col("_st") != "") & (F.col("_h") != "") & F.col("_b").isNotNull()
        & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )
    best = usable.groupBy(*KEYS).agg(F.min(F.struct("address_id", "lat", "lon")).alias("_best"))
    return best.select(*KEYS, F.struct(F.col("_best.lat").alias("lat"), F.col("_best.lon").alias("lon")).alias("coords"))


def distinct_triples(df: DataFrame) -> DataFrame:
    return df.select(*ADDRESS_TRIPLE).distinct()


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str] = ADDRESS_TRIPLE) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def resolve_with_table(triples: DataFrame, resolver: DataFrame, bound: int | None = None) -> DataFrame:
    """Each triple with ``coords`` from a table resolver; NULL on a miss or without house or street.

    ``bound`` is a known upper limit on the resolver's rows (for example the
    address table's row count), which spares counting it before broadcasting.
    """
    keyed = triples.select("*", *triple_keys())
    lookup = broadcast_if_small(resolver, bound=bound)
    joined = keyed.join(lookup, KEYS, "left")
    wanted = lookup_wanted(F.col("house_number"), F.col("street_name"))
    return joined.select(*triples.columns, F.when(wanted, F.col("coords")).alias("coords"))


def resolve_with_function(triples: DataFrame, resolve: Callable[..., tuple | None], given: list[str] = ADDRESS_TRIPLE) -> DataFrame:
    """Each triple with ``coords`` from a Python resolver, called batch-wise on executors.

    ``resolve`` gets the columns ``given`` and returns ``(lat, lon)`` or None; it is
    not called for a triple without house or street. An exception leaves
    ``coords`` NULL and its text in ``error``, so that callers can try again later.
    """
    schema = StructType([*triples.schema.fields, CACHE_SCHEMA["coords"], StructField("error", StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out, errors = [], []
            for house, street, *values in zip(pdf["house_number"], pdf["street_name"], *(pdf[c] for c in given)):
                hit = error = None
                if house and street:
                    try:
                        found = resolve(*values)
                        hit = {"lat": float(found[0]), "lon": float(found[1])} if found else None
                    except Exception as err:
                        error = f"{type(err).__name__}: {err}"
                out.append(hit)
                errors.append(error)
            yield pdf.assign(coords=out, error=errors)

    return triples.mapInPandas(run, schema)


def ask_in_portions(
    triples: DataFrame, resolve: Callable[..., tuple | None], given: list[str], answers: CurrentTable,
    portion_rows: int = 10_000, parallel: int = 8, portion_seconds: float = 60,
) -> DataFrame:
    """Each triple with ``coords`` and ``error`` from a slow service, asked in portions that are kept one by one.

    ``answers``, a table keyed by the triple, keeps what the service said. Triples it answered before are not asked
    again, failed ones are. After a stop, at most the open portion is repeated. ``parallel`` tasks ask at a time.
    A portion has about ``portion_rows`` triples, or as many more as the service lately answered in ``portion_seconds``:
    keeping a portion takes a few seconds, which a fast service would otherwise spend on every few rows.
    """
    spark = triples.sparkSession
    ship_library(spark)
    stored = new_output(spark, "wanted_lookups")
    triples.write.parquet(stored)
    open_ = triples = spark.read.schema(triples.schema).parquet(stored)
    if answers.exists():
        known = answers.read().where("error IS NULL").select(*ADDRESS_TRIPLE)
        open_ = triples.join(broadcast_if_small(known), null_safe_on(triples, known), "left_anti")
    path = new_output(spark, "open_lookups")
    shares = 1 + open_.count() // portion_rows
    # Each share is written by one task, so that there is one file for each and not one for each task.
    shared = open_.withColumn("share", F.pmod(F.xxhash64(*ADDRESS_TRIPLE), F.lit(shares))).repartition("share")
    shared.write.partitionBy("share").parquet(path)
    waiting = spark.read.schema(StructType([*open_.schema.fields, StructField("share", LongType())])).parquet(path)
    start, size = 0, 1
    while start < shares:
        began = time.monotonic()
        portion = waiting.where(F.col("share").between(start, start + size - 1)).drop("share").repartition(parallel)
        answers.change(resolve_with_function(portion, resolve, given))
        start += size
        size = max(1, int(size * min(4, portion_seconds / (time.monotonic() - began))))
    found = answers.read().select(*ADDRESS_TRIPLE, "coords", "error")
    return found.join(triples, null_safe_on(found, triples), "left_semi")


def resolve(triples: DataFrame, resolver: DataFrame | Callable, bound: int | None = None) -> DataFrame:
    if isinstance(resolver, DataFrame):
        return resolve_with_table(triples, resolver, bound)
    ship_library(triples.sparkSession)
    return resolve_with_function(triples, resolver)


def cache_misses(df: DataFrame, cache: DataFrame, cache_rows: int | None = None) -> DataFrame:
    """Distinct raw triples of ``df`` that no cache row carries, whatever its coords."""
    triples = distinct_triples(df)
    known = broadcast_if_small(distinct_triples(cache), bound=cache_rows)
    return triples.join(known, null_safe_on(triples, known), "left_anti")


def best_cache_rows(cache: DataFrame) -> DataFrame:
    """One row per cached triple: the non-NULL coords with the smallest lat, then lon.

    ``cached`` is true for every triple the cache carries; ``coords`` is NULL
    when it holds only NULL coords for the triple.
    """
    located = F.when(F.col("coords").isNotNull(), F.struct(F.col("coords.lat").alias("lat"), F.col("coords.lon").alias("lon")))
    return cache.groupBy(*ADDRESS_TRIPLE).agg(F.min(located).alias("coords")).withColumn("cached", F.lit(True))


def enrich(df: DataFrame, cache: DataFrame, cache_rows: int | None = None) -> DataFrame:
    """Every row of ``df`` with ``coords`` from the cache; NULL when the cache has none.

    ``cache_rows``, the cache's row count when known, bounds the broadcast side.
    """
    best = broadcast_if_small(best_cache_rows(cache).drop("cached"), bound=cache_rows)
    best = best.select(*[F.col(c).alias(f"_c_{c}") for c in ADDRESS_TRIPLE], "coords")
    cond = None
    for c in ADDRESS_TRIPLE:
        part = df[c].eqNullSafe(best[f"_c_{c}"])
        cond = part if cond is None else cond & part
    return df.join(best, cond, "left").select(*df.columns, "coords")


def coverage(df: DataFrame, cache: DataFrame, cache_rows: int | None = None) -> DataFrame:
    """tickets, hit, known_miss and uncached row counts of ``df`` against the cache.

    Rows are counted per triple before the join, so the join sees each
    address once however many tickets carry it.
    """
    per_triple = df.groupBy(*ADDRESS_TRIPLE).agg(F.count(F.lit(1)).alias("_n"))
    best = broadcast_if_small(best_cache_rows(cache), bound=cache_rows)
    best = best.select(*[F.col(c).alias(f"_c_{c}") for c in ADDRESS_TRIPLE], "coords", "cached")
    cond = None
    for c in ADDRESS_TRIPLE:
        part = per_triple[c].eqNullSafe(best[f"_c_{c}"])
        cond = part if cond is None else cond & part
    joined = per_triple.join(best, cond, "left")

    def total(when: Column | None = None) -> Column:
        n = F.col("_n") if when is None else F.when(when, F.col("_n"))
        return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")

    return joined.agg(
        total().alias("tickets"),
        total(F.col("coords").isNotNull()).alias("hit"),
        total(F.col("cached") & F.col("coords").isNull()).alias("known_miss"),
        total(F.col("cached").isNull()).alias("uncached"),
    )


def with_location(df: DataFrame, located_only: bool = True) -> DataFrame:
    """Add ``location`` = struct(lat, lon) from ``coords``; drop unlocated rows by default."""
    out = df.withColumn(
        "location",
        F.when(F.col("coords").isNotNull(), F.struct(F.col("coords.lat").alias("lat"), F.col("coords.lon").alias("lon"))),
    )
    return out.where(F.col("location").isNotNull()) if located_only else out


def resolve_missing(
    df: DataFrame, cache: DataFrame, resolver: DataFrame | Callable, staging: str, resolver_rows: int | None = None
) -> DataFrame:
    """The cache rows that ``cache`` lacks for ``df``, resolved once and stored in ``staging``; without any, nothing is stored.

    Addresses that were not found are rows with NULL coords; those whose
    lookup failed with an error are no rows, so a later run asks again.
    """
    misses = cache_misses(df, cache, cache.count())
    if not misses.limit(1).count():
        return df.sparkSession.createDataFrame([], CACHE_SCHEMA)
    found = resolve(misses, resolver, resolver_rows)
    if "error" in found.columns:
        found = found.where(F.col("error").isNull())
    found.select(*ADDRESS_TRIPLE, "coords").write.parquet(staging)
    return df.sparkSession.read.schema(CACHE_SCHEMA).parquet(staging)


def refresh_cache(
    spark: SparkSession,
    df: DataFrame,
    cache_path: str,
    resolver: DataFrame | Callable,
    staging: str,
    resolver_rows: int | None = None,
) -> DataFrame:
    """Resolve the triples of ``df`` missing from the cache at ``cache_path`` and append them.

    Triples whose lookup failed with an error are left for the next run.

    A missing cache is an empty one; an unreadable one is an error. New
    triples are resolved once into ``staging`` (a new folder) and then appended, so the job
    never overwrites the table it reads; nothing is written when nothing is
    new. Misses are stored too, so a rerun adds nothing. Returns the updated
    cache.
    """
    cache = read_or_empty(spark, cache_path, CACHE_SCHEMA)
    staged = resolve_missing(df, cache, resolver, staging, resolver_rows)
    if staged.limit(1).count() > 0:
        staged.write.mode("append").parquet(cache_path)
    return read_or_empty(spark, cache_path, CACHE_SCHEMA)


def geocode(
    df: DataFrame, resolver: DataFrame | Callable, staging: str | None = None, resolver_rows: int | None = None
) -> DataFrame:
    """Every row of ``df`` with ``coords``, resolving each distinct address triple once.

    The distinct triples are resolved, optionally written to ``staging`` (so
    recomputation or a retried task never calls a remote resolver again),
    and joined back null-safely to every row.
    """
    resolved = resolve(distinct_triples(df), resolver, resolver_rows)
    if staging is not None:
        resolved.write.parquet(staging)
        resolved = df.sparkSession.read.parquet(staging)
    resolved = broadcast_if_small(resolved).select(*[F.col(c).alias(f"_r_{c}") for c in ADDRESS_TRIPLE], "coords")
    cond = None
    for c in ADDRESS_TRIPLE:
        part = df[c].eqNullSafe(resolved[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return df.join(resolved, cond, "left").select(*df.columns, "coords")


def publish_map(df: DataFrame, cache: DataFrame, target: str | dict, cache_rows: int | None = None) -> DataFrame:
    """Attach cached coordinates, keep located rows with a ``location`` and publish them.

    Returns the published documents.
    """
    from curbside.sources.tables import publish_documents

    documents = with_location(enrich(df, cache, cache_rows))
    publish_documents(documents, target)
    return documents
