"""Cache refresh, enrichment and resolvers."""

import os

import pytest
from pyspark.sql import functions as F

from curbside.operators import enrich as geo
from curbside.schemas import CACHE_SCHEMA, TICKET_FIELDS
from curbside.sources.current import CurrentTable

TRIPLE = "house_number string, street_name string, violation_county string"


def addresses(spark):
    return spark.createDataFrame(
        [(2, "10", "MAIN ST", "1", "POINT (-73.2 40.2)"), (1, "10", "MAIN STREET", "1", "POINT (-73.1 40.1)"),
         (3, "12", "ELM ST", "2", "POINT EMPTY")],
        "address_id bigint, house_number string, full_street_name string, boroughcode string, the_geom string",
    )


def tickets(spark):
    return spark.createDataFrame(
        [("10", "Main Street", "NY"), ("10", "Main Street", "NY"), ("12", "ELM ST", "BX"), (None, "MAIN ST", "NY"),
         ("10", "MAIN ST", None), ("", "MAIN ST", "NY")],
        TRIPLE,
    )


def test_table_resolver_takes_lowest_id(spark):
    got = {tuple(r[:3]): r.coords for r in geo.resolve(geo.distinct_triples(tickets(spark)), geo.table_resolver(addresses(spark))).collect()}
    assert got[("10", "Main Street", "NY")].lat == 40.1
    assert got[("12", "ELM ST", "BX")] is None
    assert got[(None, "MAIN ST", "NY")] is None and got[("", "MAIN ST", "NY")] is None
    assert got[("10", "MAIN ST", None)] is None


def test_refresh_appends_only_new_rows_and_rerun_adds_nothing(spark, scratch):
    cache_path = f"{scratch}/cache"
    first = geo.refresh_cache(spark, tickets(spark), cache_path, geo.table_resolver(addresses(spark)), f"{scratch}/s1")
    assert first.count() == 5
    files = sorted(os.listdir(cache_path))
    second = geo.refresh_cache(spark, tickets(spark), cache_path, geo.table_resolver(addresses(spark)), f"{scratch}/s2")
    assert second.count() == 5
    assert sorted(os.listdir(cache_path)) == files


def test_corrupt_cache_is_an_error(spark, scratch):
    path = f"{scratch}/cache"
    os.makedirs(path)
    with open(f"{path}/part-0.parquet", "wb") as fh:
        fh.write(b"not parquet")  # deliberately corrupted file, made up for the test
    with pytest.raises(Exception):
        geo.refresh_cache(spark, tickets(spark), path, geo.table_resolver(addresses(spark)), f"{scratch}/s").count()


def test_function_resolver_sees_each_distinct_triple_once(spark, scratch):
    def resolver(down):
        def resolve(house, street, county):
            if street == "ELM ST" and down:
                raise RuntimeError("service error")
            return (40.0, -73.0) if county != "XX" else None

        return resolve

    cache = geo.refresh_cache(spark, tickets(spark), f"{scratch}/cache", resolver(True), f"{scratch}/s")
    got = {tuple(r[:3]): r.coords for r in cache.collect()}
    assert len(got) == 4 and cache.count() == 4
    assert got[("10", "Main Street", "NY")].lat == 40.0
    assert ("12", "ELM ST", "BX") not in got  # a failed lookup is no miss: the next run asks again
    cache = geo.refresh_cache(spark, tickets(spark), f"{scratch}/cache", resolver(False), f"{scratch}/s2")
    assert {tuple(r[:3]): r.coords for r in cache.collect()}[("12", "ELM ST", "BX")].lat == 40.0


def test_enrich_prefers_located_smallest_coords_and_keeps_every_row(spark):
    cache = spark.createDataFrame(
        [("10", "Main Street", "NY", None), ("10", "Main Street", "NY", (40.5, -73.0)), ("10", "Main Street", "NY", (40.4, -73.9)),
         (None, "MAIN ST", "NY", (1.0, 2.0)), ("12", "ELM ST", "BX", None)],
        CACHE_SCHEMA,
    )
    out = geo.enrich(tickets(spark), cache).collect()
    assert len(out) == 6
    got = {tuple(r[:3]): r.coords for r in out}
    assert tuple(got[("10", "Main Street", "NY")]) == (40.4, -73.9)
    assert tuple(got[(None, "MAIN ST", "NY")]) == (1.0, 2.0)
    assert got[("12", "ELM ST", "BX")] is None
    cover = geo.coverage(tickets(spark), cache).first()
    assert tuple(cover) == (6, 3, 1, 2)


def test_a_stopped_lookup_goes_on_where_it_was(spark, scratch):
    class Stop(BaseException):
        pass

    def service(stops):
        def ask(text):
            with open(f"{scratch}/asked", "a") as file:
                file.write(text + "\n")
            if stops and len(open(f"{scratch}/asked").readlines()) > 60:
                raise Stop
            if text == "7 A ST" and stops:
                raise TimeoutError("no answer")
            return (40.0, -73.0)

        return ask

    triples = spark.range(100).selectExpr("CAST(id AS string) AS house_number", "'A ST' AS street_name", "CAST(NULL AS string) AS violation_county")
    triples = triples.withColumn("text", F.concat_ws(" ", "house_number", "street_name"))
    answers = CurrentTable(spark, f"{scratch}/answers", key=tuple(triples.columns[:3]))
    ask = lambda stops: geo.ask_in_portions(triples, service(stops), ["text"], answers, portion_rows=10, parallel=2)
    with pytest.raises(Exception):
        ask(True)
    kept = answers.read().where("error IS NULL").count()
    before = len(open(f"{scratch}/asked").readlines())
    assert 0 < kept < before
    assert ask(False).where("coords.lat = 40").count() == 100
    assert len(open(f"{scratch}/asked").readlines()) == before + 100 - kept  # failed and cut off lookups only
    assert ask(True).count() == 100 and len(open(f"{scratch}/asked").readlines()) == before + 100 - kept


def test_portions_grow_only_while_the_service_is_fast(spark, scratch):
    triples = spark.range(100).selectExpr("CAST(id AS string) AS house_number", "'A ST' AS street_name", "CAST(NULL AS string) AS violation_county")
    for seconds, fewest, most in ((600, 2, 6), (0, 11, 11)):
        answers = CurrentTable(spark, f"{scratch}/answers-{seconds}", key=tuple(triples.columns), compact_after=None)
        asked = geo.ask_in_portions(
            triples, lambda house: (40.0, -73.0), ["house_number"], answers, portion_rows=10, parallel=2, portion_seconds=seconds)
        assert asked.where("coords.lat = 40").count() == 100
        assert fewest <= len(answers._parts()[1]) <= most


def test_service_results_and_a_warehouse_without_a_cache(spark, scratch):
    from curbside.plans import geocoding

    root = f"{scratch}/warehouse"
    rows = tickets(spark)
    rest = [F.lit(None).cast("string").alias(c) for c in TICKET_FIELDS if c not in rows.columns]
    rows.select("*", *rest).write.parquet(f"{root}/parking_tickets.parquet")
    asked = geocoding.geocode_by_service(spark, root, lambda text: {}["down"] if "ELM" in text else None)
    got = {tuple(r[:3]): r.status for r in asked.collect()}
    assert got == {
        ("10", "Main Street", "NY"): "not_found", ("12", "ELM ST", "BX"): "error", (None, "MAIN ST", "NY"): "no_address",
        ("10", "MAIN ST", None): "not_found", ("", "MAIN ST", "NY"): "no_address"}
    assert geocoding.answered(asked).count() == 4
