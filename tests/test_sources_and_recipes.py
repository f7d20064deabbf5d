"""Table sources and sinks, address layouts and the recipe joins."""

import glob
import json
import os

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from curbside.operators.layouts import address_dimension
from curbside.operators.recipes import match_exact
from curbside.sources.tables import document_folder, publish_documents, read_csv, read_or_empty, spread, write_table

TICKETS = "summons_number string, house_number string, street_name string, violation_county string"


def test_csv_export_layout_round_trip(spark, scratch):
    path = f"{scratch}/points.csv"
    with open(path, "w") as fh:
        fh.write("House Number,Street Name,Borough Code,the_geom\n")
        fh.write("10,MAIN ST,1,POINT (-73.5 40.5)\n")
        fh.write("12,MAIN ST,x,POINT(-73.6  40.6)\n")
        fh.write(",ELM ST,3,POINT EMPTY\n")
    dim = address_dimension(read_csv(spark, path), layout="export")
    rows = sorted(map(tuple, dim.collect()), key=repr)
    assert rows == sorted([
        ("10", "MAIN ST", 1, -73.5, 40.5), ("12", "MAIN ST", None, -73.6, 40.6), (None, "ELM ST", 3, None, None),
    ], key=repr)


def test_flat_and_point_layouts(spark):
    flat = spark.createDataFrame(
        [("5", "OAK AVE", " queens ", "40.7", "-73.8"), ("7", "OAK AVE", "Gotham", "bad", "-73.9")],
        "HOUSE_NUMBER string, STREET_NAME string, BOROUGH string, LATITUDE string, LONGITUDE string",
    )
    assert [tuple(r) for r in address_dimension(flat, "flat").orderBy("house_number").collect()] == [
        ("5", "OAK AVE", 4, -73.8, 40.7), ("7", "OAK AVE", None, -73.9, None),
    ]
    points = spark.createDataFrame([(9, "3", "PINE ST", 40.1, -73.1)], "address_id bigint, h_no string, st_name string, lat double, lon double")
    assert tuple(address_dimension(points, "points").first()) == (9, "3", "PINE ST", None, -73.1, 40.1)


def test_read_or_empty_only_for_missing_paths(spark, scratch):
    schema = StructType([StructField("a", StringType())])
    assert read_or_empty(spark, f"{scratch}/missing", schema).count() == 0
    write_table(spark.createDataFrame([("x",), ("y",)], schema), f"{scratch}/t", files=2)
    assert len([f for f in os.listdir(f"{scratch}/t") if f.endswith(".parquet")]) == 2
    assert read_or_empty(spark, f"{scratch}/t", schema).count() == 2


def test_republished_documents_replace_those_with_their_key(spark, scratch):
    docs = lambda *rows: spark.createDataFrame(rows, "summons_number string, lat double")
    target = f"{scratch}/docs"
    publish_documents(docs(("A", 1.0), ("B", 2.0), ("C", 3.0)), target)
    publish_documents(docs(("A", 4.0), ("A", 4.0)), target, removed=docs(("C", None)))
    current = document_folder(spark, target).read()
    assert sorted((r["_id"], r.lat) for r in current.collect()) == [("A", 4.0), ("B", 2.0)]
    lines = [line for path in glob.glob(f"{target}/rows-*/*.json") for line in open(path)]
    assert len(lines) == 6 and all("_id" in json.loads(line) for line in lines)


def test_spread_only_rebalances_narrow_scans(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, 4).rdd.getNumPartitions() == 6


@pytest.mark.parametrize(
    "recipe,expected",
    [
        ("v7", {"a": 2, "b": 1, "c": 1, "d": 1}),
        ("basic", {"a": 1, "b": 1, "c": 1, "d": 1}),
        ("stopword", {"a": 2, "b": 1, "c": 1, "d": 2}),  # no borough key, so d matches too
    ],
)
def test_match_exact_fans_out_per_point(spark, recipe, expected):
    tickets = spark.createDataFrame(
        [("a", "10", "W 10 STREET", "NY"), ("b", "12-1", "E 10 ST", "NY"), ("c", None, "W 10 ST", "NY"), ("d", "10", "W 10 ST", "XX")],
        TICKETS,
    )
    addresses = spark.createDataFrame(
        [(1, "10", "W 10 ST", "1", "POINT (-73.1 40.1)"), (2, "10", "W 10 ST", "1", "POINT (-73.2 40.2)"),
         (3, "12", "W 10 ST", "1", "POINT (-73.3 40.3)")],
        "address_id bigint, house_number string, full_street_name string, boroughcode string, the_geom string",
    )
    joined = match_exact(tickets, address_dimension(addresses), recipe)
    counts = {r.summons_number: r["count"] for r in joined.groupBy("summons_number").count().collect()}
    assert counts == expected


def test_ingest_addresses_from_csv(spark, scratch):
    from curbside.plans.dimensions import ingest_addresses

    path = f"{scratch}/flat.csv"
    with open(path, "w") as fh:
        fh.write("HOUSE_NUMBER,STREET_NAME,BOROUGH,LATITUDE,LONGITUDE\n1,ELM ST,Bronx,40.8,-73.9\n")
    landed = ingest_addresses(spark, path, f"{scratch}/dim", layout="flat")
    assert [tuple(r) for r in landed.collect()] == [("1", "ELM ST", 2, -73.9, 40.8)]
