"""Street, house and county keys against hand-derived values."""

import pytest
from pyspark.sql import functions as F

from curbside.functions.borough import borough_of_code, county_to_borough, issuer_type
from curbside.functions.geocode import geocode_query
from curbside.functions.geometry import geometry_class, point
from curbside.functions.house import house_key
from curbside.functions.street import street_key

# input, v5, v6, v7, stopword
STREETS = [
    ("W 42nd Street", "W 42 ST", "W 42 ST", "W 42 ST", "42ND"),
    ("WB QUEENS BLVD @ 71ST AVE", "QUEENS BLVD", "QUEENS BLVD", "QUEENS BLVD", "WB QUEENS   71ST"),
    ("N/S OF EAST 14 STR", "NS OF E 14 ST", "E 14 ST", "E 14 ST", "OF  14 STR"),
    ("6 AVE", "6 AVE", "6 AVE", "AVE OF THE AMERICAS", "6"),
    ("6TH AVENUE", "6 AVE", "6 AVE", "6 AVE", "6TH"),
    ("Saint Mark's Place", "SAINT MARKS PLACE", "SAINT MARKS PLACE", "ST MARKS PL", "SAINT MARK"),
    ("RIVERSIDE DRIVE", "RIVERSIDE DRIVE", "RIVERSIDE DR", "RIVERSIDE DRIVE", "RIVERSIDE"),
    ("AVENUE N", "AVE N", "AVENUE N", "AVE N", ""),
    ("OCEAN PK", "OCEAN PK", "OCEAN PKWY", "OCEAN PKWY", "OCEAN PK"),
    ("NORTH 7TH ST.", "NORTH 7 ST", "N 7 ST", "N 7 ST", "7TH"),
    ("BROADWAY AT 5 ST", "BROADWAY AT 5 ST", "BROADWAY AT 5 ST", "BROADWAY AT 5 ST", "BROADWAY AT 5"),
    (None, None, None, None, None),
]

# input, basic, compact, first, digits
HOUSES = [
    ("12a", "12A", "12a", "12a", "12"),
    ("071-05", "071-05", "07105", "071", "7105"),
    ("12 1/2", "12 1/2", "121/2", "12 1/2", "1212"),
    ("N", "N", "N", "N", ""),
    ("000", "000", "000", "000", ""),
    (None, None, None, None, None),
]


def test_street_profiles(spark):
    df = spark.createDataFrame([(r[0],) for r in STREETS], "s string")
    got = df.select("s", *[street_key("s", p).alias(p) for p in ["v5", "v6", "v7", "stopword"]]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(STREETS, key=repr)


def test_basic_and_compact_streets(spark):
    df = spark.createDataFrame([("W 42nd Street",), ("NORTH 7TH ST.",), (None,)], "s string")
    got = {r.s: (r.b, r.c) for r in df.select("s", street_key("s", "basic").alias("b"), street_key("s", "compact").alias("c")).collect()}
    assert got["W 42nd Street"] == ("W 42ND STREET", "W42S")
    assert got["NORTH 7TH ST."] == ("NORTH 7TH ST", "NORTH7THST")
    assert got[None] == (None, None)


def test_non_ascii_letters_are_word_characters(spark):
    df = spark.createDataFrame([("ÉAST 5 STRÉ",), ("CAFÉ AVENUE",), ("EAST\u00a0",)], "s string")
    got = [r.k for r in df.select(street_key("s", "v7").alias("k")).orderBy("s").collect()]
    #   is neither trimmed nor a word character, so EAST still becomes E
    assert sorted(got) == sorted(["CAFÉ AVE", "E\u00a0", "ÉAST 5 STRÉ"])


def test_house_profiles(spark):
    df = spark.createDataFrame([(r[0],) for r in HOUSES], "h string")
    got = df.select("h", *[house_key("h", p).alias(p) for p in ["basic", "compact", "first", "digits"]]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(HOUSES, key=repr)


@pytest.mark.parametrize(
    "county,bronze,v7,v6,extended",
    [
        ("Kings", "Brooklyn", "BROOKLYN", "BROOKLYN", "BROOKLYN"),
        ("kings", "Other/Unknown", "BROOKLYN", "BROOKLYN", "BROOKLYN"),
        ("BKLYN", "Other/Unknown", "UNKNOWN", "BROOKLYN", "BROOKLYN"),
        ("Rich", "Staten Island", "UNKNOWN", "UNKNOWN", "STATEN ISLAND"),
        ("QNS.", "Other/Unknown", "UNKNOWN", "UNKNOWN", "QUEENS"),
        (" K", "Other/Unknown", "UNKNOWN", "UNKNOWN", "UNKNOWN"),
        (None, "Other/Unknown", "UNKNOWN", "UNKNOWN", "UNKNOWN"),
    ],
)
def test_county_profiles(spark, county, bronze, v7, v6, extended):
    df = spark.createDataFrame([(county,)], "c string")
    row = df.select(*[county_to_borough("c", p).alias(p) for p in ["bronze", "v7", "v6", "extended"]]).first()
    assert tuple(row) == (bronze, v7, v6, extended)


def test_borough_codes_and_issuers(spark):
    df = spark.createDataFrame([("1", "5"), ("5", "36"), (" 3", "21"), ("9", None), (None, "12")], "b string, v string")
    got = df.select(borough_of_code("b").alias("boro"), issuer_type("v").alias("who")).collect()
    assert [tuple(r) for r in got] == [
        ("MANHATTAN", "CAMERA"), ("STATEN ISLAND", "CAMERA"), ("BROOKLYN", "OFFICER"), (None, "OFFICER"), (None, "CAMERA"),
    ]


def test_wkt_points(spark):
    rows = [("POINT (-73.9 40.7)",), ("POINT(-73.9  40.7)",), ("POINT EMPTY",), (None,), ("POINT (-7.3.9 40.7)",)]
    df = spark.createDataFrame(rows, "g string")
    sx, sy = point(F.col("g"), strict=True)
    tx, ty = point(F.col("g"), strict=False)
    got = df.select("g", sx.alias("sx"), sy.alias("sy"), tx.alias("tx"), ty.alias("ty"), geometry_class("g").alias("k")).collect()
    by = {r.g: r for r in got}
    assert (by["POINT (-73.9 40.7)"].sx, by["POINT (-73.9 40.7)"].k) == (-73.9, "strict")
    assert (by["POINT(-73.9  40.7)"].sx, by["POINT(-73.9  40.7)"].tx, by["POINT(-73.9  40.7)"].k) == (None, -73.9, "tolerant")
    assert by["POINT EMPTY"].k == "unparsed" and by[None].k == "missing"
    bad = by["POINT (-7.3.9 40.7)"]
    assert (bad.sx, bad.sy, bad.tx, bad.ty, bad.k) == (None, 40.7, None, None, "unparsed")


def test_geocode_query_styles(spark):
    df = spark.createDataFrame([("12", "MAIN ST", "BX"), ("12", "MAIN ST", "B"), ("", "MAIN ST", "K"), ("7", "X", None)], "h string, s string, c string")
    got = df.select(*[geocode_query("h", "s", "c", st).alias(st) for st in ["console", "cached", "raw"]]).collect()
    assert tuple(got[0]) == ("12 MAIN ST, NY, New York City", "12 MAIN ST, Bronx, NYC", "12 MAIN ST, BX, NYC")
    assert tuple(got[1]) == ("12 MAIN ST, Bronx, New York City", "12 MAIN ST, NY, NYC", "12 MAIN ST, B, NYC")
    assert tuple(got[2]) == (None, None, None)
    assert tuple(got[3]) == ("7 X, NY, New York City", "7 X, NY, NYC", "7 X, None, NYC")
