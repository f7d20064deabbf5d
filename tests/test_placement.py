"""Street suggestions, current addresses, address lists as CSV, and the map after an address update."""

import datetime as dt
import random

import pytest

from curbside.operators.aliases import suggest_names
from curbside.plans.addresses import ADDRESS_LIST, changed_places, combine_addresses, land_address_list
from curbside.plans.placement import nearest_corner
from curbside.sources.current import CurrentTable
from curbside.sources.tables import CSV_FORMAT, read_csv


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_names_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    name = lambda: "".join(rng.choice("AB1É ") for _ in range(rng.randrange(1, 9)))
    known = {(rng.choice("XY"), name()) for _ in range(150)}
    wrong = {(rng.choice("XYZ"), name()) for _ in range(250)} - known | {("X", "A" * 400)}
    wanted = set()
    digits = lambda text: [c for c in text if c.isdigit()]
    for group, text in wrong:
        near = sorted((edits(text, k), k) for g, k in known if g == group and digits(k) == digits(text) and edits(text, k) <= 2)
        if near and (len(near) == 1 or near[0][0] < near[1][0]):
            wanted.add((group, text, near[0][1], near[0][0]))
    frame = lambda rows: spark.createDataFrame(sorted(rows), "boro string, name string")
    found = suggest_names(frame(wrong), frame(known), "boro", "name").collect()
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 20


def test_current_address_takes_the_newest_value_of_each_field(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    points = spark.createDataFrame([
        (1, None, "A ST", "1", "10", "POINT (1 2)", day(1), day(9)),
        (2, "5", "B ST", "2", "20", "POINT EMPTY", day(1), day(1)),
    ], ADDRESS_LIST)
    shapes = [(1, "7", "OLD ST", day(1), day(5), 3.0, 4.0, "x"), (1, "6", "OLD ST", day(1), day(4), 3.0, 4.0, "x"),
              (2, None, "B ST N", day(1), day(1), 5.0, 6.0, "x"), (3, None, "C ST", day(1), day(2), 7.0, 8.0, "x")]
    schema = "address_id long, h_no string, st_name string, created timestamp, modified timestamp, lat double, lon double, source_file string"
    for rows in (shapes, shapes + [(*s[:7], "y") for s in shapes]):  # a repeated record changes nothing
        found = combine_addresses(points, spark.createDataFrame(rows, schema)).orderBy("address_id").collect()
        assert [tuple(r) for r in found] == [
            (1, "7", "A ST", "1", "10", 1.0, 2.0, day(9)), (2, "5", "B ST", "2", "20", 6.0, 5.0, day(1)),
            (3, None, "C ST", None, None, 8.0, 7.0, day(2))]


def test_address_list_survives_csv(spark, scratch):
    when = dt.datetime(2024, 3, 10, 7, 30, 0, 123456)
    texts = ["71-05", "007", "", None, "a,b", 'say "x"', "back\\slash\\", "two\nlines\r\n", "  spaces  ", "É", '"', "\\", '","', " ", "NULL", "\t"]
    rows = [(i, t, texts[-i - 1], "01", t, t, when, None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, ADDRESS_LIST)
    frame.repartition(3).write.options(**CSV_FORMAT).csv(f"{scratch}/csv")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        land_address_list(spark, f"{scratch}/csv", f"{scratch}/table")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    landed = CurrentTable(spark, f"{scratch}/table").read()
    assert sorted(tuple(r) for r in landed.collect()) == sorted(tuple(r) for r in frame.collect())
    plain = read_csv(spark, f"{scratch}/csv")
    assert {t for _, t in plain.dtypes} == {"string"} and plain.where("boroughcode = '01'").count() == len(rows)
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/csv", f"{ADDRESS_LIST}, more string").collect()


def test_changed_places(spark):
    schema = "st_name string, h_num_addr string, boro_name string, longitude double, latitude double"
    frame = lambda *rows: spark.createDataFrame([("A ST", h, "BRONX", x, 40.0) for h, x in rows], schema)
    before = frame(("10", -73.0), ("30", -73.0), ("50", -73.0), ("70", -73.0))
    after = frame(("10", -73.0), ("30", -73.000001), ("50", -73.1), ("90", -73.0))
    found = {(r.served, r.change) for r in changed_places(before, after).collect()}
    around = lambda house, change: {(str(house + d), change) for d in (-4, -2, 0, 2, 4)}
    assert found == around(50, "moved") | around(70, "removed") | around(90, "added")
    assert changed_places(before, before).count() == 0


def test_nearest_corner_takes_the_lower_position_of_equal_ones():
    import numpy as np

    lon, lat, metres = nearest_corner(*map(np.array, ([2.0, 1.0, 5.0], [0.0, 0.0, 9.0], [1.5], [0.0])))
    assert (lon, lat) == (1.0, 0.0) and metres == pytest.approx(6_371_000 * np.radians(0.5))
