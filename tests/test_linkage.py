"""The match cascade and the band join on hand-built rows."""

import random

from pyspark.sql import functions as F

from curbside.operators import link
from curbside.operators.joins import fits_broadcast
from curbside.operators.silver import prepare_addresses, prepare_tickets
from curbside.schemas import TICKET_FIELDS


def ticket_frame(spark, rows):
    """Tickets with only the fields the cascade reads; the rest stay NULL."""
    full = []
    for summons, house, street, county, code in rows:
        values = dict.fromkeys(TICKET_FIELDS)
        values.update(summons_number=summons, house_number=house, street_name=street,
                      violation_county=county, violation_code=code)
        full.append(tuple(values[f] for f in TICKET_FIELDS))
    schema = ", ".join(f"{f} {'int' if f in ('unregistered_vehicle', 'vehicle_year', 'feet_from_curb') else 'string'}" for f in TICKET_FIELDS)
    return spark.createDataFrame(full, schema)


def address_frame(spark, rows):
    return spark.createDataFrame(rows, "address_id bigint, house_number string, full_street_name string, boroughcode string, the_geom string")


def edge_addresses(spark):
    # One Manhattan street: 100, 108, 200 (two points), 300 without coordinates, and N.
    return address_frame(spark, [
        (1, "100", "W 10 ST", "1", "POINT (-73.1 40.1)"),
        (2, "108", "W 10 ST", "1", "POINT (-73.2 40.2)"),
        (3, "200", "W 10 ST", "1", "POINT (-73.3 40.3)"),
        (4, "200", "W 10 ST", "1", "POINT (-73.4 40.4)"),
        (5, "300", "W 10 ST", "1", "POINT EMPTY"),
        (6, "N", "W 10 ST", "1", "POINT (-73.6 40.6)"),
    ])


def test_cascade_edge_cases(spark):
    long_house = "1" * 25
    tickets = ticket_frame(spark, [
        ("t100", "100", "WEST 10TH STREET", "NY", "21"),
        ("t0100", "0100", "W 10 ST", "MN", "21"),
        ("t100A", "100A", "W 10 ST", "NY", "21"),
        ("t102", "102", "W 10 ST", "NY", "21"),
        ("t104", "104", "W 10 ST", "NY", "21"),
        ("t106", "106", "W 10 ST", "NY", "21"),
        ("t101", "101", "W 10 ST", "NY", "21"),
        ("t114", "114", "W 10 ST", "NY", "21"),
        ("t200", "200", "W 10 ST", "NY", "21"),
        ("t300", "300", "W 10 ST", "NY", "21"),
        ("t302", "302", "W 10 ST", "NY", "21"),
        ("tN", "N", "W 10 ST", "NY", "21"),
        ("tnull", None, "W 10 ST", "NY", "21"),
        ("tlong", long_house, "W 10 ST", "NY", "21"),
        ("tXX", "100", "W 10 ST", "XX", "21"),
        (None, None, None, None, None),
    ])
    gold = link.match_cascade(prepare_tickets(tickets), prepare_addresses(edge_addresses(spark)))
    got = {r.summons_number: (r.match_type, r.h_num_addr, r.house_dist, r.longitude) for r in gold.collect()}
    assert gold.count() == 16
    assert got["t100"] == ("EXACT", "100", 0, -73.1)
    assert got["t0100"] == ("EXACT", "100", 0, -73.1)
    assert got["t100A"] == ("EXACT", "100", 0, -73.1)
    assert got["t102"] == ("FUZZY", "100", 2, -73.1)
    assert got["t104"] == ("FUZZY", "100", 4, -73.1)
    assert got["t106"] == ("FUZZY", "108", 2, -73.2)
    assert got["t200"] == ("EXACT", "200", 0, -73.4)  # two points: the lower longitude wins
    for none in ["t101", "t114", "t300", "t302", "tN", "tnull", "tlong", "tXX", None]:
        assert got[none] == ("NONE", None, None, None), none


def test_over_long_house_keys_match_exactly(spark):
    long_house = "9" * 25
    addresses = address_frame(spark, [(1, long_house, "MAIN ST", "2", "POINT (-73.5 40.5)")])
    tickets = ticket_frame(spark, [("a", long_house, "MAIN ST", "BX", "21"), ("b", "9" * 24 + "7", "MAIN ST", "BX", "21")])
    got = {r.summons_number: r.match_type for r in link.match_cascade(prepare_tickets(tickets), prepare_addresses(addresses)).collect()}
    assert got == {"a": "EXACT", "b": "NONE"}


def brute_force_candidates(tickets, addresses, max_gap):
    out = []
    for t in tickets:
        for a in addresses:
            if t[1] != a[0] or t[2] != a[2] or t[2] == "UNKNOWN" or not t[1]:
                continue
            if not (t[3] or "").isdigit() or not (a[1] or "").isdigit():
                continue
            tn, an = int(t[3]), int(a[1])
            if abs(tn - an) <= max_gap and tn % 2 == an % 2:
                out.append((t[0], t[1], t[2], t[3], a[1], a[3], a[4], abs(tn - an)))
    return sorted(out, key=repr)


def test_band_join_equals_brute_force(spark):
    rng = random.Random(7)
    streets = ["MAIN ST", "ELM ST", "OAK AVE"]
    address_rows = [
        (i, str(rng.randint(1, 60)), rng.choice(streets), str(rng.randint(1, 2)), f"POINT (-73.{i} 40.{i})")
        for i in range(1, 120)
    ]
    ticket_rows = [(f"s{i}", str(rng.randint(1, 60)), rng.choice(streets), rng.choice(["NY", "BX", "XX"]), "21") for i in range(200)]
    silver_t = prepare_tickets(ticket_frame(spark, ticket_rows))
    silver_a = prepare_addresses(address_frame(spark, address_rows))
    for gap in (0, 4, 9):
        got = link.nearby_candidates(silver_t, silver_a, gap).collect()
        t_local = [(r.summons_number, r.st_name_norm, r.boro_norm, r.h_num_norm) for r in silver_t.collect()]
        a_local = [
            (r.st_name, r.h_num_addr, r.boro_name, r.longitude, r.latitude)
            for r in silver_a.where(F.col("longitude").isNotNull()).collect()
        ]
        assert sorted(map(tuple, got), key=repr) == brute_force_candidates(t_local, a_local, gap)


def test_cascade_does_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    address_rows = [(i, str(rng.randint(1, 40)), "MAIN ST", "1", f"POINT (-73.{i % 7} 40.{i % 5})") for i in range(1, 80)]
    ticket_rows = [(f"s{i}", str(rng.randint(1, 40)), "MAIN ST", "NY", "21") for i in range(150)]
    tickets, addresses = ticket_frame(spark, ticket_rows), address_frame(spark, address_rows)
    one = link.match_cascade(prepare_tickets(tickets.coalesce(1)), prepare_addresses(addresses.coalesce(1)))
    many = link.match_cascade(prepare_tickets(tickets.repartition(7)), prepare_addresses(addresses.repartition(5)))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
    gaps = {r.house_dist for r in one.where(F.col("match_type") == "FUZZY").collect()}
    assert gaps <= {2, 4}


def test_cascade_plan_has_no_python_or_cartesian_step(spark):
    tickets = ticket_frame(spark, [("a", "1", "MAIN ST", "NY", "21")])
    addresses = address_frame(spark, [(1, "1", "MAIN ST", "1", "POINT (-73.5 40.5)")])
    plan = link.match_cascade(prepare_tickets(tickets), prepare_addresses(addresses))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def brute_force_cascade(tickets, addresses, max_gap=4):
    """The cascade stated row by row: exact key, else nearest same-side house, ties by house, lon, lat."""
    eligible = [a for a in addresses if a[0] and a[1] and a[2] and a[3] is not None and a[4] is not None]
    out = {}
    for summons, street, house, boro in tickets:
        if not street or not house or boro == "UNKNOWN":
            out[summons] = ("NONE", None, None, None)
            continue
        exact = [a for a in eligible if (a[0], a[1], a[2]) == (street, house, boro)]
        if exact:
            best = min(exact, key=lambda a: (a[3], a[4]))
            out[summons] = ("EXACT", best[1], 0, best[3])
            continue
        near = []
        for a in eligible:
            if (a[0], a[2]) != (street, boro) or not house.isdigit() or not a[1].isdigit():
                continue
            gap = abs(int(house) - int(a[1]))
            if gap <= max_gap and int(house) % 2 == int(a[1]) % 2:
                near.append((gap, int(a[1]), a[3], a[4], a[1]))
        if near:
            gap, _, lon, _, h = min(near)
            out[summons] = ("FUZZY", h, gap, lon)
        else:
            out[summons] = ("NONE", None, None, None)
    return out


def test_cascade_equals_row_by_row_statement(spark):
    rng = random.Random(23)
    streets = ["MAIN ST", "ELM ST"]
    address_rows = [
        (i, str(rng.choice([10, 12, 14, 16, 20, 21, 23, 30])), rng.choice(streets), str(rng.randint(1, 2)),
         rng.choice([f"POINT (-73.{rng.randint(1, 3)} 40.{rng.randint(1, 3)})", "POINT EMPTY"]))
        for i in range(1, 60)
    ]
    ticket_rows = [
        (f"s{i}", rng.choice(["8", "10", "11", "13", "15", "17", "18", "22", "25", "0012", "N", None]),
         rng.choice(streets), rng.choice(["NY", "BX", "Q"]), "21")
        for i in range(300)
    ]
    silver_t = prepare_tickets(ticket_frame(spark, ticket_rows))
    silver_a = prepare_addresses(address_frame(spark, address_rows))
    got = {r.summons_number: (r.match_type, r.h_num_addr, r.house_dist, r.longitude)
           for r in link.match_cascade(silver_t, silver_a).collect()}
    t_local = [(r.summons_number, r.st_name_norm, r.h_num_norm, r.boro_norm) for r in silver_t.collect()]
    a_local = [(r.st_name, r.h_num_addr, r.boro_name, r.longitude, r.latitude) for r in silver_a.collect()]
    assert got == brute_force_cascade(t_local, a_local)
    assert {v[0] for v in got.values()} == {"EXACT", "FUZZY", "NONE"}


def test_broadcasts_are_bounded_by_bytes(spark):
    short, long = spark.range(1000).selectExpr("'x' AS name"), spark.range(1000).selectExpr("repeat('x', 5000) AS name")
    assert fits_broadcast(short, max_bytes=1_000_000) and not fits_broadcast(long, max_bytes=1_000_000)
    assert fits_broadcast(long, max_bytes=1_000_000, bound=10)  # a caller's bound is taken as it is


def test_the_addresses_of_a_large_city_are_broadcast(spark):
    size = 1_000_000
    addresses = spark.range(size).selectExpr(
        "concat('LONG NAMED ', id % 5000, ' ST') AS st_name", "CAST(2 * (id div 5000) + id % 2 AS string) AS h_num_addr",
        "'BROOKLYN' AS boro_name", "-73.0D - id / 1e7 AS longitude", "40.0D AS latitude")
    tickets = spark.range(1000).selectExpr(
        "concat('LONG NAMED ', id % 5000, ' ST') AS st_name_norm", "'21' AS h_num_norm", "'BROOKLYN' AS boro_norm")
    gold = link.match_cascade(tickets, addresses, address_rows=size)
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert gold.where("match_type <> 'NONE'").count() == 500  # every other street has even numbers only
