"""Street keys agree with their DuckDB restatement on generated street names."""

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.functions.house import house_key
from curbside.functions.street import street_key
from curbside.plans import sqlkeys

# Pieces of street text that exercise every rule: types, directions,
# prefixes, aliases, ordinals, punctuation, non-ASCII letters and spacing.
PIECES = [
    "STREET", "STRE", "STR", "ST", "SAINT", "AVENUE", "AVEN", "AVE", "AVEX", "AV", "ROAD", "ROA", "RD",
    "PLACE", "PL", "PARKWAY", "PKY", "PK", "PKWY", "BOULEVARD", "BOULEV", "BLV", "DRIVE", "DRI",
    "EXPRESSWAY", "EXP", "EXPY", "EAST", "WEST", "NORTH", "SOUTH", "E", "W", "N", "S", "NB", "SB", "N/B",
    "WESTBOUND", "N/S OF", "F/O", "OPP", "REAR OF", "6", "6 AVE", "SIXTH AVE", "7 AVE", "8 AVE", "42ND",
    "1ST", "3RD", "71ST", "12TH", "@", "&", "/", "AT", "CORNER OF", "ÉAST", "CAFÉ", "ST.", "MARK'S", "#5",
    "Main", "broadway", "x_y", "TH", "ND",
]
SEPARATORS = [" ", "  ", "", "-", ".", " / ", "\u00a0"]

names = st.lists(st.tuples(st.sampled_from(PIECES), st.sampled_from(SEPARATORS)), min_size=1, max_size=6).map(
    lambda parts: "".join(p + s for p, s in parts)
)


def duck_keys(values: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    sql = (
        f"SELECT i, {sqlkeys.street_v5('s')}, {sqlkeys.street_v6('s')}, {sqlkeys.street_v7('s')}, "
        f"{sqlkeys.street_stopword('s')}, {sqlkeys.street_basic('s')}, {sqlkeys.house_digits('s')} FROM t ORDER BY i"
    )
    return [tuple(r[1:]) for r in con.execute(sql).fetchall()]


@settings(max_examples=10, deadline=None)
@given(st.lists(names, min_size=50, max_size=80))
def test_street_keys_match_sql(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string")
    got = df.select(
        "i",
        *[street_key("s", p).alias(p) for p in ["v5", "v6", "v7", "stopword", "basic"]],
        house_key("s", "digits").alias("digits"),
    ).orderBy("i").collect()
    assert [tuple(r[1:]) for r in got] == duck_keys(values)
