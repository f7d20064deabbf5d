"""Borough names from county spellings and from address borough codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOROUGHS = ["MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND"]

# County spellings per profile, in the order the boroughs are tested.
# bronze: exact, case-sensitive text; output in title case.
BRONZE_PROFILE = [
    ("Brooklyn", ["K", "BK", "Kings"]),
    ("Queens", ["Q", "QN", "Qns", "Queens"]),
    ("Manhattan", ["NY", "MN", "Manhattan"]),
    ("Bronx", ["BX", "Bronx"]),
    ("Staten Island", ["R", "ST", "Rich", "Staten Island"]),
]
BRONZE_OTHER = "Other/Unknown"

# v7: upper-cased input.
V7_PROFILE = [
    ("BROOKLYN", ["K", "BK", "KINGS"]),
    ("MANHATTAN", ["NY", "MN", "NEW YORK"]),
    ("BRONX", ["BX", "BRONX"]),
    ("QUEENS", ["Q", "QN", "QUEENS"]),
    ("STATEN ISLAND", ["R", "ST"]),
]
# v6: v7 plus BKLYN, MAN, BRON, QNS, RICHMOND.
V6_PROFILE = [
    ("BROOKLYN", ["K", "BK", "KINGS", "BKLYN"]),
    ("MANHATTAN", ["NY", "MN", "NEW YORK", "MAN"]),
    ("BRONX", ["BX", "BRONX", "BRON"]),
    ("QUEENS", ["Q", "QN", "QUEENS", "QNS"]),
    ("STATEN ISLAND", ["R", "ST", "RICHMOND"]),
]
# extended: v6 plus KING, NYK, QNS., RICH, STATEN.
EXTENDED_PROFILE = [
    ("BROOKLYN", ["K", "BK", "KINGS", "KING", "BKLYN"]),
    ("MANHATTAN", ["NY", "MN", "NEW YORK", "MAN", "NYK"]),
    ("BRONX", ["BX", "BRONX", "BRON"]),
    ("QUEENS", ["Q", "QN", "QUEENS", "QNS", "QNS."]),
    ("STATEN ISLAND", ["R", "ST", "RICHMOND", "RICH", "STATEN"]),
]
UNKNOWN = "UNKNOWN"

COUNTY_PROFILES = {
    "bronze": (BRONZE_PROFILE, BRONZE_OTHER, False),
    "v7": (V7_PROFILE, UNKNOWN, True),
    "v6": (V6_PROFILE, UNKNOWN, True),
    "extended": (EXTENDED_PROFILE, UNKNOWN, True),
}


def county_to_borough(c: Column | str, profile: str = "v7") -> Column:
    """Borough of a county spelling; unlisted or NULL gives the profile's fallback."""
    c = F.col(c) if isinstance(c, str) else c
    table, fallback, upper = COUNTY_PROFILES[profile]
    probe = F.upper(c) if upper else c
    out = None
    for name, spellings in table:
        cond = probe.isin(*spellings)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.otherwise(fallback)


def borough_of_code(c: Column | str) -> Column:
    """1 MANHATTAN, 2 BRONX, 3 BROOKLYN, 4 QUEENS, 5 STATEN ISLAND, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    code = c.try_cast("int")
    out = None
    for i, name in enumerate(BOROUGHS, start=1):
        out = F.when(code == i, name) if out is None else out.when(code == i, name)
    return out


def issuer_type(violation_code: Column | str) -> Column:
    """Codes 5, 7, 12 and 36 are camera tickets; anything else, NULL included, OFFICER."""
    c = F.col(violation_code) if isinstance(violation_code, str) else violation_code
    return F.when(c.isin("5", "7", "12", "36"), "CAMERA").otherwise("OFFICER")
