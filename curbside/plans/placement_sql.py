"""DuckDB statements of what the placement jobs return, used to check them."""

from __future__ import annotations

from curbside.plans.addresses_sql import metres_sql
from curbside.plans.linkage_sql import ELIGIBLE, MATCH_CASCADE_SQL
from curbside.plans.sqlkeys import county_v7, house_digits, silver_addresses_cte, silver_tickets_cte, street_v7
from curbside.schemas import TICKET_FIELDS

# The distance function counts bytes, so a letter outside ASCII is made one sign.
_EDITS = r"levenshtein(regexp_replace(st_name_norm, '[^\x00-\x7F]', '~', 'g'), regexp_replace(name, '[^\x00-\x7F]', '~', 'g'))"

# Aliases by comparing each misspelled street with every official one of its borough.
ALIASES = f"""addr AS ({silver_addresses_cte()}), elig AS ({ELIGIBLE}), t AS ({silver_tickets_cte()}),
known AS (SELECT DISTINCT boro_name AS boro, st_name AS name FROM elig),
missing AS (
    SELECT DISTINCT boro_norm, st_name_norm FROM t
    WHERE st_name_norm <> '' AND boro_norm <> 'UNKNOWN' AND (boro_norm, st_name_norm) NOT IN (SELECT (boro, name) FROM known)
),
near AS (
    SELECT m.*, name, {_EDITS} AS edits FROM missing m JOIN known ON boro = boro_norm
    WHERE regexp_replace(st_name_norm, '[^0-9]', '', 'g') = regexp_replace(name, '[^0-9]', '', 'g')
      AND {_EDITS} <= 2
),
alias AS (
    SELECT boro_norm, st_name_norm, min(name) AS suggested_name, edits FROM near n
    WHERE edits = (SELECT min(edits) FROM near o WHERE (o.boro_norm, o.st_name_norm) = (n.boro_norm, n.st_name_norm))
    GROUP BY ALL HAVING count(*) = 1
)"""


def placed_on(street: str) -> str:
    """Whether a ticket ``t`` finds an address on ``street`` by the rules of the match cascade."""
    number = lambda column: f"TRY_CAST({column} AS BIGINT)"
    return f"""EXISTS (
        SELECT 1 FROM elig e WHERE e.st_name = {street} AND e.boro_name = t.boro_norm AND t.h_num_norm <> '' AND (
            e.h_num_addr = t.h_num_norm OR abs({number('t.h_num_norm')} - {number('e.h_num_addr')}) IN (0, 2, 4)))"""


SUGGEST_STREET_ALIASES_SQL = f"""WITH {ALIASES}
SELECT a.boro_norm, a.st_name_norm, suggested_name, CAST(edits AS INTEGER) AS edits, count(*) AS tickets,
       count(*) FILTER (WHERE {placed_on('a.suggested_name')}) AS placeable
FROM t JOIN alias a ON a.boro_norm = t.boro_norm AND a.st_name_norm = t.st_name_norm GROUP BY ALL"""


_FIELDS = ", ".join(TICKET_FIELDS)
_NUMBERS = "TRY_CAST(n.h_num_norm AS BIGINT) - TRY_CAST(e.h_num_addr AS BIGINT)"

BEST_TICKET_LOCATIONS_SQL = f"""WITH {ALIASES},
gold AS (SELECT row_number() OVER () AS rid, g.* FROM ({MATCH_CASCADE_SQL}) g WHERE issuer_type = 'OFFICER'),
corrected AS (
    SELECT rid, 'CORRECTED' AS placed_by, e.latitude AS lat, e.longitude AS lon,
           row_number() OVER (PARTITION BY rid ORDER BY abs({_NUMBERS}), TRY_CAST(e.h_num_addr AS BIGINT), e.longitude, e.latitude) AS place
    FROM gold n JOIN alias a USING (boro_norm, st_name_norm) JOIN elig e ON e.st_name = suggested_name AND e.boro_name = boro_norm
    WHERE match_type = 'NONE' AND n.h_num_norm <> '' AND (e.h_num_addr = n.h_num_norm OR abs({_NUMBERS}) IN (0, 2, 4))
),
cached AS (
    SELECT rid, 'CACHE' AS placed_by, c.coords.lat AS lat, c.coords.lon AS lon,
           row_number() OVER (PARTITION BY rid ORDER BY c.coords.lat, c.coords.lon) AS place
    FROM gold n JOIN geo_cache c ON c.house_number IS NOT DISTINCT FROM n.house_number
        AND c.street_name IS NOT DISTINCT FROM n.street_name AND c.violation_county IS NOT DISTINCT FROM n.violation_county
    WHERE match_type = 'NONE' AND c.coords.lat IS NOT NULL AND c.coords.lon IS NOT NULL
),
spots AS (
    SELECT rid, match_type AS placed_by, latitude AS lat, longitude AS lon FROM gold WHERE match_type <> 'NONE'
    UNION ALL SELECT * EXCLUDE (place) FROM corrected WHERE place = 1
    UNION ALL SELECT * EXCLUDE (place) FROM cached WHERE place = 1 AND rid NOT IN (SELECT rid FROM corrected)
)
SELECT {_FIELDS}, struct_pack(lat := s.lat, lon := s.lon) AS location, placed_by FROM gold JOIN spots s USING (rid)"""

_MARK = "' (@|&|/| AT | CORNER OF | CONER OF )'"
_AFTER = f"substr(u, strpos(u, regexp_extract(u, {_MARK})) + length(regexp_extract(u, {_MARK})))"

PLACE_CORNER_TICKETS_SQL = f"""
WITH addr AS ({silver_addresses_cte()}), elig AS ({ELIGIBLE}),
n AS (
    SELECT row_number() OVER () AS rid, *, {street_v7(_AFTER)} AS cross_street
    FROM (SELECT *, upper(trim(street_name, ' ')) AS u FROM ({MATCH_CASCADE_SQL}) WHERE match_type = 'NONE')
    WHERE regexp_matches(u, {_MARK})
),
corners AS (SELECT DISTINCT boro_norm, st_name_norm, cross_street FROM n WHERE st_name_norm <> cross_street),
pairs AS (
    SELECT c.*, a.longitude, a.latitude, {metres_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS corner_m
    FROM corners c JOIN elig a ON a.boro_name = boro_norm AND a.st_name = st_name_norm
                   JOIN elig b ON b.boro_name = boro_norm AND b.st_name = cross_street
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY boro_norm, st_name_norm, cross_street ORDER BY round(corner_m, 6), longitude, latitude) AS place
    FROM pairs
)
SELECT n.summons_number, n.street_name, n.boro_norm, n.issuer_type, n.st_name_norm AS main_street, n.cross_street,
       b.longitude, b.latitude, b.corner_m
FROM n JOIN best b ON place = 1 AND b.boro_norm = n.boro_norm AND b.st_name_norm = n.st_name_norm AND b.cross_street = n.cross_street"""

_KEYS = f"""{street_v7('street_name')} AS st, {house_digits('house_number')} AS h, {county_v7('violation_county')} AS b"""

SHARE_GEOCODES_SQL = f"""
WITH located AS (SELECT *, {_KEYS} FROM geo_cache WHERE coords.lat IS NOT NULL AND coords.lon IS NOT NULL),
triples AS (SELECT *, {_KEYS} FROM (SELECT DISTINCT house_number, street_name, violation_county FROM parking_tickets))
SELECT house_number, street_name, violation_county,
       (SELECT struct_pack(lat := l.coords.lat, lon := l.coords.lon) FROM located l WHERE l.st = t.st AND l.h = t.h AND l.b = t.b
        ORDER BY l.coords.lat, l.coords.lon LIMIT 1) AS coords
FROM triples t
WHERE st <> '' AND h <> '' AND b <> 'UNKNOWN' AND EXISTS (SELECT 1 FROM located l WHERE l.st = t.st AND l.h = t.h AND l.b = t.b)
  AND NOT EXISTS (SELECT 1 FROM located l WHERE l.house_number IS NOT DISTINCT FROM t.house_number
      AND l.street_name IS NOT DISTINCT FROM t.street_name AND l.violation_county IS NOT DISTINCT FROM t.violation_county)"""
