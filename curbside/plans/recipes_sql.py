"""DuckDB statements of what the recipe jobs return, used to check them."""

from __future__ import annotations

from curbside.plans import sqlkeys as k


def _rate(flags: str) -> str:
    return f"""
WITH f AS ({flags})
SELECT count(*) AS tickets, count(*) FILTER (WHERE matched) AS matched,
       count(*) - count(*) FILTER (WHERE matched) AS failed,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE matched) * 100.0 / count(*) END AS match_pct
FROM f"""


MATCH_RATE_BASIC_SQL = _rate(f"""
    WITH t AS (SELECT {k.house_basic('house_number')} AS h, {k.street_basic('street_name')} AS s,
                      {k.county_v7('violation_county')} AS b FROM parking_tickets),
         a AS (SELECT {k.house_basic('house_number')} AS h, {k.street_basic('full_street_name')} AS s,
                      {k.borough_of_code('boroughcode')} AS b FROM address_points)
    SELECT EXISTS (SELECT 1 FROM a WHERE a.h = t.h AND a.s = t.s AND a.b = t.b) AS matched FROM t""")

MATCH_RATE_COMPACT_SQL = _rate(f"""
    WITH t AS (SELECT {k.house_compact("coalesce(house_number, '')")} AS h,
                      {k.street_compact("coalesce(street_name, '')")} AS s FROM parking_tickets),
         a AS (SELECT {k.house_compact("coalesce(h_no, '')")} AS h,
                      {k.street_compact("coalesce(st_name, '')")} AS s FROM address_shapes)
    SELECT EXISTS (SELECT 1 FROM a WHERE a.h = t.h AND a.s = t.s) AS matched FROM t""")

MATCH_RATE_STOPWORD_SQL = _rate(f"""
    WITH t AS (SELECT summons_number, {k.house_first('house_number')} AS h,
                      {k.street_stopword('street_name')} AS s FROM parking_tickets),
         a AS (SELECT {k.house_first('house_number')} AS h, {k.street_stopword('full_street_name')} AS s
               FROM address_points WHERE {k.tolerant_coordinate('the_geom', 1)} IS NOT NULL)
    SELECT summons_number, bool_or(EXISTS (SELECT 1 FROM a WHERE a.h = t.h AND a.s = t.s)) AS matched
    FROM t WHERE summons_number IS NOT NULL AND h IS NOT NULL GROUP BY summons_number""")

_V6_FLAGS = f"""
    WITH t AS (SELECT {k.street_v6('street_name')} AS st_name, {k.house_digits('house_number')} AS h_num,
                      {k.county_v6('violation_county')} AS boro_name FROM parking_tickets),
         a AS (SELECT DISTINCT {k.street_v6('full_street_name')} AS st_name, {k.house_digits('house_number')} AS h_num,
                      {k.borough_of_code('boroughcode')} AS boro_name, {k.strict_coordinate('the_geom', 1)} AS longitude
               FROM address_points)
    SELECT t.*, EXISTS (SELECT 1 FROM a WHERE a.st_name = t.st_name AND a.h_num = t.h_num
                        AND a.boro_name = t.boro_name AND a.longitude IS NOT NULL) AS matched
    FROM t WHERE h_num IS NOT NULL AND h_num <> ''"""

MATCH_RATE_V6_SQL = f"""
WITH f AS ({_V6_FLAGS}),
c AS (SELECT count(*) AS tickets, count(*) FILTER (WHERE matched) AS matched,
             count(*) FILTER (WHERE boro_name <> 'UNKNOWN') AS known_tickets,
             count(*) FILTER (WHERE boro_name <> 'UNKNOWN' AND matched) AS known_matched FROM f)
SELECT tickets, matched, known_tickets, known_matched,
       CASE WHEN tickets = 0 THEN 0.0 ELSE matched * 100.0 / tickets END AS match_pct,
       CASE WHEN known_tickets = 0 THEN 0.0 ELSE known_matched * 100.0 / known_tickets END AS known_match_pct
FROM c"""

V6_FAILED_KEYS_SQL = f"""
WITH f AS ({_V6_FLAGS})
SELECT DISTINCT st_name, h_num, boro_name FROM f WHERE NOT matched AND boro_name <> 'UNKNOWN'
ORDER BY st_name NULLS FIRST, h_num NULLS FIRST, boro_name NULLS FIRST LIMIT 20"""

_STOPWORD_FAILURES = f"""
    WITH t AS (SELECT summons_number, house_number AS original_house, {k.house_first('house_number')} AS h_k,
                      street_name AS original_street, {k.street_stopword('street_name', report=True)} AS s_k
               FROM parking_tickets WHERE summons_number IS NOT NULL),
         a AS (SELECT {k.house_first('house_number')} AS h_k,
                      {k.street_stopword('full_street_name', report=True)} AS s_k FROM address_points)
    SELECT DISTINCT * FROM t WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.h_k = t.h_k AND a.s_k = t.s_k)"""

STOPWORD_FAILURES_SQL = _STOPWORD_FAILURES

STOPWORD_FAILED_STREETS_SQL = f"""
WITH f AS ({_STOPWORD_FAILURES})
SELECT original_street, count(*) AS count FROM f GROUP BY original_street
ORDER BY count DESC, original_street ASC NULLS FIRST LIMIT 20"""
