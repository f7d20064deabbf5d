"""DuckDB statements of what the linkage jobs return, used to check them.

The cascade is stated the slow, obvious way: an exact join, a band join over
every same-street pair, and a window that keeps the best candidate per
ticket row.
"""

from __future__ import annotations

from curbside.plans.sqlkeys import (
    borough_of_code,
    house_digits,
    silver_addresses_cte,
    silver_tickets_cte,
    street_v7,
    strict_coordinate,
)

SILVER_ADDRESSES_SQL = silver_addresses_cte()

SILVER_TICKETS_SQL = silver_tickets_cte()

ELIGIBLE = """SELECT * FROM addr
    WHERE st_name <> '' AND h_num_addr <> '' AND boro_name IS NOT NULL
      AND longitude IS NOT NULL AND latitude IS NOT NULL"""


def cascade_sql(source: str = "parking_tickets", prelude: str = "") -> str:
    """The gold rows of the tickets in relation ``source``; ``prelude`` may define it as a CTE."""
    return f"""
WITH {prelude}
addr AS ({silver_addresses_cte()}),
elig AS ({ELIGIBLE}),
t AS (SELECT row_number() OVER () AS rid, s.* FROM ({silver_tickets_cte(source)}) s),
exact AS (
    SELECT t.rid, e.longitude, e.latitude, e.h_num_addr, 0::BIGINT AS house_dist
    FROM t JOIN elig e
      ON t.st_name_norm = e.st_name AND t.h_num_norm = e.h_num_addr AND t.boro_norm = e.boro_name
),
band AS (
    SELECT t.rid, e.longitude, e.latitude, e.h_num_addr,
           abs(TRY_CAST(t.h_num_norm AS BIGINT) - TRY_CAST(e.h_num_addr AS BIGINT)) AS house_dist
    FROM t JOIN elig e ON t.st_name_norm = e.st_name AND t.boro_norm = e.boro_name
    WHERE t.h_num_norm <> '' AND TRY_CAST(t.h_num_norm AS BIGINT) IS NOT NULL
      AND TRY_CAST(e.h_num_addr AS BIGINT) IS NOT NULL
      AND abs(TRY_CAST(t.h_num_norm AS BIGINT) - TRY_CAST(e.h_num_addr AS BIGINT)) <= 4
      AND TRY_CAST(t.h_num_norm AS BIGINT) % 2 = TRY_CAST(e.h_num_addr AS BIGINT) % 2
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY rid ORDER BY house_dist, TRY_CAST(h_num_addr AS BIGINT), longitude, latitude) AS rn
    FROM (SELECT * FROM exact UNION ALL SELECT * FROM band)
)
SELECT t.* EXCLUDE (rid), r.longitude, r.latitude, r.h_num_addr,
       CAST(r.house_dist AS INTEGER) AS house_dist,
       CASE WHEN r.rid IS NULL THEN 'NONE' WHEN r.house_dist = 0 THEN 'EXACT' ELSE 'FUZZY' END AS match_type
FROM t LEFT JOIN ranked r ON r.rid = t.rid AND r.rn = 1
"""


MATCH_CASCADE_SQL = cascade_sql()

_GOLD = f"WITH gold AS ({MATCH_CASCADE_SQL})"

MAP_READY_TICKETS_SQL = f"""{_GOLD}
SELECT * FROM gold WHERE issuer_type = 'OFFICER' AND match_type IN ('EXACT', 'FUZZY')"""

TIER_COUNTS_SQL = f"""{_GOLD}
SELECT match_type, count(*) AS tickets,
       count(*) FILTER (WHERE issuer_type = 'OFFICER') AS officer_tickets,
       count(*) FILTER (WHERE issuer_type = 'OFFICER' AND match_type <> 'NONE') AS map_ready
FROM gold GROUP BY match_type"""

OFFICER_TIER_SHARE_SQL = f"""{_GOLD}
SELECT match_type, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER () AS percentage
FROM gold WHERE issuer_type = 'OFFICER' GROUP BY match_type"""

OFFICER_FAILED_STREETS_SQL = f"""{_GOLD}
SELECT street_name, count(*) AS count FROM gold
WHERE issuer_type = 'OFFICER' AND match_type = 'NONE'
GROUP BY street_name ORDER BY count DESC, street_name ASC NULLS FIRST LIMIT 10"""

MATCH_RATE_BY_BOROUGH_SQL = f"""{_GOLD}
SELECT boro_norm, count(*) AS tickets,
       count(*) FILTER (WHERE match_type = 'EXACT') AS exact,
       count(*) FILTER (WHERE match_type = 'FUZZY') AS fuzzy,
       count(*) FILTER (WHERE match_type = 'NONE') AS none,
       count(*) FILTER (WHERE match_type <> 'NONE') * 100.0 / count(*) AS located_pct
FROM gold GROUP BY boro_norm"""

MATCH_RATE_BY_PRECINCT_SQL = f"""{_GOLD}
SELECT violation_precinct, count(*) AS tickets,
       count(*) FILTER (WHERE match_type <> 'NONE') AS located,
       count(*) FILTER (WHERE match_type <> 'NONE') * 100.0 / count(*) AS located_pct
FROM gold WHERE issuer_type = 'OFFICER' GROUP BY violation_precinct"""

DAILY_LOCATED_TICKETS_SQL = f"""{_GOLD}
SELECT TRY_STRPTIME(substr(issue_date, 1, 10), '%Y-%m-%d')::DATE AS issue_day, boro_norm,
       count(*) AS tickets,
       count(*) FILTER (WHERE match_type <> 'NONE') AS located,
       count(*) FILTER (WHERE match_type <> 'NONE' AND issuer_type = 'OFFICER') AS officer_located
FROM gold WHERE TRY_STRPTIME(substr(issue_date, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY ALL"""

TICKET_HOTSPOTS_SQL = f"""{_GOLD}
SELECT st_name_norm, h_num_addr, boro_norm, count(*) AS tickets,
       count(*) FILTER (WHERE match_type = 'EXACT') * 1.0 / count(*) AS exact_share
FROM gold WHERE issuer_type = 'OFFICER' AND match_type <> 'NONE'
GROUP BY ALL ORDER BY tickets DESC, st_name_norm, h_num_addr, boro_norm LIMIT 100"""

MAP_DENSITY_GRID_SQL = f"""{_GOLD}
SELECT CAST(floor(longitude / 0.01) AS INTEGER) AS cell_x, CAST(floor(latitude / 0.01) AS INTEGER) AS cell_y,
       count(*) AS tickets
FROM gold WHERE issuer_type = 'OFFICER' AND match_type <> 'NONE' GROUP BY ALL"""

SAMPLE_MATCHED_ROWS_SQL = f"""{_GOLD}
SELECT summons_number, h_num_norm, st_name_norm, boro_norm, longitude, latitude, match_type
FROM gold WHERE match_type <> 'NONE' AND summons_number IS NOT NULL
ORDER BY ALL NULLS FIRST LIMIT 10"""

EXACT_MATCH_FANOUT_SQL = f"""
WITH addr AS ({silver_addresses_cte()}), t AS ({silver_tickets_cte()})
SELECT t.summons_number, t.st_name_norm, t.h_num_norm, t.boro_norm, a.longitude, a.latitude,
       CASE WHEN a.longitude IS NOT NULL THEN 'EXACT' ELSE 'NONE' END AS match_type
FROM t LEFT JOIN addr a
  ON t.st_name_norm = a.st_name AND t.h_num_norm = a.h_num_addr AND t.boro_norm = a.boro_name"""

NEARBY_CANDIDATES_SQL = f"""
WITH addr AS ({silver_addresses_cte()}), elig AS ({ELIGIBLE}), t AS ({silver_tickets_cte()})
SELECT t.summons_number, t.st_name_norm, t.boro_norm, t.h_num_norm, e.h_num_addr, e.longitude, e.latitude,
       CAST(abs(TRY_CAST(t.h_num_norm AS BIGINT) - TRY_CAST(e.h_num_addr AS BIGINT)) AS INTEGER) AS house_dist
FROM t JOIN elig e ON t.st_name_norm = e.st_name AND t.boro_norm = e.boro_name
WHERE t.st_name_norm <> '' AND t.h_num_norm <> '' AND t.boro_norm <> 'UNKNOWN'
  AND TRY_CAST(t.h_num_norm AS BIGINT) IS NOT NULL AND TRY_CAST(e.h_num_addr AS BIGINT) IS NOT NULL
  AND abs(TRY_CAST(t.h_num_norm AS BIGINT) - TRY_CAST(e.h_num_addr AS BIGINT)) <= 4
  AND TRY_CAST(t.h_num_norm AS BIGINT) % 2 = TRY_CAST(e.h_num_addr AS BIGINT) % 2"""

AMBIGUOUS_ADDRESS_KEYS_SQL = f"""
WITH addr AS ({silver_addresses_cte()}), elig AS ({ELIGIBLE})
SELECT st_name, h_num_addr, boro_name, count(DISTINCT (longitude, latitude)) AS points
FROM elig GROUP BY ALL HAVING count(DISTINCT (longitude, latitude)) >= 2"""

INFER_UNKNOWN_BOROUGH_SQL = f"""
WITH addr AS ({silver_addresses_cte()}), elig AS ({ELIGIBLE}), t AS ({silver_tickets_cte()}),
one AS (SELECT st_name, min(boro_name) AS boro FROM elig GROUP BY st_name HAVING count(DISTINCT boro_name) = 1)
SELECT t.summons_number, t.violation_county, t.st_name_norm, one.boro AS inferred_borough
FROM t LEFT JOIN one ON t.st_name_norm = one.st_name
WHERE t.boro_norm = 'UNKNOWN' AND t.st_name_norm <> ''"""

WIDER_GAP_PROFILE_SQL = f"""{_GOLD},
addr AS ({silver_addresses_cte()}), elig AS ({ELIGIBLE}),
unplaced AS (
    SELECT row_number() OVER () AS rid, * FROM gold
    WHERE match_type = 'NONE' AND st_name_norm <> '' AND boro_norm <> 'UNKNOWN'
      AND TRY_CAST(h_num_norm AS BIGINT) IS NOT NULL),
nearest AS (
    SELECT u.rid, min(abs(TRY_CAST(u.h_num_norm AS BIGINT) - TRY_CAST(e.h_num_addr AS BIGINT))) AS gap
    FROM unplaced u JOIN elig e ON u.st_name_norm = e.st_name AND u.boro_norm = e.boro_name
    WHERE TRY_CAST(e.h_num_addr AS BIGINT) IS NOT NULL
      AND TRY_CAST(u.h_num_norm AS BIGINT) % 2 = TRY_CAST(e.h_num_addr AS BIGINT) % 2
      AND abs(TRY_CAST(u.h_num_norm AS BIGINT) - TRY_CAST(e.h_num_addr AS BIGINT)) <= 20
    GROUP BY u.rid)
SELECT CAST(n.gap AS INTEGER) AS nearest_gap, count(*) AS tickets
FROM unplaced u LEFT JOIN nearest n ON n.rid = u.rid GROUP BY 1"""

STREET_CODE_AGREEMENT_SQL = f"""{_GOLD},
codes AS (
    SELECT DISTINCT {street_v7('full_street_name')} AS st, {borough_of_code('boroughcode')} AS b, street_code
    FROM address_points
    WHERE {street_v7('full_street_name')} <> '' AND {house_digits('house_number')} <> ''
      AND {borough_of_code('boroughcode')} IS NOT NULL
      AND {strict_coordinate('the_geom', 1)} IS NOT NULL AND {strict_coordinate('the_geom', 2)} IS NOT NULL),
v AS (
    SELECT g.match_type, CASE
        WHEN g.street_code1 IS NULL THEN 'unknown'
        WHEN EXISTS (SELECT 1 FROM codes c WHERE c.st = g.st_name_norm AND c.b = g.boro_norm
                     AND c.street_code = g.street_code1) THEN 'agrees'
        ELSE 'differs' END AS verdict
    FROM gold g WHERE g.match_type IN ('EXACT', 'FUZZY'))
SELECT match_type, count(*) AS tickets,
       count(*) FILTER (WHERE verdict = 'agrees') AS agrees,
       count(*) FILTER (WHERE verdict = 'differs') AS differs,
       count(*) FILTER (WHERE verdict = 'unknown') AS unknown
FROM v GROUP BY match_type"""
