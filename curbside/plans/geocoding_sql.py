"""DuckDB statements of what the geocoding jobs return, used to check them."""

from __future__ import annotations

from curbside.plans import sqlkeys as k
from curbside.plans.ingest_sql import decoded_sql
from curbside.plans.linkage_sql import MATCH_CASCADE_SQL
from curbside.schemas import TICKET_FIELDS

_SAME = """x.house_number IS NOT DISTINCT FROM y.house_number
    AND x.street_name IS NOT DISTINCT FROM y.street_name
    AND x.violation_county IS NOT DISTINCT FROM y.violation_county"""

RESOLVER = f"""
    SELECT st, h, b, lat, lon FROM (
        SELECT *, row_number() OVER (PARTITION BY st, h, b ORDER BY address_id) AS rn FROM (
            SELECT {k.street_v7('full_street_name')} AS st, {k.house_digits('house_number')} AS h,
                   {k.borough_of_code('boroughcode')} AS b, address_id,
                   {k.strict_coordinate('the_geom', 1)} AS lon, {k.strict_coordinate('the_geom', 2)} AS lat
            FROM address_points)
        WHERE st <> '' AND h <> '' AND b IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL)
    WHERE rn = 1"""


def resolved_sql(triples: str) -> str:
    """The rows of ``triples`` (house_number, street_name, violation_county) with resolver coords."""
    return f"""
    SELECT x.house_number, x.street_name, x.violation_county,
           CASE WHEN x.house_number <> '' AND x.street_name <> '' AND r.lat IS NOT NULL
                THEN {{'lat': r.lat, 'lon': r.lon}} END AS coords
    FROM ({triples}) x
    LEFT JOIN ({RESOLVER}) r
      ON r.st = {k.street_v7('x.street_name')} AND r.h = {k.house_digits('x.house_number')}
     AND r.b = {k.county_v7('x.violation_county')}"""


_TRIPLES = "SELECT DISTINCT house_number, street_name, violation_county FROM parking_tickets"

_MISSES = f"""
    SELECT * FROM ({_TRIPLES}) x
    WHERE NOT EXISTS (SELECT 1 FROM geo_cache y WHERE {_SAME})"""


def best_cache_sql(cache: str) -> str:
    """One row per cached triple with the smallest located coords (NULL when only misses)."""
    return f"""
    SELECT house_number, street_name, violation_county,
           min(CASE WHEN coords IS NOT NULL THEN {{'lat': coords.lat, 'lon': coords.lon}} END) AS coords
    FROM ({cache}) GROUP BY ALL"""


def enriched_sql(cache: str) -> str:
    columns = ", ".join(f"x.{c}" for c in TICKET_FIELDS)
    return f"""
    SELECT {columns}, y.coords FROM parking_tickets x
    LEFT JOIN ({best_cache_sql(cache)}) y ON {_SAME}"""


GEOCODE_CACHE_MISSES_SQL = _MISSES

ENRICH_WITH_CACHE_SQL = enriched_sql("SELECT * FROM geo_cache")

GEOCODE_CACHE_COVERAGE_SQL = f"""
WITH j AS (
    SELECT y.coords, y.cached
    FROM parking_tickets x
    LEFT JOIN (SELECT *, true AS cached FROM ({best_cache_sql('SELECT * FROM geo_cache')})) y ON {_SAME})
SELECT count(*) AS tickets,
       count(*) FILTER (WHERE coords IS NOT NULL) AS hit,
       count(*) FILTER (WHERE cached AND coords IS NULL) AS known_miss,
       count(*) FILTER (WHERE cached IS NULL) AS uncached
FROM j"""


def _query(style: str) -> str:
    if style == "raw":
        area = "coalesce(violation_county, 'None')"
        city = "NYC"
    else:
        codes = {"console": ("B", "New York City"), "cached": ("BX", "NYC")}[style]
        area = (f"CASE violation_county WHEN 'K' THEN 'Brooklyn' WHEN 'M' THEN 'Manhattan' WHEN 'Q' THEN 'Queens' "
                f"WHEN '{codes[0]}' THEN 'Bronx' WHEN 'R' THEN 'Staten Island' ELSE 'NY' END")
        city = codes[1]
    return (f"CASE WHEN house_number <> '' AND street_name <> '' "
            f"THEN house_number || ' ' || street_name || ', ' || {area} || ', {city}' END")


GEOCODE_QUERY_STRINGS_SQL = f"""
SELECT house_number, street_name, violation_county,
       {_query('console')} AS query_console, {_query('cached')} AS query_cached, {_query('raw')} AS query_raw
FROM ({_TRIPLES})"""

GEOCODE_DISTINCT_ADDRESSES_SQL = resolved_sql(_TRIPLES)

_MESSAGE_TRIPLES = f"""
    SELECT house_number, street_name, violation_county
    FROM ({decoded_sql(['house_number', 'street_name', 'violation_county'], [])}) WHERE ok"""

GEOCODE_MESSAGE_ADDRESSES_SQL = f"""
WITH m AS ({_MESSAGE_TRIPLES}),
r AS ({resolved_sql('SELECT DISTINCT * FROM m')})
SELECT x.house_number, x.street_name, x.violation_county, y.coords.lat AS lat, y.coords.lon AS lon
FROM m x LEFT JOIN r y ON {_SAME}"""

_REFRESHED = f"SELECT * FROM geo_cache UNION ALL ({resolved_sql(_MISSES)})"

REFRESH_GEOCODE_CACHE_SQL = _REFRESHED

PUBLISH_MAP_DOCUMENTS_SQL = f"""
SELECT *, {{'lat': coords.lat, 'lon': coords.lon}} AS location
FROM ({enriched_sql(_REFRESHED)}) WHERE coords IS NOT NULL"""

PUBLISH_MAP_UNCACHED_SQL = f"""
SELECT * EXCLUDE (coords), {{'lat': coords.lat, 'lon': coords.lon}} AS location
FROM ({enriched_sql(resolved_sql(_TRIPLES))}) WHERE coords IS NOT NULL"""

PLACEMENT_ACCURACY_SQL = f"""
WITH gold AS ({MATCH_CASCADE_SQL}), known AS (
    SELECT house_number, street_name, violation_county, min(coords) AS c FROM geo_cache
    WHERE coords.lat IS NOT NULL AND coords.lon IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT match_type, boro_norm, 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(y.c.lat - latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(y.c.lat)) * sin(radians(y.c.lon - longitude) / 2) ** 2))) AS m
    FROM gold x JOIN known y ON {_SAME} WHERE match_type <> 'NONE')
SELECT match_type, boro_norm, count(*) AS compared, avg(m) AS mean_m, median(m) AS median_m, max(m) AS max_m
FROM pairs GROUP BY ALL"""
