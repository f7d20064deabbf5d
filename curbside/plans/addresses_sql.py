"""DuckDB statements of what the address jobs return, used to check them."""

from __future__ import annotations

from curbside.plans import sqlkeys as k
from curbside.plans.linkage_sql import MATCH_CASCADE_SQL
from curbside.schemas import TICKET_FIELDS

_FIELDS = ", ".join(TICKET_FIELDS)
_NEWEST = "modified DESC, created DESC, source, lon NULLS LAST, lat NULLS LAST, house NULLS LAST, street NULLS LAST"

CURRENT_ADDRESS_TABLE_SQL = f"""
WITH records AS (
    SELECT address_id, house_number AS house, full_street_name AS street, boroughcode, street_code,
           {k.tolerant_coordinate('the_geom', 1)} AS lon, {k.tolerant_coordinate('the_geom', 2)} AS lat, created, modified, 0 AS source
    FROM address_points
    UNION ALL
    SELECT address_id, h_no, st_name, NULL, NULL, lon, lat, created, modified, 1 FROM address_shapes
)
SELECT address_id,
       first(house ORDER BY {_NEWEST}) FILTER (WHERE house IS NOT NULL) AS house_number,
       first(street ORDER BY {_NEWEST}) FILTER (WHERE street IS NOT NULL) AS street_name,
       first(boroughcode ORDER BY {_NEWEST}) FILTER (WHERE source = 0) AS boroughcode,
       first(street_code ORDER BY {_NEWEST}) FILTER (WHERE source = 0) AS street_code,
       first(lon ORDER BY {_NEWEST}) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS longitude,
       first(lat ORDER BY {_NEWEST}) FILTER (WHERE lon IS NOT NULL AND lat IS NOT NULL) AS latitude,
       first(modified ORDER BY {_NEWEST}) AS modified
FROM records GROUP BY address_id"""


def metres_sql(lat: str, lon: str, to_lat: str, to_lon: str) -> str:
    """Great-circle distance in metres between two positions in degrees."""
    half = (f"pow(sin(radians({to_lat} - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians({to_lat})) "
            f"* pow(sin(radians({to_lon} - {lon}) / 2), 2)")
    return f"2 * 6371000 * asin(sqrt(least(1, {half})))"


# The cascade over the current addresses: their position is written as the text it is read from.
_AFTER = MATCH_CASCADE_SQL.replace("FROM address_points", f"""FROM (
    SELECT street_name AS full_street_name, house_number, boroughcode,
           'POINT (' || format('{{:.17f}}', longitude) || ' ' || format('{{:.17f}}', latitude) || ')' AS the_geom
    FROM ({CURRENT_ADDRESS_TABLE_SQL}))""")

# Both cascades keep all ticket columns, and equal tickets are placed equally, so distinct rows can be joined.
UPDATE_MAP_ADDRESSES_SQL = f"""
WITH before AS (SELECT *, row_number() OVER (ORDER BY {_FIELDS}) AS rid FROM (SELECT * EXCLUDE (
        longitude, latitude, h_num_addr, house_dist, match_type), longitude, latitude FROM ({MATCH_CASCADE_SQL})) WHERE issuer_type = 'OFFICER'),
after AS (SELECT *, row_number() OVER (ORDER BY {_FIELDS}) AS rid FROM (SELECT * EXCLUDE (
        longitude, latitude, h_num_addr, house_dist, match_type), longitude, latitude FROM ({_AFTER})) WHERE issuer_type = 'OFFICER'),
pairs AS (
    SELECT b.summons_number, b.longitude AS old_longitude, b.latitude AS old_latitude, a.longitude, a.latitude
    FROM before b JOIN after a USING (rid)
)
SELECT summons_number,
       CASE WHEN old_latitude IS NULL THEN 'added' WHEN latitude IS NULL THEN 'removed' ELSE 'moved' END AS change,
       old_longitude, old_latitude, longitude, latitude
FROM pairs
WHERE (old_latitude IS NULL) <> (latitude IS NULL)
   OR old_latitude IS NOT NULL AND latitude IS NOT NULL AND {metres_sql('old_latitude', 'old_longitude', 'latitude', 'longitude')} > 1"""
