"""DuckDB statements of what the profiling jobs return, used to check them."""

from __future__ import annotations

from curbside.plans import sqlkeys as k

NORMALIZE_STREET_NAMES_SQL = f"""
SELECT street_name,
       {k.street_basic('street_name')} AS key_basic,
       {k.street_compact('street_name')} AS key_compact,
       {k.street_stopword('street_name')} AS key_stopword,
       {k.street_v5('street_name')} AS key_v5,
       {k.street_v6('street_name')} AS key_v6,
       {k.street_v7('street_name')} AS key_v7
FROM (SELECT DISTINCT street_name FROM parking_tickets WHERE street_name IS NOT NULL)"""

NORMALIZE_HOUSE_NUMBERS_SQL = f"""
SELECT house_number,
       {k.house_basic('house_number')} AS key_basic,
       {k.house_compact('house_number')} AS key_compact,
       {k.house_first('house_number')} AS key_first,
       {k.house_digits('house_number')} AS key_digits
FROM (SELECT DISTINCT house_number FROM parking_tickets WHERE house_number IS NOT NULL)"""

COUNTY_PROFILE_TABLE_SQL = f"""
SELECT violation_county,
       {k.county_bronze('violation_county')} AS borough_bronze,
       {k.county_v7('violation_county')} AS borough_v7,
       {k.county_v6('violation_county')} AS borough_v6,
       {k.county_extended('violation_county')} AS borough_extended
FROM (SELECT DISTINCT violation_county FROM parking_tickets)"""

BRONZE_BOROUGH_COUNTS_SQL = f"""
SELECT {k.county_bronze('violation_county')} AS borough_name, count(*) AS tickets
FROM parking_tickets GROUP BY 1"""

VALUE_DOMAIN_PROFILE_SQL = """
SELECT 'boroughcode' AS domain, boroughcode AS value, count(*) AS rows FROM address_points GROUP BY 2
UNION ALL
SELECT 'violation_county' AS domain, violation_county AS value, count(*) AS rows FROM parking_tickets GROUP BY 2"""

TICKET_DEDUPE_SUMMARY_SQL = """
SELECT count(*) AS raw_rows,
       count(DISTINCT summons_number) AS distinct_ids,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM parking_tickets)) AS distinct_rows,
       count(*) FILTER (WHERE summons_number IS NULL) AS null_id_rows
FROM parking_tickets"""

ADDRESS_GEOMETRY_CHECK_SQL = f"""
WITH g AS (
    SELECT CASE
        WHEN the_geom IS NULL THEN 'missing'
        WHEN regexp_full_match(the_geom, 'POINT \\(([-0-9.]+) ([-0-9.]+)\\)')
             AND {k.strict_coordinate('the_geom', 1)} IS NOT NULL
             AND {k.strict_coordinate('the_geom', 2)} IS NOT NULL THEN 'strict'
        WHEN {k.tolerant_coordinate('the_geom', 1)} IS NOT NULL THEN 'tolerant'
        ELSE 'unparsed' END AS kind
    FROM address_points)
SELECT count(*) AS total,
       count(*) FILTER (WHERE kind = 'strict') AS strict_ok,
       count(*) FILTER (WHERE kind = 'tolerant') AS tolerant_only,
       count(*) FILTER (WHERE kind = 'unparsed') AS unparsed,
       count(*) FILTER (WHERE kind = 'missing') AS missing
FROM g"""
