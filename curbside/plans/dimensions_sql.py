"""DuckDB statements of what the dimension jobs return, used to check them."""

from __future__ import annotations

from curbside.plans import sqlkeys as k

LOAD_ADDRESS_DIMENSION_SQL = f"""
SELECT address_id, house_number, full_street_name AS street_name,
       TRY_CAST(boroughcode AS INTEGER) AS borough_code,
       {k.tolerant_coordinate('the_geom', 1)} AS longitude,
       {k.tolerant_coordinate('the_geom', 2)} AS latitude
FROM address_points"""

LOAD_VIOLATION_CODES_SQL = "SELECT * FROM violation_codes"

_TOTALS = """
    SELECT violation_code, TRY_CAST(trim(violation_code, ' ') AS BIGINT) AS code_number, count(*) AS tickets,
           CAST(sum(TRY_CAST(fine_amount AS BIGINT)) AS BIGINT) AS total_fine
    FROM parking_tickets GROUP BY violation_code"""

VIOLATION_CODE_SUMMARY_SQL = f"""
WITH t AS ({_TOTALS})
SELECT t.violation_code, t.code_number, c.violation_description, t.tickets, t.total_fine
FROM t LEFT JOIN violation_codes c ON c.violation_code = t.code_number"""

UNKNOWN_VIOLATION_CODES_SQL = f"""
WITH t AS ({_TOTALS})
SELECT violation_code, tickets FROM t
WHERE NOT EXISTS (SELECT 1 FROM violation_codes c WHERE c.violation_code = t.code_number)"""

_FINE = "CASE WHEN regexp_full_match(trim(fine_amount, ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST(fine_amount AS DECIMAL(38, 10)) END"

CHECK_TICKET_FINES_SQL = f"""
WITH t AS (
    SELECT summons_number, t.violation_code, {k.county_v7('violation_county')} AS boro_norm, fine_amount, {_FINE} AS fine, c.violation_code AS code,
           fine_other_areas AS other, CASE WHEN boro_norm IN ('MANHATTAN', 'UNKNOWN') THEN fine_manhattan_below_96 ELSE other END AS below
    FROM parking_tickets t LEFT JOIN violation_codes c ON c.violation_code = TRY_CAST(trim(t.violation_code, ' ') AS BIGINT)
)
SELECT summons_number, violation_code, boro_norm, fine_amount, least(other, below) AS min_fine, greatest(other, below) AS max_fine,
       CASE WHEN code IS NULL THEN 'unknown_code' WHEN fine IS NULL THEN 'no_fine' WHEN fine IN (other, below) THEN 'agrees' ELSE 'differs' END AS status
FROM t"""
