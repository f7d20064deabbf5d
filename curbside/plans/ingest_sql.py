"""DuckDB statements of what the ingest jobs return, used to check them."""

from __future__ import annotations

from curbside.plans.linkage_sql import cascade_sql
from curbside.schemas import INTEGER_FIELDS, SHORT_FIELDS, TICKET_FIELDS


def _field(name: str, integer: bool) -> str:
    text = f"json_extract_string(txt, '$.{name}')"
    if integer:
        return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS INTEGER) END AS {name}"
    return f"{text} AS {name}"


def decoded_sql(fields: list[str], integers: list[str]) -> str:
    """Every message with ``ok`` (UTF-8 text of one JSON object) and its decoded fields."""
    values = ",\n       ".join(_field(f, f in integers) for f in fields)
    return f"""
    WITH m AS (SELECT topic_partition, msg_offset, msg_time, TRY(decode(value)) AS txt FROM summons_messages),
    v AS (SELECT *, coalesce(TRY(json_valid(txt) AND json_type(txt) = 'OBJECT'), false) AS ok FROM m)
    SELECT topic_partition, msg_offset, msg_time, ok, txt,
       {values}
    FROM v"""


_FULL = decoded_sql(TICKET_FIELDS, INTEGER_FIELDS)
_COLUMNS = ", ".join(TICKET_FIELDS)



def one_per_ticket(direction: str) -> str:
    """The fields of each summons number's first message; with DESC, of its last."""
    order = ", ".join(f"{c} {direction}" for c in ("msg_time", "topic_partition", "msg_offset"))
    return f"""
    SELECT {_COLUMNS} FROM (
        SELECT *, row_number() OVER (PARTITION BY summons_number ORDER BY {order}) AS rn
        FROM ({_FULL}) WHERE ok AND summons_number IS NOT NULL)
    WHERE rn = 1"""


BRONZE_SQL = one_per_ticket("ASC")

INGEST_TICKETS_BRONZE_SQL = BRONZE_SQL

INGEST_TICKETS_SHORT_SQL = f"""
SELECT {", ".join(SHORT_FIELDS)} FROM ({decoded_sql(SHORT_FIELDS, [])}) WHERE ok"""

QUARANTINED_MESSAGES_SQL = f"""
SELECT topic_partition, msg_offset, msg_time, txt AS value,
       CASE WHEN NOT ok THEN 'malformed' ELSE 'no_id' END AS reason
FROM ({_FULL}) WHERE NOT ok OR summons_number IS NULL"""

DUPLICATE_SUMMONS_REPORT_SQL = f"""
SELECT summons_number, count(*) AS messages FROM ({_FULL})
WHERE ok AND summons_number IS NOT NULL GROUP BY summons_number HAVING count(*) >= 2"""

INGEST_DATE_RANGE_SQL = f"""
SELECT min(issue_date) AS min_date, max(issue_date) AS max_date, count(*) AS total_count FROM ({BRONZE_SQL})"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT *, TRY_STRPTIME(substr(issue_date, 1, 10), '%Y-%m-%d')::DATE AS day
           FROM ({_FULL}) WHERE ok AND summons_number IS NOT NULL),
l AS (SELECT *, CAST(floor((epoch_us(msg_time) - epoch_us(day::TIMESTAMP)) / 86400000000.0) AS INTEGER) AS lag_days
      FROM d WHERE day IS NOT NULL)
SELECT topic_partition, msg_offset, summons_number, issue_date, msg_time, lag_days FROM l WHERE lag_days > 30"""

MERGE_MESSAGES_INTO_TICKETS_SQL = f"""
WITH n AS ({BRONZE_SQL})
SELECT {_COLUMNS} FROM parking_tickets p
WHERE p.summons_number IS NULL OR p.summons_number NOT IN (SELECT summons_number FROM n)
UNION ALL SELECT * FROM n"""

GOLD_FROM_MESSAGES_SQL = cascade_sql("bronze", prelude=f"bronze AS ({BRONZE_SQL}),")
