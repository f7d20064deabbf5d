"""DuckDB statements of what the streaming jobs hold once the log is drained."""

from __future__ import annotations

from curbside.plans.ingest_sql import BRONZE_SQL, GOLD_FROM_MESSAGES_SQL, QUARANTINED_MESSAGES_SQL, one_per_ticket
from curbside.plans.linkage_sql import cascade_sql

ARCHIVE_TICKET_STREAM_SQL = "SELECT TRY(decode(value)) AS value FROM summons_messages"

STREAM_INGEST_DEDUP_SQL = BRONZE_SQL

STREAM_QUARANTINE_SQL = QUARANTINED_MESSAGES_SQL

STREAM_MATCH_CASCADE_SQL = GOLD_FROM_MESSAGES_SQL

STREAM_TIER_COUNTS_SQL = f"""
WITH gold AS ({GOLD_FROM_MESSAGES_SQL})
SELECT match_type, count(*) AS tickets,
       count(*) FILTER (WHERE issuer_type = 'OFFICER') AS officer_tickets,
       count(*) FILTER (WHERE issuer_type = 'OFFICER' AND match_type <> 'NONE') AS map_ready
FROM gold GROUP BY match_type"""

STREAM_CURRENT_GOLD_SQL = cascade_sql("latest", prelude=f"latest AS ({one_per_ticket('DESC')}),")
