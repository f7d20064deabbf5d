"""Ticket ingest from the message log: decode, quarantine, deduplicate, land.

Jobs take a session and the warehouse folder holding ``summons_messages``
(and ``parking_tickets`` / ``address_points`` where they need them). Tables
they write overwrite the current version in the session's shared work folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import link
from curbside.operators.dedupe import MESSAGE_ORDER, duplicate_keys, earliest_per_key, field_changes, ingest_summary
from curbside.operators.joins import broadcast_if_small
from curbside.operators.reports import issue_day
from curbside.operators.silver import prepare_addresses, prepare_tickets
from curbside.plans.linkage import addresses_table, overwrite, tickets_table
from curbside.schemas import SHORT_FIELDS, TICKET_FIELDS
from curbside.session import new_output
from curbside.sources.current import CurrentTable, current_path
from curbside.sources.messages import decode_json, decoded_ok, quarantined
from curbside.sources.tables import read_named, spread, write_table


def messages_table(spark: SparkSession, root: str) -> DataFrame:
    """The ticket message log, spread over all cores for decoding."""
    return spread(read_named(spark, root, "summons_messages"))


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its 37 decoded fields and decode status."""
    return decode_json(messages_table(spark, root))


def bronze_rows(decoded: DataFrame) -> DataFrame:
    """One row per summons number: its earliest message by time, partition, offset."""
    return earliest_per_key(decoded_ok(decoded), "summons_number", MESSAGE_ORDER, TICKET_FIELDS)


@dataclass
class IngestResult:
    bronze: DataFrame
    quarantine: DataFrame
    duplicates: DataFrame
    summary: DataFrame


def ingest_tickets(spark: SparkSession, messages: DataFrame, bronze_path: str, work: str) -> IngestResult:
    """Decode once, set bad messages aside, check duplicates, keep the earliest message per id.

    The decoded log is written to ``work`` first so that every later step
    reads it instead of decoding again. Duplicate ids are counted before
    deduplication. The table at ``bronze_path`` is overwritten (see ``CurrentTable``); the date
    range and row count of what landed there are recorded in ``work``, a new folder, as ``summary``.
    """
    write_table(decode_json(messages), f"{work}/decoded")
    decoded = spark.read.parquet(f"{work}/decoded")
    write_table(quarantined(decoded), f"{work}/quarantine")
    write_table(duplicate_keys(decoded_ok(decoded), "summons_number", "messages"), f"{work}/duplicates")
    bronze = CurrentTable(spark, bronze_path).replace(bronze_rows(decoded))
    write_table(ingest_summary(bronze), f"{work}/summary")
    return IngestResult(
        bronze=bronze,
        quarantine=spark.read.parquet(f"{work}/quarantine"),
        duplicates=spark.read.parquet(f"{work}/duplicates"),
        summary=spark.read.parquet(f"{work}/summary"),
    )


def ingest_tickets_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The bronze ticket table: one row per summons number from the message log."""
    result = ingest_tickets(
        spark, messages_table(spark, root), current_path(spark, root, "bronze_tickets"), new_output(spark, "ingest")
    )
    return result.bronze


def land_short_tickets(spark: SparkSession, messages: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Land every decodable message in the 8-field short layout, without deduplication.

    The decoded log is staged once; undecodable messages go to ``quarantine``
    and the rest overwrites the raw ticket table at ``path``, which is returned.
    """
    staged = f"{quarantine}-decoded"
    write_table(decode_json(messages, SHORT_FIELDS, [], id_field=None), staged)
    decoded = spark.read.parquet(staged)
    write_table(quarantined(decoded), quarantine)
    return CurrentTable(spark, path).replace(decoded_ok(decoded).select(*SHORT_FIELDS))


def ingest_tickets_short(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable message in the 8-field short layout, without deduplication."""
    return land_short_tickets(
        spark, messages_table(spark, root), current_path(spark, root, "raw_tickets"), new_output(spark, "quarantine")
    )


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages the ingest sets aside: undecodable payloads and decoded messages without an id."""
    return quarantined(decoded_messages(spark, root))


def duplicate_summons_report(spark: SparkSession, root: str) -> DataFrame:
    """Summons numbers carried by two or more decoded messages, counted before deduplication."""
    return duplicate_keys(decoded_ok(decoded_messages(spark, root)), "summons_number", "messages")


def ingest_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Sanity summary of the bronze tickets: smallest and largest issue date as text, and the row count."""
    ok = decoded_ok(decoded_messages(spark, root))
    return ingest_summary(earliest_per_key(ok, "summons_number", MESSAGE_ORDER, ["issue_date"]))


def ticket_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What later messages change on tickets already received, one row per message and field."""
    fields = [f for f in TICKET_FIELDS if f != "summons_number"]
    changes = field_changes(decoded_ok(decoded_messages(spark, root)), "summons_number", MESSAGE_ORDER, fields)
    return changes.select(
        "summons_number", "topic_partition", "msg_offset", "msg_time", "field", "old_value", "new_value")


def late_arrivals(spark: SparkSession, root: str, min_lag_days: int = 30) -> DataFrame:
    """Decoded messages that arrive more than ``min_lag_days`` whole days after issue."""
    ok = decoded_ok(decoded_messages(spark, root))
    day = issue_day(F.col("issue_date"))
    micros_per_day = 86_400_000_000
    lag = F.floor(
        (F.unix_micros(F.col("msg_time")) - F.unix_date(day).cast("bigint") * micros_per_day) / micros_per_day
    ).cast("int")
    return (
        ok.select("topic_partition", "msg_offset", "summons_number", "issue_date", "msg_time", lag.alias("lag_days"))
        .where(F.col("lag_days") > min_lag_days)
    )


def merge_tickets(existing: DataFrame, new_rows: DataFrame, key: str = "summons_number") -> DataFrame:
    """Upsert: existing rows whose key is NULL or absent from ``new_rows``, plus every new row.

    ``new_rows`` is read more than once, so it should be a stored table.
    """
    new_keys = broadcast_if_small(new_rows.select(key).where(F.col(key).isNotNull()))
    kept = existing.join(new_keys, existing[key] == new_keys[key], "left_anti")
    return kept.unionByName(new_rows.select(*existing.columns))


def merge_messages_into_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the deduplicated message batch into the landed tickets; the result overwrites the merged table."""
    new_rows = overwrite(spark, root, bronze_rows(decoded_messages(spark, root)), "new_tickets")
    merged = merge_tickets(tickets_table(spark, root), new_rows)
    return overwrite(spark, root, merged, "tickets_merged")


def gold_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the log, deduplicate, link every ticket to coordinates, write the gold table."""
    bronze = ingest_tickets_bronze(spark, root)
    gold = link.match_cascade(prepare_tickets(bronze), prepare_addresses(addresses_table(spark, root)))
    return overwrite(spark, root, gold, "gold_from_messages")
