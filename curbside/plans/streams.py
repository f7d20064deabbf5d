"""Streaming jobs over the ticket message log.

Each job streams ``summons_messages`` from the warehouse folder until every
message present has been processed (an available-now trigger), then returns
the table its stream maintains. Outputs and checkpoints live in the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import link
from curbside.operators.silver import prepare_addresses
from curbside.plans.linkage import addresses_table
from curbside.session import new_output
from curbside.sources.messages import read_messages
from curbside.sources.tables import table_path, write_table
from curbside.streaming.archive import archive_messages
from curbside.streaming.tickets import TicketStream


def message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ticket message log read as a stream from its earliest message."""
    return read_messages(spark, table_path(root, "summons_messages"), stream=True)


def archive_ticket_stream(spark: SparkSession, root: str) -> DataFrame:
    """Archive every message's payload text; returns the archive once the stream has caught up."""
    out = new_output(spark, "message_archive")
    archive_messages(message_stream(spark, root), out, new_output(spark, "checkpoint")).awaitTermination()
    return spark.read.parquet(out)


def run_ticket_stream(spark: SparkSession, root: str, link_addresses: bool = True, latest: bool = False) -> TicketStream:
    """Run the streaming ingest (and linkage) until the message log is drained."""
    lookup = None
    if link_addresses:
        lookup = new_output(spark, "served_houses")
        write_table(link.served_houses(prepare_addresses(addresses_table(spark, root))), lookup)
    stream = TicketStream(spark, new_output(spark, "ticket_stream"), lookup, latest)
    stream.start(message_stream(spark, root), new_output(spark, "checkpoint")).awaitTermination()
    return stream


def stream_ingest_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The bronze tickets the streaming ingest holds once the log is drained."""
    return run_ticket_stream(spark, root, link_addresses=False).bronze()


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The messages the streaming ingest has set aside, with the reason, once the log is drained."""
    return run_ticket_stream(spark, root, link_addresses=False).quarantine()


def stream_match_cascade(spark: SparkSession, root: str) -> DataFrame:
    """The gold rows the streaming cascade holds once the log is drained."""
    return run_ticket_stream(spark, root).gold()


def stream_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """The running per-tier counts once the log is drained."""
    return run_ticket_stream(spark, root).tier_counts()


def stream_current_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold table with each ticket's latest version: corrections replace its fields, position and tier."""
    return run_ticket_stream(spark, root, latest=True).gold()
