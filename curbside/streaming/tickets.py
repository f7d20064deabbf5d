"""Streaming ticket pipeline: decode, quarantine, keep one message per ticket, link it to an address.

Each micro-batch is decoded once, reduced to one message per summons number and put into tables
keyed by summons number (see ``CurrentTable``), with the message's time and place in the log. Those
decide which row is current, so neither the order of arrival, nor the size of batches, nor a batch that is
repeated after a failure changes the result. A batch reads no earlier rows and keeps no state: its work
depends on its own size alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.operators import link, reports
from curbside.operators.dedupe import MESSAGE_ORDER
from curbside.operators.joins import broadcast_if_small
from curbside.operators.silver import ticket_keys
from curbside.schemas import TICKET_FIELDS, gold_columns
from curbside.sources.current import CurrentTable
from curbside.sources.messages import decode_json, decoded_ok, quarantined


@dataclass
class TicketStream:
    """One streaming pipeline and the tables in ``folder`` that it keeps.

    ``lookup`` is the path of the served-house table of the address points; without it there is no gold table.
    A ticket's ``latest`` message is current, or else its earliest, as in the batch ingest. Readers merge what was
    written since the tables were last compacted, so call :meth:`compact` from time to time.
    """

    spark: SparkSession
    folder: str
    lookup: str | None = None
    latest: bool = False

    def table(self, name: str) -> CurrentTable:
        if name == "quarantine":
            return CurrentTable(self.spark, f"{self.folder}/{name}", key=("topic_partition", "msg_offset"), compact_after=None)
        return CurrentTable(
            self.spark, f"{self.folder}/{name}", key=("summons_number",), order=MESSAGE_ORDER, earliest=not self.latest, compact_after=None)

    def process_batch(self, batch: DataFrame, epoch: int | None = None) -> None:
        decoded = decode_json(batch).persist()
        try:
            self.table("quarantine").change(quarantined(decoded))
            order, row = F.struct(*MESSAGE_ORDER), F.struct(*MESSAGE_ORDER, *TICKET_FIELDS)
            best = F.max_by(row, order) if self.latest else F.min_by(row, order)
            tickets = decoded_ok(decoded).groupBy(F.col("summons_number").alias("_id")).agg(best.alias("_row")).select("_row.*")
            if self.lookup is None:
                self.table("bronze").change(tickets)
            else:
                lookup = broadcast_if_small(self.spark.read.parquet(self.lookup))
                self.table("gold").change(link.join_served(tickets.withColumns(ticket_keys()), lookup))
        finally:
            decoded.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Process ``messages`` from where ``checkpoint`` stopped; by default until none are left."""
        if not self.table("quarantine").exists():
            self.process_batch(self.spark.createDataFrame([], messages.schema))  # the tables exist before the first message
        return (
            messages.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def compact(self) -> None:
        """Merge what was written into one version of each table."""
        for name in ("quarantine", "bronze" if self.lookup is None else "gold"):
            self.table(name).compact()

    def quarantine(self) -> DataFrame:
        return self.table("quarantine").read()

    def bronze(self) -> DataFrame:
        """One row per summons number, with the 37 ticket fields of its current message."""
        return self.table("bronze" if self.lookup is None else "gold").read().select(*TICKET_FIELDS)

    def gold(self) -> DataFrame:
        """The current tickets with their keys and the address that the cascade gives them."""
        return self.table("gold").read().select(*gold_columns())

    def tier_counts(self) -> DataFrame:
        return reports.tier_counts(self.gold())
