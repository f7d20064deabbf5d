"""Continuous archive of the raw message log as payload text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def archive_messages(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every message's payload, as text, to a Parquet folder.

    No schema is applied, so re-deliveries and malformed payloads are kept.
    Progress lives in ``checkpoint``: a restarted query resumes after the
    last committed batch, and the file sink's commit log keeps replayed
    batches from appearing twice.
    """
    return (
        messages.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
