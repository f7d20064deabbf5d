"""Deduplication and duplicate checks.

Survivors are chosen with a grouped ``min`` over a struct whose leading
fields are the ordering keys. The aggregate combines partially on the map
side, so a key carried by a large share of the rows still reaches the
shuffle as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_ORDER = ["msg_time", "topic_partition", "msg_offset"]


def earliest_per_key(df: DataFrame, key: str, order_by: list[str], columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the smallest ``order_by``, with ``columns``."""
    order = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)]
    payload = [F.col(c).alias(f"_v{i}") for i, c in enumerate(columns)]
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*order, *payload)).alias("_best"))
    )
    return best.select(*[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(columns)])


def dedupe(df: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """One row per ``keys``; with ``order_by`` the smallest row survives, else any row."""
    if not order_by:
        return df.dropDuplicates(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = df.groupBy(*keys).agg(F.min(F.struct(*order_by, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_by + rest]).select(*df.columns)


def duplicate_keys(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Keys seen more than once, with how many rows carry each."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) >= 2)


def field_changes(df: DataFrame, key: str, order_by: list[str], fields: list[str]) -> DataFrame:
    """What each row of a ``key`` changes against the row just before it: field, old_value, new_value.

    ``order_by`` must order a key's rows fully; its columns tell which row made the change.
    Values compare as text, and NULL differs from every value but NULL.
    """
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    before = F.lag("_new").over(Window.partitionBy(key).orderBy(*order_by))
    rows = df.select(key, *order_by, values.alias("_new")).withColumn("_old", before).where("_old IS NOT NULL")
    pairs = F.zip_with("_old", "_new", lambda old, new: F.struct(
        new["field"].alias("field"), old["value"].alias("old_value"), new["value"].alias("new_value")))
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return rows.select(key, *order_by, F.inline(changed))


def ingest_summary(df: DataFrame, column: str = "issue_date") -> DataFrame:
    """Smallest and largest non-NULL value compared as text, and the row count."""
    return df.agg(
        F.min(column).alias("min_date"),
        F.max(column).alias("max_date"),
        F.count(F.lit(1)).alias("total_count"),
    )


def dedupe_summary(df: DataFrame, key: str) -> DataFrame:
    """raw_rows, distinct_ids, distinct_rows and null_id_rows in one shuffle."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        F.count_distinct(key).alias("distinct_ids"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_id_rows"),
    )
