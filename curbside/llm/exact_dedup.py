"""Find documents whose texts are equal but for ASCII white space."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import new_output, ship_library

WHITE_SPACE = " \t\n\x0b\f\r"
CHUNK_BYTES = 1 << 16
COMPARED_CHARS = 1 << 16
# The modulus of the fingerprints: a prime of 127 bits with no special form.
PRIME = 0x6B8F4E2D91C7A35F0E1D2C3B4A5968D3


def _next_prime(n: int) -> int:
    """The smallest probable prime from ``n`` on (Fermat's test to several bases)."""
    n |= 1
    while any(pow(base, n - 1, n) != 1 for base in (2, 3, 5, 7, 11, 13)):
        n += 2
    return n


PRIME = _next_prime(PRIME)


def chunk_fingerprint(chunk: bytes) -> tuple[int, int]:
    """The chunk as a number in base 256, modulo ``PRIME``, and its length."""
    return int.from_bytes(chunk, "big") % PRIME, len(chunk)


def combine(left: tuple[int, int], right: tuple[int, int]) -> tuple[int, int]:
    """The fingerprint of two stretches in a row: the left one moves up by the right one's length."""
    return (left[0] * pow(256, right[1], PRIME) + right[0]) % PRIME, left[1] + right[1]


def fingerprint(data: bytes) -> tuple[int, int]:
    total = (0, 0)
    for at in range(0, len(data), CHUNK_BYTES):
        total = combine(total, chunk_fingerprint(data[at : at + CHUNK_BYTES]))
    return total


_PRINTS = pa.schema([
    ("doc_id", pa.int64()), ("n_points", pa.int64()), ("n_bytes", pa.int64()),
    ("fingerprint", pa.binary()), ("text_sha256", pa.string()),
])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    drop = WHITE_SPACE.encode()
    for batch in batches:
        points, sizes, prints, digests = [], [], [], []
        for text in batch.column(1):
            text = text.as_py()
            data = text.encode().translate(None, drop)
            value, size = fingerprint(data)
            points.append(len(text))
            sizes.append(size)
            prints.append(value.to_bytes(16, "big"))
            digests.append(hashlib.sha256(data).hexdigest())
        columns = [batch.column(0), points, sizes, prints, digests]
        yield pa.RecordBatch.from_arrays(
            [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, _PRINTS)], schema=_PRINTS)


def _mixed_classes(rows: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints that texts with different content share.

    The texts behind a repeated fingerprint are compared chunk by chunk: all are equal
    if every chunk's smallest and largest value agree. Both are
    aggregated on the map side, so a class of any size sends one row per chunk and task.
    """
    key = ["fingerprint", "n_bytes"]
    repeated = prints.groupBy(*key).count().where("count > 1").drop("count")
    suspects = prints.join(repeated, key).select("doc_id", *key).distinct()
    compared = F.translate("text", WHITE_SPACE, "")
    # One pass over each text; the possessive pattern needs no stack where characters differ in width.
    # Outer, because Spark would otherwise look for chunks in all texts before the join.
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{COMPARED_CHARS}}}+"), F.lit(0))
    chunks = (
        rows.join(suspects, rows.doc_id.eqNullSafe(suspects.doc_id))
        .select(*key, compared.alias("text"))
        .select(*key, F.posexplode_outer(cut).alias("chunk", "text"))
    )
    # Spark's hash aggregation can't hold strings, so a digest-free minimum sorts each task's own rows.
    spread = chunks.groupBy(*key, "chunk").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return spread.where("low <> high").select(*key).distinct()


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): the copy of its text that stays.

    Texts are equal if they are identical without spaces, tabs, line breaks,
    vertical tabs and form feeds. Of equal texts the one with the most code
    points stays, then the smallest id. Columns: doc_id, keep_id, group_size,
    kept, text_sha256 (of the text without white space, in UTF-8).

    A null text counts as empty. A null id sorts before all others. Rows that repeat
    an id are counted one by one and marked alike. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    path = new_output(spark, "fingerprints")
    rows.mapInArrow(_fingerprints, "doc_id long, n_points long, n_bytes long, fingerprint binary, text_sha256 string").write.parquet(path)
    prints = spark.read.parquet(path)

    mixed_path = new_output(spark, "mixed-fingerprints")
    _mixed_classes(rows, prints).write.parquet(mixed_path)
    mixed = spark.read.parquet(mixed_path).withColumn("mixed", F.lit(True))
    key = ["fingerprint", "n_bytes", "content"]
    content = F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")
    split = prints.join(mixed, ["fingerprint", "n_bytes"], "left").withColumn("content", content).drop("mixed")

    groups_path = new_output(spark, "copy-groups")
    best = F.min(F.struct((-F.col("n_points")).alias("points"), "doc_id")).alias("best")
    groups = split.groupBy(*key).agg(F.count("*").alias("group_size"), best).where("group_size > 1")
    groups.select(*key, "group_size", F.col("best.doc_id").alias("keep_id")).write.parquet(groups_path)
    found = split.join(spark.read.parquet(groups_path), key, "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
