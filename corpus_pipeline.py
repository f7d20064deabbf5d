"""Turn raw documents into packed training sequences, one stored stage after the other.

Each stage takes ``(spark, docs, root)``, where ``root`` is the warehouse folder that holds
``documents`` and ``labels``. All but the last return documents with unchanged columns, whatever further
ones there are and however they are named.

A null text counts as empty. Empty texts are copies of each other, so one of them stays. Rows that share an id stay
or go together, and so do those without an id. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import exact_dedup, near_dedup, packing, substring_dedup, toxicity
from curbside.llm.jobs import tokenizer_path
from curbside.session import new_output
from curbside.sources.tables import read_named

TOXIC_FROM = 0.3  # documents with this score or more are rejected


def _packed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, rest): other columns in one struct, where their names clash with nothing."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*(rest or [F.lit(0)])).alias("rest"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Train on the labelled documents and keep those that score below ``TOXIC_FROM``."""
    model = toxicity.train_toxicity(docs, read_named(spark, root, "labels"))
    return _unpacked(toxicity.score_toxicity(_packed(docs), model).where(F.col("score") < TOXIC_FROM), docs.columns)


def _only_kept(docs: DataFrame, groups: DataFrame) -> DataFrame:
    kept = groups.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return _only_kept(docs, exact_dedup.group_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _only_kept(docs, near_dedup.link_near_duplicates(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand in an earlier document; documents of which nothing is left go."""
    cut = substring_dedup.drop_repeated_passages(_packed(docs))
    left = _unpacked(cut.where((F.size("removed") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]")), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next begins."""
    docs = read_named(spark, root, "documents")
    for name, stage in STAGES:
        path = new_output(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
