"""Corpus jobs over a warehouse folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (
    centroids,
    exact_dedup,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    periodic_runs,
    personal_data,
    sentencepieces,
    substring_dedup,
    suffix_dedup,
    token_files,
    toxicity,
)
from curbside.sources.tables import read_named


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token files, read them back and list what each document has there."""
    docs = read_named(spark, root, "documents")
    folder = token_files.token_folder(docs)
    listing = f"{folder}-listing"
    written = token_files.write_token_files(docs, tokenizer_path("word_bpe_49k.json"), folder)
    written.write.parquet(listing)
    read = token_files.read_token_files(spark.read.parquet(listing))
    return read.select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def _held_out(doc_id) -> F.Column:
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a quarter of the ids, by checksum, is never learned from."""
    docs = read_named(spark, root, "documents")
    labels = read_named(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.train_toxicity(docs, labels.where(~_held_out(F.col("doc_id"))))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.group_copies(read_named(spark, root, "documents"))


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into pieces, decode them and tell whether text and ids are as they should be."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = sentencepieces.encode_pieces(read_named(spark, root, "documents"), model, verify=True)
    return encoded.select("doc_id", "n_tokens", F.crc32("tokens").alias("ids_crc32"), "parity", "round_trip")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and list the pieces."""
    packed = packing.pack_documents(read_named(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated long lines and runs of lines, and tell what is left of every document."""
    docs = read_named(spark, root, "documents").select("doc_id", "text", F.size(F.split("text", "\n", -1)).alias("n_lines"))
    n_removed = F.aggregate("removed_lines", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines")).alias("n_lines"),
        n_removed.alias("n_removed"), F.size("removed_lines").alias("n_runs"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_named(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def _removed(spans: str) -> F.Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of twenty words and more that stand earlier, and tell what is left of every document."""
    docs = read_named(spark, root, "documents").select("doc_id", "text")
    found = substring_dedup.drop_repeated_passages(docs, single_spaces=True)
    text = F.coalesce("text", F.lit(""))
    left = F.when(text == "", 0).otherwise(F.length(text) - F.length(F.translate(text, " ", "")) + 1)
    return found.select(
        "doc_id", (left + _removed("removed")).alias("n_words"), _removed("removed").alias("n_removed"),
        F.sha2(text, 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Remove strings of fifty bytes and more that stand in an earlier document, and tell what is left."""
    found = suffix_dedup.drop_repeated_strings(read_named(spark, root, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(b""))
    return found.select(
        "doc_id", (F.octet_length(text) + _removed("removed")).alias("n_bytes"), _removed("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2(text, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Link documents that share four fifths of their word pairs, and tell which one of each group stays."""
    return near_dedup.link_near_duplicates(read_named(spark, root, "documents"), words=2)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids and tell how far each lies from its own."""
    found = centroids.cluster_vectors(read_named(spark, root, "embeddings"))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Collapse words that repeat with a fixed period, and tell each document's runs and its most periodic one."""
    found = periodic_runs.collapse_runs(docs)
    # Greatest exponent, then smallest start, then smallest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count the personal data that rules find in every document, and list where all of it stands."""
    found = personal_data.find_personal_data(read_named(spark, root, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rules = F.filter("spans", lambda s: s["rule"])
    count = lambda kind: F.size(F.filter(rules, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in personal_data.KINDS], F.sha2(listed(rules), 256).alias("base_sha256"), listed("spans").alias("spans"))
