"""Cluster vectors around centroids, with distances read from tables of squared differences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import new_output, ship_library

LARGEST = 1 << 27  # greatest integer component whose squared distances fit into 64 bits


def whole_components(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, codes): each component x of the usable vectors as floor(scale * x)."""
    value = F.col("embedding").cast("array<double>")
    good = (F.size(value) == width) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    code = lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(
        F.raise_error(F.lit("a vector component is too large to cluster")))
    return vectors.where(F.col("vec_id").isNotNull() & good).select("vec_id", F.transform(value, code).alias("codes"))


def nearest_centroids(codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row and its squared distance; ties go to the smaller number.

    For each dimension, the squared difference of every occurring value to every
    centroid is tabulated once; a distance is then a sum of table entries.
    """
    total = np.zeros((len(codes), len(centroids)), dtype=np.int64)
    for column, own in zip(codes.T, centroids.T):
        values, place = np.unique(column, return_inverse=True)
        total += np.take((values[:, None] - own) ** 2, place, axis=0)
    best = total.argmin(axis=1)
    return best, total[np.arange(len(codes)), best]


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _move(codes: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    k, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            best, _ = nearest_centroids(rows, centroids)
            order = np.argsort(best, kind="stable")
            found, first = np.unique(best[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(rows[order], first, axis=0)
                counts += np.bincount(best, minlength=k)
        cluster, dimension = (x.ravel() for x in np.indices((k, width)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (cluster, dimension, sums.ravel(), np.repeat(counts, width))],
            names=["cluster", "dimension", "total", "n"])

    parts = codes.select("codes").mapInArrow(add_up, "cluster long, dimension long, total long, n long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if r["n"]:
            moved[r["cluster"], r["dimension"]] = r["total"] // r["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Assign each row of ``vectors`` (vec_id, embedding) to one of ``k`` centroids.

    Components count as whole numbers, floor(scale * x). The first centroids are the vectors
    whose ``seed:vec_id`` has the smallest SHA-256. Each of ``rounds`` rounds moves every centroid
    to the componentwise floored mean of its vectors; one without vectors stays.

    Columns: vec_id, cluster, distance (squared), cluster_inertia, inertia (distances summed over the
    cluster and over all rows) and centroid (the final one, as an array of long). Ties go to the smaller cluster number.

    Left out are rows without an id and vectors that are null, of another length than ``width``, or hold null or
    non-finite components. Repeated rows each count and are each returned. With fewer than ``k`` vectors, each
    starts a cluster; without any, the result is empty. Other columns are ignored. A component of
    ``LARGEST / scale`` or more is an error, as its squared distance could pass 64 bits.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    path = new_output(spark, "vector-codes")
    whole_components(vectors, width, scale).write.parquet(path)
    codes = spark.read.parquet(path)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = codes.orderBy(name, "codes").limit(k).collect()
    centroids = np.array([r["codes"] for r in first], dtype=np.int64).reshape(-1, width)
    out = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{out}, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = _move(codes, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest_centroids(_matrix(batch.column(1), width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    path = new_output(spark, "vector-clusters")
    codes.select(F.col("vec_id").cast("long"), "codes").mapInArrow(assign, out).write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    # One row per cluster, k at most.
    table = [(c, own, sum(inertia.values()), centroids[c].tolist()) for c, own in inertia.items()]
    clusters = spark.createDataFrame(table, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
