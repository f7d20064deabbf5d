"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.session import new_output, ship_library

BLOCK_ROWS = 50_000  # most vectors that one task compares at a time, on average


def rotate(vectors: np.ndarray, table: int, seed: int = 11) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a Hadamard transform."""
    size = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, size))
    for row in signs:
        out *= row
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes closest to each rotated vector: axis ``2 * i`` or, if negative, ``2 * i + 1``."""
    turned = rotate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), table)
    signed = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :probes]


def usable(column: pa.Array) -> np.ndarray:
    """Rows of a list column that hold a finite vector other than zero."""
    def good(v) -> bool:
        return bool(v) and None not in v and np.isfinite(v).all() and any(v)

    return np.array([good(v) for v in column.to_pylist()], dtype=bool)


_CELLS = "cell long, vec_id long, vector binary"


def _cells(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    schema = pa.schema([("cell", pa.int64()), ("vec_id", pa.int64()), ("vector", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = pa.array(usable(batch.column(1)))
            ids, kept = batch.column(0).filter(good), batch.column(1).filter(good)
            by_width: dict[int, list[int]] = {}
            values = kept.to_pylist()
            for i, v in enumerate(values):
                by_width.setdefault(len(v), []).append(i)
            for width, rows in by_width.items():
                matrix = np.array([values[i] for i in rows], dtype=np.float64)
                own = ids.take(pa.array(rows))
                stored = pa.array([v.tobytes() for v in matrix], pa.binary())
                for table in range(tables):
                    axes = nearest_axes(matrix, table, probes)
                    for p in range(axes.shape[1]):
                        # Vectors of different widths never meet in a cell.
                        cells = (width * 4096 + table) * (1 << 24) + axes[:, p]
                        yield pa.RecordBatch.from_arrays([pa.array(cells), own, stored], schema=schema)

    return vectors.select("vec_id", "embedding").mapInArrow(run, _CELLS)


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _compare(k: int):
    """Per cell and block: the ``k`` nearest vectors of each query, by exact distance."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and rows.num_rows:
            read = lambda t: np.frombuffer(b"".join(t["vector"].to_pylist()), dtype=np.float64).reshape(t.num_rows, -1)
            matrix, asked = read(rows), read(queries)
            ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            for q, vector in zip(own, asked):
                gap = matrix - vector
                score = np.sqrt(np.einsum("ij,ij->i", gap, gap))
                score[ids == q] = np.inf
                if len(score) > k:
                    near = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
                    near = near[np.lexsort((ids[near], score[near]))][:k]
                else:
                    near = np.arange(len(score))
                near = near[np.isfinite(score[near])]
                out.append((np.full(len(near), q), ids[near], score[near]))
        columns = [np.concatenate([o[i] for o in out]) if out else np.zeros(0) for i in range(3)]
        return pa.Table.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)

    return run


def _matches(queries: DataFrame, rows: DataFrame, blocks: int, k: int) -> DataFrame:
    """Compare queries with the rows of their cell, each cell dealt out over ``blocks`` tasks."""
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = queries.groupBy("cell", "block").cogroup(rows.groupBy("cell", "block"))
    return pairs.applyInArrow(_compare(k), "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 6, probes: int = 20
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries`` (both: vec_id, embedding).

    Every vector is filed in ``tables`` hash tables under the signed axis nearest to
    its rotated direction; a query looks into the cells of its ``probes`` nearest axes, and
    what it finds there is ranked by exact Euclidean distance in double
    precision. A query that finds fewer than ``k`` is compared with all vectors
    instead. Columns: query_id, rank (from 1), vec_id, score (the distance); ties go to
    the smaller vec_id. A row is no neighbour of its own id.

    Vectors that are null, zero or hold null or non-finite parts are left out, and
    so are rows without an id. Vectors are compared with those of their own length only.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    vectors, queries = vectors.where("vec_id IS NOT NULL"), queries.where("vec_id IS NOT NULL").dropDuplicates(["vec_id"])
    size = vectors.count()
    found = _matches(_cells(queries, tables, probes), _cells(vectors, tables, 1), 1 + size // (BLOCK_ROWS * 16), k)
    path = new_output(spark, "neighbours")
    found.distinct().write.parquet(path)
    found = spark.read.parquet(path)

    # One table with one wide cell: every remaining query meets every vector, a block at a time.
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(enough, queries.vec_id == enough.query_id, "left_anti")
    whole = lambda df: _cells(df, 1, 1).withColumn("cell", F.shiftright("cell", 24))
    rest = _matches(whole(short), whole(vectors), 1 + size // BLOCK_ROWS, k)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.unionByName(rest).distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
