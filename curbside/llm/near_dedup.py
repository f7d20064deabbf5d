"""Link near-duplicate documents by MinHash bands, Bayesian pruning and exact comparison."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.runs import mix, word_bounds, word_symbols
from curbside.session import new_output, ship_library

BANDS, ROWS = 40, 6  # at a similarity of 0.8 all bands miss with a chance of five in a million
HASHES = BANDS * ROWS
BATCH = 48  # hashes compared between two decisions
MISS = 1e-5  # a pair is dropped once its chance to be similar enough falls below this
BLOCK = 2048  # rows of a bucket that meet in one comparison
_SHIFT = np.uint64(32)


@cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(17).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit names of a text's distinct ``words``-word shingles; A-Z count as a-z.

    A shorter text has its whole word sequence as its only shingle, a text without words none.
    """
    data = np.frombuffer(text.encode().lower(), np.uint8)
    names = word_symbols(data, *word_bounds(data))
    size = min(words, len(names))
    if not size:
        return names
    out = names[: len(names) - size + 1]
    for i in range(1, size):
        out = mix(out, names[i : len(names) - size + 1 + i])
    return np.unique(out)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values (32 bits) of non-empty sets, one row each."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((HASHES, len(sets)), dtype=np.uint32)
    work = np.empty_like(flat)
    for k, a in enumerate(_multipliers()):
        np.multiply(flat, a, out=work)
        work >>= _SHIFT
        out[k] = np.minimum.reduceat(work, starts)
    return np.ascontiguousarray(out.T)


@cache
def least_matches(threshold: float) -> tuple[int, ...]:
    """For each number of compared hashes, the fewest matches with which a pair stays in the race.

    From a uniform prior, the similarity after ``m`` of ``n`` matches has a beta
    posterior. Below the returned ``m``, less than ``MISS`` of it lies above the threshold.
    """
    grid = np.linspace(0, 1, 4001)[1:-1]
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log(1 - grid)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        tail = weight[:, grid >= threshold].sum(axis=1) / weight.sum(axis=1)
        out.append(int(np.argmax(tail >= MISS)))
    return tuple(out)


def surviving(one: np.ndarray, many: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``many`` that may be similar enough to ``one``, and their matches over all hashes."""
    alive, matches = np.arange(len(many)), np.zeros(len(many), dtype=np.int64)
    for i, least in enumerate(least_matches(threshold)):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches += (many[alive, part] == one[part]).sum(axis=1)
        good = matches >= least
        alive, matches = alive[good], matches[good]
        if not len(alive):
            break
    return alive, matches


def _sketch(words: int):
    schema = pa.schema([(n, t) for n, t in (("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lo = batch.column(1).to_pylist(), 0
            while lo < len(texts):
                sets, size, hi = [], 0, lo
                while hi < len(texts) and size < 1 << 16:
                    sets.append(shingle_set(texts[hi], words))
                    size += len(sets[-1])
                    hi += 1
                filled = [i for i, s in enumerate(sets) if len(s)]
                content, bands, signature = [b""] * len(sets), [[]] * len(sets), [b""] * len(sets)
                if filled:
                    found = signatures([sets[i] for i in filled])
                    names = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(filled), axis=0)
                    for r in range(ROWS):
                        names = mix(names, found[:, r::ROWS].astype(np.uint64))
                    short = found.astype(np.uint8)
                    for row, i in enumerate(filled):
                        s = sets[i]
                        other = mix(s, s)
                        content[i] = np.array([s.sum(), other.sum(), len(s)], np.uint64).tobytes()
                        bands[i], signature[i] = names[row].view(np.int64), short[row].tobytes()
                columns = [batch.column(0)[lo:hi], [len(s) for s in sets], content, bands, signature]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
                lo = hi

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with equal (bucket, block) of a sorted stream, one group at a time."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        key = np.stack([table["bucket"].to_numpy(), table["block"].to_numpy()])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        at = 0
        for cut in cuts.tolist():
            yield table.slice(at, cut - at)
            at = cut
        held = table.slice(at)
    if held is not None and held.num_rows:
        yield held


_PAIRS = "a long, b long, matches long"


def _emit(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    a, b, m = zip(*found)
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "matches": pa.array(m, pa.int64())})


def _nearest(threshold: float):
    """Per group: each document with the most similar one before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        for group in _groups(batches):
            ids = group["id"].to_pylist()
            marks = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
            for i in range(1, len(ids)):
                alive, matches = surviving(marks[i], marks[:i], threshold)
                if len(alive):
                    best = int(np.argmax(matches))
                    found.append((max(ids[i], ids[alive[best]]), min(ids[i], ids[alive[best]]), int(matches[best])))
            if len(found) > 10_000:
                yield _emit(found)
                found = []
        if found:
            yield _emit(found)

    return run


def _rivals(threshold: float):
    """Per group: the documents that may be similar enough to one they are not connected with; one of the two is an outsider.

    Two documents that meet in several buckets (``own``, at most one per band) count in the first of them alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            labels, outside = (group[c].to_numpy(zero_copy_only=False) for c in ("label", "outside"))
            marks = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
            bucket, hit = group["bucket"][0].as_py(), np.zeros(len(labels), dtype=bool)
            earlier = np.full((len(labels), BANDS), bucket)
            for row, own in zip(earlier, group["own"].to_pylist()):
                row[: len(own)] = own
            for i in np.flatnonzero(outside):
                others = np.flatnonzero(labels != labels[i])
                others = others[surviving(marks[i], marks[others], threshold)[0]]
                met = np.isin(earlier[others], earlier[i][earlier[i] < bucket]).any(axis=1)
                hit[others[~met]] = True
                hit[i] |= not met.all()
            for batch in group.select(["bucket", "id"]).filter(pa.array(hit)).to_batches():
                yield batch

    return run


def _across(threshold: float):
    """Per group: links between documents that were not connected yet; one of them is an outsider.

    Full sets are at hand, so survivors are confirmed here, and only links that join
    two components leave the task.
    """
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int]] = []
        for group in _groups(batches):
            ids, labels, outside = (np.array(group[c].to_pylist()) for c in ("id", "label", "outside"))
            marks = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            for i in np.flatnonzero(outside):
                others = np.flatnonzero(labels != labels[i])
                alive, _ = surviving(marks[i], marks[others], threshold)
                others = others[alive]
                if not len(others):
                    continue
                flat = np.concatenate([sets[j] for j in others])
                at = np.minimum(np.searchsorted(sets[i], flat), len(sets[i]) - 1)
                both = np.add.reduceat(sets[i][at] == flat, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                for j in others[100 * both >= percent * (sizes[others] + sizes[i] - both)]:
                    if labels[j] != labels[i]:
                        found.append((max(ids[i], ids[j]), min(ids[i], ids[j]), HASHES))
                        labels[labels == labels[j]] = labels[i]
            if len(found) > 10_000:
                yield _emit(found)
                found = []
        if found:
            yield _emit(found)

    return run


class _Tables:
    """Intermediate tables of one run in the shared work folder."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = new_output(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_by_id(self, df: DataFrame, name: str, buckets: int) -> DataFrame:
        """Stored in buckets of ``id``, so that joins on it leave these rows where they are."""
        table = f"{name}_{uuid.uuid4().hex}"
        writer = df.repartition(buckets, "id").write.bucketBy(buckets, "id").option("path", new_output(self.spark, name))
        writer.saveAsTable(table)
        stored = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return stored


def connect(tables: _Tables, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(id, label): the smallest id that ``links`` (a, b) connect each of ``nodes`` (id) with.

    Each round takes the smallest label among the neighbours and then the label's own
    label, so chains shorten by half; rounds end when no label changes.
    """
    both = tables.store(links.select("a", "b").union(links.select("b", "a")), "links")
    labels = tables.store(nodes.select("id", F.col("id").alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.id == near.a, "left").select("id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        lower = tables.store(lower, "labels")
        up = lower.select(F.col("id").alias("up"), F.col("label").alias("top"))
        jumped = lower.join(up, lower.label == up.up).select("id", "old", F.least("label", "top").alias("label"))
        stored = tables.store(jumped, "labels")
        labels = stored.select("id", "label")
        if not stored.where("label <> old").head(1):
            return labels


PLACES = 1 << 20  # rows of a sieve at most


def _sieve(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` may be among the ids of ``wanted``; it may keep others, but drops none of them.

    Ids are marked as bits of at most ``PLACES`` numbers, whatever their count, so the table can be sent everywhere.
    Most rows without a partner are then gone before a join moves them.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(PLACES))
    bit = lambda c: F.pmod(F.shiftright(F.xxhash64(c), 32), F.lit(64)).cast("int")
    marked = wanted.select(place("id").alias("place"), F.expr("1L").alias("one"), bit("id").alias("bit"))
    bits = marked.groupBy("place").agg(F.bit_or(F.call_function("shiftleft", F.col("one"), F.col("bit"))).alias("bits"))
    bits = bits.withColumnsRenamed({"place": "_place", "bits": "_bits"})
    found = rows.join(F.broadcast(bits), (place(key) == F.col("_place")) & (F.getbit("_bits", bit(key)) == 1))
    return found.select(*rows.columns)


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    percent = round(threshold * 100)

    @F.pandas_udf("boolean")
    def reach(left, right):
        import pandas as pd

        out = []
        for x, y in zip(left, right):
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(reach("left", "right")).select("a", "b")


def link_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``threshold``. ``component_id`` is the smallest id that links
    lead to, and the document that carries it is ``kept``.

    1. Documents with equal sets count as one from here on.
    2. Documents that share a band of MinHash values meet in its bucket, large buckets in
       blocks. Each is compared with those before it, a batch of hashes at a time, and
       dropped once it is unlikely to be similar enough; the nearest survivor becomes a pair.
    3. Pairs are confirmed on full sets and connect documents.
    4. In buckets that still hold several components, the MinHash values of every document outside the
       most frequent one meet those of all others. What survives meets again with full sets, which confirm links at
       once. So no components stay apart that a link joins, while pairs inside a component are never listed.

    Texts without words, null ones too, are linked with nothing. Rows without an id stay
    alone, with a null component. Rows that share an id count as one document if
    their texts are linked. Other columns are left out.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tables, buckets = _Tables(docs), int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketch = tables.store(
        rows.mapInArrow(_sketch(words), "doc_id long, n_shingles long, content binary, bands array<long>, signature binary"), "sketches")
    filled = sketch.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = F.min_by(F.struct("bands", "signature"), "doc_id")
    kinds = tables.store(filled.groupBy("content").agg(F.min("doc_id").alias("id"), first.alias("s")).select("content", "id", "s.*"), "kinds")

    # Buckets with several documents; of those that hold the same ones, a single bucket stays.
    members = kinds.select("id", F.explode("bands").alias("bucket"))
    held = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("who")).where("n > 1")
    one = tables.store(held.groupBy("n", "low", "who").agg(F.min("bucket").alias("bucket")).select("bucket", "n", "low"), "buckets")
    shared = tables.store(members.join(one, "bucket"), "members")
    wanted = shared.select("id").distinct()

    schema = pa.schema([("id", pa.int64()), ("shingles", pa.binary())])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], schema=schema)

    texts = _sieve(rows, "doc_id", wanted)
    texts = texts.join(wanted, texts.doc_id == wanted.id).select("id", "text")
    sets = tables.store_by_id(texts.mapInArrow(full, "id long, shingles binary").dropDuplicates(["id"]), "shingles", buckets)

    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("id"), blocks)
    # The bucket's smallest document goes to every block and ties them together.
    everywhere = F.when(F.col("id") == F.col("low"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own))
    marked = shared.join(kinds.select("id", "signature"), "id")
    dealt = marked.select("bucket", F.explode(everywhere).alias("block"), "id", "signature")
    sort = lambda df: df.repartition(buckets, "bucket", "block").sortWithinPartitions("bucket", "block", "id")
    near = sort(dealt).mapInArrow(_nearest(threshold), _PAIRS)
    # Of a document's nearest ones in all its buckets, two are enough to begin with.
    best = near.groupBy("a").agg(F.max(F.struct("matches", "b")).alias("x"), F.min("b").alias("y"))
    pairs = tables.store(best.select("a", F.explode(F.array_distinct(F.array("x.b", "y"))).alias("b")), "pairs")
    links = tables.store(_similar(pairs, sets, threshold), "links")
    labels = connect(tables, wanted, links)

    labelled = shared.join(labels, "id")
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("low_label"), F.max("label").alias("high_label"), F.mode("label").alias("main"))
    mixed = tables.store(mixed.where("low_label <> high_label").select("bucket", "main"), "mixed-buckets")
    left = labelled.join(mixed, "bucket").withColumn("outside", F.col("label") != F.col("main"))
    everywhere = F.when(F.col("outside"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(own))
    left = left.join(kinds.select("id", "signature"), "id").withColumn("blocks", everywhere).select(
        "bucket", "blocks", "id", "label", "outside", "signature")
    own = left.groupBy("id").agg(F.collect_set("bucket").alias("own"))
    dealt = left.join(own, "id").withColumn("block", F.explode("blocks")).drop("blocks")
    rivals = tables.store(sort(dealt).mapInArrow(_rivals(threshold), "bucket long, id long").distinct(), "rivals")
    dealt = left.join(rivals, ["bucket", "id"]).join(sets, "id").withColumn("block", F.explode("blocks")).drop("blocks")
    more = tables.store(sort(dealt).mapInArrow(_across(threshold), _PAIRS).select("a", "b").distinct(), "links")
    labels = connect(tables, wanted, links.unionByName(more))

    component = kinds.join(labels, "id", "left").select("content", F.coalesce("label", "id").alias("component_id"))
    component = tables.store(component, "components")
    found = sketch.join(component, "content", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component_id = F.when(F.col("doc_id").isNotNull(), component_id)
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))
