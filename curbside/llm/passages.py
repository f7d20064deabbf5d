"""Find and cut passages that stand elsewhere in the corpus, without comparing document pairs.

Documents are stored once, in blocks of several megabytes. Each later step reads the
blocks again and exchanges only what it needs, keyed by anchor (see ``runs``):

1. Every block sends each distinct run once. A run that also stands in an
   earlier document is settled; so is one whose anchor no other run shares.
2. The rest, mostly the edges of copied passages, is sent with its content and compared
   window by window with the other runs of the same anchor.
3. Every block marks the windows found and cuts what they cover.

The blocks are bucketed by their number, so the answers join them without moving text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from curbside.llm.runs import Runs, byte_symbols, find_runs, window_names, word_bounds, word_symbols
from curbside.session import new_output, ship_library

BLOCK_BYTES = 8 << 20
KEEP, GONE, OPEN = 0, 1, 2  # what is known of a run after the first exchange
FIRST_ID = np.iinfo(np.int64).min  # stands for a null id, which sorts first


@dataclass(frozen=True)
class Matcher:
    """What counts as a repeated window, and how open runs are compared.

    ``within``: an earlier start in the same document counts, too. ``compare`` gets
    the runs of whole anchor groups, ordered by anchor, document and place, and says
    which of their windows stand in an earlier one.
    """

    words: bool
    width: int
    anchor_power: int
    within: bool
    compare: Callable[[OpenRuns], np.ndarray]


@dataclass
class OpenRuns:
    """Runs with content: run ``i`` has ``count[i]`` windows and the symbols ``content[start[i]:][:count[i] + width - 1]``."""

    anchor: np.ndarray
    doc: np.ndarray
    count: np.ndarray
    start: np.ndarray
    content: np.ndarray


def _planes(values: np.ndarray) -> bytes:
    """Integers byte by byte, highest bytes together, which compresses well for sorted values."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplaned(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _write_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` as a table (block, rows): Arrow messages of about ``BLOCK_BYTES`` of text, in id order inside."""
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def pack() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            order = np.argsort(table.column(id_at).fill_null(int(FIRST_ID)).to_numpy(), kind="stable")
            sink = pa.BufferOutputStream()
            rows = table.take(pa.array(order)).combine_chunks()
            with pa.ipc.new_stream(sink, rows.schema) as out:
                out.write_table(rows)
            return pa.RecordBatch.from_pydict({"block": [number], "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            lo = 0
            for hi, text in enumerate(batch.column(text_at), 1):
                size += len(text.as_buffer()) if text.is_valid else 0
                if size >= BLOCK_BYTES:
                    held.append(batch.slice(lo, hi - lo))
                    yield pack()
                    number, held, size, lo = number + 1, [], 0, hi
            if lo < batch.num_rows:
                held.append(batch.slice(lo))
        if held:
            yield pack()

    spark = docs.sparkSession
    name = f"passages_{uuid.uuid4().hex}"
    blocks = docs.mapInArrow(run, "block long, rows binary")
    writer = blocks.write.bucketBy(buckets, "block").option("compression", "zstd").option("path", new_output(spark, "blocks"))
    writer.saveAsTable(name)
    stored = spark.table(name)
    stored.schema  # resolved while the name exists; the files stay when it goes
    spark.sql(f"DROP TABLE {name}")
    return stored


@dataclass
class Block:
    """One block, its runs, and the distinct ones in the order in which they are sent."""

    rows: pa.Table
    texts: list[bytes]
    ids: np.ndarray
    bounds: np.ndarray
    symbols: np.ndarray
    runs: Runs
    doc_of: np.ndarray  # document of each run, as a row number
    sent: np.ndarray  # first run of each distinct kind
    kind_of: np.ndarray  # for each run, its place in ``sent``
    bucket: np.ndarray


def _open_block(data: bytes, id_at: int, text_at: int, matcher: Matcher, buckets: int) -> Block:
    rows = pa.ipc.open_stream(data).read_all()
    texts = rows.column(text_at).cast(pa.binary()).fill_null(b"").to_pylist()
    ids = rows.column(id_at).fill_null(int(FIRST_ID)).to_numpy()
    if matcher.words:
        joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        edges = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        starts, ends = word_bounds(joined)
        symbols, bounds = word_symbols(joined, starts, ends), np.searchsorted(starts, edges)
    else:
        symbols = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    naming = {} if matcher.words else {"name": byte_symbols}
    runs = find_runs(symbols, bounds, matcher.width, matcher.anchor_power, **naming)
    order = np.lexsort((runs.name, runs.anchor))  # stable: the first of a kind stays first
    a, g = runs.anchor[order], runs.name[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (a[1:] != a[:-1]) | (g[1:] != g[:-1])
    kinds = np.cumsum(new) - 1
    sent = order[new]
    bucket = (runs.anchor[sent] % np.uint64(buckets)).astype(np.int64)
    by_bucket = np.argsort(bucket, kind="stable")
    place = np.empty(len(sent), dtype=np.int64)
    place[by_bucket] = np.arange(len(sent))
    kind_of = np.empty(len(order), dtype=np.int64)
    kind_of[order] = place[kinds]
    doc_of = np.searchsorted(bounds, runs.first, side="right") - 1
    return Block(rows, texts, ids, bounds, symbols, runs, doc_of, sent[by_bucket], kind_of, bucket[by_bucket])


def _answers(parts: list[dict] | None) -> bytes:
    """Per-bucket answers of one block, joined in the order of the questions."""
    return b"".join(p["data"] for p in sorted(parts or [], key=lambda p: p["bucket"]))


def _gather(answers: DataFrame, name: str) -> DataFrame:
    return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "data")).alias(name))


def _settle(within: bool):
    """First exchange: which runs of one bucket stand in an earlier document, alone, or among others of their anchor."""

    def run(table: pa.Table) -> pa.Table:
        sent = table.to_pylist()
        anchor, name, doc = (np.concatenate([_unplaned(r[c], k) for r in sent]) for c, k in (("anchor", np.uint64), ("name", np.uint64), ("doc", np.int64)))
        code = np.zeros(len(anchor), dtype=np.uint8)
        order = np.argsort(anchor, kind="stable")
        same = anchor[order][1:] == anchor[order][:-1]
        shared = np.zeros(len(order), dtype=bool)
        shared[1:] |= same
        shared[:-1] |= same
        order = order[shared]
        order = order[np.lexsort((doc[order], name[order], anchor[order]))]
        if len(order):
            a, g, d = anchor[order], name[order], doc[order]
            new_a = np.ones(len(order), dtype=bool)
            new_a[1:] = a[1:] != a[:-1]
            new_g = new_a.copy()
            new_g[1:] |= g[1:] != g[:-1]
            group = np.cumsum(new_a) - 1
            several = np.bincount(group, weights=new_g)[group] > 1
            leader = d[new_g][np.cumsum(new_g) - 1]
            code[order] = np.where(d > leader, GONE, np.where(several, OPEN, KEEP))
        ends = np.cumsum([len(r["doc"]) // 8 for r in sent])
        data = [code[e - len(r["doc"]) // 8 : e].tobytes() for r, e in zip(sent, ends)]
        return pa.table({"block": [r["block"] for r in sent], "bucket": [r["bucket"] for r in sent], "data": pa.array(data, pa.binary())})

    return run


def _resolve(matcher: Matcher):
    """Second exchange: the windows of open runs that stand in an earlier run."""
    kind = np.uint64 if matcher.words else np.uint8

    def run(table: pa.Table) -> pa.Table:
        sent = table.to_pylist()
        anchor, doc, place, count = (
            np.concatenate([_unplaned(r[c], k) for r in sent])
            for c, k in (("anchor", np.uint64), ("doc", np.int64), ("place", np.int64), ("count", np.int64)))
        content = np.concatenate([np.frombuffer(r["content"], kind) for r in sent])
        sizes = count + matcher.width - 1
        start = np.cumsum(sizes) - sizes
        order = np.lexsort((place, doc, anchor))
        found = matcher.compare(OpenRuns(anchor[order], doc[order], count[order], start[order], content))
        # Back to the order in which the runs came.
        ordered = count[order]
        begin = np.empty(len(order), dtype=np.int64)
        begin[order] = np.cumsum(ordered) - ordered
        take = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        found = found[take]
        at, data = 0, []
        for r in sent:
            n = int(_unplaned(r["count"], np.int64).sum())
            data.append(np.packbits(found[at : at + n]).tobytes())
            at += n
        return pa.table({"block": [r["block"] for r in sent], "bucket": [r["bucket"] for r in sent], "data": pa.array(data, pa.binary())})

    return run


def _pieces(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the stretches ``starts[i]:starts[i] + sizes[i]`` in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def _repeated_windows(block: Block, matcher: Matcher, codes: np.ndarray, parts: list[dict] | None) -> np.ndarray:
    """Marks the window starts of a block that repeat an earlier window."""
    runs, kinds = block.runs, block.kind_of
    first = block.sent[kinds]
    own = np.arange(len(kinds)) == first if matcher.within else block.ids[block.doc_of] == block.ids[block.doc_of[first]]
    code = np.where(own, codes[kinds], GONE)
    marked = np.zeros(len(block.symbols) + 1, dtype=bool)
    whole = code == GONE
    marked[_pieces(runs.first[whole], runs.count[whole])] = True
    if matcher.within:
        # Equal windows of runs that stay lie in one run: a short passage said over and over.
        alone = code == KEEP
        at = _pieces(runs.first[alone], runs.count[alone])
        names = window_names(block.symbols if matcher.words else byte_symbols(block.symbols), matcher.width)[at]
        ordered = np.sort(names)
        if (ordered[1:] == ordered[:-1]).any():
            again = np.ones(len(at), dtype=bool)
            again[np.unique(names, return_index=True)[1]] = False
            marked[at[again]] = True
    asked = np.flatnonzero(codes == OPEN)
    if len(asked):
        counts = runs.count[block.sent[asked]]
        by_bucket = {p["bucket"]: p["data"] for p in parts or []}
        bits = []
        for b in np.unique(block.bucket[asked]):
            n = int(counts[block.bucket[asked] == b].sum())
            bits.append(np.unpackbits(np.frombuffer(by_bucket[int(b)], np.uint8), count=n))
        found = np.concatenate(bits).astype(bool)
        begin = np.zeros(len(codes), dtype=np.int64)
        begin[asked] = np.cumsum(counts) - counts
        part = np.flatnonzero(code == OPEN)
        marked[_pieces(runs.first[part], runs.count[part])] |= found[_pieces(begin[kinds[part]], runs.count[part])]
    return marked


def cut_passages(docs: DataFrame, matcher: Matcher, text_type: DataType, cut: Callable[[list[bytes], np.ndarray, np.ndarray], list]) -> DataFrame:
    """``docs`` without the symbols that repeated windows cover.

    ``cut`` gets the texts, the bounds of their symbols and a mark for each symbol that
    goes, and returns the new texts. ``removed`` lists the maximal stretches that went, in symbols.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.drop("removed")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_at, text_at = docs.columns.index("doc_id"), docs.columns.index("text")
    blocks = _write_blocks(docs, buckets)
    answer = "block long, bucket long, data binary"

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(k)[i].as_py() for k, n in enumerate(batch.schema.names)}
                yield row, _open_block(row["rows"], id_at, text_at, matcher, buckets)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, b in opened(batches):
            runs, cuts = b.runs, np.searchsorted(b.bucket, np.arange(buckets + 1))
            anchor, name, doc = runs.anchor[b.sent], runs.name[b.sent], b.ids[b.doc_of[b.sent]]
            rows = [(k, slice(cuts[k], cuts[k + 1])) for k in range(buckets) if cuts[k] < cuts[k + 1]]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * len(rows), pa.int64()), "bucket": pa.array([k for k, _ in rows], pa.int64()),
                **{n: pa.array([_planes(v[s]) for _, s in rows], pa.binary()) for n, v in (("anchor", anchor), ("name", name), ("doc", doc))}})

    sent = blocks.mapInArrow(ask, "block long, bucket long, anchor binary, name binary, doc binary")
    settled_path = new_output(spark, "settled-runs")
    _gather(sent.groupBy("bucket").applyInArrow(_settle(matcher.within), answer), "codes").write.parquet(settled_path)
    known = blocks.join(spark.read.parquet(settled_path), "block", "left")

    def detail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, b in opened(batches):
            codes = np.frombuffer(_answers(row["codes"]), np.uint8)
            asked = np.flatnonzero(codes == OPEN)
            runs, of, bucket = b.runs, b.sent[asked], b.bucket[asked]
            columns: dict[str, list] = {n: [] for n in ("bucket", "anchor", "doc", "place", "count", "content")}
            for k in np.unique(bucket):
                part = of[bucket == k]
                columns["bucket"].append(int(k))
                for n, v in (("anchor", runs.anchor), ("place", runs.first), ("count", runs.count)):
                    columns[n].append(_planes(v[part].astype(np.uint64 if n == "anchor" else np.int64)))
                columns["doc"].append(_planes(b.ids[b.doc_of[part]]))
                columns["content"].append(b.symbols[_pieces(runs.first[part], runs.count[part] + matcher.width - 1)].tobytes())
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * len(columns["bucket"]), pa.int64()),
                **{n: pa.array(v, pa.int64() if n == "bucket" else pa.binary()) for n, v in columns.items()}})

    open_runs = known.mapInArrow(
        detail, "block long, bucket long, anchor binary, doc binary, place binary, count binary, content binary")
    resolved_path = new_output(spark, "resolved-runs")
    _gather(open_runs.groupBy("bucket").applyInArrow(_resolve(matcher), answer), "windows").write.parquet(resolved_path)

    fields = [StructField(f.name, text_type if i == text_at else f.dataType) for i, f in enumerate(docs.schema)]
    spans = StructType.fromDDL("removed array<struct<start: long, end: long>>")
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    text_arrow = pa.binary() if text_type.typeName() == "binary" else pa.string()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, b in opened(batches):
            codes = np.frombuffer(_answers(row["codes"]), np.uint8)
            starts = _repeated_windows(b, matcher, codes, row["windows"])
            at = np.flatnonzero(starts)
            step = np.zeros(len(b.symbols) + matcher.width + 1, dtype=np.int32)
            step[at] += 1
            step[at + matcher.width] -= 1
            gone = np.cumsum(step)[: len(b.symbols)] > 0
            edge = np.ones(len(gone) + 1, dtype=bool)
            edge[1:-1] = gone[1:] != gone[:-1]
            edge[b.bounds] = True
            edges = np.flatnonzero(edge)
            begin = edges[:-1][gone[edges[:-1]]] if len(gone) else edges[:0]
            end = edges[1:][gone[edges[:-1]]] if len(gone) else edges[:0]
            doc = np.searchsorted(b.bounds, begin, side="right") - 1
            pairs = pa.StructArray.from_arrays([pa.array(begin - b.bounds[doc]), pa.array(end - b.bounds[doc])], ["start", "end"])
            offsets = np.searchsorted(doc, np.arange(len(b.texts) + 1)).astype(np.int32)
            texts = pa.array(cut(b.texts, b.bounds, gone), text_arrow, mask=b.rows.column(text_at).is_null().to_numpy())
            columns = [texts if i == text_at else c for i, c in enumerate(b.rows.columns)]
            removed = pa.ListArray.from_arrays(pa.array(offsets), pairs).cast(span_type)
            yield from pa.Table.from_arrays([*columns, removed], [*b.rows.schema.names, "removed"]).combine_chunks().to_batches()

    answered = known.join(spark.read.parquet(resolved_path), "block", "left")
    return answered.mapInArrow(finish, StructType([*fields, *spans]))
