"""Token ids of a corpus as Arrow files of equal-length sequences, and their reader."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.tokens import file_encoder, in_slices, split_at_white_space
from curbside.session import new_output, ship_library

BATCH_SEQUENCES = 1024


class SequenceWriter:
    """Writes a stream of ids as record batches of fixed-size lists, with a mask of the real ids.

    Every sequence but a file's last is full, so sequence ``i`` is row
    ``i % BATCH_SEQUENCES`` of batch ``i // BATCH_SEQUENCES`` and holds the ids
    from ``i * length`` on: a memory-mapped reader slices it without a copy.
    """

    def __init__(self, sink, id_type: pa.DataType, length: int):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out = pa.ipc.new_file(sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.held = 0

    def add(self, ids: np.ndarray) -> None:
        self.parts.append(ids.astype(self.id_type.to_pandas_dtype()))
        self.held += len(ids)
        size = BATCH_SEQUENCES * self.length
        if self.held >= size:
            held = np.concatenate(self.parts)
            stop = len(held) // size * size
            for lo in range(0, stop, size):
                self._write(held[lo : lo + size])
            self.parts, self.held = [held[stop:].copy()], len(held) - stop

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        mask = np.zeros(rows * self.length, dtype=bool)
        mask[: len(ids)] = True
        full = np.zeros(rows * self.length, dtype=ids.dtype)
        full[: len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (full, mask)]
        self.out.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.parts))
        self.out.close()


class SequenceReader:
    """Random access to the ids of one file written by :class:`SequenceWriter`."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self._at, self._ids = -1, None

    def _batch(self, i: int) -> np.ndarray:
        if i != self._at:
            self._at, self._ids = i, self.file.get_batch(i).column(0).flatten().to_numpy()
        return self._ids

    def ids(self, start: int, stop: int) -> np.ndarray:
        size = BATCH_SEQUENCES * self.length
        parts = [
            self._batch(i)[max(start - i * size, 0) : min(stop - i * size, size)]
            for i in range(start // size, -(-stop // size))
        ]
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.zeros(0, np.uint32)


_FILES = "part long, file string, first_doc long, n_docs long, n_tokens long"
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, length: int = 1024) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into token files in ``folder``, in ascending id order.

    Each task writes ``<name>.arrow`` with its documents' ids one after the other, each
    closed by ``end_id``, and ``<name>.index.arrow`` with where each document
    starts. Ids are 16 bits wide where the vocabulary allows it. The result
    lists the files of the tasks that succeeded: a repeated task writes new
    files, and those of a lost one are never listed. ``folder`` must be
    reachable from every executor. A null text counts as empty; null ids come first.
    """
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        encoder = file_encoder(tokenizer, split_at_white_space)
        wide = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) > 1 << 16
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        first, docs_, total, writer = None, 0, 0, None
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in in_slices(texts):
                if writer is None:
                    first = ids[0]
                    sink = store.open_output_stream(f"{base}/{name}.arrow")
                    writer = SequenceWriter(sink, pa.uint32() if wide else pa.uint16(), length)
                    index_sink = store.open_output_stream(f"{base}/{name}.index.arrow")
                    index = pa.ipc.new_file(index_sink, _INDEX)
                flat, counts = encoder.encode(texts[lo:hi])
                ends = np.cumsum(counts)
                writer.add(np.insert(flat, ends, end_id))
                starts = total + ends - counts + np.arange(len(counts))
                index.write_batch(pa.RecordBatch.from_arrays(
                    [pa.array(ids[lo:hi], pa.int64()), pa.array(starts), pa.array(counts + 1)], schema=_INDEX))
                total += int(ends[-1]) + len(counts)
                docs_ += hi - lo
        if writer is not None:
            writer.close()
            index.close()
            sink.close()
            index_sink.close()
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "file": [f"{folder}/{name}"],
                "first_doc": pa.array([first], pa.int64()), "n_docs": [docs_], "n_tokens": [total]})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, _FILES)


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids of all documents before), n_tokens, tokens.

    ``files`` must be stored, not computed again on each use. One file is read by one task,
    a batch of sequences at a time. ``tokens`` holds little-endian unsigned 32-bit integers.
    """
    ship_library(files.sparkSession)
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("base"))
    out = pa.schema([*_INDEX, ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                local = isinstance(store, fs.LocalFileSystem)
                opened = [pa.memory_map(p) if local else store.open_input_file(p) for p in (f"{path}.arrow", f"{path}.index.arrow")]
                tokens, index = SequenceReader(opened[0]), pa.ipc.open_file(opened[1])
                for i in range(index.num_record_batches):
                    part = index.get_batch(i)
                    spans = zip(part.column(1).to_pylist(), part.column(2).to_pylist())
                    ids = [tokens.ids(at, at + n).astype("<u4").tobytes() for at, n in spans]
                    starts = pa.array(part.column(1).to_numpy() + row["base"])
                    yield pa.RecordBatch.from_arrays([part.column(0), starts, part.column(2), pa.array(ids, pa.binary())], schema=out)

    spread = placed.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, tokens binary")


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files inside the session's shared work folder."""
    return new_output(docs.sparkSession, "token-files")


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
