"""Pack tokenized documents into fixed-length training sequences without padding."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.tokens import file_encoder, in_slices, split_before_space
from curbside.session import ship_library

SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


HELD_SEQUENCES = 256  # sequences' worth of tokens that a worker holds back at most, to find what fills them


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Cut ``total`` tokens into full sequences and powers of two."""
    full, rest = divmod(total, capacity)
    return [capacity] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def split_piece(piece: tuple, length: int) -> tuple[tuple, tuple]:
    """The first ``length`` tokens of a piece (doc_id, start, length, tokens, doc_tokens), and those after them."""
    doc, start, size, tokens, total = piece
    return (doc, start, length, tokens[: 4 * length], total), (doc, start + length, size - length, tokens[4 * length :], total)


class HarmonicBins:
    """One worker's sequences. A document of at most ``capacity / n`` tokens, but more than
    ``capacity / (n + 1)``, is of class ``n``, and ``n`` documents of that class share a sequence.

    The gap they leave is filled later: by whole documents whose class has too few, then by
    the ends of documents longer than a sequence, which are cut anyway. Only where neither is left is another
    document cut. ``place`` and ``rest`` return rows of full sequences; ``rest`` also
    gives the last tokens, in sequences that are powers of two long.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.lacking: list[list[tuple]] = []
        self.ends: list[tuple] = []
        self.held = 0
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        at = 0
        for piece in pieces:
            self.done.append((*piece, self.next_id, at))
            at += piece[2]
        self.held -= at
        self.next_id += 1

    def _taken(self) -> list[tuple]:
        done, self.done = self.done, []
        return done

    def _wait(self, piece: tuple) -> None:
        count = self.capacity // piece[2]
        group = self.open.setdefault(count, [])
        group.append(piece)
        if len(group) == count:
            self.lacking.append(self.open.pop(count))

    def place(self, piece: tuple) -> list[tuple]:
        self.held += piece[2]
        while piece[2] >= self.capacity:
            full, piece = split_piece(piece, self.capacity)
            self._close([full])
        if piece[1] and piece[2]:
            self.ends.append(piece)
        elif piece[2]:
            self._wait(piece)
        if self.held > HELD_SEQUENCES * self.capacity:
            self._fill()
        return self._taken()

    def _fill(self) -> list[tuple]:
        """Fill and close what is held, as long as anything fills it; the pieces of the sequence that stays open."""
        loose = sorted((p for group in self.open.values() for p in group), key=itemgetter(2))
        self.open = {}
        while self.lacking or loose or self.ends:
            pieces = self.lacking.pop() if self.lacking else []
            gap = self.capacity - sum(p[2] for p in pieces)
            while gap:
                fits = bisect_right(loose, gap, key=itemgetter(2))
                if fits:
                    piece = loose.pop(fits - 1)
                elif self.ends or loose:
                    piece = self.ends.pop() if self.ends else loose.pop(0)
                    if piece[2] > gap:
                        piece, end = split_piece(piece, gap)
                        self.ends.append(end)
                elif self.lacking:
                    loose = sorted(self.lacking.pop(), key=itemgetter(2))
                    continue
                else:
                    self.lacking = [pieces]
                    return pieces
                pieces.append(piece)
                gap -= piece[2]
            self._close(pieces)
        return []

    def rest(self) -> list[tuple]:
        left = self._fill()[::-1]
        self.lacking = []
        for goal in cut_lengths(sum(p[2] for p in left), self.capacity):
            group = []
            while goal:
                piece = left.pop()
                if piece[2] > goal:
                    piece, end = split_piece(piece, goal)
                    left.append(end)
                group.append(piece)
                goal -= piece[2]
            self._close(group)
        return self._taken()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of every document of ``docs`` (doc_id, text) and the sequence each one lies in.

    A text is encoded whole with the byte-level BPE file ``tokenizer`` and gets ``end_id``.
    Every worker fills its own sequences by ``HarmonicBins``, so most documents that fit a sequence
    stay whole. Sequences are full, but for at most ``log2(capacity)`` shorter ones per task, each
    a power of two long, so nothing is padded. ``capacity`` must be a power of
    two. ``tokens`` holds a piece's ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and an empty text is its end id alone. Rows with
    equal or null ids are packed like any others. Other columns are left out.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file_encoder(tokenizer, split_before_space)
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 40)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

        for part in batches:
            ids, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
            for lo, hi in in_slices(texts):
                flat, counts = encoder.encode(texts[lo:hi])
                done: list[tuple] = []
                at = 0
                for doc, count in zip(ids[lo:hi], counts.tolist()):
                    tokens = np.append(flat[at : at + count], np.uint32(end_id)).astype("<u4").tobytes()
                    at += count
                    done += bins.place((doc, 0, count + 1, tokens, count + 1))
                if done:
                    yield batch(done)
        done = bins.rest()
        if done:
            yield batch(done)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, SCHEMA)
