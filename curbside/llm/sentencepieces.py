"""SentencePiece models run by the ``tokenizers`` library: encoding, decoding and parity."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.tokens import SegmentEncoder, flatten, in_slices
from curbside.session import ship_library

MARK = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6  # piece types of the model format
UNIGRAM, BPE = 1, 2  # model types of the model format


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """(number, value) of each field of a protobuf message; messages and strings stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        elif kind == 2:
            size = varint()
            yield tag >> 3, data[at : at + size]
            at += size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            yield tag >> 3, struct.unpack("<d" if kind == 1 else "<f", data[at : at + size])[0]
            at += size
        else:
            raise ValueError(f"unknown wire type {kind}")


@dataclass
class Model:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True


def parse_model(data: bytes) -> Model:
    model = Model()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece.get(1, b"").decode(), piece.get(2, 0.0), piece.get(3, NORMAL)))
        elif number == 2:
            spec = dict(_fields(value))
            model.kind, model.byte_fallback = spec.get(3, UNIGRAM), bool(spec.get(35, 0))
        elif number == 3:
            spec = dict(_fields(value))
            model.charsmap = spec.get(2, b"")
            model.dummy_prefix, model.squeeze_spaces = bool(spec.get(3, 1)), bool(spec.get(4, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models can be rebuilt")
    return model


def build_tokenizer(model: Model, with_prefix: bool = True):
    """A ``tokenizers.Tokenizer`` that gives the same ids as the SentencePiece model.

    ``with_prefix=False`` leaves out the space that the model puts before a
    text, for callers that cut texts into segments.
    """
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    names = [p for p, _, _ in model.pieces]
    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), 0)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
    else:
        ids = {p: i for i, p in enumerate(names)}
        # A pair may merge if its result is a piece; the better the result's score, the earlier.
        merges = [
            (-score, i, cut)
            for i, (piece, score, kind) in enumerate(model.pieces)
            if kind == NORMAL
            for cut in range(1, len(piece))
            if piece[:cut] in ids and piece[cut:] in ids
        ]
        pairs = [(names[i][:cut], names[i][cut:]) for _, i, cut in sorted(merges)]
        core = models.BPE(ids, pairs, unk_token=names[unknown], fuse_unk=True, byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix and with_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tail = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *tail])
    return tokenizer


_CUT = re.compile("(?<=[^ ])(?= )")


class PieceTable:
    """What each id stands for: all that decoding needs."""

    def __init__(self, model: Model):
        byte = [bytes([int(p[3:5], 16)]) if kind == BYTE else None for p, _, kind in model.pieces]
        shown = [b or (b"" if kind == CONTROL else p.replace(MARK, " ").encode()) for b, (p, _, kind) in zip(byte, model.pieces)]
        self.lengths = np.array([len(s) for s in shown])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(shown), dtype=np.uint8)
        self.prefix = model.dummy_prefix

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        take = np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths)
        take += np.arange(len(take))
        data = self.letters[take].tobytes()
        return data[1:] if self.prefix and data[:1] == b" " else data


def _read_model(path: str) -> Model:
    with open(path, "rb") as file:
        return parse_model(file.read())


class PieceEncoder:
    """One worker's encoder; remembers segments whose ids differ from SentencePiece's own."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        import sentencepiece

        model = _read_model(path)
        self.table = PieceTable(model)
        self.check = sentencepiece.SentencePieceProcessor(model_file=path)
        # Texts may be cut before a space only if no piece reaches over one and no rule looks across.
        inner = any(MARK in p.lstrip(MARK) for p, _, _ in model.pieces)
        self.whole = inner or model.squeeze_spaces or bool(model.charsmap) or not model.dummy_prefix
        self.tokenizer = build_tokenizer(model, with_prefix=self.whole)
        self.differs: set[str] = set()
        self.encoder = SegmentEncoder(self._split, self._encode)

    def _split(self, text: str) -> list[str]:
        if self.whole or not text:
            return [text]
        marked = " " + text
        if "  " in marked or "\0" in marked:
            return _CUT.split(marked)
        return (" " + text.replace(" ", "\0 ")).split("\0")

    def _encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = []
        for lo in range(0, len(segments), 10_000):
            part = segments[lo : lo + 10_000]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            # A segment starts with a space, so it is checked as what follows a one-piece word.
            own = self.check.encode(part if self.whole else ["a" + s for s in part], num_threads=1)
            self.differs.update(s for s, a, b in zip(part, ids, own) if a != b[not self.whole :])
            found += ids
        return flatten(found)

    def agrees(self, text: str) -> bool:
        return not self.differs or self.differs.isdisjoint(self._split(text))


@cache
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


@cache
def _table(path: str) -> PieceTable:
    return PieceTable(_read_model(path))


def encode_pieces(docs: DataFrame, model: str, verify: bool = False) -> DataFrame:
    """Ids of every text of ``docs`` (doc_id, text) by the SentencePiece file ``model``.

    Columns: doc_id, n_tokens, tokens (little-endian unsigned 32-bit integers) and
    parity: whether SentencePiece itself gives the same ids. Each distinct
    segment is encoded by both libraries once per worker. No start or end id is
    added. A null or empty text has no tokens. ``verify`` adds round_trip: whether the ids decode
    to the text, with null as an empty one. Other columns are left out.
    """
    ship_library(docs.sparkSession)
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.binary()), ("parity", pa.bool_())]
    schema = pa.schema(fields + [("round_trip", pa.bool_())] * verify)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _encoder(model)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in in_slices(texts):
                flat, counts = codec.encoder.encode(texts[lo:hi])
                data, stops = flat.astype("<u4").tobytes(), 4 * np.cumsum(counts)
                tokens = [data[b - 4 * n : b] for b, n in zip(stops.tolist(), counts.tolist())]
                parity = [codec.agrees(t) for t in texts[lo:hi]]
                columns = [batch.column(0)[lo:hi], pa.array(counts), pa.array(tokens, pa.binary()), pa.array(parity)]
                if verify:
                    back = (codec.table.decode(np.frombuffer(t, "<u4")) for t in tokens)
                    columns.append(pa.array([b == t.encode() for b, t in zip(back, texts[lo:hi])]))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, tokens binary, parity boolean" + ", round_trip boolean" * verify)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text behind its ``tokens`` (null: null)."""
    ship_library(encoded.sparkSession)

    @F.pandas_udf("string")
    def decode(tokens):
        table = _table(model)
        return tokens.map(lambda t: None if t is None else table.decode(np.frombuffer(t, "<u4")).decode("utf-8", "replace"))

    return encoded.withColumn("decoded", decode("tokens"))
