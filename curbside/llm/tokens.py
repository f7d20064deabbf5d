"""Batch tokenization that encodes each distinct text segment once per worker.

The tokenizers used here never merge across certain white-space positions, so a
text can be cut there and the ids of its segments joined. Natural text repeats
its words, so most segments come out of a per-worker cache.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np

CACHED_SEGMENTS = 500_000  # a fuller cache is emptied; ids do not depend on it
SLICE_CHARS = 4_000_000  # text handled at a time


class _Codes(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = code = len(self)
        return code


class SegmentEncoder:
    """``split`` cuts a text into segments; ``encode_many`` gives the ids of segments in a row and how many each has."""

    def __init__(self, split: Callable[[str], list], encode_many: Callable[[list], tuple[np.ndarray, np.ndarray]]):
        self.split = split
        self.encode_many = encode_many
        self._clear()

    def _clear(self) -> None:
        self.codes = _Codes()
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 14, dtype=np.int64)
        self.lengths = np.zeros(1 << 14, dtype=np.int64)

    def _learn(self, fresh: list) -> None:
        flat, lengths = self.encode_many(fresh)
        base, stop = len(self.codes) - len(fresh), self.used + len(flat)
        while stop > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while base + len(fresh) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        self.ids[self.used : stop] = flat
        self.starts[base : base + len(fresh)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[base : base + len(fresh)] = lengths
        self.used = stop

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        if len(self.codes) > CACHED_SEGMENTS:
            self._clear()
        segments: list = []
        per_text = []
        for text in texts:
            part = self.split(text)
            per_text.append(len(part))
            segments += part
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, segments), dtype=np.int64, count=len(segments))
        if len(self.codes) > known:
            self._learn(list(islice(self.codes, known, None)))
        lengths = self.lengths[codes]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        take = np.repeat(self.starts[codes] - ends + lengths, lengths)
        take += np.arange(total)
        bounds = np.concatenate([np.zeros(1, np.int64), ends])[np.concatenate([[0], np.cumsum(per_text)]).astype(np.int64)]
        return self.ids[take], np.diff(bounds)


def flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The items of all lists in a row, and how many each has."""
    lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
    return np.fromiter(chain.from_iterable(lists), dtype=np.uint32, count=int(lengths.sum())), lengths


def in_slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``SLICE_CHARS`` characters each."""
    lo = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield lo, i + 1
            lo, size = i + 1, 0
    if lo < len(texts):
        yield lo, len(texts)


# A comma or full stop that does not stand between a word and white space.
_TIGHT_MARK = re.compile(r"[,.](?:(?<![^\W_].)|(?=\S))")


def split_at_white_space(text: str) -> list:
    """Segments for tokenizers that drop white space and ignore case.

    Letters A-Z are lowered here so that fewer distinct segments remain,
    unless the text may hold a special token, which is matched as written.
    """
    if not _TIGHT_MARK.search(text):
        text = text.replace(",", " ,").replace(".", " .")
    data = text.encode()
    return (data if b"<|" in data else data.lower()).split()


_BEFORE_SPACE = re.compile(r"(?<=\S)(?=\s\S)|(?<=\S\n)(?=\S)")


def split_before_space(text: str) -> list:
    """Segments for byte-level BPE, whose words carry the one space before them.

    A word never includes the white space after it, and a single line break
    between words stands alone, so cuts there cannot change the ids. Nor can
    one between a word and the comma or full stop that ends it.
    """
    if "\0" in text or " ".join(text.split()) != text.replace("\n", " "):
        return _BEFORE_SPACE.split(text)
    if not _TIGHT_MARK.search(text):
        text = text.replace(",", "\0,").replace(".", "\0.")
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if text else []


_ENCODERS: dict = {}


def file_encoder(path: str, split: Callable[[str], list]) -> SegmentEncoder:
    """This worker's encoder for a ``tokenizers`` file."""
    key = (path, split.__name__)
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        special = next(((i, t.content) for i, t in model.get_added_tokens_decoder().items() if t.special), None)

        def encode_many(segments: list) -> tuple[np.ndarray, np.ndarray]:
            texts = [s.decode() if isinstance(s, bytes) else s for s in segments]
            if special is None or any("<|" in t for t in texts):
                return flatten([e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)])
            # A special token parts the text around it, so one call can encode many segments on their own.
            mark, name = special
            joined = [name.join(texts[lo : lo + 1000]) + name for lo in range(0, len(texts), 1000)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in model.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.flatnonzero(ids == mark)
            return ids[ids != mark], np.diff(ends, prepend=-1) - 1

        _ENCODERS[key] = SegmentEncoder(split, encode_many)
    return _ENCODERS[key]
