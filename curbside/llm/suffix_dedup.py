"""Delete byte strings that already stand in an earlier document."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from curbside.llm.passages import Matcher, OpenRuns, _pieces, cut_passages

SORTED_WINDOWS = 1 << 18  # suffixes sorted at a time; groups that share an anchor stay together


def _earlier_suffixes(width: int):
    def compare(runs: OpenRuns) -> np.ndarray:
        found = np.zeros(int(runs.count.sum()), dtype=bool)
        ends = np.cumsum(runs.count)
        fresh = np.flatnonzero(np.append(runs.anchor[1:] != runs.anchor[:-1], True)) + 1  # ends of anchor groups
        lo = 0
        while lo < len(runs.anchor):
            base = int(ends[lo - 1]) if lo else 0
            fitting = fresh[(fresh > lo)]
            last = np.searchsorted(ends[fitting - 1], base + SORTED_WINDOWS, side="right")
            hi = int(fitting[max(last - 1, 0)])
            count = runs.count[lo:hi]
            starts = _pieces(runs.start[lo:hi], count)
            view = np.lib.stride_tricks.sliding_window_view(runs.content, width)
            suffixes = np.ascontiguousarray(view[starts]).view(f"V{width}").ravel()
            doc = np.repeat(runs.doc[lo:hi], count)
            order = np.argsort(suffixes, kind="stable")
            ranked = suffixes[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = ranked[1:] != ranked[:-1]  # the common prefix with the suffix before is shorter than a window
            smallest = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
            found[base + order] = smallest < doc[order]
            lo = hi
        return found

    return compare


def _cut_bytes(texts: list[bytes], bounds: np.ndarray, gone: np.ndarray) -> list[bytes]:
    out = []
    for i, text in enumerate(texts):
        own = gone[bounds[i] : bounds[i + 1]]
        out.append(np.frombuffer(text, np.uint8)[~own].tobytes() if own.any() else text)
    return out


def drop_repeated_strings(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` without the bytes covered by a ``width``-byte string of an earlier document, plus ``removed``.

    Texts are taken as UTF-8 bytes, and ``text`` becomes binary, since a cut may part a
    character. A string counts if it also starts in a document with a smaller id; matches
    never cross documents and are judged on the input. ``removed`` lists the maximal
    stretches that went as ``start`` and ``end`` (exclusive), in bytes.

    Suffixes are sorted only where a passage's anchor occurs with different surroundings.
    Equal stretches are settled before by the names of whole runs.

    A null text stays null. Null ids come first. Rows that share an id count as one document.
    All columns are kept; one named ``removed`` is replaced.
    """
    matcher = Matcher(words=False, width=width, anchor_power=4 if width >= 24 else 1 if width >= 2 else 0, within=False, compare=_earlier_suffixes(width))
    return cut_passages(docs, matcher, BinaryType(), _cut_bytes)
