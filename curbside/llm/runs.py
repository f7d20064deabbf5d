"""Content-defined runs of windows: the shared core of passage-level deduplication.

A *window* is ``width`` consecutive symbols (bytes or word hashes) of one
document. Windows are named by prefix doubling: the name of a stretch of 2n
symbols is a mix of the names of its two halves. Every window is filed under
its *anchor*, the smallest name of any ``2**anchor_power`` symbols inside it, and
consecutive windows with the same anchor form a *run*. Anchors and runs depend
on content alone, so equal passages in different documents fall into equal runs
and every pair of equal windows shares its anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

CHUNK = 1 << 17  # symbols per pass, small enough for the working arrays to stay in cache
PART = 1 << 20  # symbols whose runs are found at a time, in whole documents
_M1 = np.uint64(0x9E3779B97F4A7C15)  # odd multipliers; any odd constants with mixed bits do
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_S = np.uint64(29)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit name for each pair (a, b)."""
    x = a * _M1
    x ^= x >> _S
    x += b
    x *= _M2
    x ^= x >> _S
    return x


@dataclass
class Runs:
    """Runs of one block, in text order. ``first`` and ``count`` say which window starts they cover."""

    anchor: np.ndarray
    name: np.ndarray
    first: np.ndarray
    count: np.ndarray


def _named(symbols: np.ndarray, width: int, anchor_power: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and name of every window that starts in ``symbols``."""
    n = len(symbols) - width + 1
    level, size, grams = symbols, 1, None
    if anchor_power == 0:
        grams = symbols
    while size * 2 <= width:
        level = mix(level[: len(level) - size], level[size:])
        size *= 2
        if size == 1 << anchor_power:
            grams = level
    names = mix(level[:n], level[width - size : width - size + n])
    span, low, reach = width - (1 << anchor_power) + 1, grams, 1
    while reach * 2 <= span:
        low = np.minimum(low[: len(low) - reach], low[reach:])
        reach *= 2
    anchors = np.minimum(low[:n], low[span - reach : span - reach + n])
    return anchors, names


def window_names(symbols: np.ndarray, width: int) -> np.ndarray:
    """Name of every window that starts in ``symbols``."""
    n = max(len(symbols) - width + 1, 0)
    level, size = symbols, 1
    while n and size * 2 <= width:
        level = mix(level[: len(level) - size], level[size:])
        size *= 2
    return mix(level[:n], level[width - size : width - size + n])


def find_runs(
    symbols: np.ndarray, bounds: np.ndarray, width: int, anchor_power: int, name: Callable = lambda part: part
) -> Runs:
    """Runs of ``symbols``, where document ``d`` spans ``bounds[d]:bounds[d + 1]``.

    ``name`` turns symbols into 64-bit names, a part at a time. No window crosses a
    document's end; documents shorter than ``width`` have none.
    """
    found, lo = [], 0
    while lo < len(bounds) - 1:
        hi = max(int(np.searchsorted(bounds, bounds[lo] + PART, side="right")) - 1, lo + 1)
        runs = _runs_of_part(name(symbols[bounds[lo] : bounds[hi]]), bounds[lo : hi + 1] - bounds[lo], width, anchor_power)
        runs.first += bounds[lo]
        found.append(runs)
        lo = hi
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return Runs(none.astype(np.uint64), none.astype(np.uint64), none, none)
    return Runs(*(np.concatenate([getattr(r, f) for r in found]) for f in ("anchor", "name", "first", "count")))


def _runs_of_part(symbols: np.ndarray, bounds: np.ndarray, width: int, anchor_power: int) -> Runs:
    total = len(symbols)
    found: list[tuple[np.ndarray, ...]] = []
    if total >= width:
        blocked = np.zeros(total + 1, dtype=bool)
        filled = bounds[1:] > bounds[:-1]
        begins, ends = bounds[:-1][filled], bounds[1:][filled]
        for back in range(1, width):
            blocked[np.maximum(ends - back, begins)] = True
        for lo in range(0, total - width + 1, CHUNK):
            hi = min(lo + CHUNK, total - width + 1)
            anchors, names = _named(symbols[lo : hi + width - 1], width, anchor_power)
            found.append((anchors, names))
        anchors = np.concatenate([a for a, _ in found])
        names = np.concatenate([b for _, b in found])
        open_ = ~blocked[: len(anchors)]
        edge = np.empty(len(anchors), dtype=bool)
        edge[0] = True
        np.not_equal(anchors[1:], anchors[:-1], out=edge[1:])
        edge[1:] |= ~open_[:-1]
        starts_doc = bounds[:-1][(bounds[:-1] < len(anchors))]
        edge[starts_doc] = True
        edge &= open_
        first = np.flatnonzero(edge)
        if len(first):
            closed = np.flatnonzero(~open_)
            stop = np.append(first[1:], len(anchors))
            if len(closed):
                at = np.searchsorted(closed, first)
                nearest = np.append(closed, len(anchors))[at]
                stop = np.minimum(stop, nearest)
            place = np.arange(len(names), dtype=np.uint64)
            place *= np.uint64(2)
            place += np.uint64(1)
            plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(names, dtype=np.uint64)])
            place *= names
            weighted = np.concatenate([np.zeros(1, np.uint64), np.cumsum(place, dtype=np.uint64)])
            s0 = plain[stop] - plain[first]
            s1 = weighted[stop] - weighted[first] - np.uint64(2) * first.astype(np.uint64) * s0
            count = stop - first
            return Runs(anchors[first], mix(s1, count.astype(np.uint64)), first, count)
    none = np.zeros(0, dtype=np.int64)
    return Runs(none.astype(np.uint64), none.astype(np.uint64), none, none)


_BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64), np.arange(257, 513, dtype=np.uint64))


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """One name per byte."""
    return _BYTE_NAMES[data]


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of ``data`` without ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


def word_symbols(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One name per word: eight bytes at a time, mixed with the length."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(data) + 1, 8), (1, 1))
    lengths = ends - starts
    names = lengths.astype(np.uint64)
    todo = np.arange(len(starts))
    at = 0
    while len(todo):
        left = np.minimum(lengths[todo] - at, 8)
        part = np.ascontiguousarray(eights[starts[todo] + at]).view("<u8").ravel()
        part &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left.astype(np.uint64))
        names[todo] = mix(names[todo], part)
        at += 8
        todo = todo[lengths[todo] > at]
    return names
