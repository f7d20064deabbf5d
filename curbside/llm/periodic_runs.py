"""Find stretches of words that repeat with a fixed period, and collapse each to its first period.

Whether two places of a text go on alike is answered by longest common extensions (LCE).
Only suffixes at the places of a difference cover are sorted. From any two places, fewer than ``V`` equal steps lead
to two sorted suffixes, whose common prefix is a range minimum over the prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbside.llm.tokens import in_slices
from curbside.session import ship_library

V = 13
COVER = np.array([0, 1, 3, 9])  # every difference modulo V lies between two of these
GRID = 1 << 20  # pairs of places looked at together


def _steps() -> np.ndarray:
    """[i % V, (j - i) % V]: the fewest steps after which i and j both stand on the cover."""
    on = np.isin(np.arange(2 * V) % V, COVER)
    return np.array([[next(s for s in range(V) if on[i + s] and on[(i + s + d) % V]) for d in range(V)] for i in range(V)])


STEPS = _steps()


class Extensions:
    """Longest common extensions within ``words``, whose last item occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = words
        blocks = -(-len(words) // V)
        padded = np.zeros((blocks + 1) * V, dtype=np.int32)
        padded[: len(words)] = words
        sampled = (np.arange(blocks)[:, None] * V + COVER).ravel()
        sampled = sampled[sampled < len(words)]
        self.place = np.full(blocks * V, -1, dtype=np.int32)
        self.place[sampled] = np.arange(len(sampled))
        rows = np.lib.stride_tricks.sliding_window_view(padded, V)[sampled]
        # Any fixed order of words will do, so rows are compared as bytes.
        order, rank = self._ranked(np.ascontiguousarray(rows).view(f"S{4 * V}").ravel())
        levels, step = [rank], len(COVER)
        while rank[order[-1]] + 1 < len(rank):
            later = np.concatenate([rank[step:].astype(np.int64) + 1, np.zeros(min(step, len(rank)), np.int64)])[: len(rank)]
            order, rank = self._ranked(rank.astype(np.int64) * (len(rank) + 1) + later)
            levels.append(rank)
            step *= 2
        self.rank = rank
        one, two = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(one), dtype=np.int32)
        for power in range(len(levels) - 1, -1, -1):
            equal = np.flatnonzero(levels[power][one] == levels[power][two])
            common[equal] += V << power
            one[equal] += len(COVER) << power
            two[equal] += len(COVER) << power
        common += (rows[one] != rows[two]).argmax(axis=1).astype(np.int32)
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            low, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(low[:-half], low[half:]))

    @staticmethod
    def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(len(keys), dtype=np.int32)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        return order, rank

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from ``i`` on equal those from ``j`` on, for each pair i < j."""
        steps = STEPS[i % V, (j - i) % V]
        out, alive = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
        for t in range(V):
            done = steps[alive] == t
            ready = alive[done]
            if len(ready):
                one, two = self.rank[self.place[i[ready] + t]], self.rank[self.place[j[ready] + t]]
                low, high = np.minimum(one, two), np.maximum(one, two)
                power = np.frexp(high - low)[1] - 1
                for p in np.unique(power):
                    at = power == p
                    out[ready[at]] += np.minimum(self.least[p][low[at]], self.least[p][high[at] - (1 << p)])
            alive = alive[~done]
            alive = alive[self.words[i[alive] + t] == self.words[j[alive] + t]]
            out[alive] = t + 1
            if not len(alive):
                break
        return out


def _grid(bounds: np.ndarray, shortest: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods: 0, p, 2p, ... for every period p that a text is long enough for.

    Texts stand in order of falling length, so those long enough for a period come first.
    """
    lengths = np.diff(bounds) - 1
    periods = np.arange(1, lengths[0] // times + 1)
    ends = bounds[np.searchsorted(-lengths, -np.maximum(periods * times, shortest), side="right")]
    counts = np.maximum(ends - 1, 0) // periods
    lo = 0
    while lo < len(periods):
        sums = np.cumsum(counts[lo:])
        hi = lo + max(int(np.searchsorted(sums, GRID, side="right")), 1)
        n = counts[lo:hi]
        period = np.repeat(periods[lo:hi], n)
        yield (np.arange(len(period)) - np.repeat(np.cumsum(n) - n, n)) * period, period
        lo = hi


def _sequence(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in a row, each ended by a number of its own, and where each begins."""
    parts = [x for i, text in enumerate(texts) for x in (text, np.array([-1 - i], dtype=np.int32))]
    return np.concatenate(parts), np.cumsum([0] + [len(t) + 1 for t in texts])


def _alike(words: np.ndarray, place: np.ndarray, period: np.ndarray, n: int) -> np.ndarray:
    """Pairs whose next ``n`` words equal those one period later."""
    alive = np.arange(len(place))
    for t in range(n):
        alive = alive[words[place[alive] + t] == words[place[alive] + period[alive] + t]]
        if not len(alive):
            break
    return alive


def find_runs(texts: list[np.ndarray], shortest: int = 24, times: int = 3) -> list[np.ndarray]:
    """All runs of each text (word numbers, int32): rows of start, length and smallest period, by start and period.

    A run has ``times`` periods (2 at least) and ``shortest`` words, and no neighbouring word extends it. It holds a
    place of the grid 0, p, 2p, ... in its first period, so extensions from the grid find every run.
    """
    out = [np.zeros((0, 3), dtype=np.int64) for _ in texts]
    left = sorted((i for i, t in enumerate(texts) if len(t) >= max(shortest, times)), key=lambda i: -len(texts[i]))
    if not left:
        return out
    # What the words after a place in the first period must at least have in common with those one period on.
    least = lambda p: np.maximum(shortest - 2 * p, (times - 2) * p) + 1
    fewest = int(least(np.arange(1, shortest + 1)).min())
    words, bounds = _sequence([texts[i] for i in left])
    hit = np.zeros(len(left), dtype=bool)
    for place, period in _grid(bounds, shortest, times):
        hit[np.searchsorted(bounds, place[_alike(words, place, period, fewest)], side="right") - 1] = True
    left = [i for i, h in zip(left, hit) if h]
    if not left:
        return out

    words, bounds = _sequence([texts[i] for i in left])
    extensions, found = Extensions(words), []
    for place, period in _grid(bounds, shortest, times):
        alive = _alike(words, place, period, fewest)
        place, period = place[alive], period[alive]
        common = extensions.common(place, place + period)
        good = common >= least(period)
        place, period, end = place[good], period[good], (place + period + common)[good]
        # Places of one run share its end; the first of them lies in the first period.
        order = np.lexsort((place, end, period))
        place, period, end = place[order], period[order], end[order]
        first = np.ones(len(place), dtype=bool)
        first[1:] = (period[1:] != period[:-1]) | (end[1:] != end[:-1])
        place, period, end = place[first], period[first], end[first]
        low, high = np.maximum(place - period + 1, 0), place.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            inside = extensions.common(middle, middle + period[open_]) >= place[open_] - middle
            high[open_[inside]] = middle[inside]
            low[open_[~inside]] = middle[~inside] + 1
        keep = end - low >= np.maximum(shortest, times * period)
        found.append(np.stack([low, end, period], axis=1)[keep])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also shows at the multiples of its period.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    text = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    rows = np.stack([runs[:, 0] - bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0], text))]
    for i, part in zip(left, np.split(rows, np.searchsorted(text, np.arange(1, len(left))))):
        out[i] = part
    return out


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_OUT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN))])


def _collapse(texts: pa.Array, shortest: int, times: int) -> list[pa.Array]:
    """Collapsed texts, their numbers of words and their runs."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    owner, items = pc.list_parent_indices(lists), lists.flatten()
    real = pc.greater(pc.binary_length(items), 0)
    owner, items = owner.filter(real).to_numpy(), items.filter(real)
    codes = items.dictionary_encode().indices.to_numpy().astype(np.int32)
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    found = find_runs([codes[a:b] for a, b in zip(bounds, bounds[1:])], shortest, times)
    change = np.zeros(len(codes) + 1, dtype=np.int32)
    for start, runs in zip(bounds, found):
        np.add.at(change, start + runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, start + runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
    words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items.filter(pa.array(kept)))
    text = pc.if_else(texts.is_valid(), pc.binary_join(words, " "), None)
    flat = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(_RUN))
    offsets = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
    return [text, pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(offsets), runs)]


def collapse_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """Cut every run of repeating words in ``docs`` (doc_id, text) down to its first period.

    A run is a maximal stretch of at least ``shortest`` words and ``times`` periods whose words repeat with a
    smallest period. Words are parted by ASCII white space. Columns: doc_id, text (what is left, words joined by one
    space), n_words (before) and runs (start, length, period; counted in words of the given text, by start, then period).

    A null text stays null and, like an empty one, has no words and no runs. Repeated ids and rows are each
    treated on their own. Other columns are ignored. A task holds about 100 bytes for each word of its longest text.
    """
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            for lo, hi in in_slices([range(n) for n in sizes]):
                columns = [batch.column(0)[lo:hi], *_collapse(batch.column(1)[lo:hi], shortest, times)]
                yield pa.RecordBatch.from_arrays(columns, schema=_OUT)

    return docs.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)").mapInArrow(
        run, "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>")
