"""Delete word passages that already stand earlier in the corpus."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from curbside.llm.passages import Matcher, OpenRuns, cut_passages


class SuffixAutomaton:
    """All substrings of the sequences added so far; each step tells the longest match with earlier text."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, symbols: list) -> list[int]:
        """Matching statistics: for each symbol, how long a stretch ending there stood earlier.

        The text is read and added symbol by symbol, so an earlier place in it counts, too.
        """
        follow, link, length = self.next, self.link, self.length
        last, matched = 0, []
        for place, symbol in enumerate(symbols, 1):
            known = follow[last].get(symbol)
            if known is not None and length[known] == length[last] + 1:
                # All since the start of this text is known already.
                last = known
                matched.append(place if length[known] == place else length[known])
                continue
            if known is not None:
                last = self._split(last, symbol, known)
                matched.append(length[last])
                continue
            state = len(follow)
            follow.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and symbol not in follow[at]:
                follow[at][symbol] = state
                at = link[at]
            if at >= 0:
                target = follow[at][symbol]
                link[state] = target if length[target] == length[at] + 1 else self._split(at, symbol, target)
            last = state
            matched.append(length[link[state]])
        return matched

    def _split(self, at: int, symbol, target: int) -> int:
        """A copy of ``target`` for the stretches that reach it from ``at``."""
        follow, link, length = self.next, self.link, self.length
        copy = len(follow)
        follow.append(dict(follow[target]))
        link.append(link[target])
        length.append(length[at] + 1)
        link[target] = copy
        while at >= 0 and follow[at].get(symbol) == target:
            follow[at][symbol] = copy
            at = link[at]
        return copy


def _earlier_windows(width: int):
    def compare(runs: OpenRuns) -> np.ndarray:
        found = np.zeros(int(runs.count.sum()), dtype=bool)
        anchors, starts, counts = runs.anchor.tolist(), runs.start.tolist(), runs.count.tolist()
        automaton, at = SuffixAutomaton(), 0
        for i, (start, count) in enumerate(zip(starts, counts)):
            if i and anchors[i] != anchors[i - 1]:
                automaton = SuffixAutomaton()
            matched = automaton.add(runs.content[start : start + count + width - 1].tolist())
            found[at : at + count] = [m >= width for m in matched[width - 1 :]]
            at += count
        return found

    return compare


_WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _cutter(single_spaces: bool):
    def cut(texts: list[bytes], bounds: np.ndarray, gone: np.ndarray) -> list[str]:
        out = []
        before = np.concatenate([[0], np.cumsum(gone)])[bounds]
        for i, text in enumerate(texts):
            if before[i] != before[i + 1]:
                words = text.split() if single_spaces else _WORD_AND_SPACE.findall(text)
                words = [w for w, g in zip(words, gone[bounds[i] : bounds[i + 1]].tolist()) if not g]
                text = (b" " if single_spaces else b"").join(words)
            elif single_spaces:
                text = b" ".join(text.split())
            out.append(text.decode())
        return out

    return cut


def drop_repeated_passages(docs: DataFrame, words: int = 20, single_spaces: bool = False) -> DataFrame:
    """``docs`` without words that lie in a repeated window, plus ``removed``.

    Words are stretches without ASCII white space. A window is ``words`` consecutive ones of
    one document; it is repeated if its words also start earlier: in a document with a smaller
    id, or further up in the same one. Windows are judged on the input. A word goes
    with the white space after it; ``single_spaces`` joins the words left by single
    spaces instead, in texts that lose nothing, too. ``removed`` lists the
    stretches that went as ``start`` and ``end`` (exclusive), in words.

    Runs of windows that share an anchor form one reference shard. Its texts go through
    the shard's suffix automaton in corpus order, whose matching statistics show each
    window that stood earlier.

    A null text stays null. Null ids come first. Of rows that share an id, none counts as
    earlier than another in a different block. All columns are kept; one named ``removed`` is replaced.
    """
    matcher = Matcher(words=True, width=words, anchor_power=3 if words >= 12 else 1 if words >= 2 else 0, within=True, compare=_earlier_windows(words))
    return cut_passages(docs, matcher, StringType(), _cutter(single_spaces))
