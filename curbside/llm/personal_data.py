"""Find personal data by rules and by a skip-chain conditional random field.

The rules find well-formed addresses and numbers. The field labels every word that holds a digit or an at
sign. Neighbouring words share a potential, and so do equal or similar words anywhere in a document, so
what a rule found once is also found where it is written without its tell-tale form.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import new_output, ship_library

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is no personal data
UNKNOWN = -1  # nearly fits a rule, so it shows neither what is personal nor what is not
ROUNDS = 10  # of message passing
PART_WORDS = 50_000  # marked words handled at a time, in whole documents
SHORTEST = 5  # shorter words are too common for equal ones to mean the same

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_DIGITS = re.compile("[^0-9]+")
_BEFORE = "".join(set(string.punctuation) - set("+("))
_AFTER = "".join(set(string.punctuation) - set(")"))


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    twice = str.maketrans("0123456789", "0246813579")
    return sum(map(int, digits[-1::-2] + digits[-2::-2].translate(twice))) % 10 == 0


def rule_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans (start, kind, end) that a rule accepts, and those (start, end) that only just fail one."""
    found, near, done = [], [], 0
    for m in _DOMAIN.finditer(text):
        before = text[max(done, text.rfind("@", done, m.start()) + 1) : m.start()]
        size = len(before) - len(before.rstrip(_LOCAL))
        if size:
            found.append((m.start() - size, 0, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most, close in ((2, _CARD, 14, 19, 14), (3, _PHONE, 10, 15, 7)):
        for m in pattern.finditer(text):
            digits = _DIGITS.sub("", m.group())
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((m.start(), kind, m.end()))
            elif len(digits) >= close:
                near.append(m.span())
    return sorted(found), near


BESIDE = 3 << 15  # the features that tell of neighbours: next to the word before, next to the one after


def word_features(word: str) -> int:
    """What a word looks like, one bit for each trait; the two of ``BESIDE`` are left open."""
    digits = sum(map(word.count, string.digits))
    parts = word.split(".")
    numbers = [p for p in parts if p.isdecimal() and len(p) < 4 and int(p) < 256]
    traits = [
        True, *(low <= digits <= high for low, high in ((1, 3), (4, 6), (7, 9), (10, 13), (14, 19), (20, len(word)))),
        word.upper() != word.lower(), "@" in word, "." in word.partition("@")[2], len(parts) == len(numbers) == 4,
        1 < len(parts) != 4, word[:1] == "+", "(" in word, "-" in word,
    ]
    return sum(1 << i for i, t in enumerate(traits) if t)


N_FEATURES = 17
_NODE = "start int, end int, traits int, half int, digits int, label int, beside boolean, same int, similar int"
_NODE_FIELDS = [f.split(" ")[0] for f in _NODE.split(", ")]
_MARKS = f"doc_id long, rules array<struct<start: int, kind: int, end: int>>, words array<struct<{_NODE.replace(' ', ': ')}>>".replace(",: ", ", ")


def marked_words(text: str, found: list, near: list) -> list[tuple]:
    """The words of ``text`` with a digit or an at sign, as tuples of ``_NODE``.

    ``same`` and ``similar`` name the last word before with the same letters and digits, or with
    the same last seven digits or the same name before the at sign; -1 if there is none or the word is short.
    """
    out, last, close, f, n = [], {}, {}, 0, 0
    near = sorted(near)
    for m in _MARKED.finditer(text):
        word = m.group().lstrip(_BEFORE)
        start = m.end() - len(word)
        word = word.rstrip(_AFTER)
        if not word:
            continue
        end = start + len(word)
        while f < len(found) and found[f][2] <= start:
            f += 1
        while n < len(near) and near[n][1] <= start:
            n += 1
        label = found[f][1] + 1 if f < len(found) and found[f][0] < end else UNKNOWN if n < len(near) and near[n][0] < end else 0
        digits = _DIGITS.sub("", word)
        core = word.lower().strip("()+")
        like = digits[-7:] if len(digits) >= 7 and "@" not in word else core.partition("@")[0]
        beside = bool(out) and m.start() == before + 1
        before, i = m.end(), len(out)
        same = last.get(core, -1) if len(core) >= SHORTEST else -1
        similar = close.get(like, -1) if len(like) >= SHORTEST else -1
        last[core] = close[like] = i
        traits = word_features(word) | (1 << 15 if beside else 0)
        if beside:
            out[-1][2] |= 1 << 16
        half = word.partition("@")[0] if "@" in word else word[: len(word) // 2]
        out.append([start, end, traits, word_features(half), len(digits), label, beside, same, -1 if similar == same else similar])
    return [tuple(w) for w in out]


_RULE = pa.struct([(n, pa.int32()) for n in ("start", "kind", "end")])
_WORD = pa.struct([(n, pa.bool_() if n == "beside" else pa.int32()) for n in _NODE_FIELDS])


def word_lists(documents: list[list[tuple]], kind: pa.StructType = _WORD) -> pa.ListArray:
    """Lists of tuples as an Arrow column of lists of ``kind``."""
    columns = list(zip(*(w for words in documents for w in words))) or [()] * kind.num_fields
    items = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(d) for d in documents]), pa.int32()), items)


def _mark(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, words, lo, size = [], [], 0, 0
            for i, text in enumerate(batch.column(1), start=1):
                text = text.as_py() or ""
                found, near = rule_spans(text)
                rules.append(found)
                words.append(marked_words(text, found, near))
                size += len(words[-1])
                if size >= PART_WORDS or i == batch.num_rows:
                    columns = [batch.column(0)[lo:i], word_lists(rules, _RULE), word_lists(words)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "rules", "words"])
                    rules, words, lo, size = [], [], i, 0

    return docs.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)").mapInArrow(run, _MARKS)


class Words:
    """The marked words of many documents and the edges between them."""

    def __init__(self, lists: pa.ListArray):
        flat = lists.flatten()
        self.columns = {n: flat.field(n).to_numpy(zero_copy_only=False) for n in _NODE_FIELDS}
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        here = np.arange(len(flat))
        beside = here[self.columns["beside"]]
        self.edges = [(beside - 1, beside)]  # from the earlier to the later word, for each kind of edge
        for name in ("same", "similar"):
            later = here[self.columns[name] >= 0]
            self.edges.append((first[later] + self.columns[name][later], later))


def _bits(traits: np.ndarray) -> np.ndarray:
    return (traits[:, None] >> np.arange(N_FEATURES) & 1).astype(np.float64)


def train_field(words: Words, steps: int = 1500, rate: float = 0.5, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights of traits (trait, label) and of edges (kind, earlier label, later label), or None without examples.

    Maximises the pseudo-likelihood: the chance of each word's label, given those of its neighbours. Labels are those of
    the rules. Half of a personal word, an address without its host, or one part of a longer number, serves as an example too: of other text where it
    stands alone, and of personal data where the document holds an equal or similar word that is personal.
    """
    label, traits = words.columns["label"], words.columns["traits"]
    if not (label > 0).any():
        return None
    around = np.zeros((len(label), 2 * len(words.edges), LABELS))  # labels before and after, for each kind of edge
    for k, (one, two) in enumerate(words.edges):
        for side, (own, other) in enumerate(((two, one), (one, two))):
            known = label[other] >= 0
            np.add.at(around, (own[known], 2 * k + side, label[other[known]]), 1)
    inputs = np.concatenate([_bits(traits), np.minimum(around, 3).reshape(len(label), -1)], axis=1)
    personal, part = label > 0, (label > 0) & (traits & BESIDE > 0)
    pieces = np.concatenate([words.columns["half"][personal], traits[part] & ~BESIDE])
    whole = np.concatenate([label[personal], label[part]])
    rows = [np.c_[inputs, label][label >= 0]]
    for edge in (None, 1, 2):  # alone, with an equal word, with a similar one
        near = np.zeros((len(pieces), *around.shape[1:]))
        if edge:
            near[np.arange(len(pieces)), 2 * edge, whole] = 1
        rows.append(np.c_[_bits(pieces), near.reshape(len(pieces), -1), whole if edge else np.zeros(len(pieces))])
    rows = np.concatenate(rows)
    rows, times = np.unique(rows, axis=0, return_counts=True)
    inputs, target = rows[:, :-1], np.eye(LABELS)[rows[:, -1].astype(int)]
    share = np.sqrt(times) / np.sqrt(times).sum()
    weights = np.zeros((inputs.shape[1], LABELS))
    for _ in range(steps):
        logits = inputs @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        weights += rate * (inputs.T @ ((target - chance) * share[:, None]) - decay * weights)
        pairs = weights[N_FEATURES:].reshape(len(words.edges), 2, LABELS, LABELS)
        # Both ends of an edge share one potential.
        pairs[:, 0] = (pairs[:, 0] + pairs[:, 1].transpose(0, 2, 1)) / 2
        pairs[:, 1] = pairs[:, 0].transpose(0, 2, 1)
    return weights[:N_FEATURES], pairs[:, 0].copy()


def label_words(words: Words, field: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The likeliest label of each word by loopy belief propagation; labels that a rule gave are fixed."""
    unary, pairs = field
    fixed = words.columns["label"]
    own = np.where((fixed > 0)[:, None], np.where(np.arange(LABELS) == fixed[:, None], 0.0, -50.0), _bits(words.columns["traits"]) @ unary)
    source = np.concatenate([x for one, two in words.edges for x in (one, two)])
    target = np.concatenate([x for one, two in words.edges for x in (two, one)])
    sizes = [len(one) for one, _ in words.edges]
    which = np.repeat(np.arange(2 * len(sizes)), np.repeat(sizes, 2))
    potentials = np.stack([x for p in pairs for x in (p, p.T)])[which]
    # An edge and its way back stand one kind's number of edges apart.
    back = np.arange(len(source)) + np.where(which % 2 == 0, 1, -1) * np.repeat(sizes, 2)[which]
    messages = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + potentials, axis=1)
        messages = (messages + sent - sent.max(axis=1, keepdims=True)) / 2
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def added_spans(words: Words, labels: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(document, start, kind, end) of what the field found besides the rules; parts of one number are joined."""
    most = {3: 19, 4: 15}
    c, open_ = words.columns, None
    for i in np.flatnonzero((labels > 0) & (c["label"] <= 0)):
        label, digits = int(labels[i]), int(c["digits"][i])
        if open_ and open_[5] == i - 1 and c["beside"][i] and open_[2] == label and open_[4] + digits <= most.get(label, 0):
            open_ = (*open_[:3], int(c["end"][i]), open_[4] + digits, i)
            continue
        if open_:
            yield open_[0], open_[1], open_[2] - 1, open_[3]
        open_ = (int(words.document[i]), int(c["start"][i]), label, int(c["end"][i]), digits, i)
    if open_:
        yield open_[0], open_[1], open_[2] - 1, open_[3]


def find_personal_data(docs: DataFrame, max_documents: int = 4000, max_words: int = 200) -> DataFrame:
    """Personal data in each text of ``docs`` (doc_id, text).

    Columns: doc_id and spans, an array of (start, kind, end, rule) by start, then kind in the order of ``KINDS``.
    Places are counted in code points, ``end`` is the first one after. ``rule`` tells whether a rule found the span;
    the random field only adds to those. It learns from the rules' finds in at most ``max_documents`` documents with
    up to ``max_words`` marked words each, chosen by a hash of their id; without any find there, it adds nothing.

    A null or empty text has no spans. Repeated ids and rows are each treated on their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    path = new_output(spark, "marked-words")
    _mark(docs).write.parquet(path)
    marked = spark.read.parquet(path)
    sample = marked.where(F.size("words").between(1, max_words)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    learned = [[tuple(w) for w in r["words"]] for r in sample.select("words").collect()]
    field = train_field(Words(word_lists(learned)))
    span = pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("rule", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(batch.column(2).value_lengths().to_numpy(zero_copy_only=False)) // PART_WORDS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                ids, rules, marks = (c[lo:hi] for c in batch.columns)
                spans = [[(r["start"], r["kind"], r["end"], True) for r in own] for own in rules.to_pylist()]
                if field is not None:
                    words = Words(marks)
                    for document, *found in added_spans(words, label_words(words, field)):
                        spans[document].append((*found, False))
                rows = [[{"start": s, "kind": KINDS[k], "end": e, "rule": r} for s, k, e, r in sorted(own)] for own in spans]
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    return marked.mapInArrow(run, "doc_id long, spans array<struct<start: int, kind: string, end: int, rule: boolean>>")
