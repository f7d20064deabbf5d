"""Passage removal against brute force on texts made up for these tests."""

import random
import re

import pytest

from curbside.llm import runs
from curbside.llm.substring_dedup import SuffixAutomaton, drop_repeated_passages
from curbside.llm.suffix_dedup import drop_repeated_strings

SCHEMA = "doc_id long, text string, block string, removed int"


def made_up_texts(seed, n=60):
    """Texts of few words with shared passages, edited copies, periodic stretches and odd cases."""
    pick = random.Random(seed)
    words = ["a", "bé", "ccc", "dd.", "e,f", "longer-than-eight-bytes", "longer-than-eight-bites", "日本"]
    shared = [" ".join(pick.choice(words) for _ in range(pick.randrange(5, 60))) for _ in range(6)]
    out = [None, "", " \n ", "a " * 200, "a " * 90 + "b " + "a " * 70]
    while len(out) < n:
        parts = []
        for _ in range(pick.randrange(4)):
            part = pick.choice(shared).split(" ")
            if pick.random() < 0.5:
                part[pick.randrange(len(part))] = str(pick.random())
            parts += [" ".join(part), *(str(pick.random()) for _ in range(pick.randrange(3)))]
        out.append(pick.choice([" ", "\n", "  "]).join(parts))
    return out


def frame(spark, texts):
    rows = [(i, t, f"extra {i}", i) for i, t in enumerate(texts)]
    pick = random.Random(0)
    pick.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def kept_symbols(texts, width, within):
    """(symbols left, spans removed) of each list of symbols."""
    earlier, out = set(), []
    for text in texts:
        own, gone = set(), [False] * len(text)
        for i in range(len(text) - width + 1):
            window = tuple(text[i : i + width])
            if window in earlier or (within and window in own):
                gone[i : i + width] = [True] * width
            own.add(window)
        earlier |= own
        spans = [m.span() for m in re.finditer("x+", "".join("x" if g else "." for g in gone))]
        out.append(([s for s, g in zip(text, gone) if not g], spans))
    return out


@pytest.mark.parametrize("width", [20, 5, 1])
def test_repeated_word_passages(spark, width):
    texts = made_up_texts(width)
    found = {r.doc_id: r for r in drop_repeated_passages(frame(spark, texts), width, single_spaces=True).collect()}
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for i, (left, spans) in enumerate(kept_symbols(split, width, True)):
        assert found[i].text == (None if texts[i] is None else " ".join(left)), i
        assert [(s.start, s.end) for s in found[i].removed] == spans
        assert found[i].block == f"extra {i}"


@pytest.mark.parametrize("width", [50, 9])
def test_repeated_byte_strings(spark, width):
    texts = made_up_texts(width)
    found = {r.doc_id: r for r in drop_repeated_strings(frame(spark, texts), width).collect()}
    for i, (left, spans) in enumerate(kept_symbols([(t or "").encode() for t in texts], width, False)):
        assert found[i].text == (None if texts[i] is None else bytes(left)), i
        assert [(s.start, s.end) for s in found[i].removed] == spans


def test_no_documents_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_passages(empty).count() == 0
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text, "", 0), (None, text, "", 0)], SCHEMA)
    assert {r.doc_id: r.text for r in drop_repeated_passages(rows).collect()} == {None: text, 1: ""}


def test_passage_repeated_at_once_in_a_single_text(spark):
    texts = ["one two three four five " * 5, " ".join(f"w{i % 21}" for i in range(90)), "some other text"]
    found = {r.doc_id: r for r in drop_repeated_passages(frame(spark, texts), single_spaces=True).collect()}
    for i, (left, spans) in enumerate(kept_symbols([t.split() for t in texts], 20, True)):
        assert found[i].text == " ".join(left)
        assert [(s.start, s.end) for s in found[i].removed] == spans


def test_texts_keep_their_white_space(spark):
    passage = " ".join(map(str, range(25)))
    texts = [f"{passage}\n\nfirst  text\n", f"\ta\n{passage}\nb  c ", "  untouched\n\ntext "]
    found = {r.doc_id: r.text for r in drop_repeated_passages(frame(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "a\nb  c ", 2: texts[2]}


def test_matching_statistics():
    pick = random.Random(4)
    automaton, before = SuffixAutomaton(), []
    for _ in range(40):
        text = [pick.choice("ab") for _ in range(pick.randrange(1, 25))]
        matched = automaton.add(text)
        for end in range(1, len(text) + 1):
            best = 0
            for size in range(1, end + 1):
                part = text[end - size : end]
                places = any(part == old[i : i + size] for old in before for i in range(len(old) - size + 1))
                if places or any(part == text[i : i + size] for i in range(end - size)):
                    best = size
            assert matched[end - 1] == best
        before.append(text)


def test_runs_do_not_depend_on_chunks(monkeypatch):
    import numpy as np

    data = np.frombuffer(" ".join(t or "" for t in made_up_texts(3)).encode(), np.uint8)
    bounds = np.array([0, 100, 100, 130, len(data)])
    whole = runs.find_runs(runs.byte_symbols(data), bounds, 50, 4)
    monkeypatch.setattr(runs, "CHUNK", 64)
    monkeypatch.setattr(runs, "PART", 90)
    parts = runs.find_runs(runs.byte_symbols(data), bounds, 50, 4)
    assert all((getattr(whole, f) == getattr(parts, f)).all() for f in ("anchor", "name", "first", "count"))
