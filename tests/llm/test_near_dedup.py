"""Near-duplicate links against all pairs, on edited copies made up for these tests."""

import random
import re

import numpy as np

from curbside.llm import near_dedup

SCHEMA = "doc_id long, text string, label string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def components(texts, size):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return sets, root


def made_up_texts():
    pick = random.Random(5)
    out = [None, "", " ", "one", "ONE", "One\n", "É a", "é a", "two words", "two  words"]
    for _ in range(6):
        base = [str(pick.randrange(10_000)) for _ in range(pick.choice([12, 60, 200]))]
        for _ in range(25):
            copy = base[:]
            for _ in range(int(len(copy) * pick.random() * 0.12)):
                copy[pick.randrange(len(copy))] = str(pick.random())
            out.append(" ".join(copy))
            if pick.random() < 0.3:
                base = copy
    pick.shuffle(out)
    return out


def test_components_match_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    for size in (2, 5):
        sets, root = components(texts, size)
        found = {r.doc_id: r for r in near_dedup.link_near_duplicates(docs, words=size).collect()}
        assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
        assert [found[i].component_id for i in range(len(texts))] == root
        assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_no_rows_and_null_ids(spark):
    assert near_dedup.link_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b c", ""), (3, "a b c", ""), (4, "a b c", "")], SCHEMA)
    found = near_dedup.link_near_duplicates(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(None, None), (3, 3), (4, 3)}


def test_pruning_keeps_pairs_at_the_threshold():
    pick = np.random.default_rng(1)
    one = pick.integers(0, 256, near_dedup.HASHES, dtype=np.uint8)
    many = np.where(pick.random((20_000, near_dedup.HASHES)) < 0.8, one, one + 1).astype(np.uint8)
    assert len(near_dedup.surviving(one, many, 0.8)[0]) >= 19_990
    far = np.where(pick.random((20_000, near_dedup.HASHES)) < 0.5, one, one + 1).astype(np.uint8)
    assert len(near_dedup.surviving(one, far, 0.8)[0]) == 0
