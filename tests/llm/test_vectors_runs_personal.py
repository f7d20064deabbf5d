"""Centroids, periodic runs and personal data against direct versions on small rows made up for these tests."""

import hashlib
import math
import random
import re

import numpy as np

from curbside.llm import centroids, jobs, periodic_runs, personal_data
from helpers import data_dir


def direct_clusters(rows, k, rounds, width, scale=256, seed=2):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    name = lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest()
    centres = [v for _, v in sorted(kept, key=lambda r: (name(r), r[1]))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (far(v, centres[c]), c))
    for _ in range(rounds):
        own = [nearest(v) for _, v in kept]
        for c in set(own):
            members = [v for (_, v), o in zip(kept, own) if o == c]
            centres[c] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, nearest(v), far(v, centres[nearest(v)])) for i, v in kept]
    total = sum(f[2] for f in found)
    return sorted((i, c, d, sum(f[2] for f in found if f[1] == c), total, centres[c]) for i, c, d in found)


def test_clusters_equal_direct_version(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0]), (303, [float("nan")] * 4), (304, [float("inf")] * 4),
             (None, [0.0] * 4), (305, [0.0] * 4), (306, [0.0] * 4), (7, rows[7][1]), (307, [0.0] * 5)]
    schema = "vec_id long, embedding array<double>, cluster string"
    frame = spark.createDataFrame([(*r, "x") for r in rows], schema).repartition(5)
    for k in (6, 1000):
        found = centroids.cluster_vectors(frame, k=k, rounds=3, width=4).collect()
        assert sorted(tuple(r) for r in found) == direct_clusters(rows, k, 3, 4)
    assert centroids.cluster_vectors(frame.limit(0), width=4).collect() == []


def test_all_embeddings_are_clustered_as_directly(spark):
    root = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    sha = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    wanted = [(*r[:5], sha(r[5])) for r in direct_clusters(rows, 40, 5, 64)]
    assert sorted(tuple(r) for r in jobs.vector_clusters(spark, root).collect()) == wanted


def direct_runs(w, shortest, times):
    found = {}
    for p in range(1, len(w) // times + 1):
        i = 0
        while i + p < len(w):
            start = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            if i > start and i + p - start >= max(shortest, times * p):
                found.setdefault((start, i + p), p)
            i += 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_direct_search():
    rng = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(rng.randrange(1, 7)):
            words = []
            while rng.random() < 0.8:
                unit = [rng.randrange(rng.choice([1, 2, 3, 1000])) for _ in range(rng.randrange(1, 30))]
                words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 200)]
            texts.append(np.array(words, dtype=np.int32))
        shortest, times = rng.choice([(24, 3), (24, 3), (5, 2), (1, 4)])
        found = periodic_runs.find_runs(texts, shortest, times)
        assert [[tuple(r) for r in f.tolist()] for f in found] == [direct_runs(t.tolist(), shortest, times) for t in texts]


def test_runs_are_cut_to_one_period(spark):
    song = "la li lo " * 10
    texts = [f"we sing {song}all day", None, "", " \n", "a b\x0bc\x1cd", "x " * 100_000, song, f"we sing {song}all day"]
    docs = spark.createDataFrame([(i % 7, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = sorted(periodic_runs.collapse_runs(docs.repartition(1)).collect(), key=lambda r: (r.doc_id, r.n_words))
    assert [r.text for r in rows] == ["we sing la li lo all day"] * 2 + [None, "", "", "a b c\x1cd", "x", "la li lo"]
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(2, 30, 3)]] * 2 + [[]] * 4 + [[(0, 100_000, 1)], [(0, 30, 3)]]
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


def direct_spans(text):
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and sum(
            sum(map(int, str(int(c) * (1 + i % 2)))) for i, c in enumerate(reversed(d))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    }
    return sorted((m.start(), i, m.end()) for i, (pattern, good) in enumerate(checks.values())
                  for m in re.finditer(pattern, text) if good(m.group(), re.sub("[^0-9]", "", m.group())))


def test_rules_equal_plain_patterns():
    rng = random.Random(6)
    bits = ["@", "a", "b.", "1", "22", ".", "+1", " ", "-", "(", "255.", "4", "é", "0", "\n", "12.3.4.5", "4111 1111 1111 1111"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(1, 25)))
        assert personal_data.rule_spans(text)[0] == direct_spans(text), text
    # Long texts without a match must not take quadratic time.
    for text in ("a" * 3_000_000, "1." * 1_000_000, "+1(" + "(" * 2_000_000, "@" * 2_000_000, "9" * 1_000_000):
        personal_data.rule_spans(text)


def test_repeated_data_is_found_without_its_form(spark):
    # Names, addresses and numbers are made up for the test.
    people = [(i, f"Mail user{i}0@host.example or call +1 (0{i}) 555-77{i}, card {4000000000000000 + 7919 * i}.", "x") for i in range(10, 90)]
    texts = [
        "Call +1 (017) 555-7713 now, or 555-7713 from here.", "Only 555-7713 here, in 1998, for 250 people.", None, "",
        "jo.smith7@host.example wrote; jo.smith7 left.", "Nobody wrote.",
    ]
    docs = spark.createDataFrame(people + [(100 + i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(people) + len(texts)
    shown = [[(s.kind, texts[i][s.start : s.end], s.rule) for s in found[100 + i]] for i in range(len(texts))]
    assert shown == [
        [("phone", "+1 (017) 555-7713", True), ("phone", "555-7713", False)], [], [], [],
        [("email", "jo.smith7@host.example", True), ("email", "jo.smith7", False)], [],
    ]
    assert all(any(s.kind == "card" for s in found[i]) for i, *_ in people)  # mistyped ones as well
    assert personal_data.find_personal_data(docs.where("doc_id IN (101, 105)")).where("size(spans) > 0").count() == 0
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_rule_columns_of_every_document(spark):
    root = data_dir("odd")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.personal_data_spans(spark, root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = direct_spans(texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        listed = [f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
