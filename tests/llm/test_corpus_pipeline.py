"""The stages of the corpus pipeline on small tables made up for the test, with odd rows and clashing columns."""

import random

import numpy as np

import corpus_pipeline

EXTRA = "kept_id string, removed long, score double, label string, rest int"


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = prose(60)
    clean = [prose(80) for _ in range(60)]
    toxic = [prose(10) + " you stupid idiot, shut up you moron " * 3 for _ in range(40)]
    near = clean[0].split()
    near[40] = "changed"
    texts = clean + toxic + [clean[1], " ".join(near), f"{prose(30)} {shared} {prose(30)}", f"{prose(30)} {shared} {prose(30)}", shared, None, "", " "]
    rows = [(i, t, f"k{i}", i, i / 7, "x", i) for i, t in enumerate(texts)] + [(None, prose(50), "none", 0, 0.0, "x", 0)]
    spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i >= len(clean))) for i in range(len(clean) + len(toxic))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.dtypes == docs.dtypes
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert all(r.kept_id == ("none" if i is None else f"k{i}") and (i is None or r.score == i / 7) for i, r in kept[name].items())
    n = len(clean) + len(toxic)
    assert not set(range(len(clean), n)) & set(kept["toxicity"]) and set(range(len(clean))) <= set(kept["toxicity"])
    assert n not in kept["exact dedup"] and 1 in kept["exact dedup"] and n + 1 in kept["exact dedup"]
    assert len({n + 5, n + 6, n + 7} & set(kept["exact dedup"])) == 1  # one of the empty texts
    assert n + 1 not in kept["near dedup"] and 0 in kept["near dedup"]
    last = kept["substring dedup"]
    assert shared in last[n + 2].text and shared not in last[n + 3].text and n + 4 not in last
    assert set(range(len(clean))) <= set(last) and None in last

    packed = corpus_pipeline.pack(spark, docs, scratch).collect()
    assert {r.doc_id for r in packed} == set(last)
    assert all(len(np.frombuffer(r.tokens, "<u4")) == r.length for r in packed)


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
