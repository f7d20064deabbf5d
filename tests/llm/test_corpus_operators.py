"""Corpus operators against brute-force versions on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from curbside.llm import exact_dedup, jobs, line_dedup, neighbours, packing, sentencepieces, token_files, toxicity
from helpers import data_dir

SCHEMA = "doc_id long, text string, source string"
TEXTS = [
    "one two\tthree", "one  two three\n", None, "", " \n", "a", "It's   odd: 日本語 🎉, x!\n\nnext  line ", "a\0b c",
    "x <|endoftext|> y<|ENDOFTEXT|>", "word " * 3000, "one two three", "é ö  ü", "line 1\nline 2\nline 3\nline 4",
    "line 0\nline 1\nline 2\nline 3", "w" * 5000,
]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "s") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def encoded(name, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_every_id_in_order(spark, docs):
    folder = token_files.token_folder(docs)
    token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), folder, length=16).write.parquet(f"{folder}-list")
    rows = token_files.read_token_files(spark.read.parquet(f"{folder}-list")).orderBy("doc_id").collect()
    at = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = encoded("word_bpe_49k.json", text) + [2]
        assert (row.start, row.n_tokens) == (at, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        at += len(ids)


def test_packing_covers_each_document_without_gaps_or_padding(docs):
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=64).collect()
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [t for r in pieces for t in np.frombuffer(r.tokens, "<u4").tolist()]
        assert ids == encoded("byte_bpe_50k.json", text) + [0]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64 and at & (at - 1) == 0


def test_packing_keeps_documents_whole_and_cuts_long_ones():
    pick = random.Random(5)
    sizes = [pick.choice([pick.randrange(1, 65), pick.randrange(65, 400)]) for _ in range(6000)]
    bins, rows = packing.HarmonicBins(64, 0), []
    for i, size in enumerate(sizes):
        rows += bins.place((i, 0, size, bytes(4 * size), size))
        assert bins.held <= 64 * packing.HELD_SEQUENCES
    rows += bins.rest()
    used, pieces = {}, {}
    for doc, start, length, tokens, _, sequence, offset in rows:
        assert offset == used.get(sequence, 0) and len(tokens) == 4 * length > 0
        used[sequence] = offset + length
        pieces.setdefault(doc, []).append((start, length))
    assert all(sum(n for _, n in pieces[i]) == size for i, size in enumerate(sizes))
    short = [n for n in used.values() if n < 64]
    assert max(used.values()) == 64 and len(short) == len(set(short)) and all(n & (n - 1) == 0 for n in short)
    fitting = [i for i, size in enumerate(sizes) if size <= 64]
    assert sum(len(pieces[i]) == 1 for i in fitting) > 0.9 * len(fitting)


def test_long_copies_with_characters_of_several_widths_are_found(spark):
    text = "a 😀é" * 400_000
    rows = spark.createDataFrame([(1, text), (2, text.replace(" ", "")), (3, text[:-1] + "e")], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.group_copies(rows).collect()}
    assert found == {1: (1, 2), 2: (1, 2), 3: (3, 1)}


def test_lines_of_a_long_text_that_repeat_go(spark):
    lines = [f"this line has the number {i}" for i in range(50_000)]
    own = [line if i % 5 else f"own {line}" for i, line in enumerate(lines)]
    rows = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(own))], "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(rows, min_chars=20).collect()}
    assert found[1].text == "\n".join(lines) and found[2].text == "\n".join(own[::5])
    assert [tuple(r) for r in found[2].removed_lines] == [(i + 1, i + 5) for i in range(0, 50_000, 5)]


def test_exact_copies_match_direct_comparison(docs):
    norm = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    found = {r.doc_id: r for r in exact_dedup.group_copies(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, own in enumerate(norm):
        same = [j for j, other in enumerate(norm) if other == own]
        keep = min(same, key=lambda j: (-len(TEXTS[j] or ""), j))
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(same), keep == i)
        assert row.text_sha256 == hashlib.sha256(own.encode()).hexdigest()


def test_fingerprints_compose():
    data = random.Random(1).randbytes(300_000)
    for cut in (0, 1, 65_536, 299_999):
        assert exact_dedup.combine(exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])) == exact_dedup.fingerprint(data)


def test_equal_fingerprints_of_different_texts_stay_apart(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "ab", None), (2, "ab", None), (3, "cd", None)], SCHEMA)
    prints = spark.createDataFrame(
        [(i, bytearray(16), 2) for i in (1, 2, 3)], "doc_id long, fingerprint binary, n_bytes long")
    assert exact_dedup._mixed_classes(rows, prints).count() == 1
    assert exact_dedup._mixed_classes(rows, prints.where("doc_id < 3")).count() == 0


def test_pieces_decode_to_the_text_and_equal_sentencepiece(docs):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = sentencepieces.decode_pieces(sentencepieces.encode_pieces(docs, path), path).collect()
    with open(path, "rb") as file:
        whole = sentencepieces.build_tokenizer(sentencepieces.parse_model(file.read()))
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert ids == own.encode(text) == whole.encode(text, add_special_tokens=False).ids
        assert whole.decode(ids) == text == row.decoded and row.parity


def removed_lines(texts, min_lines):
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        gone = set()
        for i in range(len(lines) - min_lines + 1):
            run = tuple(lines[i : i + min_lines])
            if run in seen:
                gone.update(range(i, i + min_lines))
            seen.add(run)
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5])
def test_repeated_line_runs_go(spark, min_lines):
    pick = random.Random(min_lines)
    texts = ["\n".join(pick.choice("abc") for _ in range(pick.randrange(14))) for _ in range(40)]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows, min_lines).collect()}
    assert [found[i] for i in range(40)] == removed_lines(texts, min_lines)


@pytest.mark.parametrize("min_lines", [2, 3, 4])
def test_long_repeated_lines_go_and_short_ones_stay(spark, min_lines):
    pick = random.Random(min_lines)
    texts = ["\n".join(pick.choice(["a", "", "bb", "cccc", "a long line"]) for _ in range(pick.randrange(12))) for _ in range(40)]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows, min_lines, min_chars=6).collect()}
    seen = set()
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if end - start >= min_lines or len("".join(run)) >= 6:
                    if run in seen:
                        gone.update(range(start, end))
                    seen.add(run)
        assert found[i] == "\n".join(x for k, x in enumerate(lines) if k not in gone)


def test_neighbours_reach_most_true_ones_and_skip_odd_vectors(spark):
    make = np.random.default_rng(3)
    vectors = make.normal(size=(3000, 32)) + np.repeat(make.normal(size=(30, 32)), 100, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [None] + [1.0] * 31), (9004, [float("nan")] * 32), (None, [1.0] * 32), (9005, [])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(data, data.where("vec_id % 100 = 0"), k=10).collect()
    hit = 0
    for q in range(0, 3000, 100):
        exact = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        exact[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(abs(r.score - exact[r.vec_id]) < 1e-9 for r in own)
        hit += len({r.vec_id for r in own} & set(np.argsort(exact)[:10].tolist()))
    assert hit >= 0.9 * 300


def test_few_vectors_are_all_found(spark):
    data = spark.createDataFrame([(i, [float(i + 1), 1.0, float(-i)]) for i in range(5)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(data, data.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found)] == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_toxicity_on_unseen_documents(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = toxicity.train_toxicity(docs, labels.where("doc_id % 4 != 2"))
    scored = toxicity.score_toxicity(docs, model).join(labels.where("doc_id % 4 = 2"), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    right = sum((r.score >= 0.3) == (r.toxic == 1) for r in scored)
    assert right >= 0.95 * len(scored)
    for lang in ("de", "en", "es", "fr"):
        toxic = [r.score >= 0.3 for r in scored if r.lang == lang and r.toxic == 1]
        assert toxic and sum(toxic) >= 0.8 * len(toxic), lang


def test_toxic_words_are_learned_from_the_labels(spark):
    # Made-up words: "grolm..." stands only in texts marked as toxic.
    pick = random.Random(5)
    texts = [" ".join(pick.choice(["sanu", "telo", "miravo", "dupen"]) for _ in range(30)) for _ in range(400)]
    texts = [f"{t} grolm{pick.choice('aeiou')}{i} {t}" if i % 5 == 0 else t for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(i, t, int(i % 5 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(rows.drop("toxic"), rows.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(rows.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in scored)


def test_toxicity_without_two_kinds_of_labels(spark, docs):
    from pyspark.sql import functions as F

    model = toxicity.train_toxicity(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert {r.score for r in toxicity.score_toxicity(docs, model).collect()} == {0.0}


def test_empty_tables(empty):
    assert packing.pack_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0
    assert exact_dedup.group_copies(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert sentencepieces.encode_pieces(empty, tokenizer("piece_bpe_32k.model")).count() == 0
    folder = token_files.token_folder(empty)
    token_files.write_token_files(empty, tokenizer("word_bpe_49k.json"), folder).write.parquet(f"{folder}-list")
    assert token_files.read_token_files(empty.sparkSession.read.parquet(f"{folder}-list")).count() == 0


def test_checksum_is_unsigned():
    assert token_files.crc32(np.array([1, 2], np.uint16)) == zlib.crc32(np.array([1, 2], "<u4").tobytes())


def test_every_document_comes_back_from_its_pieces(spark):
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    texts = dict(spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.sentencepiece_round_trip(spark, data_dir("odd")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = own.encode(texts[row.doc_id] or "")
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert row.parity and row.round_trip
