"""Toxicity scores from boosted trees over dense text features."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.session import new_output, ship_library

# Common English insults. What marks toxic texts in other languages is learned from the labels.
INSULTS = (
    "airhead brainless clown clowns coward cretin cretins creep creeps deadbeat degenerate disgrace disgusting dimwit "
    "dumb dumbass dummy fool fools freak freaks garbage halfwit hypocrite idiot idiotic idiots ignorant imbecile "
    "imbeciles jackass jerk jerks liar liars loser losers lowlife lunatic maggot moron moronic morons nitwit numbskull "
    "parasite pathetic pig pigs psycho rat repulsive retard retarded scum scumbag scumbags simpleton sleazy slime "
    "spineless stupid stupidity trash twerp twit useless vermin vile weasel wimp worthless wretch"
).split()
SECOND_PERSON = "you your yours yourself yourselves youre u ur ya du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos usted tú".split()
NEAR = 6  # words between an insult and a second-person word that still count as close

FEATURES = [
    "lexicon_density", "lexicon_hits", "lexicon_distinct", "aimed_density", "hidden_density", "odd_word_rate",
    "capital_rate", "exclamation_rate", "punctuation_rate", "log_words", "learned_density", "learned_hits",
]
FOLDS = 3
SHORTEST, LONGEST = 4, 10  # bytes of a word's beginning, with a space after the whole word
DENSER = 5  # times as many toxic texts as clean ones must hold a learned beginning

_VECTOR, _CHANCE, _SPARE = "_toxicity_features", "_toxicity_chance", ("_toxicity_raw", "_toxicity_class", "_toxicity_both")

_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_TO_SPACE = bytes(32 if c in _PUNCTUATION and c not in b"@$" else c for c in range(256)).lower()
# Digits and signs written for the letters they look like.
_LOOKALIKES = bytes.maketrans(b"013457@$!|", b"oieastasii")
_ODD_WORD = re.compile(rb"[A-Za-z][0-9@$*]+[A-Za-z]")
_CAPITALS = bytes(range(65, 91))


def split_words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split()


def word_beginnings(word: bytes) -> list[bytes]:
    """The beginnings of ``word`` that can be learned; a space marks the end of a whole word."""
    word += b" "
    return [word[:n] for n in range(min(SHORTEST, len(word)), min(LONGEST, len(word)) + 1)]


class Beginnings(dict):
    """Tells for a word whether it has one of the learned beginnings, and remembers the answer."""

    def __init__(self, learned: frozenset[bytes], most: int = 500_000):
        super().__init__()
        self.learned, self.most = learned, most

    def __reduce__(self):
        return Beginnings, (self.learned, self.most)

    def __missing__(self, word: bytes) -> bool:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = not self.learned.isdisjoint(word_beginnings(word))
        return found


def text_features(text: str, lexicon: frozenset[bytes], aimed: frozenset[bytes], learned: Beginnings) -> list[float]:
    """The values named in ``FEATURES``; an empty text gives zeros."""
    data = text.encode("utf-8", "replace")
    words = split_words(text)
    n, size = max(len(words), 1), max(len(data), 1)
    hits: list[int] = []
    close = 0
    if not lexicon.isdisjoint(words):
        hits = [i for i, w in enumerate(words) if w in lexicon]
        if not aimed.isdisjoint(words):
            close = sum(not aimed.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]) for i in hits)
    shown = data.lower().translate(_LOOKALIKES).translate(_TO_SPACE).split()
    hidden = 0 if lexicon.isdisjoint(shown) else max(sum(w in lexicon for w in shown) - len(hits), 0)
    marked = sum(map(learned.__getitem__, words))
    return [
        len(hits) / n, float(len(hits)), float(len({words[i] for i in hits})), close / n, hidden / n,
        len(_ODD_WORD.findall(data)) / n,
        (size - len(data.translate(None, _CAPITALS))) / size if data else 0.0,
        data.count(b"!") / size,
        (size - len(data.translate(None, _PUNCTUATION))) / size if data else 0.0,
        float(np.log1p(len(words))), marked / n, float(marked),
    ]


def with_features(docs: DataFrame, lexicon: list[str] | None = None, learned: frozenset[bytes] = frozenset()) -> DataFrame:
    """``docs`` with the values named in ``FEATURES`` as a vector; a null text counts as empty."""
    ship_library(docs.sparkSession)
    words = frozenset(w.encode() for w in (lexicon or INSULTS))
    aimed = frozenset(w.encode() for w in SECOND_PERSON)
    beginnings = Beginnings(learned)

    @F.pandas_udf("array<double>")
    def features(texts):
        return texts.map(lambda text: text_features(text, words, aimed, beginnings))

    return docs.withColumn(_VECTOR, array_to_vector(features(F.coalesce("text", F.lit("")))))


def _texts_with_beginnings(docs: DataFrame, name: str, only: frozenset[bytes] | None = None) -> DataFrame:
    """How many texts of each fold hold a word with a beginning: one row per beginning, with the counts as array ``name``."""

    def count(batches):
        found = Counter()

        def rows():
            table = pd.DataFrame({"fold": [f for f, _ in found], "beginning": [b for _, b in found], "n": list(found.values())})
            found.clear()
            return table

        for batch in batches:
            for fold, text in zip(batch["fold"], batch["text"]):
                own = {b for word in set(split_words(text or "")) for b in word_beginnings(word)}
                found.update((fold, b) for b in (own if only is None else own & only))
                if len(found) > 200_000:
                    yield rows()
        if found:
            yield rows()

    counts = docs.select("fold", "text").mapInPandas(count, "fold int, beginning binary, n long")
    per_fold = [F.sum(F.when(F.col("fold") == k, F.col("n")).otherwise(0)) for k in range(FOLDS)]
    return counts.groupBy("beginning").agg(F.array(*per_fold).alias(name))


def _marks_toxic(toxic: Column, clean: Column, n1: int, n0: int) -> Column:
    """Whether ``toxic`` of ``n1`` toxic texts and ``clean`` of ``n0`` clean ones tell that a beginning marks toxic texts."""
    share, both = n1 / (n1 + n0), toxic + clean
    # Likelihood ratio against equal frequency. More texts hold more beginnings that are uneven by chance.
    ratio = toxic * F.log(toxic / (both * share)) + F.when(clean > 0, clean * F.log(clean / (both * (1 - share)))).otherwise(0.0)
    return (toxic > 0) & (ratio >= math.log(n1 + n0) + 2) & (toxic / n1 >= DENSER * (clean + 1) / n0)


def learn_beginnings(docs: DataFrame, sizes: dict[tuple[int, float], int]) -> list[frozenset[bytes]]:
    """Beginnings of words that are much more frequent in toxic texts than in clean ones, in any language.

    ``docs`` has ``fold``, ``label`` and ``text``, and ``sizes`` the number of texts of each fold and label.
    Item k of the result is learned without fold k, so that the texts of fold k show what the
    beginnings are worth on unseen texts; the last item is learned from all.
    """
    ship_library(docs.sparkSession)
    folds = [[k for k in range(FOLDS) if k != left_out] for left_out in range(FOLDS + 1)]
    seen = [[sum(sizes.get((k, label), 0) for k in own) for label in (1.0, 0.0)] for own in folds]

    def marks(clean: Column | None) -> list[Column]:
        total = lambda counts, own: reduce(add, [counts[k] for k in own])
        return [
            _marks_toxic(total(F.col("toxic"), own), F.lit(0) if clean is None else total(clean, own), n1, n0) if n1 and n0 else F.lit(False)
            for own, (n1, n0) in zip(folds, seen)
        ]

    # Clean texts only count against a beginning. So what fails without them is dropped before they are read, and
    # the driver gets no more than the beginnings that many toxic texts share.
    path = new_output(docs.sparkSession, "toxic-beginnings")
    _texts_with_beginnings(docs.where("label = 1"), "toxic").where(reduce(or_, marks(None))).write.parquet(path)
    toxic = docs.sparkSession.read.parquet(path)
    shared = frozenset(bytes(r["beginning"]) for r in toxic.select("beginning").collect())
    clean = _texts_with_beginnings(docs.where("label = 0"), "clean", shared)
    none = F.array(*[F.lit(0).cast("long")] * FOLDS)
    told = toxic.join(clean, "beginning", "left").select("beginning", F.array(*marks(F.coalesce("clean", none))).alias("marks"))
    rows = told.where(F.array_contains("marks", True)).collect()
    learned = []
    for i in range(FOLDS + 1):
        found = {bytes(r["beginning"]) for r in rows if r["marks"][i]}
        learned.append(frozenset(x for x in found if not any(x[:n] in found for n in range(1, len(x)))))
    return learned


@dataclass
class ToxicityModel:
    """Boosted trees and the isotonic curve that turns their output into a probability.

    Labels of one kind only leave nothing to learn; the score is then ``constant``.
    """

    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    lexicon: list[str] | None
    constant: float = 0.0
    beginnings: frozenset[bytes] = frozenset()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 60_000, lexicon: list[str] | None = None, trees: int = 12, depth: int = 3
) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks; null marks are skipped.

    At most ``max_rows`` labels are used, chosen by a hash of their id, so they
    can be sent to every executor and no text is shuffled. Every third
    row is kept from the trees and fits the calibration curve. Word beginnings that
    mark toxic texts are learned for each third from the other two.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id")
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("label"))
    chosen = docs.select("doc_id", "text").join(F.broadcast(known.orderBy(order, "doc_id").limit(max_rows)), "doc_id")
    texts = new_output(spark, "toxicity-texts")
    chosen.select("label", "text", F.pmod(order, F.lit(FOLDS)).cast("int").alias("fold")).write.parquet(texts)
    labelled = spark.read.parquet(texts)
    sizes = {(r["fold"], r["label"]): r["count"] for r in labelled.groupBy("fold", "label").count().collect()}
    counts = Counter()
    for (k, label), n in sizes.items():
        counts[label] += n if k else 0
    counts = +counts
    if len(counts) < 2 or not any(k == 0 for k, _ in sizes):
        seen = sum(counts.values())
        return ToxicityModel(None, None, lexicon, sum(k * v for k, v in counts.items()) / seen if seen else 0.0)
    learned = learn_beginnings(labelled, sizes)
    path = new_output(spark, "toxicity-features")
    parts = [with_features(labelled.where(F.col("fold") == k), lexicon, learned[k]).drop("text") for k in range(FOLDS)]
    reduce(DataFrame.unionAll, parts).write.parquet(path)
    stored = spark.read.parquet(path)
    fold = F.col("fold") == 0
    raw, kind, both = _SPARE
    learner = GBTClassifier(featuresCol=_VECTOR, predictionCol=kind, maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7)
    fitted = learner.fit(stored.where(~fold)).setRawPredictionCol(raw).setProbabilityCol(both)
    seen = fitted.transform(stored.where(fold)).select("label", vector_to_array(both)[1].alias(_CHANCE))
    return ToxicityModel(fitted, IsotonicRegression(featuresCol=_CHANCE, predictionCol="score").fit(seen), lexicon, beginnings=learned[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``score``: the chance that ``text`` is toxic.

    Null and empty texts are scored like any text without words. All columns
    are kept; one named ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model.trees is None:
        return docs.withColumn("score", F.lit(float(model.constant)))
    raw = model.trees.transform(with_features(docs, model.lexicon, model.beginnings))
    scored = model.curve.transform(raw.withColumn(_CHANCE, vector_to_array(_SPARE[2])[1]))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.drop(_VECTOR, _CHANCE, *_SPARE).withColumn("score", score)
