"""Toxic passages by maximum-scoring segment search.

Every word has a log-odds of toxic against other documents. Its counts are smoothed by a
Dirichlet prior whose mean comes from shorter beginnings of the word, so that unseen forms of an
insult count too. One linear scan per document finds all maximal segments, the passages
whose scores add up highest. How high chance alone would reach in a text of that length follows an
extreme-value distribution, fitted to harmless documents; what exceeds it is evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import documents, fold, hash_sample, labels, map_arrow, plain_words, text_slices

SAMPLE = 8000   # labelled documents of each class that the model is fitted on at most
TERMS = 300_000  # words and word beginnings with own counts at most, the most frequent ones
STEMS = (4, 6, 8)  # bytes of the beginnings that smooth a word
PRIOR = 2.0      # weight of the Dirichlet prior, in documents
APART = 10.0     # fall of the running score that ends a passage; more than one word can add


@dataclass
class ToxicModel:
    """Document counts by term, and the fitted chance level and scale of the evidence."""

    counts: dict[bytes, tuple[int, int]]
    totals: tuple[int, int]
    drift: float = 1.0      # taken off each word's score, so that chance segments stay short
    decay: float = 1.0      # of the extreme-value distribution
    size: float = 1.0       # likewise: chance reaches s in n words size * n * exp(-decay * s) times
    weights: tuple[float, float] = (0.0, 0.0)
    known: dict[bytes, float] = field(default_factory=dict)

    def word_score(self, word: bytes) -> float:
        found = self.known.get(word)
        if found is None:
            base = share = self.totals[1] / sum(self.totals)
            for term in [word[:k] + b"*" for k in STEMS if len(word) >= k] + [word]:
                other, toxic = self.counts.get(term, (0, 0))
                share = (toxic + PRIOR * share) / (other + toxic + PRIOR)
            found = float(np.log(share / (1 - share)) - np.log(base / (1 - base))) - self.drift
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[word] = found
        return found

    def segments(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments as (first word, word after the last, score).

        Only a word's first use in a passage can add to its score: repeating it there is no further
        evidence. Once harmless words have used up the score, or ``APART`` of it, every word counts anew.
        """
        scores, used, level, top = [], set(), 0.0, 0.0
        for word in words:
            score = self.word_score(word)
            if score > 0:
                if word in used:
                    score = 0.0
                used.add(word)
            level += score
            top = max(top, level)
            if level <= 0 or top - level > APART:
                used.clear()
                level = top = 0.0
            scores.append(score)
        return maximal_segments(scores)

    def evidence(self, words: list[bytes]) -> tuple[float, list[tuple[int, int, float]]]:
        """Significant segments, and how far they exceed chance together."""
        if not words:
            return 0.0, []
        level = np.log(self.size * len(words))
        found = [s for s in self.segments(words) if self.decay * s[2] > level + 1]
        return float(np.log1p(sum(self.decay * s - max(level, 0) for _, _, s in found))), found

    def probability(self, evidence: float) -> float:
        a, b = self.weights
        return float(1 / (1 + np.exp(-np.clip(a + b * evidence, -30, 30))))

    def score(self, words: list[bytes]) -> float:
        return self.probability(self.evidence(words)[0])


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring subsequences (Ruzzo and Tompa), left to right, in linear time."""
    total, stack = 0.0, []  # of (start, end, sum before, sum with it)
    for k, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, left, right = k, before, total
        while stack:
            # The nearest segment on the left that begins lower; it swallows those between.
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= right:
                break
            start, left = stack[j][0], stack[j][2]
            del stack[j:]
        j = len(stack) - 1
        while j >= 0 and stack[j][2] >= left:
            j = stack[j][4]
        stack.append((start, k + 1, left, right, j))
    return [(start, end, right - left) for start, end, left, right, _ in stack]


def _terms(words: set[bytes]) -> set[bytes]:
    return words | {w[:k] + b"*" for w in words for k in STEMS if len(w) >= k}


def fit_toxic(docs: DataFrame, known: DataFrame, sample: int = SAMPLE, terms: int = TERMS) -> ToxicModel | None:
    """Fit on the texts of the training rows ``doc_id, toxic`` (None if a class has
    fewer than two different texts).

    The share of toxic rows is taken from all of them, the terms and the chance level from a fixed
    hash sample of at most ``sample`` documents of each class. Copies of a text count once.
    """
    known = known.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    base = known.agg(F.avg("toxic")).first()[0]
    if not base or base == 1:
        return None
    chosen = hash_sample(known.where("toxic = 0").distinct(), "doc_id", sample).unionByName(
        hash_sample(known.where("toxic = 1").distinct(), "doc_id", sample))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy(F.xxhash64("text").alias("copy"), "toxic").agg(F.first("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2000):
            found: dict[bytes, list[int]] = {}
            for toxic, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                for term in _terms(set(plain_words(text))):
                    found.setdefault(term, [0, 0])[toxic] += 1
            pairs = list(found.values())
            yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array([a for a, _ in pairs], pa.int64()),
                                   pa.array([b for _, b in pairs], pa.int64())], names=["term", "other", "toxic"])

    # The evidence is calibrated on a quarter of each class's texts, one at least, that the terms weren't counted in.
    quarter = texts.groupBy("toxic").agg(F.sort_array(F.collect_list("copy")).alias("copies")).select(
        "toxic", F.get("copies", F.floor((F.size("copies") - 1) / 4).cast("int")).alias("last"))
    last = {r.toxic: r.last for r in quarter.collect()}
    apart = F.col("copy") <= F.when(F.col("toxic") == 1, F.lit(last.get(1))).otherwise(F.lit(last.get(0)))
    counts = map_arrow(texts.where(~apart), count, "term binary, other long, toxic long").groupBy("term").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    top = counts.where("other + toxic > 1").orderBy(F.desc(F.col("other") + F.col("toxic")), "term").limit(terms)
    sizes = {(r.apart, r.toxic): r["count"]
             for r in texts.groupBy(apart.alias("apart"), "toxic").count().collect()}
    if len(sizes) < 4:
        return None
    frame = top.toPandas()
    model = ToxicModel({bytes(t): (o, x) for t, o, x in zip(frame.term, frame.other, frame.toxic)},
                       (sizes[False, 0], sizes[False, 1]))

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for toxic, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = plain_words(text)
                rows.append((toxic, len(words), max([s for *_, s in model.segments(words)], default=0.0),
                             model.evidence(words)[0]))
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["toxic", "n", "top", "evidence"])

    def measured() -> np.ndarray:
        found = map_arrow(texts.where(apart), highest, "toxic long, n long, top double, evidence double").collect()
        return np.array([tuple(r) for r in found if r.n], dtype=float).reshape(-1, 4)

    toxic, n, top_score, _ = measured().T
    # The maximum of n words is Gumbel distributed around log(size * n) / decay. Quartiles fit it,
    # as some documents labelled harmless are not.
    calm, calm_n = top_score[toxic == 0], n[toxic == 0]
    decay = 1.0
    for _ in range(20):
        low, high = np.quantile(calm - np.log(calm_n) / decay, [0.25, 0.75])
        decay = float(np.clip(1.5725 / max(high - low, 0.05), 0.5, 3))
    model.decay = decay
    model.size = float(np.exp(np.median(decay * calm - np.log(calm_n)) + np.log(np.log(2))))
    toxic, _, _, evidence = measured().T
    model.weights = _logistic(evidence, toxic, base)
    model.known = {}
    return model


def _logistic(x: np.ndarray, y: np.ndarray, base: float) -> tuple[float, float]:
    """Weights (constant, slope) of y on x by Newton steps, each class weighted to its true share."""
    share = np.where(y == 1, base / max(y.mean(), 1e-9), (1 - base) / max(1 - y.mean(), 1e-9))
    design, w = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (share * (y - p)) - 1e-3 * len(x) * np.array([0, w[1]]) * 1e-1
        bend = (design * (share * p * (1 - p))[:, None]).T @ design + 1e-4 * len(x) * np.eye(2)
        w = w + np.linalg.solve(bend, slope)
    return float(w[0]), float(w[1])


def toxic_passages(docs: DataFrame, model: ToxicModel | None) -> DataFrame:
    """Score every whole text: doc_id, score and passages (first word, word after the last, score).

    All significant passages are given, also those of texts that score low as a whole.
    Empty and null texts get the score of a text without evidence; without a model it is 0.
    """
    kind = "doc_id long, score double, passages array<struct<first: int, after: int, score: double>>"
    item = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores, passages = [], []
            for text in batch.column(1).to_pylist():
                evidence, found = model.evidence(plain_words(text)) if model else (0.0, [])
                scores.append(model.probability(evidence) if model else 0.0)
                passages.append([{"first": a, "after": b, "score": s} for a, b, s in found])
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, item)],
                                  names=["doc_id", "score", "passages"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, kind)


def drop_toxic(docs: DataFrame, model: ToxicModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array([model is None or model.score(plain_words(t)) < threshold
                                         for t in batch.column(at).to_pylist()], pa.bool_()))

    return map_arrow(docs, run, docs.schema)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows outside the held-out fifth."""
    return labels(spark, folder).where(fold(F.col("doc_id"), 5) != 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out fifth."""
    docs = documents(spark, folder)
    scored = toxic_passages(docs, fit_toxic(docs, training_labels(spark, folder)))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
