"""Quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: documents known to be good are the positives, any documents
of the corpus are the unlabelled mix, and the class prior is the share of good documents.
The model minimises the non-negative unbiased risk: the mix's loss as negatives, less the part
that hidden positives explain, never below zero. Junk therefore needs no examples of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import documents, fold, hash_sample, labels, map_arrow, text_slices

SAMPLE = 8000  # positives, and unlabelled documents, that the model is fitted on at most

_MARKS = re.compile(r"[^\w\s]")
_MARK_RUNS = re.compile(r"[^\w\s]{2,}")
_ENDS = re.compile(r"[.!?…。]['\")\]]?(?=\s|$)")


def features(text: str | None) -> list[float]:
    """Shape of a text: repetition, case, marks, word and line lengths (empty text: zeros)."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * 17
    n, chars = len(words), len(text)
    letters = sum(map(str.isalpha, text)) or 1
    lines = [x for x in text.split("\n") if x and not x.isspace()]
    counts = Counter(words)
    marks = len(_MARKS.findall(text))
    in_runs = sum(map(len, _MARK_RUNS.findall(text)))
    lengths = [len(w) for w in words]
    return [
        1.0,
        np.log1p(n) / 5,
        np.log(len(counts) / n) / 2,
        counts.most_common(1)[0][1] / n if n > 9 else 0.0,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(map(str.isupper, text)) / letters,
        marks / chars * 5,
        in_runs / chars * 5,
        sum(not any(map(str.isalnum, w)) for w in words) / n,
        sum(map(str.isdigit, text)) / chars * 5,
        (chars - letters) / chars,
        np.mean(lengths) / 10,
        np.std(lengths) / 10,
        len(_ENDS.findall(text)) / n * 5,
        np.log1p(n / len(lines)) / 5,
        1 - len(set(lines)) / len(lines),
        float(text.rstrip()[-1:] in ".!?…。\"'"),
    ]


@dataclass
class QualityModel:
    """A small one-hidden-layer network over standardised shape features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance, 0 to 1, that each document is good."""
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        out = _forward(x, self.hidden, self.output)[1]
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _forward(x, hidden, output):
    inner = np.tanh(np.c_[x, np.ones(len(x))] @ hidden)
    return inner, np.c_[inner, np.ones(len(x))] @ output


def fit_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, units: int = 12,
           steps: int = 400, rate: float = 0.03, seed: int = 1) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with the logistic loss (full-batch Adam)."""
    both = np.r_[positive, unlabelled]
    mean, scale = both.mean(0), both.std(0) + 1e-3
    x = np.clip((both - mean) / scale, -8, 8)
    p = len(positive)
    rng = np.random.default_rng(seed)
    hidden, output = rng.normal(0, 0.3, (x.shape[1] + 1, units)), np.zeros(units + 1)
    moments = [np.zeros_like(hidden), np.zeros_like(output), np.zeros_like(hidden), np.zeros_like(output)]
    for step in range(1, steps + 1):
        inner, out = _forward(x, hidden, output)
        chance = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        loss_as_negative = np.logaddexp(0, out)
        negative_risk = loss_as_negative[p:].mean() - prior * loss_as_negative[:p].mean()
        slope = np.zeros(len(x))
        if negative_risk >= 0:
            slope[:p] = prior * (chance[:p] - 1) / p - prior * chance[:p] / p
            slope[p:] = chance[p:] / len(unlabelled)
        else:  # the estimate has gone below zero: step back up, as fitting further would overfit
            slope[:p] = prior * chance[:p] / p
            slope[p:] = -chance[p:] / len(unlabelled)
        back = np.outer(slope, output[:-1]) * (1 - inner ** 2)
        grads = [np.c_[x, np.ones(len(x))].T @ back + 1e-4 * hidden,
                 np.c_[inner, np.ones(len(x))].T @ slope + 1e-4 * output]
        for k, (weights, grad) in enumerate(zip((hidden, output), grads)):
            moments[k] = 0.9 * moments[k] + 0.1 * grad
            moments[k + 2] = 0.999 * moments[k + 2] + 0.001 * grad ** 2
            weights -= rate * (moments[k] / (1 - 0.9 ** step)) / (
                np.sqrt(moments[k + 2] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, hidden, output)


def fit_quality(docs: DataFrame, known: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fit on documents and the training rows of ``doc_id, quality``.

    The prior is the share of quality 1 among all those rows. Positives and unlabelled
    documents are each a fixed hash sample of at most ``sample``. Without a positive row there
    is no model (None).
    """
    known = known.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    good = hash_sample(known.where("quality = 1").select("doc_id").distinct(), "doc_id", sample)
    mixed = hash_sample(docs.where("doc_id is not null").select("doc_id"), "doc_id", sample)
    chosen = good.select("doc_id", F.lit(1).alias("good")).unionByName(mixed.select("doc_id", F.lit(0).alias("good")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [features(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["good", "x"])

    # At most 2 x sample ids are broadcast, and as many short feature rows come back.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "text")
    rows = map_arrow(texts, measure, "good int, x array<double>").collect()
    x, is_good = np.array([r.x for r in rows]), np.array([r.good for r in rows]) == 1
    if is_good.all() or not is_good.any():
        return None
    return fit_pu(x[is_good], x[~is_good], min(prior, 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and score of every whole text; without a model the score is 0.5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.record_batch([batch.column(0), pa.array(_scores(batch.column(1), model))],
                                  names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_arrow(rows, run, "doc_id long, score double")


def _scores(texts: pa.Array, model: QualityModel | None) -> np.ndarray:
    if model is None:
        return np.full(len(texts), 0.5)
    return model.score(np.array([features(t) for t in texts.to_pylist()]).reshape(len(texts), -1))


def keep_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``threshold``."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(_scores(batch.column(at), model) >= threshold))

    return map_arrow(docs, run, docs.schema)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows outside the held-out third."""
    return labels(spark, folder).where(fold(F.col("doc_id"), 3) != 1)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the labels of the held-out third."""
    docs = documents(spark, folder)
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, folder)))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
