"""Word n-gram language model with Katz backoff, fitted and applied where the words are.

A run of words seen in training keeps its count less a Good-Turing discount. The mass taken off a history
goes to the words never seen after it, in proportion to their probability after the history without its
first word, and so on down to single words. The backoff weight makes every history's distribution
sum to one exactly.

All n-grams that a word's probability needs hold the word before it, but for the word's own count. So

1. words are counted, and the most frequent ones get small numbers, which tell every task their counts,
2. texts are stored as these numbers; other words stay hashes and learn their counts in a window over their places,
3. every place of a text goes to the bucket of the word before it. There n-grams are counted, first for the discounts and
   then for the probabilities, and each text's probabilities are added up.

Places travel in packed blocks, as nearly every longer n-gram of a text is a new one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.text import documents, fold, map_arrow
from salesmart.llm.word_arrays import mix, pack, small_groups, sorted_order, split_words, unpack
from salesmart.sources.package import ship_package
from salesmart.sources.tables import new_run_dir

ORDER = 3       # words in the longest n-gram
ADDED = 0.1     # to every unigram count, with one more word for all unknown ones
RELIABLE = 5    # counts above this are not discounted

NUMBERED = 1 << 19       # words with numbers; the places of others take one more step
HELD = 1 << 21           # places that a task gathers before it hands them on
BUCKET = 1 << 20         # places in a bucket, on average
TASK = 1 << 24           # and in a task

_END = 0xE17A1465B5D0C8F3
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Training words: how many in all and how many distinct ones, and the most frequent ones' sorted hashes, numbers and counts."""

    tokens: int
    distinct: int
    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words, from 0; other words keep 63 bits of their hash and are negative."""
        others = (hashes | np.uint64(1 << 63)).view(np.int64)
        if not len(self.hashes):
            return others
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], others)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1))


def _words(batch: pa.RecordBatch, text: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, each text followed by the end word, and the number of words of each text."""
    found = split_words(batch.column(text).cast(pa.binary()).to_pylist(), b" \t\n\v\f\r", lower=True)
    sizes = np.bincount(found.text, minlength=batch.num_rows)
    return np.insert(found.hashes, np.cumsum(sizes), np.uint64(_END)), sizes + 1


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) for every distinct word of ``text``, by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in small_groups(batches, 0):
            held.append(_words(batch, 0)[0])
            if sum(map(len, held)) >= 2 * HELD:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return map_arrow(texts.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_words(texts: DataFrame, folder: str) -> Vocabulary:
    """Count the words of training texts; words of about the same count get numbers together or not at all."""
    count_words(texts).write.parquet(f"{folder}/words")
    words = texts.sparkSession.read.parquet(f"{folder}/words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    step, least, total = F.floor(16 * F.log2("n")), None, 0
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > NUMBERED:
            break
        least = row.step
    frequent = (words.where(step >= least) if least is not None else words.limit(0)).toArrow()
    hashes, counts = (frequent.column(c).to_numpy() for c in ("word", "n"))
    order = np.lexsort((hashes, -counts))
    hashes, counts = hashes[order].view(np.uint64), counts[order]
    order = np.argsort(hashes)
    return Vocabulary(tokens, distinct, hashes[order], order, counts)


def encode_texts(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Every text of ``doc_id, train, text`` as word codes, with n_tokens, and n_known and base_score of its numbered words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        base = np.log10(known.probability(known.counts))
        for batch in small_groups(batches, 2):
            hashes, sizes = _words(batch, 2)
            codes, ends = known.encode(hashes), np.cumsum(sizes)
            numbered = np.flatnonzero(codes >= 0)
            text = np.repeat(np.arange(len(sizes)), sizes)[numbered]
            yield pa.record_batch(
                [*batch.columns[:2], pa.array(sizes), pa.array(np.bincount(text, minlength=len(sizes))),
                 pa.array(np.bincount(text, base[codes[numbered]], len(sizes))),
                 pa.array([codes[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())],
                names=["doc_id", "train", "n_tokens", "n_known", "base_score", "words"])

    return map_arrow(docs.select("doc_id", "train", "text"), encode,
                     "doc_id long, train boolean, n_tokens long, n_known long, base_score double, words binary")


def _places(batch: pa.RecordBatch, order: int) -> np.ndarray:
    """For every word of the texts ``row, train, words``: text (twice its row, and one more in training), the word and those before it.

    The end word also stands before a text's first word.
    """
    texts = [np.frombuffer(w, np.int64) for w in batch.column(2).to_pylist()]
    words, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text = batch.column(0).to_numpy() * 2 + batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
    return np.stack([np.repeat(text, sizes), words, *[np.where(place >= k, np.roll(words, k), words[-1]) for k in range(1, order)]])


def _blocks(held: list[np.ndarray], buckets: int, counts: np.ndarray, most: int) -> pa.RecordBatch:
    """Places (text, count, words) packed by the bucket of the word before them.

    Places after words seen more than ``most`` times are also split into parts, by the next word before that if n-grams have one.
    """
    places = np.concatenate(held, axis=1)
    before, next_one = places[3], places[4 if len(places) > 4 else 2]
    parts = np.where(before >= 0, counts[np.maximum(before, 0)] // most + 1, 1) if len(counts) else np.ones_like(before)
    part = mix(mix(next_one.view(np.uint64))) % parts.view(np.uint64)
    key = mix(mix(before.view(np.uint64))) % np.uint64(buckets) << np.uint64(16) | part
    order = sorted_order(key << np.uint64(24))
    key, places = key[order].view(np.int64), places[:, order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    ends = np.append(starts[1:], len(key))
    return pa.record_batch([pa.array(key[starts] >> 16), pa.array(key[starts] & 0xFFFF), pa.array(ends - starts),
                            pa.array([pack(places[:, a:b]) for a, b in zip(starts, ends)], pa.binary())],
                           names=["bucket", "part", "n", "places"])


def _dealt(rows: DataFrame, vocabulary: Broadcast, order: int, buckets: int) -> DataFrame:
    """The places of all texts in blocks (bucket, part, n, places)."""
    names = ["text", *[f"w{k}" for k in range(order)]]

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gathered(p[:, p[1] >= 0] for p in (_places(b, order) for b in small_groups(batches, 2, 1 << 20)))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, 2, 1 << 20):
            places = _places(batch, order)
            yield pa.record_batch([pa.array(c) for c in places[:, places[1] < 0]], names=names)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gathered((np.stack([c.to_numpy() for c in b.columns]) for b in batches if b.num_rows), -1)

    def gathered(parts: Iterator[np.ndarray], count: int | None = None) -> Iterator[pa.RecordBatch]:
        held = []
        for part in parts:
            counts = np.zeros_like(part[:1]) if count is None else part[count:]
            held.append(np.concatenate([part[:1], counts, part[1: order + 1]]))
            if sum(h.shape[1] for h in held) >= HELD:
                yield _blocks(held, buckets, vocabulary.value.counts, BUCKET)
                held = []
        if held:
            yield _blocks(held, buckets, vocabulary.value.counts, BUCKET)

    texts, schema = rows.select("row", "train", "words"), "bucket long, part long, n long, places binary"
    seen = F.sum(F.col("text") % 2).over(Window.partitionBy("w0"))
    rare = map_arrow(texts, others, ", ".join(f"{c} long" for c in names)).withColumn("c", seen)
    return map_arrow(texts, numbered, schema).unionByName(map_arrow(rare, counted, schema))


def good_turing(counts_of_counts: dict[int, int], reliable: int = RELIABLE) -> dict[int, float]:
    """Factor for each count up to ``reliable`` (Katz); without usable statistics 0.9."""
    n = counts_of_counts
    if not n.get(1):
        return {r: 0.9 for r in range(1, reliable + 1)}
    common = (reliable + 1) * n.get(reliable + 1, 0) / n[1]
    factors = {}
    for r in range(1, reliable + 1):
        kept = (r + 1) * n.get(r + 1, 0) / (r * n[r]) if n.get(r) else 0.0
        factor = (kept - common) / (1 - common) if common < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else 0.9
    return factors


def _parts(table: pa.Table, order: int) -> tuple[range, Callable[[int], np.ndarray]]:
    """The parts of a bucket, and how to unpack one. Only one is held at a time."""
    blocks = defaultdict(list)
    for part, n, data in zip(*(table.column(c).to_pylist() for c in ("part", "n", "places"))):
        blocks[part].append((data, n))
    blocks = list(blocks.values())
    return range(len(blocks)), lru_cache(1)(lambda k: np.concatenate([unpack(data, order + 2, n) for data, n in blocks[k]], axis=1))


def _grams(words: np.ndarray) -> np.ndarray:
    """One hash for each n-gram whose words, or their hashes, stand in a column."""
    key = mix(words[0].view(np.uint64))
    for before in words[1:]:
        key = mix(key * _ODD + before.view(np.uint64))
    return key


def _alike(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and which distinct key each one is."""
    order = sorted_order(keys)
    found = keys[order]
    new = np.append(True, found[1:] != found[:-1])[: len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def _counts_of_counts(table: pa.Table, order: int) -> pa.Table:
    """How many n-grams of each length were seen 1, 2 and up to RELIABLE + 1 times in training."""
    parts, places_of = _parts(table, order)
    found, pairs = np.zeros((order + 1, RELIABLE + 2), np.int64), []
    for part in parts:
        places = places_of(part)
        words = places[2:, places[0] % 2 == 1]
        pairs.append(np.unique(_grams(words[:2]), return_counts=True))
        for k in range(3, order + 1):
            found[k] += _few(np.unique(_grams(words[:k]), return_counts=True)[1])
    keys, times = (np.concatenate(x) for x in zip(*pairs))
    one, pair = _alike(keys)
    found[2] = _few(np.bincount(pair, times, len(one)).astype(np.int64))
    length, times = np.mgrid[2: order + 1, 1: RELIABLE + 2].reshape(2, -1)
    return pa.table([pa.array(c) for c in (length, times, found[length, times])], names=["length", "times", "n"])


def _few(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts, minlength=RELIABLE + 2)[: RELIABLE + 2]


def _after(times: np.ndarray, history: np.ndarray, shorter: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Probabilities of distinct n-grams' last words after their histories.

    ``times`` are training counts, ``shorter`` the probabilities without the first word, and ``factor`` holds what remains of a
    count of 0, 1 and so on.
    """
    _, history = _alike(history)
    kept = times * factor[np.minimum(times, RELIABLE + 1).astype(np.int64)]
    total, all_kept, covered = (np.bincount(history, x)[history] for x in (times, kept, np.where(times > 0, shorter, 0.0)))
    # Frequent n-grams alone have no discount; at least half a count is always left for unseen words.
    with np.errstate(divide="ignore", invalid="ignore"):
        share = np.minimum(all_kept, total - 0.5) / total
        after = np.where(times > 0, kept * share / all_kept, (1 - share) / (1 - covered) * shorter)
    return np.where(total > 0, after, shorter)


def _score_bucket(table: pa.Table, known: Vocabulary, factors: list[np.ndarray], order: int) -> Iterator[list[np.ndarray]]:
    """For each part its texts' rows, and for each text log10 of its places' probabilities, and n_known and base_score of other
    than numbered words. ``factors`` are those of each length from 2."""
    parts, places_of = _parts(table, order)

    def single(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.where(places[2] >= 0, known.counts[np.maximum(places[2], 0)], places[1]) if len(known.counts) else places[1]
        return counts, known.probability(counts)

    pairs, after = [], None
    for part in parts if factors else ():
        places = places_of(part)
        keys = _grams(places[2:4])
        one, pair = _alike(keys)
        pairs.append([keys[one], places[3, one].view(np.uint64), np.bincount(pair, places[0] % 2, len(one)), single(places)[1][one], pair])
    if factors:  # a pair may stand in several parts
        keys, history, times, shorter = (np.concatenate(x) for x in list(zip(*pairs))[:4])
        one, which = _alike(keys)
        after = _after(np.bincount(which, times, len(one)), mix(history[one]), shorter[one], factors[0])[which]
    for part in parts:
        places = places_of(part)
        counts, first = single(places)
        found = first
        if factors:
            found, after = after[pairs[part][4]], after[len(pairs[part][0]):]
        for k, factor in enumerate(factors[1:], 3):
            one, gram = _alike(_grams(places[2: k + 2]))
            found = _after(np.bincount(gram, places[0] % 2, len(one)), _grams(places[3: k + 2, one]), found[one], factor)[gram]
        one, text = _alike(mix(places[0].view(np.uint64)))
        other = places[2] < 0
        yield [places[0, one] // 2, np.bincount(text, np.log10(found)), np.bincount(text, other & (counts > 0)).astype(np.int64),
               np.bincount(text, np.where(other, np.log10(first), 0.0))]


def score_texts(docs: DataFrame, train: F.Column, order: int = ORDER) -> DataFrame:
    """Fit on the rows where ``train`` holds and score every row of ``doc_id, text``.

    Returns doc_id, train, n_tokens (with the end), n_known, train_tokens, base_score (smoothed unigrams)
    and score, both log10 probabilities. A null or empty text is only its end. Repeated rows each count and each give a row. Texts
    of any length are scored whole. Other columns are ignored. Words and n-grams are told apart by hashes.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "katz")
    docs = docs.select(F.col("doc_id").cast("long"), train.alias("train"), F.col("text").cast("string"))
    words = learn_words(docs.where("train"), folder)
    vocabulary = spark.sparkContext.broadcast(words)
    # Written, so that each row keeps its number whatever is computed again.
    encode_texts(docs, vocabulary).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(
        f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    size = rows.agg(F.sum("n_tokens")).first()[0] or 0
    length = max(order, 2)  # places are dealt by the word before them, even if single words are scored

    def count(table: pa.Table) -> pa.Table:
        return _counts_of_counts(table, length)

    def score(table: pa.Table) -> pa.Table:
        seen = {(r["length"], r["times"]): r["n"] for r in table.column("seen")[0].as_py()}
        factors = []
        for k in range(2, order + 1):
            factor = good_turing({times: seen[k, times] for times in range(1, RELIABLE + 2)})
            factors.append(np.array([factor.get(times, 1.0) for times in range(RELIABLE + 2)]))
        parts = _score_bucket(table, vocabulary.value, factors, length)
        return pa.concat_tables(pa.table([pa.array(c) for c in part], names=["row", "score", "more_known", "more_base"]) for part in parts)

    tasks = max(4 * spark.sparkContext.defaultParallelism, size // TASK)
    blocks = _dealt(rows, vocabulary, length, size // BUCKET + 4 * tasks).repartition(tasks, "bucket")
    ship_package(spark)
    # Both steps read the same shuffled blocks.
    seen = blocks.groupBy("bucket").applyInArrow(count, "length long, times long, n long").groupBy("length", "times").agg(
        F.sum("n").alias("n")).agg(F.collect_list(F.struct("length", "times", "n")).alias("seen"))
    sums = blocks.crossJoin(F.broadcast(seen)).groupBy("bucket").applyInArrow(
        score, "row long, score double, more_known long, more_base double").groupBy("row").agg(
        *[F.sum(c).alias(c) for c in ("more_known", "more_base", "score")])
    return rows.drop("words").join(sums, "row").select(
        "doc_id", "train", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.col("more_base")).alias("base_score"), "score")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of the nine tenths that aren't held out."""
    scored = score_texts(documents(spark, folder), fold(F.col("doc_id"), 10) != 0)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
