"""Phrases whose words stand together far more often than by chance, the best of each language.

A phrase is cut in two in every way; its score is that of the weakest cut, ``1000 * a * n / (l * r)`` with a, l and r the
counts of phrase and parts and n all words. Phrases that are only ever seen inside one longer phrase are dropped.

The search grows phrases from both ends, best bounds first:

* Neither part is rarer than the phrase, so nothing that begins or ends with a word seen f times scores above
  ``1000 * n / f``. Rare words have the highest bounds.
* The first step counts all phrases that begin or end with a word below a count limit. All first and last parts of the
  phrases where both do are then counted too, so their scores are exact, and so is the last score that still
  makes the list.
* The next step raises each language's limit to the count at which the bound falls below that score. Nothing beyond it
  can enter the list, ties included. A language with too few phrases has all of them counted.

To count few phrases that turn out rare, words and pairs are counted first: a phrase is as frequent as asked for only
if all its pairs are. Those pairs are marked in a bitmap of fixed size. A pair marked by accident costs work, not accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.text import documents, map_arrow
from salesmart.llm.word_arrays import mix, small_groups, split_words
from salesmart.sources.tables import new_run_dir

GAPS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
MARKS = 1 << 27          # bits of a bitmap: 16 MiB
FIRST_LIMIT = 32         # the first step takes words up to this many times the least count
HELD = 1 << 21           # places of phrases that a task gathers before it hands on their counts
BUCKETS = 64             # parts of a language that are ranked by themselves first
NO_LIMIT = (1 << 63) - 1
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


class _Text:
    """Words of a batch (columns lang and text) by position; hashes differ between languages."""

    def __init__(self, batch: pa.RecordBatch):
        words = split_words(batch.column(1).cast(pa.binary()).to_pylist(), GAPS, BREAKS, lower=True)
        langs = batch.column(0).to_pylist()
        own = {x: xxhash.xxh64_intdigest(x) for x in set(langs)}
        self.data, self.starts, self.ends, self.piece = words.data, words.starts, words.ends, words.piece
        self.langs = np.array(langs, object)[words.text]
        self.words = mix(words.hashes ^ np.array([own[x] for x in langs], np.uint64)[words.text])

    def phrases(self, shorter: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases of ``size`` words from those of one word less, and which lie in one piece."""
        last = self.words[size - 1:]
        return mix(shorter[: len(last)] * _ODD + last), self.piece[: len(last)] == self.piece[size - 1:]


class _Counts:
    """Counts of phrases by hash, handed on whenever ``HELD`` places are gathered."""

    def __init__(self, neighbours: bool, texts: bool):
        self.neighbours, self.texts = neighbours, texts
        self.clear()

    def clear(self) -> None:
        self.parts, self.data, self.shift, self.held = [], [], 0, 0

    def add(self, text: _Text, hashes: np.ndarray, at: np.ndarray, size: int) -> None:
        """Count the phrases of ``size`` words that begin at the words ``at``."""
        columns = [hashes[at].view(np.int64)]
        if self.texts:
            columns += [text.starts[at] + self.shift, text.ends[at + size - 1] + self.shift, text.langs[at]]
        if self.neighbours:
            words, piece = np.pad(text.words.view(np.int64), 1), np.pad(text.piece, 1, constant_values=-1)
            before, after = words[at], words[at + size + 1]
            columns += [np.where(piece[at] == piece[at + 1], before, 0), np.where(piece[at + size + 1] == piece[at + 1], after, 0)]
        self.parts.append(columns)
        self.held += len(at)

    def end_group(self, text: _Text) -> Iterator[pa.RecordBatch]:
        if self.texts:
            self.data.append(text.data)
            self.shift += len(text.data)
        if self.held >= HELD:
            yield self.take()

    def take(self) -> pa.RecordBatch:
        """The counts gathered so far."""
        columns = [np.concatenate(c) for c in zip(*self.parts)]
        order = np.argsort(columns[0], kind="stable")
        keys = columns[0][order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        found = {"key": keys[first], "n": np.diff(np.append(first, len(keys)))}
        if self.texts:
            data, one = b"".join(self.data), order[first]
            found["lang"] = columns[3][one]
            found["phrase"] = [b" ".join(data[a:b].split()).decode() for a, b in zip(columns[1][one], columns[2][one])]
        if self.neighbours:
            for name, column in zip(("left", "right"), columns[-2:]):
                found[f"{name}_low"] = np.minimum.reduceat(column[order], first)
                found[f"{name}_high"] = np.maximum.reduceat(column[order], first)
        self.clear()
        return pa.record_batch({name: pa.array(values) for name, values in found.items()})


def _count(docs: DataFrame, places, schema: str, **parts: bool) -> DataFrame:
    """Count what ``places(text)`` yields: hashes by word, the words where phrases begin, and their size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(**parts)
        for batch in small_groups(batches, 1):
            text = _Text(batch)
            for hashes, at, size in places(text):
                counts.add(text, hashes, at, size)
            yield from counts.end_group(text)
        if counts.held:
            yield counts.take()

    return map_arrow(docs, run, schema)


def _marks(keys: DataFrame) -> Broadcast:
    """A bitmap of ``MARKS`` bits with one set for every ``key``."""
    place = F.col("key").bitwiseAND(F.lit(MARKS - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((MARKS // 32768, 4096), np.uint8)
    for row in parts:
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _marked(marks: Broadcast, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(MARKS - 1)
    return (marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count_words(docs: DataFrame) -> DataFrame:
    """(lang, phrase, key, n) of every word."""
    found = _count(docs, lambda text: [(text.words, np.arange(len(text.words)), 1)], "key long, n long, lang string, phrase string",
                   neighbours=False, texts=True)
    return found.groupBy("lang", "phrase").agg(F.first("key").alias("key"), F.sum("n").alias("n"))


def _count_pairs(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """(key, n) of pairs of neighbouring frequent words."""

    def pairs(text: _Text):
        often = _marked(frequent, text.words)
        hashes, together = text.phrases(text.words, 2)
        yield hashes, np.flatnonzero(together & often[:-1] & often[1:]), 2

    return _count(docs, pairs, "key long, n long", neighbours=False, texts=False).groupBy("key").agg(F.sum("n").alias("n"))


def _count_phrases(docs: DataFrame, pairs: Broadcast, ends: Broadcast, max_words: int) -> DataFrame:
    """(lang, phrase, n, inside) of phrases made of marked pairs that begin or end with a marked word.

    ``inside`` tells that the same word stands before, or the same after, every occurrence.
    """

    def grow(text: _Text):
        end, hashes, linked = _marked(ends, text.words), text.words, None
        for size in range(2, min(max_words, len(text.words)) + 1):
            hashes, together = text.phrases(hashes, size)
            if linked is None:
                linked = good = together & _marked(pairs, hashes)
            else:
                good = good[:-1] & linked[size - 2:]
            yield hashes, np.flatnonzero(good & (end[: len(good)] | end[size - 1:])), size

    found = _count(docs, grow, "key long, n long, lang string, phrase string, left_low long, left_high long, right_low long, "
                   "right_high long", neighbours=True, texts=True)
    sides = [f(f"{side}_{end}").alias(f"{side}_{end}") for side in ("left", "right") for f, end in ((F.min, "low"), (F.max, "high"))]
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), *sides).select(
        "lang", "phrase", "n", F.expr("(left_low = left_high and left_low <> 0) or (right_low = right_high and right_low <> 0)").alias("inside"))


def _score(phrases: DataFrame, words: DataFrame, totals: DataFrame, max_words: int) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases that stay, by their weakest cut; those with uncounted parts are left out."""
    counted = phrases.select("lang", "phrase", "n").unionByName(words.select("lang", "phrase", "n"))
    split = phrases.withColumn("words", F.split("phrase", " "))
    stay = split.where((F.size("words") == max_words) | ~F.col("inside"))
    cuts = stay.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", (F.size("words") - 1).alias("cuts"),
                       F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("last"))
    cuts = cuts.join(counted.toDF("lang", "first", "l"), ["lang", "first"]).join(counted.toDF("lang", "last", "r"), ["lang", "last"])
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    cuts = cuts.join(totals, "lang").select("lang", "phrase", "a", "n", "cuts", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n", "cuts").agg(F.min("cut").alias("cut"), F.count("*").alias("known"))
    return weakest.where("known = cuts").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, with their rank; parts of a language are cut to as many beforehand."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))
    few = scored.withColumn("part_rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("part_rank") <= top)
    ranked = few.drop("part_rank").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top)


def find_collocations(docs: DataFrame, top: int = 2000, least: int = 100, max_words: int = 5) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words per language, seen ``least`` times or more.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty); A-Z are taken as a-z. Phrases don't cross punctuation or
    line ends. Every row counts, repeated ones too; texts of any length are read whole. Returns lang, rank, phrase, a, l,
    r (counts of the phrase and the parts of its weakest cut), n (words of the language) and score, which is exact.
    Equal scores are ranked by a, then by the phrase's bytes. Languages without such phrases have no rows.
    """
    folder = new_run_dir(docs.sparkSession, "collocations")
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words = _written(_count_words(docs), f"{folder}/words")
    totals = _written(words.groupBy("lang").agg(F.sum("n").alias("n")), f"{folder}/totals")
    often = words.where(F.col("n") >= least)
    pairs = _marks(_count_pairs(docs, _marks(often)).where(F.col("n") >= least))

    limits, done = totals.select("lang", F.lit(least * FIRST_LIMIT).alias("limit")), []
    while True:
        step = f"{folder}/step-{len(done)}"
        ends = _marks(often.join(limits, "lang").where("n <= limit"))
        phrases = _written(_count_phrases(docs, pairs, ends, max_words).where(F.col("n") >= least), f"{step}/phrases")
        best = _written(_best(_score(phrases, often, totals, max_words), top).join(limits, "lang", "left_semi"), f"{step}/best")
        last = best.where(F.col("rank") == top).select("lang", "score")
        # A word seen more often than 1000 * n / score can't begin or end a phrase that reaches the last score.
        reach = F.coalesce(F.expr("(1000 * cast(n as decimal(20, 0))) div score"), F.lit(NO_LIMIT))
        wanted = limits.join(totals, "lang").join(last, "lang", "left").select("lang", "limit", reach.alias("reach"))
        limits = _written(wanted.where("reach > limit").select("lang", F.col("reach").alias("limit")), f"{step}/open")
        done.append(best.join(limits, "lang", "left_anti"))
        if limits.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return find_collocations(documents(spark, folder))
