"""Periodic runs: stretches of a text whose words repeat at a fixed distance.

A run has a smallest period q, at least ``min_words`` and at least 2q words, and no neighbouring word continues it.

* A word of a run occurs in it at least twice. So a word that occurs once in its segment splits the segment, which
  makes further words rare within their new segments, until no segment changes.
* The remaining segments are scanned lag by lag. Short lags are compared everywhere. For lags of Q to 2Q - 1 a run holds
  Q words or more that recur at that lag, hence a whole block of Q / 2 words that begins at a multiple of Q / 2. Only
  those blocks are compared, and what matches is extended to both sides. So a scan takes n log n steps, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.text import map_arrow
from salesmart.llm.word_arrays import mix, small_groups, split_words

WHITE_SPACE = b" \t\n\v\f\r"
SHORT_LAGS = 8           # lags below are compared at every word
_BASE = 0xD6E8FEB86659FD93
_CELLS = 1 << 20         # block comparisons held at once
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def repeating_segments(words: np.ndarray, text: np.ndarray, min_words: int) -> np.ndarray:
    """Positions in segments of ``min_words`` or more words that each occur twice or more within the segment."""
    order = np.lexsort((words, text))
    same = (words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    before, after = np.full(len(words), -1), np.full(len(words), len(words))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    left, stable = np.arange(len(words)), [np.zeros(0, np.int64)]
    while len(left):
        first = np.ones(len(left), bool)
        first[1:] = (left[1:] != left[:-1] + 1) | (text[left[1:]] != text[left[:-1]])
        begins = np.flatnonzero(first)
        sizes = np.diff(np.append(begins, len(left)))
        segment = np.repeat(np.arange(len(begins)), sizes)
        low, high = left[begins], left[begins] + sizes
        rare = (before[left] < low[segment]) & (after[left] >= high[segment])
        changed = np.bincount(segment[rare], minlength=len(begins)) > 0
        long = sizes >= min_words
        stable.append(left[(long & ~changed)[segment]])
        left = left[(long & changed)[segment] & ~rare]
    return np.sort(np.concatenate(stable))


def find_runs(words: np.ndarray, text: np.ndarray, min_words: int = 12) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts that lie one after another, in order of start and period.

    ``words`` holds a number per word and ``text`` the text that it belongs to.
    """
    where = repeating_segments(words, text, min_words)
    if not len(where):
        return np.zeros((0, 3), np.int64)
    apart = np.flatnonzero((where[1:] != where[:-1] + 1) | (text[where[1:]] != text[where[:-1]])) + 1
    # Segments lie side by side with a number of its own between two of them.
    numbers = np.unique(words[where], return_inverse=True)[1]
    values = np.insert(numbers, apart, len(where) + np.arange(len(apart)))
    places = np.insert(where, apart, -1)
    longest = int(np.diff(np.concatenate([[0], apart, [len(where)]])).max())
    found = [_short_lags(values, min_words), *_long_lags(values, longest, min_words)]
    start, end, period = np.concatenate(found, axis=1)
    # A stretch found at several lags has the smallest of them as its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.ones(len(start), bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([places[start], end - start, period], axis=1)[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _short_lags(values: np.ndarray, min_words: int) -> np.ndarray:
    found = [np.zeros((3, 0), np.int64)]
    for lag in range(1, min(SHORT_LAGS, len(values))):
        same = np.zeros(len(values) - lag + 2, np.int8)
        same[1:-1] = values[lag:] == values[:-lag]
        edges = np.diff(same)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + lag
        long = end - start >= max(min_words, 2 * lag)
        found.append(np.stack([start[long], end[long], np.full(long.sum(), lag)]))
    return np.concatenate(found, axis=1)


def _long_lags(values: np.ndarray, longest: int, min_words: int) -> Iterator[np.ndarray]:
    """Stretches at lags of ``SHORT_LAGS`` or more, for one doubling of the lag after another."""
    if longest < 2 * SHORT_LAGS:
        return
    sums = _Sums(values)
    block, size = mix(values.astype(np.uint64) + np.uint64(1)), 1
    while 4 * size <= longest:
        if 2 * size >= SHORT_LAGS:
            for start, lag in _matching_blocks(block, size):
                left, right = sums.match_before(start, start + lag), sums.match_after(start, start + lag)
                start, end = start - left, start + lag + right
                long = end - start >= np.maximum(min_words, 2 * lag)
                yield np.stack([start[long], end[long], lag[long]])
        block = mix(block[:-size] * np.uint64(_BASE) + block[size:])
        size *= 2


def _matching_blocks(block: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``size`` words at multiples of ``size`` that recur 2 to 4 sizes later, one of each unbroken row of them."""
    lags = np.arange(2 * size, 4 * size)
    padded = np.concatenate([block, np.zeros(4 * size, np.uint64)])
    step = max(1, _CELLS // len(lags))
    starts = np.arange(0, len(block), size)
    for first in range(0, len(starts), step):
        # One block earlier tells whether a row began before.
        here = starts[max(first - 1, 0): first + step]
        later = here[:, None] + lags
        match = (padded[here][:, None] == padded[later]) & (later < len(block))
        begun = match.copy()
        begun[1:] &= ~match[:-1]
        row, column = np.nonzero(begun[1:] if first else begun)
        yield here[row + (1 if first else 0)], lags[column]


class _Sums:
    """How far two places of a sequence agree, by hashes of all its prefixes."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.size, _BASE, np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * self.powers[:-1]))

    def _same(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (self.sums[a + n] - self.sums[a]) * self.powers[b - a] == self.sums[b + n] - self.sums[b]

    def match_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and from ``b`` > ``a`` on."""
        return self._longest(self.size - b, lambda n: self._same(a, b, n))

    def match_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words right before ``a`` and ``b``."""
        return self._longest(a, lambda n: self._same(a - n, b - n, n))

    def _longest(self, limit: np.ndarray, same) -> np.ndarray:
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = same(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Find the periodic runs of ``text`` and leave one period of each.

    Returns all columns of ``docs`` but ``text``, and n_words, runs (start, length and period in words, by start, then
    period) and collapsed: the words, joined by one space, without those that a run holds after its first period. Words
    are divided by ASCII white space. A null or empty text has no words, no runs and an empty ``collapsed``. Rows are
    treated one by one, so repeated rows and ids give repeated results. A text of any length is scanned as a whole.
    Existing columns of the three names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("text", "n_words", "runs", "collapsed")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, len(kept)):
            texts = batch.column(len(kept)).cast(pa.binary()).to_pylist()
            words = split_words(texts, WHITE_SPACE)
            counts = np.bincount(words.text, minlength=len(texts))
            first = np.cumsum(counts) - counts
            runs = find_runs(words.hashes, words.text, min_words)
            owner = words.text[runs[:, 0]]
            dropped = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            stays = np.cumsum(dropped[:-1]) == 0
            collapsed = []
            for text, start, count in zip(texts, first, counts):
                parts, keep = text.split() if text else [], stays[start: start + count]
                collapsed.append(b" ".join(parts if keep.all() else compress(parts, keep.tolist())))
            bounds = pa.array(np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))), pa.int32())
            columns = [runs[:, 0] - first[owner], runs[:, 1], runs[:, 2]]
            rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
            yield pa.record_batch([*batch.columns[:-1], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(bounds, rows),
                                   pa.array(collapsed, pa.binary()).cast(pa.string())],
                                  names=[*batch.schema.names[:-1], "n_words", "runs", "collapsed"])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").cast("string"))
    schema = T.StructType(rows.schema.fields[:-1]).add("n_words", "long").add("runs", RUNS).add("collapsed", "string")
    return map_arrow(rows, scan, schema)
