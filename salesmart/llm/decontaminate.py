"""Finding benchmark passages in documents by multi-pattern search (Wu-Manber).

The patterns are all windows of ten consecutive words of the benchmark items (a shorter item
is one window). A shift table over word pairs says how far the search may jump when a pair
ends no pattern; where it allows no jump, the hash of the window selects the pattern to compare
word by word. Most of a clean text is skipped without being looked at.

The patterns go to the tasks in blocks of bounded size. A benchmark larger than one block is
searched block by block, each over all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Set
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import documents, map_arrow, plain_words, text_slices
from salesmart.sources.tables import cut_lineage

WINDOW = 10
BLOCK_BYTES = 4_000_000  # benchmark text in one block; its tables take about a hundred times as much in each Python worker

_FOUND = "doc_id long, text string, n_words long, hits array<int>, items array<string>"


class PatternSet:
    """Patterns of one length, found by hash, with their shift table."""

    def __init__(self, patterns: dict[tuple[bytes, ...], Set[str]]):
        self.patterns = patterns
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.longest = self.length - self.block + 1
        self.shift: dict = {}
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                key = pattern[end - self.block: end]
                self.shift[key] = min(self.shift.get(key, self.longest), self.length - end)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, Set[str]]]:
        """Yield (start, items) for every occurrence of a pattern in ``words``."""
        shift, longest, block, length = self.shift, self.longest, self.block, self.length
        end, n = length, len(words)
        while end <= n:
            key = tuple(words[end - block: end])
            jump = shift.get(key, longest)
            if jump:
                end += jump
                continue
            window = tuple(words[end - length: end])
            owners = self.patterns.get(window)
            if owners is not None:
                yield end - length, owners
            end += 1


def pattern_sets(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> list[PatternSet]:
    """One set of patterns per length; an item without words has none."""
    by_length: dict = defaultdict(dict)
    for item_id, text in items:
        words = tuple(plain_words(text))
        alone = frozenset([item_id] if item_id is not None else [])  # one set for all windows of the item
        for start in range(max(1, len(words) - window + 1) if words else 0):
            pattern = words[start: start + window]
            owners = by_length[len(pattern)].setdefault(pattern, alone)
            if owners is not alone:
                if isinstance(owners, frozenset):
                    owners = by_length[len(pattern)][pattern] = set(owners)
                owners |= alone
    return [PatternSet(patterns) for patterns in by_length.values()]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Search ``doc_id, text`` for the windows of ``item_id, text``.

    Returns per document: doc_id, text, n_words, hits (sorted positions of the words inside any
    occurrence) and items (ids of the items found, sorted as text). A null text has no
    words. An item without an id still marks words. Other columns are ignored.
    """
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for k, shared in enumerate(_blocks(benchmark, block_bytes)):
        found = map_arrow(cut_lineage(found) if k else found, _searcher(shared, window), _FOUND)
    return found


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator:
    """The items in broadcast blocks of about ``block_bytes`` of text each, at least one."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).dropna(subset=["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = [tuple(r) for r in items.where(block_of == block).toLocalIterator()]
        yield benchmark.sparkSession.sparkContext.broadcast(rows)


@lru_cache(maxsize=1)
def _shared_sets(shared, window: int) -> list[PatternSet]:
    """The pattern sets of a broadcast block, kept in a Python worker from task to task."""
    return pattern_sets(shared.value, window)


def _searcher(shared, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _shared_sets(shared, window)
        for batch in text_slices(batches):
            counts, all_hits, all_items = [], [], []
            old_hits, old_items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for text, hits, items in zip(batch.column(1).to_pylist(), old_hits, old_items):
                words = plain_words(text)
                covered, names = set(hits), set(items)
                for patterns in sets:
                    for start, owners in patterns.search(words):
                        covered.update(range(start, start + patterns.length))
                        names |= owners
                counts.append(len(words))
                all_hits.append(sorted(covered))
                all_items.append(sorted(names))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                                   pa.array(all_hits, pa.list_(pa.int32())),
                                   pa.array(all_items, pa.list_(pa.string()))],
                                  names=["doc_id", "text", "n_words", "hits", "items"])
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text holds no window of an item."""
    at = docs.columns.index("text")

    def keeper(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sets = _shared_sets(shared, window)
            for batch in text_slices(batches):
                words = map(plain_words, batch.column(at).to_pylist())
                yield batch.filter(pa.array([not any(True for s in sets for _ in s.search(w)) for w in words], pa.bool_()))
        return run

    for shared in _blocks(benchmark, block_bytes):
        docs = map_arrow(docs, keeper(shared), docs.schema)
    return docs


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and a digest of the items found."""
    found = find_passages(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
