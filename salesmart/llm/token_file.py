"""Token ids in a compact word-aligned file format (Simple-8b).

A 64-bit word holds a 4-bit selector and 60 bits of payload. The selector says how many
ids the word holds and how wide each is; an id too wide for any shared layout takes a word
alone (the escape). Documents are coded in blocks, and each document's row carries the word
offset of every block, so a reader decodes any block, or all of them at once, with array
operations.

The files are Parquet part files in ascending doc_id order, one row per document:
``part`` (file number), ``doc_id``, ``local_start`` (ids of earlier documents in the file),
``n_tokens``, ``offsets`` (first word of each block) and ``words``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bpe import tokenizer_file, word_tokenizer
from salesmart.llm.text import documents, map_arrow, text_slices
from salesmart.sources.tables import new_run_dir

# Ids in a word and bits of each id, by selector; the last layout is the escape.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
           (4, 15), (3, 20), (2, 30), (1, 60)]
BLOCK = 4096

_FILE = "part int, doc_id long, local_start long, n_tokens long, offsets array<int>, words binary"


def encode_ids(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code the ids (below 2**60) of consecutive documents of the given sizes.

    Returns all words, the first word of each block, and the number of blocks of each document. A
    word never reaches into the next block, nor a block into the next document.
    """
    n, sizes = len(ids), np.asarray(sizes, np.int64)
    if not n:
        return np.zeros(0, "<u8"), np.zeros(0, np.int64), np.zeros(len(sizes), np.int64)
    blocks = -(-sizes // BLOCK)
    # Where each block begins: its document's start plus whole blocks.
    inner = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begins = np.repeat(np.cumsum(sizes) - sizes, blocks) + inner * BLOCK
    values = ids.astype(np.uint64)
    room = (np.repeat(np.append(begins[1:], n), np.diff(np.append(begins, n))) - np.arange(n)).astype(np.int32)
    # For each start, the selector that packs most ids: the widest id of the next ones decides.
    best, wide = np.full(n, len(LAYOUTS) - 1, np.int8), np.zeros(n + 1, np.int32)
    for selector in range(len(LAYOUTS) - 2, -1, -1):
        count, bits = LAYOUTS[selector]
        np.cumsum(values >= np.uint64(1 << bits), out=wide[1:])
        fits = (wide[count:] == wide[:-count]) & (room[: max(0, n - count + 1)] >= count)
        if not fits.any():
            break
        best[: len(fits)] -= fits  # what fits here fits all wider layouts too
    steps = np.array([c for c, _ in LAYOUTS])[best].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        count, bits = LAYOUTS[selector]
        mine = np.flatnonzero(chosen == selector)
        packed = np.zeros(len(mine), np.uint64)
        for k in range(count):
            packed |= values[starts[mine] + k] << np.uint64(k * bits)
        words[mine] |= packed
    return words.astype("<u8"), np.searchsorted(starts, begins), blocks


def decode_ids(words: np.ndarray) -> np.ndarray:
    """All ids of consecutive words (a block, a document or a whole file), as uint64."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUTS])[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        count, bits = LAYOUTS[selector]
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count):
            out[starts[mine] + k] = words[mine] >> np.uint64(k * bits) & mask
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Tokenize ``doc_id, text`` and write the token files of all rows to ``path``.

    A null text is empty. Every document ends with ``end_id``. Rows without an id come
    first; rows with equal ids are ordered by text. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end, done = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        part = TaskContext.get().partitionId()
        for batch in text_slices(batches):
            ids = [b + end for b in coder.encode_batch(batch.column(1).to_pylist())]
            sizes = np.array([len(b) // 4 for b in ids], np.int64)
            words, offsets, blocks = encode_ids(np.frombuffer(b"".join(ids), "<u4"), sizes)
            last = np.cumsum(blocks)
            first_words = offsets[last - blocks]
            yield pa.record_batch([
                pa.array([part] * len(ids), pa.int32()),
                batch.column(0),
                pa.array(done + np.cumsum(sizes) - sizes),
                pa.array(sizes),
                pa.array([offsets[a:b] - offsets[a] for a, b in zip(last - blocks, last)], pa.list_(pa.int32())),
                pa.array([words[a:b].tobytes() for a, b in zip(first_words, [*first_words[1:], len(words)])], pa.binary()),
            ], names=["part", "doc_id", "local_start", "n_tokens", "offsets", "words"])
            done += int(sizes.sum())

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_arrow(ordered, encode, _FILE).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ids (little-endian 32-bit integers).

    ``start`` counts the ids of all documents before this one, over all files.
    """
    from pyspark.sql import Window

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = decode_ids(np.frombuffer(b"".join(batch.column(3).to_pylist()), "<u8")).astype("<u4")
            ends = np.cumsum(batch.column(2).to_numpy())
            parts = [ids[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.record_batch([*batch.columns[:3], pa.array(parts, pa.binary())],
                                  names=["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(_FILE).parquet(path)
    # One row per file, so this sum over all earlier files is small at any size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    rows = files.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "words")
    return map_arrow(rows, decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files of all documents, read them back and sum up each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
