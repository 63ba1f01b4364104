"""Packing tokenized documents into training sequences of a fixed length.

Bounded-space online packing: each task keeps a fixed number of open windows. A piece goes
into the window that it fills best. When none has room, the fullest window is topped up
with the head of the piece and emitted, and the rest is placed again. At the end of the
task the open windows are merged into full ones; the last remainder is cut into sequences
whose lengths are powers of two, which need no padding. Memory is a few windows, nothing is
shuffled and nothing is padded.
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

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_WIDTH = 4  # bytes of an id

# A piece of a document: (doc_id, first id's place in the document, the document's ids, view of the ids' bytes).
Piece = tuple


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc_id, start, total, ids = piece
    return (doc_id, start, total, ids[: at * _WIDTH]), (doc_id, start + at, total, ids[at * _WIDTH:])


class Packer:
    """Open windows of one task; ``add`` and ``close`` yield finished sequences (lists of pieces)."""

    def __init__(self, size: int, windows: int):
        self.size, self.windows = size, windows
        self.open: list[tuple[int, list[Piece]]] = []  # (room left, pieces)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while (length := len(piece[3]) // _WIDTH) >= self.size:
            head, piece = _cut(piece, self.size)
            yield [head]
        while length := len(piece[3]) // _WIDTH:
            fitting = [(room, k) for k, (room, _) in enumerate(self.open) if room >= length]
            if fitting:
                room, k = min(fitting)
                pieces = self.open[k][1] + [piece]
                self.open[k] = (room - length, pieces)
                if room == length:
                    yield self.open.pop(k)[1]
                return
            if len(self.open) < self.windows:
                self.open.append((self.size - length, [piece]))
                return
            room, k = min((room, k) for k, (room, _) in enumerate(self.open))
            head, piece = _cut(piece, room)
            yield self.open.pop(k)[1] + [head]

    def close(self) -> Iterator[list[Piece]]:
        left = [piece for _, pieces in self.open for piece in pieces]
        self.open = []
        size = self.size
        while left:
            total = sum(len(p[3]) for p in left) // _WIDTH
            while size > total:
                size = 1 << (total.bit_length() - 1)
            sequence, need = [], size
            while need:
                head, rest = _cut(left.pop(0), need)
                sequence.append(head)
                need -= len(head[3]) // _WIDTH
                if rest[3]:
                    left.insert(0, rest)
            yield sequence


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, windows: int = 64, end_id: int = 1,
         held_words: int = 600_000) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of ``size`` ids; one row per piece, with its ids.

    Every document ends with ``end_id``; a null or empty text is that id alone. Each id lies
    in exactly one piece. Sequence ids are unique over all tasks. Texts of any length are packed whole; repeated rows
    are packed each. Other columns are ignored. Each worker keeps the ids of about ``held_words`` words, and of as many older
    ones: fewer take less memory and more time, with the same result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = word_tokenizer(tokenizer, held_words), np.array([end_id], "<u4").tobytes()
        packer, number = Packer(size, windows), TaskContext.get().partitionId() << 40

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for doc_id, start, total, ids in sequence:
                    out.append((doc_id, start, len(ids) // _WIDTH, total, number, offset, bytes(ids)))
                    offset += len(ids) // _WIDTH
                number += 1
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            columns = list(zip(*out)) if out else [[]] * len(names)
            types = [pa.int64()] * 6 + [pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in text_slices(batches):
            done = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), coder.encode_batch(batch.column(1).to_pylist())):
                done += packer.add((doc_id, 0, len(ids) // _WIDTH + 1, memoryview(ids + end)))
            yield rows(done)
        yield rows(list(packer.close()))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_arrow(rows, run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 ids; each piece with a checksum of its ids."""
    pieces = pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
