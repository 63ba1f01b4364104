"""Words of many texts as arrays, so that operators work on whole batches of documents at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LONG = 64  # bytes from which a word is hashed by itself
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(8)] + [(1 << 64) - 1], np.uint64)  # mask of the first k bytes

_SIZE = np.array([k << 56 for k in range(8)] + [0], np.uint64)  # tells "a" from "a" and a null character


class Words(NamedTuple):
    """Words in order: where each begins and ends in ``data``, its hash, its text and its piece of text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    piece: np.ndarray


def small_groups(batches: Iterator[pa.RecordBatch], text: int, size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Split batches so that the texts in column ``text`` hold about ``size`` bytes, which fit a processor's cache."""
    for batch in batches:
        ends = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(text)])
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, done + size, "right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scrambled hashes; different inputs stay different."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * _ODD
    return hashes ^ hashes >> np.uint64(29)


def sorted_order(keys: np.ndarray) -> np.ndarray:
    """Stable order of 64-bit keys; as fast as sorting numbers, unless different keys begin with the same bits."""
    bits = np.uint64(len(keys).bit_length())
    both = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order = (both & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    found = keys[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(keys, kind="stable")


def pack(columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, compressed; bytes of equal place stand together, as the high ones are mostly equal."""
    planes = np.empty((len(columns), 8, columns.shape[1]), np.uint8)
    for k in range(8):
        planes[:, k] = np.ascontiguousarray(columns).view(np.uint8)[:, k::8]
    return pa.compress(planes.tobytes(), "zstd", True)


def unpack(data: bytes, columns: int, size: int) -> np.ndarray:
    """The ``columns`` that were packed, of ``size`` numbers each."""
    planes = np.frombuffer(pa.decompress(data, columns * size * 8, "zstd"), np.uint8).reshape(columns, 8, size)
    found = np.empty((columns, size), np.int64)
    for k in range(8):
        found.view(np.uint8)[:, k::8] = planes[:, k]
    return found


def split_words(texts: list[bytes | None], gaps: bytes, breaks: bytes = b"", lower: bool = False) -> Words:
    """Words between ASCII characters of ``gaps`` and ``breaks``; a null text has none.

    Words with a character of ``breaks`` or a text's end between them are in different pieces. With ``lower``, A-Z
    are taken as a-z. Words are told apart by 64-bit hashes.
    """
    data = b"\n".join([t or b"" for t in texts]) + b"\n"
    if lower:
        data = data.lower()
    size = np.fromiter((len(t) + 1 if t else 1 for t in texts), np.int64, len(texts))
    begins = np.cumsum(size) - size
    kind = bytes(2 if c in breaks else 1 if c in gaps else 0 for c in range(256))
    kinds = np.frombuffer(data.translate(kind), np.uint8).copy()
    kinds[begins[1:] - 1] = kinds[-1:] = 2
    outside = np.ones(len(data) + 1, bool)
    np.not_equal(kinds, 0, out=outside[1:])
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, _hash(data, starts, ends), np.searchsorted(begins, starts, "right") - 1,
                 np.searchsorted(np.flatnonzero(kinds == 2), starts))


def _hash(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash eight bytes at a time, all words together."""
    padded = data + bytes(8)
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix((eight[starts] & _FIRST[np.minimum(sizes, 8)]) + _SIZE[np.minimum(sizes, 8)])
    left = np.flatnonzero((sizes > 8) & (sizes <= _LONG))
    for at in range(8, _LONG, 8):
        more = eight[starts[left] + at] & _FIRST[np.minimum(sizes[left] - at, 8)]
        hashes[left] = mix(hashes[left] * _ODD + more + np.uint64(at))
        left = left[sizes[left] > at + 8]
    for k in np.flatnonzero(sizes > _LONG):
        hashes[k] = xxhash.xxh64_intdigest(data[starts[k]: ends[k]])
    return hashes
