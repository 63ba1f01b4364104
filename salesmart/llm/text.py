"""Shared helpers of the text operators: table reading, folds, words and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.package import ship_package

# Bytes outside ASCII letters and digits become spaces, A-Z become a-z, others stay.
_PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds`` (no id: fold 0)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and all non-ASCII characters, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_PLAIN).split() if text else []


def map_arrow(df: DataFrame, run: Callable, schema) -> DataFrame:
    """``df.mapInArrow(run, schema)`` with this package available to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that a task holds the working data of few documents at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def hash_sample(ids: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, those whose hashed key is smallest: fixed for a given table."""
    order = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    return ids.orderBy(order, F.col(key)).limit(size)
