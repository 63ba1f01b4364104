"""CSV export and import that round-trips exactly.

NULL is written as ``\\N`` so that empty text stays distinct from NULL; whitespace is
not trimmed, quotes and new lines inside values are escaped, timestamps keep
microseconds, and decimals keep their scale. Reading back with the table's schema
gives the same multiset of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NULL_TOKEN = "\\N"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quoteAll": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TS_FORMAT,
    "timestampNTZFormat": TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header under ``path``."""
    writer = df.write.mode(mode)
    for k, v in _OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema (never inferred)."""
    reader = spark.read.schema(schema)
    for k, v in _OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)
