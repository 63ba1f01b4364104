"""Database tables over JDBC: partitioned scans, full replacement and appends.

Connection details (URL, user, password, driver) are passed in by the caller; nothing
is read from the environment. A scan splits on a numeric column into ranges read in
parallel, one connection per partition, so a large table is not pulled through one
connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a table or a parenthesised query (``"(select ...) q"``). With a partition
    column and bounds, the scan runs as ``num_partitions`` parallel range reads; the
    bounds only shape the ranges, no row is filtered by them."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions or 1,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def replace_table(df: DataFrame, url: str, table: str, *, properties: dict | None = None,
                  enabled: bool = True) -> bool:
    """Replace ``table`` with ``df`` (the mart and forecast writes can be switched off
    with ``enabled=False``). Returns whether a write happened."""
    if not enabled:
        return False
    df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))
    return True


def append_batch(df: DataFrame | None, url: str, table: str, *,
                 properties: dict | None = None) -> int:
    """Append a batch, skipping a missing or empty one. Returns rows appended."""
    if df is None or df.isEmpty():
        return 0
    df = df.cache()
    n = df.count()
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))
    df.unpersist()
    return n
