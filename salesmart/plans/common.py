"""Shared plumbing for the jobs: reading a folder of feed tables and the warehouse
that jobs publish into."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.tables import SnapshotStore, read_table, work_root

# The history window the project keeps: 2021-01-01 to the end of the landed feeds.
HISTORY_START = "2021-01-01"
HISTORY_END = "2023-12-31"


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def warehouse(spark: SparkSession, folder: str) -> SnapshotStore:
    """The snapshot store that jobs over ``folder`` publish into, under the session's
    shared checkpoint folder."""
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return SnapshotStore(spark, os.path.join(work_root(spark), "salesmart", "warehouse", tag))
