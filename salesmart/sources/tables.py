"""Reading feed tables and publishing snapshots.

Tables live as Parquet under a folder, one ``<name>.parquet`` path each. A published
table is never overwritten in place: each write goes to a new snapshot directory and a
``_SUCCESS`` marker makes it visible, so a reader of the previous snapshot is never cut
off and a failed write leaves the last good snapshot current.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.sources import fs


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table by name, conformed to its declared schema when it has one."""
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return conform(df, schema)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order with its types; absent columns become NULL."""
    from pyspark.sql import functions as F

    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            c = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def work_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and published tables: the session's ``spark.checkpoint.dir``.

    A session on one machine may have none and then gets a fresh folder. On a cluster that
    is an error, since executors can't see a folder of the driver's machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="salesmart-")
    if root.startswith("file:"):
        root = root[len("file:"):]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder that no other run uses, under the shared work root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return "/".join([work_root(spark).rstrip("/"), "salesmart", purpose, f"{stamp}-{uuid.uuid4().hex[:8]}"])


class SnapshotStore:
    """Versioned tables: ``<root>/<table>/v=<NNNNNNNN>/`` with a ``_SUCCESS`` marker.

    ``publish`` writes the next version; ``read`` returns the newest complete one. Old
    versions stay until an operator prunes them, so concurrent readers are safe.
    """

    _VERSION = re.compile(r"^v=(\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _versions(self, table: str) -> list[int]:
        found = []
        for entry in fs.list_names(self.spark, self._path(table)):
            m = self._VERSION.match(entry)
            if m and fs.exists(self.spark, self._path(table, entry, "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        if not versions:
            return None
        return self._path(table, f"v={versions[-1]:08d}")

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str, schema=None) -> DataFrame | None:
        path = self.current_path(table)
        if path is None:
            return None
        df = self.spark.read.parquet(path)
        return conform(df, schema) if schema is not None else df

    def last_version(self, table: str) -> int:
        """Number of the newest complete snapshot, 0 if there is none."""
        return max([0, *self._versions(table)])

    def next_version(self, table: str) -> int:
        """Number that ``publish`` gives the next snapshot."""
        names = fs.list_names(self.spark, self._path(table))
        return max([0, *(int(m.group(1)) for e in names if (m := self._VERSION.match(e)))]) + 1

    def publish(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the next complete snapshot of ``table`` and return its path."""
        path = self._path(table, f"v={self.next_version(table):08d}")
        df.write.mode("errorifexists").parquet(path)
        return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable, survives lost executors)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared work root and read back: smaller than a checkpoint, and later
    steps read only the columns they use."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
