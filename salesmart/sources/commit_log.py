"""Tables that grow by new files: a log of commits says which folders of files belong to them.

``append`` writes each batch to folders of its own and then adds one commit, a small file with the next number, that
names them all. So several tables grow together or not at all, files without a commit are never read, and adding a day
costs what the day holds, whatever the tables hold already.

A commit may carry the number of a stream's batch. ``last_batch`` finds it after a restart, so a batch that
is replayed is recognised and left out.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import fs
from salesmart.sources.tables import conform


class CommitConflict(RuntimeError):
    """Another writer committed since this one read the tables."""


class CommitLog:
    """Tables under ``root``: ``data/<table>/batch=<id>/`` holds files, ``commits/<number>.json`` names them."""

    _COMMIT = re.compile(r"^(\d{12})\.json$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: dict[int, dict] = {}

    def _commits(self) -> list[dict]:
        """All commits in order. A file that its writer didn't finish is no commit."""
        for name in fs.list_names(self.spark, f"{self.root}/commits"):
            found = self._COMMIT.match(name)
            if found and int(found[1]) not in self._known:
                text = fs.read_text(self.spark, f"{self.root}/commits/{name}")
                self._known[int(found[1])] = json.loads(text) if text.endswith("\n") else {}
        return [self._known[k] for k in sorted(self._known)]

    def version(self) -> int:
        """Number of the last commit, 0 if there is none."""
        self._commits()
        return max(self._known, default=0)

    def last_batch(self, stream: str) -> int:
        """The last batch that ``stream`` committed, -1 if there is none."""
        return max((c["batch"] for c in self._commits() if c.get("stream") == stream), default=-1)

    def folders(self, table: str) -> list[str]:
        """Paths of the table's folders, in the order of their commits."""
        return [path for c in self._commits() for path in c.get("tables", {}).get(table, [])]

    def read(self, table: str, schema=None) -> DataFrame | None:
        """The table's rows as of now, None if it was never written."""
        paths = self.folders(table)
        own = [p for p in paths if p.startswith(f"{self.root}/data/")]
        parts = [self.spark.read.parquet(p) for p in paths if p not in own]
        if own:
            parts.append(self.spark.read.option("basePath", f"{self.root}/data/{table}").parquet(*own).drop("batch"))
        parts = [conform(p, schema) if schema is not None else p for p in parts]
        rows = parts[0] if parts else None
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def adopt(self, tables: dict[str, str]) -> None:
        """Make existing Parquet paths the first content of tables, without copying or changing them."""
        self._commit({"tables": {table: [path] for table, path in tables.items()}}, self.version())

    def append(self, tables: dict[str, DataFrame], after: int, stream: str | None = None, batch: int | None = None,
               partition_by: str | None = None) -> int:
        """Add rows to several tables in one commit and return its number.

        ``after`` is the version that the rows were derived from. If there is a newer one by now, nothing is added and
        CommitConflict is raised.
        """
        written = {}
        for table, rows in tables.items():
            path = f"{self.root}/data/{table}/batch={uuid.uuid4().hex}"
            writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
            writer.parquet(path)
            written[table] = [path]
        return self._commit({"tables": written, "stream": stream, "batch": batch}, after)

    def _commit(self, content: dict, after: int) -> int:
        number = after + 1
        if not fs.create_text(self.spark, f"{self.root}/commits/{number:012d}.json", json.dumps(content) + "\n"):
            raise CommitConflict(f"{self.root} has a commit {number} by another writer")
        return number
