"""Structured Streaming jobs over landed responses and sales lines.

All three jobs keep their progress in a checkpoint folder. A restart after a failure neither
loses nor repeats data: Spark replays the last uncommitted batch with the same id and the same
input. Its output then replaces the partial one, or is left out if the tables' log has the batch already.

* :func:`start_feed_ingest` appends typed records of every usable response to the
  feed's history table and quarantines the rest, all in one commit per batch.
* :func:`start_history_dedup` keeps each distinct sales row once, however late and
  often it arrives (state holds a 128-bit hash per row, on disk, without expiry).
* :func:`start_subject_daily_units` keeps running daily sold and returned units per
  subject; a late line updates its day's totals.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.columns import day_of
from salesmart.operators.history import ROW_HASH, with_row_hash
from salesmart.sources import fs, payloads
from salesmart.sources.commit_log import CommitLog


BATCH_BYTES = 8 << 30


def read_stream(spark: SparkSession, folder: str, table: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream of ``<table>.parquet`` in ``folder`` if that is a folder of part files, else of the
    files there whose names start with ``table``.

    A batch takes files of about ``batch_bytes`` together: each batch saves all state partitions, whatever it holds,
    so batches of single files would cost more the more files there are.
    """
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    path = f"{folder}/{table}.parquet"
    if fs.is_dir(spark, path):
        return stream.parquet(path)
    # Named by a pattern, so that subfolders, which may hold a stream's own results, aren't searched.
    return stream.parquet(f"{folder}/{table}*.parquet")


def _batch_dir(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch={batch_id:012d}")


# Feed ingest -------------------------------------------------------------------------

INGEST = "feed_ingest"


def _ingest_batch(log: CommitLog):
    def run(batch: DataFrame, batch_id: int) -> None:
        version = log.version()
        if batch_id <= log.last_batch(INGEST):
            return
        read = payloads.classify(batch).persist()
        used = read.where("reason is null").select("payload_id", "feed", F.size("records").cast("bigint").alias("n_records"))
        feeds = {r.feed for r in used.where("n_records > 0").select("feed").distinct().collect()}
        new = {table: payloads.type_records(payloads.records(read, feed), schemas.FEED_SCHEMAS[feed]).drop("payload_id")
               for feed, table in schemas.FEED_TABLES.items() if feed in feeds}
        log.append({**new, "ingest_log": used, "payload_quarantine": payloads.quarantine(read)},
                   after=version, stream=INGEST, batch=batch_id)
        read.unpersist()

    return run


def start_feed_ingest(spark: SparkSession, landed_folder: str, log: CommitLog, *,
                      available_now: bool = True, batch_bytes: int = BATCH_BYTES):
    """Start the stream from the ``feed_payloads`` files of ``landed_folder`` into the tables of ``log``."""
    stream = read_stream(spark, landed_folder, "feed_payloads", schemas.FEED_PAYLOADS, batch_bytes)
    writer = (stream.writeStream.foreachBatch(_ingest_batch(log))
              .option("checkpointLocation", f"{log.root}/progress/{INGEST}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_status(log: CommitLog) -> DataFrame:
    """Per feed: usable responses applied and records appended."""
    applied = log.read("ingest_log")
    if applied is None:
        return log.spark.createDataFrame([], "feed string, payloads_used bigint, records_appended bigint")
    return applied.groupBy("feed").agg(
        F.count_distinct("payload_id").alias("payloads_used"),
        F.sum("n_records").cast("bigint").alias("records_appended"))


# Whole-row deduplication ---------------------------------------------------------------

@contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB instead of the executors' heaps."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def start_history_dedup(spark: SparkSession, folder: str, root: str, *, available_now: bool = True,
                        batch_bytes: int = BATCH_BYTES, table: str = "sales_feed"):
    """Keep each distinct row of ``table`` once. State holds the hash of every row seen (no
    watermark), so a copy arriving much later is still dropped."""
    schema = schemas.TABLE_SCHEMAS[table]
    rows = with_row_hash(read_stream(spark, folder, table, schema, batch_bytes))
    stream = rows.dropDuplicates(ROW_HASH).drop(*ROW_HASH)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", os.path.join(root, "history"))
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_on_disk(spark):
        return writer.start()


def deduplicated_history(spark: SparkSession, root: str, table: str = "sales_feed") -> DataFrame:
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(os.path.join(root, "history"))


# Running subject-day totals ------------------------------------------------------------

def _totals_batch(root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(_batch_dir(root, "updates", batch_id)))

    return run


def start_subject_daily_units(spark: SparkSession, folder: str, root: str, *,
                              available_now: bool = True, batch_bytes: int = BATCH_BYTES):
    """Running sold and returned units per subject and day. Each micro-batch emits the
    new totals of the days it touched (update mode); every row counts, however late."""
    stream = read_stream(spark, folder, "sales_feed", schemas.SALES, batch_bytes)
    q = F.col("quantity")
    totals = (stream.where(F.col("subject").isNotNull())
              .groupBy("subject", day_of("date").alias("day"))
              .agg(F.sum(F.when(q > 0, q).otherwise(0)).alias("units"),
                   F.abs(F.sum(F.when(q < 0, q).otherwise(0))).alias("returned")))
    writer = (totals.writeStream.outputMode("update").foreachBatch(_totals_batch(root))
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def subject_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current totals: for each subject and day, the row of the latest batch."""
    path = os.path.join(root, "updates")
    if not fs.exists(spark, path):
        return spark.createDataFrame([], "subject string, day date, units bigint, returned bigint")
    updates = spark.read.parquet(path)
    latest = updates.groupBy("subject", "day").agg(
        F.max_by(F.struct("units", "returned"), "batch_id").alias("t"))
    return latest.select("subject", "day", F.col("t.units").cast("bigint").alias("units"),
                         F.col("t.returned").cast("bigint").alias("returned"))
