"""Ingestion jobs: landed responses to typed rows, history merges and upserts, the full
refresh, the daily incremental load and the raw CSV backup.

History jobs over a folder start from that folder's tables and write into a fresh
snapshot store of their own (under the shared checkpoint folder), so a job never
changes its input and two runs never see each other's output. The library functions
they call take the store explicitly, which is how a deployment points them at its
persistent warehouse.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.columns import text_day
from salesmart.operators import history
from salesmart.plans.common import HISTORY_END, HISTORY_START, tables
from salesmart.sources import csv_io, payloads
from salesmart.sources.commit_log import CommitLog
from salesmart.sources.tables import SnapshotStore, cut_lineage, new_run_dir, read_table, table_path

HISTORY_TABLES = ["sales_feed", "purchases", "stock", "supplies"]


def _payloads(spark, folder) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "feed_payloads.parquet"))


def _store(spark, purpose) -> SnapshotStore:
    return SnapshotStore(spark, new_run_dir(spark, purpose))


# Parsing -----------------------------------------------------------------------------

def parse_landed(spark: SparkSession, landed: DataFrame, feed: str, log: CommitLog) -> DataFrame:
    """Typed rows of one feed. Its unusable responses are added to ``payload_quarantine`` in ``log``,
    each of them once however often the feed is parsed."""
    read = cut_lineage(payloads.classify(landed.where(F.col("feed") == feed)))
    version = log.version()
    rejected, known = payloads.quarantine(read), log.read("payload_quarantine")
    if known is not None:
        rejected = rejected.join(known, "payload_id", "left_anti")
    log.append({"payload_quarantine": rejected}, after=version)
    return payloads.parse_feed(read, feed)


def _parse(spark, folder, feed) -> DataFrame:
    return parse_landed(spark, _payloads(spark, folder), feed, CommitLog(spark, new_run_dir(spark, f"parse_{feed}")))


def parse_sales_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales lines of the landed responses; unusable ones go to quarantine."""
    return _parse(spark, folder, "sales")


def parse_order_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines of the landed responses; unusable ones go to quarantine."""
    return _parse(spark, folder, "orders")


def parse_stock_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stock rows of the landed responses; unusable ones go to quarantine."""
    return _parse(spark, folder, "stocks")


def parse_supply_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed delivery lines of the landed responses; unusable ones go to quarantine."""
    return _parse(spark, folder, "incomes")


def parse_settlement_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Typed settlement lines of the landed responses; unusable ones go to quarantine."""
    return _parse(spark, folder, "report")


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.quarantine(_payloads(spark, folder))


def payload_field_report(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.field_report(_payloads(spark, folder))


def relabel_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels for the columns of the five raw tables."""
    labels = spark.read.parquet(os.path.join(folder, "column_labels.parquet"))
    cols = {t: read_table(spark, folder, t).columns
            for t in ["sales_feed", "purchases", "stock", "supplies", "settlement"]}
    return history.relabel_tables(cols, labels)


def settlement_capped_extract(spark: SparkSession, folder: str, start=HISTORY_START,
                              end=HISTORY_END, limit: int | None = 100_000) -> DataFrame:
    (settlement,) = tables(spark, folder, "settlement")
    return history.settlement_window(settlement, start, end, limit)


# Merges and upserts ------------------------------------------------------------------

def _merge(spark, folder, table, feed) -> DataFrame:
    schema = schemas.TABLE_SCHEMAS[table]
    log = CommitLog(spark, new_run_dir(spark, f"merge_{table}"))
    history.merge_batch(log, table, read_table(spark, folder, table), schema)
    history.merge_batch(log, table, payloads.parse_feed(_payloads(spark, folder), feed), schema)
    return log.read(table, schema)


def merge_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    return _merge(spark, folder, "sales_feed", "sales")


def merge_order_history(spark: SparkSession, folder: str) -> DataFrame:
    return _merge(spark, folder, "purchases", "orders")


def merge_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    return _merge(spark, folder, "stock", "stocks")


def merge_supply_history(spark: SparkSession, folder: str) -> DataFrame:
    return _merge(spark, folder, "supplies", "incomes")


def _upsert(spark, folder, table, feed, key, drop_null_key):
    schema = schemas.TABLE_SCHEMAS[table]
    batch = payloads.parse_feed(_payloads(spark, folder), feed).drop("payload_id")
    rows = read_table(spark, folder, table).unionByName(history.conform(batch, schema))
    latest = history.latest_versions(rows, key, schema, drop_null_key=drop_null_key)
    store = _store(spark, f"upsert_{table}")
    return spark.read.parquet(store.publish(table, latest))


def sales_latest_version_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, "sales_feed", "sales", "saleID", False)


def order_latest_version_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, "purchases", "orders", "odid", True)


# Full refresh ------------------------------------------------------------------------

def refresh_history(spark: SparkSession, landed: DataFrame, store: SnapshotStore,
                    initial: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load every landed response into ``store``: merge the four history feeds by
    whole-row deduplication, replace settlement when its batch has records, leave a
    table untouched when its feed has no usable response, and quarantine the rest.

    ``initial`` gives the history to start from for tables the store does not have yet.
    Returns one status row per feed.
    """
    initial = initial or {}
    # Parse every body once into a reliable checkpoint (parsed records, no raw bodies);
    # the quarantine, the counts and each feed's batch all read it.
    classified = cut_lineage(payloads.classify(landed))
    per_feed = {r["feed"]: r for r in classified.groupBy("feed").agg(
        F.count_if(F.col("reason").isNull()).alias("used"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected")).collect()}
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "payload_id", "feed", "http_status", "reason")
    store.publish("payload_quarantine", rejected)
    status = []
    for feed, table in schemas.FEED_TABLES.items():
        schema = schemas.TABLE_SCHEMAS[table]
        current = store.read(table, schema)
        if current is None:
            current = initial.get(table)
        before = current.count() if current is not None else 0
        stats = per_feed.get(feed)
        used = stats["used"] if stats else 0
        rejected_n = stats["rejected"] if stats else 0
        if used == 0:
            after, n_records = before, 0
        else:
            batch = payloads.type_records(
                payloads.records(classified, feed), schema).drop("payload_id")
            n_records = batch.count()
            if table == "settlement":
                if n_records > 0:
                    store.publish(table, batch)
                    after = n_records
                else:
                    after = before
            else:
                path = store.publish(table, history.merge_history(current, batch, schema))
                after = spark.read.parquet(path).count()
        status.append((feed, used, rejected_n, n_records, before, after))
    return spark.createDataFrame(
        status, "feed string, payloads_used bigint, payloads_rejected bigint, "
                "records_read bigint, rows_before bigint, rows_after bigint")


def full_history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh history from every landed response, starting from the folder's tables."""
    initial = {t: read_table(spark, folder, t) for t in schemas.TABLE_SCHEMAS}
    return refresh_history(spark, _payloads(spark, folder), _store(spark, "full_refresh"), initial)


# Daily incremental load --------------------------------------------------------------

def _in_window(feed: str, record: Column) -> Column:
    """Whether a record belongs to its response's window day."""
    day = F.to_date("date_from")
    if feed in ("sales", "orders"):
        return F.to_date(payloads.feed_ts(record["date"])) == day
    if feed in ("stocks", "incomes"):
        return F.to_date(payloads.feed_ts(record["lastChangeDate"])) >= day
    return text_day(record["rr_dt"]) >= day


def incremental_load(spark: SparkSession, landed: DataFrame, log: CommitLog) -> DataFrame:
    """Append each window day's records to the five tables of ``log``, without deduplication.

    Window days are the ``date_from`` of usable one-day responses (``flag`` = 1). Sales
    and orders keep records of that calendar day; stock and deliveries records changed
    on or after it; the report lines dated on or after it. Only the new rows are written. They and the table
    ``load_ledger`` of loaded responses grow in one commit, so a run that stops at any point has loaded all or
    nothing, and a rerun appends nothing twice.
    Returns the rows appended per feed and window day by this and earlier runs.
    """
    version = log.version()
    daily = landed.where(F.col("flag") == 1)
    ledger = log.read("load_ledger")
    if ledger is not None:
        daily = daily.join(ledger.select("payload_id"), "payload_id", "left_anti")
    kept = F.lit(None)
    for feed in schemas.FEED_TABLES:
        kept = F.when(F.col("feed") == feed, F.filter("records", lambda r: _in_window(feed, r))).otherwise(kept)
    # Bodies are read once; the ledger and every table take the kept records from the checkpoint.
    daily = cut_lineage(payloads.usable(daily).withColumn("records", kept).where(F.col("records").isNotNull()))
    entries = daily.select("payload_id", "feed", F.to_date("date_from").alias("window_day"),
                           F.size("records").cast("bigint").alias("rows_appended"))
    counts = {r.feed: r.n for r in entries.groupBy("feed").agg(F.sum("rows_appended").alias("n")).collect()}
    if counts:
        new = {table: payloads.type_records(payloads.records(daily, feed), schemas.TABLE_SCHEMAS[table]).drop("payload_id")
               for feed, table in schemas.FEED_TABLES.items() if counts.get(feed)}
        log.append({**new, "load_ledger": entries}, after=version)
        ledger = log.read("load_ledger")
    if ledger is None:
        return spark.createDataFrame([], "feed string, window_day date, rows_appended bigint")
    return ledger.groupBy("feed", "window_day").agg(
        F.sum("rows_appended").cast("bigint").alias("rows_appended"))


def history_log(spark: SparkSession, folder: str, root: str) -> CommitLog:
    """The five tables of ``folder`` as the start of a log under ``root``, where they can grow. The folder stays as it is."""
    log = CommitLog(spark, root)
    if log.version() == 0:
        log.adopt({table: table_path(folder, table) for table in schemas.TABLE_SCHEMAS})
    return log


def daily_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the daily load over the landed responses, starting from the folder's tables."""
    log = history_log(spark, folder, new_run_dir(spark, "daily_load"))
    return incremental_load(spark, _payloads(spark, folder), log)


# Backup ------------------------------------------------------------------------------

def backup_tables(spark: SparkSession, tables_: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each table to ``<target>/raw_<table>.csv`` with a header; a failure on one
    table is reported and the others continue."""
    rows = []
    for name, df in tables_.items():
        try:
            path = os.path.join(target, f"raw_{name}.csv")
            csv_io.write_csv(df, path)
            rows.append((name, df.count(), True))
        except Exception:  # reported in the status row; the other tables continue
            rows.append((name, 0, False))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, ok boolean")


def raw_backup_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Back up the four raw history tables (not settlement) to CSV."""
    target = target or new_run_dir(spark, "raw_backup")
    return backup_tables(spark, {t: read_table(spark, folder, t) for t in HISTORY_TABLES}, target)
