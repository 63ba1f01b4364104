"""Streaming jobs over a folder: each runs its stream until the available input is
consumed (``availableNow``), with its checkpoint under the shared checkpoint folder,
and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.ingest import history_log
from salesmart.sources.tables import new_run_dir
from salesmart.streaming import feeds


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_feed_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append typed records of every landed response to the five history tables, which start as those of ``folder``."""
    log = history_log(spark, folder, root or new_run_dir(spark, "stream_feed_ingest"))
    _run(feeds.start_feed_ingest(spark, folder, log))
    return feeds.ingest_status(log)


def streaming_history_dedup(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Distinct sales rows kept by a stateful stream."""
    root = root or new_run_dir(spark, "stream_history_dedup")
    _run(feeds.start_history_dedup(spark, folder, root))
    return feeds.deduplicated_history(spark, root)


def streaming_subject_daily_units(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running daily sold and returned units per subject."""
    root = root or new_run_dir(spark, "stream_subject_units")
    _run(feeds.start_subject_daily_units(spark, folder, root))
    return feeds.subject_daily_totals(spark, root)
