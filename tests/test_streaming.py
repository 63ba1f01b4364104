import os

import pyarrow.parquet as pq

from oracle import rows_of_spark
from salesmart.plans import streams
from salesmart.plans.ingest import history_log
from salesmart.sources.commit_log import CommitLog
from salesmart.streaming import feeds


def split_table(src_folder, table, dst, parts):
    """Write ``table`` as ``parts`` files named <table>_<i>.parquet; return their paths."""
    t = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        p = os.path.join(dst, f"{table}_{i}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def _staged(src, table, scratch, parts):
    staging = os.path.join(scratch, "staging")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staging)
    os.makedirs(landing)
    return split_table(src, table, staging, parts), landing


def test_feed_ingest_extends_the_history_across_restarts(spark, sf01, scratch):
    files, landing = _staged(sf01, "feed_payloads", scratch, 4)
    log = history_log(spark, sf01, os.path.join(scratch, "ingest"))
    for i, f in enumerate(files):
        os.rename(f, os.path.join(landing, os.path.basename(f)))
        if i in (1, 3):
            # a stop and a restart after every second file
            feeds.start_feed_ingest(spark, landing, log).awaitTermination()
    once = streams.streaming_feed_ingest(spark, sf01, os.path.join(scratch, "once"))
    assert rows_of_spark(feeds.ingest_status(log)) == rows_of_spark(once)
    before = spark.read.parquet(os.path.join(sf01, "sales_feed.parquet")).count()
    assert log.read("sales_feed").count() == before + {r.feed: r.records_appended for r in once.collect()}["sales"]


def test_a_batch_that_the_log_has_is_not_applied_again(spark, sf001, scratch):
    log, batch = CommitLog(spark, scratch), spark.read.parquet(os.path.join(sf001, "feed_payloads.parquet"))
    apply = feeds._ingest_batch(log)
    apply(batch, 0)
    status = rows_of_spark(feeds.ingest_status(log))
    apply(batch, 0)
    assert rows_of_spark(feeds.ingest_status(log)) == status and log.version() == 1


def test_history_dedup_survives_restart(spark, sf01, scratch):
    files, landing = _staged(sf01, "sales_feed", scratch, 3)
    root = os.path.join(scratch, "dedup")
    for i, f in enumerate(files):
        os.rename(f, os.path.join(landing, os.path.basename(f)))
        feeds.start_history_dedup(spark, landing, root).awaitTermination()
    # the first file again, arriving late under a new name: every row is a copy
    late = os.path.join(landing, "sales_feed_late.parquet")
    pq.write_table(pq.read_table(os.path.join(landing, "sales_feed_0.parquet")), late)
    feeds.start_history_dedup(spark, landing, root).awaitTermination()
    got = feeds.deduplicated_history(spark, root)
    want = spark.read.parquet(os.path.join(sf01, "sales_feed.parquet")).distinct()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_subject_units_update_with_late_rows(spark, sf01, scratch):
    files, landing = _staged(sf01, "sales_feed", scratch, 3)
    root = os.path.join(scratch, "units")
    for f in files:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
        feeds.start_subject_daily_units(spark, landing, root).awaitTermination()
    got = feeds.subject_daily_totals(spark, root)
    sales = spark.read.parquet(os.path.join(sf01, "sales_feed.parquet"))
    sales.createOrReplaceTempView("sales_all")
    want = spark.sql("""
        select subject, to_date(date) as day,
               sum(case when quantity > 0 then quantity else 0 end) as units,
               abs(sum(case when quantity < 0 then quantity else 0 end)) as returned
        from sales_all where subject is not null group by 1, 2""")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_a_table_stored_as_a_folder_is_streamed_whole(spark, sf001, scratch):
    from salesmart import schemas
    from salesmart.streaming import feeds

    rows = spark.read.parquet(f"{sf001}/sales_feed.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/in/sales_feed.parquet")
    stream = feeds.read_stream(spark, f"{scratch}/in", "sales_feed", schemas.TABLE_SCHEMAS["sales_feed"])
    query = (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == rows.count()


def _batches(query):
    query.awaitTermination()
    return sum(p["numInputRows"] > 0 for p in query.recentProgress)


def test_waiting_files_share_a_batch_of_totals(spark, sf001, scratch):
    split_table(sf001, "sales_feed", scratch, 5)
    assert _batches(feeds.start_subject_daily_units(spark, scratch, os.path.join(scratch, "once"))) == 1
    assert _batches(feeds.start_subject_daily_units(spark, scratch, os.path.join(scratch, "small"), batch_bytes=1)) == 5


def test_waiting_files_share_a_batch_of_deduplication(spark, sf001, scratch):
    split_table(sf001, "sales_feed", scratch, 5)
    assert _batches(feeds.start_history_dedup(spark, scratch, os.path.join(scratch, "once"))) == 1
