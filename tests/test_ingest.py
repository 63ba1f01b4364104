import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from salesmart import schemas
from salesmart.operators import history
from salesmart.plans import ingest
from salesmart.sources import csv_io, payloads
from salesmart.sources.commit_log import CommitConflict, CommitLog
from salesmart.sources.tables import SnapshotStore, read_table

FETCHED = dt.datetime(2023, 3, 11, 5, 0, 0)


def landed(spark, rows):
    """Payload rows: (payload_id, feed, date_from, flag, status, body)."""
    data = [(pid, feed, FETCHED, day, flag, status, body) for pid, feed, day, flag, status, body in rows]
    return spark.createDataFrame(data, schemas.FEED_PAYLOADS)


# Records below are made up for the tests.
SALE = {"date": "2023-03-10T12:08:00", "lastChangeDate": "2023-03-11T02:15:08", "quantity": 1,
        "totalPrice": 1262.58, "barcode": "007", "saleID": "S1", "isSupply": True, "subject": "Сумки"}


def test_quarantine_reasons(spark):
    df = landed(spark, [
        (1, "sales", "2023-03-10", 1, 200, json.dumps([SALE])),
        (2, "sales", "2023-03-10", 1, 200, "[]"),
        (3, "report", "2023-03-10", 1, 204, ""),
        (4, "orders", "2023-03-10", 1, 200, "   "),
        (5, "orders", "2023-03-10", 1, 200, '{"errors": ["too many requests"], "code": 429}'),
        (6, "sales", "2023-03-10", 1, 200, '[{"date": "2022-01-0'),
        (7, "incomes", "2023-03-10", 1, 429, '{"errors": []}'),
    ])
    got = {r.payload_id: r.reason for r in payloads.quarantine(df).collect()}
    assert got == {3: "http_status", 4: "empty", 5: "not_array", 6: "malformed", 7: "http_status"}


def test_typing_rules(spark):
    recs = [
        dict(SALE, isSupply=True, quantity="3", Barcode="X", extra="e"),
        dict(SALE, isSupply=1, date="2023-03-10"),
        dict(SALE, isSupply=0, isRealization="true", totalPrice="12.5"),
        dict(SALE, isSupply="false", lastChangeDate="2023-02-30T00:00:00"),
    ]
    df = landed(spark, [(1, "sales", "2023-03-10", 1, 200, json.dumps(recs))])
    rows = payloads.parse_feed(df, "sales").collect()
    assert [r.isSupply for r in rows] == [True, True, False, False]
    assert rows[0].quantity == 3 and rows[0].barcode == "007"
    assert rows[1].date is None and rows[0].date == dt.datetime(2023, 3, 10, 12, 8)
    assert rows[2].isRealization is True and rows[2].totalPrice == Decimal("12.5000")
    assert rows[3].lastChangeDate is None
    assert "extra" not in payloads.parse_feed(df, "sales").columns


def test_supplies_year_one_and_orders_text_dates(spark):
    inc = [{"incomeId": 1, "date": "2022-03-14T03:02:21", "lastChangeDate": "2022-03-14T07:53:26",
            "dateClose": "0001-01-01T00:00:00", "status": "Принято "}]
    orders = [{"date": "2021-04-19T06:24:28", "odid": 5, "cancel_dt": "19.04.2021 10:00", "isCancel": "true"}]
    df = landed(spark, [(1, "incomes", "2022-03-14", 1, 200, json.dumps(inc)),
                        (2, "orders", "2021-04-19", 1, 200, json.dumps(orders))])
    s = payloads.parse_feed(df, "incomes").first()
    assert s.dateClose == dt.datetime(1, 1, 1) and s.status == "Принято "
    o = payloads.parse_feed(df, "orders").first()
    assert o.cancel_dt == "19.04.2021 10:00" and o.isCancel is True


def test_report_keeps_extra_fields(spark):
    rec = {"rrd_id": 7, "rr_dt": "2022-04-12", "NM_id": 1, "new_field": "x", "n": 3}
    df = landed(spark, [(1, "report", "2022-04-12", 1, 200, json.dumps([rec, {"rrd_id": 8}]))])
    rows = payloads.parse_feed(df, "report").orderBy("rrd_id").collect()
    assert rows[0].extra_fields == {"new_field": "x", "n": "3"}
    assert rows[1].extra_fields is None


def test_field_report(spark):
    recs = [dict(SALE, Barcode="X"), dict(SALE, date="bad", subject=None)]
    df = landed(spark, [(1, "sales", "2023-03-10", 1, 200, json.dumps(recs))])
    got = {r.field: r for r in payloads.field_report(df).collect()}
    assert got["Barcode"].in_schema is False and got["barcode"].in_schema is True
    assert got["date"].is_date and got["date"].n_bad_dates == 1
    assert got["subject"].n_null == 1 and got["subject"].n_records == 2


def test_merge_is_idempotent_and_order_free(spark, sf001):
    h = read_table(spark, sf001, "sales_feed")
    batch = ingest.parse_sales_payloads(spark, sf001).drop("payload_id")
    once = history.merge_history(h, batch, schemas.SALES)
    twice = history.merge_history(once, batch, schemas.SALES)
    other = history.merge_history(batch, h, schemas.SALES)
    assert rows_of_spark(once) == rows_of_spark(twice) == rows_of_spark(other)
    assert once.count() == h.unionByName(history.conform(batch, schemas.SALES)).distinct().count()
    assert rows_of_spark(history.merge_history(None, batch, schemas.SALES)) == rows_of_spark(batch.distinct())


def test_upsert_rules(spark):
    t = lambda d: dt.datetime.fromisoformat(d) if d else None
    rows = [(t("2023-01-01T00:00:00"), "S1", 1), (t("2023-01-02T00:00:00"), "S1", 2),
            (t("2023-01-02T00:00:00"), "S1", 2), (None, "S2", 5), (t("2023-01-01T00:00:00"), "S2", 6)]
    df = spark.createDataFrame(rows, "lastChangeDate timestamp_ntz, saleID string, quantity bigint")
    got = {r.saleID: r.quantity for r in history.latest_versions(df, "saleID", schemas.SALES).collect()}
    assert got == {"S1": 2, "S2": 6}
    clash = df.unionByName(spark.createDataFrame([(t("2023-01-02T00:00:00"), "S1", 9)], df.schema))
    with pytest.raises(history.VersionConflict):
        history.latest_versions(clash, "saleID", schemas.SALES)


def test_refresh_twice_changes_nothing(spark, sf001, scratch):
    store = SnapshotStore(spark, scratch)
    initial = {t: read_table(spark, sf001, t) for t in schemas.TABLE_SCHEMAS}
    landed_ = spark.read.parquet(os.path.join(sf001, "feed_payloads.parquet"))
    first = {r.feed: r for r in ingest.refresh_history(spark, landed_, store, initial).collect()}
    snap = {t: rows_of_spark(store.read(t)) for t in ingest.HISTORY_TABLES if store.exists(t)}
    second = {r.feed: r for r in ingest.refresh_history(spark, landed_, store, initial).collect()}
    for t in snap:
        assert rows_of_spark(store.read(t)) == snap[t]
    for feed, r in second.items():
        if feed != "report":
            assert r.rows_before == r.rows_after == first[feed].rows_after


def test_refresh_leaves_table_without_usable_payload(spark, scratch, sf001):
    store = SnapshotStore(spark, scratch)
    initial = {t: read_table(spark, sf001, t) for t in schemas.TABLE_SCHEMAS}
    df = landed(spark, [(1, "report", "2023-03-10", 1, 200, "[]"),
                        (2, "sales", "2023-03-10", 1, 500, "[]")])
    got = {r.feed: r for r in ingest.refresh_history(spark, df, store, initial).collect()}
    assert got["report"].rows_after == got["report"].rows_before == initial["settlement"].count()
    assert got["sales"].payloads_rejected == 1 and not store.exists("sales_feed")
    assert not store.exists("settlement")


def data_files(root):
    return {os.path.join(base, n) for base, _, names in os.walk(os.path.join(root, "data")) for n in names if n.startswith("part-")}


def test_incremental_load_adds_only_new_files_and_nothing_twice(spark, sf001, scratch):
    landed_ = spark.read.parquet(os.path.join(sf001, "feed_payloads.parquet"))
    initial = {t: read_table(spark, sf001, t).count() for t in schemas.TABLE_SCHEMAS}
    log = ingest.history_log(spark, sf001, scratch)
    early = landed_.where("date_from < '2022-07-01'")
    ingest.incremental_load(spark, early, log)
    files, version = data_files(scratch), log.version()
    first = rows_of_spark(ingest.incremental_load(spark, landed_, log))
    assert files < data_files(scratch) and log.version() == version + 1
    sizes = {t: log.read(t).count() for t in schemas.TABLE_SCHEMAS}
    files = data_files(scratch)
    assert rows_of_spark(ingest.incremental_load(spark, landed_, log)) == first and data_files(scratch) == files
    assert sum(sizes.values()) == sum(initial.values()) + sum(r[2] for r in first)
    at_once = ingest.incremental_load(spark, landed_, ingest.history_log(spark, sf001, scratch + "/at-once"))
    assert rows_of_spark(at_once) == first


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    sales = read_table(spark, odd, "sales_feed")
    # Made-up values that stress quoting: empty text, quotes, commas, new lines, spaces.
    extra = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 1, 2, 3, 456789), "", ' "q", x\nline ', "007 ", Decimal("1.2345"))],
        "date timestamp_ntz, supplierArticle string, warehouseName string, barcode string, totalPrice decimal(18,4)")
    data = sales.unionByName(history.conform(extra, schemas.SALES))
    path = os.path.join(scratch, "raw_sales_feed.csv")
    csv_io.write_csv(data, path)
    back = csv_io.read_csv(spark, path, schemas.SALES)
    assert rows_of_spark(back) == rows_of_spark(data)


def test_backup_continues_past_failure(spark, sf001, scratch):
    good = read_table(spark, sf001, "stock")
    bad = good.select(F.col("quantity"), F.map_from_arrays(F.array(F.lit("a")), F.array(F.lit(1))).alias("m"))
    status = {r.table_name: r for r in ingest.backup_tables(
        spark, {"broken": bad, "stock": good}, scratch).collect()}
    assert status["broken"].ok is False
    assert status["stock"].ok is True and status["stock"].rows_written == good.count()


def test_relabel(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "column_labels.parquet"))
    rows = ingest.relabel_columns(spark, sf001).collect()
    by = {(r.table_name, r.column_name): r for r in rows}
    assert by[("sales_feed", "barcode")].label == "штрихкод"
    long_ = [r.field for r in labels.collect() if len(r.label) > 50]
    for (t, c), r in by.items():
        if c in long_:
            assert r.label == c
    made_up = spark.createDataFrame([("a", "same"), ("b", "same")], "field string, label string")
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    with pytest.raises(ValueError):
        history.relabel(df, made_up)
    assert history.relabel_tables({"t": ["a", "b"], "u": ["a", "c"]}, made_up).select("table_name") \
        .distinct().collect()[0].table_name == "u"


def test_settlement_cap(spark, sf001):
    capped = ingest.settlement_capped_extract(spark, sf001, limit=10).collect()
    full = ingest.settlement_capped_extract(spark, sf001, limit=None)
    assert len(capped) == 10
    ids = sorted(r.rrd_id for r in full.collect())
    assert [r.rrd_id for r in capped] == ids[:10]


def test_a_body_counts_only_as_one_whole_json_array(spark):
    # Bodies made up for the test.
    wanted = {'[{"a":1}]': None, '[1,2]': None, "[]": None, '[{"a":1}] garbage': "malformed", "[{'a':1}]": "malformed",
              "1,2": "malformed", '{"a":1}': "not_array", '[{"a":1}': "malformed", " ": "empty", "\n\t": "empty",
              '\n\t [{"a":1}]\r\n': None, "[NaN]": "malformed", '{"a":1}\n': "not_array", '[{"a":"\n"}]': "malformed", "[" * 9000: "malformed"}
    rows = [(k, "sales", 200, body) for k, body in enumerate(wanted)]
    found = payloads.classify(spark.createDataFrame(rows, "payload_id long, feed string, http_status int, body string"))
    assert [r.reason for r in sorted(found.collect())] == list(wanted.values())


def test_every_record_of_an_array_is_read_with_numbers_as_written(spark):
    # Bodies made up for the test.
    body = ('\n[{"rrd_id": 1, "x": 10000000.0, "y": 1.10, "z": [1.50, {"a": null, "b": "\\u00e9"}], "t": true, "h": "\\ud800"}, 5, null, '
            '"{\\"rrd_id\\": 9}", [{"rrd_id": 8}], {"rrd_id": "2", "retail_price": 1e2}]')
    rows = payloads.parse_feed(landed(spark, [(1, "report", "2023-03-10", 1, 200, body)]), "report").collect()
    assert [r.rrd_id for r in rows] == [1, 2] and rows[1].retail_price == 100
    extra = rows[0].extra_fields
    assert (extra["x"], extra["y"], extra["z"], extra["t"]) == ("10000000.0", "1.10", '[1.50,{"a":null,"b":"é"}]', "true")


def test_parsing_publishes_the_quarantine(spark, scratch):
    df = landed(spark, [(1, "sales", "2023-03-10", 1, 200, json.dumps([SALE])), (2, "sales", "2023-03-10", 1, 200, "{}"),
                        (3, "sales", "2023-03-10", 1, 429, ""), (4, "orders", "2023-03-10", 1, 429, "")])
    log = CommitLog(spark, scratch)
    for _ in range(2):
        assert ingest.parse_landed(spark, df, "sales", log).count() == 1
        assert rows_of_spark(log.read("payload_quarantine").select("payload_id", "reason")) == [(2, "not_array"), (3, "http_status")]


def test_a_load_stopped_before_its_commit_appends_nothing_twice(spark, sf001, scratch, monkeypatch):
    landed_ = read_table(spark, sf001, "feed_payloads")
    calm, broken = CommitLog(spark, scratch + "/calm"), CommitLog(spark, scratch + "/broken")
    ingest.incremental_load(spark, landed_, calm)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(CommitLog, "_commit", stop)
    with pytest.raises(RuntimeError):
        ingest.incremental_load(spark, landed_, broken)
    monkeypatch.undo()
    assert broken.version() == 0 and broken.read("sales_feed") is None
    ingest.incremental_load(spark, landed_, broken)
    for table in schemas.FEED_TABLES.values():
        one, two = calm.read(table), broken.read(table)
        assert (one is None) == (two is None) and (one is None or one.count() == two.count())


def test_of_two_writers_at_a_time_one_is_refused(spark, scratch):
    log, other = CommitLog(spark, scratch), CommitLog(spark, scratch)
    rows = spark.range(3)
    version = log.version()
    other.append({"t": rows}, after=version)
    with pytest.raises(CommitConflict):
        log.append({"t": rows}, after=version)
    assert log.read("t").count() == 3
    with open(os.path.join(scratch, "commits", "000000000002.json"), "w") as unfinished:
        unfinished.write('{"tables": {"t"')
    assert CommitLog(spark, scratch).read("t").count() == 3 and CommitLog(spark, scratch).version() == 2


def test_merging_batches_equals_the_distinct_rows_and_reads_their_months(spark, sf001, scratch):
    history_ = read_table(spark, sf001, "sales_feed")
    early, late = history_.where("lastChangeDate < '2023-06-01'"), history_.where("lastChangeDate >= '2023-05-01'")
    odd = spark.createDataFrame([(None, "a", None), (None, None, "a"), (None, None, "a")],
                                "lastChangeDate timestamp_ntz, supplierArticle string, techSize string")
    logs = [CommitLog(spark, f"{scratch}/{k}") for k in range(2)]
    for log, batches in zip(logs, [(early, late, odd), (odd, late, early, late)]):
        added = [history.merge_batch(log, "sales_feed", b, schemas.SALES) for b in batches]
        assert sum(added) == log.read("sales_feed").count()
    wanted = rows_of_spark(history_.unionByName(history.conform(odd, schemas.SALES)).distinct())
    assert rows_of_spark(logs[0].read("sales_feed", schemas.SALES)) == wanted == rows_of_spark(logs[1].read("sales_feed", schemas.SALES))
    # Files of months that a batch doesn't touch can go missing without the merge noticing.
    folders = [base for base, _, _ in os.walk(logs[0].root) if base.endswith(f"{history.MONTH}={2021 * 12 + 5}")]
    assert folders
    for k, folder in enumerate(folders):
        os.rename(folder, f"{scratch}/away-{k}")
    assert history.merge_batch(logs[0], "sales_feed", late, schemas.SALES) == 0


@pytest.mark.parametrize("limit", [0, 1, 5, 6, 7, 8, 100])
def test_first_rows_by_counting_ranges(spark, limit):
    keys = [5, 3, 3, None, -(1 << 62), 1 << 62, 3, None]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    ordered = sorted(keys, key=lambda k: (k is None, k or 0))
    found = sorted((r.k for r in history.first_rows(rows, "k", limit, ranges=4).collect()), key=lambda k: (k is None, k or 0))
    assert found == ordered[:limit]
