import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import mart_checker
from mart_checker import KEY, assert_same_rows, mart_rows
from salesmart.operators import mart
from salesmart.schemas import PURCHASES, SALES, STOCK
from salesmart.sources.tables import read_table


def feeds(spark, folder):
    return [read_table(spark, folder, n) for n in ("sales_feed", "purchases", "stock")]


def collected(*tables):
    return [[r.asDict() for r in t.collect()] for t in tables]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("options, checked", [
    ({}, {}),
    ({"join_on": "sku"}, {"full_key": True}),
    ({"keep_order_only_days": True}, {"keep_orders": True}),
])
def test_mart_equals_plain_loops(spark, scale, options, checked):
    tables = feeds(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    got = mart.daily_sales(*tables, "2021-01-01", "2023-12-31", **options)
    assert_same_rows(got.collect(), mart_rows(*collected(*tables), **checked))


def test_mart_supplies_from_deliveries(spark, sf001):
    tables, supplies = feeds(spark, sf001), read_table(spark, sf001, "supplies")
    got = mart.daily_sales(*tables, "2021-01-01", "2023-12-31", supplies=supplies)
    assert_same_rows(got.collect(), mart_rows(*collected(*tables), supplies=collected(supplies)[0]))


@pytest.mark.parametrize("job, table, key, time, measures", [
    (mart.daily_sales_returns, 0, KEY, "date", mart_checker.sales_measures),
    (mart.daily_orders, 1, KEY, "date", mart_checker.order_measures),
    (mart.daily_stock, 2, KEY[:3], "lastChangeDate",
     lambda rows: mart_checker.stock_measures(rows) | mart_checker.delivery_measures(rows)),
])
def test_aggregates_equal_plain_loops(spark, sf001, job, table, key, time, measures):
    feed = feeds(spark, sf001)[table]
    got = job(feed)
    want = [dict(zip(key, values)) | {"day": day} | found
            for (values, day), found in mart_checker.by_day(collected(feed)[0], key, time, measures).items()]
    assert_same_rows(got.collect(), [[row[c] for c in got.columns] for row in want])


def test_universe_holds_each_key_once(spark, sf001):
    tables = feeds(spark, sf001)
    got = mart.sku_universe(*tables)
    want = {tuple(r[c] for c in got.columns) for rows in collected(*tables) for r in rows}
    assert_same_rows(got.collect(), want)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def test_golden_mart(spark):
    """Hand-made lines: a per-line average, a return-only day, NULL price, fan-out
    through two barcodes of one article and size, and a NULL size."""
    d = lambda day: dt.datetime.fromisoformat(day)
    common = dict(category="C", brand="B")
    sales_rows = [
        ("A1", "M", "001", "Cutlery", "2021-03-01", 1, 100),
        ("A1", "M", "001", "Cutlery", "2021-03-01", 3, 200),
        ("A1", "M", "001", "Cutlery", "2021-03-01", -1, -100),
        ("A1", "M", "001", "Cutlery", "2021-03-02", -2, -150),
        ("A1", "M", "001", "Cutlery", "2020-12-31", 1, 100),
        ("A2", "0", "002", "Bandage", "2021-03-01", 1, None),
        ("A2", "0", "002", "Bandage", "2021-03-01", 1, 50),
        ("A3", "L", "003", "Bags", "2021-03-03", 1, 10),
        ("A3", "L", "004", "Bags", "2021-03-03", 2, 10),
        ("A4", None, "005", "Bags", "2021-03-01", 5, 10),
    ]
    sales = spark.createDataFrame([
        _row(SALES, supplierArticle=a, techSize=sz, barcode=b, subject=sub, date=d(day),
             lastChangeDate=d(day), quantity=q,
             totalPrice=None if pr is None else Decimal(pr), **common)
        for a, sz, b, sub, day, q, pr in sales_rows], SALES)
    purchases = spark.createDataFrame([
        _row(PURCHASES, supplierArticle="A1", techSize="M", barcode="001", subject="Cutlery",
             date=d(day), lastChangeDate=d(day), quantity=q, totalPrice=Decimal(100),
             isCancel=True, **common)
        for day, q in [("2021-03-01", 2), ("2021-03-04", 7)]], PURCHASES)
    stock = spark.createDataFrame([
        _row(STOCK, supplierArticle="A2", techSize="0", barcode="002", subject="Bandage",
             lastChangeDate=d(day), quantity=q, Price=Decimal(pr), warehouseName=w, **common)
        for day, q, pr, w in [("2021-03-05", 4, 100, "W1"), ("2021-03-05", 6, 200, "W2"),
                              ("2021-03-06", 0, 100, "W1")]], STOCK)
    got = mart.daily_sales(sales, purchases, stock, "2021-01-01", "2021-03-07")
    rows = sorted(
        (r.barcode, str(r.day), r.avg_totalPrice, r.sum_sales, r.sum_returned, r.sum_q_purchased,
         r.sum_q_supplies, float(r.sum_q_totalPrice), float(r.sum_q_totalPrice_returned),
         r.sum_quantity_storage, r.avg_Price_storage)
        for r in got.collect())
    assert rows == sorted([
        ("001", "2021-03-01", 150.0, 4, 1, 2, None, 700.0, 100.0, 0, 0.0),
        ("001", "2021-03-02", None, 0, 2, 0, None, 0.0, 300.0, 0, 0.0),
        ("002", "2021-03-01", 25.0, 2, 0, 0, None, 50.0, 0.0, 0, 0.0),
        ("002", "2021-03-05", None, 0, 0, 0, 10, 0.0, 0.0, 10, 150.0),
        ("003", "2021-03-03", 10.0, 1, 0, 0, None, 10.0, 0.0, 0, 0.0),
        ("003", "2021-03-03", 10.0, 2, 0, 0, None, 20.0, 0.0, 0, 0.0),
        ("004", "2021-03-03", 10.0, 1, 0, 0, None, 10.0, 0.0, 0, 0.0),
        ("004", "2021-03-03", 10.0, 2, 0, 0, None, 20.0, 0.0, 0, 0.0),
    ])


def test_calendar_edges(spark, sf001):
    keys = mart.sku_universe(*feeds(spark, sf001))
    n = keys.count()
    assert mart.sku_calendar(keys, "2021-05-05", "2021-05-05").count() == n
    assert mart.sku_calendar(keys, "2021-05-06", "2021-05-05").count() == 0


def test_mart_has_no_python_or_cartesian(spark, sf001):
    s, p, k = feeds(spark, sf001)
    plan = mart.daily_sales(s, p, k, "2021-01-01", "2023-12-31")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    assert "Python" not in plan


def test_mart_ignores_partitioning(spark, sf001):
    from oracle import rows_of_spark

    s, p, k = feeds(spark, sf001)
    base = rows_of_spark(mart.daily_sales(s, p, k, "2021-01-01", "2023-12-31"))
    shuffled = mart.daily_sales(s.repartition(7), p.repartition(3), k.repartition(5),
                                "2021-01-01", "2023-12-31", materialize=False)
    assert rows_of_spark(shuffled) == base


def test_unique_keys_keep_units(spark):
    """With one key per article and size, the mart's units equal the raw units."""
    import datetime as dt
    from decimal import Decimal

    rows = [("A", "S", "1", "Subj", dt.datetime(2021, 5, d), q, Decimal("10")) for d, q in
            [(1, 2), (1, 3), (2, -1), (3, 4)]]
    sales = spark.createDataFrame(
        [_row(SALES, supplierArticle=a, techSize=t, barcode=b, subject=su, date=ts, lastChangeDate=ts,
              quantity=q, totalPrice=pr) for a, t, b, su, ts, q, pr in rows], SALES)
    empty_p = spark.createDataFrame([], PURCHASES)
    empty_k = spark.createDataFrame([], STOCK)
    m = mart.daily_sales(sales, empty_p, empty_k, "2021-01-01", "2021-12-31")
    got = m.agg(F.sum("sum_sales"), F.sum("sum_returned")).first()
    assert tuple(got) == (9, 1)


def test_filters_reach_the_scans(spark, sf001):
    from salesmart.plans import explore

    s, p, k = feeds(spark, sf001)
    plan = mart.daily_sales(s, p, k, "2021-01-01", "2023-12-31", materialize=False) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2021-01-01T00:00)" in plan
    assert "LessThan(date,2024-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(lastChangeDate,2021-01-01T00:00)" in plan
    # each raw feed is read for its aggregate and once for the key universe
    assert plan.count("sales_feed.parquet") == 2
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        drill = explore.raw_sales_drilldown(spark, sf001)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "EqualTo(barcode,2040000000017)" in drill


def test_mart_moves_lines_and_not_their_sums(spark, sf001):
    """Each aggregate is made where its lines are: no sums are shuffled or written to a checkpoint on the way."""
    plan = mart.daily_sales(*feeds(spark, sf001), "2021-01-01", "2023-12-31")._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 3
    assert "ExistingRDD" not in plan
    lines = plan.splitlines()
    for n, line in enumerate(lines):
        if "functions=[partial_sum" in line:  # the plan lists a step before the one it reads from
            assert "HashAggregate" in lines[n - 1]


def test_every_stock_row_of_a_day_meets_every_supply(spark):
    rows = [_row(STOCK, supplierArticle="A", techSize="S", barcode=b, lastChangeDate=dt.datetime(2021, 5, 1), quantity=q,
                 quantityFull=f) for b, q, f in (("1", 5, 1), ("2", None, 2), ("3", 7, 3))]
    got = mart.daily_sales(spark.createDataFrame([], SALES), spark.createDataFrame([], PURCHASES),
                           spark.createDataFrame(rows, STOCK), "2021-01-01", "2021-12-31")
    pairs = [(r.barcode, r.sum_quantityFull_storage, r.sum_q_supplies) for r in got.collect()]
    assert len(pairs) == 27 and set(pairs) == {(b, f, q) for b in "123" for f in (1, 2, 3) for q in (5, None, 7)}
