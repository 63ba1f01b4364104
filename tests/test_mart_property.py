"""Random small feeds: the mart equals plain loops over its definition."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mart_checker import assert_same_rows, mart_rows
from salesmart.operators import mart
from salesmart.schemas import PURCHASES, SALES, STOCK

ARTICLES = ["A", "B", None]
SIZES = ["S", "0", None]
BARCODES = ["001", "002"]
SUBJECTS = ["X", "Y", None]
PRICES = [None, Decimal("10"), Decimal("25.5")]

line = st.tuples(
    st.sampled_from(ARTICLES), st.sampled_from(SIZES), st.sampled_from(BARCODES),
    st.sampled_from(SUBJECTS), st.integers(0, 3), st.integers(-2, 3), st.sampled_from(PRICES),
)


def _frame(spark, schema, rows, ts_col, qty_col, price_col):
    data = []
    for a, s, b, subj, day, q, price in rows:
        values = {f.name: None for f in schema.fields}
        ts = dt.datetime(2021, 6, 1 + day, 12, 0)
        values.update(supplierArticle=a, techSize=s, barcode=b, subject=subj, category="c",
                      brand="b", quantity=q)
        values[ts_col] = ts
        if "date" in values:
            values["date"] = ts
        values[price_col] = price
        data.append(tuple(values[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(sales=st.lists(line, max_size=12), orders=st.lists(line, max_size=6),
       stock=st.lists(line, max_size=8), sku=st.booleans())
def test_mart_equals_its_definition(spark, sales, orders, stock, sku):
    s = _frame(spark, SALES, sales, "lastChangeDate", "quantity", "totalPrice")
    p = _frame(spark, PURCHASES, orders, "lastChangeDate", "quantity", "totalPrice")
    k = _frame(spark, STOCK, stock, "lastChangeDate", "quantity", "Price")
    got = mart.daily_sales(s, p, k, "2021-01-01", "2023-12-31", join_on="sku" if sku else "article_size")
    assert_same_rows(got.collect(), mart_rows(*([r.asDict() for r in t.collect()] for t in (s, p, k)), full_key=sku))
