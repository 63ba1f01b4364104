"""The daily sales mart: one row per SKU key and active day.

Building blocks
---------------
* :func:`daily_sales_returns` - sales and returns per SKU key and day, split by sign.
* :func:`daily_orders` - ordered units per SKU key and day.
* :func:`daily_stock` - stock summed over warehouses and versions per article, size,
  barcode and day, plus the units the mart reads as supplies.
* :func:`sku_universe` - every SKU key seen in sales, orders or stock.
* :func:`sku_calendar` - every key with every day of a range.
* :func:`daily_sales` - the mart itself.

How the mart is planned
-----------------------
The mart's rule is: take every key and every day of the range, attach the day's
aggregates whose article, size and day match, and keep rows where a sales, supply or
stock measure is non-zero. A day without any sales or stock aggregate can never
survive, and on the remaining days the left joins from the calendar produce, per key
and day, the product of the matching rows of each aggregate (one NULL row where an
aggregate has none). That product is a full outer join of the aggregates on
(article, size, day), joined to the key universe on (article, size). So the plan never
builds the dense key x day calendar (millions of rows that are almost all filtered
out): it aggregates each feed once, full-outer-joins the small daily aggregates, and
joins the universe last. Results are identical row for row, with the same
multiplicities; the tests compare against the dense form written in SQL.

Aggregation happens before any join, so a barcode holding a large share of the rows
reaches the joins as one row per day. Its lines are spread over tasks by their day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import day_of, plus_only
from salesmart.schemas import DAILY_SALES_COLUMNS, SKU_KEY, STOCK_KEY

ARTICLE_SIZE = ["supplierArticle", "techSize"]

# The four price columns of a sales line, as named in the mart (pricewithdisc is the
# feed's priceWithDisc).
PRICE_MEASURES = [
    ("totalPrice", "totalPrice"),
    ("pricewithdisc", "priceWithDisc"),
    ("forPay", "forPay"),
    ("finishedPrice", "finishedPrice"),
]

STOCK_MEASURES = [
    "quantity", "isSupply", "isRealization", "quantityFull", "quantityNotInOrders",
    "inWayToClient", "inWayFromClient", "daysOnSite",
]

SALES_MEASURES = (
    [f"avg_{n}" for n, _ in PRICE_MEASURES]
    + ["sum_sales", "sum_returned"]
    + [f"sum_q_{n}" for n, _ in PRICE_MEASURES]
    + [f"sum_q_{n}_returned" for n, _ in PRICE_MEASURES]
)
STORAGE_MEASURES = [f"sum_{m}_storage" for m in STOCK_MEASURES] + [
    "avg_Price_storage", "avg_Discount_storage",
]

# Measures whose non-zero value keeps a mart row. sum_q_purchased is deliberately not
# among them: a day with only orders is dropped unless asked for.
ACTIVITY_MEASURES = (
    ["sum_sales", "sum_returned", "sum_q_supplies"]
    + [f"sum_q_{n}" for n, _ in PRICE_MEASURES]
    + [f"sum_q_{n}_returned" for n, _ in PRICE_MEASURES]
    + [f"sum_{m}_storage" for m in STOCK_MEASURES]
)
# Measures that become 0 when no aggregate row matched. Price averages and
# sum_q_supplies stay NULL.
ZERO_FILLED = (
    ["sum_sales", "sum_returned", "sum_q_purchased"]
    + [f"sum_q_{n}" for n, _ in PRICE_MEASURES]
    + [f"sum_q_{n}_returned" for n, _ in PRICE_MEASURES]
    + STORAGE_MEASURES
)


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d)[:10])


def _in_range(ts_col: str, start, end) -> Column:
    """``to_date(ts) between start and end`` written as a range on the raw timestamp,
    so Parquet can skip row groups on it."""
    lo = dt.datetime.combine(_as_date(start), dt.time())
    hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
    c = F.col(ts_col)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def _ratio(num: Column, den: Column) -> Column:
    """Sum divided by count as double; NULL when the count is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _exact_amount_sum(cond: Column, q: Column | None, money: Column) -> Column:
    """Sum of ``q * money`` (or of ``money`` when ``q`` is None) over lines where
    ``cond`` holds, with 0 for the other lines, as an exact decimal(38,4). NULL terms are skipped
    and a sum of only NULL terms is NULL."""
    term = money if q is None else q.cast("decimal(19,0)") * money
    return F.sum(F.when(cond, term).otherwise(F.lit(0).cast("decimal(18,4)"))).cast("decimal(38,4)")


def daily_sales_returns(sales: DataFrame) -> DataFrame:
    """Sales and returns per SKU key and calendar day of ``date``.

    Lines with quantity > 0 are plus-lines and lines with quantity < 0 minus-lines. Each
    sum has one term per line (the value on qualifying lines, 0 on others); averages
    are per line, and a NULL price still counts in the divisor.
    """
    q = F.col("quantity")
    plus, minus = q > 0, q < 0
    n_plus = F.sum(plus_only(plus, F.lit(1)))
    aggs = []
    for name, src in PRICE_MEASURES:
        aggs.append(_ratio(_exact_amount_sum(plus, None, F.col(src)), n_plus).alias(f"avg_{name}"))
    aggs.append(F.sum(plus_only(plus, q)).alias("sum_sales"))
    aggs.append(F.abs(F.sum(plus_only(minus, q))).alias("sum_returned"))
    for name, src in PRICE_MEASURES:
        aggs.append(_exact_amount_sum(plus, q, F.col(src)).alias(f"sum_q_{name}"))
    for name, src in PRICE_MEASURES:
        aggs.append(F.abs(_exact_amount_sum(minus, q, F.col(src))).alias(f"sum_q_{name}_returned"))
    return (
        sales.withColumn("day", day_of("date"))
        .groupBy(*SKU_KEY, "day")
        .agg(*aggs)
    )


def daily_orders(purchases: DataFrame) -> DataFrame:
    """Ordered units per SKU key and day, cancelled lines included (they are stored but
    not tested), and the mean of positive order prices."""
    q, price = F.col("quantity"), F.col("totalPrice")
    return (
        purchases.withColumn("day", day_of("date"))
        .groupBy(*SKU_KEY, "day")
        .agg(
            F.sum(plus_only(q > 0, q)).alias("sum_q_purchased"),
            _ratio(_exact_amount_sum(price > 0, None, price), F.sum(plus_only(price > 0, F.lit(1))))
            .alias("avg_totalPrice_purchased"),
        )
    )


def daily_stock(stock: DataFrame) -> DataFrame:
    """Stock per article, size, barcode and day of ``lastChangeDate``, summed over every
    warehouse and version of the day. Flags count 1 for true. ``sum_q_supplies`` is the
    summed quantity: the mart reads delivered units from stock. Nothing carries forward
    to days without stock rows."""
    aggs = []
    for m in STOCK_MEASURES:
        c = F.col(m)
        if m in ("isSupply", "isRealization"):
            c = c.cast("int")
        aggs.append(F.sum(c).cast("bigint").alias(f"sum_{m}_storage"))
    for m in ("Price", "Discount"):
        aggs.append(_ratio(_exact_amount_sum(F.lit(True), None, F.col(m)), F.count(F.col(m)))
                    .alias(f"avg_{m}_storage"))
    aggs.append(F.sum("quantity").alias("sum_q_supplies"))
    return (
        stock.withColumn("day", day_of("lastChangeDate"))
        .groupBy(*STOCK_KEY, "day")
        .agg(*aggs)
    )


def daily_deliveries(supplies: DataFrame) -> DataFrame:
    """Delivered units per article, size, barcode and day of ``lastChangeDate`` from the
    deliveries table, every copy and version included."""
    return (
        supplies.withColumn("day", day_of("lastChangeDate"))
        .groupBy(*STOCK_KEY, "day")
        .agg(F.sum("quantity").alias("sum_q_supplies"))
    )


def sku_universe(sales: DataFrame, purchases: DataFrame, stock: DataFrame) -> DataFrame:
    """Distinct SKU keys over sales, orders and stock (not deliveries). NULL is a value;
    text compares exactly."""
    # One distinct over the union: the partial (map-side) distinct folds each table's
    # repeated keys before the single shuffle.
    return (
        sales.select(*SKU_KEY)
        .unionByName(purchases.select(*SKU_KEY))
        .unionByName(stock.select(*SKU_KEY))
        .distinct()
    )


def sku_calendar(keys: DataFrame, start, end) -> DataFrame:
    """Every key with every day from ``start`` to ``end``, both included. ``start`` after
    ``end`` gives no rows (``sequence`` would count down)."""
    s, e = _as_date(start), _as_date(end)
    if s > e:
        return keys.select(*SKU_KEY, F.lit(None).cast("date").alias("day")).limit(0)
    days = F.sequence(F.lit(s), F.lit(e), F.expr("interval 1 day"))
    return keys.select(*SKU_KEY, F.explode(days).alias("day"))


def _by_article_day(feed: DataFrame, ts_col: str) -> DataFrame:
    """Lines with an article and size, those of one article, size and day together.

    A line is much narrower than the sums made of it, and most keys have one line a day. So lines are moved, once, and
    their sums and the joins on article, size and day follow where they are."""
    known = F.col("supplierArticle").isNotNull() & F.col("techSize").isNotNull()
    return feed.where(known).repartition(*ARTICLE_SIZE, day_of(ts_col))


def _article_size_product(universe, a1, a2, a3, a4, keep_order_only_days):
    """Every universe key paired with every combination of its (article, size, day)
    aggregate rows, on days where a sales or stock aggregate exists.

    Left joins from a calendar of active days give, per key and day, the product of the
    matching rows of each aggregate, with one NULL row for an aggregate that has none.
    That is exactly a full outer join of the aggregates on (article, size, day), so each
    aggregate is read once, and the universe is joined last on (article, size).
    """
    keys = [*ARTICLE_SIZE, "day"]
    sales = a1.select(*keys, *SALES_MEASURES)
    orders = a2.select(*keys, "sum_q_purchased")
    if a4 is None:
        # Stock is attached twice, once for its measures and once for the supplied
        # units, so each day pairs every matching stock row with every other.
        supplied = F.collect_list(F.struct("sum_q_supplies")).over(Window.partitionBy(*keys))
        pairs = a3.select(*keys, *STORAGE_MEASURES, supplied.alias("supplied"))
        facts = [pairs.select(*keys, *STORAGE_MEASURES, F.explode("supplied").alias("s"))
                 .select(*keys, *STORAGE_MEASURES, "s.sum_q_supplies")]
    else:
        facts = [a3.select(*keys, *STORAGE_MEASURES), a4.select(*keys, "sum_q_supplies")]
    active = sales
    for f in facts:
        active = active.join(f, keys, "full")
    active = active.join(orders, keys, "full" if keep_order_only_days else "left")
    return universe.join(active, ARTICLE_SIZE, "inner")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key column
    (for a full join, the value of whichever side is present)."""
    tagged = right.select(*[F.col(k).alias(f"_j_{k}") for k in keys],
                          *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_j_{k}")) for k in keys])
    joined = left.join(tagged, cond, how)
    if how == "full":
        joined = joined.withColumns({k: F.coalesce(F.col(k), F.col(f"_j_{k}")) for k in keys})
    return joined.drop(*[f"_j_{k}" for k in keys])


def _full_key_product(universe, a1, a2, a3, a4, keep_order_only_days):
    """Universe keys on days with activity, each aggregate attached on its own full key
    (NULL equal to NULL); every key and day has at most one row.

    Sales and order keys are universe keys already, so only stock, keyed by article,
    size and barcode, is expanded to the universe keys it belongs to. A full outer join
    of sales with that expanded stock then yields every active key and day once, and
    each aggregate is read once.
    """
    keys = [*SKU_KEY, "day"]
    stock_cols = [*STORAGE_MEASURES] + (["sum_q_supplies"] if a4 is None else [])
    stock = _null_safe_join(universe, a3.select(*STOCK_KEY, "day", *stock_cols), STOCK_KEY, "inner")
    active = _null_safe_join(a1.select(*keys, *SALES_MEASURES), stock.select(*keys, *stock_cols),
                             keys, "full")
    if a4 is not None:
        delivered = _null_safe_join(universe, a4.select(*STOCK_KEY, "day", "sum_q_supplies"),
                                    STOCK_KEY, "inner")
        active = _null_safe_join(active, delivered.select(*keys, "sum_q_supplies"), keys, "full")
    orders = a2.select(*keys, "sum_q_purchased")
    return _null_safe_join(active, orders, keys, "full" if keep_order_only_days else "left")


def daily_sales(
    sales: DataFrame,
    purchases: DataFrame,
    stock: DataFrame,
    start="2021-01-01",
    end=None,
    *,
    join_on: str = "article_size",
    keep_order_only_days: bool = False,
    supplies: DataFrame | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Build ``daily_sales`` (33 columns) for the days ``start``..``end``.

    ``join_on="article_size"`` (default) attaches each aggregate by article, size and
    day only, as the mart has always done: a key whose article and size have several
    aggregate rows on a day gets one output row per combination, and a NULL article or
    size never matches. ``join_on="sku"`` attaches sales and orders on the full six-column
    key and stock on article, size and barcode, NULL equal to NULL, so each key and day
    has at most one row.

    ``keep_order_only_days`` also keeps rows whose only activity is ordered units.
    ``supplies`` takes ``sum_q_supplies`` from the deliveries table instead of stock.
    ``end`` defaults to today. The result is one lazy plan whatever
    ``materialize`` says; it stays for callers that pass it.
    """
    if join_on not in ("article_size", "sku"):
        raise ValueError("join_on must be 'article_size' or 'sku'")
    end = end if end is not None else dt.date.today()
    if _as_date(start) > _as_date(end):
        return _empty_mart(sales)

    universe = sku_universe(sales, purchases, stock)

    sku = join_on == "sku"

    def lines(feed: DataFrame, ts_col: str) -> DataFrame:
        inside = feed.where(_in_range(ts_col, start, end))
        return inside if sku else _by_article_day(inside, ts_col)

    a1 = daily_sales_returns(lines(sales, "date"))
    a2 = daily_orders(lines(purchases, "date"))
    a3 = daily_stock(lines(stock, "lastChangeDate"))
    a4 = None if supplies is None else daily_deliveries(lines(supplies, "lastChangeDate"))
    product = _full_key_product if sku else _article_size_product
    mart = product(universe, a1, a2, a3, a4, keep_order_only_days)

    measures = list(ACTIVITY_MEASURES)
    if keep_order_only_days:
        measures.append("sum_q_purchased")
    active_row = reduce(lambda a, b: a | b, [F.coalesce(F.col(m) != 0, F.lit(False)) for m in measures])
    mart = mart.where(active_row)
    filled = {m: F.coalesce(F.col(m), F.lit(0).cast(mart.schema[m].dataType)) for m in ZERO_FILLED}
    mart = mart.withColumns(filled)
    return mart.select(*DAILY_SALES_COLUMNS)


def _empty_mart(sales: DataFrame) -> DataFrame:
    spark = sales.sparkSession
    return spark.createDataFrame([], DAILY_SALES_SCHEMA)


DAILY_SALES_SCHEMA = (
    "supplierArticle string, techSize string, subject string, category string, brand string, "
    "barcode string, day date, avg_totalPrice double, avg_pricewithdisc double, "
    "avg_forPay double, avg_finishedPrice double, sum_sales bigint, sum_returned bigint, "
    "sum_q_purchased bigint, sum_q_supplies bigint, sum_q_totalPrice decimal(38,4), "
    "sum_q_pricewithdisc decimal(38,4), sum_q_forPay decimal(38,4), "
    "sum_q_finishedPrice decimal(38,4), sum_q_totalPrice_returned decimal(38,4), "
    "sum_q_pricewithdisc_returned decimal(38,4), sum_q_forPay_returned decimal(38,4), "
    "sum_q_finishedPrice_returned decimal(38,4), sum_quantity_storage bigint, "
    "sum_isSupply_storage bigint, sum_isRealization_storage bigint, "
    "sum_quantityFull_storage bigint, sum_quantityNotInOrders_storage bigint, "
    "sum_inWayToClient_storage bigint, sum_inWayFromClient_storage bigint, "
    "sum_daysOnSite_storage bigint, avg_Price_storage double, avg_Discount_storage double"
)
