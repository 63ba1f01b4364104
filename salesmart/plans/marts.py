"""Jobs that build the daily mart and its parts from a folder of feed tables.

Each job takes ``(spark, folder)`` and returns a DataFrame; the mart jobs also publish
``daily_sales`` as a new complete snapshot and return the published rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import mart
from salesmart.plans.common import HISTORY_END, HISTORY_START, tables, warehouse


def _feeds(spark, folder):
    return tables(spark, folder, "sales_feed", "purchases", "stock")


def sku_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct SKU key in sales, orders and stock history."""
    return mart.sku_universe(*_feeds(spark, folder))


def sku_calendar(spark: SparkSession, folder: str, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Every SKU key with every day of the range."""
    cal = mart.sku_calendar(mart.sku_universe(*_feeds(spark, folder)), start, end)
    return cal.select(*mart.SKU_KEY, "day")


def daily_sales_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and returns per SKU key and day over all of sales history."""
    (sales,) = tables(spark, folder, "sales_feed")
    return mart.daily_sales_returns(sales)


def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered units per SKU key and day over all of order history."""
    (purchases,) = tables(spark, folder, "purchases")
    return mart.daily_orders(purchases)


def daily_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per article, size, barcode and day over all of stock history."""
    (stock,) = tables(spark, folder, "stock")
    return mart.daily_stock(stock)


def build_daily_sales(spark: SparkSession, folder: str, start=HISTORY_START, end=HISTORY_END,
                      **options) -> DataFrame:
    """The mart as a lazy plan (not published)."""
    sales, purchases, stock = _feeds(spark, folder)
    if options.pop("supplies_from_deliveries", False):
        (options["supplies"],) = tables(spark, folder, "supplies")
    return mart.daily_sales(sales, purchases, stock, start, end, **options)


def publish_daily_sales(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """Replace ``daily_sales`` with ``df`` as a new complete snapshot; return its rows."""
    store = warehouse(spark, folder)
    path = store.publish("daily_sales", df)
    return spark.read.parquet(path)


def daily_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """daily_sales with the project's rules, published."""
    return publish_daily_sales(spark, folder, build_daily_sales(spark, folder))


def mart_sku_join(spark: SparkSession, folder: str) -> DataFrame:
    """daily_sales with each aggregate attached on its full key, published."""
    return publish_daily_sales(spark, folder, build_daily_sales(spark, folder, join_on="sku"))


def mart_keep_order_days(spark: SparkSession, folder: str) -> DataFrame:
    """daily_sales that also keeps order-only days, published."""
    return publish_daily_sales(
        spark, folder, build_daily_sales(spark, folder, keep_order_only_days=True))


def mart_supplies_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """daily_sales with delivered units from the deliveries table, published."""
    return publish_daily_sales(
        spark, folder, build_daily_sales(spark, folder, supplies_from_deliveries=True))


def subject_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units sold per subject (returns not netted); NULL subject is a group."""
    m = build_daily_sales(spark, folder)
    return m.groupBy("subject", "day").agg(F.sum("sum_sales").cast("bigint").alias("sum_sales"))


def subject_daily_units_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units and the unweighted mean of per-row payouts per subject."""
    from salesmart.operators.series import subject_units_payout

    return subject_units_payout(build_daily_sales(spark, folder))
