"""Exploration and data-quality jobs over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.operators import explore, followup, history, profile, reports
from salesmart.plans.common import HISTORY_END, tables

RAW_TABLES = ["sales_feed", "purchases", "stock", "supplies", "settlement"]

# Inspection parameters the analysts use: the kitchen-knives subject in one size, the
# hot barcode on one day, and T-shirts in XL since November 2023.
ITEM_SUBJECT, ITEM_SIZE, ITEM_KIND = "Ножи кухонные", "0", "sale"
DRILL_DAY, DRILL_BARCODE = "2023-11-25", "2040000000017"
DRILL_SUBJECT, DRILL_SIZE, DRILL_SINCE = "Футболки", "XL", "2023-11-01T00:00:00"

# Columns compared by the association report.
ASSOC_NUMERIC = ["quantity", "totalPrice", "discountPercent", "promoCodeDiscount", "spp",
                 "forPay", "finishedPrice", "priceWithDisc"]
ASSOC_CATEGORICAL = ["subject", "category", "brand", "techSize", "warehouseName",
                     "countryName", "regionName"]


def _sales(spark, folder) -> DataFrame:
    return tables(spark, folder, "sales_feed")[0]


def sale_type_classification(spark: SparkSession, folder: str) -> DataFrame:
    return explore.sale_types(_sales(spark, folder))


def barcode_day_saletype_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explore.barcode_day_saletype_summary(_sales(spark, folder))


def item_units_prices_by_day(spark: SparkSession, folder: str, subject=ITEM_SUBJECT,
                             tech_size=ITEM_SIZE, kind=ITEM_KIND) -> DataFrame:
    summary = explore.barcode_day_saletype_summary(_sales(spark, folder))
    return explore.item_units_prices(summary, subject, tech_size, kind)


def raw_sales_drilldown(spark: SparkSession, folder: str, day=DRILL_DAY,
                        barcode=DRILL_BARCODE) -> DataFrame:
    return explore.lines_on_day(_sales(spark, folder), day, barcode)


def subject_size_drilldown(spark: SparkSession, folder: str, subject=DRILL_SUBJECT,
                           tech_size=DRILL_SIZE, since=DRILL_SINCE) -> DataFrame:
    return explore.lines_of_subject_size(_sales(spark, folder), subject, tech_size, since)


def barcode_subject_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return explore.inconsistent_keys(_sales(spark, folder), "barcode", "subject")


def distinct_subjects_and_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return explore.distinct_counts(_sales(spark, folder))


def sample_subject_size_pair(spark: SparkSession, folder: str, n: int = 1, seed: int = 42) -> DataFrame:
    return explore.sample_pairs(_sales(spark, folder), n, seed)


def raw_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return explore.table_shapes(dict(zip(RAW_TABLES, tables(spark, folder, *RAW_TABLES))))


def duplicate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.duplicate_counts(dict(zip(RAW_TABLES, tables(spark, folder, *RAW_TABLES))))


def revised_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return explore.revised_lines(_sales(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_profile(_sales(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_column_profile(_sales(spark, folder))


def column_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_values(_sales(spark, folder))


def column_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histograms(_sales(spark, folder))


def column_associations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.associations(_sales(spark, folder), ASSOC_NUMERIC, ASSOC_CATEGORICAL)


def settlement_by_report(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per weekly settlement report."""
    return reports.settlement_by_report(tables(spark, folder, "settlement")[0])


def order_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ordered and cancelled units per subject, latest version of each line."""
    orders = tables(spark, folder, "purchases")[0]
    latest = history.latest_versions(orders, "odid", schemas.PURCHASES, drop_null_key=True)
    return reports.order_cancellations(latest)


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per subject and month: cancelled, sold, returned or open."""
    return followup.order_outcomes(*tables(spark, folder, "purchases", "sales_feed"))


def settlement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Promised against settled payout per order line."""
    return followup.settlement_reconciliation(*tables(spark, folder, "sales_feed", "settlement"))


def stock_out_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days without stock per barcode, up to the end of the kept history."""
    return followup.stock_out_days(tables(spark, folder, "stock")[0], HISTORY_END)
