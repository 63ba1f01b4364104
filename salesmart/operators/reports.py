"""Dashboard tables: the subject matrix and one subject's history beside its forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.series import subject_units_payout

# The ten subjects on the sales dashboard, in display order; the first is the anchor
# whose days the matrix shows.
DASHBOARD_SUBJECTS = [
    "Ножи кухонные",
    "Бинты эластичные",
    "Сумки",
    "Столовые приборы",
    "Маски для сна",
    "Органайзеры",
    "Корм для кошек",
    "Термокружки",
    "Бутылки спорт.",
    "Чехлы д/телефонов",
]
# The subject of the history-and-forecast dashboard.
DASHBOARD_FORECAST_SUBJECT = "Столовые приборы"


def subject_matrix(mart: DataFrame, subjects=DASHBOARD_SUBJECTS, anchor: str | None = "first") -> DataFrame:
    """Daily units of the listed subjects, long form (day, subject, units).

    Only days on which the anchor subject (by default the first listed) has at least one
    mart row are kept, even a row with 0 units; ``anchor=None`` keeps every day on which
    any listed subject has a row. A subject without rows on a kept day gets 0.
    """
    subjects = list(subjects)
    anchor_subject = subjects[0] if anchor == "first" else anchor
    units = (
        mart.where(F.col("subject").isin(subjects))
        .groupBy("day", "subject")
        .agg(F.sum("sum_sales").cast("bigint").alias("units"))
    )
    if anchor_subject is None:
        days = units.select("day").distinct()
    else:
        days = units.where(F.col("subject") == anchor_subject).select("day")
    listed = F.array(*[F.lit(s) for s in subjects])
    grid = days.select("day", F.explode(listed).alias("subject"))
    return (
        grid.join(units, ["day", "subject"], "left")
        .select("day", "subject", F.coalesce("units", F.lit(0).cast("bigint")).alias("units"))
    )


def subject_matrix_wide(matrix: DataFrame, subjects=DASHBOARD_SUBJECTS) -> DataFrame:
    """The dashboard's wide view: one column of units per listed subject."""
    return matrix.groupBy("day").pivot("subject", list(subjects)).agg(F.first("units"))


def history_forecast(mart: DataFrame, forecast: DataFrame,
                     subject: str = DASHBOARD_FORECAST_SUBJECT) -> DataFrame:
    """One subject's daily units and average payout beside its forecast and bounds; a
    day present on one side only has NULLs for the other."""
    hist = subject_units_payout(mart.where(F.col("subject") == subject)).drop("subject")
    ahead = forecast.where(F.col("subject") == subject).drop("subject")
    return hist.join(ahead, "day", "full").select(
        "day", "sum_sales", "avg_forPay", "forecast", "confint_lower", "confint_upper")


def settlement_by_report(settlement: DataFrame) -> DataFrame:
    """Totals of each weekly settlement report: lines, sold and returned units, retail
    amount, payout for goods, delivery cost and the marketplace's commission, and the
    report's first and last operation day. Exact copies of a line count once, since a
    report line (rrd_id) is delivered again on every refetch."""
    lines = settlement.distinct()
    day = F.try_to_date(F.substring("rr_dt", 1, 10), "yyyy-MM-dd")
    return lines.groupBy("realizationreport_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.coalesce(F.sum("delivery_amount"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce(F.sum("return_amount"), F.lit(0)).cast("bigint").alias("returns"),
        F.sum("retail_amount").alias("retail_amount"),
        F.sum("ppvz_for_pay").alias("for_pay"),
        F.sum("delivery_rub").alias("delivery_rub"),
        F.sum("ppvz_vw").alias("commission"),
    )


def order_cancellations(latest_orders: DataFrame) -> DataFrame:
    """Daily ordered and cancelled units per subject from the latest version of each
    order line, and the cancelled share. The mart counts cancelled orders as ordered;
    this view shows how much of that demand was cancelled."""
    q = F.col("quantity")
    ordered = F.sum(F.when(q > 0, q).otherwise(0))
    cancelled = F.sum(F.when((q > 0) & F.coalesce(F.col("isCancel"), F.lit(False)), q).otherwise(0))
    return (
        latest_orders.where(F.col("subject").isNotNull())
        .groupBy("subject", F.to_date("date").alias("day"))
        .agg(ordered.cast("bigint").alias("ordered_units"),
             cancelled.cast("bigint").alias("cancelled_units"))
        .select("subject", "day", "ordered_units", "cancelled_units",
                F.try_divide(F.col("cancelled_units").cast("double"),
                             F.col("ordered_units").cast("double")).alias("cancelled_share"))
    )
