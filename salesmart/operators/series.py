"""Daily series derived from the mart: units per subject, the gap-free training panel,
its date bounds and observation counts.

The panel is the forecasting input: one row per series and day over one date range
shared by every series, zeros on days without mart rows. It is built without a cross
join: the two range bounds are scalars, and each series row expands its own days with
``sequence``, so the panel is generated in parallel, one partition per slice of series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import cut_lineage


def subject_units(mart: DataFrame, keys=("subject",)) -> DataFrame:
    """Daily units sold per series key (returns not netted). NULL keys form a group."""
    return mart.groupBy(*keys, "day").agg(F.sum("sum_sales").cast("bigint").alias("sum_sales"))


def subject_units_payout(mart: DataFrame) -> DataFrame:
    """Daily units and average payout per subject; the payout is the plain mean of the
    per-row ``avg_forPay`` values (unweighted), NULL when all are NULL."""
    return (
        mart.where(F.col("subject").isNotNull())
        .groupBy("subject", "day")
        .agg(F.sum("sum_sales").cast("bigint").alias("sum_sales"),
             F.avg("avg_forPay").alias("avg_forPay"))
    )


def keep_subjects(df: DataFrame, subjects=None, column: str = "subject") -> DataFrame:
    """Keep one subject or a list of them (exact text); ``None`` keeps all."""
    if subjects is None:
        return df
    if isinstance(subjects, str):
        subjects = [subjects]
    return df.where(F.col(column).isin(list(subjects)))


def date_bounds(df: DataFrame, day: str = "day") -> tuple[dt.date | None, dt.date | None]:
    """First and last day of a table, as two scalars."""
    row = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    return row["lo"], row["hi"]


def training_panel(mart: DataFrame, subjects=None, keys=("subject",)) -> DataFrame:
    """Gap-free daily units per series over the range shared by all kept series.

    Series with a NULL key are left out. The range is taken after the subject filter,
    from the first to the last day on which any kept series has a mart row, so a
    series that starts late has leading zeros.
    """
    keys = list(keys)
    rows = mart
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    rows = keep_subjects(rows, subjects)
    units = rows.groupBy(*keys, "day").agg(F.sum("sum_sales").cast("double").alias("sum_sales"))
    # The range bounds are two scalars; materialize the (small) units table first so
    # the mart behind it runs once, not once for the bounds and again for the panel.
    units = cut_lineage(units)
    lo, hi = date_bounds(units)
    spark = mart.sparkSession
    schema = ", ".join(f"{k} string" for k in keys) + ", day date, sum_sales double"
    if lo is None:
        return spark.createDataFrame([], schema)
    days = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day")))
    grid = units.select(*keys).distinct().select(*keys, days.alias("day"))
    return (
        grid.join(units, [*keys, "day"], "left")
        .select(*keys, "day", F.coalesce("sum_sales", F.lit(0.0)).alias("sum_sales"))
    )


def training_bounds(panel: DataFrame) -> DataFrame:
    """One row: first and last training day and the span in days."""
    return panel.agg(F.min("day").alias("min_train_date"), F.max("day").alias("max_train_date")) \
        .select("min_train_date", "max_train_date",
                F.datediff("max_train_date", "min_train_date").cast("int").alias("span_days"))


def observation_counts(panel: DataFrame, keys=("subject",)) -> DataFrame:
    """Observations (days) per series; NULL keys are left out."""
    rows = panel
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.count("day").alias("n_obs"))


def forward_fill(df: DataFrame, column: str, partition_by, order_by: str = "day") -> DataFrame:
    """Replace NULLs in ``column`` by the last non-NULL value before them in each
    partition."""
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    w = (Window.partitionBy(*parts).orderBy(order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(column, F.last(column, ignorenulls=True).over(w))
