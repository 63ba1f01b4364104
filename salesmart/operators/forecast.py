"""Seasonal ARIMA model sets, forecasts and their dashboard shapes, on Spark.

A *model set* is a table with one row per series: orders ``p, d, q, sp, sd, sq, m``
(seasonal orders are ``sp, sd, sq`` because Spark column names ignore case), training
bounds, residual variance and the values a forecast needs, saved under the date it was
computed (``calcdate``). Forecasts are computed from that table alone.

The pinned order (0,1,0)(0,1,0) with period m has closed forms, so it runs entirely as
built-in expressions: window lags give the twice-differenced series and its variance,
and for step h with k = ceil(h/m) the forecast is y[T+h-mk] + k(y[T] - y[T-m]) with
psi-weights psi_j = floor(j/m) + 1. Searched orders are fitted by
:mod:`salesmart.operators.order_search`.
"""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import clip_at_zero

MODEL_COLUMNS = [
    "p", "d", "q", "sp", "sd", "sq", "m", "n_obs", "min_train_date", "max_train_date",
    "sigma2", "y_tail", "status", "calcdate",
]


def z_value(level: float = 0.95) -> float:
    """Two-sided normal quantile for a confidence level (1.959964 for 95%)."""
    return NormalDist().inv_cdf(0.5 + level / 2.0)


def _series_window(keys):
    return Window.partitionBy(*keys).orderBy("day")


def seasonal_difference(panel: DataFrame, keys=("subject",), m: int = 12,
                        value: str = "sum_sales") -> DataFrame:
    """Add ``t`` (1-based day index), ``n_obs`` and ``z``, the series differenced once
    and once seasonally: z[t] = y[t] - y[t-1] - y[t-m] + y[t-m-1], NULL for t <= m+1."""
    keys = list(keys)
    w = _series_window(keys)
    y = F.col(value)
    return panel.select(
        *keys, "day", y.cast("double").alias("y"),
        F.row_number().over(w).alias("t"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n_obs"),
        (y - F.lag(y, 1).over(w) - F.lag(y, m).over(w) + F.lag(y, m + 1).over(w))
        .cast("double").alias("z"),
    )


def fixed_order_models(panel: DataFrame, calcdate, keys=("subject",), m: int = 12,
                       value: str = "sum_sales") -> DataFrame:
    """Fit (0,1,0)(0,1,0) with period ``m`` to every series of a gap-free panel.

    sigma2 is the mean square of the twice-differenced series; ``y_tail`` holds the last
    m+1 values in day order, all a forecast needs. A series with fewer than m+2 days
    gets status 'failed' (sigma2 and y_tail NULL) without stopping the others.
    """
    keys = list(keys)
    diffed = seasonal_difference(panel, keys, m, value)
    tail = F.when(F.col("t") > F.col("n_obs") - (m + 1), F.struct(F.col("t"), F.col("y")))
    grouped = diffed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("day").alias("min_train_date"),
        F.max("day").alias("max_train_date"),
        F.avg(F.col("z") * F.col("z")).alias("sigma2"),
        F.array_sort(F.collect_list(tail)).alias("_tail"),
    )
    ok = F.col("n_obs") >= m + 2
    calc = dt.date.fromisoformat(str(calcdate)[:10])
    return grouped.select(
        *keys,
        F.lit(0).alias("p"), F.lit(1).alias("d"), F.lit(0).alias("q"),
        F.lit(0).alias("sp"), F.lit(1).alias("sd"), F.lit(0).alias("sq"),
        F.lit(m).alias("m"),
        F.col("n_obs").cast("bigint").alias("n_obs"),
        "min_train_date", "max_train_date",
        F.when(ok, F.col("sigma2")).alias("sigma2"),
        F.when(ok, F.transform("_tail", lambda s: s["y"])).alias("y_tail"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.lit(calc).alias("calcdate"),
    )


def _psi_square_sum(h: Column, m: Column) -> Column:
    """sum_{j=0}^{h-1} (floor(j/m) + 1)^2 for the (0,1,0)(0,1,0) model."""
    return F.aggregate(
        F.sequence(F.lit(0), h - 1), F.lit(0.0),
        lambda acc, j: acc + F.pow(F.floor(j / m) + 1, 2),
    )


def fixed_order_forecast(models: DataFrame, keys=("subject",), horizon: int = 30,
                         level: float = 0.95, clip: bool = True) -> DataFrame:
    """Forecast ``horizon`` days from a pinned-order model set.

    The point forecast is clipped at zero when ``clip`` (bounds never are); day = the
    last training day + h. Only rows with status 'ok' forecast.
    """
    keys = list(keys)
    zq = z_value(level)
    h = F.col("h")
    m = F.col("m")
    k = F.ceil(h / m).cast("int")
    last = F.element_at("y_tail", -1)
    first = F.element_at("y_tail", 1)
    raw = F.element_at("y_tail", (m + 1 + h - m * k).cast("int")) + k * (last - first)
    half = F.lit(zq) * F.sqrt(F.col("sigma2") * _psi_square_sum(h, m))
    steps = models.where(F.col("status") == "ok").select(
        *keys, "max_train_date", "m", "sigma2", "y_tail",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    out = steps.select(
        *keys,
        F.date_add("max_train_date", h).alias("day"),
        raw.alias("_raw"), half.alias("_half"),
    )
    point = clip_at_zero(F.col("_raw")) if clip else F.col("_raw")
    return out.select(
        *keys, "day", point.alias("forecast"),
        (F.col("_raw") - F.col("_half")).alias("confint_lower"),
        (F.col("_raw") + F.col("_half")).alias("confint_upper"),
    )


def backtest(panel: DataFrame, horizon: int = 30, m: int = 12) -> DataFrame:
    """Forecast errors of the pinned-order model at every month end, per subject.

    An origin needs m+2 days up to it and ``horizon`` days after it. The model of an
    origin is built from the days up to it alone, by running aggregates over one scan.
    """
    w = _series_window(["subject"])
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    models = seasonal_difference(panel, m=m).select(
        "subject", F.col("day").alias("origin"), F.col("day").alias("max_train_date"), "t", "n_obs",
        F.lit(m).alias("m"), F.avg(F.col("z") * F.col("z")).over(so_far).alias("sigma2"),
        F.collect_list("y").over(w.rowsBetween(-m, Window.currentRow)).alias("y_tail"),
        F.lit("ok").alias("status"),
    ).where((F.col("origin") == F.last_day("origin")) & (F.col("t") >= m + 2) & (F.col("n_obs") - F.col("t") >= horizon))
    ahead = fixed_order_forecast(models, keys=("subject", "origin"), horizon=horizon)
    actual = F.col("sum_sales").cast("double")
    inside = actual.between(F.col("confint_lower"), F.col("confint_upper"))
    return ahead.join(panel.select("subject", "day", "sum_sales"), ["subject", "day"]).groupBy("subject", "origin").agg(
        F.sum(actual).alias("actual_units"), F.sum("forecast").alias("forecast_units"),
        F.avg(F.abs(F.col("forecast") - actual)).alias("mean_abs_error"),
        F.avg(inside.cast("double")).alias("inside_share"))


def fixed_order_in_sample(panel: DataFrame, keys=("subject",), m: int = 12,
                          value: str = "sum_sales") -> DataFrame:
    """One-step-ahead fitted values of the pinned model from day m+2 on:
    fitted = y[t-1] + y[t-m] - y[t-m-1]."""
    keys = list(keys)
    w = _series_window(keys)
    y = F.col(value).cast("double")
    fitted = F.lag(y, 1).over(w) + F.lag(y, m).over(w) - F.lag(y, m + 1).over(w)
    return (
        panel.select(*keys, "day", y.alias("actual"), fitted.alias("fitted"))
        .where(F.col("fitted").isNotNull())
    )


def diagnostic_overlay(panel: DataFrame, fitted: DataFrame, forecast: DataFrame,
                       keys=("subject",)) -> DataFrame:
    """History with in-sample fit, then the unclipped forecast and its band."""
    keys = list(keys)
    hist = panel.select(*keys, "day", F.col("sum_sales").cast("double").alias("actual")) \
        .join(fitted.select(*keys, "day", "fitted"), [*keys, "day"], "left")
    ahead = forecast.select(*keys, "day", "forecast", "confint_lower", "confint_upper")
    return hist.unionByName(ahead, allowMissingColumns=True).select(
        *keys, "day", "actual", "fitted", "forecast", "confint_lower", "confint_upper")


def model_coverage(panel: DataFrame, models: DataFrame, keys=("subject",)) -> DataFrame:
    """Every panel series with its day count and whether it has a usable model."""
    keys = list(keys)
    counts = panel.groupBy(*keys).agg(F.count("day").alias("n_obs"))
    usable = models.where(F.col("status") == "ok").select(*keys).distinct() \
        .withColumn("has_model", F.lit(True))
    return counts.join(usable, keys, "left").select(
        *keys, "n_obs", F.coalesce("has_model", F.lit(False)).alias("has_model"))


def with_model(series: DataFrame, models: DataFrame, keys=("subject",)) -> DataFrame:
    """Series that have a usable model."""
    return series.join(models.where(F.col("status") == "ok").select(*keys), list(keys), "left_semi")


def without_model(series: DataFrame, models: DataFrame, keys=("subject",)) -> DataFrame:
    """Series that the forecast step skips."""
    return series.join(models.where(F.col("status") == "ok").select(*keys), list(keys), "left_anti")


# Wide forecast table -----------------------------------------------------------------

WIDE_SUFFIXES = ("forecast", "forecast_confint_lower", "forecast_confint_upper")


def to_wide(forecast: DataFrame, subjects: list[str]) -> DataFrame:
    """One row per day and three columns per listed subject: ``{subject}_forecast``,
    ``{subject}_forecast_confint_lower`` and ``{subject}_forecast_confint_upper``."""
    return (
        forecast.where(F.col("subject").isin(subjects))
        .groupBy("day").pivot("subject", list(subjects))
        .agg(F.first("forecast").alias("forecast"),
             F.first("confint_lower").alias("forecast_confint_lower"),
             F.first("confint_upper").alias("forecast_confint_upper"))
    )


def subjects_of_wide(columns: list[str]) -> list[str]:
    """Subjects named in a wide table's columns, in column order."""
    found = []
    suffix = "_" + WIDE_SUFFIXES[0]
    for c in columns:
        if c.endswith(suffix):
            s = c[: -len(suffix)]
            if all(f"{s}_{x}" in columns for x in WIDE_SUFFIXES) and s not in found:
                found.append(s)
    return found


def from_wide(wide: DataFrame, subjects: list[str] | None = None) -> DataFrame:
    """Long rows (subject, day, forecast, confint_lower, confint_upper) from a wide table;
    subjects are recovered verbatim from the column names. Rows whose three values are
    all NULL are dropped."""
    subjects = subjects if subjects is not None else subjects_of_wide(wide.columns)
    q = lambda name: F.col(f"`{name}`")
    entries = [
        F.struct(F.lit(s).alias("subject"), q(f"{s}_forecast").cast("double").alias("forecast"),
                 q(f"{s}_forecast_confint_lower").cast("double").alias("confint_lower"),
                 q(f"{s}_forecast_confint_upper").cast("double").alias("confint_upper"))
        for s in subjects
    ]
    long = wide.select("day", F.inline(F.array(*entries)))
    return long.where(
        F.col("forecast").isNotNull() | F.col("confint_lower").isNotNull()
        | F.col("confint_upper").isNotNull()
    ).select("subject", "day", "forecast", "confint_lower", "confint_upper")


# Saving and loading model sets ------------------------------------------------------

def save_model_set(models: DataFrame, root: str) -> None:
    """Save a model set under its ``calcdate``; a second save on the same date replaces
    the first and sets saved under other dates are kept."""
    (models.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("calcdate").parquet(root))


def load_model_set(spark, root: str, calcdate=None) -> DataFrame:
    """Load the set saved under ``calcdate``, or the newest one. Raises when none exists."""
    from salesmart.sources import fs

    if not any(e.startswith("calcdate=") for e in fs.list_names(spark, root)):
        raise FileNotFoundError(f"no saved model set under {root}")
    models = spark.read.parquet(root)
    if calcdate is None:
        latest = models.agg(F.max("calcdate").alias("calcdate"))
        return models.join(latest, "calcdate", "left_semi")
    day = dt.date.fromisoformat(str(calcdate)[:10])
    return models.where(F.col("calcdate") == F.lit(day))


def latest_version(models: DataFrame) -> DataFrame:
    """The newest saved date with its series count and last training day."""
    latest = models.agg(F.max("calcdate").alias("calcdate"))
    return (
        models.join(latest, "calcdate", "left_semi")
        .groupBy("calcdate")
        .agg(F.count(F.lit(1)).alias("n_models"),
             F.count_if(F.col("status") == "ok").alias("n_ok"),
             F.max("max_train_date").alias("max_train_date"))
    )
