"""Search for seasonal ARIMA orders over all series of a panel at once.

Each series is differenced once and once seasonally. Its own lags, and those of its innovations, then explain it by linear
regression (Hannan and Rissanen, 1982). All that a regression needs are sums of products, which Spark adds up per series in one
pass. From these few numbers every combination of orders is solved without reading the series again.

* ``p`` and ``sp`` count lags of the series by days and by periods, ``q`` and ``sq`` those of the innovations. The terms add up;
  products of daily and seasonal terms are left out.
* Innovations are what a long autoregression leaves unexplained. Values before the first difference count as zero.
* The model with the least AIC, corrected for short series, wins if its autoregression is stable.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.columns import clip_at_zero
from salesmart.operators.forecast import seasonal_difference, z_value
from salesmart.sources.package import ship_package

MOST = 5  # highest order of each kind

_MODEL = ("p int, q int, sp int, sq int, ar array<double>, ma array<double>, sar array<double>, sma array<double>, "
          "sigma2 double, aic double")


def _products(series: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Sums of the products of all pairs of columns per series, row by row of the upper triangle."""
    pairs = [(a, b) for k, a in enumerate(columns) for b in columns[k:]]
    return series.groupBy(*keys).agg(F.count("*").alias("n"), F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("products"))


def _matrix(products: np.ndarray) -> np.ndarray:
    size = int((2 * len(products)) ** 0.5)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = products
    return upper + np.triu(upper, 1).T


def _regress(sums: np.ndarray, chosen: list[int]) -> tuple[np.ndarray, float]:
    """Coefficients of the chosen columns for column 0, and the squares left unexplained."""
    inner, outer = sums[np.ix_(chosen, chosen)], sums[chosen, 0]
    if not chosen or not inner.any():
        return np.zeros(len(chosen)), float(sums[0, 0])
    found = np.linalg.solve(inner + 1e-9 * np.trace(inner) * np.eye(len(chosen)), outer)
    return found, float(max(sums[0, 0] - 2 * found @ outer + found @ inner @ found, 0.0))


def _is_stable(ar: np.ndarray, sar: np.ndarray, m: int) -> bool:
    terms = np.zeros(max(len(ar), m * len(sar)) + 1)
    terms[0] = 1.0
    terms[1: len(ar) + 1] -= ar
    terms[m: m * len(sar) + 1: m] -= sar
    return bool((np.abs(np.roots(terms)) < 0.999).all())


def best_orders(products: np.ndarray, n: int, m: int, orders: list[tuple[int, int, int, int]]) -> tuple | None:
    """The best of ``orders`` (p, q, sp, sq) as a row of model fields, from sums over ``n`` days."""
    sums, solved = _matrix(products), []
    for p, q, sp, sq in orders:
        terms = p + q + sp + sq
        if n - terms - 2 <= 0:
            continue  # more unknowns than days
        chosen = [1 + kind * MOST + k for kind, size in enumerate((p, sp, q, sq)) for k in range(size)]
        found, left = _regress(sums, chosen)
        aic = n * np.log(max(left, 1e-300) / n) + 2 * (terms + 1) * n / (n - terms - 2)
        solved.append((aic if sums[0, 0] else terms, terms, (p, q, sp, sq), found, left))
    for aic, _, (p, q, sp, sq), found, left in sorted(solved, key=lambda s: s[:3]):
        ar, sar, ma, sma = np.split(found, np.cumsum([p, sp, q]))
        if _is_stable(ar, sar, m):
            return p, q, sp, sq, ar.tolist(), ma.tolist(), sar.tolist(), sma.tolist(), left / n, float(aic) if left else None
    return None


def search_models(panel: DataFrame, calcdate, keys=("subject",), value: str = "sum_sales", m: int = 12,
                  order: tuple[int, int, int, int] | None = None) -> DataFrame:
    """One model per series of a gap-free panel, of the best orders up to ``MOST`` each, or of ``order`` (p, q, sp, sq).

    A series without a usable model has status 'failed' and an error, and harms no other. ``m`` must exceed ``MOST``.
    """
    keys = list(keys)
    ship_package(panel.sparkSession)
    orders = [order] if order else list(product(range(MOST + 1), repeat=4))
    days = Window.partitionBy(*keys).orderBy("t")

    def lags(column: str, places: list[int]) -> list:
        return [F.coalesce(F.lag(column, k).over(days), F.lit(0.0)).alias(f"{column}_{k}") for k in places]

    @F.pandas_udf("array<double>")
    def autoregression(products: pd.Series) -> pd.Series:
        return products.map(lambda p: _regress(_matrix(p), list(range(1, len(_matrix(p)))))[0])

    @F.pandas_udf(_MODEL)
    def choose(products: pd.Series, n: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in _MODEL.split(", ")]
        return pd.DataFrame([best_orders(*one, m, orders) or (None,) * len(names) for one in zip(products, n)], columns=names)

    every = seasonal_difference(panel, keys, m, value).withColumn("day", F.col("day").cast("date"))
    series = every.where("z is not null").select(*keys, "t", "n_obs", "z")
    own, seasons = list(range(1, MOST + 1)), list(range(m, m * MOST + 1, m))
    long = sorted({*own, *seasons, *(k + 1 for k in seasons)})
    first = series.select("*", *lags("z", long))
    fitted = _products(first, keys, ["z", *[f"z_{k}" for k in long]]).select(*keys, autoregression("products").alias("b"))
    explained = sum((F.get("b", F.lit(at)) * F.col(f"z_{k}") for at, k in enumerate(long)), F.lit(0.0))
    second = first.join(fitted, keys).select(*keys, "t", "n_obs", "z", (F.col("z") - explained).alias("e"))
    places = own + seasons
    lagged = second.select("*", *lags("z", places), *lags("e", places))
    sums = _products(lagged, keys, ["z", *[f"{c}_{k}" for c in "ze" for k in places]])
    # Few small rows with much work each: adaptive execution would put them all into one task.
    sums = sums.repartition(max(panel.sparkSession.sparkContext.defaultParallelism, 1), *keys)
    # What a forecast starts from: the last values, differences and innovations.
    recent = F.when(F.col("t") > F.col("n_obs") - m * MOST, F.struct("t", "z", "e"))
    tails = second.groupBy(*keys).agg(F.sort_array(F.collect_list(recent)).alias("tail")).select(
        *keys, F.col("tail.z").alias("z_tail"), F.col("tail.e").alias("e_tail"))
    bounds = every.groupBy(*keys).agg(
        F.count("*").alias("n_obs"), F.min("day").alias("min_train_date"), F.max("day").alias("max_train_date"),
        F.sort_array(F.collect_list(F.when(F.col("t") > F.col("n_obs") - m - 1, F.struct("t", "y")))).alias("last"))
    chosen = sums.select(*keys, choose("products", "n").alias("model")).select(*keys, "model.*").join(tails, keys)
    rows = bounds.join(chosen, keys, "left")
    usable = F.col("sigma2").isNotNull()
    error = F.when(F.col("n_obs") < m + 2, "series too short").when(~usable, "no stable model")
    return rows.select(
        *keys, "p", F.lit(1).alias("d"), "q", "sp", F.lit(1).alias("sd"), "sq", F.lit(m).alias("m"), "ar", "ma", "sar", "sma",
        F.col("last.y").alias("y_tail"), "z_tail", "e_tail", "sigma2", "aic", "n_obs", "min_train_date", "max_train_date",
        F.when(usable, "ok").otherwise("failed").alias("status"), error.alias("error"),
        F.lit(dt.date.fromisoformat(str(calcdate)[:10])).alias("calcdate"))


def _continue(y: list, z: list, e: list, model: dict, steps: int) -> np.ndarray:
    """The next ``steps`` values after the given ones if no further innovation comes."""
    m, y, z, e = model["m"], list(y), list(z), list(e)
    past = [(z, k + 1, c) for k, c in enumerate(model["ar"])] + [(z, m * (k + 1), c) for k, c in enumerate(model["sar"])]
    past += [(e, k + 1, c) for k, c in enumerate(model["ma"])] + [(e, m * (k + 1), c) for k, c in enumerate(model["sma"])]
    for _ in range(steps):
        z_next = sum(c * values[-k] for values, k, c in past if k <= len(values))
        y.append(z_next + y[-1] + y[-m] - y[-m - 1])
        z.append(z_next)
        e.append(0.0)
    return np.array(y[len(y) - steps:])


def forecast_models(models: DataFrame, keys=("subject",), horizon: int = 30, level: float = 0.95, clip: bool = True) -> DataFrame:
    """``horizon`` days ahead for every model, with bounds and status; a failed series is one row without a day.

    The point forecast is clipped at zero when ``clip``; bounds never are.
    """
    ship_package(models.sparkSession)
    fields = ["m", "ar", "sar", "ma", "sma", "y_tail", "z_tail", "e_tail", "sigma2"]

    @F.pandas_udf("array<struct<point: double, half: double>>")
    def ahead(rows: pd.DataFrame) -> pd.Series:
        found = []
        for model in rows.to_dict("records"):
            points = _continue(model["y_tail"], model["z_tail"], model["e_tail"], model, horizon)
            # What one unit of innovation does to the days from its own on.
            echo = np.r_[1.0, _continue([0.0] * model["m"] + [1.0], [1.0], [1.0], model, horizon - 1)] if horizon > 1 else np.ones(1)
            half = z_value(level) * np.sqrt(model["sigma2"] * np.cumsum(echo ** 2))
            usable = np.isfinite(points).all() and np.isfinite(half).all()
            found.append([{"point": a, "half": b} for a, b in zip(points.tolist(), half.tolist())] if usable else None)
        return pd.Series(found, dtype=object)

    usable = models.where("status = 'ok'").select(*keys, "max_train_date", ahead(F.struct(*fields)).alias("ahead"))
    steps = usable.select(*keys, "max_train_date", F.posexplode("ahead").alias("at", "next"))
    point = F.col("next.point")
    days = steps.select(
        *keys, F.date_add("max_train_date", F.col("at") + 1).alias("day"), (clip_at_zero(point) if clip else point).alias("forecast"),
        (point - F.col("next.half")).alias("confint_lower"), (point + F.col("next.half")).alias("confint_upper"))
    lost = (F.col("status") == "ok") & F.col("day").isNull()
    return models.select(*keys, "status", "error").join(days, list(keys), "left").select(
        *keys, "day", "forecast", "confint_lower", "confint_upper", F.when(lost, "failed").otherwise(F.col("status")).alias("status"),
        F.when(lost, "forecast is not finite").otherwise(F.col("error")).alias("error"))
