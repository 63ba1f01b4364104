"""Forecasts from saved sets of seasonal ARIMA models, without fitting anything.

With B the lag of one day, a model reads
(1 - ar)(1 - sar)(1 - B)(1 - B^12) y = (1 + ma)(1 + sma) e, with one coefficient per power of B (``ar``,
``ma``) or of B^12 (``sar``, ``sma``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.forecast import z_value
from salesmart.sources.package import ship_package

SEASON = 12
_PARTS = ["ar", "ma", "sar", "sma", "y_tail", "e_tail"]


def newest_set(models: DataFrame) -> DataFrame:
    """The rows of the set saved last, by the date that ends its name, with that date (``calcdate``)
    and the set's last training day. Sets without a date are left out."""
    saved = F.try_to_date(F.regexp_extract("model_set", r"=(\d{4}-\d{2}-\d{2})$", 1), "yyyy-MM-dd")
    dated = models.withColumn("calcdate", saved).where("calcdate is not null")
    newest = dated.groupBy("calcdate", "model_set").agg(F.max("max_train_date").alias("last_train_date")).orderBy(
        F.desc("calcdate"), F.desc("model_set")).limit(1)
    return dated.join(newest.select("model_set", "last_train_date"), "model_set")


def project(model: dict, horizon: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Raw forecasts and their standard errors, or None for a model that can't be used."""
    parts = [model[name] for name in _PARTS]
    if model["sigma2"] is None or any(p is None or None in p for p in parts):
        return None
    ar, ma, sar, sma, y, e = (np.array(p, float) for p in parts)
    if not np.isfinite(np.concatenate([ar, ma, sar, sma, y, e, [model["sigma2"]]])).all() or model["sigma2"] < 0:
        return None
    left = np.convolve(np.convolve(np.r_[1, -ar], _seasonal(-sar)), np.convolve([1, -1], _seasonal([-1])))
    right = np.convolve(np.r_[1, ma], _seasonal(sma))
    past, shocks = len(left) - 1, len(right) - 1
    if len(y) < past or len(e) < shocks:
        return None
    ahead = np.r_[y[len(y) - past:], np.zeros(horizon)]
    noise = np.r_[e[len(e) - shocks:], np.zeros(horizon)]
    effect = np.zeros(past + horizon)
    for h in range(horizon):
        ahead[past + h] = right[1:] @ noise[h: h + shocks][::-1] - left[1:] @ ahead[h: h + past][::-1]
        effect[past + h] = (right[h] if h <= shocks else 0) - left[1:] @ effect[h: h + past][::-1]
    return ahead[past:], np.sqrt(model["sigma2"] * np.cumsum(effect[past:] ** 2))


def _seasonal(coefficients) -> np.ndarray:
    out = np.zeros(SEASON * len(coefficients) + 1)
    out[0], out[SEASON::SEASON] = 1, coefficients
    return out


def forecast_saved(models: DataFrame, horizon: int = 30, level: float = 0.95) -> DataFrame:
    """Forecast the days after each model's last training day, clipped at zero, with unclipped bounds.

    A model that can't be used gives one row with status 'failed' and stops no other.
    """
    z = z_value(level)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for model in batch.to_pylist():
                found = project(model, horizon)
                if found is None:
                    rows.append((model["subject"], None, None, None, None, None, "failed"))
                    continue
                for h, (raw, error) in enumerate(zip(*(x.tolist() for x in found)), 1):
                    rows.append((model["subject"], model["max_train_date"], h, max(raw, 0.0), raw - z * error,
                                 raw + z * error, "ok"))
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.string(), pa.date32(), pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[
                "subject", "last", "h", "forecast", "confint_lower", "confint_upper", "status"])

    ship_package(models.sparkSession)
    rows = models.select("subject", "max_train_date", "sigma2", *_PARTS).mapInArrow(
        run, "subject string, last date, h int, forecast double, confint_lower double, confint_upper double, status string")
    return rows.select("subject", F.date_add("last", F.col("h")).alias("day"), "forecast", "confint_lower",
                       "confint_upper", "status")
