"""Forecasting jobs over a folder of feed tables: training panel, model sets, forecasts,
diagnostics and the dashboard tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import forecast as fc
from salesmart.operators import order_search, reports, saved_models, series
from salesmart.plans.common import tables, warehouse
from salesmart.schemas import PANEL
from salesmart.plans.marts import build_daily_sales, publish_daily_sales
from salesmart.sources import csv_io, fs
from salesmart.sources.tables import cut_lineage

# The date a pinned-order model set is saved under unless the caller gives one.
DEFAULT_CALCDATE = "2024-01-01"


def training_panel(spark: SparkSession, folder: str, subjects=None,
                   export_path: str | None = None) -> DataFrame:
    """Gap-free daily units per subject over one shared range; optionally exported to
    CSV with a header (reading it back gives the same rows)."""
    panel = series.training_panel(build_daily_sales(spark, folder), subjects)
    if export_path is not None:
        csv_io.write_csv(panel, export_path)
    return panel


def _panel(spark, folder, subjects=None, keys=("subject",)):
    """The panel, materialized in the shared checkpoint folder: the mart behind it is
    the expensive part, and model jobs read the panel several times."""
    return cut_lineage(series.training_panel(build_daily_sales(spark, folder), subjects, keys))


def training_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return series.training_bounds(training_panel(spark, folder))


def series_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return series.observation_counts(training_panel(spark, folder))


def fixed_order_model_set(spark: SparkSession, folder: str, calcdate=DEFAULT_CALCDATE,
                          model_root: str | None = None) -> DataFrame:
    """Fit the pinned (0,1,0)(0,1,0) model per subject and save the set under
    ``calcdate``; returns the saved rows."""
    models = fc.fixed_order_models(_panel(spark, folder), calcdate)
    root = model_root or os.path.join(warehouse(spark, folder).root, "models_fixed_order")
    fc.save_model_set(models, root)
    return fc.load_model_set(spark, root, calcdate).select(
        "subject", *fc.MODEL_COLUMNS)


def fixed_order_forecast(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """30-day forecasts with 95% bounds per subject, published as a long table."""
    models = fc.fixed_order_models(_panel(spark, folder), DEFAULT_CALCDATE)
    out = fc.fixed_order_forecast(models, horizon=horizon)
    path = warehouse(spark, folder).publish("daily_sales_forecasts_long", out)
    return spark.read.parquet(path)


def fixed_order_in_sample_fit(spark: SparkSession, folder: str) -> DataFrame:
    return fc.fixed_order_in_sample(training_panel(spark, folder))


def diagnostic_overlay(spark: SparkSession, folder: str) -> DataFrame:
    panel = _panel(spark, folder)
    fitted = fc.fixed_order_in_sample(panel)
    ahead = fc.fixed_order_forecast(fc.fixed_order_models(panel, DEFAULT_CALCDATE), clip=False)
    return fc.diagnostic_overlay(panel, fitted, ahead)


def subject_brand_forecast(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """Pinned-order forecasts for every (subject, brand) series."""
    keys = ("subject", "brand")
    panel = _panel(spark, folder, keys=keys)
    models = fc.fixed_order_models(panel, DEFAULT_CALCDATE, keys=keys)
    return fc.fixed_order_forecast(models, keys=keys, horizon=horizon)


def series_model_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Panel series with and without a model, models trained on the dashboard subjects."""
    panel = _panel(spark, folder)
    models = fc.fixed_order_models(
        series.keep_subjects(panel, reports.DASHBOARD_SUBJECTS), DEFAULT_CALCDATE)
    return fc.model_coverage(panel, models)


def wide_forecast_table(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the dashboard subjects as the wide table the dashboard reads."""
    models = fc.fixed_order_models(_panel(spark, folder), DEFAULT_CALCDATE)
    return fc.to_wide(fc.fixed_order_forecast(models), reports.DASHBOARD_SUBJECTS)


def wide_forecast_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows read back from the wide forecast table."""
    return fc.from_wide(wide_forecast_table(spark, folder))


def dashboard_subject_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units of the ten dashboard subjects on the anchor's days; the wide view is
    published beside the long result."""
    matrix = reports.subject_matrix(build_daily_sales(spark, folder))
    warehouse(spark, folder).publish("all_subjects_daily_sales",
                                     reports.subject_matrix_wide(matrix))
    return matrix


def dashboard_history_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast subject's history beside its forecast; the mart is computed once and
    feeds both sides."""
    mart = cut_lineage(build_daily_sales(spark, folder))
    models = fc.fixed_order_models(series.training_panel(mart), DEFAULT_CALCDATE)
    return reports.history_forecast(mart, fc.fixed_order_forecast(models))


# Searched orders ----------------------------------------------------------------------

def _model_root(spark, folder):
    return os.path.join(warehouse(spark, folder).root, "models")


def train_subject_models(spark: SparkSession, folder: str, subjects=None, calcdate=None,
                         model_root: str | None = None, panel_path: str | None = None,
                         **options) -> DataFrame:
    """Fit one seasonal ARIMA per subject by a search over its orders, isolate failures, and save
    the set under the run date with its training bounds. ``panel_path`` trains from a
    panel exported to CSV instead of building it from the mart."""
    calcdate = calcdate or dt.date.today().isoformat()
    if panel_path is not None:
        panel = series.keep_subjects(csv_io.read_csv(spark, panel_path, PANEL), subjects)
    else:
        panel = _panel(spark, folder, subjects)
    models = order_search.search_models(panel, calcdate, **options)
    root = model_root or _model_root(spark, folder)
    fc.save_model_set(models, root)
    return fc.load_model_set(spark, root, calcdate)


def sarima_order_search(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen orders and AIC per subject."""
    models = order_search.search_models(_panel(spark, folder), dt.date.today())
    return models.select("subject", "p", "d", "q", "sp", "sd", "sq", "m", "aic", "sigma2", "n_obs", "status", "error")


def sarima_forecast(spark: SparkSession, folder: str, horizon: int = 30) -> DataFrame:
    """30-day forecasts from searched models; a subject that can't be forecast has one row with the reason."""
    models = cut_lineage(order_search.search_models(_panel(spark, folder), dt.date.today()))
    return order_search.forecast_models(models, horizon=horizon)


def latest_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest saved model set, by the date it was saved under, with its last training day."""
    return saved_models.newest_set(tables(spark, folder, "saved_models")[0])


def saved_model_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: forecasts of the newest saved set replace the forecast table; models that
    can't be used are reported beside them."""
    store = warehouse(spark, folder)
    path = store.publish("saved_model_forecasts", saved_models.forecast_saved(latest_model_version(spark, folder)))
    out = spark.read.parquet(path)
    store.publish("daily_sales_forecasts_long", out.where("status = 'ok'").drop("status"))
    return out


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How good the 30-day forecasts would have been at every past month end."""
    return fc.backtest(_panel(spark, folder))


def forecast_refresh(spark: SparkSession, folder: str, calcdate=None, horizon: int = 30,
                     **options) -> DataFrame:
    """End to end: publish the mart, fit and save models, forecast, and republish the
    forecast and both dashboard tables. Returns one row per published table."""
    store = warehouse(spark, folder)
    mart = publish_daily_sales(spark, folder, build_daily_sales(spark, folder))
    panel = cut_lineage(series.training_panel(mart))
    calcdate = calcdate or dt.date.today().isoformat()
    models = order_search.search_models(panel, calcdate, **options)
    root = _model_root(spark, folder)
    fc.save_model_set(models, root)
    models = fc.load_model_set(spark, root)
    ahead = cut_lineage(order_search.forecast_models(models, horizon=horizon).where("status = 'ok'").drop("status", "error"))
    out = {
        "daily_sales_forecasts_long": ahead,
        "daily_sales_forecasts": fc.to_wide(ahead, reports.DASHBOARD_SUBJECTS),
        "all_subjects_daily_sales": reports.subject_matrix_wide(reports.subject_matrix(mart)),
        "subject_history_forecast": reports.history_forecast(mart, ahead),
    }
    rows = [("daily_sales", mart.count())]
    for name, df in out.items():
        path = store.publish(name, df)
        rows.append((name, spark.read.parquet(path).count()))
    rows.append(("models", models.count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")

