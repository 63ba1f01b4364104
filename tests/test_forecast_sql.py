import os

import pytest

from oracle import assert_same, duck
from salesmart.operators import forecast_sql
from salesmart.plans import forecasting, marts

CASES = [
    (marts.subject_daily_units, "SUBJECT_DAILY_UNITS_SQL"),
    (marts.subject_daily_units_payout, "SUBJECT_DAILY_UNITS_PAYOUT_SQL"),
    (forecasting.training_panel, "TRAINING_PANEL_SQL"),
    (forecasting.training_date_bounds, "TRAINING_DATE_BOUNDS_SQL"),
    (forecasting.series_observation_counts, "SERIES_OBSERVATION_COUNTS_SQL"),
    (forecasting.fixed_order_forecast, "FIXED_ORDER_FORECAST_SQL"),
    (forecasting.fixed_order_in_sample_fit, "FIXED_ORDER_IN_SAMPLE_FIT_SQL"),
    (forecasting.fixed_order_model_set, "FIXED_ORDER_MODEL_SET_SQL"),
    (forecasting.diagnostic_overlay, "DIAGNOSTIC_OVERLAY_SQL"),
    (forecasting.subject_brand_forecast, "SUBJECT_BRAND_FORECAST_SQL"),
    (forecasting.series_model_coverage, "SERIES_MODEL_COVERAGE_SQL"),
    (forecasting.wide_forecast_to_long, "WIDE_FORECAST_TO_LONG_SQL"),
    (forecasting.dashboard_subject_matrix, "DASHBOARD_SUBJECT_MATRIX_SQL"),
    (forecasting.dashboard_history_forecast, "DASHBOARD_HISTORY_FORECAST_SQL"),
]


@pytest.fixture(scope="module")
def mart_tables(spark, tmp_path_factory):
    """The mart of each scale as Parquet files."""
    root = tmp_path_factory.mktemp("marts")
    for scale in ("odd", "sf0.001"):
        marts.daily_sales_mart(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).write.parquet(f"{root}/{scale}")
    return root


@pytest.mark.parametrize("job, sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_forecast_jobs_match_sql(spark, mart_tables, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(folder)
    con.execute(f"create view daily_sales as select * from read_parquet('{mart_tables}/{scale}/*.parquet')")
    assert_same(job(spark, folder), con, getattr(forecast_sql, sql))


def test_calendar_holds_each_key_and_day_once(spark, sf001):
    calendar = marts.sku_calendar(spark, sf001)
    assert calendar.count() == calendar.distinct().count() == 1095 * marts.sku_universe(spark, sf001).count()


def test_panel_filter_takes_range_from_kept_subjects(spark, sf01):
    full = forecasting.training_panel(spark, sf01)
    one = [r.subject for r in full.select("subject").distinct().orderBy("subject").limit(1).collect()]
    kept = forecasting.training_panel(spark, sf01, subjects=one)
    lo, hi = kept.agg({"day": "min"}).first()[0], kept.agg({"day": "max"}).first()[0]
    days = (hi - lo).days + 1
    assert kept.count() == days
    assert {r.subject for r in kept.select("subject").distinct().collect()} == set(one)
