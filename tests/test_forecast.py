import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.operators import forecast as fc
from salesmart.operators import order_search

GOLDEN = [5, 7, 6, 9, 8, 10, 7, 6, 9, 11, 10, 12, 6, 9, 7, 11, 9, 11, 9, 7, 11, 12, 12, 13, 5, 6]


def panel_of(spark, series: dict, start=dt.date(2021, 1, 1)):
    rows = [(k, start + dt.timedelta(days=i), float(v))
            for k, ys in series.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "subject string, day date, sum_sales double")


def test_fixed_order_golden(spark):
    panel = panel_of(spark, {"Столовые приборы": GOLDEN, "short": GOLDEN[:10]})
    models = fc.fixed_order_models(panel, "2024-01-01")
    got = {r.subject: r for r in models.collect()}
    assert got["Столовые приборы"].sigma2 == pytest.approx(18 / 13)
    assert got["Столовые приборы"].y_tail == [float(x) for x in GOLDEN[-13:]]
    assert got["short"].status == "failed" and got["short"].sigma2 is None
    out = {(r.subject, r.day): r for r in fc.fixed_order_forecast(models).collect()}
    last = dt.date(2021, 1, 1) + dt.timedelta(days=len(GOLDEN) - 1)
    expect = {1: (4, 1.6937, 6.3063), 2: (8, 4.7384, 11.2616), 12: (3, -4.9892, 10.9892),
              13: (1, -8.2251, 10.2251), 30: (0, -26.6244, 22.6244)}
    for h, (f, lo, hi) in expect.items():
        r = out[("Столовые приборы", last + dt.timedelta(days=h))]
        assert r.forecast == pytest.approx(f, abs=1e-9)
        assert r.confint_lower == pytest.approx(lo, abs=1e-4)
        assert r.confint_upper == pytest.approx(hi, abs=1e-4)
    assert not any(k[0] == "short" for k in out)


def test_in_sample_fit_closed_form(spark):
    panel = panel_of(spark, {"a": GOLDEN})
    rows = sorted(fc.fixed_order_in_sample(panel).collect(), key=lambda r: r.day)
    assert len(rows) == len(GOLDEN) - 13
    y = GOLDEN
    assert rows[0].fitted == y[12] + y[1] - y[0]
    assert rows[0].actual == y[13]


def _simulate(n, phi=0.0, theta=0.0, Theta=0.0, m=12, seed=1):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 50)
    w = np.zeros(n + 50)
    for t in range(n + 50):
        w[t] = e[t]
        if t >= 1:
            w[t] += phi * w[t - 1] + theta * e[t - 1]
        if t >= m:
            w[t] += Theta * e[t - m]
        if t >= m + 1:
            w[t] += theta * Theta * e[t - m - 1]
    w = w[50:]
    # integrate once and once seasonally
    y = np.zeros(n + m + 1)
    y[: m + 1] = 100.0
    for t in range(m + 1, n + m + 1):
        y[t] = w[t - m - 1] + y[t - 1] + y[t - m] - y[t - m - 1]
    return y


def test_known_coefficients_are_recovered(spark):
    panel = panel_of(spark, {"s": _simulate(900, phi=0.6, Theta=-0.5)})
    model = order_search.search_models(panel, "2024-01-01", order=(1, 0, 0, 1)).first()
    assert model.ar[0] == pytest.approx(0.6, abs=0.1)
    assert model.sma[0] == pytest.approx(-0.5, abs=0.12)
    assert model.sigma2 == pytest.approx(1.0, abs=0.2)


def test_sums_give_the_regression_of_the_series(spark):
    """Coefficients and variance equal a direct least-squares fit on lagged values."""
    y = _simulate(300, phi=0.5, seed=3)
    z = np.diff(y)[12:] - np.diff(y)[:-12]
    padded = np.r_[np.zeros(24), z]
    lagged = np.stack([padded[24 - k: len(padded) - k] for k in (1, 2, 12)], axis=1)
    direct, left, *_ = np.linalg.lstsq(lagged, z, rcond=None)
    model = order_search.search_models(panel_of(spark, {"s": y}), "2024-01-01", order=(2, 0, 1, 0)).first()
    assert [*model.ar, *model.sar] == pytest.approx(direct.tolist(), abs=1e-5)
    assert model.sigma2 == pytest.approx(left[0] / len(z))


def test_search_isolates_failures_and_beats_the_plain_model(spark):
    panel = panel_of(spark, {"good": _simulate(200, phi=0.6, seed=5), "short": [1.0] * 10, "zeros": [0.0] * 60})
    models = order_search.search_models(panel.orderBy(F.rand(7)), "2024-01-01").cache()
    by = {r.subject: r for r in models.collect()}
    plain = {r.subject: r for r in order_search.search_models(panel, "2024-01-01", order=(0, 0, 0, 0)).collect()}
    assert by["good"].aic < plain["good"].aic and by["good"].p >= 1
    assert by["short"].status == "failed" and "short" in by["short"].error
    assert (by["zeros"].p, by["zeros"].q, by["zeros"].sp, by["zeros"].sq, by["zeros"].status) == (0, 0, 0, 0, "ok")
    broken = models.withColumn("y_tail", F.when(F.col("subject") == "good", F.array_repeat(F.lit(float("nan")), 13)).otherwise(F.col("y_tail")))
    ahead = order_search.forecast_models(broken).collect()
    assert {(r.subject, r.status, r.day is None) for r in ahead} == {
        ("good", "failed", True), ("short", "failed", True), ("zeros", "ok", False)}
    assert len(ahead) == 32 and all(r.forecast == 0 for r in ahead if r.subject == "zeros")


def test_wide_round_trip(spark):
    names = ["Бутылки спорт.", "Чехлы д/телефонов", "with space"]
    panel = panel_of(spark, {n: GOLDEN for n in names})
    ahead = fc.fixed_order_forecast(fc.fixed_order_models(panel, "2024-01-01"))
    wide = fc.to_wide(ahead, names)
    assert fc.subjects_of_wide(wide.columns) == names
    back = fc.from_wide(wide, names)
    key = lambda r: (r.subject, r.day)
    assert sorted(back.collect(), key=key) == sorted(ahead.collect(), key=key)


def test_model_set_versions(spark, scratch):
    import os
    panel = panel_of(spark, {"a": GOLDEN})
    root = os.path.join(scratch, "models")
    with pytest.raises(FileNotFoundError):
        fc.load_model_set(spark, root)
    fc.save_model_set(fc.fixed_order_models(panel, "2024-01-01"), root)
    fc.save_model_set(fc.fixed_order_models(panel, "2024-02-01"), root)
    fc.save_model_set(fc.fixed_order_models(panel_of(spark, {"b": GOLDEN}), "2024-01-01"), root)
    all_sets = spark.read.parquet(root)
    assert sorted((str(r.calcdate), r.subject) for r in all_sets.collect()) == [
        ("2024-01-01", "b"), ("2024-02-01", "a")]
    assert [r.subject for r in fc.load_model_set(spark, root).collect()] == ["a"]
    assert str(fc.latest_version(all_sets).first().calcdate) == "2024-02-01"


def test_searched_forecast_matches_closed_form_when_pinned(spark):
    panel = panel_of(spark, {"a": GOLDEN, "b": [float(x) * 2 for x in GOLDEN]})
    models = order_search.search_models(panel, "2024-01-01", order=(0, 0, 0, 0))
    ahead = {(r.subject, r.day): r for r in order_search.forecast_models(models).collect()}
    closed = {(r.subject, r.day): r for r in
              fc.fixed_order_forecast(fc.fixed_order_models(panel, "2024-01-01")).collect()}
    assert set(ahead) == set(closed)
    for key, r in closed.items():
        assert ahead[key].forecast == pytest.approx(r.forecast)
        assert ahead[key].confint_upper == pytest.approx(r.confint_upper)


def test_forward_fill(spark):
    from salesmart.operators.series import forward_fill

    rows = [("k", dt.date(2021, 1, d), v) for d, v in [(1, None), (2, "x"), (3, None), (4, "y"), (5, None)]]
    df = spark.createDataFrame(rows, "key string, day date, subject string")
    got = [r.subject for r in forward_fill(df, "subject", "key").orderBy("day").collect()]
    assert got == [None, "x", "x", "y", "y"]


def test_panel_csv_round_trip_trains_the_same(spark, sf001, scratch):
    import os

    from salesmart.plans import forecasting
    from salesmart.schemas import PANEL
    from salesmart.sources import csv_io

    full = forecasting.training_panel(spark, sf001)
    subjects = [r.subject for r in full.select("subject").distinct().orderBy("subject").limit(2).collect()]
    # The range of a filtered panel is taken from the kept subjects, so export that panel.
    path = os.path.join(scratch, "panel.csv")
    panel = forecasting.training_panel(spark, sf001, subjects=subjects, export_path=path)
    back = csv_io.read_csv(spark, path, PANEL)
    key = lambda r: (r.subject, r.day)
    assert sorted(back.collect(), key=key) == sorted(panel.collect(), key=key)
    a = forecasting.train_subject_models(spark, sf001, subjects=subjects, calcdate="2024-01-01",
                                         model_root=os.path.join(scratch, "m1"), order=(1, 0, 0, 0))
    b = forecasting.train_subject_models(spark, sf001, subjects=subjects, calcdate="2024-01-01",
                                         model_root=os.path.join(scratch, "m2"), panel_path=path,
                                         order=(1, 0, 0, 0))
    ka = {r.subject: r.ar for r in a.collect()}
    kb = {r.subject: r.ar for r in b.collect()}
    assert set(ka) == set(kb) == set(subjects)
    for s_ in subjects:
        assert ka[s_] == pytest.approx(kb[s_])


def test_forecast_refresh_publishes_every_table(spark, sf001):
    from salesmart.operators import reports
    from salesmart.plans import forecasting
    from salesmart.plans.common import warehouse

    status = {r.table_name: r.rows for r in forecasting.forecast_refresh(spark, sf001).collect()}
    assert set(status) == {"daily_sales", "daily_sales_forecasts_long", "daily_sales_forecasts",
                           "all_subjects_daily_sales", "subject_history_forecast", "models"}
    assert all(n > 0 for n in status.values())
    store = warehouse(spark, sf001)
    ahead = store.read("daily_sales_forecasts_long")
    assert ahead.where("forecast < 0").count() == 0
    wide = store.read("daily_sales_forecasts")
    listed = [s for s in reports.DASHBOARD_SUBJECTS
              if f"{s}_forecast" in wide.columns]
    back = fc.from_wide(wide, listed)
    key = lambda r: (r.subject, r.day)
    assert sorted(back.collect(), key=key) == sorted(
        ahead.where(ahead.subject.isin(listed)).collect(), key=key)
