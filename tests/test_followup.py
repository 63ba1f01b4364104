import datetime as dt

import pytest

from data_folders import data_dir
from oracle import assert_same, duck
from salesmart.operators import followup, saved_models
from salesmart.operators import forecast as fc
from salesmart.plans import explore, forecasting
from test_forecast import GOLDEN, panel_of

MODEL = ("model_set string, subject string, max_train_date date, ar array<double>, ma array<double>, sar array<double>, "
         "sma array<double>, sigma2 double, y_tail array<double>, e_tail array<double>")
DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ["order_outcomes", "settlement_reconciliation", "stock_out_days"])
def test_follow_up_jobs_match_sql(spark, job, scale):
    folder = data_dir(scale)
    assert_same(getattr(explore, job)(spark, folder), duck(folder), getattr(followup, f"{job.upper()}_SQL"))


def test_pinned_model_equals_closed_form(spark):
    ahead = fc.fixed_order_forecast(fc.fixed_order_models(panel_of(spark, {"a": GOLDEN}), "2024-01-01"))
    want = [(r.forecast, r.confint_lower, r.confint_upper) for r in ahead.orderBy("day").collect()]
    models = spark.createDataFrame([("x", "a", DAY, [], [], [], [], 18 / 13, [float(y) for y in GOLDEN], [])], MODEL)
    got = saved_models.forecast_saved(models).orderBy("day").collect()
    assert got[0].day == dt.date(2024, 1, 2) and len(got) == 30
    for g, w in zip(got, want):
        assert (g.forecast, g.confint_lower, g.confint_upper) == pytest.approx(w)


def test_full_model_equals_written_out_equation():
    ar, ma, sar, sma = 0.5, 0.3, -0.4, 0.2
    y, e = [float(k * k % 17) for k in range(40)], [float(k % 5 - 2) for k in range(40)]

    def run(shock):
        ys, es = list(y), e + [shock] + [0.0] * 29
        w = [0.0] * 13 + [ys[t] - ys[t - 1] - ys[t - 12] + ys[t - 13] for t in range(13, 40)]
        for t in range(40, 70):
            w.append(ar * w[t - 1] + sar * w[t - 12] - ar * sar * w[t - 13]
                     + es[t] + ma * es[t - 1] + sma * es[t - 12] + ma * sma * es[t - 13])
            ys.append(w[t] + ys[t - 1] + ys[t - 12] - ys[t - 13])
        return ys[40:]

    model = dict(ar=[ar], ma=[ma], sar=[sar], sma=[sma], sigma2=4.0, y_tail=y, e_tail=e)
    raw, error = saved_models.project(model, 30)
    calm, shocked = run(0.0), run(1.0)
    assert list(raw) == pytest.approx(calm)
    squares = [sum((b - a) ** 2 for a, b in zip(calm[:h], shocked[:h])) for h in range(1, 31)]
    assert list(error) == pytest.approx([2 * s ** 0.5 for s in squares])


def test_unusable_models_fail_alone_and_newest_set_wins(spark):
    y = [1.0] * 13
    rows = [("m=2024-01-02", "good", DAY, [], [], [], [], 1.0, y, []), ("m=2024-01-02", "short", DAY, [0.1], [], [], [], 1.0, y, []),
            ("m=2024-01-02", "no variance", DAY, [], [], [], [], None, y, []),
            ("m=2024-01-02", "gap", DAY, [], [], [], [], 1.0, [None, *y], []), ("m=2024-01-02", "nan", DAY, [float("nan")], [], [], [], 1.0, y * 2, []),
            ("m=2023-12-31", "old", DAY, [], [], [], [], 1.0, y, []), ("m=draft", "draft", DAY, [], [], [], [], 1.0, y, [])]
    newest = saved_models.newest_set(spark.createDataFrame(rows, MODEL))
    out = saved_models.forecast_saved(newest).collect()
    assert sorted(r.subject for r in out if r.status == "failed") == ["gap", "nan", "no variance", "short"]
    assert {r.subject for r in out if r.status == "ok"} == {"good"} and len(out) == 34
    assert all(r.day is None and r.forecast is None for r in out if r.status == "failed")


def test_saved_model_job_publishes_every_subject(spark, sf001):
    models = forecasting.latest_model_version(spark, sf001)
    out = forecasting.saved_model_forecast(spark, sf001)
    assert models.select("model_set").distinct().count() == 1
    assert out.select("subject").distinct().count() == models.count()


def test_backtest_uses_only_days_up_to_its_origin(spark):
    values = [(k * 7 + k * k) % 23 for k in range(100)]
    panel = panel_of(spark, {"a": values, "b": values[::-1]}).cache()
    got = {(r.subject, str(r.origin)): r for r in fc.backtest(panel).collect()}
    assert sorted({o for _, o in got}) == ["2021-01-31", "2021-02-28"] and len(got) == 4
    for origin, days in (("2021-01-31", 31), ("2021-02-28", 59)):
        ahead = fc.fixed_order_forecast(fc.fixed_order_models(panel.where(f"day <= '{origin}'"), origin))
        rows = ahead.where("subject = 'a'").orderBy("day").collect()
        actual, row = values[days: days + 30], got["a", origin]
        assert row.actual_units == sum(actual)
        assert row.forecast_units == pytest.approx(sum(r.forecast for r in rows))
        assert row.mean_abs_error == pytest.approx(sum(abs(r.forecast - a) for r, a in zip(rows, actual)) / 30)
        assert row.inside_share == pytest.approx(sum(r.confint_lower <= a <= r.confint_upper for r, a in zip(rows, actual)) / 30)
    panel.unpersist()
