"""The panel, pinned-order forecasts and dashboard tables written as plain SQL (DuckDB
dialect) over the mart as table ``daily_sales``, stating what :mod:`salesmart.operators.series`,
:mod:`salesmart.operators.forecast` and :mod:`salesmart.operators.reports` return.

The (0,1,0)(0,1,0) model with period 12 is written from its closed forms: with T the
last day, k = ceil(h/12), the forecast is y[T+h-12k] + k(y[T] - y[T-12]); the variance
factor sum_{j<h} (floor(j/12)+1)^2 is written as the block sum
12 q(q+1)(2q+1)/6 + (r+1)(q+1)^2 with q = floor((h-1)/12), r = (h-1) mod 12.
"""

from __future__ import annotations

from salesmart.operators.reports import DASHBOARD_FORECAST_SUBJECT, DASHBOARD_SUBJECTS

Z95 = 1.959963984540054


def _panel(keys: list[str], subjects: list[str] | None = None) -> str:
    k = ", ".join(keys)
    nonnull = " and ".join(f"{c} is not null" for c in keys)
    keep = ""
    if subjects is not None:
        keep = " and subject in (" + ", ".join("'" + s.replace("'", "''") + "'" for s in subjects) + ")"
    on = " and ".join(f"g.{c} = u.{c}" for c in keys)
    return f"""(
with m as (select * from daily_sales),
u as (select {k}, day, cast(sum(sum_sales) as double) as s from m
      where {nonnull}{keep} group by {k}, day),
b as (select min(day) as lo, max(day) as hi from u),
g as (select {", ".join("x." + c for c in keys)}, cast(d.day as date) as day
      from (select distinct {k} from u) x, b,
           generate_series(b.lo, b.hi, interval 1 day) as d(day))
select {", ".join("g." + c for c in keys)}, g.day, coalesce(u.s, 0.0) as sum_sales
from g left join u on {on} and g.day = u.day)"""


def _models(keys: list[str], panel: str) -> str:
    k = ", ".join(keys)
    return f"""(
with p as (select {k}, day, sum_sales as y,
             row_number() over (partition by {k} order by day) as t,
             count(*) over (partition by {k}) as n from {panel}),
z as (select *, y - lag(y, 1) over w - lag(y, 12) over w + lag(y, 13) over w as z
      from p window w as (partition by {k} order by day))
select {k}, count(*) as n_obs, min(day) as min_train_date, max(day) as max_train_date,
  avg(z * z) as sigma2,
  list(y order by t) filter (where t > n - 13) as y_tail
from z group by {k})"""


def _forecast(keys: list[str], models: str, clip: bool = True) -> str:
    k = ", ".join(keys)
    raw = "(y_tail[cast(13 + h - 12 * kk as integer)] + kk * (y_tail[13] - y_tail[1]))"
    point = f"case when {raw} < 0 then 0.0 else {raw} end" if clip else raw
    half = (f"{Z95} * sqrt(sigma2 * (12 * qq * (qq + 1) * (2 * qq + 1) / 6.0"
            f" + (rr + 1) * (qq + 1) * (qq + 1)))")
    return f"""(
select {k}, cast(max_train_date + h * interval 1 day as date) as day,
  {point} as forecast, {raw} - {half} as confint_lower, {raw} + {half} as confint_upper
from (select *, cast(ceil(h / 12.0) as integer) as kk, (h - 1) // 12 as qq, (h - 1) % 12 as rr
      from {models}, range(1, 31) r(h) where n_obs >= 14))"""


PANEL = _panel(["subject"])
MODELS = _models(["subject"], PANEL)

# Gap-free daily units per subject over the shared range.
TRAINING_PANEL_SQL = f"select * from {PANEL}"

TRAINING_DATE_BOUNDS_SQL = f"""
select min(day) as min_train_date, max(day) as max_train_date,
  cast(date_diff('day', min(day), max(day)) as integer) as span_days from {PANEL}
"""

SERIES_OBSERVATION_COUNTS_SQL = f"select subject, count(*) as n_obs from {PANEL} group by subject"

# 30-day pinned-order forecasts, point clipped at zero, bounds unclipped.
FIXED_ORDER_FORECAST_SQL = f"select * from {_forecast(['subject'], MODELS)}"

FIXED_ORDER_IN_SAMPLE_FIT_SQL = f"""
select subject, day, actual, fitted from (
  select subject, day, sum_sales as actual,
    lag(sum_sales, 1) over w + lag(sum_sales, 12) over w - lag(sum_sales, 13) over w as fitted
  from {PANEL} window w as (partition by subject order by day))
where fitted is not null
"""

FIXED_ORDER_MODEL_SET_SQL = f"""
select subject, 0 as p, 1 as d, 0 as q, 0 as sp, 1 as sd, 0 as sq, 12 as m, n_obs,
  min_train_date, max_train_date,
  case when n_obs >= 14 then sigma2 end as sigma2,
  case when n_obs >= 14 then y_tail end as y_tail,
  case when n_obs >= 14 then 'ok' else 'failed' end as status,
  date '2024-01-01' as calcdate
from {MODELS}
"""

DIAGNOSTIC_OVERLAY_SQL = f"""
select p.subject, p.day, p.sum_sales as actual, f.fitted, null::double as forecast,
  null::double as confint_lower, null::double as confint_upper
from {PANEL} p left join ({FIXED_ORDER_IN_SAMPLE_FIT_SQL}) f on p.subject = f.subject and p.day = f.day
union all
select subject, day, null, null, forecast, confint_lower, confint_upper
from {_forecast(['subject'], MODELS, clip=False)}
"""

_PAIR_PANEL = _panel(["subject", "brand"])
SUBJECT_BRAND_FORECAST_SQL = (
    f"select * from {_forecast(['subject', 'brand'], _models(['subject', 'brand'], _PAIR_PANEL))}")

_LISTED = ", ".join("'" + s.replace("'", "''") + "'" for s in DASHBOARD_SUBJECTS)

SERIES_MODEL_COVERAGE_SQL = f"""
select subject, count(*) as n_obs, (subject in ({_LISTED}) and count(*) >= 14) as has_model
from {PANEL} group by subject
"""

WIDE_FORECAST_TO_LONG_SQL = f"""
select * from ({FIXED_ORDER_FORECAST_SQL}) where subject in ({_LISTED})
"""

DASHBOARD_SUBJECT_MATRIX_SQL = f"""
with m as (select * from daily_sales),
u as (select day, subject, cast(sum(sum_sales) as bigint) as units from m
      where subject in ({_LISTED}) group by day, subject),
d as (select distinct day from u where subject = '{DASHBOARD_SUBJECTS[0]}'),
s as (select unnest([{_LISTED}]) as subject)
select d.day, s.subject, coalesce(u.units, 0) as units
from d cross join s left join u on u.day = d.day and u.subject = s.subject
"""

DASHBOARD_HISTORY_FORECAST_SQL = f"""
with m as (select * from daily_sales),
h as (select day, cast(sum(sum_sales) as bigint) as sum_sales, avg(avg_forPay) as avg_forPay
      from m where subject = '{DASHBOARD_FORECAST_SUBJECT}' group by day),
f as (select * from ({FIXED_ORDER_FORECAST_SQL}) where subject = '{DASHBOARD_FORECAST_SUBJECT}')
select coalesce(h.day, f.day) as day, h.sum_sales, h.avg_forPay, f.forecast, f.confint_lower,
  f.confint_upper
from h full outer join f on h.day = f.day
"""

# Units per subject and day, a NULL subject being its own group.
SUBJECT_DAILY_UNITS_SQL = "select subject, day, cast(sum(sum_sales) as bigint) as sum_sales from daily_sales group by all"

# Units and the plain mean of the rows' average payouts, per named subject and day.
SUBJECT_DAILY_UNITS_PAYOUT_SQL = """
select subject, day, cast(sum(sum_sales) as bigint) as sum_sales, avg(avg_forPay) as avg_forPay
from daily_sales where subject is not null group by subject, day
"""
