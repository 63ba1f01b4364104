"""Exploration and profiling queries written as plain SQL (DuckDB dialect) over the raw
tables, stating what :mod:`salesmart.operators.explore` and
:mod:`salesmart.operators.profile` return; the test suite compares the two."""

from __future__ import annotations

from salesmart.schemas import SALES

_SALE_TYPE = """case lower(substr(saleID, 1, 1)) when 's' then 'sale' when 'r' then 'return'
  when 'd' then 'surcharge' else 'other' end"""

SALE_TYPE_CLASSIFICATION_SQL = f"""
select saleID, {_SALE_TYPE} as sale_type from (select distinct saleID from sales_feed)
"""

BARCODE_DAY_SALETYPE_SUMMARY_SQL = f"""
select barcode, subject, cast(date as date) as day, techSize, {_SALE_TYPE} as sale_type,
  cast(sum(quantity) as bigint) as quantity,
  cast(sum(finishedPrice) as double) / nullif(count(finishedPrice), 0) as finishedPrice
from sales_feed
where barcode is not null and subject is not null and techSize is not null
group by all
"""

ITEM_UNITS_PRICES_BY_DAY_SQL = f"""
select day, barcode, quantity as units, abs(finishedPrice) as price, quantity > 0 as has_units
from ({BARCODE_DAY_SALETYPE_SUMMARY_SQL})
where subject = 'Ножи кухонные' and techSize = '0' and sale_type = 'sale'
"""

RAW_SALES_DRILLDOWN_SQL = """
select * from sales_feed
where cast(date as date) = date '2023-11-25' and barcode = '2040000000017'
"""

SUBJECT_SIZE_DRILLDOWN_SQL = """
select * from sales_feed
where subject = 'Футболки' and techSize = 'XL' and date >= timestamp '2023-11-01 00:00:00'
"""

BARCODE_SUBJECT_CONSISTENCY_SQL = """
select barcode, count(*) as n_subjects, list_sort(list(subject)) as subjects
from (select distinct barcode, subject from sales_feed
      where barcode is not null and subject is not null)
group by barcode having count(*) > 1
"""

DISTINCT_SUBJECTS_AND_SIZES_SQL = """
select (select count(*) from (select distinct subject from sales_feed)) as n_subjects,
       (select count(*) from (select distinct subject, techSize from sales_feed)) as n_subject_sizes
"""

RAW_TABLE_SHAPES_SQL = """
select 'sales_feed' as table_name, count(*) as n_rows, 29 as n_columns from sales_feed
union all select 'purchases', count(*), 19 from purchases
union all select 'stock', count(*), 20 from stock
union all select 'supplies', count(*), 13 from supplies
union all select 'settlement', count(*), 41 from settlement
"""

DUPLICATE_ROW_COUNTS_SQL = " union all ".join(
    f"select '{t}' as table_name, (select count(*) from {t}) as n_rows, "
    f"(select count(*) from (select distinct * from {t})) as n_distinct_rows, "
    f"(select count(*) from {t}) - (select count(*) from (select distinct * from {t})) "
    f"as n_duplicate_rows"
    for t in ("sales_feed", "purchases", "stock", "supplies", "settlement")
)

REVISED_SALES_LINES_SQL = f"""
with v as (select saleID, lastChangeDate, count(*) as copies from sales_feed
           group by {", ".join(f.name for f in SALES.fields)})
select saleID, cast(sum(copies) as bigint) as n_rows, count(*) as n_versions,
       min(lastChangeDate) as first_change, max(lastChangeDate) as last_change
from v group by saleID having count(*) > 1
"""

_NUMERIC = ["quantity", "totalPrice", "discountPercent", "orderId", "promoCodeDiscount",
            "incomeID", "odid", "spp", "forPay", "finishedPrice", "priceWithDisc", "nmId",
            "IsStorno"]
_STRING = ["supplierArticle", "techSize", "barcode", "warehouseName", "countryName",
           "oblastOkrugName", "regionName", "saleID", "subject", "category", "brand", "gNumber"]


def _profile_row(c: str) -> str:
    if c in _NUMERIC:
        stats = (f"min(cast({c} as double)), max(cast({c} as double)), "
                 f"avg(cast({c} as double)), stddev_samp(cast({c} as double))")
    else:
        stats = "null::double, null::double, null::double, null::double"
    return (f"select '{c}' as column_name, count(*) as n_rows, count(*) - count({c}) as n_missing, "
            f"count(distinct {c}) as n_distinct, {stats} from sales_feed")


COLUMN_PROFILE_SQL = " union all ".join(_profile_row(f.name) for f in SALES.fields)

COLUMN_TOP_VALUES_SQL = "select column_name, rank, value, count from (" + " union all ".join(
    f"select '{c}' as column_name, cast(row_number() over (order by count(*) desc, "
    f"{c} collate \"binary\" asc) as int) as rank, {c} as value, count(*) as count "
    f"from sales_feed where {c} is not null group by {c}"
    for c in _STRING
) + ") where rank <= 10"


def _hist(c: str) -> str:
    v = f"cast({c} as double)"
    return f"""
select '{c}' as column_name, b.i as bin, s.lo + b.i * s.w as lower, s.lo + (b.i + 1) * s.w as upper,
  (select count(*) from sales_feed t where {c} is not null and
     ((s.w = 0) or ({v} >= s.lo + b.i * s.w and ({v} < s.lo + (b.i + 1) * s.w or (b.i = 9 and {v} <= s.hi))))) as count
from (select min({v}) as lo, max({v}) as hi, (max({v}) - min({v})) / 10 as w from sales_feed) s,
     range(10) b(i)
where s.lo is not null and (s.w > 0 or b.i = 0)"""


COLUMN_HISTOGRAMS_SQL = " union all ".join(_hist(c) for c in _NUMERIC)

# Weekly settlement report totals, copies of a line counted once.
SETTLEMENT_BY_REPORT_SQL = """
select realizationreport_id, count(*) as n_lines,
  min(try_strptime(substr(rr_dt, 1, 10), '%Y-%m-%d')::date) as first_day,
  max(try_strptime(substr(rr_dt, 1, 10), '%Y-%m-%d')::date) as last_day,
  cast(coalesce(sum(delivery_amount), 0) as bigint) as deliveries,
  cast(coalesce(sum(return_amount), 0) as bigint) as returns,
  sum(retail_amount) as retail_amount, sum(ppvz_for_pay) as for_pay,
  sum(delivery_rub) as delivery_rub, sum(ppvz_vw) as commission
from (select distinct * from settlement) group by realizationreport_id
"""

# Daily ordered and cancelled units per subject from the latest version of each order
# line in order history.
ORDER_CANCELLATIONS_SQL = """
with d as (select distinct * from purchases where odid is not null),
r as (select *, rank() over (partition by odid order by lastChangeDate desc nulls last) as rk from d)
select subject, cast(date as date) as day,
  cast(sum(case when quantity > 0 then quantity else 0 end) as bigint) as ordered_units,
  cast(sum(case when quantity > 0 and coalesce(isCancel, false) then quantity else 0 end) as bigint)
    as cancelled_units,
  cast(sum(case when quantity > 0 and coalesce(isCancel, false) then quantity else 0 end) as double)
    / nullif(sum(case when quantity > 0 then quantity else 0 end), 0) as cancelled_share
from r where rk = 1 and subject is not null group by subject, cast(date as date)
"""

_ASSOC_N = ["quantity", "totalPrice", "discountPercent", "promoCodeDiscount", "spp",
            "forPay", "finishedPrice", "priceWithDisc"]
_ASSOC_C = ["subject", "category", "brand", "techSize", "warehouseName", "countryName",
            "regionName"]


def _pearson(a: str, b: str) -> str:
    x, y = f"cast({a} as double)", f"cast({b} as double)"
    return (f"select '{a}' as col_a, '{b}' as col_b, 'pearson' as kind, "
            f"case when var_pop({x}) = 0 or var_pop({y}) = 0 then null else corr({x}, {y}) end as value "
            f"from sales_feed where {a} is not null and {b} is not null")


def _entropy(counts: str) -> str:
    return f"(select ln(sum(n)) - sum(n * ln(n)) / sum(n) from {counts})"


def _uncertainty(a: str, b: str) -> str:
    j = f"(select {a}, {b}, count(*)::double as n from sales_feed where {a} is not null and {b} is not null group by {a}, {b})"
    ha = _entropy(f"(select sum(n) as n from {j} group by {a})")
    hb = _entropy(f"(select sum(n) as n from {j} group by {b})")
    hab = _entropy(j)
    return (f"select '{a}' as col_a, '{b}' as col_b, 'uncertainty' as kind, "
            f"case when {ha} > 1e-12 then greatest(0.0, {ha} + {hb} - {hab}) / {ha} end as value")


def _ratio(a: str, b: str) -> str:
    x = f"cast({a} as double)"
    rows = f"(select {b} as g, {x} as x from sales_feed where {a} is not null and {b} is not null)"
    return (f"select '{a}' as col_a, '{b}' as col_b, 'correlation_ratio' as kind, "
            f"case when t.ss > 0 then sqrt(greatest(0.0, 1 - w.ss / t.ss)) end as value "
            f"from (select count(*) * var_pop(x) as ss from {rows}) t, "
            f"(select sum(c * v) as ss from (select count(*) as c, var_pop(x) as v from {rows} group by g)) w")


# Pairwise associations between sales columns over rows where both are non-NULL.
COLUMN_ASSOCIATIONS_SQL = " union all ".join(
    [_pearson(a, b) for i, a in enumerate(_ASSOC_N) for b in _ASSOC_N[i + 1:]]
    + [_uncertainty(a, b) for a in _ASSOC_C for b in _ASSOC_C if a != b]
    + [_ratio(a, b) for a in _ASSOC_N for b in _ASSOC_C]
)
