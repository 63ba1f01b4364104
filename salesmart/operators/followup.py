"""What became of orders, payouts and stock: outcomes per order month, promised against settled
payouts, and days without stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_OUTCOMES_SQL = """
with latest as (
    select odid, arg_max(struct_pack(subject := subject, date := date, cancelled := isCancel), lastChangeDate) as o
    from purchases group by odid),
lines as (
    select odid, bool_or(lower(saleID[1]) = 's') as sold, bool_or(lower(saleID[1]) = 'r') as returned
    from sales_feed group by odid)
select o.subject, date_trunc('month', o.date)::date as month, count(*) as orders,
    count(*) filter (o.cancelled) as cancelled, count(*) filter (sold) as sold, count(*) filter (returned) as returned,
    count(*) filter (not o.cancelled and not coalesce(sold, false) and not coalesce(returned, false)) as open
from latest left join lines using (odid) group by all
"""

SETTLEMENT_RECONCILIATION_SQL = """
with sales as (
    select odid, count(*) as n, sum(coalesce(pay, 0)) as pay
    from (select unnest(arg_max(struct_pack(odid := odid, pay := forPay), lastChangeDate)) from sales_feed group by saleID)
    where odid is not null group by odid),
paid as (
    select rid as odid, count(*) as n, sum(coalesce(pay, 0)) as pay
    from (select rrd_id, any_value(rid) as rid, any_value(ppvz_for_pay) as pay from settlement group by rrd_id)
    where rid is not null group by rid)
select odid, coalesce(s.n, 0), coalesce(p.n, 0), coalesce(s.pay, 0), coalesce(p.pay, 0),
    coalesce(p.pay, 0) - coalesce(s.pay, 0),
    case when p.n is null then 'unsettled' when s.n is null then 'unsold' when p.pay = s.pay then 'match' else 'differs' end
from sales s full join paid p using (odid)
"""

STOCK_OUT_DAYS_SQL = """
with snapshots as (
    select barcode, warehouseName as place, lastChangeDate as taken, sum(quantity) as units
    from (select distinct * from stock) where lastChangeDate < '2024-01-01' group by all),
days as (
    select barcode, unnest(generate_series(min(taken)::date, date '2023-12-31', interval 1 day))::date as day
    from snapshots group by barcode),
places as (select distinct barcode, place from snapshots),
held as (
    select d.barcode, d.day, sum(s.units) as units
    from days d join places p using (barcode)
    asof join snapshots s on s.barcode = d.barcode and s.place = p.place and s.taken < d.day + interval 1 day
    group by all)
select barcode, min(day), count(*), count(*) filter (units <= 0), max(day) filter (units <= 0), arg_max(units, day)
from held group by barcode
"""


def _starts(letter: str) -> Column:
    return F.max(F.lower(F.substring("saleID", 1, 1)) == letter)


def order_outcomes(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Orders per subject and month of order, and how many were cancelled, sold, returned or are open.

    An order is the latest version of its ``odid``; sale and return lines belong to it by ``odid``.
    """
    latest = orders.groupBy("odid").agg(F.max(F.struct("lastChangeDate", "date", "subject", "isCancel")).alias("o"))
    lines = sales.where("odid is not null").groupBy("odid").agg(_starts("s").alias("sold"), _starts("r").alias("returned"))
    cancelled, sold, returned = (F.coalesce(c, F.lit(False)) for c in (F.col("o.isCancel"), F.col("sold"), F.col("returned")))
    return (
        latest.join(lines, "odid", "left")
        .groupBy(F.col("o.subject").alias("subject"), F.trunc("o.date", "month").alias("month"))
        .agg(F.count("*").alias("orders"), F.count_if(cancelled).alias("cancelled"), F.count_if(sold).alias("sold"),
             F.count_if(returned).alias("returned"), F.count_if(~(cancelled | sold | returned)).alias("open"))
    )


def _side(lines: DataFrame, prefix: str, payout: str) -> DataFrame:
    amount = F.coalesce(F.col("line.pay"), F.lit(0)).cast("decimal(38,4)")
    return lines.where("line.odid is not null").groupBy(F.col("line.odid").alias("odid")).agg(
        F.count("*").alias(f"{prefix}_lines"), F.sum(amount).alias(payout))


def settlement_reconciliation(sales: DataFrame, settlement: DataFrame) -> DataFrame:
    """Promised and settled payout of every order line found in the sales or the settlement reports.

    Only the latest version of a sale line and one copy of a report line count.
    """
    promised = sales.groupBy("saleID").agg(
        F.max(F.struct("lastChangeDate", "odid", F.col("forPay").alias("pay"))).alias("line"))
    paid = settlement.groupBy("rrd_id").agg(
        F.max(F.struct(F.col("rid").alias("odid"), F.col("ppvz_for_pay").alias("pay"))).alias("line"))
    both = _side(promised, "sale", "expected_payout").join(_side(paid, "settlement", "settled_payout"), "odid", "full")
    both = both.na.fill(0, ["sale_lines", "settlement_lines"]).withColumns(
        {c: F.coalesce(c, F.lit(0).cast("decimal(38,4)")) for c in ("expected_payout", "settled_payout")})
    difference = F.col("settled_payout") - F.col("expected_payout")
    status = (F.when(F.col("settlement_lines") == 0, "unsettled").when(F.col("sale_lines") == 0, "unsold")
              .when(difference == 0, "match").otherwise("differs"))
    return both.select("odid", "sale_lines", "settlement_lines", "expected_payout", "settled_payout",
                       difference.cast("decimal(38,4)").alias("difference"), status.alias("status"))


def stock_out_days(stock: DataFrame, last_day: str) -> DataFrame:
    """Days up to ``last_day`` that each barcode ended without stock in any warehouse.

    A warehouse's stock holds until its next snapshot. Only days on which stock changes become
    rows; each stands for the days until the next change.
    """
    day, end = F.to_date("lastChangeDate"), F.lit(last_day).cast("date")
    place = ["barcode", "warehouseName"]
    snapshots = stock.where(day <= end).distinct().groupBy(*place, "lastChangeDate").agg(F.sum("quantity").alias("units"))
    closing = snapshots.groupBy(*place, day.alias("day")).agg(F.max_by("units", "lastChangeDate").alias("units"))
    before = F.lag("units", 1, 0).over(Window.partitionBy(*place).orderBy("day"))
    changes = closing.select("barcode", "day", (F.col("units") - before).alias("change")).groupBy("barcode", "day").agg(
        F.sum("change").alias("change"))
    in_order = Window.partitionBy("barcode").orderBy("day")
    spans = changes.select(
        "barcode", "day", F.sum("change").over(in_order).alias("units"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), end).alias("until"))
    length, out = F.date_diff("until", "day") + 1, F.col("units") <= 0
    return spans.groupBy("barcode").agg(
        F.min("day").alias("first_day"), F.sum(length).cast("bigint").alias("days"),
        F.sum(F.when(out, length).otherwise(0)).cast("bigint").alias("days_out"),
        F.max(F.when(out, F.col("until"))).alias("last_out"), F.max_by("units", "day").alias("last_stock"))
