"""The daily sales mart by plain loops over small tables, to compare the Spark job with."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import product

from oracle import _close, _norm
from salesmart.operators.mart import DAILY_SALES_COLUMNS

KEY = ["supplierArticle", "techSize", "barcode", "subject", "category", "brand"]
PRICES = {"totalPrice": "totalPrice", "pricewithdisc": "priceWithDisc", "forPay": "forPay", "finishedPrice": "finishedPrice"}
STORED = ["quantity", "isSupply", "isRealization", "quantityFull", "quantityNotInOrders", "inWayToClient",
          "inWayFromClient", "daysOnSite"]
FIRST, LAST = dt.date(2021, 1, 1), dt.date(2023, 12, 31)


def _sum(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def _mean(values, n):
    total = _sum(values)
    return float(total) / n if n and total is not None else None


def _times(row, column):
    return None if row[column] is None else row["quantity"] * row[column]


def sales_measures(rows):
    """Of one key's sales lines on one day: units and money sold and returned, mean prices per sold line."""
    sign = [0 if not r["quantity"] else 1 if r["quantity"] > 0 else -1 for r in rows]
    out = {"sum_sales": sum(r["quantity"] for r, s in zip(rows, sign) if s > 0),
           "sum_returned": -sum(r["quantity"] for r, s in zip(rows, sign) if s < 0)}
    for name, column in PRICES.items():
        out[f"avg_{name}"] = _mean([r[column] if s > 0 else 0 for r, s in zip(rows, sign)], sign.count(1))
        out[f"sum_q_{name}"] = _sum([_times(r, column) if s > 0 else 0 for r, s in zip(rows, sign)])
        back = _sum([_times(r, column) if s < 0 else 0 for r, s in zip(rows, sign)])
        out[f"sum_q_{name}_returned"] = None if back is None else abs(back)
    return out


def order_measures(rows):
    prices = [r["totalPrice"] for r in rows]
    paid = [p for p in prices if p is not None and p > 0]
    return {"sum_q_purchased": sum(max(r["quantity"] or 0, 0) for r in rows),
            "avg_totalPrice_purchased": float(sum(paid)) / len(paid) if paid else None}


def stock_measures(rows):
    out = {f"sum_{c}_storage": _sum(r[c] for r in rows) for c in STORED}
    for c in ("Price", "Discount"):
        out[f"avg_{c}_storage"] = _mean([r[c] for r in rows], sum(r[c] is not None for r in rows))
    return out


def delivery_measures(rows):
    return {"sum_q_supplies": _sum(r["quantity"] for r in rows)}


def by_day(rows, key, time, measures):
    """{(key values, day): measures} of all rows."""
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in key), r[time] and r[time].date()].append(r)
    return {group: measures(found) for group, found in groups.items()}


def mart_rows(sales, orders, stock, supplies=None, full_key=False, keep_orders=False):
    """The mart's rows as tuples in column order, for the three years from 2021."""
    place = KEY[:3]
    sets = [(KEY, by_day(sales, KEY, "date", sales_measures)), (KEY, by_day(orders, KEY, "date", order_measures)),
            (place, by_day(stock, place, "lastChangeDate", stock_measures)),
            (place, by_day(stock if supplies is None else supplies, place, "lastChangeDate", delivery_measures))]
    matching = []
    for key, found in sets:
        index = defaultdict(lambda: defaultdict(list))
        for (values, day), measures in found.items():
            if day and FIRST <= day <= LAST and (full_key or None not in values[:2]):
                index[values if full_key else values[:2]][day].append(measures)
        matching.append((len(key) if full_key else 2, index))
    out = []
    for sku in {tuple(r[k] for k in KEY) for rows in (sales, orders, stock) for r in rows}:
        days = [index.get(sku[:width], {}) for width, index in matching]
        for day in set().union(*days):
            for parts in product(*(d.get(day, [{}]) for d in days)):
                row = dict(zip(KEY, sku)) | {"day": day}
                for part in parts:
                    row |= part
                activity = [c for c in DAILY_SALES_COLUMNS if c.startswith("sum_") and (keep_orders or c != "sum_q_purchased")]
                if any(row.get(c) for c in activity):
                    out.append(tuple(0 if row.get(c) is None and c.startswith("sum_") and c != "sum_q_supplies"
                                     or row.get(c) is None and c.endswith("_storage") else row.get(c)
                                     for c in DAILY_SALES_COLUMNS))
    return out


def assert_same_rows(got, want):
    def plain(rows):
        return sorted((tuple(float(f"{float(x):.8g}") if hasattr(x, "__abs__") else _norm(x) for x in r) for r in rows), key=repr)

    got, want = plain(got), plain(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
