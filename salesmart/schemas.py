"""Column lists and types of the feed tables and of the derived tables.

All columns are nullable. Money is ``decimal(18,4)`` so that sums do not depend on
the order rows are added in, and feed times are ``timestamp_ntz``: days follow the
marketplace's clock, never the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


_SIMPLE = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
}


def parse_type(text: str) -> T.DataType:
    """Parse the few type names used here (no session needed, unlike ``fromDDL``)."""
    text = text.strip()
    if text in _SIMPLE:
        return _SIMPLE[text]
    if text.startswith("decimal("):
        p, s = text[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    if text.startswith("array<"):
        return T.ArrayType(parse_type(text[len("array<"):-1]))
    if text.startswith("map<"):
        k, v = text[len("map<"):-1].split(",", 1)
        return T.MapType(parse_type(k), parse_type(v))
    raise ValueError(f"unsupported type {text!r}")


def _split_top(spec: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in spec:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]


def _struct(spec: str) -> T.StructType:
    """Build a StructType from ``name type, name type, ...`` text."""
    fields = []
    for part in _split_top(spec):
        name, typ = part.split(None, 1)
        fields.append(T.StructField(name, parse_type(typ), True))
    return T.StructType(fields)


struct_of = _struct


# One version of a sale, return or adjustment line.
SALES = _struct(
    "date timestamp_ntz, lastChangeDate timestamp_ntz, supplierArticle string, techSize string, "
    "barcode string, quantity bigint, totalPrice decimal(18,4), discountPercent int, "
    "isSupply boolean, isRealization boolean, orderId bigint, promoCodeDiscount double, "
    "warehouseName string, countryName string, oblastOkrugName string, regionName string, "
    "incomeID bigint, saleID string, odid bigint, spp double, forPay decimal(18,4), "
    "finishedPrice decimal(18,4), priceWithDisc decimal(18,4), nmId bigint, subject string, "
    "category string, brand string, IsStorno int, gNumber string"
)

# One version of a customer order line.
PURCHASES = _struct(
    "date timestamp_ntz, lastChangeDate timestamp_ntz, supplierArticle string, techSize string, "
    "barcode string, quantity bigint, totalPrice decimal(18,4), discountPercent int, "
    "warehouseName string, oblast string, incomeID bigint, odid bigint, nmId bigint, "
    "subject string, category string, brand string, isCancel boolean, cancel_dt string, "
    "gNumber string"
)

# Stock of a barcode in a warehouse at lastChangeDate.
STOCK = _struct(
    "lastChangeDate timestamp_ntz, supplierArticle string, techSize string, barcode string, "
    "quantity bigint, isSupply boolean, isRealization boolean, quantityFull bigint, "
    "quantityNotInOrders bigint, warehouseName string, inWayToClient bigint, "
    "inWayFromClient bigint, nmId bigint, subject string, category string, daysOnSite bigint, "
    "brand string, SCCode string, Price decimal(18,4), Discount decimal(18,4)"
)

# One version of an inbound delivery line.
SUPPLIES = _struct(
    "incomeId bigint, number string, date timestamp_ntz, lastChangeDate timestamp_ntz, "
    "supplierArticle string, techSize string, barcode string, quantity bigint, "
    "totalPrice decimal(18,4), dateClose timestamp_ntz, warehouseName string, nmId bigint, "
    "status string"
)

# Settlement-report line; the feed itself has an open schema.
SETTLEMENT = _struct(
    "realizationreport_id bigint, suppliercontract_code string, rid bigint, rr_dt string, "
    "rrd_id bigint, gi_id bigint, subject_name string, NM_id bigint, brand_name string, "
    "sa_name string, ts_name string, doc_type_name string, retail_price decimal(18,4), "
    "retail_amount decimal(18,4), sale_percent double, commission_percent double, "
    "office_name string, supplier_oper_name string, order_dt string, sale_dt string, "
    "shk_id bigint, retail_price_withdisc_rub decimal(18,4), delivery_amount bigint, "
    "return_amount bigint, delivery_rub decimal(18,4), gi_box_type_name string, "
    "product_discount_for_report double, supplier_promo double, ppvz_spp_prc double, "
    "ppvz_kvw_prc_base double, ppvz_kvw_prc double, ppvz_sales_commission decimal(18,4), "
    "ppvz_for_pay decimal(18,4), ppvz_reward decimal(18,4), ppvz_vw decimal(18,4), "
    "ppvz_vw_nds decimal(18,4), ppvz_office_id bigint, ppvz_office_name string, "
    "ppvz_supplier_id bigint, ppvz_supplier_name string, ppvz_inn string"
)

FEED_PAYLOADS = _struct(
    "payload_id bigint, feed string, fetched_at timestamp_ntz, date_from string, flag int, "
    "http_status int, body string"
)

# Feed name in the landed payloads -> history table name and its schema.
FEED_TABLES = {
    "sales": "sales_feed",
    "orders": "purchases",
    "stocks": "stock",
    "incomes": "supplies",
    "report": "settlement",
}
TABLE_SCHEMAS = {
    "sales_feed": SALES,
    "purchases": PURCHASES,
    "stock": STOCK,
    "supplies": SUPPLIES,
    "settlement": SETTLEMENT,
}
FEED_SCHEMAS = {feed: TABLE_SCHEMAS[table] for feed, table in FEED_TABLES.items()}

# The six columns that identify a product line (SKU key).
SKU_KEY = ["supplierArticle", "techSize", "barcode", "subject", "category", "brand"]
# Stock is grouped without the descriptive part of the key.
STOCK_KEY = ["supplierArticle", "techSize", "barcode"]

# Training panel and forecasts.
PANEL = _struct("subject string, day date, sum_sales double")
FORECAST = _struct(
    "subject string, day date, forecast double, confint_lower double, confint_upper double"
)

DAILY_SALES_COLUMNS = [
    "supplierArticle", "techSize", "subject", "category", "brand", "barcode", "day",
    "avg_totalPrice", "avg_pricewithdisc", "avg_forPay", "avg_finishedPrice",
    "sum_sales", "sum_returned", "sum_q_purchased", "sum_q_supplies",
    "sum_q_totalPrice", "sum_q_pricewithdisc", "sum_q_forPay", "sum_q_finishedPrice",
    "sum_q_totalPrice_returned", "sum_q_pricewithdisc_returned", "sum_q_forPay_returned",
    "sum_q_finishedPrice_returned",
    "sum_quantity_storage", "sum_isSupply_storage", "sum_isRealization_storage",
    "sum_quantityFull_storage", "sum_quantityNotInOrders_storage",
    "sum_inWayToClient_storage", "sum_inWayFromClient_storage", "sum_daysOnSite_storage",
    "avg_Price_storage", "avg_Discount_storage",
]
