"""Landed-response parsing, history merges and upserts written as plain SQL (DuckDB
dialect, JSON extension) over ``feed_payloads`` and the history tables, stating what
:mod:`salesmart.sources.payloads` and the ingestion jobs return."""

from __future__ import annotations

from pyspark.sql import types as T

from salesmart import schemas

_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"

_REASON = """case
  when coalesce(http_status, -1) <> 200 then 'http_status'
  when trim(coalesce(body, '')) = '' then 'empty'
  when not json_valid(body) then 'malformed'
  when json_type(body) <> 'ARRAY' then 'not_array'
end"""

PAYLOAD_QUARANTINE_SQL = f"""
select payload_id, feed, http_status, reason from (
  select *, {_REASON} as reason from feed_payloads) where reason is not null
"""

_RECORDS = f"""
select payload_id, feed, unnest(from_json(body, '["JSON"]')) as rec
from (select *, {_REASON} as reason from feed_payloads) where reason is null"""


def _sql_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"decimal({dtype.precision},{dtype.scale})"
    return {T.LongType: "bigint", T.IntegerType: "integer", T.DoubleType: "double",
            T.StringType: "varchar", T.BooleanType: "boolean",
            T.TimestampNTZType: "timestamp"}[type(dtype)]


def _typed(name: str, dtype: T.DataType) -> str:
    v = f"json_extract_string(rec, '$.\"{name}\"')"
    if "date" in name.lower() and isinstance(dtype, T.TimestampNTZType):
        return f"case when regexp_full_match({v}, '{_TS}') then try_cast({v} as timestamp) end"
    if isinstance(dtype, T.StringType):
        return v
    if isinstance(dtype, T.BooleanType):
        return (f"case when lower(trim({v})) in ('true', '1') then true "
                f"when lower(trim({v})) in ('false', '0') then false end")
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return (f"case when regexp_full_match(trim({v}), '^-?\\d+$') "
                f"then try_cast(trim({v}) as {_sql_type(dtype)}) end")
    return f"try_cast(trim({v}) as {_sql_type(dtype)})"


def parse_sql(feed: str, with_payload_id: bool = True, extra: bool = False) -> str:
    schema = schemas.FEED_SCHEMAS[feed]
    cols = [f"{_typed(f.name, f.dataType)} as \"{f.name}\"" for f in schema.fields]
    if with_payload_id:
        cols.append("payload_id")
    if extra:
        known = ", ".join(f"'{f.name}'" for f in schema.fields)
        keys = f"list_filter(json_keys(rec), lambda k: not list_contains([{known}], k))"
        cols.append(
            f"case when len({keys}) > 0 then map_from_entries(list_transform({keys}, "
            f"lambda k: struct_pack(k := k, v := json_extract_string(rec, '$.\"' || k || '\"')))) end "
            f"as extra_fields")
    return f"select {', '.join(cols)} from ({_RECORDS}) where feed = '{feed}'"


PARSE_SALES_PAYLOADS_SQL = parse_sql("sales")
PARSE_ORDER_PAYLOADS_SQL = parse_sql("orders")
PARSE_STOCK_PAYLOADS_SQL = parse_sql("stocks")
PARSE_SUPPLY_PAYLOADS_SQL = parse_sql("incomes")
PARSE_SETTLEMENT_PAYLOADS_SQL = parse_sql("report", extra=True)


def merge_sql(feed: str) -> str:
    table = schemas.FEED_TABLES[feed]
    return f"select * from {table} union select * from ({parse_sql(feed, with_payload_id=False)})"


MERGE_SALES_HISTORY_SQL = merge_sql("sales")
MERGE_ORDER_HISTORY_SQL = merge_sql("orders")
MERGE_STOCK_HISTORY_SQL = merge_sql("stocks")
MERGE_SUPPLY_HISTORY_SQL = merge_sql("incomes")


def upsert_sql(feed: str, key: str, drop_null_key: bool) -> str:
    table = schemas.FEED_TABLES[feed]
    cols = ", ".join(f'"{c}"' for c in schemas.FEED_SCHEMAS[feed].fieldNames())
    where = f"where {key} is not null" if drop_null_key else ""
    return f"""
with d as ({merge_sql(feed)}),
r as (select *, rank() over (partition by {key} order by lastChangeDate desc nulls last) as rk
      from d {where})
select {cols} from r where rk = 1"""


SALES_LATEST_VERSION_UPSERT_SQL = upsert_sql("sales", "saleID", False)
ORDER_LATEST_VERSION_UPSERT_SQL = upsert_sql("orders", "odid", True)

PAYLOAD_FIELD_REPORT_SQL = f"""
with f as (
  select feed, unnest(json_keys(rec)) as field, rec from ({_RECORDS})),
v as (select feed, field, json_extract(rec, '$."' || field || '"') as raw,
             json_extract_string(rec, '$."' || field || '"') as value from f),
s as ({" union all ".join(
    f"select '{feed}' as feed, '{name}' as field"
    for feed, table in schemas.FEED_TABLES.items()
    for name in schemas.TABLE_SCHEMAS[table].fieldNames())})
select v.feed, v.field, count(*) as n_records,
  count(*) filter (where json_type(raw) = 'NULL') as n_null,
  bool_or(s.field is not null) as in_schema,
  contains(lower(v.field), 'date') as is_date,
  count(*) filter (where contains(lower(v.field), 'date') and json_type(raw) <> 'NULL'
     and (not regexp_full_match(value, '{_TS}') or try_cast(value as timestamp) is null)) as n_bad_dates
from v left join s on s.feed = v.feed and s.field = v.field
group by v.feed, v.field
"""

SETTLEMENT_CAPPED_EXTRACT_SQL = """
select * from settlement
where try_strptime(substr(rr_dt, 1, 10), '%Y-%m-%d')::date between date '2021-01-01' and date '2023-12-31'
order by rrd_id limit 100000
"""

# Display labels of the five raw tables' columns; a table where two columns would share
# a label yields no rows.
RELABEL_COLUMNS_SQL = """
with c as (
  select c.table_name, c.column_name, cast(c.ordinal_position as integer) as position,
    case when l.label is not null and length(l.label) <= 50 then l.label else c.column_name end as label
  from information_schema.columns c left join column_labels l on l.field = c.column_name
  where c.table_name in ('sales_feed', 'purchases', 'stock', 'supplies', 'settlement')),
bad as (select table_name from c group by table_name, label having count(*) > 1)
select * from c where table_name not in (select table_name from bad)
"""

_USABLE = f"select *, {_REASON} as reason from feed_payloads"

# Per feed: usable responses and their records, as the ingest stream appends them.
STREAMING_FEED_INGEST_SQL = f"""
select feed, count(*) as payloads_used, cast(sum(json_array_length(body)) as bigint) as records_appended
from ({_USABLE}) where reason is null group by feed
"""

_FEEDS = " union all ".join(
    f"select '{feed}' as feed, '{table}' as table_name, (select count(*) from {table}) as rows_before"
    for feed, table in schemas.FEED_TABLES.items())


def _after(feed: str) -> str:
    table = schemas.FEED_TABLES[feed]
    if feed == "report":
        return "case when s.records_read > 0 then s.records_read else f.rows_before end"
    return (f"case when s.payloads_used > 0 then (select count(*) from ({merge_sql(feed)})) "
            f"else f.rows_before end")


# Status of a full refresh over every landed response, starting from the tables.
FULL_HISTORY_REFRESH_SQL = f"""
with f as ({_FEEDS}),
s as (select feed, count(*) filter (where reason is null) as payloads_used,
        count(*) filter (where reason is not null) as payloads_rejected,
        coalesce(sum(case when reason is null then json_array_length(body) end), 0) as records_read
      from ({_USABLE}) group by feed)
select f.feed, coalesce(s.payloads_used, 0) as payloads_used,
  coalesce(s.payloads_rejected, 0) as payloads_rejected,
  cast(coalesce(s.records_read, 0) as bigint) as records_read, f.rows_before,
  case f.feed {" ".join(f"when '{feed}' then {_after(feed)}" for feed in schemas.FEED_TABLES)} end
    as rows_after
from f left join s on f.feed = s.feed
"""


def _window_rows(feed: str) -> str:
    schema = schemas.FEED_SCHEMAS[feed]
    typed = {f.name: _typed(f.name, f.dataType) for f in schema.fields}
    if feed in ("sales", "orders"):
        keep = f"cast({typed['date']} as date) = d"
    elif feed in ("stocks", "incomes"):
        keep = f"cast({typed['lastChangeDate']} as date) >= d"
    else:
        keep = "try_strptime(substr(json_extract_string(rec, '$.rr_dt'), 1, 10), '%Y-%m-%d')::date >= d"
    return f"""
select '{feed}' as feed, d as window_day, count(*) filter (where {keep}) as rows_appended
from (select cast(date_from as date) as d, unnest(from_json(body, '["JSON"]')) as rec
      from ({_USABLE}) where reason is null and flag = 1 and feed = '{feed}')
group by d"""


# Rows the daily load appends per feed and window day (days with a used response whose
# body is empty report 0).
DAILY_INCREMENTAL_LOAD_SQL = f"""
with r as ({" union all ".join(_window_rows(f) for f in schemas.FEED_TABLES)}),
w as (select distinct feed, cast(date_from as date) as window_day from ({_USABLE})
      where reason is null and flag = 1)
select w.feed, w.window_day, cast(coalesce(r.rows_appended, 0) as bigint) as rows_appended
from w left join r on r.feed = w.feed and r.window_day = w.window_day
"""

RAW_BACKUP_EXPORT_SQL = " union all ".join(
    f"select '{t}' as table_name, count(*) as rows_written, true as ok from {t}"
    for t in ("sales_feed", "purchases", "stock", "supplies"))

# Each distinct sales row once.
STREAMING_HISTORY_DEDUP_SQL = "select distinct * from sales_feed"

STREAMING_SUBJECT_DAILY_UNITS_SQL = """
select subject, cast(date as date) as day,
  cast(sum(case when quantity > 0 then quantity else 0 end) as bigint) as units,
  cast(abs(sum(case when quantity < 0 then quantity else 0 end)) as bigint) as returned
from sales_feed where subject is not null group by subject, cast(date as date)
"""
