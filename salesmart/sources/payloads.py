"""Landed feed responses (``feed_payloads``) into typed feed rows.

Each landed HTTP response is one row: ``payload_id, feed, fetched_at, date_from, flag,
http_status, body``. A response is *usable* when its status is 200 and its body is a
JSON array (possibly empty); each element that is an object is one flat record.

Bodies are read element by element in Arrow batches, one response per row. Spark's own JSON
functions give up a whole array at the first element of another type and write numbers
anew (``10000000.0`` as ``1.0E7``). Field names match exactly (``Barcode`` does not fill
``barcode``), and every value arrives as text: a JSON string as its characters, other values as
written. The typing below decides what converts: numbers may be quoted, flags may be
true/false, 1/0 or their text forms, and a field whose lower-cased name contains ``date`` is a
zone-less timestamp written ``yyyy-mm-ddThh:mm:ss``. Anything that does not convert becomes
NULL rather than failing the feed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import schemas
from salesmart.functions.columns import to_bool
from salesmart.sources.package import ship_package

TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def feed_ts(raw: Column) -> Column:
    """A ``yyyy-mm-ddThh:mm:ss`` text as timestamp_ntz; other text gives NULL."""
    return F.when(raw.rlike(TS_PATTERN), raw.try_cast("timestamp_ntz"))


def typed_value(raw: Column, name: str, dtype: T.DataType) -> Column:
    """Convert one text field to its column type (NULL when it does not convert)."""
    if "date" in name.lower() and isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return feed_ts(raw)
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.BooleanType):
        return to_bool(raw)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # Integral text only; "3" and 3 both give 3.
        return F.when(F.trim(raw).rlike(r"^-?\d+$"), F.trim(raw).try_cast(dtype))
    return F.trim(raw).try_cast(dtype)


class _Number(str):
    """A JSON number as written."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_READER = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_refuse)


def _as_json(value) -> str:
    """A parsed value as JSON text, with numbers as written."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_as_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)


def _field_text(value) -> str | None:
    return value if value is None or isinstance(value, str) else _as_json(value)


def read_body(status: int | None, body: str | None) -> tuple[str | None, list | None]:
    """Why a response is not usable, or None and its records as lists of (field, text).

    Tested in order: status, empty body, invalid JSON, JSON that is not an array.
    """
    if status != 200:
        return "http_status", None
    if not body or body.isspace():
        return "empty", None
    try:
        found = _READER.decode(body)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(found, list):
        return "not_array", None
    return None, [[(name, _field_text(value)) for name, value in record.items()] for record in found if isinstance(record, dict)]


def _whole_characters(records: list | None) -> list | None:
    """Records without halves of surrogate pairs, which JSON can escape but UTF-8 can't hold."""
    def whole(text: str | None) -> str | None:
        return text if text is None else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    return records and [[(whole(name), whole(value)) for name, value in record] for record in records]


def _read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the body, by its reason and records; one response at a time."""
    kind = pa.list_(pa.map_(pa.string(), pa.string()))
    for batch in batches:
        status = batch.schema.get_field_index("http_status")
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            body = row.column(row.num_columns - 1)[0].as_py()
            reason, records = read_body(row.column(status)[0].as_py(), body)
            if records and "\\ud" in body.lower():
                records = _whole_characters(records)
            yield pa.record_batch([*row.columns[:-1], pa.array([reason], pa.string()), pa.array([records], kind)],
                                  names=[*row.schema.names[:-1], "reason", "records"])


def classify(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``reason`` (NULL for usable ones) and ``records`` instead of ``body``: its
    records (NULL for unusable ones; empty when no element is a record). Rows that are classified already stay as they are."""
    if "records" in payloads.columns:
        return payloads
    ship_package(payloads.sparkSession)
    others = payloads.drop("body")
    schema = T.StructType(list(others.schema)).add("reason", "string").add(
        "records", T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    return payloads.select(*others.columns, "body").mapInArrow(_read_bodies, schema)


def quarantine(payloads: DataFrame) -> DataFrame:
    """Every unusable response with the reason it was set aside."""
    return (classify(payloads).where(F.col("reason").isNotNull())
            .select("payload_id", "feed", "http_status", "reason"))


def usable(payloads: DataFrame) -> DataFrame:
    """Usable responses, each with its parsed ``records``."""
    return classify(payloads).where(F.col("reason").isNull()).drop("reason")


def records(payloads: DataFrame, feed: str | None = None) -> DataFrame:
    """One row per record of the usable responses: payload columns plus ``rec``.
    ``payloads`` may be raw or already classified (then it is not parsed again)."""
    use = usable(payloads) if "reason" in payloads.columns or "records" not in payloads.columns else payloads
    if feed is not None:
        use = use.where(F.col("feed") == feed)
    return use.select("payload_id", "feed", "fetched_at", "date_from", "flag",
                      F.explode("records").alias("rec"))


def type_records(recs: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Typed feed columns from ``rec`` maps, plus ``payload_id``; with ``keep_extra``,
    fields outside the schema are kept in ``extra_fields`` (NULL when there are none)."""
    cols = [typed_value(F.col("rec")[f.name], f.name, f.dataType).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    cols.append(F.col("payload_id"))
    if keep_extra:
        known = F.array(*[F.lit(f.name) for f in schema.fields])
        extra = F.map_filter("rec", lambda k, v: ~F.array_contains(known, k))
        cols.append(F.when(F.size(extra) > 0, extra).alias("extra_fields"))
    return recs.select(*cols)


def parse_feed(payloads: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed ('sales', 'orders', 'stocks', 'incomes' or 'report')."""
    schema = schemas.FEED_SCHEMAS[feed]
    return type_records(records(payloads, feed), schema, keep_extra=(feed == "report"))


def field_report(payloads: DataFrame) -> DataFrame:
    """Per feed and field name over the records of usable responses: presence, NULLs,
    schema membership, and unparsable values of date fields."""
    recs = records(payloads)
    fields = recs.select("feed", F.explode("rec").alias("field", "value"))
    members = [F.struct(F.lit(feed).alias("f"), F.lit(name).alias("n"))
               for feed, table in schemas.FEED_TABLES.items()
               for name in schemas.TABLE_SCHEMAS[table].fieldNames()]
    in_schema = F.array_contains(F.array(*members), F.struct(F.col("feed").alias("f"), F.col("field").alias("n")))
    is_date = F.lower(F.col("field")).contains("date")
    bad = is_date & F.col("value").isNotNull() & feed_ts(F.col("value")).isNull()
    return (
        fields.groupBy("feed", "field")
        .agg(F.count(F.lit(1)).alias("n_records"),
             F.count_if(F.col("value").isNull()).alias("n_null"),
             F.count_if(bad).alias("n_bad_dates"))
        .select("feed", "field", "n_records", "n_null",
                in_schema.alias("in_schema"), is_date.alias("is_date"), "n_bad_dates")
    )
