import pytest

from oracle import assert_same, duck
from salesmart.plans import ingest
from salesmart.sources import payloads_sql

CASES = [
    ("parse_sales_payloads", "PARSE_SALES_PAYLOADS_SQL"),
    ("parse_order_payloads", "PARSE_ORDER_PAYLOADS_SQL"),
    ("parse_stock_payloads", "PARSE_STOCK_PAYLOADS_SQL"),
    ("parse_supply_payloads", "PARSE_SUPPLY_PAYLOADS_SQL"),
    ("parse_settlement_payloads", "PARSE_SETTLEMENT_PAYLOADS_SQL"),
    ("payload_quarantine", "PAYLOAD_QUARANTINE_SQL"),
    ("payload_field_report", "PAYLOAD_FIELD_REPORT_SQL"),
    ("merge_sales_history", "MERGE_SALES_HISTORY_SQL"),
    ("merge_order_history", "MERGE_ORDER_HISTORY_SQL"),
    ("merge_stock_history", "MERGE_STOCK_HISTORY_SQL"),
    ("merge_supply_history", "MERGE_SUPPLY_HISTORY_SQL"),
    ("sales_latest_version_upsert", "SALES_LATEST_VERSION_UPSERT_SQL"),
    ("order_latest_version_upsert", "ORDER_LATEST_VERSION_UPSERT_SQL"),
    ("settlement_capped_extract", "SETTLEMENT_CAPPED_EXTRACT_SQL"),
    ("relabel_columns", "RELABEL_COLUMNS_SQL"),
    ("full_history_refresh", "FULL_HISTORY_REFRESH_SQL"),
    ("daily_incremental_load", "DAILY_INCREMENTAL_LOAD_SQL"),
    ("raw_backup_export", "RAW_BACKUP_EXPORT_SQL"),
]


@pytest.mark.parametrize("job, sql", CASES)
def test_ingest_jobs_match_sql(spark, sf001, job, sql):
    assert_same(getattr(ingest, job)(spark, sf001), duck(sf001), getattr(payloads_sql, sql))


@pytest.mark.parametrize("job, sql", [
    ("streaming_feed_ingest", "STREAMING_FEED_INGEST_SQL"),
    ("streaming_history_dedup", "STREAMING_HISTORY_DEDUP_SQL"),
    ("streaming_subject_daily_units", "STREAMING_SUBJECT_DAILY_UNITS_SQL"),
])
def test_stream_jobs_match_sql(spark, sf001, job, sql):
    from salesmart.plans import streams

    assert_same(getattr(streams, job)(spark, sf001), duck(sf001), getattr(payloads_sql, sql))
