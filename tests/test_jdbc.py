"""JDBC round trips on an in-memory embedded Derby database (same process, no server)."""

import uuid

from pyspark.sql import functions as F

from oracle import rows_of_spark
from salesmart.sources import jdbc
from salesmart.sources.tables import read_table

PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def url():
    return f"jdbc:derby:memory:salesmart{uuid.uuid4().hex[:8]};create=true"


def test_replace_append_and_partitioned_scan(spark, sf001):
    u = url()
    stock = read_table(spark, sf001, "stock").select(
        "barcode", "quantity", "warehouseName", F.col("nmId")).where(F.col("nmId").isNotNull())
    assert jdbc.replace_table(stock, u, "STOCK_T", properties=PROPS)
    assert not jdbc.replace_table(stock, u, "STOCK_T", properties=PROPS, enabled=False)
    assert jdbc.append_batch(None, u, "STOCK_T", properties=PROPS) == 0
    assert jdbc.append_batch(stock.limit(0), u, "STOCK_T", properties=PROPS) == 0
    n = jdbc.append_batch(stock, u, "STOCK_T", properties=PROPS)
    assert n == stock.count()
    lo, hi = stock.agg(F.min("nmId"), F.max("nmId")).first()
    back = jdbc.read_jdbc(spark, u, "STOCK_T", properties=PROPS, partition_column="nmId",
                          lower_bound=lo, upper_bound=hi, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert rows_of_spark(back) == rows_of_spark(stock.unionByName(stock))
