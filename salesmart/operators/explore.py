"""Exploration of raw sales: line types, drill-downs, dependency checks, repeatable
samples and table shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.columns import day_of, sale_type


def sale_types(sales: DataFrame) -> DataFrame:
    """One row per distinct saleID with its line type by first letter."""
    return sales.select("saleID").distinct().select("saleID", sale_type(F.col("saleID")).alias("sale_type"))


def barcode_day_saletype_summary(sales: DataFrame) -> DataFrame:
    """Units and mean final price per barcode, subject, day, size and line type. Rows with
    a NULL barcode, subject or size are left out (as the notebook's grouping did)."""
    keys = ["barcode", "subject", "day", "techSize", "sale_type"]
    price = F.col("finishedPrice")
    return (
        sales.where(F.col("barcode").isNotNull() & F.col("subject").isNotNull()
                    & F.col("techSize").isNotNull())
        .select("barcode", "subject", "techSize", "quantity", "finishedPrice",
                day_of("date").alias("day"), sale_type(F.col("saleID")).alias("sale_type"))
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("quantity"),
             F.try_divide(F.sum(price).cast("double"), F.count(price).cast("double"))
             .alias("finishedPrice"))
        .select(*keys, "quantity", "finishedPrice")
    )


def item_units_prices(summary: DataFrame, subject: str, tech_size: str = "0",
                      kind: str = "sale") -> DataFrame:
    """Daily units and absolute price of one subject, size and line type ('sale' or
    'return'), with a flag for days with units."""
    if kind not in ("sale", "return"):
        raise ValueError("kind must be 'sale' or 'return'")
    return (
        summary.where((F.col("subject") == subject) & (F.col("techSize") == tech_size)
                      & (F.col("sale_type") == kind))
        .select("day", "barcode", F.col("quantity").alias("units"),
                F.abs("finishedPrice").alias("price"),
                (F.col("quantity") > 0).alias("has_units"))
    )


def lines_on_day(sales: DataFrame, day, barcode: str) -> DataFrame:
    """Raw lines of one barcode whose date falls on one calendar day."""
    d = dt.date.fromisoformat(str(day)[:10])
    lo = F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.combine(d + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return sales.where((F.col("date") >= lo) & (F.col("date") < hi) & (F.col("barcode") == barcode))


def lines_of_subject_size(sales: DataFrame, subject: str, tech_size: str, since) -> DataFrame:
    """Raw lines of one subject and size from a start time on."""
    ts = since if isinstance(since, dt.datetime) else dt.datetime.fromisoformat(str(since))
    return sales.where((F.col("subject") == subject) & (F.col("techSize") == tech_size)
                       & (F.col("date") >= F.lit(ts).cast("timestamp_ntz")))


def inconsistent_keys(df: DataFrame, key: str = "barcode", value: str = "subject") -> DataFrame:
    """Keys filed under more than one distinct non-NULL value, with those values sorted.

    Pairs are de-duplicated first (a map-side partial distinct), so a key that holds a
    large share of the rows reaches the final grouping as a handful of pairs.
    """
    pairs = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value).distinct()
    return (
        pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias(f"n_{value}s"),
             F.array_sort(F.collect_list(value)).alias(f"{value}s"))
        .where(F.col(f"n_{value}s") > 1)
    )


def distinct_counts(sales: DataFrame) -> DataFrame:
    """Distinct subjects and distinct (subject, size) pairs, NULL counting as a value."""
    pairs = sales.select("subject", "techSize").distinct()
    return pairs.agg(
        F.count_distinct(F.struct("subject")).alias("n_subjects"),
        F.count(F.lit(1)).alias("n_subject_sizes"),
    )


def sample_pairs(sales: DataFrame, n: int = 1, seed: int = 42,
                 columns=("subject", "techSize")) -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct value combinations.

    Each combination gets a hash of the seed and its values (NULL distinct from every
    text); the ``n`` smallest hashes are returned, a distributed top-n, so the result
    depends only on the data and the seed, never on partitioning.
    """
    cols = list(columns)
    parts = [F.lit(seed)]
    for c in cols:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))]
    return (
        sales.select(*cols).distinct()
        .withColumn("_h", F.xxhash64(*parts))
        .orderBy("_h", *[F.col(c).asc_nulls_first() for c in cols])
        .limit(n)
        .drop("_h")
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of several tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows",
                     F.lit(len(df.columns)).alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL) and exact duplicates per table."""
    parts = []
    for name, df in tables.items():
        # One grouping on the whole row gives both counts: copies per distinct row.
        copies = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows",
                 (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_duplicate_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revised_lines(sales: DataFrame, key: str = "saleID") -> DataFrame:
    """Lines stored in more than one distinct version, with their change range."""
    versions = (
        sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
             F.min("lastChangeDate").alias("first_change"),
             F.max("lastChangeDate").alias("last_change"))
    )
    return versions.where(F.col("n_versions") > 1).select(
        key, "n_rows", "n_versions", "first_change", "last_change")
