"""Merging feed batches into history tables.

* :func:`merge_history` keeps every distinct row of history and batch (whole-row
  deduplication, NULL equal to NULL). A revised line differs in at least
  ``lastChangeDate``, so every version survives; this is not an upsert. Merging the
  same batch again changes nothing, and batch order does not matter.
* :func:`merge_batch` does the same to a stored history, at the cost of the batch: rows are kept
  by month of change with a hash each, so that only the hashes of the months in the batch are read.
* :func:`latest_versions` is the upsert: one row per line id, the latest version.

Merging two DataFrames and the upsert are one shuffle each: ``distinct`` hashes whole rows (with a map-side
partial distinct that folds copies before they move), and the upsert ranks versions within one line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.commit_log import CommitLog
from salesmart.sources.tables import conform, cut_lineage

ROW_HASH = ["row_hash_1", "row_hash_2"]
MONTH = "changed_month"
FILE_ROWS = 2_000_000  # rows of one month that one task writes


def merge_history(history: DataFrame | None, batch: DataFrame | None, schema) -> DataFrame:
    """Distinct rows of history and batch over all columns of ``schema``."""
    parts = [conform(df, schema) for df in (history, batch) if df is not None]
    if not parts:
        raise ValueError("nothing to merge: no history and no batch")
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.distinct()


def with_row_hash(rows: DataFrame) -> DataFrame:
    """Add two 64-bit hashes over all columns; rows have both in common only if they are copies (NULL equal to NULL)."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    return rows.withColumns({name: F.xxhash64(F.lit(seed), nulls, *columns) for seed, name in enumerate(ROW_HASH)})


def merge_batch(log: CommitLog, table: str, batch: DataFrame, schema) -> int:
    """Add the rows of ``batch`` that ``table`` in ``log`` does not hold yet, each once; returns their number.

    The result holds the same rows as :func:`merge_history` of all batches so far, in whatever order they came. The first
    batch starts the table. Equal rows changed in the same month, so only the row hashes of the batch's months are
    read and compared, in place if the batch is small enough to be sent to all tasks. ``log`` must hold the table by
    merges alone.
    """
    version, keys = log.version(), [MONTH, *ROW_HASH]
    month = F.coalesce(F.year("lastChangeDate") * 12 + F.month("lastChangeDate"), F.lit(-1))
    rows = with_row_hash(conform(batch, schema)).withColumn(MONTH, month)
    files = 1 + rows.count() // FILE_ROWS
    rows = rows.withColumn("file", F.pmod(ROW_HASH[0], F.lit(files))).repartition(MONTH, "file")
    new = cut_lineage(rows.dropDuplicates([*keys, "file"]).drop("file"))
    known = log.read(table)
    if known is not None:
        months = [r[0] for r in new.select(MONTH).distinct().collect()]
        seen = known.where(F.col(MONTH).isin(months)).select(*keys).join(new.select(*keys), keys, "left_semi")
        new = new.join(seen, keys, "left_anti")
    added = new.count()
    if added:
        log.append({table: new}, after=version, partition_by=MONTH)
    return added


class VersionConflict(RuntimeError):
    """Two different rows share a line id and its latest change time."""


def latest_versions(rows: DataFrame, key: str, schema, drop_null_key: bool = False,
                    check: bool = True) -> DataFrame:
    """One row per ``key``: the version with the greatest ``lastChangeDate`` (NULL loses
    to any dated version). Exact copies collapse first. With ``check``, two different
    rows that tie for the latest time raise :class:`VersionConflict` instead of one
    being picked."""
    rows = conform(rows, schema).distinct()
    if drop_null_key:
        rows = rows.where(F.col(key).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col("lastChangeDate").desc_nulls_last())
    ranked = rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    if check:
        clash = ranked.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
        if clash:
            raise VersionConflict(
                f"two different rows share {key}={clash[0][key]!r} and its latest lastChangeDate")
    return ranked.drop("_rank")


def relabel_table(table_name: str, columns: list[str], labels: DataFrame, max_len: int = 50) -> DataFrame:
    """(table_name, column_name, position, label) for one table's columns. The label is
    the dictionary's entry for the exact column name when it has at most ``max_len``
    characters, otherwise the name itself."""
    spark = labels.sparkSession
    cols = spark.createDataFrame([(table_name, c, i + 1) for i, c in enumerate(columns)],
                                 "table_name string, column_name string, position int")
    lab = labels.select(F.col("field").alias("column_name"), F.col("label").alias("_label"))
    return cols.join(lab, "column_name", "left").select(
        "table_name", "column_name", "position",
        F.when(F.col("_label").isNotNull() & (F.length("_label") <= max_len), F.col("_label"))
        .otherwise(F.col("column_name")).alias("label"))


def relabel_tables(tables: dict[str, list[str]], labels: DataFrame, max_len: int = 50) -> DataFrame:
    """Labels for several tables. A table where two columns would get one label yields
    no rows (its relabelling fails) while the other tables are unaffected."""
    parts = [relabel_table(t, cols, labels, max_len) for t, cols in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    dup = F.count(F.lit(1)).over(Window.partitionBy("table_name", "label"))
    clash = F.max(F.when(dup > 1, 1).otherwise(0)).over(Window.partitionBy("table_name"))
    return out.withColumn("_clash", clash).where(F.col("_clash") == 0).drop("_clash")


def relabel(df: DataFrame, labels: DataFrame, max_len: int = 50) -> DataFrame:
    """Rename a DataFrame's columns to their display labels. Raises ValueError when two
    columns would get the same label. Only the dictionary rows for this table's column
    names reach the driver."""
    mapping = {r.column_name: r.label
               for r in relabel_table("t", df.columns, labels, max_len).collect()}
    new = [mapping.get(c, c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError("two columns would get the same label")
    return df.toDF(*new)


def settlement_window(settlement: DataFrame, start, end, limit: int | None = 100_000) -> DataFrame:
    """Settlement lines whose ``rr_dt`` (first ten characters) falls in the window,
    ordered by ``rrd_id``; the first ``limit`` lines when a cap is given, as the
    single-request report returned them (rows with equal rrd_id are identical)."""
    from salesmart.functions.columns import text_day

    day = text_day(F.col("rr_dt"))
    rows = settlement.where(day.isNotNull() & (day >= F.lit(str(start)).cast("date"))
                            & (day <= F.lit(str(end)).cast("date")))
    if limit is not None:
        rows = first_rows(rows, "rrd_id", limit)
    return rows.orderBy(F.col("rrd_id").asc_nulls_last())


def first_rows(rows: DataFrame, key: str, limit: int, ranges: int = 1024) -> DataFrame:
    """The ``limit`` rows with the smallest integer ``key`` (NULL last), unordered; any of those that tie for the last place.

    The last key is found by counting rows in ranges of keys and then within the range that the limit falls in, so
    no task ranks rows and only the counts of one set of ranges at a time reach the driver.
    """
    place = F.coalesce(F.col(key), F.lit((1 << 63) - 1))
    low, high, total = rows.agg(F.min(place), F.max(place), F.count("*")).first()
    if total <= limit:
        return rows
    before = 0
    while low < high:
        width = (high - low) // ranges + 1
        inside = rows.where(place.between(low, high))
        # Dividing the distance from the range's middle keeps it within 64 bits.
        counts = inside.groupBy(F.expr(f"cast((cast(coalesce(`{key}`, {(1 << 63) - 1}) as decimal(20, 0)) - {low}) as decimal(20, 0)) div {width}")
                                .alias("part")).count().collect()
        for part, count in sorted(counts):
            if before + count >= limit:
                break
            before += count
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return rows.where(place < low).unionByName(rows.where(place == low).limit(limit - before))
