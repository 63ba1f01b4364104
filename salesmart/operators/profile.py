"""Column profiles of a table: missing and distinct counts, numeric summaries, frequent
values, histograms and pairwise associations.

Every statistic is a Spark aggregate. Wide profiles are computed in one pass over the
table; per-value statistics unpivot the columns into (column, value) rows, which are
pre-aggregated map-side before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType,
                 T.FloatType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of type bigint, int, double or decimal (booleans and times excluded)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _q(name: str):
    return F.col(f"`{name}`")


def _num(name: str):
    return _q(name).cast("double")


def _value_text(df: DataFrame, name: str):
    """A column's value as text that is equal exactly when the values are equal
    (floating -0.0 is folded into 0.0 first, as Spark's own distinct does)."""
    dtype = df.schema[name].dataType
    c = _q(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0.0)
    return c.cast("string")


def unpivot_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value) rows for every non-NULL value, values as exact text."""
    columns = columns if columns is not None else df.columns
    entries = [F.struct(F.lit(c).alias("column_name"), _value_text(df, c).alias("value"))
               for c in columns]
    return df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def _numeric_summary(df: DataFrame, numeric: list[str]) -> DataFrame:
    """One pass: rows, non-NULL counts, and min, max, mean, sample stddev of numerics."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(_q(c)).alias(f"_nn{i}"))
        if c in numeric:
            aggs += [F.min(_num(c)).alias(f"_min{i}"), F.max(_num(c)).alias(f"_max{i}"),
                     F.avg(_num(c)).alias(f"_avg{i}"), F.stddev_samp(_num(c)).alias(f"_sd{i}")]
    wide = df.agg(*aggs)
    null = F.lit(None).cast("double")
    entries = []
    for i, c in enumerate(df.columns):
        isnum = c in numeric
        entries.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("n_rows"),
            (F.col("_rows") - F.col(f"_nn{i}")).alias("n_missing"),
            (F.col(f"_min{i}") if isnum else null).alias("min_value"),
            (F.col(f"_max{i}") if isnum else null).alias("max_value"),
            (F.col(f"_avg{i}") if isnum else null).alias("mean"),
            (F.col(f"_sd{i}") if isnum else null).alias("stddev"),
        ))
    return wide.select(F.inline(F.array(*entries)))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, and for numeric columns min,
    max, mean and sample standard deviation as double.

    The summary is one aggregation pass. Distinct counts come from one distinct over
    (column, value) pairs, so the plan has a single shuffle of distinct values instead
    of one expanded copy of the table per column.
    """
    numeric = set(numeric_columns(df))
    summary = _numeric_summary(df, numeric)
    distinct = (unpivot_values(df).distinct().groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("n_distinct")))
    return summary.join(distinct, "column_name", "left").select(
        "column_name", "n_rows", "n_missing",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "min_value", "max_value", "mean", "stddev")


def approx_column_profile(df: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Per column: HyperLogLog++ distinct estimate (relative standard deviation ``rsd``),
    and for numeric columns approximate quartiles (rank error at most 1/accuracy of the
    count).

    Sketches are grouped by column over (column, value) rows, so the plan carries one
    sketch buffer, not one per column; partial aggregation folds each partition into
    one sketch per column before anything shuffles.
    """
    numeric = numeric_columns(df)
    distinct = unpivot_values(df).groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    null = F.lit(None).cast("double")
    if numeric:
        wide = df.agg(*[F.percentile_approx(_num(c), [0.25, 0.5, 0.75], accuracy).alias(f"_p{i}")
                        for i, c in enumerate(numeric)])
        quart = wide.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}")[0].alias("approx_p25"),
                     F.col(f"_p{i}")[1].alias("approx_median"), F.col(f"_p{i}")[2].alias("approx_p75"))
            for i, c in enumerate(numeric)])))
    else:
        quart = df.sparkSession.createDataFrame(
            [], "column_name string, approx_p25 double, approx_median double, approx_p75 double")
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(distinct, "column_name", "left").join(quart, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"),
        F.coalesce("approx_p25", null).alias("approx_p25"),
        F.coalesce("approx_median", null).alias("approx_median"),
        F.coalesce("approx_p75", null).alias("approx_p75"))


def unpivot_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows for the non-NULL values of the given columns."""
    entries = [F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value"))
               for c in columns]
    return df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def top_values(df: DataFrame, columns: list[str] | None = None, k: int = 10,
               salt_buckets: int | None = None) -> DataFrame:
    """The ``k`` most frequent non-NULL values of each column; ties by value ascending.

    Counting is one map-side-combined aggregation. The top-k then runs in two stages: a
    top-k inside each (column, hash bucket of value) and a final top-k over those
    candidates, so no single task ever sorts all distinct values of a column.
    """
    columns = columns if columns is not None else string_columns(df)
    if salt_buckets is None:
        # Enough buckets that every shuffle partition gets a share of each column.
        salt_buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = unpivot_text(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("value").asc()]
    bucket = F.pmod(F.xxhash64("value"), F.lit(salt_buckets))
    stage1 = (counts.withColumn("_b", bucket)
              .withColumn("_r", F.row_number().over(Window.partitionBy("column_name", "_b").orderBy(*order)))
              .where(F.col("_r") <= k))
    ranked = stage1.withColumn("rank", F.row_number().over(Window.partitionBy("column_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "column_name", F.col("rank").cast("int").alias("rank"), "value", "count")


def histograms(df: DataFrame, columns: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width histograms of numeric columns: bin i spans
    [min + i*w, min + (i+1)*w) with w = (max - min)/bins, the last bin closed. A
    constant column has one bin holding every value. Empty bins are listed with 0."""
    columns = columns if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    row = df.agg(*[F.min(_num(c)).alias(f"lo{i}") for i, c in enumerate(columns)],
                 *[F.max(_num(c)).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    bounds = []
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        bounds.append((c, float(lo), float(hi)))
    if not bounds:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    entries = []
    edges = []
    for c, lo, hi in bounds:
        if lo == hi:
            b = F.when(_num(c).isNotNull(), F.lit(0))
            edges.append((c, 0, lo, hi))
        else:
            w = (hi - lo) / bins
            v = _num(c)
            guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(0)),
                            F.lit(bins - 1))
            # Align the bin with the bounds exactly as they are reported.
            lower = F.lit(lo) + guess * F.lit(w)
            upper = F.lit(lo) + (guess + 1) * F.lit(w)
            # greatest() skips NULL, so NULL values are excluded explicitly.
            b = (F.when(v.isNull(), F.lit(None).cast("int"))
                 .when(v < lower, guess - 1)
                 .when((v >= upper) & (guess < bins - 1), guess + 1)
                 .otherwise(guess))
            for i in range(bins):
                edges.append((c, i, lo + i * w, lo + (i + 1) * w))
        entries.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin")))
    counts = (df.select(F.inline(F.array(*entries))).where(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.createDataFrame(edges, "column_name string, bin int, lower double, upper double")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def associations(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Pairwise associations, each pair over rows where both columns are non-NULL.

    * pearson: every pair of numeric columns (listed order), NULL if either is constant;
    * uncertainty: ordered pairs of categorical columns, (H(a) - H(a|b)) / H(a) with
      natural-log entropies, NULL when H(a) = 0;
    * correlation_ratio: numeric a by categorical b, sqrt(between-group / total sum of
      squares), NULL when the total is 0.
    """
    out = []

    # Pearson: one aggregation with every pair's correlation.
    pairs = [(a, b) for i, a in enumerate(numeric) for b in numeric[i + 1:]]
    if pairs:
        wide = df.agg(*[F.corr(_num(a), _num(b)).alias(f"_c{i}") for i, (a, b) in enumerate(pairs)])
        entries = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                            F.lit("pearson").alias("kind"),
                            F.when(F.isnan(F.col(f"_c{i}")), None).otherwise(F.col(f"_c{i}")).alias("value"))
                   for i, (a, b) in enumerate(pairs)]
        out.append(wide.select(F.inline(F.array(*entries))))

    # Uncertainty coefficient from joint value counts of each unordered pair.
    upairs = [(a, b) for i, a in enumerate(categorical) for b in categorical[i + 1:]]
    if upairs:
        entries = [F.struct(F.lit(i).alias("pair"), _q(a).alias("va"), _q(b).alias("vb"))
                   for i, (a, b) in enumerate(upairs)]
        joint = (df.select(F.inline(F.array(*entries)))
                 .where(F.col("va").isNotNull() & F.col("vb").isNotNull())
                 .groupBy("pair", "va", "vb").agg(F.count(F.lit(1)).cast("double").alias("n")))
        joint = joint.cache()

        def entropy(counts: DataFrame, name: str) -> DataFrame:
            return counts.groupBy("pair").agg(
                F.sum("n").alias("_N"), F.sum(F.col("n") * F.log("n")).alias("_S"), F.count(F.lit(1)).alias(f"{name}_values")
            ).select("pair", f"{name}_values", (F.log("_N") - F.col("_S") / F.col("_N")).alias(name))

        h_ab = entropy(joint, "h_ab")
        h_a = entropy(joint.groupBy("pair", "va").agg(F.sum("n").alias("n")), "h_a")
        h_b = entropy(joint.groupBy("pair", "vb").agg(F.sum("n").alias("n")), "h_b")
        hs = h_ab.join(h_a, "pair").join(h_b, "pair")
        names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in upairs])
        hs = hs.withColumn("_names", F.element_at(names, F.col("pair") + 1))
        mutual = F.col("h_a") + F.col("h_b") - F.col("h_ab")

        def coef(h):
            # A column with one value has no entropy to explain.
            return F.when(F.col(f"{h}_values") > 1, F.greatest(F.lit(0.0), mutual) / F.col(h))

        out.append(hs.select(F.col("_names.a").alias("col_a"), F.col("_names.b").alias("col_b"),
                             F.lit("uncertainty").alias("kind"), coef("h_a").alias("value")))
        out.append(hs.select(F.col("_names.b").alias("col_a"), F.col("_names.a").alias("col_b"),
                             F.lit("uncertainty").alias("kind"), coef("h_b").alias("value")))

    # Correlation ratio: per categorical column, per-group counts and variances of every
    # numeric column (stable central moments), then eta^2 = 1 - within / total.
    if numeric and categorical:
        entries = [F.struct(F.lit(b).alias("cat"), _q(b).alias("g")) for b in categorical]
        stacked = df.select(*[_num(a).alias(f"x{i}") for i, a in enumerate(numeric)],
                            F.inline(F.array(*entries))).where(F.col("g").isNotNull())
        per_group = stacked.groupBy("cat", "g").agg(
            *[F.count(f"x{i}").alias(f"n{i}") for i in range(len(numeric))],
            *[F.var_pop(f"x{i}").alias(f"v{i}") for i in range(len(numeric))])
        overall = stacked.groupBy("cat").agg(
            *[F.count(f"x{i}").alias(f"N{i}") for i in range(len(numeric))],
            *[F.var_pop(f"x{i}").alias(f"V{i}") for i in range(len(numeric))])
        within = per_group.groupBy("cat").agg(
            *[F.sum(F.col(f"n{i}") * F.coalesce(F.col(f"v{i}"), F.lit(0.0))).alias(f"W{i}")
              for i in range(len(numeric))])
        both = overall.join(within, "cat")
        entries = []
        for i, a in enumerate(numeric):
            total = F.col(f"N{i}") * F.col(f"V{i}")
            ratio = F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - F.col(f"W{i}") / total))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.col("cat").alias("col_b"),
                                    F.lit("correlation_ratio").alias("kind"),
                                    F.when(total > 0, ratio)
                                    .alias("value")))
        out.append(both.select(F.inline(F.array(*entries))))

    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result
