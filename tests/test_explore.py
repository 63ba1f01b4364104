import os

import pytest

from oracle import assert_same, duck, rows_of_spark
from salesmart.operators import explore_sql
from salesmart.plans import explore as jobs

CASES = [
    ("sale_type_classification", "SALE_TYPE_CLASSIFICATION_SQL"),
    ("barcode_day_saletype_summary", "BARCODE_DAY_SALETYPE_SUMMARY_SQL"),
    ("item_units_prices_by_day", "ITEM_UNITS_PRICES_BY_DAY_SQL"),
    ("raw_sales_drilldown", "RAW_SALES_DRILLDOWN_SQL"),
    ("subject_size_drilldown", "SUBJECT_SIZE_DRILLDOWN_SQL"),
    ("barcode_subject_consistency", "BARCODE_SUBJECT_CONSISTENCY_SQL"),
    ("distinct_subjects_and_sizes", "DISTINCT_SUBJECTS_AND_SIZES_SQL"),
    ("raw_table_shapes", "RAW_TABLE_SHAPES_SQL"),
    ("duplicate_row_counts", "DUPLICATE_ROW_COUNTS_SQL"),
    ("revised_sales_lines", "REVISED_SALES_LINES_SQL"),
    ("column_profile", "COLUMN_PROFILE_SQL"),
    ("column_top_values", "COLUMN_TOP_VALUES_SQL"),
    ("column_histograms", "COLUMN_HISTOGRAMS_SQL"),
    ("settlement_by_report", "SETTLEMENT_BY_REPORT_SQL"),
    ("order_cancellations", "ORDER_CANCELLATIONS_SQL"),
    ("column_associations", "COLUMN_ASSOCIATIONS_SQL"),
]


@pytest.mark.parametrize("job, sql", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_explore_matches_sql(spark, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = getattr(jobs, job)(spark, folder)
    assert_same(got, duck(folder), getattr(explore_sql, sql))


def test_sample_is_repeatable_and_partition_free(spark, sf01):
    from salesmart.operators import explore
    from salesmart.sources.tables import read_table

    sales = read_table(spark, sf01, "sales_feed")
    a = rows_of_spark(explore.sample_pairs(sales, 3, seed=42))
    b = rows_of_spark(explore.sample_pairs(sales.repartition(7), 3, seed=42))
    c = rows_of_spark(explore.sample_pairs(sales, 3, seed=43))
    assert a == b and len(a) == 3 and a != c
    everything = sales.select("subject", "techSize").distinct().count()
    assert explore.sample_pairs(sales, everything + 5).count() == everything


def test_approx_profile_within_bounds(spark, sf01):
    exact = {r.column_name: r for r in jobs.column_profile(spark, sf01).collect()}
    approx = {r.column_name: r for r in jobs.approx_column_profile(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for name, r in approx.items():
        n = exact[name].n_distinct
        assert abs(r.approx_distinct - n) <= max(0.05 * n, 1)


def test_associations_shape(spark, sf01):
    rows = jobs.column_associations(spark, sf01).collect()
    kinds = {}
    for r in rows:
        kinds.setdefault(r.kind, 0)
        kinds[r.kind] += 1
        if r.value is not None and r.kind != "pearson":
            assert -1e-9 <= r.value <= 1 + 1e-9
    assert kinds == {"pearson": 28, "uncertainty": 42, "correlation_ratio": 56}


def test_item_units_rejects_other_kinds(spark, sf001):
    with pytest.raises(ValueError):
        jobs.item_units_prices_by_day(spark, sf001, kind="other")


def test_approx_quartiles_within_one_percent_of_rank(spark, sf01):
    from pyspark.sql import functions as F

    from salesmart.operators import profile
    from salesmart.sources.tables import read_table

    sales = read_table(spark, sf01, "sales_feed")
    approx = {r.column_name: r for r in profile.approx_column_profile(sales).collect()}
    for c in profile.numeric_columns(sales):
        v = F.col(c).cast("double")
        n = sales.where(v.isNotNull()).count()
        for q, name in [(0.25, "approx_p25"), (0.5, "approx_median"), (0.75, "approx_p75")]:
            x = getattr(approx[c], name)
            below, upto = sales.agg(F.count_if(v < x), F.count_if(v <= x)).first()
            target = q * n
            # the value's rank range [below+1, upto] must come within 1% of n of the target
            assert below + 1 - 0.01 * n <= target + 1 and upto + 0.01 * n >= target, (c, q)
    for c in sales.columns:
        if c not in profile.numeric_columns(sales):
            assert approx[c].approx_median is None


def test_sample_draws_pairs_uniformly(spark):
    from collections import Counter

    from salesmart.operators import explore

    # A small table with five pairs, one with NULLs and one heavily repeated.
    rows = [("a", "S")] * 50 + [("a", "M"), ("b", "S"), (None, "S"), ("c", None)]
    df = spark.createDataFrame(rows, "subject string, techSize string")
    seen = Counter()
    for seed in range(150):
        (r,) = explore.sample_pairs(df, 1, seed).collect()
        seen[(r.subject, r.techSize)] += 1
    assert len(seen) == 5
    # expected 30 each; repetition of a pair must not raise its chance
    assert all(12 <= c <= 48 for c in seen.values()), seen
