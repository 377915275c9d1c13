"""Properties over generated fact tables (the rows are made up for the tests):
dedup is idempotent and independent of partitioning, month totals add up to
year totals, and the tied-peak report contains the single peak month."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchtide.operators import aggregate
from searchtide.operators.dedup import dedup_keep_first
from searchtide.plans import reports
from searchtide.schema import FACT_SCHEMA

KEYWORDS = ["a", "A", "b", "b ", "c\u00e0", "ca\u0300"]  # NFC and NFD spellings of one word
CATEGORIES = ["x", "y", None]

row = st.tuples(
    st.sampled_from(KEYWORDS),
    st.one_of(st.none(), st.dates(min_value=dt.date(2019, 11, 1), max_value=dt.date(2020, 3, 31))),
    st.one_of(st.none(), st.integers(min_value=0, max_value=100)),
    st.sampled_from(CATEGORIES),
)
tables = st.lists(row, min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def to_df(spark, rows, parts=1):
    data = [(i + 1, k, d, v, t) for i, (k, d, v, t) in enumerate(rows)]
    return spark.createDataFrame(data, FACT_SCHEMA).repartition(parts)


def as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


@SETTINGS
@given(rows=tables)
def test_dedup_is_idempotent_and_partition_free(spark, rows):
    one = dedup_keep_first(to_df(spark, rows, 1))
    many = dedup_keep_first(to_df(spark, rows, 4))
    assert as_set(one) == as_set(many)
    assert as_set(dedup_keep_first(one)) == as_set(one)
    keyed = one.filter("keyword IS NOT NULL AND date IS NOT NULL AND trend_type IS NOT NULL")
    assert keyed.count() == keyed.select("keyword", "date", "trend_type").distinct().count()


@SETTINGS
@given(rows=tables)
def test_month_totals_add_up_to_year_totals(spark, rows):
    df = to_df(spark, rows, 3)
    months = aggregate.keyword_month_totals(df, 2020).groupBy("keyword").agg(F.sum("total").alias("s"))
    years = aggregate.keyword_totals(df, 2020)
    got = {r.keyword: r.s for r in months.collect()}
    assert got == {r.keyword: r.total for r in years.collect()}
    pivot = reports.pivot_month_sums(df, 2020).collect()
    for r in pivot:
        assert sum(r[f"m{m:02d}"] for m in range(1, 13)) == (got[r.keyword] or 0)


@SETTINGS
@given(rows=tables)
def test_single_peak_is_one_of_the_tied_peaks(spark, rows):
    df = to_df(spark, rows, 2)
    single = {(r.keyword, r.peak_month) for r in reports.top_keywords_with_peak(df, 2020, 10, "year").collect()}
    tied = {(r.keyword, r.peak_month) for r in reports.top_keywords_all_peaks(df, 2020, 10).collect()}
    for keyword, month in single:
        months = {m for k, m in tied if k == keyword}
        assert not months or month in months
