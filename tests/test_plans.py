"""Physical plans: filters reach the scan, year partitions are pruned, top-k
is not a full sort, dedup is a hash aggregate, the small side of series
joins is broadcast, and no Python function runs in the report paths."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from searchtide.operators import aggregate, dedup
from searchtide.operators.catalog import plan_requests, unpivot_catalog
from searchtide.operators.ids import ordered_ids
from searchtide.operators.series import category_series, melt_answers
from searchtide.plans import jobs, loads, reports
from searchtide.plans.approx import approx_top_keywords


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return jobs.facts(spark, sf001)


def test_year_filter_reaches_the_scan(facts):
    text = plan(aggregate.keyword_totals(facts, 2020))
    assert "GreaterThanOrEqual(date,2020-01-01)" in text and "LessThan(date,2021-01-01)" in text


def test_top_k_is_not_a_full_sort(facts):
    text = plan(reports.top_keywords(facts, 10))
    assert "TakeOrderedAndProject" in text


def test_two_years_are_compared_in_one_scan(facts):
    assert plan(reports.compare_years(facts, 2020, 2019)).count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "report",
    [
        lambda f: reports.top_keywords_with_peak(f, 2020),
        lambda f: reports.monthly_matrix(f, 2020),
        lambda f: reports.compare_years(f, 2020, 2019),
        lambda f: reports.monthly_mean_matrix(f, 2020),
    ],
)
def test_reports_are_the_same_on_monthly_sums(facts, report):
    whole, summed = (sorted(map(str, report(f).collect())) for f in (facts, aggregate.monthly_facts(facts)))
    assert whole == summed and whole


@pytest.mark.parametrize("buckets", [1, 7, 1 << 18])
def test_top_keywords_through_buckets_miss_none(facts, buckets):
    assert approx_top_keywords(facts, 10, buckets).collect() == reports.top_keywords(facts, 10).collect()
    assert approx_top_keywords(facts.limit(0), 10, buckets).isEmpty()


def test_dedup_is_a_hash_aggregate(facts):
    text = plan(dedup.dedup_keep_first(facts))
    assert "HashAggregate" in text and "SortAggregate" not in text and "Window" not in text


@pytest.mark.parametrize("build", [dedup.dedup_keep_first, dedup.duplicate_key_report])
def test_rows_are_shuffled_once_before_they_are_aggregated(facts, build):
    text = plan(build(facts))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in text[text.index("Exchange hashpartitioning"):]


def test_repeated_keys_are_counted_without_a_table_of_keys(spark, facts):
    assert "Aggregate" not in plan(dedup.duplicate_key_report(facts))
    rows = [(1, "a", None), (2, "a", 5), (3, "a", 5), (4, "a", 3), (5, "b", None), (6, "b", None), (7, "c", 1)]
    some = spark.createDataFrame(rows, "id long, keyword string, value int").selectExpr("*", "date'2020-01-05' date", "'News' trend_type")
    got = dedup.duplicate_key_report(some).drop("date", "trend_type").collect()
    assert sorted(map(tuple, got)) == [("a", 4, 2, 1, None, 4), ("b", 2, 0, 5, None, 6)]


def test_answers_are_numbered_by_many_tasks(spark):
    rows = spark.range(0, 3000).selectExpr("id div 2000 b", "id div 100 request_id", "id % 100 at")
    numbered = ordered_ids(rows, 0, ["b"], ["request_id"], ["at"])
    assert numbered.where("id != request_id * 100 + at + 1").isEmpty()
    text = plan(numbered)
    assert "REPARTITION_BY_NUM" in text[text.index("Window [row_number"):].split("Exchange", 1)[1].split("\n")[0]


def test_values_of_sheets_travel_with_their_series(spark, sf001):
    text = plan(category_series(jobs.requests(spark, sf001), jobs.responses(spark, sf001), "2020-01-01", "2020-12-31"))
    assert "Exchange hashpartitioning(trend_type" in text and text.count("Exchange hashpartitioning(trend_type") == 1
    assert ", date" not in text[text.index("Exchange hashpartitioning(trend_type"):].split("\n")[0]


def test_answers_are_shuffled_whole(spark, sf001):
    text = plan(melt_answers(jobs.requests(spark, sf001), jobs.responses(spark, sf001)))
    assert text.index("Generate") < text.index("Exchange hashpartitioning(request_id")


def test_small_catalog_is_broadcast_to_the_series(spark, sf001):
    cells = unpivot_catalog(jobs.catalog(spark, sf001))
    rows = loads.catalog_rows(cells, jobs.observations(spark, sf001), "2020-01-01", "2020-12-31")
    text = plan(rows)
    assert "observations" in text and "BroadcastHashJoin" in text


def test_one_category_is_numbered_by_many_tasks(spark):
    cells = spark.range(0, 5000).selectExpr("'News' trend_type", "1 category_no", "id row_no", "cast(id as string) keyword")
    rows = plan_requests(cells, "2020-01-01", "2020-12-31", batch_size=3).collect()
    assert sorted((r["batch_no"], list(r["keywords"])) for r in rows) == [
        (i + 1, [str(k) for k in range(3 * i, min(3 * i + 3, 5000))]) for i in range(1667)
    ]
    numbered = ordered_ids(cells.withColumn("b", F.expr("row_no div 256")), 0, ["category_no", "b"], [], ["row_no"])
    assert numbered.where("id != row_no + 1").isEmpty()
    with_tasks = numbered.groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert with_tasks.count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "build",
    [
        lambda f: reports.top_keywords_with_peak(f, 2020),
        lambda f: reports.monthly_matrix(f, 2020),
        lambda f: reports.compare_years(f, 2020, 2019),
        lambda f: reports.top_keywords_all_peaks(f, 2020),
        lambda f: reports.monthly_mean_matrix(f, 2020),
        lambda f: dedup.dedup_keep_first(f),
        lambda f: dedup.keyword_variants(f),
    ],
)
def test_no_python_in_report_paths(facts, build):
    text = plan(build(facts))
    assert "EvalPython" not in text and "PythonUDF" not in text
