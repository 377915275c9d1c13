"""Readers and writers keep rows as they are; loads and streams go on where
earlier runs with the same location stopped."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from searchtide.functions import dates, text
from searchtide.operators.dedup import dedup_keep_first
from searchtide.operators.ranking import sort_report
from searchtide.plans import jobs
from searchtide.session import apply_scale_settings, shared_dir
from searchtide.sources.catalog import category_columns, read_catalog
from searchtide.sources.reports import write_report, write_report_by_category


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def scale_settings(spark):
    old = {k: spark.conf.get(k, None) for k in ("spark.sql.sources.partitionOverwriteMode",)}
    apply_scale_settings(spark)
    yield
    for k, v in old.items():
        spark.conf.set(k, v) if v else spark.conf.unset(k)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_empty_category_stays_empty(spark, out_dir, fmt):
    # Made-up report rows.
    df = spark.createDataFrame([("", "a", 1), ("News", "b", 2)], "trend_type string, keyword string, total int")
    back = write_report_by_category(df, f"{out_dir}/r", fmt)
    assert rows(back.where("keyword = 'b'")) == [("News", "b", 2)]
    if fmt == "parquet":
        assert rows(back) == rows(df)


def test_csv_report_keeps_line_breaks(spark, out_dir):
    df = spark.createDataFrame([('two\nlines "quoted", and a comma', 1), ("b", 2)], "keyword string, total int")
    assert rows(write_report(df, f"{out_dir}/r", "csv")) == rows(df)


def test_csv_catalog_goes_by_header(spark, out_dir):
    os.makedirs(out_dir, exist_ok=True)
    with open(f"{out_dir}/c.csv", "w") as f:
        f.write("film_music,news\na film,some news\n")
    got = read_catalog(spark, f"{out_dir}/c.csv", "csv", headers=[("news", "News"), ("film_music", "Film")])
    assert [(r["news"], r["film_music"]) for r in got.collect()] == [("some news", "a film")]
    free = read_catalog(spark, f"{out_dir}/c.csv", "csv", headers=None)
    assert [h for _, h, _ in category_columns(free)] == ["film_music", "news"]


def test_loads_build_on_each_other(spark, sf001, out_dir):
    jobs.load_incremental(spark, sf001, "2019-01-01", "2019-12-31", out=out_dir)
    both = jobs.load_incremental(spark, sf001, "2020-01-01", "2020-12-31", out=out_dir)
    assert rows(both) == rows(jobs.stored_facts(spark, sf001, out_dir))
    at_once = jobs.load_incremental(spark, sf001, "2019-01-01", "2020-12-31")
    key = ["keyword", "date", "trend_type"]
    assert rows(both.select(key)) == rows(at_once.select(key))


def test_staged_tables_are_removed_after_a_load(spark, sf001, out_dir):
    staged = os.path.join(shared_dir(spark).removeprefix("file:"), "searchtide", "staging")
    tables = lambda: {t for _, folders, _ in os.walk(staged) for t in folders}
    jobs.load_full(spark, sf001, out=out_dir)  # makes the folder
    before = tables()
    assert jobs.load_full(spark, sf001, out=out_dir).count() > 0
    assert tables() == before and "catalog_rows" in before


def test_streaming_job_goes_on_where_it_stopped(spark, sf001, out_dir):
    tables = f"{out_dir}/tables"
    os.makedirs(f"{tables}/trend_facts.parquet")
    facts = jobs.facts(spark, sf001)
    for part, seed in (("id % 2 = 0", 0), ("id % 2 = 1", 1)):
        facts.where(part).coalesce(1).write.parquet(f"{out_dir}/part{seed}")
        for name in os.listdir(f"{out_dir}/part{seed}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{out_dir}/part{seed}/{name}", f"{tables}/trend_facts.parquet/{name}")
        got = jobs.stream_dedup_facts(spark, tables, out=f"{out_dir}/stream")
    assert rows(got) == rows(dedup_keep_first(facts))
    assert sorted(os.listdir(f"{out_dir}/stream")) == ["checkpoint", "result"]


def test_column_functions(spark):
    # Made-up values.
    one = spark.sql("select date'2020-03-05' d, 2020 k, 7.9 v, timestamp_ntz'2020-03-08 00:00:00' ts")
    year, month = dates.date_parts("d")
    got = one.select(
        year, month, dates.month_key("d"), dates.parse_month_key(dates.month_key("d")).cast("string"),
        text.keyword_text("k"), text.interest_value("v"), text.timeframe("2020-01-01", F.col("d")),
    ).first()
    assert tuple(got) == (2020, 3, "2020/3", "2020-03-01", "2020", 7, "2020-01-01 2020-03-05")
    totals = spark.createDataFrame([(10, "a"), (20, "b"), (20, "a")], "total int, keyword string")
    assert tuple(totals.select(*text.axis_bounds("total")).first()) == (-190, 220)
    ordered = sort_report(totals, [F.desc("total"), F.asc("keyword")]).collect()
    assert [tuple(r) for r in ordered] == [(20, "a"), (20, "b"), (10, "a")]
