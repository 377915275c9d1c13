"""Loads that build on each other, and catalogs made from a stored table.

Keywords and categories are made up for the tests."""

from __future__ import annotations

import datetime as dt

from searchtide.operators.catalog import keyword_sheet, unpivot_catalog
from searchtide.plans import jobs
from searchtide.plans.backfill import plan_backfill
from searchtide.schema import FACT_SCHEMA
from searchtide.sources.catalog import read_sheet, write_sheet


def test_a_sheet_keeps_every_text(spark, out_dir):
    day = dt.date(2020, 1, 5)
    held = [("A", "x"), ("A", "X"), ("a", ""), ("a", " x "), ("", "NaN"), ("", 'say "x"\r\n,y'), ("A/b", "\\N"), ("A", "x")]
    facts = spark.createDataFrame([(i, k, day, 1, c) for i, (c, k) in enumerate(held)] + [(9, "z", day, 1, None)], FACT_SCHEMA)
    write_sheet(keyword_sheet(facts), f"{out_dir}/sheet")
    cells = unpivot_catalog(read_sheet(spark, f"{out_dir}/sheet")).orderBy("category_no", "row_no").collect()
    assert [(c.trend_type, c.keyword) for c in cells] == sorted(set(held))


def test_a_sheet_of_an_empty_table_has_no_categories(spark):
    sheet = keyword_sheet(spark.createDataFrame([], FACT_SCHEMA))
    assert sheet.columns == ["row_no"]
    assert unpivot_catalog(sheet).count() == 0


def test_repeated_loads_change_nothing(spark, sf001, out_dir):
    first = jobs.accumulate_loads(spark, sf001, out=f"{out_dir}/loads").collect()
    again = jobs.accumulate_loads(spark, sf001, out=f"{out_dir}/loads").collect()
    assert first and sorted(first) == sorted(again)
    assert min(r.id for r in first) == 1


def test_refreshing_stored_keywords_twice_adds_nothing(spark, sf001, out_dir):
    added = jobs.refresh_stored_keywords(spark, sf001, out=f"{out_dir}/refresh")
    assert added.count() > 0
    assert jobs.refresh_stored_keywords(spark, sf001, out=f"{out_dir}/refresh").count() == 0


def test_backfill_joins_adjacent_months_across_years(spark):
    cells = spark.createDataFrame([("A/b", 1, 1, "x"), ("A/b", 1, 2, "x"), ("A/b", 1, 3, "new"), ("C", 2, 1, "x" * 256)], "trend_type string, category_no int, row_no long, keyword string")
    stored = [(1, "x", dt.date(2019, 11, 3), None, "A_b"), (2, "x", dt.date(2020, 2, 29), 0, "A_b"), (3, "x", dt.date(2019, 12, 1), 5, "C"), (4, "x", None, 5, "A_b")]
    got = plan_backfill(cells, spark.createDataFrame(stored, FACT_SCHEMA), "2019-11-01", "2020-03-31").collect()
    assert sorted(tuple(r) for r in got) == [
        ("A/b", 1, "new", dt.date(2019, 11, 1), dt.date(2020, 3, 31)),
        ("A/b", 1, "x", dt.date(2019, 12, 1), dt.date(2020, 1, 31)),
        ("A/b", 1, "x", dt.date(2020, 3, 1), dt.date(2020, 3, 31)),
    ]
