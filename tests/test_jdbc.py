"""JDBC reader and writer arguments (no database is reachable in the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from searchtide.sources import jdbc


def test_fact_column_types_hold_the_fact_schema():
    assert jdbc.FACT_COLUMN_TYPES == (
        "id BIGINT, keyword VARCHAR(255), date DATE, value INTEGER, trend_type VARCHAR(255)"
    )


def test_writer_accepts_only_append_or_overwrite(spark):
    df = spark.createDataFrame([(1, "a", None, None, None)], "id bigint, keyword string, date date, value int, trend_type string")
    with pytest.raises(ValueError):
        jdbc.write_trends_jdbc(df, "jdbc:none", "t", mode="merge")


def test_created_tables_refuse_null_keywords(spark):
    rows = spark.createDataFrame([(1, "a", None, None, None)], "id long, keyword string, date date, value int, trend_type string")
    sent = jdbc.with_required_columns(rows)
    assert [f.name for f in sent.schema if not f.nullable] == ["id", "keyword"] and sent.collect() == rows.collect()
    with pytest.raises(Exception, match="keyword is null"):
        jdbc.with_required_columns(rows.withColumn("keyword", F.lit(None).cast("string"))).collect()
