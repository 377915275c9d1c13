"""Numbering within groups by one range partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from searchtide.operators.ids import number_within


def test_one_group_is_numbered_by_many_tasks(spark):
    rows = spark.range(20000).select(F.lit("News").alias("category"), F.format_string("common start %06d", "id").alias("keyword"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = number_within(rows, ["category"], ["keyword"], "n")
        assert found.where("n != id + 1").isEmpty() and found.count() == 20000
        assert found.groupBy(F.spark_partition_id()).count().count() > 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_null_groups_repeats_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "b"), (None, None), ("x", "a"), ("x", "a"), ("x", "c")], "g string, k string")
    found = sorted(map(str, number_within(rows, ["g"], ["k"], "n").collect()))
    assert found == sorted(f"Row(g={g!r}, k={k!r}, n={n})" for g, k, n in [(None, None, 1), (None, "b", 2), ("x", "a", 1), ("x", "a", 2), ("x", "c", 3)])
    assert number_within(rows.limit(0), ["g"], ["k"], "n").isEmpty()
