"""Streaming jobs: rows arriving in two runs, with a restart from the
checkpoint in between, give exactly the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from searchtide.operators import aggregate
from searchtide.operators.catalog import unpivot_catalog
from searchtide.operators.dedup import FACT_KEY, dedup_keep_first
from searchtide.operators.series import melt_responses
from searchtide.plans import jobs
from searchtide.schema import FACT_SCHEMA, OBSERVATION_SCHEMA, RESPONSE_SCHEMA
from searchtide.streaming import facts as stream_facts
from searchtide.streaming import series as stream_series
from searchtide.streaming.common import read_stream


def same_rows(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def two_parts(df, seed=11):
    first, second = df.randomSplit([0.5, 0.5], seed)
    return first, second


def test_dedup_survives_a_restart(spark, sf001, run_dir):
    facts = jobs.facts(spark, sf001)
    src = os.path.join(run_dir, "src")
    a, b = two_parts(facts)
    b.repartition(2).write.parquet(src)  # higher and lower ids arrive in any order
    stream = read_stream(spark, src, FACT_SCHEMA, max_files_per_trigger=1)
    stream_facts.stream_dedup_facts(spark, stream, f"{run_dir}/out", f"{run_dir}/ck")
    assert stream_facts.snapshot_dedup(spark, f"{run_dir}/out") is not None
    a.repartition(3).write.mode("append").parquet(src)
    stream = read_stream(spark, src, FACT_SCHEMA, max_files_per_trigger=1)
    got = stream_facts.stream_dedup_facts(spark, stream, f"{run_dir}/out", f"{run_dir}/ck")
    same_rows(got, dedup_keep_first(facts))


def test_dedup_keeps_no_state_per_key(spark, sf001, run_dir):
    stream = read_stream(spark, os.path.join(sf001, "trend_facts.parque[t]"), FACT_SCHEMA)
    queries = stream_facts.start_dedup(stream, f"{run_dir}/out", f"{run_dir}/ck")
    for query in queries:
        query.awaitTermination()
    assert all(not p["stateOperators"] for query in queries for p in query.recentProgress)


def test_month_totals_survive_a_restart(spark, sf001, run_dir):
    facts = jobs.facts(spark, sf001)
    src = os.path.join(run_dir, "src")
    a, b = two_parts(facts)
    a.write.parquet(src)
    stream_facts.stream_keyword_month_totals(spark, read_stream(spark, src, FACT_SCHEMA), f"{run_dir}/out", f"{run_dir}/ck")
    stream_facts.snapshot_month_totals(spark, f"{run_dir}/out")
    b.write.mode("append").parquet(src)
    got = stream_facts.stream_keyword_month_totals(
        spark, read_stream(spark, src, FACT_SCHEMA), f"{run_dir}/out", f"{run_dir}/ck"
    )
    same_rows(got, aggregate.keyword_month_totals(facts))


def test_melt_stream_drops_redelivered_rows(spark, sf001, run_dir):
    reqs = jobs.requests(spark, sf001)
    resp = jobs.responses(spark, sf001)
    src = os.path.join(run_dir, "src")
    a, b = two_parts(resp)
    a.write.parquet(src)
    stream_series.stream_melt_responses(spark, reqs, read_stream(spark, src, RESPONSE_SCHEMA), f"{run_dir}/out", f"{run_dir}/ck")
    b.unionByName(a.limit(20)).write.mode("append").parquet(src)  # b plus a redelivery of earlier rows
    got = stream_series.stream_melt_responses(
        spark, reqs, read_stream(spark, src, RESPONSE_SCHEMA), f"{run_dir}/out", f"{run_dir}/ck"
    )
    same_rows(got, melt_responses(reqs, resp))


def test_stream_load_appends_each_new_key_once(spark, sf001, run_dir):
    facts = jobs.facts(spark, sf001)
    cells = unpivot_catalog(jobs.catalog(spark, sf001))
    obs = jobs.observations(spark, sf001)
    src = os.path.join(run_dir, "src")
    a, b = two_parts(obs)
    a.write.parquet(src)
    args = (cells, facts)
    stream_series.stream_load_incremental(
        spark, *args, read_stream(spark, src, OBSERVATION_SCHEMA), "2020-01-01", "2020-12-31", f"{run_dir}/out", f"{run_dir}/ck"
    )
    b.write.mode("append").parquet(src)
    got = stream_series.stream_load_incremental(
        spark, *args, read_stream(spark, src, OBSERVATION_SCHEMA), "2020-01-01", "2020-12-31", f"{run_dir}/out", f"{run_dir}/ck"
    )
    top = facts.agg(F.max("id")).first()[0]
    rows = got.collect()
    assert len({r.id for r in rows}) == len(rows) and min(r.id for r in rows) > top
    assert len({(r.keyword, r.date, r.trend_type) for r in rows}) == len(rows)
    from searchtide.plans.loads import load_incremental

    table, _ = load_incremental(jobs.catalog(spark, sf001), obs, facts, "2020-01-01", "2020-12-31")
    expected = table.filter(F.col("id") > top).select(*FACT_KEY)
    same_rows(got.select(*FACT_KEY), expected)


@pytest.mark.parametrize("name", ["stream_dedup_facts", "stream_keyword_month_totals", "stream_melt_responses"])
def test_stream_jobs_on_odd_rows_equal_batch(spark, data_root, run_dir, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    got = getattr(jobs, name)(spark, odd, out=run_dir)
    batch = {
        "stream_dedup_facts": lambda: dedup_keep_first(jobs.facts(spark, odd)),
        "stream_keyword_month_totals": lambda: aggregate.keyword_month_totals(jobs.facts(spark, odd)),
        "stream_melt_responses": lambda: melt_responses(jobs.requests(spark, odd), jobs.responses(spark, odd)),
    }[name]()
    same_rows(got, batch)
