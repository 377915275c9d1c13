"""Periods in which a keyword was clearly above its usual interest."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heaviest_runs(values: list[int]) -> list[tuple[int, int, float]]:
    """(first, last, weight) of the separate runs with the largest total weight.

    A point weighs value * ln 2 less the mean; each run costs ln n once. One
    pass keeps the best total with the current point outside any run and
    inside one, and where that run began.
    """
    mean, cost = sum(values) / len(values), math.log(len(values))
    if mean <= 0:
        return []
    # Totals with their runs as linked lists: (first, last, weight, runs before).
    outside, runs = 0.0, None
    inside, first, before, start_total = -math.inf, 0, None, 0.0
    for at, value in enumerate(values):
        if outside - cost > inside:
            inside, first, before, start_total = outside - cost, at, runs, outside
        inside += value * math.log(2) - mean
        if inside > outside:
            outside, runs = inside, (first, at, inside - start_total, before)
    found = []
    while runs:
        found.append(runs[:3])
        runs = runs[3]
    return found[::-1]


def interest_bursts(points: DataFrame) -> DataFrame:
    """Bursts of every keyword: keyword, first_ts, last_ts, weight.

    ``points`` has one row per keyword and ts. Every calendar year is judged
    alone, so a task holds the points of one keyword and year at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        series, times, values = None, [], []

        def finished() -> list[tuple]:
            return [(series[0], times[a], times[b], weight) for a, b, weight in heaviest_runs(values)] if values else []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 4, types)], names)

        for batch in batches:
            found = []
            for keyword, year, ts, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (keyword, year) != series:
                    found += finished()
                    series, times, values = (keyword, year), [], []
                times.append(ts)
                values.append(value)
            yield rows(found)
        yield rows(finished())

    names = ["keyword", "first_ts", "last_ts", "weight"]
    types = [pa.string(), pa.timestamp("us"), pa.timestamp("us"), pa.float64()]
    yearly = points.select("keyword", F.year("ts").alias("year"), "ts", "value")
    return (
        yearly.repartition("keyword", "year")
        .sortWithinPartitions("keyword", "year", "ts")
        .mapInArrow(run, "keyword string, first_ts timestamp_ntz, last_ts timestamp_ntz, weight double")
    )
