"""Comparing keywords across the requests they were fetched in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.dates import month_label
from searchtide.operators.catalog import _to_date
from searchtide.operators.ids import number_within
from searchtide.operators.ranking import largest_month, total_order, top_k_per_group
from searchtide.operators.scale import fit_scale
from searchtide.operators.series import melt_answers
from searchtide.schema import DEFAULT_CAT, DEFAULT_GEO, DEFAULT_GPROP
from searchtide.session import materialize


def comparable_answers(requests: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Answered points of requests with exactly this timeframe and the usual
    region, service category and property: request_id, position, keyword, ts, value."""
    asked = requests.filter(
        (F.col("start_date") == F.lit(_to_date(start)))
        & (F.col("end_date") == F.lit(_to_date(end)))
        & (F.col("geo") == DEFAULT_GEO)
        & (F.col("cat") == DEFAULT_CAT)
        & (F.col("gprop") == DEFAULT_GPROP)
    )
    return melt_answers(asked, responses).where("keyword is not null").select("request_id", "position", "keyword", "ts", "value")


def place_totals(answers: DataFrame) -> DataFrame:
    """Total per request and position; places without interest are left out."""
    return answers.groupBy("request_id", "position", "keyword").agg(F.sum("value").alias("total")).where("total > 0")


def common_scale(requests: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Every keyword's level on the scale of its group: keyword, group_id, level."""
    return fit_scale(place_totals(comparable_answers(requests, responses, start, end)))[0]


def rescaled_series(requests: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Series whose values compare across the requests of a group: group_id,
    keyword, ts, interest (the mean over the places that hold the keyword)."""
    answers = materialize(comparable_answers(requests, responses, start, end), "answers")
    places = materialize(place_totals(answers), "places")
    factors = fit_scale(places)[1]
    return (
        answers.join(places.select("request_id", "position"), ["request_id", "position"])
        .join(factors, "request_id")
        .groupBy("group_id", "keyword", "ts")
        .agg(F.avg(F.col("value") / F.col("factor")).alias("interest"))
    )


def top_keywords_of_groups(series: DataFrame, n: int = 10) -> DataFrame:
    """Each group's first ``n`` keywords by summed interest, with their peak month."""
    months = series.groupBy("group_id", "keyword", F.trunc("ts", "month").alias("month")).agg(F.sum("interest").alias("total"))
    totals = months.groupBy("group_id", "keyword").agg(F.sum("total").alias("total"), largest_month().alias("best"))
    ranked = top_k_per_group(totals, n, ["group_id"], total_order("total", "keyword"))
    return ranked.select("group_id", "stt", "keyword", "total", month_label("best.month").alias("peak_month"))


def plan_bridge_requests(levels: DataFrame, start, end, batch_size: int = 5) -> DataFrame:
    """The fewest requests that link all groups of ``levels`` into one.

    Groups are numbered; each request takes up the last group of the one
    before it and adds ``batch_size - 1`` more. A group's largest keyword
    stands for it. A single group needs no request.
    """
    best = levels.groupBy("group_id").agg(F.max_by("keyword", F.struct("level", "keyword")).alias("keyword"))
    placed = number_within(best, [], ["group_id"], "place")
    step = batch_size - 1
    own = F.greatest(F.ceil((F.col("place") - 1) / step), F.lit(1))
    shared = (F.col("place") > 1) & ((F.col("place") - 1) % step == 0)
    batches = F.explode(F.when(shared, F.array(own, own + 1)).otherwise(F.array(own))).alias("batch_no")
    members = F.array_sort(F.collect_list(F.struct("place", "keyword", "group_id")))
    return (
        placed.select(batches, "place", "keyword", "group_id")
        .groupBy("batch_no")
        .agg(members.alias("m"))
        .where(F.size("m") > 1)
        .select(
            F.col("batch_no").cast("int").alias("batch_no"),
            F.col("m.keyword").alias("keywords"),
            F.col("m.group_id").alias("group_ids"),
            F.lit(_to_date(start)).alias("start_date"),
            F.lit(_to_date(end)).alias("end_date"),
            F.lit(DEFAULT_GEO).alias("geo"),
            F.lit(DEFAULT_CAT).cast("int").alias("cat"),
            F.lit(DEFAULT_GPROP).alias("gprop"),
        )
    )
