"""Selecting, melting and conforming collected series.

Requests and catalog cells are usually small next to observations and
responses. Spark broadcasts them when they are small in bytes; otherwise
adaptive execution splits the partition of a very frequent keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtide.functions.dates import observation_date, ts_in_range
from searchtide.functions.text import category_name
from searchtide.schema import DEFAULT_CAT, DEFAULT_GEO, DEFAULT_GPROP, MAX_KEYWORD_LENGTH
from searchtide.session import dealt_by

MAX_REQUEST_KEYWORDS = 64  # above what a request can hold


def archive_slice(observations: DataFrame, start, end, geo: str = DEFAULT_GEO,
                  cat: int = DEFAULT_CAT, gprop: str = DEFAULT_GPROP) -> DataFrame:
    """Archived rows of one region, service category and property in a range.

    All conditions are on bare columns, so they reach the Parquet scan.
    """
    return observations.filter(
        (F.col("geo") == F.lit(geo))
        & (F.col("cat") == F.lit(int(cat)))
        & (F.col("gprop") == F.lit(gprop))
        & ts_in_range("ts", start, end)
    )


def series_points(observations: DataFrame, start, end, positive: bool = False,
                  geo: str = DEFAULT_GEO, cat: int = DEFAULT_CAT, gprop: str = DEFAULT_GPROP) -> DataFrame:
    """One point per keyword and ts in a range: the largest non-null value.

    Re-fetched and repeated observations of a point count once. With
    ``positive`` only values above 0 are kept.
    """
    src = archive_slice(observations, start, end, geo, cat, gprop)
    if positive:
        src = src.filter(F.col("value") > 0)
    pts = src.groupBy("keyword", "ts").agg(F.max("value").alias("value"))
    return pts.filter(F.col("value").isNotNull())


def request_positions(requests: DataFrame) -> DataFrame:
    """One row per request and keyword position (from 1)."""
    return requests.select(
        "request_id",
        "trend_type",
        "category_no",
        F.posexplode("keywords").alias("_pos", "keyword"),
        "start_date",
        "end_date",
        "geo",
        "cat",
        "gprop",
    ).select(
        "request_id", "trend_type", "category_no",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "keyword", "start_date", "end_date", "geo", "cat", "gprop",
    )


def select_series(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Each requested keyword's archived points for the request's timeframe,
    region, service category and property: request_id, position, keyword,
    ts, value.

    Repeated or conflicting observations each give a row; a keyword without
    points gives none. The overall date span of the requests is pushed to the
    archive scan (one small aggregate over the request log).
    """
    pos = request_positions(requests)
    span = pos.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    obs = observations
    if span is not None and span["lo"] is not None:
        obs = obs.filter(ts_in_range("ts", span["lo"], span["hi"]))
    small = pos.select(
        "request_id", "position",
        F.col("keyword").alias("_kw"), F.col("geo").alias("_geo"), F.col("cat").alias("_cat"),
        F.col("gprop").alias("_gprop"), "start_date", "end_date",
    )
    cond = [obs.keyword == small._kw, obs.geo == small._geo, obs.cat == small._cat, obs.gprop == small._gprop]
    joined = obs.join(small, cond)
    d = observation_date(obs.ts)
    return joined.filter((d >= F.col("start_date")) & (d <= F.col("end_date"))).select(
        "request_id", "position", obs.keyword.alias("keyword"), obs.ts.alias("ts"), obs.value.alias("value")
    )


def melt_answers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Long answered points with the request's category attached.

    A response row stored twice counts once: rows equal in request_id and ts
    are copies, so their exploded points are reduced per (request_id, ts,
    position) with an integer aggregate, without a sort. Whole answers are
    shuffled, not their points, and stay with their request from then on.
    Responses of unlogged requests and null elements give nothing.
    Columns: request_id, trend_type, category_no, position, keyword, ts, value.
    """
    answers = dealt_by(responses.select("request_id", "ts", "points"), "request_id")
    points = answers.select("request_id", "ts", F.posexplode("points").alias("_pos", "value")).filter(
        F.col("value").isNotNull()
    )
    unique = points.groupBy("request_id", "ts", "_pos").agg(F.max("value").alias("value"))
    reqs = requests.select("request_id", "trend_type", "category_no", "keywords")
    joined = unique.join(reqs, "request_id")
    return joined.filter(F.col("_pos") < F.size("keywords")).select(
        "request_id", "trend_type", "category_no",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.get(F.col("keywords"), F.col("_pos")).alias("keyword"),
        "ts", "value",
    )


def melt_wide_response(wide: DataFrame, ts: str = "ts", partial: str = "isPartial") -> DataFrame:
    """Turn one wide service answer (a time column, a column per keyword and
    a partial flag) into (keyword, ts, value) rows.

    The partial flag column is dropped but partial rows stay; null cells
    give no row, and an all-zero keyword still gives its zero rows.
    """
    keywords = [c for c in wide.columns if c not in (ts, partial)]
    if not keywords:
        return wide.select(F.lit(None).cast("string").alias("keyword"), F.col(ts).alias("ts"),
                           F.lit(None).cast("int").alias("value")).limit(0)
    long = wide.drop(partial).unpivot(ts, keywords, "keyword", "value")
    return long.filter(F.col("value").isNotNull()).select("keyword", F.col(ts).alias("ts"), F.col("value").cast("int"))


def melt_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per request, keyword position and point in time: request_id,
    position, keyword, ts, value. Partial points stay."""
    return melt_answers(requests, responses).select("request_id", "position", "keyword", "ts", "value")


def keyword_fits() -> F.Column:
    """The fact table can hold the keyword: not null, at most 255 characters."""
    return F.col("keyword").isNotNull() & (F.length("keyword") <= MAX_KEYWORD_LENGTH)


def reject_reason() -> F.Column:
    return (
        F.when(F.col("keyword").isNull(), F.lit("keyword is null"))
        .when(F.length("keyword") > MAX_KEYWORD_LENGTH, F.lit(f"keyword longer than {MAX_KEYWORD_LENGTH} characters"))
    )


def split_by_keyword_fit(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the fact table can hold, the others with a ``reason`` column)."""
    return df.filter(keyword_fits()), df.filter(~keyword_fits() | F.col("keyword").isNull()).withColumn(
        "reason", reject_reason()
    )


def conform_candidates(melted: DataFrame, sanitize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Shape melted answers into fact candidates and set aside the misfits.

    Returns (accepted, rejected). Accepted columns: request_id, position,
    keyword, date, value, trend_type; trend_type has '/' replaced by '_'
    unless ``sanitize`` is false. Rejected rows carry a ``reason``.
    """
    cand = melted.select(
        "request_id",
        "position",
        "keyword",
        observation_date("ts").alias("date"),
        "value",
        (category_name("trend_type") if sanitize else F.col("trend_type")).alias("trend_type"),
    )
    return split_by_keyword_fit(cand)


def category_series(requests: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Every category's batched series for one timeframe, one value per
    (trend_type, keyword, date): trend_type, category_no, keyword, date, value.

    Only requests with exactly that timeframe count. Where several answers
    cover one cell (retries, a keyword twice in a category, stored copies),
    the highest request_id wins, then the later position.
    """
    from searchtide.operators.catalog import _to_date

    reqs = requests.filter(
        (F.col("start_date") == F.lit(_to_date(start))) & (F.col("end_date") == F.lit(_to_date(end)))
    )
    long = melt_answers(reqs, responses).withColumn("date", observation_date("ts"))
    # One number orders the answers, which keeps this a hash aggregate.
    second = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    rank = (F.col("request_id") * MAX_REQUEST_KEYWORDS + F.col("position")) * 86400 + second
    best = dealt_by(long.withColumn("_rank", rank), "trend_type", "keyword").groupBy("trend_type", "keyword", "date").agg(
        F.max_by("category_no", "_rank").alias("category_no"), F.max_by("value", "_rank").alias("value")
    )
    return best.select("trend_type", "category_no", "keyword", "date", "value")


def empty_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Logged requests without answer rows, and whether a later identical
    request was answered: request_id, trend_type, batch_no, keywords,
    answered_later."""
    answered_ids = responses.select("request_id").distinct()
    content = ["trend_type", "keywords", "start_date", "end_date", "geo", "cat", "gprop"]
    flagged = requests.join(
        answered_ids.withColumn("_answered", F.lit(True)), "request_id", "left"
    ).withColumn("_answered", F.coalesce("_answered", F.lit(False)))
    # Latest answered request id per request content; content equality
    # includes the keyword array, compared element by element in order.
    last_answered = (
        flagged.filter("_answered")
        .groupBy(*content)
        .agg(F.max("request_id").alias("_last_answered"))
    )
    empty = flagged.filter(~F.col("_answered"))
    cond = [empty[c].eqNullSafe(last_answered[c]) for c in content]
    joined = empty.join(last_answered, cond, "left")
    return joined.select(
        empty.request_id,
        empty.trend_type,
        empty.batch_no,
        empty.keywords,
        F.coalesce(F.col("_last_answered") > empty.request_id, F.lit(False)).alias("answered_later"),
    )


# SQL stating each result (DuckDB, tables registered under their names) ----------------

REQUEST_POSITIONS_SQL = """
SELECT request_id, trend_type, category_no, CAST(generate_subscripts(keywords, 1) AS INT) AS position,
       unnest(keywords) AS keyword, start_date, end_date, geo, cat, gprop
FROM fetch_requests
"""

SELECT_SERIES_SQL = f"""
SELECT p.request_id, p.position, o.keyword, o.ts, o.value
FROM ({REQUEST_POSITIONS_SQL}) p
JOIN observations o ON o.keyword = p.keyword AND o.geo = p.geo AND o.cat = p.cat AND o.gprop = p.gprop
 AND CAST(o.ts AS DATE) BETWEEN p.start_date AND p.end_date
"""

MELTED_ANSWERS_SQL = """
SELECT request_id, trend_type, category_no, position, keywords[position] AS keyword, ts, points[position] AS value
FROM (
  SELECT r.request_id, q.trend_type, q.category_no, CAST(unnest(range(1, len(q.keywords) + 1)) AS INT) AS position,
         q.keywords, r.ts, r.points
  FROM (SELECT DISTINCT request_id, ts, points FROM fetch_responses) r
  JOIN fetch_requests q ON q.request_id = r.request_id)
WHERE points[position] IS NOT NULL
"""

MELT_RESPONSES_SQL = f"SELECT request_id, position, keyword, ts, value FROM ({MELTED_ANSWERS_SQL})"

CONFORM_TRENDS_SQL = f"""
SELECT request_id, position, keyword, CAST(ts AS DATE) AS date, value, replace(trend_type, '/', '_') AS trend_type
FROM ({MELTED_ANSWERS_SQL}) WHERE keyword IS NOT NULL AND length(keyword) <= 255
"""

CATEGORY_SERIES_SQL = f"""
SELECT trend_type, category_no, keyword, date, value FROM (
  SELECT trend_type, category_no, keyword, CAST(ts AS DATE) AS date, value,
         row_number() OVER (PARTITION BY trend_type, keyword, CAST(ts AS DATE)
                            ORDER BY request_id DESC, position DESC, ts DESC) AS rn
  FROM ({MELTED_ANSWERS_SQL.replace("JOIN fetch_requests q ON q.request_id = r.request_id",
        "JOIN fetch_requests q ON q.request_id = r.request_id AND q.start_date = DATE '2020-01-01' AND q.end_date = DATE '2020-12-31'")}))
WHERE rn = 1
"""

EMPTY_REQUESTS_SQL = """
WITH answered AS (SELECT DISTINCT request_id FROM fetch_responses),
e AS (SELECT * FROM fetch_requests q WHERE q.request_id NOT IN (SELECT request_id FROM answered))
SELECT e.request_id, e.trend_type, e.batch_no, e.keywords,
       EXISTS (SELECT 1 FROM fetch_requests l JOIN answered a ON a.request_id = l.request_id
               WHERE l.request_id > e.request_id AND l.trend_type = e.trend_type AND l.keywords = e.keywords
                 AND l.start_date = e.start_date AND l.end_date = e.end_date AND l.geo = e.geo
                 AND l.cat = e.cat AND l.gprop = e.gprop) AS answered_later
FROM e
"""
