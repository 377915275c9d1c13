"""Small hand-built tables covering ties, null keys, repeated keys and
keywords shared between categories. The keywords and values are made up
for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchtide.operators import catalog as cat_ops
from searchtide.operators import series
from searchtide.operators.dedup import dedup_keep_first, keep_positive
from searchtide.plans import loads, reports
from searchtide.schema import FACT_SCHEMA, OBSERVATION_SCHEMA, REQUEST_SCHEMA, RESPONSE_SCHEMA
from searchtide.sources.catalog import tie_headers


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


FACT_ROWS = [
    (1, "bóng đá", "2019-06-02", 90, "Thể thao"),
    (2, "bóng đá", "2020-01-05", 40, "Thể thao"),
    (3, "bóng đá", "2020-01-12", 20, "Thể thao"),
    (4, "bóng đá", "2020-03-01", 60, "Thể thao"),
    (5, "covid", "2020-03-01", 100, "Tin tức"),
    (6, "covid", "2020-03-01", 80, "Sức khỏe"),
    (7, "covid", "2020-03-01", 70, "Tin tức"),
    (8, "phim", "2019-12-29", 50, "Phim_Nhạc"),
    (9, "phim", "2020-02-02", 0, "Phim_Nhạc"),
    (10, "nhạc", "2019-02-03", 50, "Phim_Nhạc"),
    (11, "tết", None, 5, "Tin tức"),
    (12, "tết", None, 5, "Tin tức"),
]


@pytest.fixture(scope="module")
def facts(spark):
    raw = spark.createDataFrame([(i, k, d(x), v, t) for i, k, x, v, t in FACT_ROWS], FACT_SCHEMA)
    return raw.repartition(3)


@pytest.fixture(scope="module")
def clean(facts):
    return dedup_keep_first(facts)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols[:1]).collect()]


def test_dedup_removes_only_the_later_duplicate(facts, clean):
    assert sorted(r["id"] for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12]
    assert dedup_keep_first(clean).count() == clean.count()


def test_top_keywords(clean):
    got = [(r.stt, r.keyword, r.total) for r in reports.top_keywords(clean, 10).orderBy("stt").collect()]
    assert got == [(1, "bóng đá", 210), (2, "covid", 180), (3, "nhạc", 50), (4, "phim", 50), (5, "tết", 10)]


def test_top_keyword_categories(clean):
    got = [(r.keyword, r.trend_type, r.total) for r in reports.top_keyword_categories(clean, 10).orderBy("stt").collect()]
    assert got == [
        ("bóng đá", "Thể thao", 210),
        ("covid", "Tin tức", 100),
        ("covid", "Sức khỏe", 80),
        ("nhạc", "Phim_Nhạc", 50),
        ("phim", "Phim_Nhạc", 50),
        ("tết", "Tin tức", 10),
    ]


def test_top_keywords_with_peak_over_all_years(clean):
    got = [tuple(r) for r in reports.top_keywords_with_peak(clean, 2020).orderBy("stt").collect()]
    assert got == [(1, "covid", 180, "03/2020"), (2, "bóng đá", 120, "06/2019"), (3, "phim", 0, "12/2019")]


def test_top_keywords_with_peak_within_year(clean):
    got = [tuple(r) for r in reports.top_keywords_with_peak(clean, 2020, peak_scope="year").orderBy("stt").collect()]
    assert got == [(1, "covid", 180, "03/2020"), (2, "bóng đá", 120, "01/2020"), (3, "phim", 0, "02/2020")]


def test_monthly_matrix_shares_cells_between_categories(clean):
    m = {(r.trend_type, r.keyword): r for r in reports.monthly_matrix(clean, 2020).collect()}
    assert len(m) == 6
    assert m[("Tin tức", "covid")].m03 == 180 and m[("Sức khỏe", "covid")].m03 == 180
    assert m[("Thể thao", "bóng đá")].m01 == 60 and m[("Thể thao", "bóng đá")].m03 == 60
    for key in [("Phim_Nhạc", "nhạc"), ("Tin tức", "tết")]:
        assert all(m[key][f"m{i:02d}"] == 0 for i in range(1, 13))


def test_top_chart_data_bounds(clean):
    got = reports.top_chart_data(clean, 2020).collect()
    assert len(got) == 3
    assert {(r.y_min, r.y_max) for r in got} == {(-200, 380)}


def test_compare_years_pairs_by_position(clean):
    got = [tuple(r)[1:] for r in reports.compare_years(clean, 2020, 2019).orderBy("stt").collect()]
    assert got == [
        ("covid", 180, "03/2020", "bóng đá", 90, "06/2019"),
        ("bóng đá", 120, "01/2020", "nhạc", 50, "02/2019"),
        ("phim", 0, "02/2020", "phim", 50, "12/2019"),
    ]


def test_compare_years_pads_the_empty_year(clean):
    got = reports.compare_years(clean, 2020, 2018).orderBy("stt").collect()
    assert len(got) == 3
    assert all(r.keyword_b is None and r.total_b is None for r in got)


def test_monthly_mean_matrix_averages_category_sums(clean):
    m = {r.keyword: r for r in reports.monthly_mean_matrix(clean, 2020).collect()}
    assert (m["bóng đá"]["01/2020"], m["bóng đá"]["02/2020"], m["bóng đá"]["03/2020"]) == (60.0, None, 60.0)
    assert (m["covid"]["01/2020"], m["covid"]["03/2020"]) == (None, 90.0)
    assert (m["phim"]["02/2020"], m["phim"]["03/2020"]) == (0.0, None)


def test_top_keywords_all_peaks_keeps_ties(clean):
    got = [tuple(r) for r in reports.top_keywords_all_peaks(clean, 2020, 2).orderBy("stt").collect()]
    assert got == [
        (1, "covid", 180, "03/2020", 180),
        (2, "bóng đá", 120, "01/2020", 60),
        (3, "bóng đá", 120, "03/2020", 60),
    ]


CATALOG = [
    (1, "covid", "phim"),
    (2, "tết", None),
    (3, "bão", "nhạc"),
    (4, None, "rap"),
    (5, "giá vàng", None),
    (6, "bầu cử", None),
    (7, "2020", None),
]
HEADERS = [("news", "Tin tức"), ("film_music", "Phim/Nhạc")]


@pytest.fixture(scope="module")
def wide(spark):
    raw = spark.createDataFrame(CATALOG, "row_no bigint, news string, film_music string")
    return tie_headers(raw, HEADERS)


def test_unpivot_and_complete_rows(wide):
    assert cat_ops.unpivot_catalog(wide).count() == 9
    assert cat_ops.unpivot_catalog(cat_ops.complete_catalog_rows(wide)).count() == 4


def test_plan_requests_batches_in_order(wide):
    plan = cat_ops.plan_requests(cat_ops.unpivot_catalog(wide), "2020-01-01", "2020-12-31", batch_size=5)
    got = sorted((r.category_no, r.batch_no, list(r.keywords)) for r in plan.collect())
    assert got == [
        (1, 1, ["covid", "tết", "bão", "giá vàng", "bầu cử"]),
        (1, 2, ["2020"]),
        (2, 1, ["phim", "nhạc", "rap"]),
    ]


def test_shared_keywords(spark):
    raw = spark.createDataFrame([(1, "a", "a"), (2, "a", "b"), (3, "c", None)], "row_no bigint, news string, film_music string")
    got = cat_ops.shared_keywords(cat_ops.unpivot_catalog(tie_headers(raw, HEADERS))).collect()
    assert [(r.keyword, list(r.categories), r.cells) for r in got] == [("a", ["Tin tức", "Phim/Nhạc"], 3)]


@pytest.fixture(scope="module")
def answers(spark):
    reqs = spark.createDataFrame(
        [(1, "Tin tức", 1, 1, ["covid", "phim"], d("2020-01-01"), d("2020-12-31"), "VN", 0, "", ts("2020-01-20 00:00"))],
        REQUEST_SCHEMA,
    )
    resp = spark.createDataFrame(
        [
            (1, ts("2020-01-05 00:00"), [0, 0], False),
            (1, ts("2020-01-12 00:00"), [35, 0], False),
            (1, ts("2020-01-19 00:00"), [100, 0], True),
            (1, ts("2020-01-19 00:00"), [100, 0], True),
            (2, ts("2020-01-19 00:00"), [7], False),
        ],
        RESPONSE_SCHEMA,
    )
    return reqs, resp


def test_melt_keeps_partial_rows_and_drops_copies(answers):
    reqs, resp = answers
    melted = series.melt_responses(reqs, resp)
    assert melted.count() == 6
    accepted, rejected = series.conform_candidates(series.melt_answers(reqs, resp))
    positive = keep_positive(accepted.withColumn("id", F.lit(1)))
    assert sorted((r.keyword, r.value) for r in positive.collect()) == [("covid", 35), ("covid", 100)]
    assert rejected.count() == 0
    assert {r.trend_type for r in accepted.collect()} == {"Tin tức"}


def test_clean_legacy_keyword(spark):
    from searchtide.functions.text import clean_legacy_keyword

    df = spark.createDataFrame(
        [("['covid']" + " " * 91,), ("covid",), ('["it\'s"]   ',), ("['x",), (None,)], "k string"
    )
    got = [r[0] for r in df.select(clean_legacy_keyword("k")).collect()]
    assert got == ["covid", "covid", "it's", "['x", None]


def ts(s):
    return dt.datetime.fromisoformat(s)


def obs_rows():
    base = dt.datetime(2020, 1, 5)
    out = []
    for i in range(6):
        t = base + dt.timedelta(days=7 * i)
        out.append(("covid", t, 10 * i, "VN", 0, ""))
        out.append(("phim", t, 5, "VN", 0, ""))
    out.append(("covid", base, 99, "VN", 0, ""))  # a re-fetch with a larger value
    out.append(("covid", base, None, "VN", 0, ""))
    out.append(("covid", base, 50, "US", 0, ""))  # another region: ignored
    out.append(("covid", dt.datetime(2021, 1, 3), 1, "VN", 0, ""))  # outside the range
    return out


def test_load_full_numbers_rows_in_catalog_order(spark, wide):
    obs = spark.createDataFrame(obs_rows(), OBSERVATION_SCHEMA)
    rows_, rejected = loads.load_full(wide, obs, "2020-01-01", "2020-12-31")
    got = [(r.id, r.keyword, r.trend_type) for r in rows_.orderBy("id").collect()]
    assert [g[0] for g in got] == list(range(1, 13))
    assert [g[1] for g in got] == ["covid"] * 6 + ["phim"] * 6
    assert {g[2] for g in got} == {"Tin tức", "Phim_Nhạc"}
    first = rows_.orderBy("id").first()
    assert first.value == 99 and first.date == dt.date(2020, 1, 5)
    assert rejected.count() == 0


def test_load_incremental_rerun_adds_nothing(spark, wide, facts):
    obs = spark.createDataFrame(obs_rows(), OBSERVATION_SCHEMA)
    once, _ = loads.load_incremental(wide, obs, facts, "2020-01-01", "2020-12-31")
    once = spark.createDataFrame(once.collect(), FACT_SCHEMA)
    twice, _ = loads.load_incremental(wide, obs, once, "2020-01-01", "2020-12-31")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    # phim on 2020-02-02 is already stored (id 9), so that point adds nothing.
    assert once.filter("id > 12").count() == 11
    assert once.filter("keyword = 'phim' AND date = DATE'2020-02-02'").first().id == 9
    clean_path, _ = loads.load_incremental(wide, obs, once, "2020-01-01", "2020-12-31", assume_clean=True)
    assert clean_path.count() == once.count()


def test_overlong_keywords_are_quarantined(spark):
    long_kw = "x" * 256
    raw = spark.createDataFrame([(1, long_kw, "ok")], "row_no bigint, news string, film_music string")
    wide = tie_headers(raw, HEADERS)
    obs = spark.createDataFrame(
        [(long_kw, dt.datetime(2020, 1, 5), 3, "VN", 0, ""), ("ok", dt.datetime(2020, 1, 5), 4, "VN", 0, "")],
        OBSERVATION_SCHEMA,
    )
    rows_, rejected = loads.load_full(wide, obs, "2020-01-01", "2020-12-31")
    assert [(r.id, r.keyword) for r in rows_.collect()] == [(1, "ok")]
    assert [r.reason for r in rejected.collect()] == ["keyword longer than 255 characters"]


def test_melt_wide_response(spark):
    from searchtide.operators.series import melt_wide_response

    wide = spark.createDataFrame(
        [
            (ts("2020-01-05 00:00"), 0, 0, False),
            (ts("2020-01-12 00:00"), 35, 0, False),
            (ts("2020-01-19 00:00"), 100, 0, True),
        ],
        "ts timestamp_ntz, covid int, phim int, isPartial boolean",
    )
    long = melt_wide_response(wide)
    assert long.count() == 6
    assert long.filter("value > 0").count() == 2


def test_catalog_and_reports_round_trip_through_csv(spark, out_dir):
    from searchtide.sources.catalog import read_catalog
    from searchtide.sources.reports import write_report

    path = f"{out_dir}/catalog.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("news,film_music\ncovid,phim\n2020,\nNaN, rap \n")
    wide = read_catalog(spark, path, fmt="csv", headers=HEADERS)
    got = [tuple(r) for r in wide.orderBy("row_no").collect()]
    assert got == [(1, "covid", "phim"), (2, "2020", None), (3, "NaN", " rap ")]
    cells = cat_ops.unpivot_catalog(wide)
    back = write_report(cells, f"{out_dir}/cells", fmt="csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cells.collect()))


def test_keyword_form_matches_unicode_nfc(spark):
    import unicodedata

    from searchtide.functions.text import keyword_form

    words = ["c\u00e0 ph\u00ea", "ca\u0300 phe\u0302", "  C\u00c0 PH\u00ca\t", "A\u0323\u0301", "a  b", None]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "k string").select(keyword_form("k")).collect()]
    expected = [None if w is None else unicodedata.normalize("NFC", w).lower().strip() for w in words]
    assert got == expected
    assert got[0] == got[1] == got[2]


@pytest.mark.parametrize("width", [200, 30])
def test_category_sheets_round_trip(spark, sf001, out_dir, width):
    from searchtide.operators.series import category_series
    from searchtide.plans import jobs
    from searchtide.plans.sheets import open_sheet, write_category_sheets

    reqs, resp = jobs.requests(spark, sf001), jobs.responses(spark, sf001)
    columns = write_category_sheets(reqs, resp, "2020-01-01", "2020-12-31", out_dir, width).collect()
    expected = {
        (r.category_no, r.keyword, r.date, r.value)
        for r in category_series(reqs, resp, "2020-01-01", "2020-12-31").collect()
        if r.value is not None
    }
    # Keywords in the order in which the category's batches first ask for them.
    wanted = {}
    for r in sorted(reqs.where("start_date = '2020-01-01' and end_date = '2020-12-31'").collect(), key=lambda r: r.batch_no):
        wanted.setdefault(r.category_no, {}).update(dict.fromkeys(r.keywords))
    got = set()
    for category_no, keywords in wanted.items():
        placed = sorted((c.sheet, c.place, c.keyword) for c in columns if c.category_no == category_no)
        assert placed == [(i // width + 1, i % width + 1, k) for i, k in enumerate(keywords)]
        for sheet in {s for s, _, _ in placed}:
            names = [k for s, _, k in placed if s == sheet]
            table = open_sheet(spark, out_dir, category_no, sheet)
            assert table.columns == ["date", *(f"{i:03d} {k}" for i, k in enumerate(names, start=1))]
            rows = table.collect()
            assert len({r[0] for r in rows}) == len(rows)
            got |= {(category_no, k, r[0], v) for r in rows for k, v in zip(names, r[1:]) if v is not None}
    assert got == expected
