"""Schemas of the stored tables and the layout of the keyword catalog."""

from __future__ import annotations

from pyspark.sql import types as T

FACT_COLUMNS = ["id", "keyword", "date", "value", "trend_type"]

# The fact table. keyword is never null and at most 255 characters; the
# writer enforces both (see operators.series.conform_candidates).
FACT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("keyword", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("value", T.IntegerType(), True),
        T.StructField("trend_type", T.StringType(), True),
    ]
)

LEGACY_COLUMNS = ["id", "date", "keyword", "value", "trend_type"]

# The older loader's table: keyword stored as padded list text.
LEGACY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("keyword", T.StringType(), True),
        T.StructField("value", T.IntegerType(), True),
        T.StructField("trend_type", T.StringType(), True),
    ]
)

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("keyword", T.StringType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("value", T.IntegerType(), True),
        T.StructField("geo", T.StringType(), True),
        T.StructField("cat", T.IntegerType(), True),
        T.StructField("gprop", T.StringType(), True),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("trend_type", T.StringType(), True),
        T.StructField("category_no", T.IntegerType(), True),
        T.StructField("batch_no", T.IntegerType(), True),
        T.StructField("keywords", T.ArrayType(T.StringType(), True), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("geo", T.StringType(), True),
        T.StructField("cat", T.IntegerType(), True),
        T.StructField("gprop", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("points", T.ArrayType(T.IntegerType(), True), True),
        T.StructField("is_partial", T.BooleanType(), True),
    ]
)

# The keyword catalog: one text column per category, in sheet order. Each
# stored column name stands for the category header after it; the header
# (spaces, '/' and accents kept) is the category's name in the data.
CATEGORY_HEADERS = [
    ("news", "Tin tức"),
    ("sports", "Thể thao"),
    ("film_music", "Phim/Nhạc"),
    ("health", "Sức khỏe"),
    ("food_travel", "Ẩm thực/Du lịch"),
    ("technology", "Công nghệ"),
    ("shopping", "Mua sắm"),
    ("education", "Giáo dục"),
    ("finance_banking", "Tài chính/Ngân hàng"),
    ("entertainment", "Giải trí"),
    ("vehicles", "Xe cộ"),
    ("weather", "Thời tiết"),
]

# Field metadata keys that tie a catalog column to its category.
HEADER_KEY = "category_header"
POSITION_KEY = "category_no"

# Longest keyword the fact table holds (VARCHAR(255)).
MAX_KEYWORD_LENGTH = 255

# The region, service category and property of every series we load.
DEFAULT_GEO = "VN"
DEFAULT_CAT = 0
DEFAULT_GPROP = ""


def catalog_schema(headers=CATEGORY_HEADERS) -> T.StructType:
    """All-text schema of the wide catalog, each column tied to its header."""
    fields = [T.StructField("row_no", T.LongType(), True)]
    for pos, (name, header) in enumerate(headers, start=1):
        fields.append(
            T.StructField(
                name,
                T.StringType(),
                True,
                metadata={HEADER_KEY: header, POSITION_KEY: pos},
            )
        )
    return T.StructType(fields)
