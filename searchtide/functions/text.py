"""Text and value expressions for keywords and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_text(c) -> Column:
    """A catalog cell as text."""
    return _c(c).cast("string")


def category_name(c) -> Column:
    """Category header as stored in the fact table: every '/' becomes '_'."""
    return F.translate(_c(c), "/", "_")


def interest_value(c) -> Column:
    """Interest as an integer; sums of it stay 64-bit."""
    return _c(c).cast("int")


def timeframe(start, end) -> Column:
    """A request timeframe: the two ISO dates joined by a space."""
    s = start if isinstance(start, Column) else F.lit(str(start))
    e = end if isinstance(end, Column) else F.lit(str(end))
    return F.concat_ws(" ", s.cast("string"), e.cast("string"))


def clean_legacy_keyword(c) -> Column:
    """Undo the older loader's storage of a keyword.

    Trailing blanks are removed; then text written as a one-element list,
    ``['x']`` or ``["x"]``, is reduced to ``x``. Other text, leading blanks,
    case and accents are left alone, so clean text is unchanged.
    """
    t = F.rtrim(_c(c))
    listed = (t.startswith("['") & t.endswith("']")) | (
        t.startswith('["') & t.endswith('"]')
    )
    return F.when(listed & (F.length(t) >= 4), t.substr(F.lit(3), F.length(t) - F.lit(4))).otherwise(t)


def nfc(c) -> Column:
    """Unicode NFC normalisation of a string column, evaluated in the JVM.

    Spark SQL has no normalisation function; Spark ships ICU4J (for its
    collations), whose static composer is called through ``reflect``.
    """
    col = _c(c)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False))
    )


# Outer white space: Unicode white space plus the ASCII separators \x1c-\x1f.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def keyword_form(c) -> Column:
    """The comparison form of a keyword: NFC, outer white space removed, lower case."""
    return F.lower(F.regexp_replace(nfc(c), _OUTER_SPACE, ""))


def axis_bounds(total, pad: int = 200) -> tuple[Column, Column]:
    """Chart axis bounds over a window of ranked totals: min - pad, max + pad."""
    return (F.min(_c(total)) - F.lit(pad)), (F.max(_c(total)) + F.lit(pad))
