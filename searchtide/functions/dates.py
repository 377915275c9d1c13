"""Date expressions.

Year and range filters are written as comparisons on the bare column so
that Parquet scans receive them as pushed filters (``year(date) = y`` is
not pushed down, ``date >= y-01-01 AND date < y+1-01-01`` is).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_date(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def year_range(col: str | Column, year: int) -> Column:
    """``col`` falls in calendar ``year`` (a half-open date range)."""
    c = F.col(col) if isinstance(col, str) else col
    lo = _dt.date(int(year), 1, 1)
    hi = _dt.date(int(year) + 1, 1, 1)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def ts_in_range(col: str | Column, start, end) -> Column:
    """The date of timestamp ``col`` lies in [start, end], both inclusive.

    Written on the timestamp itself, so the bounds reach the scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = _dt.datetime.combine(_as_date(start), _dt.time())
    hi = _dt.datetime.combine(_as_date(end) + _dt.timedelta(days=1), _dt.time())
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def date_parts(d: str | Column) -> tuple[Column, Column]:
    """Calendar year and month of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.year(c), F.month(c)


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def month_key(d: str | Column) -> Column:
    """Unpadded year/month key such as ``2020/3``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy/M")


def parse_month_key(s: str | Column) -> Column:
    """Parse a ``yyyy/M`` key to the first day of that month."""
    c = F.col(s) if isinstance(s, str) else s
    return F.to_date(c, "yyyy/M")


def month_label(d: str | Column) -> Column:
    """Two-digit month label such as ``03/2020`` (``MM``; ``mm`` is minutes)."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "MM/yyyy")


def observation_date(ts: str | Column) -> Column:
    """Narrow a series timestamp to its date, without a text round trip."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)
