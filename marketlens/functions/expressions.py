"""Delivery, calendar and distance expressions over Spark columns.

All functions take and return ``Column`` objects, so they stay inside whole-stage
code generation. Null in gives null out unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``end`` (``end - start``), exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def delivered_flag(delivered: Column | str) -> Column:
    """1 when a delivery time is present, else 0; never null."""
    return _col(delivered).isNotNull().cast("int")


def late_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """1 when delivered strictly after the estimate, else 0 (also when either is missing); never null."""
    return F.coalesce(_col(delivered) > _col(estimated), F.lit(False)).cast("int")


def clip(x: Column | str, lower: float | None = None, upper: float | None = None) -> Column:
    """Clamp ``x`` into ``[lower, upper]``; null stays null (unlike ``greatest``/``least``)."""
    out = _col(x)
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(upper)).otherwise(out)
    return out


def recency_days(last: Column | str, snapshot: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``last`` to ``snapshot`` (23:00 to 01:00 next day is 0)."""
    return F.timestamp_diff("DAY", _col(last), _col(snapshot))


def month_label(ts: Column | str) -> Column:
    """Purchase month as ``yyyy-MM``, which sorts chronologically."""
    return F.date_format(_col(ts), "yyyy-MM")


def quarter_label(ts: Column | str) -> Column:
    """Quarter as ``yyyyQn``, for example ``2020Q3``."""
    return F.date_format(_col(ts), "yyyy'Q'Q")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month number (1-12) and weekday with Monday = 0."""
    c = _col(ts)
    return {"year": F.year(c), "month": F.month(c), "dow": F.weekday(c)}


def haversine_km(lon1: Column | str, lat1: Column | str, lon2: Column | str, lat2: Column | str,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees, longitude first."""
    lo1, la1, lo2, la2 = (F.radians(_col(c)) for c in (lon1, lat1, lon2, lat2))
    a = F.pow(F.sin((la2 - la1) / 2.0), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2.0), 2)
    # Rounding can push a just above 1 for antipodal points; asin would then be NaN.
    a = clip(a, upper=1.0)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def nan_to_null(x: Column | str) -> Column:
    """NaN and infinities become null."""
    c = _col(x)
    return F.when(F.isnan(c) | (c == float("inf")) | (c == float("-inf")), F.lit(None)).otherwise(c)
