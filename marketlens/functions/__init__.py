"""Column expressions shared by the reports. None of them is a Python UDF."""

from marketlens.functions.expressions import (
    calendar_parts,
    clip,
    days_between,
    delivered_flag,
    haversine_km,
    late_flag,
    month_label,
    quarter_label,
    recency_days,
)
from marketlens.functions.tails import chi2_upper_tail, normal_two_sided_p

__all__ = [
    "calendar_parts",
    "chi2_upper_tail",
    "clip",
    "days_between",
    "delivered_flag",
    "haversine_km",
    "late_flag",
    "month_label",
    "normal_two_sided_p",
    "quarter_label",
    "recency_days",
]
