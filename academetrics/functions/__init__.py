"""Column expressions shared by the operators (all native Spark functions)."""

from academetrics.functions.scales import (
    grade_band,
    histogram_bin,
    risk_class,
    round_half_even,
)
from academetrics.functions.text import (
    clean_id,
    enrollment_key,
    group_number,
    normalize_name,
    subject_of,
)

__all__ = [
    "clean_id",
    "enrollment_key",
    "grade_band",
    "group_number",
    "histogram_bin",
    "normalize_name",
    "risk_class",
    "round_half_even",
    "subject_of",
]
