"""Column -> Column functions of the admissions domain, all JVM-side expressions."""

from stayflow.functions.ages import age_from_parts, age_imputed, parse_age, parse_age_lenient
from stayflow.functions.dates import month_period, parse_timestamp, period_label, stay_days, weekday_name
from stayflow.functions.labels import as_percent, class_label, round_half_up, stay_class
from stayflow.functions.text import (
    code_chapter,
    matches_anywhere,
    normalize_columns,
    strip_strings,
    strip_text,
)

__all__ = [
    "age_from_parts", "age_imputed", "parse_age", "parse_age_lenient",
    "month_period", "parse_timestamp", "period_label", "stay_days", "weekday_name",
    "as_percent", "class_label", "round_half_up", "stay_class",
    "code_chapter", "matches_anywhere", "normalize_columns", "strip_strings", "strip_text",
]
