"""Column expressions. Each returns a ``Column`` built from Spark's own functions,
so it stays inside whole-stage code generation."""

from plateau.functions.exprs import (
    bands_right_closed,
    class_to_number,
    clip_upper,
    count_positive,
    failed_any_lift,
    flag_in,
    is_numeric_text,
    normalize_text,
    parse_strict_date,
    safe_divide,
    sex_code,
    year_end,
)

__all__ = [
    "bands_right_closed", "class_to_number", "clip_upper", "count_positive",
    "failed_any_lift", "flag_in", "is_numeric_text", "normalize_text",
    "parse_strict_date", "safe_divide", "sex_code", "year_end",
]
