"""Native column expressions used by the operators."""

from tabloom.functions.casts import (
    FALSE_FORMS,
    TRUE_FORMS,
    UNKNOWN,
    fill_categorical_value,
    fill_numeric_value,
    indicator,
    is_infinite,
    is_missing,
    lenient_boolean,
    lenient_double,
)

__all__ = [
    "FALSE_FORMS",
    "TRUE_FORMS",
    "UNKNOWN",
    "fill_categorical_value",
    "fill_numeric_value",
    "indicator",
    "is_infinite",
    "is_missing",
    "lenient_boolean",
    "lenient_double",
]
