"""Column expressions shared by the operators."""

from panelkit.functions.hashing import md5_bucket
from panelkit.functions.text import (
    NUMBER_PATTERN,
    all_present,
    col,
    first_missing,
    is_missing,
    is_number_text,
    is_placeholder,
    quote,
    to_double,
)

__all__ = [
    "NUMBER_PATTERN",
    "all_present",
    "col",
    "first_missing",
    "is_missing",
    "is_number_text",
    "is_placeholder",
    "md5_bucket",
    "quote",
    "to_double",
]
