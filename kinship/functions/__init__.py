"""Column expressions shared by the readers and jobs."""

from kinship.functions.text import (
    java_split,
    java_trim,
    number_or_null,
    split_tokens,
)
from kinship.functions.dates import age_on, as_of_date, birth_date_is_valid, lenient_birth_date

__all__ = [
    "java_split",
    "java_trim",
    "number_or_null",
    "split_tokens",
    "age_on",
    "lenient_birth_date",
    "birth_date_is_valid",
    "as_of_date",
]
