"""Column expressions shared by the operators; all are Spark built-ins."""

from factorframe.functions.columns import (
    joined_attributes,
    log_return,
    nan_to_null,
    simple_return,
    utc_date,
)

__all__ = [
    "joined_attributes",
    "log_return",
    "nan_to_null",
    "simple_return",
    "utc_date",
]
