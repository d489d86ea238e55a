"""Generic data checks and the check runner."""

from forecourt.quality.checks import (
    ERROR,
    WARN,
    Check,
    check_accepted_values,
    check_no_future_date,
    check_not_null,
    check_positive_value,
    check_relationships,
    check_unique,
    check_valid_phone_format,
    custom_check,
    future_predicate,
    run_checks,
    scoped_check,
    summarize,
)

__all__ = [
    "ERROR",
    "WARN",
    "Check",
    "check_accepted_values",
    "check_no_future_date",
    "check_not_null",
    "check_positive_value",
    "check_relationships",
    "check_unique",
    "check_valid_phone_format",
    "custom_check",
    "future_predicate",
    "run_checks",
    "scoped_check",
    "summarize",
]
