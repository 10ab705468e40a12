"""Column expressions shared by the operators."""

from .columns import (
    BLOCKED_STATUSES, OPEN_END, SUCCESS_STATUSES, UNKNOWN_STATUS, WITHDRAWAL_TYPES, epoch_seconds,
    flag, is_success, is_withdrawal, not_true, one_of_ignoring_case, stamp, utc_date, utc_month,
    version_key, whole_seconds,
)

__all__ = [
    "BLOCKED_STATUSES", "OPEN_END", "SUCCESS_STATUSES", "UNKNOWN_STATUS", "WITHDRAWAL_TYPES",
    "epoch_seconds", "flag", "is_success", "is_withdrawal", "not_true", "one_of_ignoring_case",
    "stamp", "utc_date", "utc_month", "version_key", "whole_seconds",
]
