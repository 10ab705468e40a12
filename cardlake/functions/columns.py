"""Column expressions shared by the operators.

All are compositions of Spark built-ins, so they stay inside whole-stage code
generation and work on batch and streaming DataFrames alike. Time arithmetic
goes through epoch seconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that count as a cash withdrawal, compared ignoring case.
WITHDRAWAL_TYPES = ("CASH_OUT", "ATM_WITHDRAWAL", "CASH_WITHDRAWAL")
# Statuses that count as a successful transaction, compared ignoring case.
SUCCESS_STATUSES = ("APPROVED", "SUCCESS")
# Card statuses under which an attempt is an attempt on a blocked card, ignoring case.
BLOCKED_STATUSES = ("BLOCKED", "CLOSED")
# Status given to a transaction whose card has no version in force.
UNKNOWN_STATUS = "UNKNOWN"
# End of the validity of a card's current version.
OPEN_END = dt.datetime(2999, 12, 31, tzinfo=dt.timezone.utc)


def whole_seconds(c: Column) -> Column:
    """A timestamp cut to whole seconds."""
    return F.date_trunc("second", c)


def epoch_seconds(c: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC (floored for earlier instants)."""
    return F.unix_seconds(c)


def utc_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def utc_month(c: Column) -> Column:
    """``year * 100 + month`` of a timestamp's UTC date, e.g. 202610."""
    d = utc_date(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def flag(c: Column) -> Column:
    """A boolean as int 1/0; NULL stays NULL."""
    return c.cast("int")


def not_true(c: Column) -> Column:
    """True unless the flag is set; a NULL flag counts as not set."""
    return ~F.coalesce(c, F.lit(False))


def one_of_ignoring_case(c: Column, values) -> Column:
    """``c`` equals one of ``values``, ignoring case."""
    return F.upper(c).isin([v.upper() for v in values])


def is_withdrawal(txn_type: Column, types=WITHDRAWAL_TYPES) -> Column:
    return one_of_ignoring_case(txn_type, types)


def is_success(status: Column, statuses=SUCCESS_STATUSES) -> Column:
    """Whether the status is a successful one, ignoring case; a NULL status is not successful."""
    return F.coalesce(one_of_ignoring_case(status, statuses), F.lit(False))


def stamp(now: dt.datetime | Column) -> Column:
    """A timestamp for ``now``: a literal for an aware datetime, or the column itself.

    Passing ``F.current_timestamp()`` stamps rows with the query's (or, in a
    stream, the micro-batch's) processing time.
    """
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def version_key(partition: Column, offset: Column) -> Column:
    """A log position as one long: distinct for every position with an offset below 2**47."""
    return F.shiftleft(partition.cast("long"), 47).bitwiseOR(offset)
