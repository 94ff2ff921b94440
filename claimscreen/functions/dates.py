"""Service-date parsing.

Service dates arrive as text in two layouts: ISO ``yyyy-MM-dd`` and US
``M/d/yyyy`` (month and day with one or two digits).  Anything else - other
separators, impossible dates such as ``2023-02-30``, words, empty text - is
unreadable and becomes null.  The text is matched as stored, without trimming
or format guessing, so a date is either read exactly or flagged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts, as full-match patterns.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def service_date(text: Column | str) -> Column:
    """Date read from ``text`` in ISO or US layout; null when unreadable.

    The layout is checked with a pattern first so that Spark's parser only
    sees text of the right shape; its strict resolver then rejects dates that
    do not exist on the calendar.
    """
    c = F.col(text) if isinstance(text, str) else text
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))
        .when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "M/d/yyyy"))
    )


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` for date columns."""
    return F.datediff(later, earlier)


def day_number(date_col: Column | str) -> Column:
    """Days since 1970-01-01, the integer axis of range windows."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(c)


def received_late(received_at: Column, date: Column, days: int) -> Column:
    """Whether an instant lies ``days`` or more after a date's midnight in UTC, whatever the session's time zone."""
    return F.unix_micros(received_at) >= (F.unix_date(date) + days).cast("bigint") * 86_400_000_000
