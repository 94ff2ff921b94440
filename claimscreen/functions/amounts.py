"""Amount cleaning: NaN is treated as missing everywhere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_COLUMNS = ("billed_amount", "allowed_amount", "paid_amount")


def nan_to_null(c: Column | str) -> Column:
    """The value, or null when it is NaN (Spark orders NaN above every number)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def safe_ratio(numerator: Column, denominator: Column, eps: float) -> Column:
    """``numerator / (denominator + eps)``; null when an input is null.

    ``try_divide`` keeps ANSI mode from failing when the denominator is
    exactly ``-eps``; IEEE division would give infinity there.
    """
    return F.try_divide(numerator, denominator + F.lit(eps))
