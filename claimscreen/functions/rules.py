"""Row-level billing rules as boolean columns.

Each rule is false, never null: a comparison with a missing amount does not
fire a rule, and a missing reason is not an exempt reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimscreen.config import RULE_1_REASONS, RULE_4_EXEMPT_REASONS


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in(c: Column, values: Sequence[str]) -> Column:
    return F.coalesce(c.isin(list(values)), F.lit(False))


def listed_reason(reason: Column | str = "reason_code",
                  reasons: Sequence[str] = RULE_1_REASONS) -> Column:
    """Rule 1: the reason code is one of ``reasons``, exactly as written."""
    return _in(_c(reason), reasons)


def inflated_billing(billed: Column | str = "billed_amount",
                     allowed: Column | str = "allowed_amount",
                     factor: float = 2.0) -> Column:
    """Rule 2: billed is strictly more than ``factor`` times allowed."""
    return F.coalesce(_c(billed) > F.lit(factor) * _c(allowed), F.lit(False))


def zero_paid(paid: Column | str = "paid_amount",
              billed: Column | str = "billed_amount",
              reason: Column | str = "reason_code",
              min_billed: float = 50.0,
              exempt: Sequence[str] = RULE_4_EXEMPT_REASONS) -> Column:
    """Rule 4: nothing paid on a bill over ``min_billed`` without an exempt reason."""
    hit = (_c(paid) == F.lit(0.0)) & (_c(billed) > F.lit(min_billed))
    return F.coalesce(hit, F.lit(False)) & ~_in(_c(reason), exempt)
