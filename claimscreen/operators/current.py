"""Current claims: one row per claim, its latest submission.

A claim can arrive several times: exact repeats of a row, and corrections
that carry a later ``received_at``.  The current version of a claim is the
row with the latest ``received_at``; rows that share ``claim_id`` and
``received_at`` are identical, so it does not matter which one wins a tie.

The versions of a claim meet in one shuffle keyed by ``claim_id``, where one
sort finds the latest and counts them.  A claim has only a handful of
versions, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscreen.functions.amounts import AMOUNT_COLUMNS, nan_to_null
from claimscreen.functions.dates import service_date
from claimscreen.sources.tables import CLAIMS_COLUMNS

CLAIM_FIELDS = [name for name, _ in CLAIMS_COLUMNS]


def latest_versions(raw: DataFrame, key: str = "claim_id", order: str = "received_at") -> DataFrame:
    """Per ``key``, the row with the largest ``order`` plus ``versions``.

    ``versions`` counts the distinct ``order`` values of the key.
    """
    versions = Window.partitionBy(key).orderBy(order)  # rows without ``order`` come first and are no version
    ranked = raw.withColumns({
        "versions": (F.dense_rank().over(versions) - F.first(F.col(order).isNull()).over(versions).cast("int")).cast("bigint"),
        "_last": F.lead(F.lit(True), 1, False).over(versions) == F.lit(False),
    })
    known = F.col(order).isNotNull()
    return ranked.where("_last").select(key, *[F.when(known, F.col(c)).alias(c) for c in raw.columns if c != key], "versions")


def clean_claims(df: DataFrame) -> DataFrame:
    """Parse the service date text into a date and turn NaN amounts into null."""
    return df.withColumns(
        {"date_of_service": service_date(F.col("date_of_service")),
         **{c: nan_to_null(c) for c in AMOUNT_COLUMNS}}
    )


def current_claims(raw: DataFrame) -> DataFrame:
    """One current row per claim, date parsed, NaN amounts nulled, with ``versions``.

    No claim is dropped, whatever its date.
    """
    return clean_claims(latest_versions(raw.select(*CLAIM_FIELDS))).select(*CLAIM_FIELDS, "versions")


def dated_claims(current: DataFrame) -> DataFrame:
    """Current claims whose service date could be read: the input of rules and features."""
    return current.where(F.col("date_of_service").isNotNull())
