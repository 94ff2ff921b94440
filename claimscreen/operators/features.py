"""The per-claim model features.

Eight derived features join the procedure code and the three amounts:
two interaction amounts (a zero-paid denial, an eligibility reason), two
ratios, two history counts, the days since the patient's last claim and
the deviation from the provider's usual price for the procedure.

The eligibility interaction reads the reason code, which is otherwise kept
out of the model as an outcome field; it is kept because it carries signal
the screening team relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscreen.config import DENIED_OUTCOME, ELIGIBILITY_REASONS, ScreeningConfig
from claimscreen.functions.amounts import safe_ratio
from claimscreen.operators import history as H

_CFG = ScreeningConfig()

FEATURE_COLUMNS = [
    "claim_id", "is_fraud", "procedure_code", "billed_amount", "allowed_amount", "paid_amount",
    "billed_amt_if_zero_paid_denial", "billed_amt_if_patient_elig_preexist",
    "patient_provider_claims_365d", "billed_to_allowed_ratio", "allowed_to_paid_ratio",
    "days_since_last_patient_claim", "provider_claims_30d", "billed_amt_dev_from_avg_proc_by_provider",
]

# Numeric model inputs in model order: the code, the amounts and the eight derived features.
NUMERIC_FEATURES = FEATURE_COLUMNS[2:]


def interaction_features(claims: DataFrame) -> DataFrame:
    """Billed amount gated by a zero-paid denial, and by an eligibility reason."""
    zero_paid_denial = F.coalesce(
        (F.col("paid_amount") == 0) & (F.col("outcome") == F.lit(DENIED_OUTCOME)), F.lit(False))
    eligibility = F.coalesce(F.col("reason_code").isin(list(ELIGIBILITY_REASONS)), F.lit(False))
    return claims.withColumns({
        "billed_amt_if_zero_paid_denial": F.col("billed_amount") * zero_paid_denial.cast("double"),
        "billed_amt_if_patient_elig_preexist": F.col("billed_amount") * eligibility.cast("double"),
    })


def ratio_features(claims: DataFrame, eps: float = _CFG.ratio_eps) -> DataFrame:
    """Billed over allowed, and allowed over paid, each with a small epsilon."""
    return claims.withColumns({
        "billed_to_allowed_ratio": safe_ratio(F.col("billed_amount"), F.col("allowed_amount"), eps),
        "allowed_to_paid_ratio": safe_ratio(F.col("allowed_amount"), F.col("paid_amount"), eps),
    })


def known_features(claims: DataFrame, cfg: ScreeningConfig = _CFG) -> DataFrame:
    """Add the features that later claims never change: interactions, ratios and the three history features."""
    out = H.patient_histories(interaction_features(claims), cfg.pair_history_days)
    out = H.provider_claims(out, cfg.provider_history_days)
    return ratio_features(out, cfg.ratio_eps)  # last, so that the joins needn't carry the ratios


def claim_features(labelled: DataFrame, cfg: ScreeningConfig = _CFG, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per labelled claim with the label and the model's numeric features.

    ``carry`` names further columns of ``labelled`` to keep, such as the
    categorical model inputs.
    """
    narrow = labelled.select(
        "claim_id", "is_fraud", "patient_id", "provider_id", "date_of_service", "procedure_code",
        "billed_amount", "allowed_amount", "paid_amount", "reason_code", "outcome", *carry,
    )
    return H.provider_procedure_deviation(known_features(narrow, cfg)).select(*FEATURE_COLUMNS, *carry)
