"""Constants of the screening job, gathered in one place.

The reason-code lists are matched exactly and case-sensitively; some look
truncated ('Authorization not', 'Pre-existing cond') because that is how the
claims system writes them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Reason codes that by themselves mark a claim as suspicious (rule 1).
RULE_1_REASONS = ("Duplicate claim", "Incorrect billing")
# Reason codes that exempt a zero-paid claim from rule 4.
RULE_4_EXEMPT_REASONS = ("Authorization not", "Patient eligibility")
# Reason codes behind the eligibility interaction feature.
ELIGIBILITY_REASONS = ("Patient eligibility", "Pre-existing cond")
# Outcome that marks a denial in the zero-paid denial feature.
DENIED_OUTCOME = "Denied"

# Tokens that a CSV field may hold to mean "missing".
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA")

# Header of a claims submission file, in field order.
FEED_HEADER = (
    "Claim ID,Provider ID,Patient ID,Date of Service,Procedure Code,Billed Amount,"
    "Allowed Amount,Paid Amount,Reason Code,Claim Status,Outcome,Follow-up Required,"
    "AR Status,Service Type,Plan Type"
)

# Hyper-parameter grid of the boosted-tree search, in grid order.
GRID = {
    "n_estimators": [50, 100],
    "learning_rate": [0.05, 0.1],
    "max_depth": [3, 5],
    "colsample_bytree": [0.7, 0.9],
    "subsample": [0.7, 0.9],
    "gamma": [0.0, 0.1],
}


@dataclass(frozen=True)
class ScreeningConfig:
    """Parameters of the screening job; defaults are the production settings."""

    inflation_factor: float = 2.0
    zero_paid_min_billed: float = 50.0
    high_cost_fraction: float = 0.1
    provider_quantile: float = 0.95
    pair_history_days: int = 365
    provider_history_days: int = 30
    ratio_eps: float = 1e-6
    test_size: float = 0.3
    seed: int = 42
    smote_ratio: float = 0.7
    smote_k: int = 5
    cv_folds: int = 3
    default_cut: float = 0.5
    grid: dict = field(default_factory=lambda: {k: list(v) for k, v in GRID.items()})
