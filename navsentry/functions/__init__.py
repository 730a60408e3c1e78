"""Column expressions shared by the operators."""

from navsentry.functions.columns import (
    CLASS_THRESHOLDS, FAULT_TYPES, FUND_TYPES, SHOCK_TYPES, canonical_fault_type,
    canonical_fund_type, class_threshold, clean_regime, is_missing, nan_to_null, nav_key,
    round_half_even, strip,
)

__all__ = [
    "CLASS_THRESHOLDS", "FAULT_TYPES", "FUND_TYPES", "SHOCK_TYPES", "canonical_fault_type",
    "canonical_fund_type", "class_threshold", "clean_regime", "is_missing", "nan_to_null",
    "nav_key", "round_half_even", "strip",
]
