"""Column expressions shared by the operators."""

from starskew.functions.keys import (
    MISSING,
    composite_key,
    fill_missing,
    hash_code,
    keys_match,
    row_fingerprint,
)
from starskew.functions.stats import (
    SKEW_THRESHOLD,
    order_bucket,
    quartile_skewness,
    skew_flag,
)

__all__ = [
    "MISSING",
    "SKEW_THRESHOLD",
    "composite_key",
    "fill_missing",
    "hash_code",
    "keys_match",
    "order_bucket",
    "quartile_skewness",
    "row_fingerprint",
    "skew_flag",
]
