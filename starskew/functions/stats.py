"""Expressions for the key-skew profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute quartile skewness above which a key counts as skewed.
SKEW_THRESHOLD = 0.5

# Mantissa bits kept by ``order_bucket``: 2**8 buckets per power of two.
_SUB_BITS = 8
_KEY_OFFSET = 300_000  # keeps every finite non-zero key above zero
_INF_KEY = 1_000_000


def quartile_skewness(p25: Column, p50: Column, p75: Column) -> Column:
    """Bowley's coefficient ``(p75 + p25 - 2*p50) / (p75 - p25)``.

    NULL when ``p75 = p25`` (``try_divide`` returns NULL instead of raising under
    ANSI mode). Computed in doubles so that sums of 64-bit codes cannot overflow.
    """
    lo, mid, hi = p25.cast("double"), p50.cast("double"), p75.cast("double")
    return F.try_divide(hi + lo - F.lit(2.0) * mid, hi - lo)


def skew_flag(
    skewness: Column,
    p25: Column,
    p50: Column,
    p75: Column,
    maximum: Column,
    threshold: float = SKEW_THRESHOLD,
) -> Column:
    """The skew rule on hash-code quartiles, never NULL.

    True when ``|skewness| > threshold``, or when ``p75 = p25`` and ``max > p50``.
    A NULL skewness makes only the first test false; an empty column is false.
    """
    lopsided = F.coalesce(F.abs(skewness) > F.lit(threshold), F.lit(False))
    flat_with_tail = F.coalesce((p75 == p25) & (maximum > p50), F.lit(False))
    return lopsided | flat_with_tail


def order_bucket(value: Column) -> Column:
    """A coarse long bucket that never decreases as ``value`` grows.

    The bucket is the binary exponent of ``|value|`` followed by its top eight
    mantissa bits, signed like the value, so each power of two is split into 256
    buckets. Exact quantiles use it to cut the sorted values into pieces of
    bounded size without a global sort. A one-off error of ``log2`` at a power of
    two moves the mantissa part by exactly one power, so the bucket stays the same.
    """
    v = value.cast("double")
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(float(1 << _SUB_BITS)))
    key = e * F.lit(1 << _SUB_BITS) + m + F.lit(_KEY_OFFSET)
    return (
        F.when(F.isnan(v), F.lit(_INF_KEY + 1))
        .when(v == F.lit(float("inf")), F.lit(_INF_KEY))
        .when(v == F.lit(float("-inf")), F.lit(-_INF_KEY))
        .when(v > 0, key)
        .when(v < 0, -key)
        .otherwise(F.lit(0))
        .cast("long")
    )
