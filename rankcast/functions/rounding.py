"""Rounding, clamping and uplift rules of the product.

All rounding is half to even (2.5 -> 2, 3.5 -> 4). Clamps use ``CASE`` so
that NULL stays NULL, unlike ``greatest(NULL, 1)`` which returns 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_even(x: Column | str) -> Column:
    """Round a DOUBLE to a whole BIGINT, ties to even."""
    return F.bround(_c(x).cast("double"), 0).cast("long")


def _at_least_one(x: Column) -> Column:
    return F.when(x <= 1, F.lit(1).cast("long")).otherwise(x)


def to_rank(prediction: Column | str) -> Column:
    """A raw model output as a rank: values <= 1 become 1, then round half to even."""
    p = _c(prediction).cast("double")
    return F.bround(F.when(p <= 1, F.lit(1.0)).otherwise(p), 0).cast("long")


def apply_uplift(x: Column | str, pct: Column | str | int) -> Column:
    """``x + (x * p) / 100`` in DOUBLE, truncated toward zero to BIGINT.

    The operation order matters: 100 at 15% gives 115, while
    ``x * (1 + p / 100)`` gives 114.99999999999999 and truncates to 114.
    """
    p = F.lit(pct) if isinstance(pct, int) else _c(pct)
    v = _c(x).cast("double")
    return (v + (v * p.cast("double")) / F.lit(100.0)).cast("long")


def normalize_focal_columns(yhat: str = "yhat", lower: str = "yhat_lower", upper: str = "yhat_upper") -> list[Column]:
    """Displayed focal forecast: point and lower bound at least 1; upper bound gets abs only."""
    return [
        _at_least_one(round_half_even(yhat)).alias(yhat),
        _at_least_one(round_half_even(lower)).alias(lower),
        F.abs(round_half_even(upper)).alias(upper),
    ]


def normalize_competitor_columns(yhat: str = "yhat", lower: str = "yhat_lower", upper: str = "yhat_upper") -> list[Column]:
    """Displayed competitor forecast: the point is the clamped, rounded lower bound."""
    return [
        _at_least_one(round_half_even(lower)).alias(yhat),
        F.abs(round_half_even(lower)).alias(lower),
        round_half_even(upper).alias(upper),
    ]


def normalize_consistent_columns(yhat: str = "yhat", lower: str = "yhat_lower", upper: str = "yhat_upper") -> list[Column]:
    """The same rule for every app and column: at least 1 after rounding."""
    return [
        _at_least_one(round_half_even(yhat)).alias(yhat),
        _at_least_one(round_half_even(lower)).alias(lower),
        _at_least_one(round_half_even(upper)).alias(upper),
    ]
