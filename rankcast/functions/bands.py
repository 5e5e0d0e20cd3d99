"""Chart tier and rating tier of a row, as native ``CASE`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank band labels, best tier first.
RANK_BANDS = ["Top 1", "Top 5", "Top 10", "Top 20", "Top 50", "Top 100", "Top 200"]

# Rating band labels: positive, neutral and negative star ratings.
RATING_BANDS = ["positiva", "neutra", "negativa"]


def rank_band(position: Column | str) -> Column:
    """1 -> Top 1, 2-5 -> Top 5, 6-10, 11-20, 21-50, 51-100; anything else Top 200.

    Anything else includes 0, negatives, ranks past 100 and NULL.
    """
    p = F.col(position) if isinstance(position, str) else position
    return (
        F.when(p == 1, F.lit("Top 1"))
        .when((p >= 2) & (p <= 5), F.lit("Top 5"))
        .when((p > 5) & (p <= 10), F.lit("Top 10"))
        .when((p > 10) & (p <= 20), F.lit("Top 20"))
        .when((p > 20) & (p <= 50), F.lit("Top 50"))
        .when((p > 50) & (p <= 100), F.lit("Top 100"))
        .otherwise(F.lit("Top 200"))
    )


def rating_band(score: Column | str) -> Column:
    """>= 4 positiva, [3, 4) neutra, < 3 negativa; NULL and NaN have no band."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
        .when(s >= 4, F.lit("positiva"))
        .when(s < 3, F.lit("negativa"))
        .otherwise(F.lit("neutra"))
    )
