"""Column expressions: bands, rounding and clamping rules, uplift, date labels."""

from rankcast.functions.bands import rank_band, rating_band
from rankcast.functions.rounding import (
    apply_uplift,
    normalize_competitor_columns,
    normalize_consistent_columns,
    normalize_focal_columns,
    round_half_even,
    to_rank,
)

__all__ = [
    "rank_band",
    "rating_band",
    "apply_uplift",
    "round_half_even",
    "to_rank",
    "normalize_focal_columns",
    "normalize_competitor_columns",
    "normalize_consistent_columns",
]
