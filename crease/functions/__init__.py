"""Column-level helpers: missing-value tokens, season parsing, phases and exact ratios."""

from crease.functions.columns import (
    DEATH, MIDDLE, MISSING_TOKENS, NOT_BOWLER_WICKETS, POWERPLAY, as_double,
    credited_wicket, exact_mean, legal_ball, like_to_regex, match_phase,
    missing_to_null, nonzero, parse_season, ratio,
)

__all__ = [
    "DEATH", "MIDDLE", "MISSING_TOKENS", "NOT_BOWLER_WICKETS", "POWERPLAY",
    "as_double", "credited_wicket", "exact_mean", "legal_ball", "like_to_regex",
    "match_phase", "missing_to_null", "nonzero", "parse_season", "ratio",
]
