"""Column expressions shared by the loaders and the reports.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in landed files: the empty string plus the
# default missing-value markers of common CSV writers, compared exactly.
MISSING_TOKENS = [
    "", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A",
    "#N/A N/A", "#NA", "<NA>", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND",
    "-1.#QNAN",
]

# Dismissals that do not count to the bowler.
NOT_BOWLER_WICKETS = ["run out", "retired hurt", "obstructing the field"]

# Match phase by over number (overs count from 0).
POWERPLAY, MIDDLE, DEATH = "Powerplay", "Middle", "Death"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


TOKENS_SQL = "(" + ", ".join(_sql_text(t) for t in MISSING_TOKENS) + ")"


def missing_to_null(c: Column | str) -> Column:
    """Null for a missing-value token, the exact text otherwise.

    Given a column name, the test is one SQL expression, which is cheaper to
    build than a Column with a literal per token.
    """
    if isinstance(c, str):
        return F.expr(f"CASE WHEN `{c}` IN {TOKENS_SQL} THEN NULL ELSE `{c}` END")
    return F.when(~c.isin(MISSING_TOKENS), c)


def parse_season(c: Column) -> Column:
    """The integer before the first '/' of the trimmed label.

    '2007/08' gives 2007 and '2009' gives 2009, so split seasons merge with
    the plain year.  A label that does not parse raises under ANSI mode.
    """
    return F.trim(F.substring_index(F.trim(c), "/", 1)).cast("smallint")


def match_phase(over_num: Column) -> Column:
    """Powerplay below over 6, middle below over 15, death after."""
    return (F.when(over_num < 6, F.lit(POWERPLAY))
            .when(over_num < 15, F.lit(MIDDLE))
            .otherwise(F.lit(DEATH)))


def nonzero(c: Column) -> Column:
    """True when a run count is present and not 0; never null."""
    return F.coalesce(c != 0, F.lit(False))


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator rounded half away from zero, exactly.

    Both sides must be whole numbers (counts, run sums, or values already
    scaled to whole numbers).  The rounding is done in integer arithmetic,
    ``(2|n|10^k + |d|) div 2|d|``, so no binary float or truncated decimal
    quotient can move a value across a rounding boundary.  A zero or null
    denominator gives null.  The result is a decimal with ``scale`` digits,
    so means and differences of rounded values stay exact.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    d = F.when(d != 0, d)
    negative = (n < 0) != (d < 0)
    a = F.abs(n) * (2 * 10 ** scale) + F.abs(d)
    b = F.abs(d) * 2
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    value = F.round(whole / F.lit(10 ** scale), scale)
    return F.when(negative, -value).otherwise(value)


def exact_mean(values: Column, scale: int, value_scale: int = 0) -> Column:
    """Mean of the non-null values (an aggregate), rounded half away from zero.

    ``value_scale`` is the number of decimals the values carry (2 for a
    rounded rate), so that sum and count stay whole numbers for ``ratio``.
    """
    factor = 10 ** value_scale
    total = F.sum((values * factor).cast("decimal(38,0)"))
    return ratio(total, F.count(values) * factor, scale)


def as_double(c: Column) -> Column:
    """Finished decimals leave the library as doubles."""
    return c.cast("double")


def credited_wicket(is_wicket: Column, kind: Column) -> Column:
    """A wicket ball whose dismissal counts to the bowler."""
    return is_wicket & kind.isNotNull() & ~kind.isin(NOT_BOWLER_WICKETS)


def legal_ball(is_wide: Column, is_no_ball: Column) -> Column:
    """Neither wide nor no-ball."""
    return ~is_wide & ~is_no_ball


def like_to_regex(pattern: str) -> str:
    """A Java regex matching whole names against a SQL ``LIKE`` pattern.

    '%' matches any run of characters and '_' exactly one; every other
    character matches itself, case ignored with Unicode case folding.  No
    character acts as an escape.
    """
    parts = []
    literal = []

    def flush():
        if literal:
            text = "".join(literal).replace("\\E", "\\E\\\\E\\Q")
            parts.append("\\Q" + text + "\\E")
            literal.clear()

    for ch in pattern:
        if ch == "%":
            flush()
            parts.append(".*")
        elif ch == "_":
            flush()
            parts.append(".")
        else:
            literal.append(ch)
    flush()
    return "(?isu)^" + "".join(parts) + "\\z"
