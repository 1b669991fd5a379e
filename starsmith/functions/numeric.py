"""Numeric column expressions: rounding, banding, zero-filling and the score.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work unchanged on streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of star bands 1 to 4; anything else is 5 stars.
BAND_LIMITS = (20.0, 40.0, 60.0, 80.0)

# Weights of the fixed rating formula:
# 0.6 * skill + 0.3 * social / 1000 - 0.1 * injuries / 100.
SCORE_WEIGHTS = (0.6, 0.3, 0.1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a double to two places from its exact binary value, ties to even.

    ``format_number`` formats the exact binary value with half-even rounding, so
    2.675 becomes 2.67 and 0.125 becomes 0.12, as Python's ``round(x, 2)`` does.
    ``round``/``bround`` work on the decimal text and differ on such values.
    NaN and infinities pass through unchanged.
    """
    x = _col(c).cast("double")
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    formatted = F.call_function("format_number", x, F.lit("0.00"))
    return F.when(finite, formatted.cast("double")).otherwise(x)


def band(c: Column | str) -> Column:
    """Star band 1..5 of a value: 1 below 20, 2 below 40, 3 below 60, 4 below 80, else 5.

    Exactly 20 is band 2.  NaN compares above every number in Spark, so it is 5.
    A null value gives null; callers decide whether that is an error.
    """
    x = _col(c)
    out = F.when(x < BAND_LIMITS[0], 1)
    for i, limit in enumerate(BAND_LIMITS[1:], start=2):
        out = out.when(x < limit, i)
    return F.when(x.isNull(), F.lit(None)).otherwise(out.otherwise(5)).cast("int")


def star_label(c: Column | str) -> Column:
    """Text class label ``<band>_star``; a null value fails the job."""
    x = _col(c)
    return F.when(
        x.isNull(), F.raise_error(F.lit("skill_overall is null: a session cannot be labelled"))
    ).otherwise(F.concat(band(x).cast("string"), F.lit("_star")))


def zero_fill(c: Column | str) -> Column:
    """The value as a double, with null and NaN counted as 0."""
    x = _col(c).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def raw_score(skill: Column | str, social: Column | str, injuries: Column | str) -> Column:
    """Unclamped rating ``0.6*skill + 0.3*social/1000 - 0.1*injuries/100``; nulls count 0.

    The weights are applied in this order, left to right, so the double result
    matches the formula bit for bit (no pre-multiplied constants).
    """
    w_skill, w_social, w_injury = SCORE_WEIGHTS
    s = F.coalesce(_col(skill).cast("double"), F.lit(0.0))
    so = F.coalesce(_col(social).cast("double"), F.lit(0.0))
    inj = F.coalesce(_col(injuries).cast("double"), F.lit(0.0))
    return F.lit(w_skill) * s + F.lit(w_social) * so / F.lit(1000) - F.lit(w_injury) * inj / F.lit(100)


def clamp_score(raw: Column | str) -> Column:
    """Score limited to [0, 100]; NaN becomes 0.

    ``least``/``greatest`` order NaN above every number, so NaN is mapped first.
    """
    x = F.nanvl(_col(raw), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(x, F.lit(100.0)))
