"""Scalar column expressions.

Failure rules are written with ``F.raise_error`` so that a bad value stops the
job the same way whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A seed code after trimming and upper-casing: region letter, two-digit seed
# 01 to 16, optional play-in letter.
SEED_CODE_PATTERN = r"^([WXYZ])(0[1-9]|1[0-6])([AB]?)$"

# One underscore-separated part of a matchup id that reads as an integer.
INTEGER_PART_PATTERN = r"^[+-]?[0-9]+$"

# Seed code given to a forecast team that has no seed for the season (seed 1).
DEFAULT_SEED_CODE = "W01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind around it."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\f\r"))


def league_code(c: str | Column) -> Column:
    """League text trimmed and upper-cased (``' w'`` becomes ``'W'``)."""
    return F.upper(trimmed(c))


def seed_number(c: str | Column, what: str = "seed") -> Column:
    """Digits of a seed code as an integer (``'W01'`` is 1, ``'Y11a'`` is 11).

    Every non-digit is removed first. A null code or one without digits fails
    the job, because a seed is required wherever this is used.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return (
        F.when(_col(c).isNull(), F.raise_error(F.lit(f"missing {what}")))
        .when(digits == "", F.raise_error(F.concat(F.lit(f"{what} has no digits: "), _col(c))))
        .otherwise(digits.cast("int"))
    )


def seed_digits(c: str | Column) -> Column:
    """Digits of a seed code as an integer, or null when there are none."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def seed_code(c: str | Column) -> Column:
    """A seed code trimmed and upper-cased."""
    return F.upper(trimmed(c))


def seed_code_ok(c: str | Column) -> Column:
    """Whether a trimmed, upper-cased seed code has the region/number/play-in form."""
    return F.coalesce(seed_code(c).rlike(SEED_CODE_PATTERN), F.lit(False))


def matchup_part(c: str | Column, index: int) -> Column:
    """Part ``index`` (0-based) of an underscore-separated id as a long, null if it is not an integer."""
    part = F.get(F.split(_col(c), "_"), index)
    return F.when(part.rlike(INTEGER_PART_PATTERN), part.try_cast("bigint"))


def matchup_parts_ok(c: str | Column) -> Column:
    """Whether the first three parts of an id are present and read as integers."""
    return (
        matchup_part(c, 0).isNotNull()
        & matchup_part(c, 1).isNotNull()
        & matchup_part(c, 2).isNotNull()
        & matchup_part(c, 0).between(-(2 ** 31), 2 ** 31 - 1)
    )


def win_label(diff: str | Column) -> Column:
    """1 when the score difference is positive, else 0 (a tie is 0 on both sides)."""
    return F.when(_col(diff) > 0, F.lit(1)).otherwise(F.lit(0))


def clip01(c: str | Column) -> Column:
    """Clamp to [0, 1]; null stays null."""
    x = _col(c)
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x)


def stretch(c: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Map ``c`` to ``(c - lo) / (hi - lo)``; 0.5 when ``hi = lo``; null stays null."""
    x, lo_c, hi_c = _col(c), _col(lo), _col(hi)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(hi_c > lo_c, (x - lo_c) / (hi_c - lo_c))
        .otherwise(F.lit(0.5))
    )


def sigmoid(z: Column) -> Column:
    """The logistic function. ``z`` appears once, so the margin expression is not
    copied; a very negative margin gives ``exp`` = infinity and a result of 0."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def require_not_null(c: str | Column, message: str) -> Column:
    """``c`` itself, failing the job with ``message`` where it is null."""
    x = _col(c)
    return F.when(x.isNull(), F.raise_error(F.lit(message))).otherwise(x)


def midnight_micros(date: str | Column) -> Column:
    """Microseconds from 1970 to a date's midnight in UTC, whatever the session's time zone."""
    return F.unix_date(_col(date)).cast("bigint") * F.lit(86_400_000_000)
