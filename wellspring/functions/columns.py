"""Scalar column expressions.

All are Spark built-ins, safe under ANSI mode, and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring.config import (
    ANSWER_RANKS,
    AREA_PREFIX_LENGTH,
    IMPUTATION_DIVISOR,
    NON_DETECT_SIGN,
    UNIT_DIVISORS,
    UNRANKED,
)

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a leading point), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# All characters are digits, Unicode digits included.
ALL_DIGITS_PATTERN = r"(?U)^\d+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_non_detect(sign: str | Column = "AnalyticalResultsSign",
                  marker: str = NON_DETECT_SIGN) -> Column:
    """True only for the exact non-detect marker; a null sign is a detection."""
    return col(sign).eqNullSafe(F.lit(marker))


def detected_flag(sign: str | Column = "AnalyticalResultsSign",
                  marker: str = NON_DETECT_SIGN) -> Column:
    """1 for a detection, 0 for a non-detect, as an int."""
    return F.when(is_non_detect(sign, marker), F.lit(0)).otherwise(F.lit(1))


def imputed_value(value: str | Column = "AnalyticalResultValue",
                  mrl: str | Column = "MRL",
                  sign: str | Column = "AnalyticalResultsSign",
                  marker: str = NON_DETECT_SIGN,
                  divisor: float = IMPUTATION_DIVISOR) -> Column:
    """A non-detect's value becomes MRL / divisor; a detection keeps its value."""
    return F.when(is_non_detect(sign, marker), col(mrl) / F.lit(divisor)).otherwise(col(value))


def area_prefix(zipcode: str | Column = "ZIPCODE", length: int = AREA_PREFIX_LENGTH) -> Column:
    """First characters of a ZIP code, with no trimming or padding."""
    return F.substring(col(zipcode), 1, length)


def is_numeric_code(c: str | Column = "State") -> Column:
    """True when every character is a digit (Unicode digits included); null stays null."""
    return col(c).rlike(ALL_DIGITS_PATTERN)


def to_number(c: str | Column) -> Column:
    """Text to double when it is a plain decimal number after trimming spaces, else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def response_rank(c: str | Column = "Response",
                  ranks: Mapping[str, int] = ANSWER_RANKS,
                  default: int = UNRANKED) -> Column:
    """Rank of a survey answer; unknown or null answers get the default."""
    expr = F.lit(default)
    for answer, rank in ranks.items():
        expr = F.when(col(c) == F.lit(answer), F.lit(rank)).otherwise(expr)
    return expr


def unit_divisor(units: str | Column = "Units",
                 divisors: Iterable[tuple[str, float]] = UNIT_DIVISORS) -> Column:
    """Divisor that converts a value in these units to micrograms per litre; null if unknown."""
    expr = None
    for unit, d in divisors:
        cond = col(units) == F.lit(unit)
        expr = F.when(cond, F.lit(d)) if expr is None else expr.when(cond, F.lit(d))
    return expr


def in_ugl(c: str | Column, units: str | Column = "Units") -> Column:
    """A value converted to micrograms per litre; null for unknown units."""
    return col(c) / unit_divisor(units)


def collection_day(c: str | Column = "CollectionDate") -> Column:
    """Parse MM/DD/YYYY or YYYY-MM-DD into a date; anything else, or an impossible date, is null."""
    s = col(c)
    us = F.when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(s, "MM/dd/yyyy"))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))
    return F.coalesce(us, iso)


def utc_date(ts: str | Column = "ReportedAt") -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def lag_days(day: str | Column, ts: str | Column = "ReportedAt") -> Column:
    """Calendar days from a date to the UTC date of a timestamp."""
    return F.datediff(utc_date(ts), col(day))


def month_start(day: str | Column) -> Column:
    return F.trunc(col(day), "month")


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col(day)).cast("date")
