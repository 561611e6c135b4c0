"""Lenient text-to-value parsing for staging columns.

Every parser returns NULL for text it does not accept and never raises, so
the result does not depend on the session's ANSI setting.  Each one is a
plain Catalyst expression (regex guard, then a `try_` cast), which keeps the
work inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a number.
_WS = r"[ \t\n\r\f\u000B]*"

# Optional sign, then digits with an optional fraction, or a bare fraction.
INT_PATTERN = rf"^{_WS}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){_WS}$"
# Decimal or exponent notation.
DOUBLE_PATTERN = rf"^{_WS}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}$"
# Month/day/four-digit year, one or two digits for month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Text to a 32-bit int, truncating a decimal fraction toward zero.

    ' 12 ' gives 12, '+4' 4, '3.7' 3, '-3.7' -3, '.5' 0 and '5.' 5.  Anything
    else ('', 'abc', '1e2') and values outside the int range give NULL.
    """
    s = _col(c)
    sign = F.regexp_extract(s, rf"^{_WS}([+-]?)", 1)
    whole = F.regexp_extract(s, rf"^{_WS}[+-]?([0-9]*)", 1)
    digits = F.when(whole == "", F.lit("0")).otherwise(whole)
    return F.when(s.rlike(INT_PATTERN), F.concat(sign, digits).try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """Text in decimal or exponent notation to a double; anything else NULL."""
    s = _col(c)
    return F.when(s.rlike(DOUBLE_PATTERN), F.trim(s, F.lit(" \t\n\r\f\u000B")).try_cast("double"))


def parse_us_date(c: str | Column) -> Column:
    """'M/d/yyyy' text (padded or not) to a date; impossible dates give NULL."""
    s = _col(c)
    return F.when(s.rlike(US_DATE_PATTERN), F.try_to_date(s, "M/d/yyyy"))


def date_key(d: str | Column) -> Column:
    """A date as the integer yyyyMMdd; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
