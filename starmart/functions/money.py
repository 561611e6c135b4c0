"""Exact money arithmetic.

Amounts are stored as doubles, but summing doubles makes the result depend on
summation order, and ranks over such sums split ties at random.  Amounts are
therefore taken to 4 decimal places and accumulated as decimals; results are
cast to double only at the end.  Non-finite or out-of-range amounts count as
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(28,4)"


def exact_amount(c: str | Column) -> Column:
    """A double amount as decimal(28,4); NaN, infinities and 1e24 or more give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(AMOUNT_TYPE)


def exact_sum(c: str | Column) -> Column:
    """Order-independent sum of amounts (decimal; NULL when no amount is present)."""
    return F.sum(exact_amount(c))


def amount_count(c: str | Column) -> Column:
    """Number of amounts that take part in an exact sum."""
    return F.count(exact_amount(c))


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """The exact sum as a double over the count of amounts; NULL when the count is 0."""
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.when(count > 0, total.cast("double") / count.cast("double"))
