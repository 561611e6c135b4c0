"""Statistical aggregate expressions that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation of the pairs where both sides are present.

    NULL when undefined (fewer than two pairs or a constant side), where the
    built-in `corr` would divide by zero.  A side is constant if its smallest
    and largest values are equal; its computed variance may be off by rounding.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    both = x.isNotNull() & y.isNotNull()
    varies = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (x, y)]
    return F.when(varies[0] & varies[1] & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
