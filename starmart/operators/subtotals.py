"""Group subtotals repeated on each member row.

A window partitioned by a low-cardinality label (category, city, country)
sends each label's rows to one task, so one hot label serialises the work.
Instead the subtotal is aggregated (partially, map-side) and joined back on
a NULL-safe equality, so NULL and '' stay separate groups.  The aggregate has
one row per label; AQE broadcasts it when its measured size is small and
otherwise shuffles it, splitting a hot label's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_group_total(df: DataFrame, group: str, value: Column, output: str,
                    source: DataFrame | None = None) -> DataFrame:
    """Adds `output` = aggregate `value` over the rows sharing `group` (NULL is a group).

    `value` is an aggregate expression such as F.sum('x') or F.count(F.lit(1)).
    `source`, when given, holds the same rows as `df` before columns were
    added by joins: aggregating it keeps those joins out of the subtotal's plan.
    """
    rows = df if source is None else source
    totals = rows.groupBy(F.col(group).alias("_g")).agg(value.alias(output))
    return df.join(totals, df[group].eqNullSafe(totals["_g"]), "left").drop("_g")
