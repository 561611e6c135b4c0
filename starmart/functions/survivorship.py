"""Deterministic survivorship for dimension attributes.

A dimension row is assembled attribute by attribute: for each attribute, the
value of the row with the smallest source id among rows where it is present
(rows without a source id after all others), then the smallest value.  The
rule is an ordinary `min` over a struct, so it is associative and Spark
combines it map-side before the shuffle: a key holding a large share of the
rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def survivor_candidate(value: str | Column, order_id: str | Column) -> Column:
    """Sortable (missing-id flag, id, value) triple, NULL where the value is NULL."""
    v = F.col(value) if isinstance(value, str) else value
    i = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.when(v.isNotNull(), F.struct(i.isNull().alias("n"), i.alias("i"), v.alias("v")))


def first_present(value: str | Column, order_id: str | Column) -> Column:
    """Aggregate: the surviving non-NULL value of one attribute within a group."""
    return F.min(survivor_candidate(value, order_id)).getField("v")
