"""Global dense rank that does not funnel all rows through one task.

A window with an ORDER BY and no PARTITION BY moves every row to a single
partition.  Here the rank is computed over the distinct values of the
measure instead and joined back, so the ranked rows never meet in one task
and many rows tied on one value cost nothing extra:

1. the distinct values are found with an aggregate combined map-side;
2. each value gets an order-preserving bucket: its binary exponent and the
   top mantissa bits of its magnitude (a value and its bucket rise
   together, so buckets cut the sorted values into consecutive runs).  The
   bucket is plain arithmetic, fixed in advance and independent of the data,
   so it needs no sampling pass, and a dense cluster of values (all revenues
   between 1,000 and 2,000, say) is still spread over 4,096 buckets;
3. values are ranked inside their bucket (a window partitioned by bucket)
   and shifted by the number of distinct values in the preceding buckets (a
   bucket's largest local rank, then a running sum over one row per
   populated bucket);
4. the value-to-rank table is joined back on a NULL-safe equality.  It grows
   with the data, so it carries no broadcast hint: AQE broadcasts it when
   its measured size is small and shuffles otherwise.

Ranks of one measure share a value table and one join back: a rank in the
exact reverse order (direction and NULL placement both flipped) is n + 1 - r,
where n is the number of distinct values.

The rank is one lazy plan: no action runs while it is built.  NULL is one
value, placed first or last as requested, as in SQL's DENSE_RANK; NaN sorts
above every number, as in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Mantissa bits kept in a bucket number: 4,096 buckets per power of two.
MANTISSA_BITS = 12
_SUB = 1 << MANTISSA_BITS
# Exponents of finite doubles lie in [-1074, 1023]; the shift keeps them positive.
_EXP_SHIFT = 1100
_TOP = (_EXP_SHIFT + 1100) * _SUB


@dataclass(frozen=True)
class RankSpec:
    """One dense rank: the measure column, the output column and the order."""

    measure: str
    output: str
    descending: bool = True
    nulls_first: bool = False


def _value_order(c: Column, spec: RankSpec) -> Column:
    if spec.descending:
        return c.desc_nulls_first() if spec.nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if spec.nulls_first else c.asc_nulls_last()


def order_bucket(value: Column) -> Column:
    """A long that never decreases as the numeric `value` increases (NULL for NULL).

    Positive values map to (exponent + shift) * 4096 + top 12 mantissa bits,
    negative values to the negation, zero to 0.  The exponent from `log2` is
    corrected against exact powers of two, so rounding cannot break the order.
    """
    x = value.cast("double")
    a = F.abs(x)
    e0 = F.floor(F.log2(a))
    e = (F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1)
         .when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1)
         .otherwise(e0))
    mantissa = a / F.pow(F.lit(2.0), e)
    magnitude = (e + _EXP_SHIFT) * _SUB + F.floor((mantissa - 1.0) * _SUB)
    return (F.when(x.isNull(), F.lit(None))
            .when(F.isnan(x), F.lit(_TOP + 1))
            .when(x == float("inf"), F.lit(_TOP))
            .when(x == float("-inf"), F.lit(-_TOP))
            .when(x > 0, magnitude)
            .when(x < 0, -magnitude)
            .otherwise(F.lit(0))).cast("long")


def ranked_values(values: DataFrame, spec: RankSpec) -> DataFrame:
    """(v, r, n): the dense rank r of every distinct value v (NULL included).

    n is the number of distinct values, the largest rank.

    `values` must hold each value of column `v` once.
    """
    v = F.col("v")
    # NULL sorts as a bucket of its own before or after all the others.
    low, high = F.lit(-_TOP - 2), F.lit(_TOP + 2)
    if spec.descending:
        null_bucket = high if spec.nulls_first else low
    else:
        null_bucket = low if spec.nulls_first else high
    keyed = values.select("v", F.coalesce(order_bucket(v), null_bucket).alias("b"))
    local = keyed.withColumn(
        "lr", F.dense_rank().over(Window.partitionBy("b").orderBy(_value_order(v, spec))))
    b_order = F.col("b").desc() if spec.descending else F.col("b").asc()
    # One row per populated bucket, at most a few million whatever the data.
    # A bucket's largest local rank is its number of distinct values; the
    # local ranks are already partitioned by bucket, so this adds no shuffle.
    by_bucket = Window.orderBy(b_order)
    offsets = (local.groupBy("b").agg(F.max("lr").alias("c"))
               .select("b",
                       F.coalesce(F.sum("c").over(
                           by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("off"),
                       F.sum("c").over(by_bucket.rowsBetween(
                           Window.unboundedPreceding, Window.unboundedFollowing)).alias("n")))
    return local.join(offsets, "b").select(
        "v", (F.col("lr") + F.col("off")).alias("r"), "n")


def _reverse(spec: RankSpec) -> tuple[bool, bool]:
    return (not spec.descending, not spec.nulls_first)


def add_dense_ranks(df: DataFrame, specs: list[RankSpec]) -> DataFrame:
    """Adds one dense-rank column per spec to `df`, ranking over all of its rows.

    Specs on one measure in the same or the exact reverse order are computed
    from one value table; any other order gets its own.
    """
    out = df
    pending = list(specs)
    while pending:
        first = pending.pop(0)
        shared = [s for s in pending if s.measure == first.measure and
                  (s.descending, s.nulls_first) in
                  {(first.descending, first.nulls_first), _reverse(first)}]
        pending = [s for s in pending if s not in shared]
        values = df.select(F.col(first.measure).alias("v")).distinct()
        r, n = F.col("r"), F.col("n")
        ranks = [r.alias(first.output)] + [
            (r if (s.descending, s.nulls_first) == (first.descending, first.nulls_first)
             else n + 1 - r).alias(s.output)
            for s in shared]
        ranked = ranked_values(values, first).select("v", *ranks)
        out = (out.join(ranked, out[first.measure].eqNullSafe(ranked["v"]), "left")
               .drop("v"))
    return out


def top_by_rank(df: DataFrame, rank_column: str, k: int) -> DataFrame:
    """Rows whose dense rank is at most k; ties can return more than k rows."""
    return df.where(F.col(rank_column) <= k)


def add_rows_below(values: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """Adds `below`, how many of the group's rows have a smaller value, and `total`, all its rows.

    `values` holds each value of a group once, with the number of its rows in
    `count`.  NULL is smaller than all others.  Counts run over the values
    inside a bucket and then over the buckets, so not even a group with most
    of the rows is sorted in one task.
    """
    v, n = F.col(value), F.col(count)
    keyed = values.withColumn("_bucket", F.coalesce(order_bucket(v), F.lit(-_TOP - 2)))
    inside = Window.partitionBy(group, "_bucket").orderBy(v.asc_nulls_first())
    in_group = Window.partitionBy(group)
    buckets = keyed.groupBy(group, "_bucket").agg(F.sum(count).alias("_rows")).select(
        group, "_bucket", F.sum("_rows").over(in_group).alias("total"),
        (F.sum("_rows").over(in_group.orderBy("_bucket")) - F.col("_rows")).alias("_before"))
    return (keyed.withColumn("_inside", F.sum(count).over(inside) - n)
            .join(buckets, [group, "_bucket"])
            .withColumn("below", F.col("_inside") + F.col("_before"))
            .drop("_bucket", "_inside", "_before"))
