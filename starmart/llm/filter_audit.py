"""What each of five text filters removes, in every order in which they can be applied."""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import column_ddl, map_rows, text_key
from starmart.sources.tables import materialize

#: The filters, by letter.  A document fails
#: A with under 50 words, B with under 65 % different words, C with over 5 % capitals,
#: D with a symbol of code or tables, E if a document with a smaller id has the same text.
FILTERS = "ABCDE"
SYMBOLS = "#$%&*|"
#: All orders of the filters; an order's place in this list is its Lehmer rank.
ORDERS = ["".join(order) for order in permutations(FILTERS)]


CAPITALS = [chr(c) for c in range(ord("A"), ord("Z") + 1)]


def failures(text: str) -> int:
    """The filters A to D that a text fails, as bits 0 to 3."""
    words = text.encode().split()
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
              100 * sum(map(text.count, CAPITALS)) > 5 * len(text),
              any(s in text for s in SYMBOLS))
    return sum(fails << i for i, fails in enumerate(failed))


def removal_intervals() -> list[tuple[int, int, int, int]]:
    """(mask, step, first, after): orders first..after-1 remove documents failing `mask` at `step`.

    Orders that begin with the same filters have consecutive ranks.  A
    document is removed at a step if the filters before it all let it pass
    and that step's does not, so each such beginning is one interval.
    """
    found = []
    for step in range(1, len(FILTERS) + 1):
        width = factorial(len(FILTERS) - step)
        for first in range(0, len(ORDERS), width):
            *passed, removing = (FILTERS.index(f) for f in ORDERS[first][:step])
            found += [(mask, step, first, first + width) for mask in range(1 << len(FILTERS))
                      if mask >> removing & 1 and not any(mask >> f & 1 for f in passed)]
    return found


def count_failures(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """(part, mask, n, good, toxic): rows by the filters that they fail, as bits.

    Only digests of texts are compared for filter E: a text's smallest id is
    found first and looked up by text and id together, so a text with very
    many copies is spread over all tasks.  Null texts are empty, a null part
    is '', and rows without an id neither fail E nor make others fail it.
    Of repeated labels, a 1 counts.
    """
    texts = docs.select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        "doc_id", F.coalesce("text", F.lit("")).alias("text")
                        ).withColumn("text_key", text_key(F.col("text")))
    scored = materialize(map_rows(
        texts.select("part", "doc_id", "text_key", "text"),
        lambda: lambda part, doc_id, key, text: (part, doc_id, key, failures(text)),
        f"part string, {column_ddl(texts, 'doc_id')}, text_key binary, failed int"))
    firsts = (scored.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("is_first", F.lit(True)))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 16).otherwise(0)
    return (scored.join(firsts, ["text_key", "doc_id"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("failed") + copy).alias("mask"))
            .agg(F.count("*").alias("n"), F.count_if("good").alias("good"),
                 F.count_if("toxic").alias("toxic")))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What each step of each order removes and keeps, from the counts of `count_failures`.

    Gives (part, filter_order, step, kept, removed, redundant, unique_fails,
    good_lost, toxic_lost, shapley), zeros included; no counts, no rows.

    A count is added where an interval of orders that remove those rows
    begins and taken off where it ends; running sums over the ranks then
    give each order's totals.  Every part has the same few rows here,
    however many documents it holds.
    """
    spark = counts.sparkSession
    sums = ("n", "good", "toxic")
    intervals = spark.createDataFrame(removal_intervals(),
                                      "mask int, step int, first int, after int")

    def change(at: str, sign: int) -> Column:
        return F.struct(F.col(at).alias("rank"), *((sign * F.col(c)).alias(c) for c in sums))

    changes = (counts.join(intervals, "mask")
               .select("part", "step", F.inline(F.array(change("first", 1), change("after", -1))))
               .where(F.col("rank") < len(ORDERS)))
    every = (counts.select("part").distinct()
             .select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("rank"),
                     *(F.lit(0).cast("long").alias(c) for c in sums)))
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    by_step = Window.partitionBy("part", "rank").orderBy("step")
    removed = (changes.unionByName(every).groupBy("part", "step", "rank")
               .agg(*(F.sum(c).alias(c) for c in sums))
               .select("part", "step", "rank", *(F.sum(c).over(by_rank).alias(c) for c in sums))
               .withColumn("gone", F.sum("n").over(by_step))
               .withColumn("filter_order",
                           F.element_at(F.array(*map(F.lit, ORDERS)), F.col("rank") + 1))
               .withColumn("filter", F.col("filter_order").substr(F.col("step"), F.lit(1))))
    return (removed.join(_by_filter(counts), ["part", "filter"])
            .select("part", "filter_order", "step", (F.col("total") - F.col("gone")).alias("kept"),
                    F.col("n").alias("removed"), (F.col("fails") - F.col("n")).alias("redundant"),
                    "unique_fails", F.col("good").alias("good_lost"),
                    F.col("toxic").alias("toxic_lost"), "shapley"))


def _by_filter(counts: DataFrame) -> DataFrame:
    """Per part and filter: all rows, those failing it, those failing it alone, and its share.

    Rows that fail k filters are removed by each of them in 1 of k orders.
    """
    bits = F.array(*(F.struct(F.lit(f).alias("filter"), F.lit(1 << i).alias("bit"))
                     for i, f in enumerate(FILTERS)))
    failing = F.expr("mask & bit != 0")
    orders = F.expr(f"n * ({len(ORDERS)} div bit_count(mask))")
    return (counts.select("part", "mask", "n", F.inline(bits)).groupBy("part", "filter")
            .agg(F.sum("n").alias("total"),
                 F.sum(F.when(failing, F.col("n")).otherwise(0)).alias("fails"),
                 F.sum(F.when(F.expr("mask = bit"), F.col("n")).otherwise(0)).alias("unique_fails"),
                 F.sum(F.when(failing, orders).otherwise(0)).alias("shapley")))
