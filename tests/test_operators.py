"""Operators against brute-force versions: dense rank, parsing, keys, survivorship."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.keys import BLANK_NAME_KEY, hash_key
from starmart.functions.parsing import parse_double, parse_int, parse_us_date
from starmart.operators.ranking import RankSpec, add_dense_ranks


def _measures():
    rnd = random.Random(7)
    values = [None, None, 0.0, -0.0, float("nan"), float("inf"), float("-inf"), 1e-300, -1e-300,
              1.0, 1.0, 2.0, 1024.0, 1024.0000000001, 1023.9999999999, -5.5, -5.5, 3e15]
    values += [rnd.choice([rnd.uniform(-1e6, 1e6), round(rnd.uniform(1000, 2000), 2),
                           float(rnd.randint(0, 20))]) for _ in range(3000)]
    return values


@pytest.mark.parametrize("descending,nulls_first", [(True, False), (False, True),
                                                     (True, True), (False, False)])
def test_dense_rank_matches_plain_window(spark, descending, nulls_first):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("m", T.DoubleType())])
    df = spark.createDataFrame(list(enumerate(_measures())), schema)
    spec = RankSpec("m", "r", descending, nulls_first)
    got = add_dense_ranks(df, [spec])
    order = F.col("m")
    order = ({(True, True): order.desc_nulls_first(), (True, False): order.desc_nulls_last(),
              (False, True): order.asc_nulls_first(), (False, False): order.asc_nulls_last()}
             [(descending, nulls_first)])
    expected = df.withColumn("r", F.dense_rank().over(Window.orderBy(order)))
    assert sorted(got.select("id", "r").collect()) == sorted(expected.select("id", "r").collect())


def test_ranks_sharing_a_measure_match_plain_windows(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("m", T.DoubleType())])
    df = spark.createDataFrame(list(enumerate(_measures())), schema)
    m = F.col("m")
    orders = {"hi": (True, False, m.desc_nulls_last()), "lo": (False, True, m.asc_nulls_first()),
              "hi2": (True, False, m.desc_nulls_last()), "mixed": (True, True, m.desc_nulls_first())}
    got = add_dense_ranks(df, [RankSpec("m", name, d, nf) for name, (d, nf, _) in orders.items()])
    expected = df
    for name, (_, _, order) in orders.items():
        expected = expected.withColumn(name, F.dense_rank().over(Window.orderBy(order)))
    cols = ["id", *orders]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_reverse_rank_without_nulls(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "id int, m double")
    got = add_dense_ranks(df, [RankSpec("m", "hi", True, False), RankSpec("m", "lo", False, True)])
    assert {(r.m, r.hi, r.lo) for r in got.collect()} == {(float(k), 7 - k, k + 1) for k in range(7)}


def test_dense_rank_of_exact_decimals(spark):
    rnd = random.Random(3)
    rows = [(i, Decimal(rnd.randint(-10**9, 10**9)) / Decimal(10000)) for i in range(2000)]
    rows += [(5000, Decimal("12345.6789")), (5001, Decimal("12345.6789")), (5002, None)]
    df = spark.createDataFrame(rows, "id int, m decimal(28,4)")
    got = add_dense_ranks(df, [RankSpec("m", "r")])
    expected = df.withColumn("r", F.dense_rank().over(Window.orderBy(F.col("m").desc_nulls_last())))
    assert sorted(got.select("id", "r").collect()) == sorted(expected.select("id", "r").collect())


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_int_parsing(spark):
    assert _one(spark, parse_int, [" 12 ", "+4", "3.7", "-3.7", ".5", "5.", "007", "-0"]) == \
        [12, 4, 3, -3, 0, 5, 7, 0]
    assert _one(spark, parse_int, ["", "abc", "1e2", "2147483648", "$12.00", "n/a", " ", None,
                                   "1 2", "+-1", "."]) == [None] * 11
    assert _one(spark, parse_int, ["2147483647", "-2147483648"]) == [2147483647, -2147483648]


def test_double_parsing(spark):
    assert _one(spark, parse_double, [" 1.5 ", "1e2", "-2.5E-1", ".5", "5.", "+3"]) == \
        [1.5, 100.0, -0.25, 0.5, 5.0, 3.0]
    assert _one(spark, parse_double, ["", "oops", "$12.00", "1,5", "NaN", "Infinity", None]) == \
        [None] * 7


def test_date_parsing(spark):
    import datetime as dt
    assert _one(spark, parse_us_date, ["1/5/2021", "01/20/2021", "12/31/2023"]) == \
        [dt.date(2021, 1, 5), dt.date(2021, 1, 20), dt.date(2023, 12, 31)]
    assert _one(spark, parse_us_date, ["", "2/30/2021", "1/5/21", "2021-01-05", "13/1/2021",
                                       " 1/5/2021", None]) == [None] * 7


def test_blank_name_key(spark):
    assert _one(spark, hash_key, [None, ""]) == [BLANK_NAME_KEY, BLANK_NAME_KEY]


def test_ansi_setting_does_not_change_parsing(spark):
    values = [" 12 ", "3.7", "abc", "2147483648", "1e2", "2/30/2021"]
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append((_one(spark, parse_int, values), _one(spark, parse_double, values),
                            _one(spark, parse_us_date, values)))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
