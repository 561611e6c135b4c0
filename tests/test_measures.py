"""Exact money and correlation at their limits."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.functions.money import exact_sum
from starmart.functions.stats import pearson
from starmart.plans import audits, marts, questions


def test_large_amounts_are_summed(spark):
    amounts = spark.createDataFrame([(2e14,), (0.25,), (1.2e14,), (float("nan"),)], "amount double")
    assert float(amounts.agg(exact_sum("amount")).first()[0]) == 320_000_000_000_000.25


def test_a_constant_side_has_no_correlation(spark):
    rows = spark.range(0, 92, 1, 4).select(F.lit(3.3).alias("rating"),
                                           (F.col("id") * 7 % 11).cast("double").alias("units"))
    assert rows.agg(pearson("rating", "units")).first()[0] is None


def test_report_totals_stay_exact_when_large(spark):
    """The sales are made up for the test."""
    fact = spark.createDataFrame(
        [(1, 20210105, 1, 2e14), (1, 20210106, 1, 1.2e14), (2, 20210205, 1, 0.25),
         (2, None, 1, None)],
        "product_id long, date_id long, sale_quantity int, sale_total_price double")
    products = spark.createDataFrame(
        [(1, "Rope", "Toy", 3.0, 1), (2, "Ball", "Toy", 3.0, 1)],
        "product_id long, product_name string, product_category string, product_rating double,"
        " product_reviews int")
    dates = spark.createDataFrame([(20210105, 2021, 1), (20210106, 2021, 1), (20210205, 2021, 2)],
                                  "date_id long, sale_year int, sale_month int")
    sold, months = marts.products_sold(fact, products), marts.months_sold(fact, dates)
    total = 320_000_000_000_000.25
    assert questions.revenue_by_category(sold).collect() == [("Toy", total)]
    assert sorted(questions.yearly_trend(months).collect()) == [(0, 1, 1, 0.0), (2021, 3, 3, total)]
    checked = audits.revenue_reconciliation({"products": sold, "months": months}, fact).collect()
    assert [tuple(r)[1:] for r in checked] == [(total, total, True)] * 2
    assert questions.rating_sales_correlation(sold).first()[0] == 0.0
