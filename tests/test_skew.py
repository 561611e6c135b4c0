"""The star and the marts over staging where one product, customer and store hold a third of all rows.

The staging rows are made up for the test.  They carry conflicting
attribute values for the hot keys, bad numbers, an impossible date and
NULLs, so survivorship, exact sums and ranks are all exercised with one key
far larger than the rest.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_bag, duck, rows_of
from starmart import jobs, schemas
from starmart.plans import star
from starmart.plans.marts import MART_SQL
from starmart.plans.star import STAR_SQL
from starmart.sources.tables import table_path

ROWS = 30_000


def _text(c):
    return c.cast("string")


def skewed_staging(spark):
    """Made-up staging rows: every third row belongs to product 1, customer 1 and store 'Hub'."""
    i = F.col("id")
    hot = i % 3 == 0
    cols = {
        "id": _text(i + 1),
        "sale_customer_id": _text(F.when(hot, 1).otherwise(i % 997 + 2)),
        "customer_first_name": F.concat(F.lit("c"), _text(i % 5)),
        "customer_last_name": F.when(i % 7 == 0, None).otherwise(F.lit("Doe")),
        "customer_country": F.when(i % 11 == 0, None).otherwise(F.concat(F.lit("K"), _text(i % 6))),
        "sale_product_id": _text(F.when(hot, 1).otherwise(i % 211 + 2)),
        "product_name": F.concat(F.lit("p"), _text(i % 9)),
        "product_category": F.when(i % 23 == 0, None)
        .otherwise(F.concat(F.lit("cat"), _text(i % 4))),
        "product_rating": _text((i % 50) / 10.0),
        "product_reviews": _text(i % 300),
        "product_price": _text((i % 13) * 1.25),
        "sale_date": F.when(i % 101 == 0, F.lit("2/30/2021")).otherwise(
            F.concat(_text(i % 12 + 1), F.lit("/"), _text(i % 28 + 1), F.lit("/2021"))),
        "sale_quantity": F.when(i % 17 == 0, None).otherwise(_text(i % 4 + 1)),
        "sale_total_price": F.when(i % 19 == 0, F.lit("n/a")).otherwise(_text((i % 1000) / 10.0)),
        "store_name": F.when(hot, F.lit("Hub")).otherwise(F.concat(F.lit("S"), _text(i % 50))),
        "store_city": F.concat(F.lit("City"), _text(i % 3)),
        "store_country": F.concat(F.lit("C"), _text(i % 2)),
        "supplier_name": F.concat(F.lit("Sup"), _text(i % 7)),
        "supplier_country": F.concat(F.lit("C"), _text(i % 3)),
    }
    return spark.range(ROWS).select(
        *[cols.get(c, F.lit(None).cast("string")).alias(c) for c in schemas.STAGING_COLUMNS])


@pytest.fixture(scope="module")
def skewed_root(spark):
    """A folder holding the skewed staging table and the star built from it."""
    root = tempfile.mkdtemp(prefix="starmart-skew-")
    staging = skewed_staging(spark)
    staging.write.parquet(table_path(root, "mock_data"))
    typed = star.typed_sales(spark.read.parquet(table_path(root, "mock_data")))
    for name, df in star.build_star(typed).items():
        df.write.parquet(table_path(root, name))
    return root


def test_hot_keys_hold_a_third(spark, skewed_root):
    fact = spark.read.parquet(os.path.join(skewed_root, "fact_sales.parquet"))
    hot = fact.where(F.col("product_id") == 1).count()
    assert hot == ROWS // 3


@pytest.mark.parametrize("name", sorted(STAR_SQL))
def test_star_table_matches_reference_sql(spark, skewed_root, name):
    typed = star.typed_sales(spark.read.parquet(table_path(skewed_root, "mock_data")))
    df = typed if name == "typed_sales" else star.build_table(typed, name)
    assert_same_bag(df, duck(skewed_root), STAR_SQL[name], places=9)


@pytest.mark.parametrize("name", sorted(MART_SQL))
def test_mart_matches_reference_sql(spark, skewed_root, name):
    assert_same_bag(getattr(jobs, name)(spark, skewed_root), duck(skewed_root), MART_SQL[name])


@pytest.mark.parametrize("table", ["dim_customers", "dim_products", "dim_stores"])
def test_dimension_does_not_depend_on_row_order(spark, skewed_root, table):
    staging = spark.read.parquet(table_path(skewed_root, "mock_data"))
    shuffled = staging.repartition(13, F.rand(7))
    reversed_order = staging.orderBy(F.col("id").cast("int").desc()).coalesce(3)
    first = rows_of(star.build_table(star.typed_sales(shuffled), table), places=9)
    second = rows_of(star.build_table(star.typed_sales(reversed_order), table), places=9)
    assert first == second
