"""Typed sales and the seven star tables agree with their reference SQL."""

from __future__ import annotations

import pytest

from comparing import assert_same_bag, data_dir, duck
from starmart import jobs
from starmart.plans.star import STAR_SQL

BUILDERS = {
    "typed_sales": jobs.typed_sales,
    "dim_customers": jobs.build_dim_customers,
    "dim_sellers": jobs.build_dim_sellers,
    "dim_products": jobs.build_dim_products,
    "dim_stores": jobs.build_dim_stores,
    "dim_suppliers": jobs.build_dim_suppliers,
    "dim_dates": jobs.build_dim_dates,
    "fact_sales": jobs.build_fact_sales,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_star_table_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    assert_same_bag(BUILDERS[name](spark, root), duck(root), STAR_SQL[name], places=9)


def test_fact_rows_equal_staging_rows(spark):
    root = data_dir("sf0.01")
    staging = spark.read.parquet(f"{root}/mock_data.parquet")
    assert jobs.build_fact_sales(spark, root).count() == staging.count()


@pytest.mark.parametrize("name", ["dim_customers", "dim_sellers", "dim_products",
                                  "dim_stores", "dim_suppliers", "dim_dates"])
def test_dimension_keys_are_unique(spark, name):
    df = BUILDERS[name](spark, data_dir("odd"))
    key = df.columns[0]
    assert df.count() == df.select(key).distinct().count()
