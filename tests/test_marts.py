"""The six marts and the business questions agree with their reference SQL."""

from __future__ import annotations

import pytest

from comparing import assert_same_bag, data_dir, duck
from starmart import jobs
from starmart.plans.marts import MART_SQL
from starmart.plans.questions import QUESTION_SQL

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(MART_SQL))
def test_mart_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    assert_same_bag(getattr(jobs, name)(spark, root), duck(root), MART_SQL[name])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUESTION_SQL))
def test_question_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    assert_same_bag(getattr(jobs, name)(spark, root), duck(root), QUESTION_SQL[name])


@pytest.mark.parametrize("folder", FOLDERS)
def test_category_months_add_up_to_the_time_mart(spark, folder):
    """Categories partition each month: their revenue and sales add up to the month's."""
    from pyspark.sql import functions as F

    root = data_dir(folder)
    cells = jobs.category_monthly_revenue(spark, root)
    summed = {(r.sale_year, r.sale_month): (r.orders, r.revenue, r.share) for r in cells
              .groupBy("sale_year", "sale_month")
              .agg(F.sum("orders_count").alias("orders"), F.sum("total_revenue").alias("revenue"),
                   F.sum("month_share").alias("share")).collect()}
    months = {(r.sale_year, r.sale_month): (r.orders_count, r.total_revenue)
              for r in jobs.report_time_sales(spark, root).collect()}
    assert set(summed) == set(months)
    for key, (orders, revenue, share) in summed.items():
        assert orders == months[key][0]
        assert revenue == pytest.approx(months[key][1], rel=1e-9, abs=1e-6)
        if months[key][1] != 0:
            assert share == pytest.approx(1.0, rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_months_add_up_to_the_store_mart(spark, folder):
    """A store's months hold all of its sales, and each month's change chains to the previous."""
    from pyspark.sql import functions as F

    root = data_dir(folder)
    months = jobs.store_monthly_sales(spark, root)
    summed = {r.store_id: (r.orders, r.revenue) for r in months.groupBy("store_id").agg(
        F.sum("orders_count").alias("orders"), F.sum("total_revenue").alias("revenue")).collect()}
    stores = {r.store_id: (r.orders_count, r.total_revenue)
              for r in jobs.report_store_sales(spark, root).collect()}
    assert set(summed) == set(stores)
    for key, (orders, revenue) in summed.items():
        assert orders == stores[key][0]
        assert revenue == pytest.approx(stores[key][1], rel=1e-9, abs=1e-6)
    by_store: dict = {}
    for r in months.collect():
        by_store.setdefault(r.store_id, []).append(r)
    for rows in by_store.values():
        rows.sort(key=lambda r: (r.sale_year, r.sale_month))
        assert rows[0].previous_month_revenue == 0.0
        for before, after in zip(rows, rows[1:]):
            assert after.previous_month_revenue == pytest.approx(before.total_revenue)


@pytest.mark.parametrize("name", ["report_product_quality", "report_customer_sales",
                                  "report_time_sales", "staging_product_sales"])
def test_marts_do_not_depend_on_the_ansi_setting(spark, name):
    from comparing import rows_of

    root = data_dir("odd")
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            results.append(rows_of(getattr(jobs, name)(spark, root)))
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert results[0] == results[1]
