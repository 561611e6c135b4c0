"""Plan checks: no Python in the plans, and no single-task exchange over data that grows.

An exchange to a single partition is allowed only above an aggregate whose
output is bounded whatever the data size: a global aggregate (one row per
task), the per-bucket counts of a dense rank, or one row per calendar month.
"""

from __future__ import annotations

import re

import pytest

from comparing import data_dir
from starmart import jobs
from starmart.plans import audits, star
from starmart.sources.tables import read_staging

# Jobs that only build a plan over the stored tables (no writes).
PLANNED_JOBS = [
    "report_product_sales", "report_customer_sales", "report_time_sales", "report_store_sales",
    "report_supplier_sales", "report_product_quality", "seller_sales", "category_monthly_revenue",
    "store_monthly_sales", "customer_repeat_purchases", "pet_segment_sales",
    "best_selling_products",
    "revenue_by_category", "top_customers", "customers_by_country", "yearly_trend",
    "period_comparison", "top_stores", "sales_by_store_city", "top_suppliers",
    "highest_rated_products", "lowest_rated_products", "rating_sales_correlation",
    "most_reviewed_products", "approx_customers_by_country", "approx_sale_total_quantiles",
    "revenue_trend_line", "staging_product_sales", "staging_time_sales", "typed_sales",
    "build_dim_customers", "build_dim_products", "build_dim_dates", "build_fact_sales",
    "revenue_reconciliation", "orphan_fact_keys", "duplicate_staging_rows",
    "conflicting_attributes", "staging_quarantine", "staging_profile", "store_namesakes",
]

# Jobs whose plan orders the months of the whole calendar in one task.
MONTHLY_JOBS = {"report_time_sales", "yearly_trend", "period_comparison", "revenue_trend_line",
                "staging_time_sales"}

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF")

BOUNDED_CHILD = re.compile(r"HashAggregate\(keys=\[(\]|b#)")
MONTH_CHILD = re.compile(r"HashAggregate\(keys=\[_groupingexpression#\d+, _groupingexpression#\d+\]")


def _planned(spark, name):
    """The job's DataFrame; for jobs that write a table, the one that they write."""
    root = data_dir("sf0.01")
    if name.startswith("build_"):
        return star.build_table(jobs.typed_sales(spark, root), name.removeprefix("build_"))
    if name == "staging_quarantine":
        return audits.staging_quarantine(read_staging(spark, root))
    return getattr(jobs, name)(spark, root)


def _plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plan_has_no_python_and_no_unbounded_single_task(spark, name):
    lines = _plan_lines(_planned(spark, name))
    assert not [ln for ln in lines if any(op in ln for op in PYTHON_OPERATORS)]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        child = lines[i + 1]
        bounded = BOUNDED_CHILD.search(child) or (
            name in MONTHLY_JOBS and MONTH_CHILD.search(child))
        assert bounded, f"{name}: single-partition exchange above {child.strip()[:120]}"


@pytest.mark.parametrize("name", ["report_store_sales", "report_product_sales",
                                  "report_customer_sales"])
def test_mart_ranks_and_subtotals_read_the_stored_aggregate(spark, name):
    """The fact was scanned once to build the checkpointed per-key rows; the plan reads those."""
    lines = _plan_lines(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert not [ln for ln in lines if "fact_sales.parquet" in ln]


def test_scans_read_only_needed_columns(spark):
    lines = _plan_lines(_planned(spark, "build_dim_dates"))
    scans = [ln for ln in lines if "FileScan parquet" in ln]
    assert scans
    for scan in scans:
        read_schema = scan[scan.index("ReadSchema: "):]
        assert "sale_date" in read_schema and "customer_email" not in read_schema


@pytest.mark.parametrize("name", ["revenue_by_category", "product_rating_summary",
                                  "customers_by_country", "customer_avg_check",
                                  "sales_by_store_city", "sales_by_store_country",
                                  "store_avg_check", "supplier_avg_price",
                                  "sales_by_supplier_country", "rating_sales_correlation"])
def test_simple_questions_join_once(spark, name):
    """They need each key's attributes, but no ranks or subtotals."""
    lines = _plan_lines(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert len([ln for ln in lines if "Join" in ln.split("(")[0].split("[")[0]]) == 1


def test_cube_copies_no_customers_for_its_subtotals(spark):
    """What is copied for every subtotal is one row per cell, whatever the number of customers."""
    plan = jobs.sales_cube(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    copied = [line for line in plan.toString().splitlines() if "Expand" in line]
    assert copied and not any("customer_id" in line for line in copied)
