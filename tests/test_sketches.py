"""Sketch-based dashboards against exact answers, and the end-to-end staging marts."""

from __future__ import annotations

import math

import pytest

from comparing import assert_same_bag, data_dir, duck
from starmart import jobs
from starmart.plans.marts import STAGING_MART_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_customers_within_allowed_error(spark, folder):
    root = data_dir(folder)
    exact = dict(duck(root).execute(
        "SELECT d.customer_country, count(DISTINCT f.customer_id) FROM fact_sales f "
        "LEFT JOIN (SELECT * FROM dim_customers WHERE customer_id IS NOT NULL) d "
        "ON f.customer_id = d.customer_id WHERE f.customer_id IS NOT NULL "
        "GROUP BY d.customer_country").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_customers_by_country(spark, root).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_totals_at_allowed_positions(spark, folder):
    root = data_dir(folder)
    totals = {}
    for cat, v in duck(root).execute(
            "SELECT p.product_category, f.sale_total_price FROM fact_sales f "
            "LEFT JOIN (SELECT * FROM dim_products WHERE product_id IS NOT NULL) p "
            "ON f.product_id = p.product_id WHERE f.sale_total_price IS NOT NULL").fetchall():
        totals.setdefault(cat, []).append(v)
    rows = jobs.approx_sale_total_quantiles(spark, root).collect()
    assert {r["product_category"] for r in rows} == set(totals)
    for r in rows:
        values = sorted(totals[r["product_category"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(lo - 1 <= p <= hi + 1 for p in positions), (q, got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STAGING_MART_SQL))
def test_staging_mart_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    assert_same_bag(getattr(jobs, name)(spark, root), duck(root), STAGING_MART_SQL[name])


def test_trend_line_of_a_known_series(spark):
    rows = [(2021, m, 10, 5, 100.0 + 10 * m, 1.0, 0.0, 0.0) for m in (1, 2, 4)]
    rows.append((0, 0, 1, 1, 999.0, 1.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, "sale_year int, sale_month int, orders_count long, "
                               "total_quantity long, total_revenue double, avg_order_amount double, "
                               "previous_month_revenue double, revenue_diff double")
    from starmart.plans.questions import revenue_trend_line
    r = revenue_trend_line(df).first()
    assert r["months"] == 3 and math.isclose(r["slope"], 10.0)
    assert math.isclose(r["first_month_fit"], 110.0) and math.isclose(r["r2"], 1.0)
    flat = revenue_trend_line(df.where("sale_month = 1").union(
        df.where("sale_month = 2").withColumn("total_revenue", df.total_revenue * 0 + 110.0))).first()
    assert flat["slope"] == 0.0 and flat["r2"] is None
