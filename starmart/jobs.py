"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A folder holds one Parquet table per name (`<root>/<name>.parquet`): the
staging table `mock_data`, the raw export lines `csv_lines`, and a stored
star (`fact_sales` and the `dim_*` tables).  Every job here reads what it
needs from that folder and returns a DataFrame.  Jobs that write tables, and
marts, which store their per-key rows, run Spark jobs before they return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import assortment, audits, customers, marts, pipelines, questions, star
from starmart.sources import sinks
from starmart.sources.tables import read_staging, read_star, read_table, table_path
from starmart.sources.versions import Update


# ---------------------------------------------------------------------------
# Job 1 pieces: staging text to star tables.
# ---------------------------------------------------------------------------
def _typed(spark: SparkSession, root: str) -> DataFrame:
    return star.typed_sales(read_staging(spark, root))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Writes a table in the work folder, and reads it back."""
    path = table_path(sinks.work_folder(df.sparkSession, name), name)
    sinks.replace_table(df, path)
    return df.sparkSession.read.parquet(path)


def _build(spark: SparkSession, root: str, table: str) -> DataFrame:
    return _written(star.build_table(_typed(spark, root), table), table)


def typed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows parsed into typed sales with derived keys; no row dropped."""
    return _typed(spark, root)


def build_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension built from staging by survivorship."""
    return _build(spark, root, "dim_customers")


def build_dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension built from staging by survivorship."""
    return _build(spark, root, "dim_sellers")


def build_dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension built from staging by survivorship."""
    return _build(spark, root, "dim_products")


def build_dim_stores(spark: SparkSession, root: str) -> DataFrame:
    """Store dimension keyed by the hashed store name."""
    return _build(spark, root, "dim_stores")


def build_dim_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Supplier dimension keyed by the hashed supplier name."""
    return _build(spark, root, "dim_suppliers")


def build_dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: the valid sale dates that occur in staging."""
    return _build(spark, root, "dim_dates")


def build_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: one row per staging row."""
    return _build(spark, root, "fact_sales")


# ---------------------------------------------------------------------------
# Job 2 pieces: marts over a stored star.
# ---------------------------------------------------------------------------
def report_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Product sales mart over the stored star."""
    s = read_star(spark, root, ["fact_sales", "dim_products"])
    return marts.report_product_sales(s["fact_sales"], s["dim_products"])


def report_customer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customer sales mart over the stored star."""
    s = read_star(spark, root, ["fact_sales", "dim_customers"])
    return marts.report_customer_sales(s["fact_sales"], s["dim_customers"])


def report_time_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales mart over the stored star."""
    s = read_star(spark, root, ["fact_sales", "dim_dates"])
    return marts.report_time_sales(s["fact_sales"], s["dim_dates"])


def report_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store sales mart over the stored star."""
    s = read_star(spark, root, ["fact_sales", "dim_stores"])
    return marts.report_store_sales(s["fact_sales"], s["dim_stores"])


def report_supplier_sales(spark: SparkSession, root: str) -> DataFrame:
    """Supplier sales mart over the stored star."""
    s = read_star(spark, root, ["fact_sales", "dim_suppliers"])
    return marts.report_supplier_sales(s["fact_sales"], s["dim_suppliers"])


def report_product_quality(spark: SparkSession, root: str) -> DataFrame:
    """Product quality mart over the stored star."""
    s = read_star(spark, root, ["fact_sales", "dim_products"])
    return marts.report_product_quality(s["fact_sales"], s["dim_products"])


# ---------------------------------------------------------------------------
# Business questions, each over its mart or the per-key rows under it.
# ---------------------------------------------------------------------------
def _products(spark: SparkSession, root: str) -> DataFrame:
    return marts.products_sold(read_table(spark, root, "fact_sales"),
                               read_table(spark, root, "dim_products"))


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return marts.customers_served(read_table(spark, root, "fact_sales"),
                                  read_table(spark, root, "dim_customers"))


def _months(spark: SparkSession, root: str) -> DataFrame:
    return marts.months_sold(read_table(spark, root, "fact_sales"),
                             read_table(spark, root, "dim_dates"))


def _stores(spark: SparkSession, root: str) -> DataFrame:
    return marts.stores_selling(read_table(spark, root, "fact_sales"),
                                read_table(spark, root, "dim_stores"))


def _suppliers(spark: SparkSession, root: str) -> DataFrame:
    return marts.suppliers_sold(read_table(spark, root, "fact_sales"),
                                read_table(spark, root, "dim_suppliers"))


def best_selling_products(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 products by units sold (dense rank)."""
    return questions.best_selling_products(report_product_sales(spark, root))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product category."""
    return questions.revenue_by_category(_products(spark, root))


def product_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rating and reviews of every product sold."""
    return questions.product_rating_summary(_products(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the most revenue."""
    return questions.top_products_by_revenue(report_product_sales(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 customers by spend (dense rank)."""
    return questions.top_customers(report_customer_sales(spark, root))


def customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Buying customers per country."""
    return questions.customers_by_country(_customers(spark, root))


def customer_avg_check(spark: SparkSession, root: str) -> DataFrame:
    """Average check of every customer."""
    return questions.customer_avg_check(_customers(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales trend."""
    return questions.monthly_trend(report_time_sales(spark, root))


def yearly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales trend."""
    return questions.yearly_trend(_months(spark, root))


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue against the preceding month present."""
    return questions.period_comparison(report_time_sales(spark, root))


def monthly_avg_order(spark: SparkSession, root: str) -> DataFrame:
    """Average order amount per month."""
    return questions.monthly_avg_order(report_time_sales(spark, root))


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 stores by revenue (dense rank)."""
    return questions.top_stores(report_store_sales(spark, root))


def sales_by_store_city(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store city."""
    return questions.sales_by_store_city(_stores(spark, root))


def sales_by_store_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per store country."""
    return questions.sales_by_store_country(_stores(spark, root))


def store_avg_check(spark: SparkSession, root: str) -> DataFrame:
    """Average check of every store."""
    return questions.store_avg_check(_stores(spark, root))


def top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 suppliers by revenue (dense rank)."""
    return questions.top_suppliers(report_supplier_sales(spark, root))


def supplier_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Average product price of every supplier."""
    return questions.supplier_avg_price(_suppliers(spark, root))


def sales_by_supplier_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per supplier country."""
    return questions.sales_by_supplier_country(_suppliers(spark, root))


def highest_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with the highest rating."""
    return questions.highest_rated_products(report_product_quality(spark, root))


def lowest_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with the lowest rating, unrated ones first."""
    return questions.lowest_rated_products(report_product_quality(spark, root))


def rating_sales_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of product rating and units sold."""
    return questions.rating_sales_correlation(_products(spark, root))


def most_reviewed_products(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 products by review count (dense rank)."""
    return questions.most_reviewed_products(report_product_quality(spark, root))


def approx_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per country."""
    s = read_star(spark, root, ["fact_sales", "dim_customers"])
    return questions.approx_customers_by_country(s["fact_sales"], s["dim_customers"])


def approx_sale_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched median, 90th and 99th percentile of sale totals per category."""
    s = read_star(spark, root, ["fact_sales", "dim_products"])
    return questions.approx_sale_total_quantiles(s["fact_sales"], s["dim_products"])


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product category and month, with each category's share of the month."""
    s = read_star(spark, root, ["fact_sales", "dim_products", "dim_dates"])
    return questions.category_monthly_revenue(s["fact_sales"], s["dim_products"], s["dim_dates"])


def store_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per store and month, compared with the store's previous month."""
    s = read_star(spark, root, ["fact_sales", "dim_stores", "dim_dates"])
    return questions.store_monthly_sales(s["fact_sales"], s["dim_stores"], s["dim_dates"])


def customer_repeat_purchases(spark: SparkSession, root: str) -> DataFrame:
    """One-time against repeat customers per country, with the revenue of each group."""
    s = read_star(spark, root, ["fact_sales", "dim_customers"])
    return questions.customer_repeat_purchases(s["fact_sales"], s["dim_customers"])


def pet_segment_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per customer pet type and product pet category."""
    s = read_star(spark, root, ["fact_sales", "dim_customers", "dim_products"])
    return questions.pet_segment_sales(s["fact_sales"], s["dim_customers"], s["dim_products"])


def revenue_trend_line(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of monthly revenue."""
    return questions.revenue_trend_line(report_time_sales(spark, root))


# ---------------------------------------------------------------------------
# Customers over time, and what they buy.
# ---------------------------------------------------------------------------
def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's attributes with its period of validity."""
    return customers.customer_history(_typed(spark, root))


def sales_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """Every staging row's sale with the customer attributes valid on its date."""
    return customers.sales_by_customer_state(_typed(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention by the month of a customer's first purchase."""
    s = read_star(spark, root, ["fact_sales", "dim_dates"])
    return customers.customer_cohorts(s["fact_sales"], s["dim_dates"])


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers scored by how recently, how often and for how much they bought."""
    s = read_star(spark, root, ["fact_sales", "dim_dates"])
    return customers.customer_segments(s["fact_sales"], s["dim_dates"])


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten others that most of its customers also bought."""
    return assortment.products_bought_together(read_table(spark, root, "fact_sales"))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by year, category, customer country and store country, with every subtotal."""
    s = read_star(spark, root, ["fact_sales", "dim_dates", "dim_products", "dim_customers",
                                "dim_stores"])
    return assortment.sales_cube(*s.values())


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each category's revenue in the next twelve months, from its trend and season."""
    s = read_star(spark, root, ["fact_sales", "dim_dates", "dim_products"])
    return assortment.revenue_forecast(*s.values())


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """How many days each product's last known stock lasts."""
    s = read_star(spark, root, ["fact_sales", "dim_dates"])
    return assortment.stock_cover(*s.values())


def suspicious_sales(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose unit price is far from what the product usually sells for."""
    return assortment.suspicious_sales(_typed(spark, root))


# ---------------------------------------------------------------------------
# End to end from staging: the star job 1 would build, then a mart over it.
# ---------------------------------------------------------------------------
def staging_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Product sales mart over the fact and product dimension built from staging."""
    typed = _typed(spark, root)
    return marts.report_product_sales(star.build_table(typed, "fact_sales"),
                                      star.build_table(typed, "dim_products"))


def staging_time_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales mart over the fact and date dimension built from staging."""
    typed = _typed(spark, root)
    return marts.report_time_sales(star.build_table(typed, "fact_sales"),
                                   star.build_table(typed, "dim_dates"))


def seller_sales(spark: SparkSession, root: str) -> DataFrame:
    """Seller report over the fact and seller dimension built from staging."""
    typed = _typed(spark, root)
    return marts.seller_sales(star.build_table(typed, "fact_sales"),
                              star.build_table(typed, "dim_sellers"))


# ---------------------------------------------------------------------------
# Audits.
# ---------------------------------------------------------------------------
def row_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored table."""
    return audits.row_count_audit({t: read_table(spark, root, t) for t in audits.AUDITED_TABLES})


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each mart's revenue against the fact's total revenue."""
    s = read_star(spark, root)
    return audits.revenue_reconciliation(marts.exact_revenues(s), s["fact_sales"])


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose dimension key is NULL or unmatched, per dimension."""
    return audits.orphan_fact_keys(read_star(spark, root))


def duplicate_staging_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows delivered more than once."""
    return audits.duplicate_staging_rows(read_staging(spark, root))


def conflicting_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Entity attributes with conflicting values across a key's staging rows."""
    return audits.conflicting_attributes(_typed(spark, root))


def staging_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every present staging value that does not parse to its target type, kept as a table."""
    return _written(audits.staging_quarantine(read_staging(spark, root)), "staging_quarantine")


def staging_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per staging column: NULLs, '' values, distinct values, bad values and longest value."""
    return audits.staging_profile(read_staging(spark, root))


def store_namesakes(spark: SparkSession, root: str) -> DataFrame:
    """Store names shared by stores in different cities."""
    return audits.store_namesakes(_typed(spark, root))


# ---------------------------------------------------------------------------
# Sinks and refresh pipelines.  Outputs go to a fresh folder under the
# session's checkpoint folder; each job returns what was written, read back.
# ---------------------------------------------------------------------------
def json_lines_export(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension encoded as JSON lines (one object per row)."""
    return sinks.json_lines(read_table(spark, root, "dim_products"))


def _trial_store(spark: SparkSession) -> Callable[[], sinks.HttpTransport]:
    """Connections to a stand-in for the report store, signed in as the session's settings say."""
    user = spark.conf.get("spark.starmart.store.user", "default")
    password = spark.conf.get("spark.starmart.store.password", "")
    return lambda: sinks.HttpTransport("http://store.invalid", user, password, open_url=sinks.echo)


def report_sink_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivers the product mart in batches to a stand-in for the store; returns the lines received."""
    # stored first, since the rows are both sent and counted
    mart = _written(report_product_sales(spark, root), "report_product_sales")
    return sinks.echoed_lines(sinks.deliver_table(
        mart, "report_product_sales", ["product_id"], _trial_store(spark), batch_rows=500))


def mart_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds the six marts and delivers them to a stand-in for the report store.

    Returns what it received, as (table_name, line).
    """
    stored = sinks.work_folder(spark, "marts")
    pipelines.mart_refresh(spark, root, stored)
    receipts = pipelines.deliver_marts(spark, stored, _trial_store(spark))
    return sinks.echoed_lines(receipts, "table_name")


def report_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the stored store mart with a fresh one, sorted by store_id; returns it read back."""
    name = "report_store_sales"
    out = sinks.work_folder(spark, "report_table_refresh")
    with Update(spark, out) as update:
        update.replace(name, report_store_sales(spark, root), schemas.MART_SORT_KEYS[name])
        update.publish()
    return read_table(spark, out, name)


def star_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Job 1: rebuilds the seven star tables from the staging table; returns their row counts."""
    out = sinks.work_folder(spark, "star_refresh")
    return pipelines.star_refresh(read_staging(spark, root), out)


def mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Job 2: rebuilds the six marts from the stored star; returns their row counts."""
    out = sinks.work_folder(spark, "mart_refresh")
    return pipelines.mart_refresh(spark, root, out)
