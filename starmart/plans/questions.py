"""Business questions answered from the report marts.

Questions about ranks filter one mart: they keep every row whose dense rank is
at most k (ties can return more than k rows).  The others need no ranks or
subtotals, so they read the per-key rows that a mart starts from.  Those hold
revenue as exact decimals, which are summed before they become doubles.  NULL
and '' labels are one '' group, as the marts display them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import full_name
from starmart.functions.money import exact_mean, exact_sum
from starmart.operators.ranking import top_by_rank
from starmart.plans.marts import (CUSTOMER_SALES_SQL, PRODUCT_QUALITY_SQL, PRODUCT_SALES_SQL,
                                  STORE_SALES_SQL, SUPPLIER_SALES_SQL, TIME_SALES_SQL,
                                  rating_correlation)


def _shown(label: str) -> Column:
    return F.coalesce(F.col(label), F.lit("")).alias(label)


def _total(amounts: str) -> Column:
    """Sum of exact decimals as a double; 0.0 when there are none."""
    return F.coalesce(F.sum(amounts).cast("double"), F.lit(0.0))


def _mean(total: str, count: str) -> Column:
    return F.coalesce(exact_mean(total, count), F.lit(0.0))


def _label_revenue(rows: DataFrame, label: str) -> DataFrame:
    """Revenue per displayed label."""
    return rows.groupBy(_shown(label)).agg(_total("revenue").alias("revenue"))


# Products -----------------------------------------------------------------
def best_selling_products(product_sales: DataFrame, k: int = 10) -> DataFrame:
    """Products whose dense rank by units sold is at most k."""
    return top_by_rank(product_sales, "sales_rank", k).select(
        "product_id", "product_name", "total_quantity", "sales_rank")


def revenue_by_category(products: DataFrame) -> DataFrame:
    """Total revenue per displayed product category."""
    return _label_revenue(products, "product_category")


def product_rating_summary(products: DataFrame) -> DataFrame:
    """Rating and review count of every product sold."""
    return products.select(
        "product_id", _shown("product_name"),
        F.coalesce(F.col("product_rating"), F.lit(0.0)).alias("avg_rating"),
        F.coalesce(F.col("product_reviews"), F.lit(0)).cast("long").alias("total_reviews"))


def top_products_by_revenue(product_sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most revenue; ties broken by smaller id, NULL id last.

    Spark plans this as a TakeOrderedAndProject: each task keeps its own top
    k and only those rows are merged.
    """
    return product_sales.orderBy(F.col("total_revenue").desc(),
                                 F.col("product_id").asc_nulls_last()).limit(k)


# Customers ----------------------------------------------------------------
def top_customers(customer_sales: DataFrame, k: int = 10) -> DataFrame:
    """Customers whose dense rank by spend is at most k."""
    return top_by_rank(customer_sales, "customer_rank", k).select(
        "customer_id", "customer_name", "total_spent", "customer_rank")


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Number of buying customers per displayed country."""
    return customers.groupBy(_shown("customer_country")).agg(
        F.count(F.lit(1)).alias("customers"))


def customer_avg_check(customers: DataFrame) -> DataFrame:
    """Mean non-NULL sale total of every customer."""
    return customers.select(
        "customer_id",
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
        _mean("spent", "amounts").alias("avg_check"))


# Time ---------------------------------------------------------------------
def monthly_trend(time_sales: DataFrame) -> DataFrame:
    """Sales count, units and revenue per year and month present."""
    return time_sales.select("sale_year", "sale_month", "orders_count", "total_quantity",
                             "total_revenue")


def yearly_trend(months: DataFrame) -> DataFrame:
    """Sales count, units and revenue per year; year 0 holds undated sales."""
    return months.groupBy("sale_year").agg(
        F.sum("orders_count").alias("orders_count"),
        F.coalesce(F.sum("total_quantity"), F.lit(0)).alias("total_quantity"),
        _total("revenue").alias("total_revenue"))


def period_comparison(time_sales: DataFrame) -> DataFrame:
    """Revenue of each month against the preceding month present."""
    return time_sales.select("sale_year", "sale_month", "total_revenue",
                             "previous_month_revenue", "revenue_diff")


def monthly_avg_order(time_sales: DataFrame) -> DataFrame:
    """Mean order amount per month."""
    return time_sales.select("sale_year", "sale_month", "avg_order_amount")


# Stores -------------------------------------------------------------------
def top_stores(store_sales: DataFrame, k: int = 5) -> DataFrame:
    """Stores whose dense rank by revenue is at most k."""
    return top_by_rank(store_sales, "store_rank", k).select(
        "store_id", "store_name", "total_revenue", "store_rank")


def sales_by_store_city(stores: DataFrame) -> DataFrame:
    """Revenue per displayed store city (the name alone, across countries)."""
    return _label_revenue(stores, "store_city")


def sales_by_store_country(stores: DataFrame) -> DataFrame:
    """Revenue per displayed store country."""
    return _label_revenue(stores, "store_country")


def store_avg_check(stores: DataFrame) -> DataFrame:
    """Mean non-NULL sale total of every store."""
    return stores.select("store_id", _shown("store_name"), _mean("revenue", "amounts")
                         .alias("avg_check"))


# Suppliers ----------------------------------------------------------------
def top_suppliers(supplier_sales: DataFrame, k: int = 5) -> DataFrame:
    """Suppliers whose dense rank by revenue is at most k."""
    return top_by_rank(supplier_sales, "supplier_rank", k).select(
        "supplier_id", "supplier_name", "total_revenue", "supplier_rank")


def supplier_avg_price(suppliers: DataFrame) -> DataFrame:
    """Mean product price per sale of every supplier."""
    return suppliers.select("supplier_id", _shown("supplier_name"), _mean("price_sum", "prices")
                            .alias("avg_product_price"))


def sales_by_supplier_country(suppliers: DataFrame) -> DataFrame:
    """Revenue per displayed supplier country."""
    return _label_revenue(suppliers, "supplier_country")


# Product quality ----------------------------------------------------------
def highest_rated_products(product_quality: DataFrame, k: int = 1) -> DataFrame:
    """Products whose dense rank by rating (highest first, unrated last) is at most k."""
    return top_by_rank(product_quality, "high_rating_rank", k).select(
        "product_id", "product_name", "avg_rating", "high_rating_rank")


def lowest_rated_products(product_quality: DataFrame, k: int = 1) -> DataFrame:
    """Products whose dense rank by rating (lowest first, unrated first) is at most k."""
    return top_by_rank(product_quality, "low_rating_rank", k).select(
        "product_id", "product_name", "avg_rating", "low_rating_rank")


def rating_sales_correlation(products: DataFrame) -> DataFrame:
    """The correlation of rating and units over all products sold, as one row (0.0 for none)."""
    return rating_correlation(products)


def most_reviewed_products(product_quality: DataFrame, k: int = 10) -> DataFrame:
    """Products whose dense rank by review count is at most k."""
    return top_by_rank(product_quality, "reviews_rank", k).select(
        "product_id", "product_name", "total_reviews", "reviews_rank")


# Dashboards over the fact ----------------------------------------------------
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Size of the quantile sketches (KLL): ranks are off by about 0.15 % at most; smaller groups are exact.
SKETCH_SIZE = 4_000


def approx_customers_by_country(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per customer country.

    The fact is reduced to distinct customer ids first (combined map-side),
    so the lookup joins key-sized inputs; each country's count is then a
    HyperLogLog++ sketch merged across tasks, never a set of ids in one task.
    Unmatched ids have country NULL, a group of its own.
    """
    buyers = fact.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    countries = dim_customers.where(F.col("customer_id").isNotNull()) \
        .select("customer_id", "customer_country")
    return (buyers.join(countries, "customer_id", "left")
            .groupBy("customer_country")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long")
                 .alias("approx_customers")))


def approx_sale_total_quantiles(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Exact row count and sketched median, 90th and 99th percentile of sale totals per category.

    Sales are summarised in one sketch per product, and only these sketches
    are joined to the products and merged by category.  So no sale is
    shuffled, whatever share of them a product or category has.
    """
    total = F.col("sale_total_price")
    sketches = fact.where(total.isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double(total, SKETCH_SIZE).alias("sketch"))
    categories = dim_products.where(F.col("product_id").isNotNull()) \
        .select("product_id", "product_category")

    def quantile(share: float) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(share))

    return (sketches.join(categories, "product_id", "left")
            .groupBy("product_category")
            .agg(F.sum("rows").alias("rows"),
                 F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
            .select("product_category", "rows", quantile(0.5).alias("p50"),
                    quantile(0.9).alias("p90"), quantile(0.99).alias("p99")))


def category_monthly_revenue(fact: DataFrame, dim_products: DataFrame,
                             dim_dates: DataFrame) -> DataFrame:
    """Per (year, month, product category): sales, units, revenue and share of the month.

    The fact is first reduced to one row per (date_id, product_id), combined
    map-side, so the dimension lookups join key-sized inputs rather than
    every sale.  Undated sales form month (0, 0) as in the time mart; sales
    without a known category show ''.  month_share is the category's
    revenue over the month's revenue, NULL when the month has none.
    """
    by_key = fact.groupBy("date_id", "product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sale_quantity").alias("units"),
        exact_sum("sale_total_price").alias("revenue"))
    categories = dim_products.select("product_id", "product_category")
    months = dim_dates.select("date_id", "sale_year", "sale_month")
    cells = (by_key.join(categories, "product_id", "left").join(months, "date_id", "left")
             .groupBy(F.coalesce("sale_year", F.lit(0)).alias("sale_year"),
                      F.coalesce("sale_month", F.lit(0)).alias("sale_month"),
                      F.coalesce("product_category", F.lit("")).alias("product_category"))
             .agg(F.sum("rows").cast("long").alias("orders_count"),
                  F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_quantity"),
                  F.sum("revenue").alias("revenue")))
    month_totals = cells.groupBy("sale_year", "sale_month") \
        .agg(F.sum("revenue").alias("month_revenue"))
    share = F.when(F.col("month_revenue") != 0,
                   F.col("revenue").cast("double") / F.col("month_revenue").cast("double"))
    return (cells.join(month_totals, ["sale_year", "sale_month"], "left")
            .select("sale_year", "sale_month", "product_category", "orders_count",
                    "total_quantity",
                    F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
                    share.alias("month_share")))


def store_monthly_sales(fact: DataFrame, dim_stores: DataFrame,
                        dim_dates: DataFrame) -> DataFrame:
    """Per store and (year, month): sales, revenue and the change from the store's previous month.

    The fact is reduced to one row per (store_id, date_id) map-side before
    the lookups.  The comparison window is partitioned by store and holds
    one row per month the store sold in, so its size is bounded by the
    calendar however many sales a store has.  Undated sales form month
    (0, 0), which precedes the store's first real month; a store's first
    month compares with 0.
    """
    by_day = fact.groupBy("store_id", "date_id").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum("sale_total_price").alias("revenue"))
    months = dim_dates.select("date_id", "sale_year", "sale_month")
    monthly = (by_day.join(months, "date_id", "left")
               .groupBy("store_id",
                        F.coalesce("sale_year", F.lit(0)).alias("sale_year"),
                        F.coalesce("sale_month", F.lit(0)).alias("sale_month"))
               .agg(F.sum("rows").cast("long").alias("orders_count"),
                    F.sum("revenue").alias("revenue")))
    in_order = Window.partitionBy("store_id").orderBy("sale_year", "sale_month")
    previous = F.coalesce(F.lag("revenue").over(in_order), F.lit(0))
    names = dim_stores.select("store_id", "store_name")
    return (monthly.select("*", previous.alias("previous"))
            .join(names, "store_id", "left")
            .select("store_id", F.coalesce("store_name", F.lit("")).alias("store_name"),
                    "sale_year", "sale_month", "orders_count",
                    F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
                    .alias("total_revenue"),
                    F.col("previous").cast("double").alias("previous_month_revenue"),
                    F.coalesce((F.col("revenue") - F.col("previous")).cast("double"),
                               F.lit(0.0)).alias("revenue_diff")))


def customer_repeat_purchases(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer country: customers with one sale and with several, and the revenue of each.

    Sales without a customer id belong to no customer and are left out.
    The fact is aggregated per customer map-side; the per-country step
    then combines one row per customer, partially in each task.
    """
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        exact_sum("sale_total_price").alias("revenue"))
    countries = dim_customers.select("customer_id", "customer_country")
    repeat = F.col("sales") >= 2
    return (per_customer.join(countries, "customer_id", "left")
            .groupBy(F.coalesce("customer_country", F.lit("")).alias("customer_country"))
            .agg(F.count(F.when(~repeat, 1)).alias("one_time_customers"),
                 F.count(F.when(repeat, 1)).alias("repeat_customers"),
                 F.sum(F.when(~repeat, F.col("revenue"))).alias("one_time_revenue"),
                 F.sum(F.when(repeat, F.col("revenue"))).alias("repeat_revenue"))
            .select("customer_country", "one_time_customers", "repeat_customers",
                    F.coalesce(F.col("one_time_revenue").cast("double"), F.lit(0.0))
                    .alias("one_time_revenue"),
                    F.coalesce(F.col("repeat_revenue").cast("double"), F.lit(0.0))
                    .alias("repeat_revenue")))


def pet_segment_sales(fact: DataFrame, dim_customers: DataFrame,
                      dim_products: DataFrame) -> DataFrame:
    """Per (customer pet type, product pet category): sales, buying customers, units, revenue.

    Shows how well the assortment matches the pets customers own.  The fact
    is reduced to one row per (customer_id, product_id) map-side before the
    lookups; buying customers are counted exactly by grouping on the
    customer first, so no segment's customer ids are ever held as a set.
    Unknown pet types and categories show ''; pet_type_share is the
    segment's revenue over its pet type's revenue, NULL when that is 0.
    """
    pairs = fact.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("sale_quantity").alias("units"),
        exact_sum("sale_total_price").alias("revenue"))
    pets = dim_customers.select("customer_id", "customer_pet_type")
    categories = dim_products.select("product_id", "pet_category")
    segment = [F.coalesce("customer_pet_type", F.lit("")).alias("customer_pet_type"),
               F.coalesce("pet_category", F.lit("")).alias("pet_category")]
    per_customer = (pairs.join(pets, "customer_id", "left")
                    .join(categories, "product_id", "left")
                    .groupBy(*segment, "customer_id")
                    .agg(F.sum("rows").alias("rows"), F.sum("units").alias("units"),
                         F.sum("revenue").alias("revenue")))
    cells = per_customer.groupBy("customer_pet_type", "pet_category").agg(
        F.sum("rows").cast("long").alias("orders_count"),
        F.count("customer_id").cast("long").alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_quantity"),
        F.sum("revenue").alias("revenue"))
    type_totals = cells.groupBy("customer_pet_type").agg(F.sum("revenue").alias("type_revenue"))
    share = F.when(F.col("type_revenue") != 0,
                   F.col("revenue").cast("double") / F.col("type_revenue").cast("double"))
    return (cells.join(type_totals, "customer_pet_type", "left")
            .select("customer_pet_type", "pet_category", "orders_count", "customers",
                    "total_quantity",
                    F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
                    share.alias("pet_type_share")))


def revenue_trend_line(time_sales: DataFrame) -> DataFrame:
    """Least-squares line of monthly revenue over the dated months, as one row.

    x counts months (year * 12 + month - 1), y is the month's revenue; absent
    months are absent points.  Slope, fitted first month and r2 are NULL with
    fewer than two points; a constant revenue gives slope 0.0 and r2 NULL.
    """
    points = time_sales.where(~((F.col("sale_year") == 0) & (F.col("sale_month") == 0))) \
        .select((F.col("sale_year") * 12 + F.col("sale_month") - 1).cast("double").alias("x"),
                F.col("total_revenue").alias("y"))
    n = F.count(F.lit(1))
    sxx, syy, sxy = F.regr_sxx("y", "x"), F.regr_syy("y", "x"), F.regr_sxy("y", "x")
    stats = points.agg(n.alias("n"), sxx.alias("sxx"), syy.alias("syy"), sxy.alias("sxy"),
                       F.avg("x").alias("mx"), F.avg("y").alias("my"), F.min("x").alias("x0"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return stats.select(
        F.col("n").cast("long").alias("months"),
        slope.alias("slope"),
        F.when(ok, F.col("my") + slope * (F.col("x0") - F.col("mx"))).alias("first_month_fit"),
        F.when(ok & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), each over its mart's reference SQL.
# ---------------------------------------------------------------------------
def _over(mart_sql: str, body: str) -> str:
    return f"WITH m AS ({mart_sql})\n{body}"


CATEGORY_MONTHLY_REVENUE_SQL = """
WITH cells AS (
  SELECT coalesce(d.sale_year, 0) AS sale_year, coalesce(d.sale_month, 0) AS sale_month,
         coalesce(p.product_category, '') AS product_category,
         count(*) AS orders_count,
         coalesce(sum(f.sale_quantity), 0) AS total_quantity,
         sum(TRY_CAST(f.sale_total_price AS DECIMAL(18,4))) AS revenue
  FROM fact_sales f
  LEFT JOIN dim_products p ON f.product_id = p.product_id
  LEFT JOIN dim_dates d ON f.date_id = d.date_id
  GROUP BY 1, 2, 3)
SELECT CAST(sale_year AS INTEGER) AS sale_year, CAST(sale_month AS INTEGER) AS sale_month,
       product_category, CAST(orders_count AS BIGINT) AS orders_count,
       CAST(total_quantity AS BIGINT) AS total_quantity,
       coalesce(CAST(revenue AS DOUBLE), 0.0) AS total_revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY sale_year, sale_month) <> 0
            THEN CAST(revenue AS DOUBLE)
                 / CAST(sum(revenue) OVER (PARTITION BY sale_year, sale_month) AS DOUBLE)
       END AS month_share
FROM cells
"""

STORE_MONTHLY_SALES_SQL = """
WITH g AS (
  SELECT f.store_id, coalesce(d.sale_year, 0) AS y, coalesce(d.sale_month, 0) AS m,
         count(*) AS n, sum(TRY_CAST(f.sale_total_price AS DECIMAL(18,4))) AS rev
  FROM fact_sales f LEFT JOIN dim_dates d ON f.date_id = d.date_id
  GROUP BY 1, 2, 3),
w AS (SELECT *, coalesce(lag(rev) OVER (PARTITION BY store_id ORDER BY y, m), 0) AS prev FROM g)
SELECT w.store_id, coalesce(s.store_name, '') AS store_name,
       CAST(y AS INTEGER) AS sale_year, CAST(m AS INTEGER) AS sale_month,
       CAST(n AS BIGINT) AS orders_count,
       coalesce(CAST(rev AS DOUBLE), 0.0) AS total_revenue,
       CAST(prev AS DOUBLE) AS previous_month_revenue,
       coalesce(CAST(rev - prev AS DOUBLE), 0.0) AS revenue_diff
FROM w LEFT JOIN dim_stores s ON w.store_id = s.store_id
"""

CUSTOMER_REPEAT_PURCHASES_SQL = """
WITH c AS (
  SELECT customer_id, count(*) AS n, sum(TRY_CAST(sale_total_price AS DECIMAL(18,4))) AS rev
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(d.customer_country, '') AS customer_country,
       CAST(count(*) FILTER (WHERE n < 2) AS BIGINT) AS one_time_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       coalesce(CAST(sum(rev) FILTER (WHERE n < 2) AS DOUBLE), 0.0) AS one_time_revenue,
       coalesce(CAST(sum(rev) FILTER (WHERE n >= 2) AS DOUBLE), 0.0) AS repeat_revenue
FROM c LEFT JOIN dim_customers d ON c.customer_id = d.customer_id
GROUP BY 1
"""

PET_SEGMENT_SALES_SQL = """
WITH cells AS (
  SELECT coalesce(c.customer_pet_type, '') AS customer_pet_type,
         coalesce(p.pet_category, '') AS pet_category,
         count(*) AS orders_count,
         count(DISTINCT f.customer_id) AS customers,
         coalesce(sum(f.sale_quantity), 0) AS total_quantity,
         sum(TRY_CAST(f.sale_total_price AS DECIMAL(18,4))) AS revenue
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
  LEFT JOIN dim_products p ON f.product_id = p.product_id
  GROUP BY 1, 2)
SELECT customer_pet_type, pet_category, CAST(orders_count AS BIGINT) AS orders_count,
       CAST(customers AS BIGINT) AS customers, CAST(total_quantity AS BIGINT) AS total_quantity,
       coalesce(CAST(revenue AS DOUBLE), 0.0) AS total_revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY customer_pet_type) <> 0
            THEN CAST(revenue AS DOUBLE)
                 / CAST(sum(revenue) OVER (PARTITION BY customer_pet_type) AS DOUBLE)
       END AS pet_type_share
FROM cells
"""

_LABEL_SUM = ("SELECT {0}, CAST(sum(CAST(total_revenue AS DECIMAL(18,4))) AS DOUBLE) AS revenue "
              "FROM m GROUP BY {0}")

QUESTION_SQL = {
    "best_selling_products": _over(PRODUCT_SALES_SQL, (
        "SELECT product_id, product_name, total_quantity, sales_rank FROM m "
        "WHERE sales_rank <= 10")),
    "revenue_by_category": _over(PRODUCT_SALES_SQL, _LABEL_SUM.format("product_category")),
    "product_rating_summary": _over(PRODUCT_SALES_SQL, (
        "SELECT product_id, product_name, avg_rating, total_reviews FROM m")),
    "top_products_by_revenue": _over(PRODUCT_SALES_SQL, (
        "SELECT * FROM m ORDER BY total_revenue DESC, product_id ASC NULLS LAST LIMIT 10")),
    "top_customers": _over(CUSTOMER_SALES_SQL, (
        "SELECT customer_id, customer_name, total_spent, customer_rank FROM m "
        "WHERE customer_rank <= 10")),
    "customers_by_country": _over(CUSTOMER_SALES_SQL, (
        "SELECT customer_country, count(*) AS customers FROM m GROUP BY customer_country")),
    "customer_avg_check": _over(CUSTOMER_SALES_SQL, (
        "SELECT customer_id, customer_name, avg_check FROM m")),
    "monthly_trend": _over(TIME_SALES_SQL, (
        "SELECT sale_year, sale_month, orders_count, total_quantity, total_revenue FROM m")),
    "yearly_trend": _over(TIME_SALES_SQL, (
        "SELECT sale_year, CAST(sum(orders_count) AS BIGINT) AS orders_count, "
        "CAST(sum(total_quantity) AS BIGINT) AS total_quantity, "
        "CAST(sum(CAST(total_revenue AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue "
        "FROM m GROUP BY sale_year")),
    "period_comparison": _over(TIME_SALES_SQL, (
        "SELECT sale_year, sale_month, total_revenue, previous_month_revenue, revenue_diff "
        "FROM m")),
    "monthly_avg_order": _over(TIME_SALES_SQL, (
        "SELECT sale_year, sale_month, avg_order_amount FROM m")),
    "top_stores": _over(STORE_SALES_SQL, (
        "SELECT store_id, store_name, total_revenue, store_rank FROM m WHERE store_rank <= 5")),
    "sales_by_store_city": _over(STORE_SALES_SQL, _LABEL_SUM.format("store_city")),
    "sales_by_store_country": _over(STORE_SALES_SQL, _LABEL_SUM.format("store_country")),
    "store_avg_check": _over(STORE_SALES_SQL, (
        "SELECT store_id, store_name, avg_check FROM m")),
    "top_suppliers": _over(SUPPLIER_SALES_SQL, (
        "SELECT supplier_id, supplier_name, total_revenue, supplier_rank FROM m "
        "WHERE supplier_rank <= 5")),
    "supplier_avg_price": _over(SUPPLIER_SALES_SQL, (
        "SELECT supplier_id, supplier_name, avg_product_price FROM m")),
    "sales_by_supplier_country": _over(SUPPLIER_SALES_SQL, _LABEL_SUM.format("supplier_country")),
    "highest_rated_products": _over(PRODUCT_QUALITY_SQL, (
        "SELECT product_id, product_name, avg_rating, high_rating_rank FROM m "
        "WHERE high_rating_rank <= 1")),
    "lowest_rated_products": _over(PRODUCT_QUALITY_SQL, (
        "SELECT product_id, product_name, avg_rating, low_rating_rank FROM m "
        "WHERE low_rating_rank <= 1")),
    "rating_sales_correlation": _over(PRODUCT_QUALITY_SQL, (
        "SELECT coalesce(max(rating_sales_correlation), 0.0) AS rating_sales_correlation "
        "FROM m")),
    "revenue_trend_line": _over(TIME_SALES_SQL, (
        "SELECT CAST(count(*) AS BIGINT) AS months, "
        "CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END "
        "AS slope, "
        "CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN "
        "avg(y) + regr_sxy(y, x) / regr_sxx(y, x) * (min(x) - avg(x)) END AS first_month_fit, "
        "CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN "
        "regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r2 "
        "FROM (SELECT CAST(sale_year * 12 + sale_month - 1 AS DOUBLE) AS x, total_revenue AS y "
        "FROM m WHERE NOT (sale_year = 0 AND sale_month = 0))")),
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE_SQL,
    "pet_segment_sales": PET_SEGMENT_SALES_SQL,
    "store_monthly_sales": STORE_MONTHLY_SALES_SQL,
    "customer_repeat_purchases": CUSTOMER_REPEAT_PURCHASES_SQL,
    "most_reviewed_products": _over(PRODUCT_QUALITY_SQL, (
        "SELECT product_id, product_name, total_reviews, reviews_rank FROM m "
        "WHERE reviews_rank <= 10")),
}
