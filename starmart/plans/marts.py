"""Job 2: the six report marts over a star.

Every entity mart has one shape:

1. aggregate the fact by the entity key (partial aggregation map-side, so a
   product holding a tenth of all sales is combined before the shuffle);
2. look the aggregated keys up in the dimension (a left join of two
   entity-sized inputs; unmatched and NULL keys keep blank attributes) and
   store the result once in the checkpoint folder, because step 3 reads it
   several times and would otherwise scan the fact table each time;
3. rank and subtotal over the aggregated rows (see operators.ranking and
   operators.subtotals: neither funnels the rows through one task);
4. apply defaults for missing values last and conform to the declared schema.

Money is summed exactly (functions.money), so equal revenues tie in ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.keys import full_name
from starmart.functions.money import amount_count, exact_mean, exact_sum
from starmart.functions.stats import pearson
from starmart.operators.ranking import RankSpec, add_dense_ranks
from starmart.operators.shaping import conform, key_type
from starmart.operators.subtotals import add_group_total
from starmart.sources.tables import materialize

MARTS = list(schemas.MART_SCHEMAS)


def _dbl(c: str, default: float | None = 0.0):
    col = F.col(c).cast("double")
    return col if default is None else F.coalesce(col, F.lit(default))


def _text(c: str):
    return F.coalesce(F.col(c), F.lit(""))


# ---------------------------------------------------------------------------
# What the marts need of the fact: sums and counts per key.  They add up, so
# stored ones are brought up to date by those of the new facts alone.
# ---------------------------------------------------------------------------
def _totals() -> dict[str, dict[str, Column]]:
    orders = {"orders_count": F.count(F.lit(1))}
    units = {"total_quantity": F.sum("sale_quantity")}
    revenue = {"revenue": exact_sum("sale_total_price")}
    amounts = {"amounts": amount_count("sale_total_price")}
    return {
        "product_id": units | revenue,
        "customer_id": orders | revenue | amounts,
        "date_id": orders | units | revenue | amounts,
        "store_id": orders | revenue | amounts,
        "supplier_id": units | revenue | {"price_sum": exact_sum("product_price"),
                                          "prices": amount_count("product_price")},
    }


#: The keys that facts are totalled by, one for each dimension that marts report on.
TOTAL_KEYS = ["product_id", "customer_id", "date_id", "store_id", "supplier_id"]


def fact_totals(fact: DataFrame, key: str) -> DataFrame:
    """One row per distinct `key` in the fact, with the sums and counts that marts take from it."""
    return fact.groupBy(key).agg(*(c.alias(name) for name, c in _totals()[key].items()))


def add_totals(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The totals of all facts from those of earlier and of new ones."""
    return sum_totals(stored.unionByName(new), key)


def sum_totals(totals: DataFrame, key: str) -> DataFrame:
    """One row per key from several rows of totals."""
    return totals.groupBy(key).agg(
        *(F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in totals.columns if c != key))


# ---------------------------------------------------------------------------
# Products
# ---------------------------------------------------------------------------
def products_sold(fact: DataFrame, dim_products: DataFrame,
                  totals: DataFrame | None = None) -> DataFrame:
    """Per distinct fact product_id: units, exact revenue and the product's attributes."""
    sold = totals if totals is not None else fact_totals(fact, "product_id")
    attrs = dim_products.select("product_id", "product_name", "product_category",
                                "product_rating", "product_reviews")
    return sold.join(attrs, "product_id", "left")


def rating_correlation(products: DataFrame) -> DataFrame:
    """One row: the correlation of rating and units over products sold; 0.0 when undefined."""
    return products.agg(F.coalesce(
        pearson(F.col("product_rating"), F.col("total_quantity").cast("double")),
        F.lit(0.0)).alias("rating_sales_correlation"))


def report_product_sales(fact: DataFrame, dim_products: DataFrame,
                         base: DataFrame | None = None) -> DataFrame:
    """Per product: units, revenue, rating, reviews, dense rank by units, category revenue."""
    base = base if base is not None else materialize(products_sold(fact, dim_products))
    ranked = add_dense_ranks(base, [RankSpec("total_quantity", "sales_rank")])
    rows = add_group_total(ranked, "product_category", F.sum("revenue"), "category_revenue",
                           source=base)
    schema = schemas.with_key_type(schemas.REPORT_PRODUCT_SALES, "product_id",
                                   key_type(fact, "product_id"))
    return conform(rows.select(
        "product_id",
        _text("product_name").alias("product_name"),
        _text("product_category").alias("product_category"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).alias("total_quantity"),
        _dbl("revenue").alias("total_revenue"),
        _dbl("product_rating").alias("avg_rating"),
        F.coalesce(F.col("product_reviews"), F.lit(0)).alias("total_reviews"),
        "sales_rank",
        _dbl("category_revenue").alias("category_revenue"),
    ), schema)


def report_product_quality(fact: DataFrame, dim_products: DataFrame,
                           base: DataFrame | None = None) -> DataFrame:
    """Per product: rating and review ranks, units, revenue and the rating-units correlation."""
    base = base if base is not None else materialize(products_sold(fact, dim_products))
    ranked = add_dense_ranks(base, [
        RankSpec("product_rating", "high_rating_rank", descending=True, nulls_first=False),
        RankSpec("product_rating", "low_rating_rank", descending=False, nulls_first=True),
        RankSpec("product_reviews", "reviews_rank", descending=True, nulls_first=False),
    ])
    # a one-row aggregate, so broadcasting it is safe
    ranked = ranked.crossJoin(F.broadcast(rating_correlation(base)))
    schema = schemas.with_key_type(schemas.REPORT_PRODUCT_QUALITY, "product_id",
                                   key_type(fact, "product_id"))
    return conform(ranked.select(
        "product_id",
        _text("product_name").alias("product_name"),
        _text("product_category").alias("product_category"),
        _dbl("product_rating").alias("avg_rating"),
        F.coalesce(F.col("product_reviews"), F.lit(0)).alias("total_reviews"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).alias("total_quantity"),
        _dbl("revenue").alias("total_revenue"),
        "high_rating_rank", "low_rating_rank", "reviews_rank",
        "rating_sales_correlation",
    ), schema)


# ---------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------
def customers_served(fact: DataFrame, dim_customers: DataFrame,
                     totals: DataFrame | None = None) -> DataFrame:
    """Per distinct fact customer_id: sales, exact spend and the customer's attributes."""
    bought = (totals if totals is not None else fact_totals(fact, "customer_id")
              ).withColumnRenamed("revenue", "spent")
    attrs = dim_customers.select("customer_id", "customer_first_name", "customer_last_name",
                                 "customer_country")
    return bought.join(attrs, "customer_id", "left")


def report_customer_sales(fact: DataFrame, dim_customers: DataFrame,
                          totals: DataFrame | None = None) -> DataFrame:
    """Per customer: name, country, spend, sale count, average check, rank, country size."""
    base = materialize(customers_served(fact, dim_customers, totals))
    ranked = add_dense_ranks(base, [RankSpec("spent", "customer_rank")])
    rows = add_group_total(ranked, "customer_country", F.count(F.lit(1)),
                           "customers_in_country", source=base)
    schema = schemas.with_key_type(schemas.REPORT_CUSTOMER_SALES, "customer_id",
                                   key_type(fact, "customer_id"))
    return conform(rows.select(
        "customer_id",
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
        _text("customer_country").alias("customer_country"),
        _dbl("spent").alias("total_spent"),
        "orders_count",
        F.coalesce(exact_mean("spent", "amounts"), F.lit(0.0)).alias("avg_check"),
        "customer_rank",
        "customers_in_country",
    ), schema)


# ---------------------------------------------------------------------------
# Time
# ---------------------------------------------------------------------------
def months_sold(fact: DataFrame, dim_dates: DataFrame,
                totals: DataFrame | None = None) -> DataFrame:
    """Per (year, month): sales, units and exact revenue; undated sales are month (0, 0)."""
    by_day = totals if totals is not None else fact_totals(fact, "date_id")
    days = dim_dates.select("date_id", "sale_year", "sale_month")
    return (by_day.join(days, "date_id", "left")
            .groupBy(F.coalesce("sale_year", F.lit(0)).alias("sale_year"),
                     F.coalesce("sale_month", F.lit(0)).alias("sale_month"))
            .agg(F.sum("orders_count").alias("orders_count"),
                 F.sum("total_quantity").alias("total_quantity"),
                 F.sum("revenue").alias("revenue"),
                 F.sum("amounts").alias("amounts")))


def report_time_sales(fact: DataFrame, dim_dates: DataFrame,
                      totals: DataFrame | None = None) -> DataFrame:
    """Per (year, month): sales, units, revenue, mean order and change from the previous month.

    Undated sales (NULL or unmatched date_id) form one (0, 0) row, which sorts
    first and so precedes the first real month.  The comparison window runs
    over one row per month present: its size is bounded by the calendar, not
    by the data, so a single ordered partition is the right plan.
    """
    monthly = months_sold(fact, dim_dates, totals)
    in_order = Window.orderBy("sale_year", "sale_month")
    previous = F.coalesce(F.lag("revenue").over(in_order), F.lit(0))
    rows = monthly.select(
        "sale_year", "sale_month", "orders_count", "total_quantity", "revenue", "amounts",
        previous.alias("previous"))
    return conform(rows.select(
        "sale_year", "sale_month", "orders_count",
        F.coalesce(F.col("total_quantity"), F.lit(0)).alias("total_quantity"),
        _dbl("revenue").alias("total_revenue"),
        F.coalesce(exact_mean("revenue", "amounts"), F.lit(0.0)).alias("avg_order_amount"),
        _dbl("previous").alias("previous_month_revenue"),
        F.coalesce((F.col("revenue") - F.col("previous")).cast("double"), F.lit(0.0))
        .alias("revenue_diff"),
    ), schemas.REPORT_TIME_SALES)


# ---------------------------------------------------------------------------
# Stores
# ---------------------------------------------------------------------------
def stores_selling(fact: DataFrame, dim_stores: DataFrame,
                   totals: DataFrame | None = None) -> DataFrame:
    """Per distinct fact store_id: sales, exact revenue and the store's attributes."""
    sold = totals if totals is not None else fact_totals(fact, "store_id")
    attrs = dim_stores.select("store_id", "store_name", "store_city", "store_country")
    return sold.join(attrs, "store_id", "left")


def report_store_sales(fact: DataFrame, dim_stores: DataFrame,
                       totals: DataFrame | None = None) -> DataFrame:
    """Per store: sales, revenue, average check, rank, and city and country revenue."""
    base = materialize(stores_selling(fact, dim_stores, totals))
    ranked = add_dense_ranks(base, [RankSpec("revenue", "store_rank")])
    rows = add_group_total(ranked, "store_city", F.sum("revenue"), "city_revenue", source=base)
    rows = add_group_total(rows, "store_country", F.sum("revenue"), "country_revenue",
                           source=base)
    return conform(rows.select(
        "store_id",
        _text("store_name").alias("store_name"),
        _text("store_city").alias("store_city"),
        _text("store_country").alias("store_country"),
        "orders_count",
        _dbl("revenue").alias("total_revenue"),
        F.coalesce(exact_mean("revenue", "amounts"), F.lit(0.0)).alias("avg_check"),
        "store_rank",
        _dbl("city_revenue").alias("city_revenue"),
        _dbl("country_revenue").alias("country_revenue"),
    ), schemas.REPORT_STORE_SALES)


# ---------------------------------------------------------------------------
# Suppliers
# ---------------------------------------------------------------------------
def suppliers_sold(fact: DataFrame, dim_suppliers: DataFrame,
                   totals: DataFrame | None = None) -> DataFrame:
    """Per distinct fact supplier_id: units, exact revenue, prices and the supplier's attributes."""
    sold = totals if totals is not None else fact_totals(fact, "supplier_id")
    attrs = dim_suppliers.select("supplier_id", "supplier_name", "supplier_city",
                                 "supplier_country")
    return sold.join(attrs, "supplier_id", "left")


def report_supplier_sales(fact: DataFrame, dim_suppliers: DataFrame,
                          totals: DataFrame | None = None) -> DataFrame:
    """Per supplier: units, revenue, mean product price per sale, rank, country revenue."""
    base = materialize(suppliers_sold(fact, dim_suppliers, totals))
    ranked = add_dense_ranks(base, [RankSpec("revenue", "supplier_rank")])
    rows = add_group_total(ranked, "supplier_country", F.sum("revenue"), "country_revenue",
                           source=base)
    return conform(rows.select(
        "supplier_id",
        _text("supplier_name").alias("supplier_name"),
        _text("supplier_city").alias("supplier_city"),
        _text("supplier_country").alias("supplier_country"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).alias("total_quantity"),
        _dbl("revenue").alias("total_revenue"),
        F.coalesce(exact_mean("price_sum", "prices"), F.lit(0.0)).alias("avg_product_price"),
        "supplier_rank",
        _dbl("country_revenue").alias("country_revenue"),
    ), schemas.REPORT_SUPPLIER_SALES)


# ---------------------------------------------------------------------------
# Sellers (a report beside the six marts: job 2 does not build it)
# ---------------------------------------------------------------------------
SELLER_SALES = T.StructType([
    T.StructField("seller_id", T.IntegerType()),
    T.StructField("seller_name", T.StringType(), False),
    T.StructField("seller_country", T.StringType(), False),
    T.StructField("orders_count", T.LongType(), False),
    T.StructField("total_quantity", T.LongType(), False),
    T.StructField("total_revenue", T.DoubleType(), False),
    T.StructField("avg_check", T.DoubleType(), False),
    T.StructField("seller_rank", T.LongType(), False),
    T.StructField("country_revenue", T.DoubleType(), False),
])


def seller_sales(fact: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Per seller: name, country, sales, units, revenue, average check, rank, country revenue.

    Same shape as the other entity marts: the fact is aggregated by seller
    map-side, joined to the seller dimension and stored once, then ranked
    and subtotalled over the stored per-seller rows.
    """
    sold = fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("sale_quantity").alias("total_quantity"),
        exact_sum("sale_total_price").alias("revenue"),
        amount_count("sale_total_price").alias("amounts"))
    attrs = dim_sellers.select("seller_id", "seller_first_name", "seller_last_name",
                               "seller_country")
    base = materialize(sold.join(attrs, "seller_id", "left"))
    ranked = add_dense_ranks(base, [RankSpec("revenue", "seller_rank")])
    rows = add_group_total(ranked, "seller_country", F.sum("revenue"), "country_revenue",
                           source=base)
    schema = schemas.with_key_type(SELLER_SALES, "seller_id", key_type(fact, "seller_id"))
    return conform(rows.select(
        "seller_id",
        full_name("seller_first_name", "seller_last_name").alias("seller_name"),
        _text("seller_country").alias("seller_country"),
        "orders_count",
        F.coalesce(F.col("total_quantity"), F.lit(0)).alias("total_quantity"),
        _dbl("revenue").alias("total_revenue"),
        F.coalesce(exact_mean("revenue", "amounts"), F.lit(0.0)).alias("avg_check"),
        "seller_rank",
        _dbl("country_revenue").alias("country_revenue"),
    ), schema)


def build_marts(star: dict[str, DataFrame],
                totals: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All six marts over a star given as {table name: DataFrame}.

    With stored `totals` (by key, see `fact_totals`) the fact is not read.
    """
    fact = star["fact_sales"]
    by = totals or dict.fromkeys(TOTAL_KEYS)
    base = materialize(products_sold(fact, star["dim_products"], by["product_id"]))
    return {
        "report_product_sales": report_product_sales(fact, star["dim_products"], base),
        "report_customer_sales": report_customer_sales(fact, star["dim_customers"],
                                                       by["customer_id"]),
        "report_time_sales": report_time_sales(fact, star["dim_dates"], by["date_id"]),
        "report_store_sales": report_store_sales(fact, star["dim_stores"], by["store_id"]),
        "report_supplier_sales": report_supplier_sales(fact, star["dim_suppliers"],
                                                       by["supplier_id"]),
        "report_product_quality": report_product_quality(fact, star["dim_products"], base),
    }


def exact_revenues(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of each mart with their revenue as an exact decimal, by mart name."""
    fact = star["fact_sales"]
    products = products_sold(fact, star["dim_products"])
    rows = {
        "report_product_sales": products,
        "report_customer_sales": customers_served(fact, star["dim_customers"])
        .withColumnRenamed("spent", "revenue"),
        "report_time_sales": months_sold(fact, star["dim_dates"]),
        "report_store_sales": stores_selling(fact, star["dim_stores"]),
        "report_supplier_sales": suppliers_sold(fact, star["dim_suppliers"]),
        "report_product_quality": products,
    }
    return {name: df.select("revenue") for name, df in rows.items()}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the stored star tables, stating what each
# mart returns with plain SQL windows.  Tests compare the marts with it.
# ---------------------------------------------------------------------------
_AMOUNT = "TRY_CAST({} AS DECIMAL(28,4))"

PRODUCT_SALES_SQL = f"""
WITH agg AS (
  SELECT product_id, sum(sale_quantity) AS q, sum({_AMOUNT.format('sale_total_price')}) AS rev
  FROM fact_sales GROUP BY product_id),
j AS (
  SELECT a.*, p.product_name, p.product_category, p.product_rating, p.product_reviews
  FROM agg a LEFT JOIN dim_products p ON a.product_id = p.product_id),
r AS (
  SELECT *, dense_rank() OVER (ORDER BY q DESC NULLS LAST) AS sales_rank,
         sum(rev) OVER (PARTITION BY product_category) AS cat_rev
  FROM j)
SELECT CAST(product_id AS BIGINT) AS product_id,
       coalesce(product_name, '') AS product_name,
       coalesce(product_category, '') AS product_category,
       CAST(coalesce(q, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(rev, 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(product_rating, 0) AS DOUBLE) AS avg_rating,
       CAST(coalesce(product_reviews, 0) AS BIGINT) AS total_reviews,
       CAST(sales_rank AS BIGINT) AS sales_rank,
       CAST(coalesce(cat_rev, 0) AS DOUBLE) AS category_revenue
FROM r
"""

CUSTOMER_SALES_SQL = f"""
WITH agg AS (
  SELECT customer_id, sum({_AMOUNT.format('sale_total_price')}) AS s, count(*) AS n,
         count({_AMOUNT.format('sale_total_price')}) AS c
  FROM fact_sales GROUP BY customer_id),
j AS (
  SELECT a.*, d.customer_first_name AS fn, d.customer_last_name AS ln, d.customer_country AS cc
  FROM agg a LEFT JOIN dim_customers d ON a.customer_id = d.customer_id),
r AS (
  SELECT *, dense_rank() OVER (ORDER BY s DESC NULLS LAST) AS rk,
         count(*) OVER (PARTITION BY cc) AS cic
  FROM j)
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       concat_ws(' ', fn, ln) AS customer_name,
       coalesce(cc, '') AS customer_country,
       CAST(coalesce(s, 0) AS DOUBLE) AS total_spent,
       CAST(n AS BIGINT) AS orders_count,
       coalesce(CAST(s AS DOUBLE) / nullif(c, 0), 0.0) AS avg_check,
       CAST(rk AS BIGINT) AS customer_rank,
       CAST(cic AS BIGINT) AS customers_in_country
FROM r
"""

TIME_SALES_SQL = f"""
WITH j AS (
  SELECT coalesce(d.sale_year, 0) AS y, coalesce(d.sale_month, 0) AS m, f.sale_quantity,
         {_AMOUNT.format('f.sale_total_price')} AS amt
  FROM fact_sales f LEFT JOIN dim_dates d ON f.date_id = d.date_id),
g AS (
  SELECT y, m, count(*) AS n, sum(sale_quantity) AS q, sum(amt) AS rev, count(amt) AS c
  FROM j GROUP BY y, m),
w AS (SELECT *, coalesce(lag(rev) OVER (ORDER BY y, m), 0) AS prev FROM g)
SELECT CAST(y AS INTEGER) AS sale_year, CAST(m AS INTEGER) AS sale_month,
       CAST(n AS BIGINT) AS orders_count,
       CAST(coalesce(q, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(rev, 0) AS DOUBLE) AS total_revenue,
       coalesce(CAST(rev AS DOUBLE) / nullif(c, 0), 0.0) AS avg_order_amount,
       CAST(prev AS DOUBLE) AS previous_month_revenue,
       CAST(coalesce(rev - prev, 0) AS DOUBLE) AS revenue_diff
FROM w
"""

STORE_SALES_SQL = f"""
WITH agg AS (
  SELECT store_id, count(*) AS n, sum({_AMOUNT.format('sale_total_price')}) AS rev,
         count({_AMOUNT.format('sale_total_price')}) AS c
  FROM fact_sales GROUP BY store_id),
j AS (
  SELECT a.*, d.store_name, d.store_city, d.store_country
  FROM agg a LEFT JOIN dim_stores d ON a.store_id = d.store_id),
r AS (
  SELECT *, dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS rk,
         sum(rev) OVER (PARTITION BY store_city) AS city_rev,
         sum(rev) OVER (PARTITION BY store_country) AS country_rev
  FROM j)
SELECT store_id, coalesce(store_name, '') AS store_name, coalesce(store_city, '') AS store_city,
       coalesce(store_country, '') AS store_country,
       CAST(n AS BIGINT) AS orders_count,
       CAST(coalesce(rev, 0) AS DOUBLE) AS total_revenue,
       coalesce(CAST(rev AS DOUBLE) / nullif(c, 0), 0.0) AS avg_check,
       CAST(rk AS BIGINT) AS store_rank,
       CAST(coalesce(city_rev, 0) AS DOUBLE) AS city_revenue,
       CAST(coalesce(country_rev, 0) AS DOUBLE) AS country_revenue
FROM r
"""

SUPPLIER_SALES_SQL = f"""
WITH agg AS (
  SELECT supplier_id, sum(sale_quantity) AS q, sum({_AMOUNT.format('sale_total_price')}) AS rev,
         sum({_AMOUNT.format('product_price')}) AS ps, count({_AMOUNT.format('product_price')}) AS pc
  FROM fact_sales GROUP BY supplier_id),
j AS (
  SELECT a.*, d.supplier_name, d.supplier_city, d.supplier_country
  FROM agg a LEFT JOIN dim_suppliers d ON a.supplier_id = d.supplier_id),
r AS (
  SELECT *, dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS rk,
         sum(rev) OVER (PARTITION BY supplier_country) AS country_rev
  FROM j)
SELECT supplier_id, coalesce(supplier_name, '') AS supplier_name,
       coalesce(supplier_city, '') AS supplier_city,
       coalesce(supplier_country, '') AS supplier_country,
       CAST(coalesce(q, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(rev, 0) AS DOUBLE) AS total_revenue,
       coalesce(CAST(ps AS DOUBLE) / nullif(pc, 0), 0.0) AS avg_product_price,
       CAST(rk AS BIGINT) AS supplier_rank,
       CAST(coalesce(country_rev, 0) AS DOUBLE) AS country_revenue
FROM r
"""

PRODUCT_QUALITY_SQL = f"""
WITH agg AS (
  SELECT product_id, sum(sale_quantity) AS q, sum({_AMOUNT.format('sale_total_price')}) AS rev
  FROM fact_sales GROUP BY product_id),
j AS (
  SELECT a.*, p.product_name, p.product_category, p.product_rating AS rating,
         p.product_reviews AS reviews
  FROM agg a LEFT JOIN dim_products p ON a.product_id = p.product_id),
c AS (
  SELECT CASE WHEN regr_sxx(q, rating) > 0 AND regr_syy(q, rating) > 0
              THEN regr_sxy(q, rating) / sqrt(regr_sxx(q, rating) * regr_syy(q, rating))
              ELSE 0.0 END AS corr
  FROM j),
r AS (
  SELECT *, dense_rank() OVER (ORDER BY rating DESC NULLS LAST) AS hr,
         dense_rank() OVER (ORDER BY rating ASC NULLS FIRST) AS lr,
         dense_rank() OVER (ORDER BY reviews DESC NULLS LAST) AS rr
  FROM j)
SELECT CAST(product_id AS BIGINT) AS product_id,
       coalesce(product_name, '') AS product_name,
       coalesce(product_category, '') AS product_category,
       CAST(coalesce(rating, 0) AS DOUBLE) AS avg_rating,
       CAST(coalesce(reviews, 0) AS BIGINT) AS total_reviews,
       CAST(coalesce(q, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(rev, 0) AS DOUBLE) AS total_revenue,
       CAST(hr AS BIGINT) AS high_rating_rank,
       CAST(lr AS BIGINT) AS low_rating_rank,
       CAST(rr AS BIGINT) AS reviews_rank,
       CAST(c.corr AS DOUBLE) AS rating_sales_correlation
FROM r CROSS JOIN c
"""

MART_SQL = {
    "report_product_sales": PRODUCT_SALES_SQL,
    "report_customer_sales": CUSTOMER_SALES_SQL,
    "report_time_sales": TIME_SALES_SQL,
    "report_store_sales": STORE_SALES_SQL,
    "report_supplier_sales": SUPPLIER_SALES_SQL,
    "report_product_quality": PRODUCT_QUALITY_SQL,
}


def _over_staging(mart_sql: str,
                  tables: tuple[str, ...] = ("fact_sales", "dim_products", "dim_dates")) -> str:
    """A mart's SQL over the star that the staging SQL builds (star tables as CTEs)."""
    from starmart.plans.star import STAR_SQL
    ctes = ",\n".join(f"{t} AS ({STAR_SQL[t]})" for t in tables)
    return f"WITH {ctes}\nSELECT * FROM ({mart_sql})"


SELLER_SALES_SQL = f"""
WITH agg AS (
  SELECT seller_id, count(*) AS n, sum(sale_quantity) AS q,
         sum({_AMOUNT.format('sale_total_price')}) AS rev,
         count({_AMOUNT.format('sale_total_price')}) AS c
  FROM fact_sales GROUP BY seller_id),
j AS (
  SELECT a.*, d.seller_first_name AS fn, d.seller_last_name AS ln, d.seller_country AS sc
  FROM agg a LEFT JOIN dim_sellers d ON a.seller_id = d.seller_id),
r AS (
  SELECT *, dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS rk,
         sum(rev) OVER (PARTITION BY sc) AS country_rev
  FROM j)
SELECT CAST(seller_id AS INTEGER) AS seller_id,
       concat_ws(' ', fn, ln) AS seller_name,
       coalesce(sc, '') AS seller_country,
       CAST(n AS BIGINT) AS orders_count,
       CAST(coalesce(q, 0) AS BIGINT) AS total_quantity,
       CAST(coalesce(rev, 0) AS DOUBLE) AS total_revenue,
       coalesce(CAST(rev AS DOUBLE) / nullif(c, 0), 0.0) AS avg_check,
       CAST(rk AS BIGINT) AS seller_rank,
       CAST(coalesce(country_rev, 0) AS DOUBLE) AS country_revenue
FROM r
"""


STAGING_MART_SQL = {
    "staging_product_sales": _over_staging(PRODUCT_SALES_SQL).replace(
        "CAST(product_id AS BIGINT) AS product_id", "CAST(product_id AS INTEGER) AS product_id"),
    "staging_time_sales": _over_staging(TIME_SALES_SQL),
    "seller_sales": _over_staging(SELLER_SALES_SQL, ("fact_sales", "dim_sellers")),
}
