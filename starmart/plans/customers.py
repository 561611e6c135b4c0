"""Reports on how customers change, return and spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import exact_sum
from starmart.functions.survivorship import first_present
from starmart.operators.ranking import add_rows_below
from starmart.plans.star import ENTITY_SPECS, TYPED_SALES_SQL
from starmart.sources.tables import materialize

ATTRIBUTES = ENTITY_SPECS["customer"].attributes


# ---------------------------------------------------------------------------
# Versions of a customer's attributes
# ---------------------------------------------------------------------------
def customer_states(sales: DataFrame) -> DataFrame:
    """(customer_id, sale_date, valid_from, attributes): what held on each day with sales.

    Conflicting rows of one day are resolved as in the customer dimension.
    An attribute that is missing all day keeps its last known value.
    `valid_from` is the first day of the unbroken run of equal states.

    Sales are first reduced to one row per customer and day, so the ordered
    windows hold at most one row per calendar day, however much a customer buys.
    """
    days = (sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("customer_id", "sale_date")
            .agg(*(first_present(a, "source_sale_id").alias(a) for a in ATTRIBUTES)))
    in_order = Window.partitionBy("customer_id").orderBy("sale_date")
    until_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select("customer_id", "sale_date", *(
        F.last(a, ignorenulls=True).over(until_now).alias(a) for a in ATTRIBUTES))
    state = F.struct(*ATTRIBUTES)
    started = known.withColumn("started", F.when(
        ~state.eqNullSafe(F.lag(state).over(in_order)), F.col("sale_date")))
    return started.select("customer_id", "sale_date",
                          F.max("started").over(until_now).alias("valid_from"), *ATTRIBUTES)


def customer_history(sales: DataFrame) -> DataFrame:
    """Every version of each customer's attributes with its period of validity.

    A version ends the day before the next one starts; the last one has no
    end.  A state that returns after another is a version of its own.
    """
    following = F.lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from"))
    return (customer_states(sales).where("sale_date = valid_from")
            .select("customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"),
                    following.isNull().alias("is_current"), *ATTRIBUTES))


def sales_by_customer_state(sales: DataFrame) -> DataFrame:
    """Every sale with the customer attributes that were valid on its date.

    A customer has exactly one state on each day with sales, so this is a
    join on customer and day; no sale is dropped or repeated.  Sales without
    a customer or date have no attributes.
    """
    facts = sales.select("source_sale_id", "customer_id", "sale_date", "sale_total_price")
    return (facts.join(customer_states(sales), ["customer_id", "sale_date"], "left")
            .select(*facts.columns, "valid_from", *ATTRIBUTES))


# ---------------------------------------------------------------------------
# Retention
# ---------------------------------------------------------------------------
def customer_cohorts(fact: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers who bought, and for how much."""
    months = dim_dates.select("date_id", F.expr("12 * sale_year + sale_month - 1").alias("month"))
    bought = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "date_id")
              .agg(exact_sum("sale_total_price").alias("revenue"))
              .join(months, "date_id")
              .groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (bought.withColumn("cohort", first).groupBy("cohort", "month")
              .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue")))
    # everyone bought in their first month, so no month has more customers
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return active.select(
        F.expr("CAST(cohort DIV 12 AS INT)").alias("cohort_year"),
        F.expr("CAST(cohort % 12 + 1 AS INT)").alias("cohort_month"),
        F.expr("CAST(month - cohort AS INT)").alias("months_since"),
        size.alias("cohort_size"), "customers", (F.col("customers") / size).alias("retention"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"))


# ---------------------------------------------------------------------------
# Segments
# ---------------------------------------------------------------------------
SCORES = 5


def customer_segments(fact: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Per customer: how recently, how often and for how much they bought, each scored 1 to 5.

    A score depends on how many customers are strictly worse, so equal
    values share one, and a missing value is worst.

    All that customers need to get their scores is the smallest value of
    each score: a dozen numbers, found by counting customers per value and
    summing the counts over value ranges (`add_rows_below`).
    """
    days = (fact.groupBy("customer_id", "date_id")
            .agg(F.count("*").alias("orders_count"), exact_sum("sale_total_price").alias("spent"))
            .join(dim_dates.select("date_id", "sale_date"), "date_id", "left"))
    everyone = materialize(days.groupBy("customer_id").agg(
        F.max("sale_date").alias("latest"), F.sum("orders_count").alias("orders_count"),
        F.sum("spent").alias("spent")))
    # one row, so broadcasting it is safe
    end = F.broadcast(everyone.agg(F.max("latest").alias("end")))
    customers = everyone.where(F.col("customer_id").isNotNull()).crossJoin(end).withColumn(
        "recency_days", F.datediff("end", "latest"))

    measures = {"recency": -F.col("recency_days"), "frequency": F.col("orders_count"),
                "spend": F.col("spent")}
    values = (customers.select(F.inline(F.array(*(
                  F.struct(F.lit(m).alias("measure"), c.cast("decimal(38,4)").alias("value"))
                  for m, c in measures.items()))))
              .groupBy("measure", "value").agg(F.count("*").alias("n")))
    scored = add_rows_below(values, "measure", "value", "n").withColumn(
        "score", F.expr(f"1 + {SCORES} * below DIV total"))
    cutoffs = scored.agg(*(
        F.min(F.when((F.col("measure") == m) & (F.col("score") == s), F.col("value")))
        .alias(f"{m}_{s}") for m in measures for s in range(2, SCORES + 1)))

    def score(measure: str) -> Column:
        reached = (F.when(measures[measure] >= F.col(f"{measure}_{s}"), s)
                   for s in range(2, SCORES + 1))
        return F.greatest(F.lit(1), *reached).alias(f"{measure}_score")

    scores = customers.crossJoin(F.broadcast(cutoffs)).select(
        "customer_id", "recency_days", "orders_count", F.col("spent").cast("double").alias("total_spent"),
        *map(score, measures))
    return scores.withColumn("segment", F.concat(*(f"{m}_score" for m in measures)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------
_STATES_SQL = f"""t AS ({TYPED_SALES_SQL}),
days AS (
  SELECT customer_id, sale_date, {', '.join(
      f"first({a} ORDER BY source_sale_id ASC NULLS LAST, {a}) FILTER (WHERE {a} IS NOT NULL) AS {a}"
      for a in ATTRIBUTES)}
  FROM t WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
known AS (
  SELECT customer_id, sale_date, {', '.join(
      f"last_value({a} IGNORE NULLS) OVER w AS {a}" for a in ATTRIBUTES)}
  FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date)),
compared AS (
  SELECT *, to_json([{', '.join(f'CAST({a} AS VARCHAR)' for a in ATTRIBUTES)}]) AS state,
         lag(state) OVER (PARTITION BY customer_id ORDER BY sale_date) AS earlier
  FROM known),
versions AS (
  SELECT *, lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS following
  FROM compared WHERE state IS DISTINCT FROM earlier)"""

CUSTOMER_HISTORY_SQL = f"""WITH {_STATES_SQL}
SELECT customer_id, sale_date AS valid_from, CAST(following - INTERVAL 1 DAY AS DATE) AS valid_to,
       following IS NULL AS is_current, {', '.join(ATTRIBUTES)}
FROM versions"""

SALES_BY_CUSTOMER_STATE_SQL = f"""WITH {_STATES_SQL}
SELECT t.source_sale_id, t.customer_id, t.sale_date, t.sale_total_price, v.sale_date AS valid_from,
       {', '.join(f'v.{a}' for a in ATTRIBUTES)}
FROM t LEFT JOIN versions v ON t.customer_id = v.customer_id AND t.sale_date >= v.sale_date
                           AND (v.following IS NULL OR t.sale_date < v.following)"""

CUSTOMER_COHORTS_SQL = """
WITH sales AS (
  SELECT customer_id, 12 * sale_year + sale_month - 1 AS month,
         TRY_CAST(sale_total_price AS DECIMAL(28,4)) AS amount
  FROM fact_sales JOIN dim_dates USING (date_id) WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM sales GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT CAST(cohort // 12 AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(month - cohort AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(CAST(sum(amount) AS DOUBLE), 0.0) AS total_revenue
FROM sales JOIN cohorts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size"""

CUSTOMER_SEGMENTS_SQL = """
WITH sales AS (
  SELECT customer_id, sale_date, max(sale_date) OVER () AS latest,
         TRY_CAST(sale_total_price AS DECIMAL(28,4)) AS amount
  FROM fact_sales LEFT JOIN dim_dates USING (date_id)),
customers AS (
  SELECT customer_id, CAST(any_value(latest) - max(sale_date) AS INTEGER) AS recency_days,
         count(*) AS orders_count, sum(amount) AS spent, count(*) OVER () AS n
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
scored AS (
  SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // n AS r,
         1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // n AS f,
         1 + 5 * (rank() OVER (ORDER BY spent NULLS FIRST) - 1) // n AS s
  FROM customers)
SELECT customer_id, recency_days, orders_count, CAST(spent AS DOUBLE) AS total_spent,
       CAST(r AS INTEGER) AS recency_score, CAST(f AS INTEGER) AS frequency_score,
       CAST(s AS INTEGER) AS spend_score, concat(r, f, s) AS segment
FROM scored"""

CUSTOMER_SQL = {
    "customer_history": CUSTOMER_HISTORY_SQL,
    "sales_by_customer_state": SALES_BY_CUSTOMER_STATE_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "customer_segments": CUSTOMER_SEGMENTS_SQL,
}
