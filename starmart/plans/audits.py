"""Data-quality audits of the staging table and of a stored star.

All audits are aggregations that Spark combines map-side before shuffling,
so a key or value holding a large share of the rows is reduced to one
partial row per task before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.money import exact_sum
from starmart.functions.parsing import parse_double
from starmart.plans.marts import MART_SQL
from starmart.plans.star import ENTITY_SPECS, TYPED_SALES_SQL, sql_target_value, target_value

# ---------------------------------------------------------------------------
# Row counts
# ---------------------------------------------------------------------------


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, repeated and NULL rows included.

    One aggregate per table, unioned: an empty table gives 0, never a
    missing row.
    """
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_revenues(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, total_revenue) for each table of staging, star and marts; NULL for dimensions.

    All revenues of one refresh are equal, since each sale is in every table
    with revenue exactly once.
    """
    def revenue(df: DataFrame) -> Column:
        for column in ("sale_total_price", "total_revenue", "total_spent"):
            if column in df.columns:
                text = df.schema[column].dataType.typeName() == "string"
                amount = parse_double(column) if text else F.col(column)
                return F.coalesce(exact_sum(amount).cast("double"), F.lit(0.0))
        return F.max(F.lit(None).cast("double"))

    return reduce(DataFrame.unionByName, (
        df.agg(revenue(df).alias("total_revenue"))
        .select(F.lit(name).alias("table_name"), "total_revenue") for name, df in tables.items()))


# ---------------------------------------------------------------------------
# Star checks
# ---------------------------------------------------------------------------
def revenue_reconciliation(revenues: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Each mart's revenue against the fact's total revenue, exactly.

    `revenues` holds each mart's rows with their revenue as a decimal.

    Every fact row falls in exactly one row of each mart, so the sums must
    be equal; a mismatch means a join duplicated or lost sales.
    """
    total = fact.agg(exact_sum("sale_total_price").alias("fact_exact"))
    parts = []
    for name, rows in revenues.items():
        parts.append(rows.agg(F.sum("revenue").alias("mart_exact"))
                     .select(F.lit(name).alias("table_name"), "mart_exact"))
    per_mart = reduce(DataFrame.unionByName, parts)
    # `total` is a single row.
    joined = per_mart.crossJoin(F.broadcast(total))
    mart_exact = F.coalesce(F.col("mart_exact"), F.lit(0).cast("decimal(38,4)"))
    fact_exact = F.coalesce(F.col("fact_exact"), F.lit(0).cast("decimal(38,4)"))
    return joined.select(
        "table_name",
        mart_exact.cast("double").alias("mart_revenue"),
        fact_exact.cast("double").alias("fact_revenue"),
        (mart_exact == fact_exact).alias("matches"))


# (dimension label, fact key column, dimension table)
FOREIGN_KEYS = [
    ("customer", "customer_id", "dim_customers"),
    ("product", "product_id", "dim_products"),
    ("date", "date_id", "dim_dates"),
    ("store", "store_id", "dim_stores"),
    ("supplier", "supplier_id", "dim_suppliers"),
]


def orphan_fact_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Per dimension: fact rows with a NULL key, with a key no dimension row has, and matched.

    The fact is first counted per key (combined map-side, so a hot key is one
    row per task), then the distinct keys meet the dimension's distinct keys:
    both sides of the join are key-sized, never fact-sized.
    """
    fact = star["fact_sales"]
    parts = []
    for label, key, table in FOREIGN_KEYS:
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        known = star[table].select(key).where(F.col(key).isNotNull()).distinct() \
            .withColumn("known", F.lit(True))
        k, n, hit = F.col(key), F.col("n"), F.col("known").isNotNull()
        orphan = k.isNotNull() & ~hit
        parts.append(per_key.join(known, key, "left").agg(
            F.coalesce(F.sum(F.when(k.isNull(), n)), F.lit(0)).cast("long").alias("null_key_rows"),
            F.coalesce(F.sum(F.when(orphan, n)), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.when(orphan, F.lit(1))).cast("long").alias("orphan_keys"),
            F.coalesce(F.sum(F.when(hit, n)), F.lit(0)).cast("long").alias("matched_rows"),
        ).select(F.lit(label).alias("dimension"), "null_key_rows", "orphan_rows",
                 "orphan_keys", "matched_rows"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Staging checks
# ---------------------------------------------------------------------------
def duplicate_staging_rows(staging: DataFrame) -> DataFrame:
    """Distinct staging rows that occur at least twice, with their number of copies.

    One grouping by all columns: it reads staging once, combines copies
    map-side and shuffles each row at most once.
    """
    cols = schemas.STAGING_COLUMNS
    return (staging.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .where(F.col("copies") > 1).select(*cols, "copies"))


def conflicting_attributes(typed: DataFrame) -> DataFrame:
    """(entity, entity_key, attribute, distinct_values) where a key's rows disagree.

    Parsed attributes are compared as parsed values, text exactly.  Each
    entity is one aggregation by key with one distinct count per attribute.
    Rows that agree in all attributes are combined first, since most sales
    of an entity repeat them: the counts then copy each row once per attribute.
    """
    parts = []
    for entity, spec in ENTITY_SPECS.items():
        states = typed.select(spec.key, *spec.attributes).distinct()
        counts = states.groupBy(spec.key).agg(
            *[F.count_distinct(a).alias(a) for a in spec.attributes])
        pairs = F.array(*[F.struct(F.lit(a).alias("attribute"),
                                   F.col(a).cast("long").alias("distinct_values"))
                          for a in spec.attributes])
        parts.append(counts.select(
            F.lit(entity).alias("entity"),
            F.col(spec.key).cast("string").alias("entity_key"),
            F.inline(pairs)).where(F.col("distinct_values") >= 2))
    return reduce(DataFrame.unionByName, parts)


def _invalid_cells(staging: DataFrame) -> Column:
    """Per row, an array of (column_name, raw_value) for every present value that does not parse."""
    cells = [F.when(F.col(c).isNotNull() & target_value(c).isNull(),
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
             for c in schemas.PARSED_COLUMNS]
    return F.filter(F.array(*cells), lambda x: x.isNotNull())


def staging_quarantine(staging: DataFrame) -> DataFrame:
    """(id, column_name, raw_value) for every present value that does not parse to its type.

    Row-local (no shuffle): each row emits its bad cells.  '' and white
    space count as bad for parsed columns; truncated fractions parse.
    """
    return staging.select(F.col("id"), F.inline(_invalid_cells(staging))) \
        .select("id", "column_name", "raw_value")


def staging_profile(staging: DataFrame) -> DataFrame:
    """One row per staging column: rows, NULLs, '' values, distinct values, bad values, longest.

    The table is melted to (column, value) pairs, counted per distinct pair
    (map-side combined), then summarised per column, so no column's values
    are ever gathered in one task.
    """
    parsed = set(schemas.PARSED_COLUMNS)
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"),
        F.col(c).alias("value"),
        ((F.col(c).isNotNull() & target_value(c).isNull()) if c in parsed
         else F.lit(False)).alias("bad"),
    ) for c in schemas.STAGING_COLUMNS])
    pairs = staging.select(F.inline(cells))
    per_value = pairs.groupBy("column_name", "value", "bad").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("value"), F.col("n")
    profile = per_value.groupBy("column_name").agg(
        F.sum(n).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(v == "", n)), F.lit(0)).cast("long").alias("empty_count"),
        F.count(v).cast("long").alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("bad"), n)), F.lit(0)).cast("long").alias("bad_count"),
        F.max(F.length(v)).cast("int").alias("max_length"))
    # an empty table has no values to group, but still a row for each column
    names = staging.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, schemas.STAGING_COLUMNS))).alias("column_name"))
    profile = names.join(profile, "column_name", "left").fillna(0, [
        "row_count", "null_count", "empty_count", "distinct_count", "bad_count"])
    bad = F.when(F.col("column_name").isin(*schemas.PARSED_COLUMNS), F.col("bad_count"))
    return profile.select("column_name", "row_count", "null_count", "empty_count",
                          "distinct_count", bad.cast("long").alias("invalid_count"),
                          "max_length")


def store_namesakes(typed: DataFrame) -> DataFrame:
    """Store keys whose rows show two or more distinct cities: namesakes merged by the name key."""
    return (typed.groupBy("store_id").agg(
        F.min(F.coalesce(F.col("store_name"), F.lit(""))).alias("store_name"),
        F.count_distinct("store_city").cast("long").alias("city_count"),
        F.count_distinct("store_country").cast("long").alias("country_count"),
        F.count(F.lit(1)).cast("long").alias("row_count"))
        .where(F.col("city_count") >= 2))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------
def _conflicts_sql(typed_sql: str) -> str:
    parts = []
    for entity, spec in ENTITY_SPECS.items():
        for a in spec.attributes:
            parts.append(
                f"SELECT '{entity}' AS entity, CAST({spec.key} AS VARCHAR) AS entity_key, "
                f"'{a}' AS attribute, CAST(count(DISTINCT {a}) AS BIGINT) AS distinct_values "
                f"FROM t GROUP BY {spec.key} HAVING count(DISTINCT {a}) >= 2")
    return f"WITH t AS ({typed_sql})\n" + "\nUNION ALL\n".join(parts)


def _quarantine_sql() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT id, '{c}' AS column_name, {c} AS raw_value FROM mock_data "
        f"WHERE {c} IS NOT NULL AND ({sql_target_value(c)}) IS NULL"
        for c in schemas.PARSED_COLUMNS)


def _audit_sql() -> dict[str, str]:
    typed_sql = TYPED_SALES_SQL
    profile_parts = []
    for c in schemas.STAGING_COLUMNS:
        bad = (f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND ({sql_target_value(c)}) IS NULL) "
               f"AS BIGINT)") if c in schemas.PARSED_COLUMNS else "CAST(NULL AS BIGINT)"
        profile_parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
            f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS empty_count, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, {bad} AS invalid_count, "
            f"CAST(max(length({c})) AS INTEGER) AS max_length FROM mock_data")
    cols = ", ".join(schemas.STAGING_COLUMNS)
    return {
        "duplicate_staging_rows": (f"SELECT {cols}, CAST(count(*) AS BIGINT) AS copies "
                                   f"FROM mock_data GROUP BY ALL HAVING count(*) > 1"),
        "conflicting_attributes": _conflicts_sql(typed_sql),
        "staging_quarantine": _quarantine_sql(),
        "staging_profile": "\nUNION ALL\n".join(profile_parts),
        "store_namesakes": (
            f"WITH t AS ({typed_sql})\n"
            "SELECT store_id, min(coalesce(store_name, '')) AS store_name, "
            "CAST(count(DISTINCT store_city) AS BIGINT) AS city_count, "
            "CAST(count(DISTINCT store_country) AS BIGINT) AS country_count, "
            "CAST(count(*) AS BIGINT) AS row_count FROM t GROUP BY store_id "
            "HAVING count(DISTINCT store_city) >= 2"),
    }


# Tables a row count audit lists, in its order.
AUDITED_TABLES = ["mock_data", "csv_lines", "fact_sales", "dim_products", "dim_customers",
                  "dim_dates", "dim_stores", "dim_suppliers"]


def _star_audit_sql() -> dict[str, str]:
    counts = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
        for t in AUDITED_TABLES)
    per_mart = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, sum(CAST("
        f"{'total_spent' if name == 'report_customer_sales' else 'total_revenue'} "
        f"AS DECIMAL(18,4))) AS m FROM ({sql})"
        for name, sql in MART_SQL.items())
    reconciliation = (
        "WITH f AS (SELECT sum(TRY_CAST(sale_total_price AS DECIMAL(18,4))) AS t FROM fact_sales),\n"
        f"p AS ({per_mart})\n"
        "SELECT table_name, CAST(coalesce(m, 0) AS DOUBLE) AS mart_revenue, "
        "CAST(coalesce(t, 0) AS DOUBLE) AS fact_revenue, coalesce(m, 0) = coalesce(t, 0) AS matches "
        "FROM p CROSS JOIN f")
    orphans = "\nUNION ALL\n".join(
        f"SELECT '{label}' AS dimension, "
        f"CAST(count(*) FILTER (WHERE f.{key} IS NULL) AS BIGINT) AS null_key_rows, "
        f"CAST(count(*) FILTER (WHERE f.{key} IS NOT NULL AND d.{key} IS NULL) AS BIGINT) "
        f"AS orphan_rows, "
        f"CAST(count(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND d.{key} IS NULL) "
        f"AS BIGINT) AS orphan_keys, "
        f"CAST(count(*) FILTER (WHERE d.{key} IS NOT NULL) AS BIGINT) AS matched_rows "
        f"FROM fact_sales f LEFT JOIN (SELECT DISTINCT {key} FROM {table} "
        f"WHERE {key} IS NOT NULL) d ON f.{key} = d.{key}"
        for label, key, table in FOREIGN_KEYS)
    return {"row_count_audit": counts, "revenue_reconciliation": reconciliation,
            "orphan_fact_keys": orphans}


AUDIT_SQL = {**_audit_sql(), **_star_audit_sql()}
