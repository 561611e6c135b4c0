"""Job 1: staging text to the star schema.

`typed_sales` parses the 50 text columns once; the seven star tables are all
projections or aggregations of it.  Entity dimensions share one builder that
groups by the entity key and picks every attribute by survivorship, so
conflicting source rows give the same dimension row whatever the input order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.keys import hash_key
from starmart.functions.parsing import date_key, parse_double, parse_int, parse_us_date
from starmart.functions.survivorship import first_present

# Parsed id columns added to the staging columns, with the text they come from.
_DERIVED_IDS = [
    ("source_sale_id", "id"),
    ("customer_id", "sale_customer_id"),
    ("seller_id", "sale_seller_id"),
    ("product_id", "sale_product_id"),
]

TYPED_SALES_COLUMNS = schemas.STAGING_COLUMNS + [
    "source_sale_id", "customer_id", "seller_id", "product_id",
    "store_id", "supplier_id", "date_id",
]


# Staging id columns that typed sales keeps as text (their parsed values are added).
TEXT_IDS = {src for _, src in _DERIVED_IDS}


def target_value(name: str) -> Column:
    """One staging column parsed to its target type (text columns unchanged)."""
    if name in schemas.DATE_COLUMNS:
        return parse_us_date(name)
    if name in schemas.DOUBLE_COLUMNS:
        return parse_double(name)
    if name in schemas.INT_COLUMNS:
        return parse_int(name)
    return F.col(name)


def parsed_column(name: str) -> Column:
    """The value of one staging column in typed sales: parsed in place, ids kept as text."""
    return F.col(name) if name in TEXT_IDS else target_value(name)


def typed_sales(staging: DataFrame) -> DataFrame:
    """Parses staging rows into typed sales with derived keys; keeps every row.

    Eleven columns are retyped in place; the four source ids stay text and
    their parsed values are added as source_sale_id, customer_id, seller_id and
    product_id, followed by the hashed store and supplier keys and date_id.
    """
    cols = [parsed_column(c).alias(c) for c in schemas.STAGING_COLUMNS]
    cols += [parse_int(src).alias(dst) for dst, src in _DERIVED_IDS]
    cols += [
        hash_key("store_name").alias("store_id"),
        hash_key("supplier_name").alias("supplier_id"),
        date_key(parse_us_date("sale_date")).alias("date_id"),
    ]
    return staging.select(*cols)


@dataclass(frozen=True)
class EntitySpec:
    """An entity dimension: its table name, key column and attribute columns."""

    table: str
    key: str
    attributes: tuple[str, ...]


ENTITY_SPECS = {
    "customer": EntitySpec("dim_customers", "customer_id", (
        "customer_first_name", "customer_last_name", "customer_age", "customer_email",
        "customer_country", "customer_postal_code", "customer_pet_type",
        "customer_pet_name", "customer_pet_breed")),
    "seller": EntitySpec("dim_sellers", "seller_id", (
        "seller_first_name", "seller_last_name", "seller_email", "seller_country",
        "seller_postal_code")),
    "product": EntitySpec("dim_products", "product_id", (
        "product_name", "product_category", "pet_category", "product_weight",
        "product_color", "product_size", "product_brand", "product_material",
        "product_description", "product_rating", "product_reviews",
        "product_release_date", "product_expiry_date")),
    "store": EntitySpec("dim_stores", "store_id", (
        "store_name", "store_location", "store_city", "store_state", "store_country",
        "store_phone", "store_email")),
    "supplier": EntitySpec("dim_suppliers", "supplier_id", (
        "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
        "supplier_address", "supplier_city", "supplier_country")),
}


def entity_dimension(sales: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per distinct key (a NULL key forms one row), attributes by survivorship."""
    aggs = [first_present(a, "source_sale_id").alias(a) for a in spec.attributes]
    return sales.groupBy(spec.key).agg(*aggs).select(spec.key, *spec.attributes)


def dim_customers(sales: DataFrame) -> DataFrame:
    return entity_dimension(sales, ENTITY_SPECS["customer"])


def dim_sellers(sales: DataFrame) -> DataFrame:
    return entity_dimension(sales, ENTITY_SPECS["seller"])


def dim_products(sales: DataFrame) -> DataFrame:
    return entity_dimension(sales, ENTITY_SPECS["product"])


def dim_stores(sales: DataFrame) -> DataFrame:
    return entity_dimension(sales, ENTITY_SPECS["store"])


def dim_suppliers(sales: DataFrame) -> DataFrame:
    return entity_dimension(sales, ENTITY_SPECS["supplier"])


def dim_dates(sales: DataFrame) -> DataFrame:
    """One row per valid sale date that occurs; no calendar filling.

    date_id determines the date, so a plain distinct over (date_id, sale_date)
    is deterministic and is combined map-side.
    """
    return (sales.where(F.col("date_id").isNotNull())
            .select("date_id", "sale_date").distinct()
            .select("date_id", "sale_date",
                    F.year("sale_date").alias("sale_year"),
                    F.month("sale_date").alias("sale_month"),
                    F.dayofmonth("sale_date").alias("sale_day")))


def fact_sales(sales: DataFrame) -> DataFrame:
    """One row per staging row: source id, six keys and four measures, as parsed."""
    return sales.select(*schemas.FACT_SALES.fieldNames())


# Builders of the seven star tables, keyed by table name.
STAR_BUILDERS = {
    "dim_customers": dim_customers,
    "dim_sellers": dim_sellers,
    "dim_products": dim_products,
    "dim_stores": dim_stores,
    "dim_suppliers": dim_suppliers,
    "dim_dates": dim_dates,
    "fact_sales": fact_sales,
}


def build_table(sales: DataFrame, name: str) -> DataFrame:
    """One star table from typed sales, in its declared schema."""
    return STAR_BUILDERS[name](sales).to(schemas.STAR_SCHEMAS[name])


def build_star(sales: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables from typed sales, in their declared schemas."""
    return {name: build_table(sales, name) for name in STAR_BUILDERS}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the staging table `mock_data`: the same
# parsing rules written as regular expressions and casts, and survivorship
# written as an ordered, filtered `first`.  Tests compare the builders with it.
# ---------------------------------------------------------------------------
_SQL_WS = "[ \\t\\n\\r\\f\\v]*"


def _sql_int(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^{_SQL_WS}[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+){_SQL_WS}$') "
            f"THEN TRY_CAST(regexp_extract({c}, '^{_SQL_WS}([+-]?)', 1) || "
            f"coalesce(nullif(regexp_extract({c}, '^{_SQL_WS}[+-]?([0-9]*)', 1), ''), '0') "
            f"AS INTEGER) END")


def _sql_double(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, "
            f"'^{_SQL_WS}[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?{_SQL_WS}$') "
            f"THEN TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) "
            f"AS DOUBLE) END")


def _sql_date(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN CAST(TRY_STRPTIME({c}, '%m/%d/%Y') AS DATE) END")


def sql_target_value(c: str) -> str:
    """SQL of one staging column parsed to its target type."""
    if c in schemas.DATE_COLUMNS:
        return _sql_date(c)
    if c in schemas.DOUBLE_COLUMNS:
        return _sql_double(c)
    if c in schemas.INT_COLUMNS:
        return _sql_int(c)
    return c


def _sql_parsed(c: str) -> str:
    return c if c in TEXT_IDS else sql_target_value(c)


TYPED_SALES_SQL = "SELECT " + ",\n       ".join(
    [f"{_sql_parsed(c)} AS {c}" for c in schemas.STAGING_COLUMNS]
    + [f"{_sql_int(src)} AS {dst}" for dst, src in _DERIVED_IDS]
    + ["sha256(coalesce(store_name, '')) AS store_id",
       "sha256(coalesce(supplier_name, '')) AS supplier_id",
       f"CAST(strftime({_sql_date('sale_date')}, '%Y%m%d') AS INTEGER) AS date_id"]
) + "\nFROM mock_data"


def _entity_sql(spec: EntitySpec) -> str:
    picks = ",\n       ".join(
        f"first({a} ORDER BY source_sale_id ASC NULLS LAST, {a} ASC) "
        f"FILTER (WHERE {a} IS NOT NULL) AS {a}" for a in spec.attributes)
    return (f"WITH t AS ({TYPED_SALES_SQL})\n"
            f"SELECT {spec.key},\n       {picks}\nFROM t GROUP BY {spec.key}")


STAR_SQL = {
    "typed_sales": TYPED_SALES_SQL,
    "dim_customers": _entity_sql(ENTITY_SPECS["customer"]),
    "dim_sellers": _entity_sql(ENTITY_SPECS["seller"]),
    "dim_products": _entity_sql(ENTITY_SPECS["product"]),
    "dim_stores": _entity_sql(ENTITY_SPECS["store"]),
    "dim_suppliers": _entity_sql(ENTITY_SPECS["supplier"]),
    "dim_dates": (f"WITH t AS ({TYPED_SALES_SQL})\n"
                  "SELECT DISTINCT date_id, sale_date, CAST(year(sale_date) AS INTEGER) AS sale_year, "
                  "CAST(month(sale_date) AS INTEGER) AS sale_month, "
                  "CAST(day(sale_date) AS INTEGER) AS sale_day FROM t WHERE date_id IS NOT NULL"),
    "fact_sales": (f"WITH t AS ({TYPED_SALES_SQL})\nSELECT "
                   + ", ".join(schemas.FACT_SALES.fieldNames()) + " FROM t"),
}
