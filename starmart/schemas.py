"""Declared schemas of every layer: staging text, star tables and report marts.

Staging is 50 nullable text columns in export order.  The star and the marts
have fixed column orders and types; each mart also has a sort key that the
report store keeps its rows in.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 staging columns, in the order the CSV exports carry them.
STAGING_COLUMNS = [
    "id",
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price", "product_quantity",
    "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_quantity",
    "sale_total_price",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

# Staging columns parsed to a typed value; every other staging column stays text.
INT_COLUMNS = [
    "id", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "customer_age", "product_quantity", "sale_quantity", "product_reviews",
]
DOUBLE_COLUMNS = ["product_price", "sale_total_price", "product_weight", "product_rating"]
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]
PARSED_COLUMNS = INT_COLUMNS + DOUBLE_COLUMNS + DATE_COLUMNS


def _struct(spec: str) -> T.StructType:
    """Builds a nullable StructType from 'name type, name type, ...'."""
    kinds = {
        "string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(),
        "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, kinds[kind], True))
    return T.StructType(fields)


def with_key_type(schema: T.StructType, column: str, data_type: T.DataType) -> T.StructType:
    """Returns `schema` with `column` retyped, e.g. int ids of a star built from staging."""
    return T.StructType([
        T.StructField(f.name, data_type if f.name == column else f.dataType, f.nullable)
        for f in schema.fields
    ])


# ---------------------------------------------------------------------------
# Star schema as built from staging (ids are 32-bit ints).
# ---------------------------------------------------------------------------
DIM_CUSTOMERS = _struct(
    "customer_id int, customer_first_name string, customer_last_name string, customer_age int,"
    " customer_email string, customer_country string, customer_postal_code string,"
    " customer_pet_type string, customer_pet_name string, customer_pet_breed string")
DIM_SELLERS = _struct(
    "seller_id int, seller_first_name string, seller_last_name string, seller_email string,"
    " seller_country string, seller_postal_code string")
DIM_PRODUCTS = _struct(
    "product_id int, product_name string, product_category string, pet_category string,"
    " product_weight double, product_color string, product_size string, product_brand string,"
    " product_material string, product_description string, product_rating double,"
    " product_reviews int, product_release_date date, product_expiry_date date")
DIM_STORES = _struct(
    "store_id string, store_name string, store_location string, store_city string,"
    " store_state string, store_country string, store_phone string, store_email string")
DIM_SUPPLIERS = _struct(
    "supplier_id string, supplier_name string, supplier_contact string, supplier_email string,"
    " supplier_phone string, supplier_address string, supplier_city string,"
    " supplier_country string")
DIM_DATES = _struct("date_id int, sale_date date, sale_year int, sale_month int, sale_day int")
FACT_SALES = _struct(
    "source_sale_id int, customer_id int, seller_id int, product_id int, store_id string,"
    " supplier_id string, date_id int, product_price double, product_quantity int,"
    " sale_quantity int, sale_total_price double")

STAR_SCHEMAS = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_sellers": DIM_SELLERS,
    "dim_products": DIM_PRODUCTS,
    "dim_stores": DIM_STORES,
    "dim_suppliers": DIM_SUPPLIERS,
    "dim_dates": DIM_DATES,
    "fact_sales": FACT_SALES,
}

# Tables the report job reads from a stored star (sellers are never reported on).
STAR_READ_TABLES = ["fact_sales", "dim_products", "dim_customers", "dim_dates",
                    "dim_stores", "dim_suppliers"]

# ---------------------------------------------------------------------------
# Report marts.  Entity ids are declared long here; a mart computed from a
# star built from staging keeps that star's int ids (see with_key_type).
# ---------------------------------------------------------------------------
REPORT_PRODUCT_SALES = _struct(
    "product_id long, product_name string, product_category string, total_quantity long,"
    " total_revenue double, avg_rating double, total_reviews long, sales_rank long,"
    " category_revenue double")
REPORT_CUSTOMER_SALES = _struct(
    "customer_id long, customer_name string, customer_country string, total_spent double,"
    " orders_count long, avg_check double, customer_rank long, customers_in_country long")
REPORT_TIME_SALES = _struct(
    "sale_year int, sale_month int, orders_count long, total_quantity long,"
    " total_revenue double, avg_order_amount double, previous_month_revenue double,"
    " revenue_diff double")
REPORT_STORE_SALES = _struct(
    "store_id string, store_name string, store_city string, store_country string,"
    " orders_count long, total_revenue double, avg_check double, store_rank long,"
    " city_revenue double, country_revenue double")
REPORT_SUPPLIER_SALES = _struct(
    "supplier_id string, supplier_name string, supplier_city string, supplier_country string,"
    " total_quantity long, total_revenue double, avg_product_price double,"
    " supplier_rank long, country_revenue double")
REPORT_PRODUCT_QUALITY = _struct(
    "product_id long, product_name string, product_category string, avg_rating double,"
    " total_reviews long, total_quantity long, total_revenue double, high_rating_rank long,"
    " low_rating_rank long, reviews_rank long, rating_sales_correlation double")

MART_SCHEMAS = {
    "report_product_sales": REPORT_PRODUCT_SALES,
    "report_customer_sales": REPORT_CUSTOMER_SALES,
    "report_time_sales": REPORT_TIME_SALES,
    "report_store_sales": REPORT_STORE_SALES,
    "report_supplier_sales": REPORT_SUPPLIER_SALES,
    "report_product_quality": REPORT_PRODUCT_QUALITY,
}

# Storage order of each mart: its grain.
MART_SORT_KEYS = {
    "report_product_sales": ["product_id"],
    "report_customer_sales": ["customer_id"],
    "report_time_sales": ["sale_year", "sale_month"],
    "report_store_sales": ["store_id"],
    "report_supplier_sales": ["supplier_id"],
    "report_product_quality": ["product_id"],
}

AUDIT_SCHEMA = _struct("table_name string, row_count long")
