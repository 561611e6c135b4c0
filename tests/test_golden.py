"""A seven-row staging fixture run through the star and all six marts.

The staging rows are made up for the test; each expected mart row was worked
out by hand from the mart definitions.
"""

from __future__ import annotations

import pytest

from starmart import schemas
from starmart.plans import marts, star

_COLS = ["id", "sale_customer_id", "customer_first_name", "customer_last_name",
         "customer_country", "sale_product_id", "product_name", "product_category",
         "product_rating", "product_reviews", "product_price", "sale_date", "sale_quantity",
         "sale_total_price", "store_name", "store_city", "store_country", "supplier_name",
         "supplier_country"]
_ROWS = [
    ("1", "1", "Ann", None, "FR", "10", "Leash", "Toy", "4.1", "100", "5.00", "1/5/2021", "2",
     "10.00", "Alpha", "Paris", "FR", "Acme", "DE"),
    ("2", "1", "Anna", "Lee", "US", "10", "Rope", "Toy", "1.0", "999", "7.00", "01/20/2021", "3",
     "20.00", "Alpha", "Lyon", "FR", "Acme", "DE"),
    ("3", "2", "Bo", "Kim", "FR", "20", "Ball", "Toy", "4.1", "50", "6.00", "3/1/2021", "5",
     "30.00", "Beta", "Paris", "US", "Bolt", "DE"),
    ("4", "3", None, "Ng", "US", "30", "Kibble", "Food", "2.0", "100", "40.00", "3/1/2021", "1.9",
     "40.00", "Gamma", "Nice", "FR", "Core", "JP"),
    ("5", "3", None, "Ng", "US", "30", "Kibble", "Food", "2.0", "100", None, "4/2/2021", "1",
     "oops", "Gamma", "Nice", "FR", "Core", "JP"),
    ("6", "4", None, None, None, "40", "Cage", None, None, None, "8.00", "2/30/2021", "1",
     "8.00", None, None, None, None, None),
    ("7", "x", "Zed", "Orr", "US", "x", "Ghost", "Food", "5.0", "7", "1.00", "1/15/2022", "4",
     "4.00", "", "Oslo", "NO", "", "NO"),
]


@pytest.fixture(scope="module")
def built(spark):
    rows = [tuple(dict(zip(_COLS, r)).get(c) for c in schemas.STAGING_COLUMNS) for r in _ROWS]
    staging = spark.createDataFrame(rows, schemas.STAGING_SCHEMA)
    tables = star.build_star(star.typed_sales(staging))
    return tables, marts.build_marts(tables)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_star_row_counts(built):
    tables, _ = built
    counts = {n: df.count() for n, df in tables.items()}
    assert counts == {"dim_customers": 5, "dim_sellers": 1, "dim_products": 5, "dim_stores": 4,
                      "dim_suppliers": 4, "dim_dates": 5, "fact_sales": 7}


def test_product_sales(built):
    got = _rows(built[1]["report_product_sales"], schemas.REPORT_PRODUCT_SALES.fieldNames())
    assert got == sorted([
        (10, "Leash", "Toy", 5, 30.0, 4.1, 100, 1, 60.0),
        (20, "Ball", "Toy", 5, 30.0, 4.1, 50, 1, 60.0),
        (None, "", "", 4, 4.0, 0.0, 0, 2, 12.0),
        (30, "Kibble", "Food", 2, 40.0, 2.0, 100, 3, 40.0),
        (40, "Cage", "", 1, 8.0, 0.0, 0, 4, 12.0),
    ], key=str)


def test_customer_sales(built):
    got = _rows(built[1]["report_customer_sales"], schemas.REPORT_CUSTOMER_SALES.fieldNames())
    assert got == sorted([
        (3, "Ng", "US", 40.0, 2, 40.0, 1, 1),
        (1, "Ann Lee", "FR", 30.0, 2, 15.0, 2, 2),
        (2, "Bo Kim", "FR", 30.0, 1, 30.0, 2, 2),
        (4, "", "", 8.0, 1, 8.0, 3, 2),
        (None, "", "", 4.0, 1, 4.0, 4, 2),
    ], key=str)


def test_time_sales(built):
    got = _rows(built[1]["report_time_sales"], schemas.REPORT_TIME_SALES.fieldNames())
    assert got == sorted([
        (0, 0, 1, 1, 8.0, 8.0, 0.0, 8.0),
        (2021, 1, 2, 5, 30.0, 15.0, 8.0, 22.0),
        (2021, 3, 2, 6, 70.0, 35.0, 30.0, 40.0),
        (2021, 4, 1, 1, 0.0, 0.0, 70.0, 0.0),
        (2022, 1, 1, 4, 4.0, 4.0, 0.0, 4.0),
    ], key=str)


def test_store_sales(built):
    cols = schemas.REPORT_STORE_SALES.fieldNames()[1:]
    got = _rows(built[1]["report_store_sales"], cols)
    assert got == sorted([
        ("Gamma", "Nice", "FR", 2, 40.0, 40.0, 1, 40.0, 70.0),
        ("Alpha", "Paris", "FR", 2, 30.0, 15.0, 2, 60.0, 70.0),
        ("Beta", "Paris", "US", 1, 30.0, 30.0, 2, 60.0, 30.0),
        ("", "Oslo", "NO", 2, 12.0, 6.0, 3, 12.0, 12.0),
    ], key=str)


def test_supplier_sales(built):
    cols = schemas.REPORT_SUPPLIER_SALES.fieldNames()[1:]
    got = _rows(built[1]["report_supplier_sales"], cols)
    assert got == sorted([
        ("Core", "", "JP", 2, 40.0, 40.0, 1, 40.0),
        ("Acme", "", "DE", 5, 30.0, 6.0, 2, 60.0),
        ("Bolt", "", "DE", 5, 30.0, 6.0, 2, 60.0),
        ("", "", "NO", 5, 12.0, 4.5, 3, 12.0),
    ], key=str)


def test_product_quality(built):
    cols = schemas.REPORT_PRODUCT_QUALITY.fieldNames()
    got = _rows(built[1]["report_product_quality"], cols)
    expected = sorted([
        (10, "Leash", "Toy", 4.1, 100, 5, 30.0, 1, 3, 1),
        (20, "Ball", "Toy", 4.1, 50, 5, 30.0, 1, 3, 2),
        (30, "Kibble", "Food", 2.0, 100, 2, 40.0, 2, 2, 1),
        (40, "Cage", "", 0.0, 0, 1, 8.0, 3, 1, 3),
        (None, "", "", 0.0, 0, 4, 4.0, 3, 1, 3),
    ], key=str)
    assert [r[:-1] for r in got] == expected
    assert all(abs(r[-1] - 1.0) < 1e-9 for r in got)
