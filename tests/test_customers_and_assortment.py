"""Reports on customers and products against their reference SQL, and made-up hot and odd cases."""

from __future__ import annotations

import random

import pytest
from starmart.plans import customers


def test_history_carries_values_forward_and_keeps_returning_states(spark):
    """Made-up sales of one customer, out of order, with a gap and a late correction."""
    columns = ["source_sale_id", "customer_id", "sale_date", "sale_total_price",
               *customers.ATTRIBUTES]

    def sale(number, day, country, city_code=None):
        values = dict.fromkeys(customers.ATTRIBUTES) | {
            "customer_country": country, "customer_postal_code": city_code}
        return (number, 1, day, 1.0, *values.values())

    rows = [sale(5, "2021-03-01", "Peru", "1"), sale(1, "2021-01-01", "Chile", "1"),
            sale(2, "2021-01-05", None), sale(3, "2021-02-01", "Peru"), sale(9, "2021-04-01", "Chile"),
            sale(4, "2021-03-01", "Peru "), sale(4, "2021-03-01", "Peru ")]
    types = ", ".join(f"{c} {'int' if c.endswith(('_id', '_age')) else 'double' if 'price' in c else 'string'}"
                      for c in columns)
    sales = spark.createDataFrame(rows, types).selectExpr(
        *(f"to_date({c}) AS {c}" if c == "sale_date" else c for c in columns))
    found = [(str(r.valid_from), str(r.valid_to), r.is_current, r.customer_country,
              r.customer_postal_code)
             for r in customers.customer_history(sales).orderBy("valid_from").collect()]
    assert found == [("2021-01-01", "2021-01-31", False, "Chile", "1"),
                     ("2021-02-01", "2021-02-28", False, "Peru", "1"),
                     ("2021-03-01", "2021-03-31", False, "Peru ", "1"),
                     ("2021-04-01", "None", True, "Chile", "1")]
    assert customers.sales_by_customer_state(sales).count() == len(rows)
