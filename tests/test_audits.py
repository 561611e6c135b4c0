"""Audits agree with their reference SQL, and star invariants hold."""

from __future__ import annotations

import pytest

from comparing import assert_same_bag, data_dir, duck
from starmart import jobs, schemas
from starmart.plans import audits
from starmart.plans.audits import AUDIT_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(AUDIT_SQL))
def test_audit_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    assert_same_bag(getattr(jobs, name)(spark, root), duck(root), AUDIT_SQL[name])


def test_every_mart_reconciles_with_the_fact(spark):
    rows = jobs.revenue_reconciliation(spark, data_dir("odd")).collect()
    assert len(rows) == 6 and all(r["matches"] for r in rows)


def test_orphan_counts_add_up_to_fact_rows(spark):
    root = data_dir("odd")
    n = spark.read.parquet(f"{root}/fact_sales.parquet").count()
    for r in jobs.orphan_fact_keys(spark, root).collect():
        assert r["null_key_rows"] + r["orphan_rows"] + r["matched_rows"] == n


def test_profile_of_an_empty_table_has_every_column(spark):
    rows = audits.staging_profile(spark.createDataFrame([], schemas.STAGING_SCHEMA)).collect()
    assert {r.column_name for r in rows} == set(schemas.STAGING_COLUMNS)
    assert all(r.row_count == 0 and r.max_length is None for r in rows)
