"""Refresh pipelines, the incremental star merge and the streaming jobs."""

from __future__ import annotations

import csv
import os
import shutil

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_bag, data_dir, duck, rows_of
from starmart import schemas
from starmart.plans import pipelines, star
from starmart.plans.marts import MART_SQL, STAGING_MART_SQL
from starmart.plans.star import STAR_SQL
from starmart.sources.tables import read_table, table_path
from starmart.sources.versions import Update, present_version, unused_folders
from starmart.streaming import ingest


def _staging(spark, folder):
    return spark.read.parquet(table_path(data_dir(folder), "mock_data"))


def test_star_and_mart_refresh(spark, scratch_dir):
    root = data_dir("sf0.001")
    con = duck(root)
    counts = dict(pipelines.star_refresh(_staging(spark, "sf0.001"), scratch_dir).collect())
    assert list(counts) == pipelines.STAR_TABLES
    for t in pipelines.STAR_TABLES:
        assert_same_bag(read_table(spark, scratch_dir, t), con, STAR_SQL[t])
    out = os.path.join(scratch_dir, "marts")
    marts = dict(pipelines.mart_refresh(spark, root, out).collect())
    assert set(marts) == set(MART_SQL)
    for name, sql in MART_SQL.items():
        assert_same_bag(read_table(spark, out, name), con, sql)


def _split(staging):
    even = F.col("id").rlike("[02468]$")
    return staging.where(even), staging.where(~even | F.col("id").isNull())


def test_merge_equals_one_build_and_survives_a_failed_attempt(spark, scratch_dir):
    con = duck(data_dir("odd"))
    first, second = _split(_staging(spark, "odd"))
    pipelines.star_refresh(first, scratch_dir)
    before = {t: sorted(map(tuple, read_table(spark, scratch_dir, t).collect()),
                        key=str) for t in pipelines.STAR_TABLES}
    broken = second.withColumn(
        "id", F.coalesce(F.raise_error(F.lit("delivery cut off")).cast("string"), F.col("id")))
    with pytest.raises(Exception):
        pipelines.merge_into_star(broken, scratch_dir, "second")
    for t in pipelines.STAR_TABLES:
        now = sorted(map(tuple, read_table(spark, scratch_dir, t).collect()), key=str)
        assert now == before[t], t
    pipelines.merge_into_star(second, scratch_dir, "second")
    for t in pipelines.STAR_TABLES:
        assert_same_bag(read_table(spark, scratch_dir, t), con, STAR_SQL[t])


class Stopped(Exception):
    """Stands for a process that ends in the middle of an update."""


def _stopping_after(steps, monkeypatch):
    """Ends an update after so many of its writes; publishing counts as one."""
    left = iter(range(steps))

    def stopping(step):
        def run(*args):
            if next(left, None) is None:
                raise Stopped
            return step(*args)
        return run

    monkeypatch.setattr(Update, "_write", stopping(Update._write))
    monkeypatch.setattr(Update, "publish", stopping(Update.publish))
    monkeypatch.setattr(Update, "__exit__", lambda *_: None)  # no time to clean up


@pytest.mark.parametrize("steps", [0, 5, 11])
def test_merge_stopped_on_the_way_changes_nothing_and_can_be_repeated(spark, scratch_dir,
                                                                      monkeypatch, steps):
    first, second = _split(_staging(spark, "odd"))
    pipelines.star_refresh(first, scratch_dir)
    before = {t: rows_of(read_table(spark, scratch_dir, t)) for t in pipelines.STAR_TABLES}
    with monkeypatch.context() as patched:
        _stopping_after(steps, patched)
        with pytest.raises(Stopped):
            pipelines.merge_into_star(second, scratch_dir, "second")
    for t in pipelines.STAR_TABLES:
        assert rows_of(read_table(spark, scratch_dir, t)) == before[t], t
    for _ in range(2):
        pipelines.merge_into_star(second, scratch_dir, "second")
    for t in pipelines.STAR_TABLES:
        assert_same_bag(read_table(spark, scratch_dir, t), duck(data_dir("odd")), STAR_SQL[t])


def _export(folder, name, staging):
    """Writes staging rows as one export file; returns its path."""
    path = os.path.join(folder, name)
    text = staging.toPandas().to_csv(index=False, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_new_files_leave_what_a_full_refresh_leaves(spark, scratch_dir, monkeypatch):
    staging = _staging(spark, "odd")
    first, second = (_export(scratch_dir, f"export ({i}).csv", part)
                     for i, part in enumerate(_split(staging)))
    root, whole = (os.path.join(scratch_dir, n) for n in ("stepwise", "at once"))
    pipelines.full_refresh(spark, [first], root)
    before = {t: rows_of(read_table(spark, root, t)) for t in pipelines.ALL_TABLES}
    kept = set(Update(spark, root).tables["fact_sales"] + Update(spark, root).tables["mock_data"])
    with monkeypatch.context() as patched:
        _stopping_after(24, patched)  # all tables are written, but not published
        with pytest.raises(Stopped):
            pipelines.load_exports(spark, second, root, "second")
    assert {t: rows_of(read_table(spark, root, t)) for t in pipelines.ALL_TABLES} == before
    audit = pipelines.load_exports(spark, second, root, "second").collect()
    again = pipelines.load_exports(spark, second, root, "second").collect()
    counts = dict(pipelines.full_refresh(spark, [first, second], whole).collect())
    for t in pipelines.ALL_TABLES:
        assert rows_of(read_table(spark, root, t)) == rows_of(read_table(spark, whole, t)), t
    assert {r.table_name: (r.rows_before, r.rows_after) for r in audit} == {
        t: (len(before[t]), counts[t]) for t in pipelines.ALL_TABLES}
    assert {r.table_name: (r.rows_before, r.rows_after) for r in again} == {
        t: (counts[t], counts[t]) for t in pipelines.ALL_TABLES}
    assert len({r.total_revenue for r in audit if not r.table_name.startswith("dim_")}) == 1
    assert all(r.total_revenue is None for r in audit if r.table_name.startswith("dim_"))
    # earlier records and facts were not written again
    assert kept <= set(sum(Update(spark, root).tables.values(), []))
    unused = unused_folders(spark, root)
    assert unused and not any(f.endswith(tuple(kept)) for f in unused)


def test_corrected_file_leaves_what_a_full_refresh_leaves(spark, scratch_dir):
    first, second = _split(_staging(spark, "odd"))
    faulty, corrected, other, root, whole = (os.path.join(scratch_dir, n) for n in (
        "faulty", "corrected", "other", "stepwise", "at once"))
    for folder in (faulty, corrected, other):
        os.makedirs(folder)
    name = "sales export (1) é=%.csv"
    files = [_export(faulty, name, first), _export(other, "sales export (2).csv", second)]
    better = _export(corrected, name, first.where("product_name > 'M'"))
    pipelines.full_refresh(spark, files, root)
    kept = [f for f in Update(spark, root).tables["mock_data"] if f.endswith("(2).csv")]
    for _ in range(2):  # sent again, it changes nothing
        audit = pipelines.reload_export(spark, better, root).collect()
    counts = dict(pipelines.full_refresh(spark, [better, files[1]], whole).collect())
    for t in pipelines.ALL_TABLES:
        assert rows_of(read_table(spark, root, t)) == rows_of(read_table(spark, whole, t)), t
    assert {r.table_name: r.rows_after for r in audit} == counts
    assert len(kept) == 1 and kept[0] in Update(spark, root).tables["mock_data"]


def test_erased_customers_leave_no_trace_but_their_sales(spark, scratch_dir):
    staging = _staging(spark, "odd")
    root, whole = (os.path.join(scratch_dir, n) for n in ("erased", "expected"))
    pipelines.refresh_from(staging, root)
    requests = star.typed_sales(staging).select("customer_id").where("customer_id % 3 = 0")
    ids = {r.customer_id for r in requests.collect()}
    for _ in range(2):
        assert pipelines.erase_customers(requests, root) == []
    personal = [c for c in schemas.STAGING_COLUMNS if c.startswith("customer_")] + ["sale_customer_id"]
    erased = F.coalesce(star.parse_int("sale_customer_id") % 3 == 0, F.lit(False))
    pipelines.refresh_from(staging.select(*(
        F.when(~erased, F.col(c)).alias(c) if c in personal else c for c in staging.columns)), whole)
    for t in pipelines.ALL_TABLES:
        assert rows_of(read_table(spark, root, t)) == rows_of(read_table(spark, whole, t)), t
    assert not ids & {r.customer_id for r in read_table(spark, root, "dim_customers").collect()}
    assert unused_folders(spark, root) == []


def test_erasing_customers_makes_only_their_state_anew(spark, scratch_dir):
    """What is stored of products, say, is not gathered from all staging rows again."""
    sale = dict.fromkeys(schemas.STAGING_COLUMNS, "1")  # made-up sales of ten customers
    pipelines.refresh_from(spark.createDataFrame(
        [tuple((sale | {"sale_customer_id": str(c), "sale_date": "1/2/2021"}).values()) for c in range(10)],
        schemas.STAGING_SCHEMA), scratch_dir)
    before = present_version(spark, scratch_dir).tables
    pipelines.erase_customers(read_table(spark, scratch_dir, "dim_customers").limit(5), scratch_dir)
    after = present_version(spark, scratch_dir).tables
    assert all(before[t] != after[t] for t in pipelines.ALL_TABLES)
    assert {t for t in before if before[t] != after[t]} - {*pipelines.ALL_TABLES} == {
        "survivors_dim_customers", "totals_customer_id"}


def test_two_updates_of_one_version_do_not_mix(spark, scratch_dir):
    with Update(spark, scratch_dir) as one, Update(spark, scratch_dir) as other:
        one.replace("t", spark.range(3))
        other.replace("t", spark.range(5))
        one.publish()
        with pytest.raises(RuntimeError, match="changed by another update"):
            other.publish()
    assert read_table(spark, scratch_dir, "t").count() == 3
    assert unused_folders(spark, scratch_dir) == []


def _feed(spark, folder, target, parts=4):
    """Writes the staging table as several Parquet files; returns them in name order."""
    _staging(spark, folder).repartition(parts).write.parquet(target)
    return sorted(os.path.join(target, f) for f in os.listdir(target) if f.endswith(".parquet"))


def _deliver(files, watch):
    os.makedirs(watch, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(watch, os.path.basename(f)))


def test_fact_stream_restarts_without_loss_or_repeats(spark, scratch_dir):
    files = _feed(spark, "odd", os.path.join(scratch_dir, "feed"))
    watch, out, progress = (os.path.join(scratch_dir, n) for n in ("in", "facts", "progress"))
    for group in (files[:1], files[1:3], files[3:]):
        _deliver(group, watch)
        ingest.ingest_facts(ingest.staging_stream(spark, watch), out, progress)
    assert_same_bag(spark.read.parquet(out), duck(data_dir("odd")), STAR_SQL["fact_sales"])


def test_stream_keeps_the_rows_of_an_existing_table(spark, scratch_dir):
    files = _feed(spark, "odd", os.path.join(scratch_dir, "feed"))
    watch, out, progress = (os.path.join(scratch_dir, n) for n in ("in", "facts", "progress"))
    star.build_table(star.typed_sales(spark.read.parquet(*files[:2])), "fact_sales") \
        .write.parquet(out)
    for group in (files[2:3], files[3:]):
        _deliver(group, watch)
        ingest.ingest_facts(ingest.staging_stream(spark, watch), out, progress)
        # as after a failure between storing the batch and recording it
        last = max(n for n in os.listdir(os.path.join(progress, "commits")) if n.isdigit())
        for name in (last, f".{last}.crc"):
            if os.path.exists(os.path.join(progress, "commits", name)):
                os.remove(os.path.join(progress, "commits", name))
    ingest.ingest_facts(ingest.staging_stream(spark, watch), out, progress)
    assert_same_bag(spark.read.parquet(out), duck(data_dir("odd")), STAR_SQL["fact_sales"])


def test_monthly_totals_stream_equals_batch(spark, scratch_dir):
    files = _feed(spark, "odd", os.path.join(scratch_dir, "feed"))
    watch, out, progress = (os.path.join(scratch_dir, n) for n in ("in", "totals", "progress"))
    for group in (files[:2], files[2:]):
        _deliver(group, watch)
        ingest.maintain_monthly_totals(ingest.staging_stream(spark, watch), out, progress)
    sql = ("SELECT sale_year, sale_month, orders_count, total_quantity, total_revenue FROM ("
           + STAGING_MART_SQL["staging_time_sales"] + ")")
    assert_same_bag(spark.read.parquet(out), duck(data_dir("odd")), sql)


def test_csv_stream_reads_each_file_once(spark, scratch_dir):
    header = ",".join(schemas.STAGING_COLUMNS)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    names = []
    for i in range(3):
        name = f"export ({i}).csv"
        with open(os.path.join(staged, name), "w", encoding="utf-8", newline="") as f:
            f.write(header + "\n" + "".join(
                ",".join([f"{i}-{j}"] + ["v"] * 49) + "\n" for j in range(4)))
        names.append(os.path.join(staged, name))
    watch, out, progress = (os.path.join(scratch_dir, n) for n in ("in", "staging", "progress"))
    for group in (names[:1], names[1:2], [], names[2:]):
        _deliver(group, watch)
        ingest.ingest_csv_exports(spark, watch, out, progress)
    ids = sorted(r.id for r in spark.read.parquet(out).collect())
    assert ids == sorted(f"{i}-{j}" for i in range(3) for j in range(4))
