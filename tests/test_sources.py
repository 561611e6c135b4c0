"""CSV exports, JSON lines, report-store delivery and atomic table replacement."""

from __future__ import annotations

import io
import json
import os
from urllib.parse import parse_qs, urlsplit
from urllib.request import Request

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import pipelines
from starmart.sources import sinks
from starmart.sources.csv import read_csv_exports
from starmart.sources.tables import read_table

HEADER = ",".join(schemas.STAGING_COLUMNS)


def _record(first: str, rest: list[str]) -> str:
    return ",".join([first] + rest)


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def test_csv_dialect(spark, scratch_dir):
    # Made-up export records exercising quoting, NULLs and line breaks.
    filler = ["x"] * 48
    lines = [
        HEADER,
        _record("1", ['"Smith, Ann"'] + filler),
        _record("2", ['"say ""hi"""'] + filler),
        _record("3", ['"two\nlines"'] + filler),
        _record("4", [""] + filler),
        _record("5", ['""'] + filler),
        _record("6", ['" padded "'] + filler),
        _record("6", ['" padded "'] + filler),
    ]
    folder = os.path.join(scratch_dir, "exports")
    _write(folder, "sales export (1).csv", lines[:4])
    _write(folder, "sales export.csv", [HEADER] + lines[4:])
    rows = {(r.id, r.customer_first_name)
            for r in read_csv_exports(spark, folder).select("id", "customer_first_name").collect()}
    assert rows == {("1", "Smith, Ann"), ("2", 'say "hi"'), ("3", "two\nlines"),
                    ("4", None), ("5", ""), ("6", " padded ")}
    assert read_csv_exports(spark, folder).count() == 7
    assert read_csv_exports(spark, folder).columns == schemas.STAGING_COLUMNS


def test_single_line_exports_split_across_tasks(spark, scratch_dir):
    # Made-up export records, none with a line break inside a field.
    filler = ["x"] * 48
    lines = [HEADER] + [_record(str(i), [f'"Name, {i}"'] + filler) for i in range(400)]
    folder = os.path.join(scratch_dir, "exports")
    _write(folder, "big export.csv", lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = read_csv_exports(spark, folder, multi_line=False)
        whole = read_csv_exports(spark, folder)
        assert split.rdd.getNumPartitions() > 1
        assert whole.rdd.getNumPartitions() == 1
        assert sorted(split.collect()) == sorted(whole.collect())
        assert split.count() == 400
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_bad_record_fails_load_and_keeps_old_table(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good")
    _write(good, "a.csv", [HEADER, _record("1", ["x"] * 49)])
    out = os.path.join(scratch_dir, "star")
    pipelines.load_staging(spark, good, out)
    bad = os.path.join(scratch_dir, "bad")
    _write(bad, "b.csv", [HEADER, _record("2", ["x"] * 49), _record("3", ["x"] * 48)])
    with pytest.raises(Exception):
        pipelines.load_staging(spark, bad, out)
    kept = read_table(spark, out, "mock_data")
    assert [r.id for r in kept.collect()] == ["1"]


def test_append_keeps_every_delivery(spark, scratch_dir):
    rows = [tuple([str(i)] + ["v"] * 49) for i in range(5)]
    batch = spark.createDataFrame(rows, schemas.STAGING_SCHEMA)
    path = os.path.join(scratch_dir, "mock_data.parquet")
    pipelines.append_staging(batch, path)
    first_files = set(os.listdir(path))
    pipelines.append_staging(batch.where("id = '1'"), path)
    assert first_files <= set(os.listdir(path))
    assert spark.read.parquet(path).count() == 6


def test_json_lines_round_trip(spark):
    df = spark.createDataFrame(
        [(1, "quote \" and \\ and é", None, 2.5), (None, "", "x", None)],
        "a int, b string, c string, d double")
    lines = [r.line for r in sinks.json_lines(df).collect()]
    decoded = [json.loads(line) for line in lines]
    assert decoded == [{"a": 1, "b": "quote \" and \\ and é", "c": None, "d": 2.5},
                       {"a": None, "b": "", "c": "x", "d": None}]
    assert all(list(d) == ["a", "b", "c", "d"] for d in decoded)


def _connections():
    # the name and password are made up for the test
    return lambda: sinks.HttpTransport("http://store.invalid/", "ann", "secret", open_url=sinks.echo)


def test_every_mart_is_delivered_whole(spark, scratch_dir):
    root = str(scratch_dir)
    for name, key in schemas.MART_SORT_KEYS.items():
        schema = schemas.MART_SCHEMAS[name]
        row = tuple(None if f.name in key else 1 if f.dataType.typeName() in ("integer", "long")
                    else 1.5 if f.dataType.typeName() == "double" else "a" for f in schema)
        spark.createDataFrame([row, row], schema).write.parquet(f"{root}/{name}.parquet")
    receipts = pipelines.deliver_marts(spark, root, _connections())
    assert {(r.table_name, r.rows) for r in receipts.groupBy("table_name").agg(
        F.sum("rows").alias("rows")).collect()} == {(name, 2) for name in schemas.MART_SORT_KEYS}
    received = sinks.echoed_lines(receipts, "table_name").collect()
    for name, key in schemas.MART_SORT_KEYS.items():
        lines = [json.loads(r.line) for r in received if r.table_name == name]
        assert len(lines) == 2
        assert all(line[k] in (0, "") for line in lines for k in key)


def test_http_transport_signs_in_and_sends_the_token():
    requests = []

    def open_url(request, timeout):
        requests.append(request)
        return io.BytesIO(b"")

    # the name and password are made up for the test
    transport = sinks.HttpTransport("http://store.invalid/", "ann", "secret", open_url=open_url)
    transport.send("INSERT INTO t FORMAT JSONEachRow", '{"a": "é"}\n', "token1")
    transport.send("DROP TABLE t", "", "token2")
    insert, statement = requests
    assert insert.get_method() == statement.get_method() == "POST"
    assert insert.data.decode() == '{"a": "é"}\n' and statement.data == b""
    assert insert.get_header("Authorization") == "Basic YW5uOnNlY3JldA=="
    assert parse_qs(urlsplit(insert.full_url).query) == {
        "query": ["INSERT INTO t FORMAT JSONEachRow"], "insert_deduplication_token": ["token1"]}
    assert parse_qs(urlsplit(statement.full_url).query) == {"query": ["DROP TABLE t"]}


def test_report_store_delivery_sends_each_row_once(spark, scratch_dir):
    df = spark.range(0, 1234, numPartitions=4).selectExpr("cast(id as int) as k", "'n' as v")
    first, again = (
        {r.token: r.answer for r in sinks.deliver_json_each_row(
            df, "t", _connections(), batch_rows=100, run_id="fixed").collect()} for _ in range(2))
    # a retried delivery sends the same batches under the same tokens, so the store keeps one copy
    assert first == again
    batches = [[json.loads(line)["k"] for line in answer.splitlines()] for answer in first.values()]
    assert max(map(len, batches)) <= 100
    assert sorted(k for batch in batches for k in batch) == list(range(1234))


def test_requests_that_are_not_signed_in_are_refused():
    with pytest.raises(PermissionError):
        sinks.echo(Request("http://store.invalid/", data=b""), 1)


def test_store_table_ddl():
    ddl = sinks.store_table_ddl("report_store_sales",
                                schemas.MART_SCHEMAS["report_store_sales"], ["store_id"])
    assert ddl[0] == "DROP TABLE IF EXISTS report_store_sales"
    assert ddl[1].startswith("CREATE TABLE report_store_sales (`store_id` String")
    assert ddl[1].endswith("ORDER BY (store_id)")


def test_replace_table_is_all_or_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t.parquet")
    sinks.replace_table(spark.range(3), path, ["id"])
    failing = spark.range(5).selectExpr("assert_true(id < 3) AS id")
    with pytest.raises(Exception):
        sinks.replace_table(failing, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]
    sinks.replace_table(spark.range(10, 12), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [10, 11]
    assert sorted(os.listdir(scratch_dir)) == ["t.parquet"]
