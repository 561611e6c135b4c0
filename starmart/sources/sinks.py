"""Sinks: JSON lines, the report store's HTTP insert, and atomic table replacement."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.tables import checkpoint_folder
from starmart.sources.versions import hadoop_path

# ---------------------------------------------------------------------------
# JSON lines
# ---------------------------------------------------------------------------


def json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, NULLs written as null.

    Encoded on the JVM (`to_json`): strings are escaped as JSON requires and
    non-ASCII text is written as itself; dates become 'yyyy-MM-dd' strings.
    """
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                               {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
                     .alias("line"))


# ---------------------------------------------------------------------------
# Report store (columnar store with an HTTP insert interface)
# ---------------------------------------------------------------------------
_STORE_TYPES = {
    T.StringType: "String", T.IntegerType: "Int32", T.LongType: "Int64",
    T.DoubleType: "Float64", T.DateType: "Date", T.BooleanType: "Bool",
}


#: Latest inserts whose deduplication tokens the store remembers, to drop a retried task's copies.
REMEMBERED_INSERTS = 10_000


def store_table_ddl(table: str, schema: T.StructType, order_by: list[str]) -> list[str]:
    """Statements that drop `table` and recreate it from a declared schema and sort key."""
    columns = ", ".join(f"`{f.name}` {_STORE_TYPES[type(f.dataType)]}" for f in schema.fields)
    return [f"DROP TABLE IF EXISTS {table}",
            f"CREATE TABLE {table} ({columns}) ENGINE = MergeTree ORDER BY "
            f"({', '.join(order_by)})",
            f"ALTER TABLE {table} MODIFY SETTING "
            f"non_replicated_deduplication_window = {REMEMBERED_INSERTS}"]


def echo(request: Request, timeout: float) -> io.BytesIO:
    """Stands in for the store in trial runs: answers a request with the rows it was sent.

    Like the store, it refuses requests that are not signed in.
    """
    if not request.get_header("Authorization"):
        raise PermissionError("the request is not signed in")
    return io.BytesIO(request.data)


class HttpTransport:
    """Posts each request to the report store's HTTP interface, signed in as `user`.

    The store gets the deduplication token with the insert.  An error status
    raises, so Spark retries the task, which sends the same tokens again.
    `open_url` does the sending, as `urllib.request.urlopen` does.
    """

    def __init__(self, url: str, user: str, password: str, timeout: float = 60,
                 open_url: Callable = urlopen):
        self.url, self.timeout, self.open_url = url.rstrip("/"), timeout, open_url
        self.sign_in = "Basic " + base64.b64encode(f"{user}:{password}".encode()).decode()

    def send(self, query: str, body: str, token: str) -> str:
        """Posts an insert with its rows as the body, or a statement without one; the answer."""
        settings = {"query": query} | ({"insert_deduplication_token": token} if body else {})
        request = Request(f"{self.url}/?{urlencode(settings)}", data=body.encode(),
                          headers={"Authorization": self.sign_in})
        with self.open_url(request, timeout=self.timeout) as answer:
            return answer.read().decode()


def _batches(lines: Iterable[str], size: int) -> Iterable[list[str]]:
    batch: list[str] = []
    for line in lines:
        batch.append(line)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


def recreate_store_table(table: str, schema: T.StructType, order_by: list[str],
                         transport: object) -> None:
    """Drops and recreates a report-store table from its declared schema (driver side, DDL only)."""
    for number, statement in enumerate(store_table_ddl(table, schema, order_by)):
        transport.send(statement, "", hashlib.sha256(f"{table}:ddl:{number}:{statement}"
                                                     .encode()).hexdigest())


RECEIPTS = "token string, rows bigint, answer string"


def deliver_json_each_row(df: DataFrame, table: str, transport_factory: Callable[[], object],
                          batch_rows: int = 10_000, run_id: str | None = None) -> DataFrame:
    """Inserts the rows into the report store in bounded batches, from the executors.

    Rows are encoded on the JVM (`json_lines`) and sorted within their
    partition, so a partition's batches are the same on every attempt; each
    task sends its partition in batches of at most `batch_rows` lines.
    Every batch carries a deduplication token built from the run, the
    partition and the batch number, so a retried task resends with the
    same tokens and the store keeps one copy.

    Returns a stored receipt for each batch: its token, its number of rows
    and the store's answer.  Their rows are checked against the DataFrame's
    count.  An empty DataFrame sends nothing.
    """
    spark = df.sparkSession
    run = run_id or uuid.uuid4().hex
    query = f"INSERT INTO {table} FORMAT JSONEachRow"

    def send_partition(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TaskContext.get().partitionId()
        transport = transport_factory()
        lines = (line for part in parts for line in part.column(0).to_pylist())
        for number, batch in enumerate(_batches(lines, batch_rows)):
            token = hashlib.sha256(f"{run}:{table}:{index}:{number}".encode()).hexdigest()
            answer = transport.send(query, "\n".join(batch) + "\n", token)
            yield pa.RecordBatch.from_pylist(
                [{"token": token, "rows": len(batch), "answer": answer}])

    path = work_folder(spark, f"receipts-{table}")
    json_lines(df).sortWithinPartitions("line").mapInArrow(send_partition, RECEIPTS) \
        .write.parquet(path)
    receipts = spark.read.parquet(path)
    delivered, expected = receipts.agg(F.sum("rows")).first()[0] or 0, df.count()
    if delivered != expected:
        raise RuntimeError(f"delivered {delivered} rows of {expected} to {table}")
    return receipts


def deliver_table(df: DataFrame, table: str, sort_key: list[str],
                  transport_factory: Callable[[], object], batch_rows: int = 10_000) -> DataFrame:
    """Recreates `table` in the report store and sends it all rows; returns the receipts.

    The store's sort key cannot be NULL, so a NULL there is sent as 0 or ''.
    `df` should be a stored table, since its rows are both sent and counted.
    """
    recreate_store_table(table, df.schema, sort_key, transport_factory())
    return deliver_json_each_row(df.fillna(0, sort_key).fillna("", sort_key), table,
                                 transport_factory, batch_rows)


def echoed_lines(receipts: DataFrame, *columns: str) -> DataFrame:
    """The rows that `echo` received, one line each, beside some of the receipts' columns."""
    return receipts.select(*columns, F.explode(F.split(F.rtrim("answer", F.lit("\n")), "\n")).alias("line"))


# ---------------------------------------------------------------------------
# Atomic replacement of a stored Parquet table
# ---------------------------------------------------------------------------
def replace_table(df: DataFrame, path: str, sort_key: list[str] | None = None) -> None:
    """Writes `df` as the Parquet table at `path`, replacing what was there.

    The new table is written completely under a fresh sibling name first;
    if computing or writing fails, the old table is untouched.  Then the old
    folder is renamed aside, the new one renamed into place, and the set-aside
    copy removed.  Readers see the old table or the new one, never a mix.
    With `sort_key`, rows are range-partitioned and sorted by it, so the
    files hold consecutive key ranges.
    """
    spark = df.sparkSession
    incoming = f"{path.rstrip('/')}.incoming-{uuid.uuid4().hex}"
    out = df.orderBy(*sort_key) if sort_key else df
    try:
        out.write.mode("errorifexists").parquet(incoming)
    except Exception:
        fs, partial = hadoop_path(spark, incoming)
        fs.delete(partial, True)
        raise
    swap_in(spark, incoming, path)


def swap_in(spark: SparkSession, incoming: str, path: str) -> None:
    """Moves the complete table at `incoming` (written by this run) to `path`.

    The old folder is renamed aside, the new one renamed into place, then
    the set-aside copy is removed; if the second rename fails the old
    folder is put back.
    """
    retired = f"{path.rstrip('/')}.retired-{uuid.uuid4().hex}"
    fs, target = hadoop_path(spark, path)
    _, new = hadoop_path(spark, incoming)
    _, old = hadoop_path(spark, retired)
    had_old = fs.exists(target)
    if had_old and not fs.rename(target, old):
        raise RuntimeError(f"could not set aside {path}")
    if not fs.rename(new, target):
        if had_old:
            fs.rename(old, target)
        raise RuntimeError(f"could not move the new table into {path}")
    if had_old:
        fs.delete(old, True)


def stage_batch(df: DataFrame, path: str, batch: str) -> None:
    """Writes a batch for the Parquet table at `path`, where readers don't see it yet.

    A batch that was staged or published before stays as it was first written.
    """
    spark = df.sparkSession
    fs, staged = hadoop_path(spark, _staged_path(path, batch))
    if fs.exists(staged) or is_published(spark, path, batch):
        return
    partial = f"{_staged_path(path, batch)}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(partial)
    _rename(fs, hadoop_path(spark, partial)[1], staged)


def publish_batch(spark: SparkSession, path: str, batch: str) -> None:
    """Moves a staged batch's files into the table at `path`.

    Safe to repeat: after a failure on the way, the next call moves the files
    that are left.  Other files of the table are not touched.
    """
    if is_published(spark, path, batch):
        return
    fs, staged = hadoop_path(spark, _staged_path(path, batch))
    for status in fs.listStatus(staged):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            _rename(fs, status.getPath(), hadoop_path(spark, f"{path}/{batch}-{name}")[1])
    _rename(fs, staged, hadoop_path(spark, _published_path(path, batch))[1])


def is_published(spark: SparkSession, path: str, batch: str) -> bool:
    """Whether all of a batch is in the table at `path`."""
    fs, done = hadoop_path(spark, _published_path(path, batch))
    return fs.exists(done)


def _staged_path(path: str, batch: str) -> str:
    return f"{path}/_batches/{batch}.staged"  # Spark's readers skip names with an underscore


def _published_path(path: str, batch: str) -> str:
    return f"{path}/_batches/{batch}.published"


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise RuntimeError(f"could not move {source} to {target}")


def append_table(df: DataFrame, path: str) -> None:
    """Appends rows to the Parquet table at `path`; earlier files are not rewritten."""
    df.write.mode("append").parquet(path)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the session's checkpoint folder."""
    base = checkpoint_folder(spark).removeprefix("file:")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
