"""Duplicate customers and event sessions against plain Python and reference SQL."""

from __future__ import annotations

import os
import random
import shutil

from comparing import assert_same_bag, data_dir, duck
from pyspark.sql import functions as F

from starmart.plans.duplicates import duplicate_customers
from starmart.streaming import sessions


def _differ_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (a[at:] == b[at + 1:] if len(a) < len(b) else a[at + 1:] == b[at + 1:]
                      ) and len(b) - len(a) < 2


def test_duplicates_equal_comparing_all_names(spark):
    """Made-up customers, most of them in one postal code."""
    rng = random.Random(6)
    names = ["Ann", "Anna", " ann ", "Hanna", "Ān", "ab", "ba", "aab", "b", None, "", " ", "x" * 40]
    rows = [(i, 1 + i % 3, rng.choice(names) if i % 2 else "".join(rng.choices("abé", k=6)),
             rng.choice(["Lee", None, "L ee"]), rng.choice(["100"] * 8 + [" 100 ", "200", None, " "]))
            for i in range(260)]
    keyed = []
    for i, registration, first, last, code in rows:
        name = "".join(((first or "") + (last or "")).lower().split())
        if name and code and code.strip():
            keyed.append((i, registration, name, code.strip()))
    person = {r[0]: r[0] for r in keyed}

    def root(i):
        while person[i] != i:
            i = person[i]
        return i

    for n, (i, _, name, code) in enumerate(keyed):
        for j, _, other, other_code in keyed[:n]:
            if code == other_code and _differ_by_one(name, other):
                low, high = sorted((root(i), root(j)))
                person[high] = low
    sizes: dict = {}
    for i in person:
        sizes[root(i)] = sizes.get(root(i), 0) + 1
    expected = {(i, registration, root(i), sizes[root(i)]) for i, registration, *_ in keyed
                if sizes[root(i)] > 1}
    records = spark.createDataFrame(rows, "customer_id bigint, registration int, customer_first_name "
                                          "string, customer_last_name string, customer_postal_code string")
    found = duplicate_customers(records).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def _take(spark, files, folder, scratch_dir):
    watch = os.path.join(scratch_dir, "in")
    os.makedirs(watch, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(watch, os.path.basename(f)))
    stream = spark.readStream.schema(spark.read.parquet(watch).schema).parquet(watch)
    sessions.maintain_sessions(stream, folder, os.path.join(scratch_dir, "progress"))


def test_late_and_repeated_events_and_restarts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sessions, "MOST_BATCHES", 2)
    root = data_dir("odd")
    events = spark.read.parquet(f"{root}/events.parquet")
    # dense users, so that sessions overlap deliveries; one event is exactly one gap after another
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "sessions")
    close = events.withColumn("ts", F.expr(
        "TIMESTAMP_NTZ '1969-12-31' + make_dt_interval(0, 0, event_id * 7 % 4000, 0)"))
    close.unionByName(events).repartition(4).write.parquet(feed)
    con = duck(root)
    con.execute(f"CREATE OR REPLACE VIEW events AS SELECT * FROM '{feed}/*.parquet'")
    expected = con.execute(f"CREATE TABLE expected AS {sessions.EVENT_SESSIONS_SQL}")
    files = sorted(os.path.join(feed, f) for f in os.listdir(feed) if f.endswith(".parquet"))
    for group in (files[2:], files[:1], files[1:2]):
        _take(spark, group, out, scratch_dir)
        commits = os.path.join(scratch_dir, "progress", "commits")
        last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
        for name in (last, f".{last}.crc"):  # as if it stopped before noting the batch as done
            if os.path.exists(os.path.join(commits, name)):
                os.remove(os.path.join(commits, name))
    _take(spark, [], out, scratch_dir)
    assert_same_bag(sessions.read_sessions(spark, out), expected, "SELECT * FROM expected")
