"""Groups of equal texts against comparing the texts, and the fingerprint code's round trip."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from text_rows import SCHEMA, mixed_texts

from starmart.llm import exact_copies


def lowered(text):
    return (text or "").encode().lower()  # of bytes, `lower` changes A-Z only


def made_up_rows():
    """A text with a third of all rows, copies that differ in case, repeated and missing ids."""
    rng = random.Random(2)
    texts = [*mixed_texts(), "Été À LA Mer", "ÉTÉ à la mer", "été À la mer", "K", "K", "k"]
    rows = [(i, rng.choice(texts) if i % 3 else "THE same", "en", "made up", 0)
            for i in rng.sample(range(-500, 500), 400)]
    rows += [(1000 + i, f"Only one {i}", "en", None, 0) for i in range(200)]
    return [*rows, rows[0], rows[-1], (None, "the SAME", None, None, 0),
            (None, "without ids", None, None, 0), (None, "Without ids", None, None, 0)]


@pytest.mark.parametrize("settings_", [
    {}, {"chunk_rows": 50, "owner_fingerprints": 60, "spare_bits": 0},
    {"chunk_rows": 7, "owner_fingerprints": 5}], ids=["usual", "many collisions", "tiny chunks"])
def test_groups_equal_comparing_texts(spark, settings_):
    rows = made_up_rows()
    groups: dict = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = exact_copies.equal_texts(docs, **settings_).collect()
    keeps = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found) == Counter(
        (i, keeps[t], len(ids), hashlib.sha256(t).digest()) for t, ids in groups.items() for i in ids)
    kept = Counter((bytes(r.digest), r.doc_id) for r in found if r.kept)
    assert kept == Counter((hashlib.sha256(t).digest(), keeps[t]) for t in groups)


def test_many_hashes_are_joined_without_a_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    usual = Counter(exact_copies.equal_texts(docs).drop("kept").collect())
    monkeypatch.setattr(exact_copies, "BROADCAST_HASHES", 0)
    assert Counter(exact_copies.equal_texts(docs).drop("kept").collect()) == usual


def test_no_rows(spark):
    assert exact_copies.equal_texts(spark.createDataFrame([], SCHEMA)).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 2**40), max_size=60), st.integers(26, 40))
def test_fingerprint_code_round_trip(values, low_bits):
    ordered = np.array(sorted(values), np.uint64)
    coded = exact_copies.golomb_encode(ordered, low_bits)
    assert exact_copies.golomb_decode(coded, len(ordered), low_bits).tolist() == ordered.tolist()


def test_code_takes_about_the_bits_of_a_mean_gap():
    values = np.unique(np.random.default_rng(1).integers(0, 2**26, 2**14).astype(np.uint64))
    assert len(exact_copies.golomb_encode(values, 12)) < len(values) * 14 / 8
