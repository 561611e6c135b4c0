"""The audit of filter orders against applying the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from text_rows import SCHEMA, sentence

from starmart.llm import filter_audit


def made_up_documents():
    """Rows of every kind of failure, copies across sources, repeated and missing ids."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "A" * 60, "one two", sentence(rng, 80), sentence(rng, 49),
             sentence(rng, 50), "word " * 70, "ÀÉ" * 30, " ".join(f"W{i}" for i in range(60)),
             " ".join(f"w{i}" for i in range(60)) + " |", "a b " * 60]
    rows = [(i, rng.choice(texts), None, rng.choice(["web", "books", None, ""]), 0)
            for i in range(120)]
    return [*rows, rows[3], (3, rows[4][1], None, "web", 0), (None, texts[5], None, "web", 0),
            (None, texts[5], None, "news", 0)]


def applied_one_by_one(rows, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    smallest: dict = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    docs = []
    for i, text, _, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {f for f, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), i is not None and smallest[text] < i)) if failed}
        docs.append((source or "", fails, i in good, i in toxic))
    found = {}
    for part in {d[0] for d in docs}:
        of_part = [d for d in docs if d[0] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = of_part
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[1] for d in of_part) - len(gone),
                    sum(d[1] == {f} for d in of_part), sum(d[2] for d in gone),
                    sum(d[3] for d in gone))
        for part_, order, step in list(found):
            if part_ == part:
                found[part, order, step] += (shapley[order[step - 1]],)
    return found


@pytest.mark.parametrize("rows", [made_up_documents(), []], ids=["documents", "empty"])
def test_audit_equals_applying_filters_in_every_order(spark, rows):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 100, 3)] + [(3, 0, 1), (None, 1, 1)]
    counts = filter_audit.count_failures(
        spark.createDataFrame(rows, SCHEMA),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    found = filter_audit.audit_orders(counts).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == applied_one_by_one(rows, labels)
    assert len(found) == 600 * len({r[3] or "" for r in rows})
