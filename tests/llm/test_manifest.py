"""Merkle proofs against a tree that is built in one piece."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from text_rows import SCHEMA

from starmart.llm import manifest


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root of a list of digests, and the siblings before and after each, level by level."""
    proofs = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for n in run:
                for i in members[n]:
                    proofs[i].append(("".join(nodes[run.start:n]), "".join(nodes[n + 1:run.stop])))
        members = [[i for n in run for i in members[n]] for run in runs]
        nodes = [digest(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], proofs


def expected(rows, fanout):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    parts: dict = {}
    for doc_id, text, lang, _, _ in rows:
        parts.setdefault(lang, []).append((doc_id is not None, doc_id, digest(field(doc_id), field(text))))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: tree([leaf for *_, leaf in sorted(parts[p])], fanout) for p in names}
    root, to_root = tree([trees[p][0] for p in names], fanout)
    return Counter(
        (doc_id, leaf, trees[p][0], root, tuple(proof + above))
        for p, above in zip(names, to_root)
        for (_, doc_id, leaf), proof in zip(sorted(parts[p]), trees[p][1]))


def made_up_rows(n):
    rng = random.Random(n)
    langs = [None, "", "en", "de", "é", "z", "~"]
    weights = [1, 1, 20, 5, 1, 1, 0.2]
    rows = [(i, rng.choice([None, "", f"text {i}", "été"]), rng.choices(langs, weights)[0], None, 0)
            for i in rng.sample(range(-n, n), n)]
    return rows + rows[:1] * 2 + [(None, "a", "en", None, 0), (None, "b", None, None, 0)]


@pytest.mark.parametrize("n,fanout,levels", [(90, 2, 2), (90, 3, 1), (40, 2, 12), (1, 2, 1)])
def test_proofs_equal_one_tree(spark, n, fanout, levels):
    rows = made_up_rows(n)
    leaves = (spark.createDataFrame(rows, SCHEMA).repartition(7)
              .select("*", manifest.leaf_digest(F.col("doc_id"), F.col("text")).alias("leaf")))
    found = manifest.prove(leaves, "lang", "doc_id", fanout, levels).select(
        "row.*", "*", manifest.fold(F.col("row.leaf"), F.col("proof")).alias("folded"),
        manifest.fold(F.sha2("row.leaf", 256), F.col("proof")).alias("folded_changed"),
        manifest.siblings_digest(F.col("proof")).alias("siblings")).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof)))
                   for r in found) == expected(rows, fanout)
    for r in found:
        assert r.folded == r.root != r.folded_changed
        assert r.siblings == digest(*(text for level in r.proof for text in level))


def test_no_rows(spark):
    leaves = spark.createDataFrame([], SCHEMA).withColumn("leaf", F.lit("a"))
    assert manifest.prove(leaves, "lang", "doc_id").collect() == []
