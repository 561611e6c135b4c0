"""Operators that return whole rows keep other columns, whatever their names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from text_rows import documents, mixed_texts

from starmart.llm import packing, personal_data, quality, repeats, simhash
from starmart.llm.vocabulary import tokenizer_path

NAMES = ["a b", "row_key", "row_id", "row", "runs", "rank", "group", "a.b", "quo`te"]


@pytest.fixture
def docs(spark):
    """Every extra column holds its own name and the text's length."""
    extra = [F.concat(F.lit(n), F.coalesce(F.length("text"), F.lit(-1)).cast("string")).alias(n)
             for n in NAMES]
    return documents(spark, mixed_texts()).select("*", *extra)


OPERATORS = {
    "quality": lambda docs: quality.keep_good(
        docs, docs.sparkSession.createDataFrame([], "doc_id bigint, quality int")),
    "near duplicates": lambda docs: simhash.keep_one_of_each(docs, 3, 3),
    "repeated bytes": lambda docs: repeats.cut_repeats(docs, 10_000),
    "repeated words": lambda docs: repeats.cut_passages(docs, 10_000),
    "personal data": personal_data.mask_personal_data,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_stay(docs, name):
    found = OPERATORS[name](docs)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows
    for row in rows:
        assert row[5:] == tuple(f"{n}{-1 if row.text is None else len(row.text)}" for n in NAMES)


def test_packing_keeps_columns(docs):
    pieces = packing.cut(docs, tokenizer_path("byte_bpe_50k.json"), 64)
    named = pieces.select("*", *(F.col("start").alias(n) for n in NAMES))
    for row in packing.pack(named, 64).collect():
        assert row[5:-2] == (row.start,) * len(NAMES)
