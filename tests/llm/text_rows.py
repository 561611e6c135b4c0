"""Small made-up documents for the text operators' tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
                    for _ in range(words))


def documents(spark, texts: list):
    """Rows with ids from 0, then one repeated and one without an id."""
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, None)], SCHEMA)


def mixed_texts() -> list:
    rng = random.Random(3)
    passage = sentence(rng, 60)
    return ["Plain words, and 12 more.", None, "", "   ", "x" * 3000, sentence(rng, 900),
            sentence(rng, 40) + " " + passage + " " + sentence(rng, 30),
            passage + "\n" + sentence(rng, 50), "ab " * 300, "Σας ﬁ \U0001f600 <|endoftext|> it's"]
