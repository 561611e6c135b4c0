"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import id_and_text, map_rows

DIMENSIONS = 1024
#: Letters share this many random vectors, by code point; 0 is the gap between words.
LETTERS = 1024
#: n-grams turned into vectors at once.
AT_ONCE = 2048
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_numbers() -> np.ndarray:
    """The number of each code point's letter; 0 for all that isn't a letter."""
    points = np.arange(0x110000)
    is_letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(is_letter, points % (LETTERS - 1) + 1, 0).astype(np.int64)


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, ...]:
    """Random vectors of +1 and -1 for each letter, permuted for each place in an n-gram."""
    signs = np.random.default_rng(0).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * 2 - 1
    return tuple(np.roll(signs, shift, axis=1).astype(np.int8) for shift in (2, 1, 0))


def ngrams(text: str) -> np.ndarray:
    """The text's letter trigrams as numbers, gaps between words included."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = letter_numbers()[points]
    if not letters.any():
        return letters[:0]
    letters = np.concatenate([[0], letters, [0]])
    letters = letters[np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))]
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def bundle(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of n-gram vectors; each binds its letters' vectors by multiplying them."""
    first, second, third = letter_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(grams), AT_ONCE):
        part = grams[at:at + AT_ONCE]
        bound = (first[part // LETTERS ** 2] * second[part // LETTERS % LETTERS]
                 * third[part % LETTERS])
        total += weights[at:at + AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
    return total


def learn(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[float]]:
    """A prototype for each language, from all rows with a language and a text.

    Each task adds up its n-grams by language and returns one vector for
    each, so what is shuffled doesn't grow with the texts.
    """
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    found.setdefault(lang, []).append(ngrams(text))
                for lang, several in found.items():
                    vector = bundle(*np.unique(np.concatenate(several), return_counts=True))
                    totals[lang] = totals.get(lang, 0) + vector.astype(float)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS,
                                              "place": np.arange(DIMENSIONS, dtype=np.int32),
                                              "total": total})

    known = docs.select(F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).alias("text")).dropna()
    sums = (known.mapInArrow(profiles, "lang string, place int, total double")
            .groupBy("lang", "place").agg(F.sum("total").alias("total"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "total")))
                                 .alias("vector")))
    return {lang: [x["total"] for x in vector] for lang, vector in sums.collect()
            if any(x["total"] for x in vector)}


def identify(docs: DataFrame, prototypes: dict[str, list[float]], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """The closest language of every row's whole text: (doc_id, lang_pred, score).

    The score is the cosine with the language's prototype, or 0 if negative;
    the first language by name wins a tie.  Texts that are null or have no
    letter are `und` with score 0, as are all if there are no prototypes.
    """
    texts = id_and_text(docs, id_col, text_col)
    names = sorted(prototypes)

    def make():
        profiles = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)
        profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)

        def closest(doc_id, text):
            grams = ngrams(text)
            if not len(grams) or not names:
                return doc_id, UNKNOWN, 0.0
            vector = bundle(*np.unique(grams, return_counts=True))
            cosines = profiles @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            best = int(cosines.argmax())
            return doc_id, names[best], min(max(float(cosines[best]), 0.0), 1.0)
        return closest

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts, make, f"doc_id {id_type}, lang_pred string, score double")
