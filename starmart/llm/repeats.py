"""Removing long passages that occur more than once in a corpus."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import column_ddl, id_and_text, map_rows
from starmart.sources.tables import materialize

#: Windows of a text hashed at once; longer texts are read in overlapping blocks.
BLOCK = 1 << 18
#: Lengths compared first, as shares of the whole length; the last step compares it all.
STEPS = (0.25, 0.96)

#: Letters of scripts written without spaces: South-East Asian, kana, and Chinese characters.
UNSPACED = (r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
            r"\uf900-\ufaff\U00020000-\U0003ffff")
#: A word, ended by white space.  Each unspaced letter is one; what is longer than words are is several.
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,40}}")
#: Characters that stand for a word when passages are compared.
CODE = 8

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
STRETCHES = "row_key bigint, start bigint, n int, key bigint, context bigint"


def remove_repeats(docs: DataFrame, length: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every row's text as UTF-8 bytes without what is repeated.

    Gives (doc_id, n_bytes, spans, kept, kept_text).

    A byte goes if a string of `length` bytes that covers it also starts
    anywhere else, in the same text too; all strings are judged on the input.
    `spans` are the removed runs (start, end); `kept` is the rest, joined, and
    `kept_text` the same as text, without characters that a cut splits.

    Null, empty and short texts stay as they are, unless the row is repeated:
    then each copy repeats the other.  Rows without an id each give a row.
    """
    texts = id_and_text(docs, id_col, text_col)
    return _cut(texts.select(F.struct("doc_id").alias("row"), "text"), length).select(
        "row.doc_id", "n_bytes", "spans", "kept", "kept_text")


def cut_repeats(docs: DataFrame, length: int, text_col: str = "text") -> DataFrame:
    """The same rows and columns without what `remove_repeats` removes from the text.

    Where a cut splits a character, its remaining bytes go as well.  A null
    text stays null.
    """
    cut = _cut(docs.select(F.struct("*").alias("row"),
                           F.coalesce(F.col(text_col), F.lit("")).alias("text")), length)
    kept = F.when(F.col(f"row.{text_col}").isNotNull(), F.col("kept_text"))
    return cut.select(*((kept if c == text_col else F.col("row")[c]).alias(c)
                        for c in docs.columns))


def cut_passages(docs: DataFrame, words: int, text_col: str = "text") -> DataFrame:
    """The same rows and columns without passages of `words` or more words that the corpus repeats.

    White space between words may differ.  Every copy goes, with the white
    space after it.  A null text stays null.

    Each word is replaced by a code of fixed length, so that a passage of so
    many words is a string of fixed length, which `repeated_windows` finds.
    """
    texts = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text")
                        ).withColumn("row_key", F.xxhash64("text"))
    coded = map_rows(texts.select("row_key", "text"),
                     lambda: lambda row_key, text: (row_key, word_codes(text)),
                     "row_key bigint, text string")
    length = words * CODE
    runs = materialize(
        repeated_windows(coded.where(F.octet_length("text") >= length), length)
        .groupBy("row_key").agg(F.collect_set(F.struct("start", "n")).alias("runs")))

    def make():
        def cut(row, text, runs):
            if runs:
                row[text_col] = without_words(text, [
                    (-(-start // CODE), end // CODE) for start, end in merged(runs, length)])
            return (row,)
        return cut

    cut = map_rows(texts.join(runs, "row_key", "left").select("row", "text", "runs"), make,
                   column_ddl(texts, "row"))
    return cut.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def word_codes(text: str) -> str:
    """`CODE` characters for each word, from its hash."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, WORD.findall(text)), np.uint64)
    return base64.b64encode(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                            ).decode()


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without spans (start, end) of words, in order, and the white space after them."""
    places = (m.start() for m in WORD.finditer(text))
    parts, kept_from, at = [], 0, 0
    for start, end in spans:
        first = next(islice(places, start - at, None))
        after = next(islice(places, end - start - 1, None), len(text))
        parts.append(text[kept_from:first])
        kept_from, at = after, end + 1
    return "".join(parts) + text[kept_from:]


def merged(runs: list[dict], length: int) -> list[list[int]]:
    """Spans (start, end) that runs of windows cover, in order."""
    spans: list[list[int]] = []
    for start, n in sorted((r["start"], r["n"]) for r in runs):
        end = start + n - 1 + length
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _cut(rows: DataFrame, length: int) -> DataFrame:
    """(row, n_bytes, spans, kept, kept_text) of (row, text), where row is any struct."""
    texts = rows.withColumn("row_key", F.xxhash64("text"))
    runs = materialize(
        repeated_windows(texts.where(F.octet_length("text") >= length), length)
        .groupBy("row_key").agg(F.collect_set(F.struct("start", "n")).alias("runs")))

    def make():
        def cut(row, text, runs):
            data = text.encode()
            spans = merged(runs or (), length)
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            return (row, len(data), [dict(zip(("start", "end"), s)) for s in spans],
                    b"".join(pieces), "".join(p.decode(errors="ignore") for p in pieces))
        return cut

    return map_rows(texts.join(runs, "row_key", "left").select("row", "text", "runs"), make,
                    f"{column_ddl(rows, 'row')}, n_bytes bigint, "
                    "spans array<struct<start: bigint, end: bigint>>, kept binary, "
                    "kept_text string")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Runs of windows of `length` bytes that also occur elsewhere: (row_key, start, n).

    Every window is filed under the smallest hash among the shorter strings
    in it, so equal windows are filed alike, and windows in a row mostly
    share an entry, a stretch.  A key that occurs once has no repeated
    window.  Stretches that are equal as a whole are repeated as a whole.  Of
    the others, one for each content is compared again by longer strings, and
    at last by whole windows.  No step compares pairs or gathers a group.

    What is grouped is stored before it is joined, because Spark splits a
    key that holds many rows only if no grouping stands between the shuffle
    and the join.
    """
    columns = texts.select("row_key", F.col("text").cast("binary").alias("data"),
                           F.lit(0).cast("bigint").alias("origin"))
    found = None
    for share in (*STEPS, 1):
        stretches = columns.mapInArrow(_stretches(length, max(1, int(length * share))), STRETCHES)
        if found is not None:  # of all texts they are too many to store
            stretches = materialize(stretches)
        keys = materialize(stretches.groupBy("key")
                           .agg(F.count("*").alias("places"),
                                (F.min("context") == F.max("context")).alias("alike"))
                           .where("places > 1").select("key", "alike"))
        matched = materialize(stretches.join(keys, "key"))
        contexts = materialize(
            matched.where("not alike").groupBy("key", "context")
            .agg(F.count("*").alias("places"), F.first("row_key").alias("row_key"),
                 F.first("start").alias("start"), F.first("n").alias("n")))
        settled = (matched.where("alike").select("row_key", "start", "n")
                   .unionByName(matched.where("not alike")
                                .join(contexts.where("places > 1").select("key", "context"),
                                      ["key", "context"], "left_semi")
                                .select("row_key", "start", "n")))
        found = settled if found is None else found.unionByName(settled)
        if share == 1:
            return found
        if share == STEPS[0]:
            columns = materialize(_extracts(texts, contexts, length))
        else:
            columns = _narrowed(columns, contexts, length)


def _extracts(texts: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """(row_key, data, origin): the bytes that each stretch's windows cover.

    Copies of a text give theirs once: what copies share is settled before.
    """
    wanted = materialize(stretches.groupBy("row_key")
                         .agg(F.collect_list(F.struct("start", "n")).alias("at")))

    def make():
        def cut(row_key, text, at):
            data = text.encode()
            return [(row_key, data[a["start"]:a["start"] + a["n"] - 1 + length], a["start"])
                    for a in at]
        return cut

    return map_rows(texts.select("row_key", "text").join(wanted, "row_key"), make,
                    "row_key bigint, data binary, origin bigint", many=True).distinct()


def _narrowed(extracts: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """As `_extracts`, from extracts that hold the stretches."""
    wanted = stretches.groupBy("row_key").agg(F.collect_list(F.struct("start", "n")).alias("at"))
    start = F.col("one.start") - F.col("origin")
    size = F.col("one.n") - 1 + length
    return (extracts.join(wanted, "row_key").withColumn("one", F.explode("at"))
            .where((start >= 0) & (start + size <= F.octet_length("data")))
            .select("row_key", F.col("data").substr((start + 1).cast("int"), size.cast("int"))
                    .alias("data"), F.col("one.start").alias("origin")).distinct())


def _stretches(length: int, short: int):
    """A function over Arrow batches of (row_key, data, origin) that gives `STRETCHES`."""
    width = length - short + 1  # short strings in a window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Hashes(BLOCK + length)
        schema = pa.schema([("row_key", pa.int64()), ("start", pa.int64()), ("n", pa.int32()),
                            ("key", pa.int64()), ("context", pa.int64())])
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                found = [[np.zeros(0, np.int64)] * 5]
                for row_key, data, origin in zip(*(
                        c.to_pylist() for c in batch.slice(begin, 256).columns)):
                    for at in range(0, len(data) - length + 1, BLOCK):
                        start, n, key, context = hashes.stretches(
                            data[at:at + BLOCK + length - 1], length, short, width)
                        found.append([np.full(len(n), row_key), start + origin + at, n,
                                      key.view(np.int64), context.view(np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*found), schema)],
                    schema=schema)

    return run


class Hashes:
    """Hashes of all substrings of a length, from sums of letter values times powers."""

    def __init__(self, size: int):
        def powers(base: int) -> np.ndarray:
            out = np.full(size, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        self.power, self.inverse = powers(BASE), powers(pow(BASE, -1, MASK + 1))
        self.values = np.random.default_rng(0).integers(0, MASK, 256, np.uint64, endpoint=True)

    def stretches(self, data: bytes, length: int, short: int, width: int) -> tuple:
        """(start, n, key, context) of the windows that share their smallest short string."""
        n = len(data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[np.frombuffer(data, np.uint8)] * self.power[:n], out=sums[1:])
        keys = mixed((sums[short:] - sums[:-short]) * self.inverse[:n - short + 1])
        # the upper half decides, then the place
        least = keys & np.uint64(MASK << 32 & MASK) | np.arange(len(keys), dtype=np.uint64)
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        end = np.append(start[1:], len(place))
        key = keys[place[start]]
        covered = mixed((sums[end + length - 1] - sums[start]) * self.inverse[start])
        shape = ((place[start] - start) * (width + 1) + end - start).astype(np.uint64)
        return start, end - start, key, mixed(covered ^ mixed(shape + np.uint64(1)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads what differs over all 64 bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)
