"""Byte-pair encoding of whole texts, long ones in overlapping chunks, and decoding."""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import id_and_text, map_rows, text_key
from starmart.llm.vocabulary import SPLIT_PATTERN, load_ranks

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
#: A token this close to a chunk's end may look different with more text behind it.
LOOKAHEAD = 3


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every row's whole text: (doc_id, ids).

    `ids` holds little-endian unsigned 32-bit integers.  A text longer than
    `chunk_chars` is cut into overlapping chunks, which are split into
    pre-tokens in parallel.  Two neighbours are stitched at the first
    boundary both find in their overlap, since from there on they agree, and
    the pieces between the stitches are encoded in parallel.  A text with an
    overlap that has no common boundary (one endless word) is encoded whole.

    Null and empty texts give empty ids.  Repeated rows and rows without an
    id each give a row; copies of a long text are encoded once.
    """
    texts = id_and_text(docs, id_col, text_col)
    is_long = F.length("text") > chunk_chars
    whole = _encode_whole(texts.where(~is_long), "doc_id", ranks_path)
    long = texts.where(is_long).withColumn("key", text_key(F.col("text")))
    distinct = long.groupBy("key").agg(F.first("text").alias("text"))
    pieces = _stitched(distinct, chunk_chars, overlap_chars)
    in_pieces = (_encode_whole(pieces.where("in_step").select(F.struct("key", "chunk").alias("at"),
                                                              "piece"), "at", ranks_path,
                               "struct<key: binary, chunk: bigint>")
                 .groupBy("at.key")
                 .agg(F.array_sort(F.collect_list(F.struct("at.chunk", F.hex("ids").alias("ids"))))
                      .alias("parts"))
                 .select("key", F.unhex(F.array_join(F.col("parts.ids"), "")).alias("ids")))
    out_of_step = pieces.where(~F.col("in_step")).select("key").distinct()
    endless = _encode_whole(distinct.join(out_of_step, "key", "left_semi"), "key", ranks_path,
                            "binary")
    return whole.unionByName(long.select("doc_id", "key")
                             .join(in_pieces.unionByName(endless), "key")
                             .select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes of every row's tokens, put together: adds `decoded` to (doc_id, ids)."""
    def make():
        decode_bytes = load_ranks(ranks_path).decode_bytes
        return lambda doc_id, ids: (
            doc_id, ids, decode_bytes(np.frombuffer(ids, "<u4").tolist()))

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return map_rows(encoded.select("doc_id", "ids"), make,
                    f"doc_id {id_type}, ids binary, decoded binary")


def _encode_whole(texts: DataFrame, key: str, ranks_path: str,
                  key_type: str | None = None) -> DataFrame:
    """(key, ids) of two columns, a key and a text."""
    def make():
        encode_text = load_ranks(ranks_path).encode_to_numpy
        return lambda k, text: (k, encode_text(text, disallowed_special=())
                                .astype("<u4").tobytes())

    key_type = key_type or texts.schema[key].dataType.simpleString()
    return map_rows(texts, make, f"{key} {key_type}, ids binary")


def _stitched(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """(key, chunk, piece, in_step) of (key, text): the pieces that overlapping chunks agree on."""
    chunks = (texts
              .withColumn("chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"),
                  F.expr(f"(length(text) - 1) div {chunk_chars}"))))
              .select("key", "chunk",
                      F.col("text").substr((F.col("chunk") * chunk_chars + 1).cast("int"),
                                           F.lit(chunk_chars + overlap_chars)).alias("part")))

    def make():
        tokens = regex.compile(SPLIT_PATTERN)

        def boundaries(key, chunk, part):
            ends = [m.end() for m in tokens.finditer(part)
                    if m.end() <= len(part) - LOOKAHEAD and not part[m.end() - 1].isspace()]
            return (key, chunk, part, [e for e in ends if e < overlap_chars],
                    [e - chunk_chars for e in ends if e >= chunk_chars])
        return boundaries

    found = map_rows(chunks, make, "key binary, chunk bigint, part string, "
                                   "head array<int>, tail array<int>")
    in_order = Window.partitionBy("key").orderBy("chunk")
    seam = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    cut = (found.withColumn("cut", F.when(F.col("chunk") == 0, 0).otherwise(seam))
           .withColumn("last", F.lead("chunk").over(in_order).isNull())
           .withColumn("next_cut", F.lead("cut").over(in_order))
           .withColumn("in_step", F.min(F.col("cut").isNotNull())
                       .over(Window.partitionBy("key"))))
    length = F.when(F.col("last"), F.length("part")).otherwise(
        F.col("next_cut") + chunk_chars) - F.col("cut")
    return cut.select("key", "chunk", "in_step",
                      F.col("part").substr(F.col("cut") + 1, length).alias("piece"))
