"""Finding texts that are equal, by exchanging compressed fingerprints instead of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

#: Rows whose fingerprints are sorted and sent together.
CHUNK_ROWS = 1 << 16
#: Fingerprints that one owner compares, about.
OWNER_FINGERPRINTS = 1 << 21
#: Bits of a fingerprint beyond those that number the rows: with 8, one row in 256 is suspected wrongly.
SPARE_BITS = 8
#: Hashes of suspects that are broadcast, at 8 bytes each; more are joined by a shuffle.
BROADCAST_HASHES = 1 << 20

MESSAGES = "owner bigint, chunk bigint, n bigint, low_bits bigint, coded binary"
REPLIES = "owner bigint, chunk bigint, shared binary"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case, and all other letters as they are."""
    # `lower` is much faster, and does the same to a text of ASCII characters only
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                chunk_rows: int = CHUNK_ROWS, owner_fingerprints: int = OWNER_FINGERPRINTS,
                spare_bits: int = SPARE_BITS) -> DataFrame:
    """Each row's group of equal texts: (doc_id, keep_id, group_size, kept, digest).

    Texts are equal if they are the same but for the case of A-Z.  Of each
    group one row stays, one with the largest id.  A null text is empty, and
    a row without an id stays only if no copy has one.  `digest` is the
    SHA-256 of the lower-cased text.  An empty table gives no rows.

    Every chunk of rows sends its sorted fingerprints, compressed, to the
    owners of their ranges.  An owner answers with a bit for each: whether
    another chunk has it too.  Rows with such a bit, or with a copy in their
    own chunk, are suspects.  Their texts are compared as bytes, by grouping
    them; each task sends a text once, however many copies it has.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("text")
                        ).withColumn("hash", F.xxhash64("text"))
    marked = materialize(_suspects(
        texts.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("digest")),
        chunk_rows, owner_fingerprints, spare_bits))
    suspects = marked.where("suspect").drop("suspect")

    hashes = materialize(suspects.select("hash").distinct())
    if hashes.count() <= BROADCAST_HASHES:
        hashes = F.broadcast(hashes)
    groups = (texts.join(hashes, "hash", "left_semi").groupBy("text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .withColumn("digest", F.unhex(F.sha2("text", 256))).drop("text"))
    # the one row that stays, where an id is repeated
    rows = suspects.groupBy("digest", F.col("doc_id").alias("id")).agg(F.max("row").alias("keep_row"))
    groups = materialize(groups.join(rows, "digest").where(F.col("id").eqNullSafe(F.col("keep_id")))
                         .drop("id"))
    alone = marked.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    return alone.unionByName(suspects.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        "digest"))


def _suspects(hashed: DataFrame, chunk_rows: int, owner_fingerprints: int,
              spare_bits: int) -> DataFrame:
    """(doc_id, hash, digest, row, suspect) of (doc_id, hash, digest); `row` numbers the rows.

    Fingerprints are the first bits of the hashes, as many as the number of
    rows calls for, so that a compressed one takes about two bytes.
    """
    id_type = hashed.schema["doc_id"].dataType.simpleString()
    row = f"doc_id: {id_type}, hash: bigint, digest: binary"
    chunks = materialize(hashed.mapInArrow(_into_chunks(chunk_rows),
                                           f"chunk bigint, rows array<struct<{row}>>"))
    total = chunks.agg(F.sum(F.size("rows"))).first()[0] or 0
    bits = min(64, total.bit_length() + spare_bits)
    owners = max(1, -(-total // owner_fingerprints))
    replies = (chunks.mapInArrow(_send(bits, owners), MESSAGES)
               .groupBy("owner").applyInArrow(_answer, REPLIES)
               .groupBy("chunk")
               .agg(F.sort_array(F.collect_list(F.struct("owner", "shared"))).alias("replies")))
    return chunks.join(replies, "chunk").mapInArrow(
        _mark(bits, owners), f"{row}, row: bigint, suspect: boolean")


def _into_chunks(chunk_rows: int) -> Callable:
    """Gathers a task's rows into chunks, each one row that holds them sorted by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 20
        waiting: list[pa.RecordBatch] = []

        def chunk(number: int) -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            order = np.argsort(_unsigned(rows["hash"]), kind="stable")
            rows = rows.take(pa.array(order)).to_struct_array().combine_chunks()
            return pa.RecordBatch.from_arrays(
                [pa.array([first + number], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)],
                ["chunk", "rows"])

        number = 0
        for batch in batches:
            while batch.num_rows:
                room = chunk_rows - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if waiting[-1].num_rows == room:
                    yield chunk(number)
                    number, waiting = number + 1, []
        if waiting:
            yield chunk(number)
    return run


def _unsigned(hashes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return hashes.to_numpy().view(np.uint64)


def _ranges(prints: np.ndarray, bits: int, owners: int) -> Iterator[tuple[int, int, slice]]:
    """Each owner of some of the sorted fingerprints: its number, its first one, where they lie."""
    firsts = [-(-(owner << bits) // owners) for owner in range(owners)]
    places = [*np.searchsorted(prints, np.array(firsts, np.uint64)), len(prints)]
    for owner, (first, start, end) in enumerate(zip(firsts, places, places[1:])):
        if start < end:
            yield owner, first, slice(start, end)


def _chunks_of(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray]]:
    for i in range(batch.num_rows):
        yield batch["chunk"][i].as_py(), batch["rows"][i].values


def _send(bits: int, owners: int) -> Callable:
    """One message from each chunk to each owner of some of its fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in _chunks_of(batch):
                prints = np.unique(_unsigned(rows.flatten()[1]) >> np.uint64(64 - bits))
                sent = []
                for owner, first, place in _ranges(prints, bits, owners):
                    own = prints[place] - np.uint64(first)
                    low_bits = max(0, ((1 << bits) // owners // len(own)).bit_length() - 1)
                    sent.append({"owner": owner, "chunk": chunk, "n": len(own),
                                 "low_bits": low_bits, "coded": golomb_encode(own, low_bits)})
                yield pa.RecordBatch.from_pylist(sent)
    return run


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's replies: for each fingerprint of each message, whether another one has it."""
    rows = messages.to_pylist()
    prints = [golomb_decode(m["coded"], m["n"], m["low_bits"]) for m in rows]
    values, counts = np.unique(np.concatenate(prints), return_counts=True)
    shared = values[counts > 1]
    return pa.Table.from_pylist([
        {"owner": m["owner"], "chunk": m["chunk"],
         "shared": np.packbits(np.isin(p, shared)).tobytes()} for m, p in zip(rows, prints)])


def _mark(bits: int, owners: int) -> Callable:
    """The rows of each chunk, marked by the replies to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (chunk, rows) in enumerate(_chunks_of(batch)):
                prints, at, copies = np.unique(
                    _unsigned(rows.flatten()[1]) >> np.uint64(64 - bits),
                    return_inverse=True, return_counts=True)
                shared = copies > 1
                replies = {r["owner"]: r["shared"] for r in batch["replies"][i].as_py()}
                for owner, _, place in _ranges(prints, bits, owners):
                    answer = np.frombuffer(replies[owner], np.uint8)
                    shared[place] |= np.unpackbits(answer, count=place.stop - place.start) == 1
                yield pa.RecordBatch.from_arrays(
                    [*rows.flatten(), pa.array((chunk << 20) + np.arange(len(rows))),
                     pa.array(shared[at])], ["doc_id", "hash", "digest", "row", "suspect"])
    return run


def golomb_encode(values: np.ndarray, low_bits: int) -> bytes:
    """Rising unsigned numbers as a Golomb code of their gaps, with 2**low_bits as its parameter.

    The gaps' low bits come first, then the rest of each in unary: so many
    ones and a zero.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    places = np.arange(low_bits, dtype=np.uint64)
    low = (gaps[:, None] >> places & np.uint64(1)).astype(np.uint8)
    ends = np.cumsum((gaps >> np.uint64(low_bits)) + np.uint64(1)).astype(np.int64)
    unary = np.ones(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 0
    return np.packbits(low).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(coded: bytes, n: int, low_bits: int) -> np.ndarray:
    """The `n` numbers that `golomb_encode` was given."""
    data = np.frombuffer(coded, np.uint8)
    size = -(-n * low_bits // 8)
    low = np.unpackbits(data[:size], count=n * low_bits).reshape(n, low_bits).astype(np.uint64)
    places = np.arange(low_bits, dtype=np.uint64)
    ends = np.flatnonzero(np.unpackbits(data[size:]) == 0)[:n]
    high = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    gaps = (high << np.uint64(low_bits)) + (low << places).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)
