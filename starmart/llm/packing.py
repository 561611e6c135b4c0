"""Packing tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import id_and_text, map_rows
from starmart.llm.vocabulary import load_byte_level
from starmart.sources.tables import materialize

#: Pieces packed together. A group wastes less than one sequence in about 20,000.
GROUP_PIECES = 50_000
#: The local search ends after so many bins in a row that it could not empty.
PATIENCE = 10


def cut(docs: DataFrame, tokenizer_path: str, capacity: int, separator: int = 0,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every row's whole text: (doc_id, piece, start, length, ids).

    `ids` are the piece's token ids, four bytes each, lowest first.  A text's
    ids are followed by the id `separator`.  Only what is longer than
    `capacity` is cut, into pieces of that length; the first takes what is
    left over.  Null and empty texts give a piece with just the separator.
    """
    def make():
        encode = load_byte_level(tokenizer_path).encode_to_numpy

        def pieces(doc_id, text):
            ids = np.append(encode(text, allowed_special="all"), separator).astype("<u4")
            first = (len(ids) - 1) % capacity + 1
            edges = [0, *range(first, len(ids) + 1, capacity)]
            return [(doc_id, i, a, b - a, ids[a:b].tobytes())
                    for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        return pieces

    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts, make, f"doc_id {id_type}, piece int, start bigint, length bigint, "
                                 "ids binary", many=True)


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` of 1 to `capacity`.

    Pieces are dealt into groups of about `group_pieces`, whatever they hold,
    and each group is packed by itself: best fit first, then local search.
    So memory stays bounded, and no group depends on another.  Only lengths
    are gathered; the other columns, such as token ids, are joined to the
    places found, whatever their names.  Rows are packed one by one, repeated
    ones too.  An empty table gives no rows.
    """
    stored = materialize(pieces.select(F.struct("*").alias("row"), "length",
                                       F.monotonically_increasing_id().alias("row_id")))
    groups = max(1, -(-stored.count() // group_pieces))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row_id", ignore_index=True)
        number = int(group["group"][0])
        bins = pack_lengths(group["length"].tolist(), capacity)
        order = np.concatenate([np.array(b) for b in bins])
        sizes = np.array([len(b) for b in bins])
        out = group.loc[order, ["row_id", "length"]]
        ends = out["length"].cumsum()
        starts = ends - out["length"]
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        out["sequence_id"] = (number << 32) + np.repeat(np.arange(len(bins)), sizes)
        out["offset"] = starts.to_numpy() - starts.to_numpy()[first]
        return out[["row_id", "sequence_id", "offset"]]

    places = (stored.select("row_id", "length",
                            F.pmod(F.xxhash64("row_id"), F.lit(groups)).alias("group"))
              .groupBy("group")
              .applyInPandas(pack_group, "row_id bigint, sequence_id bigint, offset bigint"))
    return stored.join(places, "row_id").select(
        *(F.col("row")[c].alias(c) for c in pieces.columns), "sequence_id", "offset")


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of indexes whose lengths sum to at most `capacity`."""
    bins: list[list[int]] = []
    free: list[int] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit f is set if a bin has f free
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            b, room = len(bins), capacity
            bins.append([])
            free.append(capacity)
        bins[b].append(i)
        free[b] = room - lengths[i]
        if free[b]:
            with_room.setdefault(free[b], []).append(b)
            rooms |= 1 << free[b]
    return empty_bins(bins, free, lengths, capacity)


def empty_bins(bins: list[list[int]], free: list[int], lengths: list[int],
               capacity: int) -> list[list[int]]:
    """Swap-based local search: empties underfull bins into fuller ones.

    The emptiest bin gives to the fullest ones.  It moves a document, or
    exchanges one or two of its documents for a shorter one, whichever fills
    the other bin most.  Each step moves tokens from an emptier to a fuller
    bin, so the sum of squared fills grows and the search ends.  It also ends
    when there are as few bins as the tokens need, or when `PATIENCE` bins in
    a row could not be emptied.
    """
    fewest = -(-sum(lengths) // capacity)
    left = sorted((b for b in range(len(bins)) if free[b]), key=lambda b: free[b])
    n_bins, failed = len(bins), 0
    while n_bins > fewest and len(left) > 1 and failed < PATIENCE:
        giver = left.pop()
        tried: set[tuple] = set()
        for taker in left:
            alike = (free[taker], *sorted(lengths[i] for i in bins[taker]))
            while alike not in tried and free[taker] and bins[giver]:
                step = best_exchange(bins[giver], bins[taker], free[taker], lengths)
                if not step:
                    tried.add(alike)
                    break
                given, back = step
                change = sum(lengths[i] for i in given) - sum(lengths[i] for i in back)
                bins[giver] = [i for i in bins[giver] if i not in given] + back
                bins[taker] = [i for i in bins[taker] if i not in back] + given
                free[giver] += change
                free[taker] -= change
                tried.clear()
            if not bins[giver]:
                break
        failed = failed + 1 if bins[giver] else 0
        n_bins -= not bins[giver]
        left = [b for b in left if free[b]]
    return [b for b in bins if b]


def best_exchange(giver: list[int], taker: list[int], room: int,
                  lengths: list[int]) -> tuple[list[int], list[int]] | None:
    """The documents to give and to take back that fill most of `room`, if any do."""
    best, found = 0, None
    by_length = {lengths[i]: i for i in giver}
    singles = sorted(by_length)
    for back in (None, *{lengths[i]: i for i in taker}.values()):
        limit = room + (lengths[back] if back is not None else 0)
        returned = [] if back is None else [back]
        for n, a in enumerate(singles):
            if a > limit:
                break
            gain = a - limit + room
            if gain > best:
                best, found = gain, ([by_length[a]], returned)
            if back is not None:
                for b in singles[n + 1:]:
                    if a + b > limit:
                        break
                    if a + b - limit + room > best:
                        best, found = a + b - limit + room, ([by_length[a], by_length[b]], returned)
        if best == room:
            break
    return found
