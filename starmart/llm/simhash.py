"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import id_and_text, map_rows
from starmart.operators.components import connected_components
from starmart.sources.tables import materialize

SEED = 42
BITS = 64
#: Shingles hashed at once, so a very long text needs no more memory.
SHINGLES_AT_ONCE = 65_536
#: Fingerprints of a larger group are compared in blocks of this size.
BLOCK = 2_048
#: Most differing bits probed in one partition.
MOST_PROBED = 2


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The SimHash of every row's whole text: (doc_id, fingerprint).

    A-Z count as lower case, and ASCII white space separates words.  A text
    with fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def make():
        return lambda doc_id, text: (doc_id, simhash(text, shingle_words))

    return map_rows(texts, make, f"doc_id {id_type}, fingerprint bigint")


def simhash(text: str, shingle_words: int) -> int:
    """A bit is set if it is set in over half the shingles' hashes; as a signed integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = words[at:min(at + SHINGLES_AT_ONCE, n) + size - 1]
        hashes = np.fromiter(map(digest, map(b" ".join, zip(*(part[i:] for i in range(size))))),
                             np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def near_duplicates(prints: DataFrame, max_distance: int) -> DataFrame:
    """Adds component_id, the smallest doc_id reachable, to (doc_id, fingerprint).

    Fingerprints that differ in at most `max_distance` bits are linked, and
    links chain.  Equal fingerprints are one node of the graph, however many
    rows have them.  Rows without an id stay; their component is the smallest
    id among the others in it, or null.
    """
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    links = linked(nodes.select("fingerprint"), max_distance)
    members = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(members, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = grouped.select("fingerprint", "component").join(smallest, "component")
    return (prints.join(labels.select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def linked(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within `max_distance` bits.

    The bits are split into partitions with a threshold each, so that two
    such fingerprints come within the threshold in one of them.  They meet
    under a shared key there, and all that meet are compared in full.  A key
    with many fingerprints is split in the same way by the bits that it leaves
    open.  Only where these agree as well are fingerprints dealt out in pairs
    of blocks.  Of the links among those that meet, as many are returned as
    connect them.
    """
    statistics = bit_statistics(nodes)
    plan = plan_partitions(*statistics, max_distance)
    further = {mask: plan_partitions(*statistics, max_distance, mask) for mask, _ in plan}
    none = F.lit(0).cast("long")
    shared = materialize(_shared_keys(
        nodes.select(none.alias("key"), none.alias("fixed"), "fingerprint"), {0: plan}))
    split = _shared_keys(shared.where(F.col("n") > BLOCK).drop("n"), further)
    met = (shared.where(F.col("n") <= BLOCK).unionByName(split)
           .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
           .withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
           .withColumn("other", F.explode(F.sequence(none, F.col("blocks") - 1)))
           .groupBy("key", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"))
           .agg(F.collect_list("fingerprint").alias("fingerprints"))
           .where(F.size("fingerprints") > 1).select("fingerprints"))
    return map_rows(met, lambda: partial(spanning_links, max_distance=max_distance),
                    "a bigint, b bigint", many=True).distinct()


def _shared_keys(rows: DataFrame, plans: dict[int, list[tuple[int, int]]]) -> DataFrame:
    """Files (key, fixed, fingerprint) under further keys; n is how many share the new key.

    `fixed` has the bits that a key is made of, and `plans` the partitions of
    the others.  Keys with one fingerprint are left out.  The counts are stored
    before the join, which lets Spark split the rows of a key that has very many.
    """
    keys = (rows.mapInArrow(_probes(plans),
                            "above bigint, fixed bigint, probe bigint, fingerprint bigint")
            .select(F.xxhash64("above", "fixed", "probe").alias("key"), "fixed", "fingerprint"))
    counts = materialize(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    return keys.join(counts, "key")


def spanning_links(fingerprints: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Links from one fingerprint of each connected set to the others."""
    rest = np.unique(np.array(fingerprints, np.int64)).view(np.uint64)
    links = []
    while len(rest) > 1:
        first, rest, reached = rest[0], rest[1:], [rest[0]]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= max_distance
            if near.any():
                new = rest[near]
                rest = rest[~near]
                reached.extend(new)
                links += [(int(first.view(np.int64)), int(x)) for x in new.view(np.int64)]
    return links


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and the mean product of each two bits, taken as +1 and -1."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            for at in range(0, batch.num_rows, SHINGLES_AT_ONCE):
                values = batch.column(0).slice(at, SHINGLES_AT_ONCE).to_numpy().astype("<i8")
                signs = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1,
                                      bitorder="little").astype(np.float32) * 2 - 1
                total += signs.T @ signs
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS, dtype=np.int32),
                                          "total": total.ravel().astype(np.int64)})

    sums = (nodes.mapInArrow(products, "cell int, total bigint")
            .groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toPandas())
    matrix = sums["total"].to_numpy(float).reshape(-1, BITS) if len(sums) else np.zeros((BITS, BITS))
    n = int(matrix[0, 0])
    return n, matrix / max(n, 1)


def plan_partitions(n: int, products: np.ndarray, max_distance: int,
                    fixed: int = 0) -> list[tuple[int, int]]:
    """Partitions of the bits, as (mask, threshold), that should give the fewest candidates.

    Bits set in `fixed` are left out.

    By the general pigeonhole principle no pair is missed if the thresholds
    sum to `max_distance` less the number of partitions, plus one; -1 leaves
    a partition out.  Bits that go together share a partition.  For each
    number of partitions, dynamic programming deals out the thresholds by the
    estimated numbers of probes and candidate pairs.
    """
    free = [b for b in range(BITS) if not fixed >> b & 1]
    best = (math.inf, [])
    for parts in range(max(1, math.ceil((max_distance + 1) / (MOST_PROBED + 1))),
                       max_distance + 2):
        groups = correlated_groups(products, free, parts)
        spent = {0: (0.0, [])}  # by the sum of (threshold + 1) so far
        for bits in groups:
            options = {}
            for total, (cost, chosen) in spent.items():
                for threshold in range(-1, min(MOST_PROBED, max_distance - total) + 1):
                    more = cost + estimated_cost(n, products, bits, threshold)
                    key = total + threshold + 1
                    if more < options.get(key, (math.inf,))[0]:
                        options[key] = (more, [*chosen, threshold])
            spent = options
        cost, thresholds = spent.get(max_distance + 1, (math.inf, []))
        if cost < best[0]:
            best = (cost, [(sum(1 << b for b in bits), t)
                           for bits, t in zip(groups, thresholds) if t >= 0])
    return best[1]


def correlated_groups(products: np.ndarray, free: list[int], parts: int) -> list[list[int]]:
    """The free bits in groups of about equal size; each takes the bits most correlated with it."""
    strength = np.abs(products) - np.diag(np.diag(products))
    left, groups = list(free), []
    for part in range(parts, 0, -1):
        group = [max(left, key=lambda b: strength[b, left].sum())]
        left.remove(group[0])
        while len(group) < (len(left) + len(group)) // part:
            closest = max(left, key=lambda b: strength[b, group].sum())
            group.append(closest)
            left.remove(closest)
        groups.append(sorted(group))
    return groups


def estimated_cost(n: int, products: np.ndarray, bits: list[int], threshold: int) -> float:
    """Probes sent and pairs met if a partition of these bits gets this threshold.

    Over all pairs, two bits' products have the squared mean product as their
    own mean, which gives the variance of the distance within the partition.
    A beta-binomial distribution with that variance gives the share of pairs
    within the threshold.
    """
    if threshold < 0:
        return 0.0
    size = len(bits)
    probes = n * sum(math.comb(size // 2, t) for t in range(threshold + 1))
    spread = (products[np.ix_(bits, bits)] ** 2).sum() / size  # 1 for independent bits
    excess = min(max((spread - 1) / max(size - 1, 1), 1e-6), 0.99)
    a = 0.5 * (1 / excess - 1)
    log_beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    share = sum(math.comb(size, d) * math.exp(log_beta(d + a, size - d + a) - log_beta(a, a))
                for d in range(threshold + 1))
    return probes + share * n * n / 2


def _probes(plans: dict[int, list[tuple[int, int]]]):
    """A function over Arrow batches that files fingerprints under each partition's keys.

    A fingerprint goes under its bits there, with up to `threshold` zeros
    set.  Two that differ in so many bits meet where all those bits are set.
    """
    probes = [(fixed, mask, sum(1 << b for b in flips))
              for fixed, plan in plans.items() for mask, threshold in plan
              for t in range(threshold + 1)
              for flips in combinations([b for b in range(BITS) if mask >> b & 1], t)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above, before, values = (c.to_numpy().view(np.uint64) for c in batch.columns)
            for fixed, mask, flips in probes:
                able = (before == np.uint64(fixed)) & (values & np.uint64(flips) == 0)
                found = values[able]
                columns = {"above": above[able],
                           "fixed": np.full(len(found), fixed | mask, np.uint64),
                           "probe": found & np.uint64(mask) | np.uint64(flips),
                           "fingerprint": found}
                yield pa.RecordBatch.from_pydict({c: v.view(np.int64) for c, v in columns.items()})

    return run


def keep_one_of_each(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """The rows of `docs` (doc_id, text, ...) without near duplicates.

    Of each component one row stays: that with the smallest doc_id, and of
    several such rows the first.  Rows without an id come last.  Ids may be
    repeated or missing, so rows are told apart by a key of their own.  Other
    columns are kept as they are, whatever their names.
    """
    keyed = materialize(docs.select(F.struct("*").alias("row"),
                                    F.monotonically_increasing_id().alias("row_key")))
    ranked = keyed.select(F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id",
                                   "row_key").alias("rank"), "row.text")
    prints = materialize(fingerprints(ranked, shingle_words, id_col="rank"))
    extra = (near_duplicates(prints, max_distance).where("doc_id != component_id")
             .select("doc_id.row_key"))
    return (keyed.join(extra, "row_key", "left_anti")
            .select(*(F.col("row")[c].alias(c) for c in docs.columns)))
