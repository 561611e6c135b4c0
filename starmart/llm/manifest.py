"""A Merkle tree over a table: one digest for all of it, and a short proof for each row."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.rows import column_ddl
from starmart.sources.tables import materialize

#: Levels of the tree that one task hashes by itself, over fanout ** levels rows.
BLOCK_LEVELS = 12
#: A proof holds what to put before and after a digest at each level, up to the root.
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as '-' if null, else its length in bytes, ':' and itself."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; another one than the table's if it was changed."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(
        F.concat(level["before"], digest, level["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def prove(leaves: DataFrame, part_col: str, key_col: str, fanout: int = 2,
          block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Adds subroot, root and proof to rows that have a digest in `leaf`: (row, subroot, root, proof).

    Each part's leaves are in order of the key, then of their digest; every
    `fanout` consecutive ones are hashed together, and so on until one is
    left, the part's subroot.  The subroots, in order of the part, lead to
    the root in the same way.  A null part or key comes first.  Repeated rows
    each have a leaf.  An empty table has no rows and no root.

    Besides what the tree needs, `leaves` should hold little, since its rows
    are sorted; they come back whole in `row`, whatever their columns' names.
    """
    rows = materialize(leaves.select(
        # as text that sorts alike, so that a null part is joined like others
        F.coalesce(F.concat(F.lit("+"), F.col(part_col).cast("string")), F.lit("")).alias("part"),
        F.col(key_col).alias("key"), F.col("leaf").alias("node"), F.struct("*").alias("row")))
    placed, tops = _climb(rows, fanout, block_levels)
    parts = tops.where("block = 0").select(
        F.lit("").alias("part"), F.col("part").alias("key"), F.col("top").alias("node"),
        F.struct("part").alias("row"))
    to_root = _proofs(*_climb(parts, fanout, block_levels), fanout, block_levels).select(
        "row.part", F.col("top").alias("root"), "proof")
    tops = tops.join(to_root, "part").select(
        "part", "block", F.struct(F.col("top").alias("subroot"), "root").alias("top"),
        F.concat("above", "proof").alias("above"))
    return _proofs(placed, tops, fanout, block_levels).select("row", "top.*", "proof")


def _climb(nodes: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """The nodes (part, key, node, row) in their places, and what each block of them learns.

    A block is a subtree of `levels` levels.  Blocks get the levels above
    from each other: see `_exchange`.
    """
    order = ["part", "key", "node"]
    ordered = materialize(nodes.repartitionByRange(*order).sortWithinPartitions(*order))
    number = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row's
    numbered = ordered.select("part", "node", "row", F.shiftright(number, 33).alias("split"),
                              number.bitwiseAND(F.lit((1 << 33) - 1)).alias("at"))
    in_part = Window.partitionBy("part")
    starts = numbered.groupBy("part", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    starts = starts.select(
        "part", "split", F.sum("n").over(in_part).alias("total"),
        (F.sum("n").over(in_part.orderBy("split")) - F.col("n") - F.col("first")).alias("shift"))
    size = fanout ** levels
    placed = materialize(
        numbered.join(starts, ["part", "split"])
        .withColumn("place", F.col("at") + F.col("shift"))
        .select("part", F.expr(f"place div {size}").alias("block"), "place",
                F.expr(f"(total - 1) div {size}").alias("last"), "node", "row"))
    roots = (placed.select("part", "block", "last", "place", "node").groupBy("part", "block")
             .applyInArrow(_block_root(fanout, levels),
                           "part string, block bigint, last bigint, top string"))
    return placed, _exchange(roots, fanout)


def _exchange(roots: DataFrame, fanout: int) -> DataFrame:
    """(part, block, top, above): each block's proof from its own root to the part's.

    Blocks trade subtree roots round by round, as in a butterfly network.
    In each round, blocks that differ in one digit of their number, to the
    base `fanout`, tell each other the root that they have reached, and each
    hashes the next one.  So after as many rounds as there are digits every
    block knows its whole proof, and nothing is passed down again.  Where
    the last subtree is incomplete, its blocks answer in place of missing ones.
    """
    state = materialize(roots.withColumn("above", F.expr(f"CAST(array() AS {PROOF})")))
    most = state.agg(F.max("last")).first()[0] or 0
    stride = 1
    while stride <= most:
        # `last` counts from 0, so parts with one subtree left have a smaller one
        trading = state.where(F.col("last") >= stride)
        asked = (trading.select("part", "block", "last", F.explode(F.sequence(
                     F.lit(0), F.lit(fanout - 1))).alias("turn"))
                 .withColumn("start", F.expr(
                     f"block - block % {stride * fanout} + turn * {stride}"))
                 .where("start <= last")
                 .withColumn("other", F.expr(
                     f"start + block % {stride} % least({stride}, last - start + 1)")))
        told = trading.select("part", F.col("block").alias("other"), F.col("top").alias("told"))
        runs = (asked.join(told, ["part", "other"]).groupBy("part", "block")
                .agg(F.sort_array(F.collect_list(F.struct("turn", "told"))).alias("run")))

        def joined(condition: str) -> Column:
            return F.expr(f"array_join(transform(filter(run, r -> {condition}), r -> r.told), '')")

        own = f"block div {stride} % {fanout}"
        higher = trading.join(runs, ["part", "block"]).select(
            "part", "block", "last", F.sha2(joined("true"), 256).alias("top"),
            F.concat("above", F.array(F.struct(
                joined(f"r.turn < {own}").alias("before"),
                joined(f"r.turn > {own}").alias("after")))).alias("above"))
        state = materialize(state.where(F.col("last") < stride).unionByName(higher))
        stride *= fanout
    return state.drop("last")


def _proofs(placed: DataFrame, tops: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(row, top, proof) of every node, from its block's proof and the block's own levels."""
    return (placed.groupBy("part", "block").cogroup(tops.groupBy("part", "block"))
            .applyInArrow(_block_proofs(fanout, levels),
                          f"{column_ddl(placed, 'row')}, {column_ddl(tops, 'top')}, proof {PROOF}"))


def _runs(nodes: list[str], fanout: int) -> Iterable[list[str]]:
    return (nodes[i:i + fanout] for i in range(0, len(nodes), fanout))


def _subtree(block: pa.Table, fanout: int, levels: int) -> list[list[str]]:
    """A block's digests level by level, from its sorted nodes up.

    It is as high as all blocks, but ends at one node if it is its part's only one.
    """
    found = [block["node"].to_pylist()]
    while len(found[-1]) > 1 or (block["last"][0].as_py() and len(found) <= levels):
        found.append([sha256("".join(run).encode()).hexdigest()
                      for run in _runs(found[-1], fanout)])
    return found


def _block_root(fanout: int, levels: int) -> Callable[[pa.Table], pa.Table]:
    def root(block: pa.Table) -> pa.Table:
        top = _subtree(block.sort_by("place"), fanout, levels)[-1]
        return (block.slice(0, 1).select(["part", "block", "last"])
                .append_column("top", pa.array(top)))
    return root


def _block_proofs(fanout: int, levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def proofs(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.take(pc.sort_indices(block["place"]))
        *below, _ = _subtree(block, fanout, levels)
        above = top["above"][0].as_py()
        before, after = [], []
        for place in range(len(block)):
            for nodes in below:
                start = place - place % fanout
                before.append("".join(nodes[start:place]))
                after.append("".join(nodes[place + 1:start + fanout]))
                place //= fanout
            before += [level["before"] for level in above]
            after += [level["after"] for level in above]
        height = len(below) + len(above)
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()),
                                            pa.array(after, pa.string())], ["before", "after"])
        ends = pa.array(range(0, height * len(block) + 1, height) if height
                        else [0] * (len(block) + 1), pa.int32())
        return pa.table({"row": block["row"], "top": top["top"].take(pa.array([0] * len(block))),
                         "proof": pa.ListArray.from_arrays(ends, steps)})
    return proofs
