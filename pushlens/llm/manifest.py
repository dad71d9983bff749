"""A Merkle manifest: one root digest for a table, and a proof for each row that leads to it.

Rows are leaves of one tree per group (such as a language), in the order of their ids; the groups'
roots are the leaves of a top tree. Neighbouring nodes are hashed together, `fanout` at a time, until
one is left; the last run of a level may be shorter, down to a single node, which is hashed alone.

The leaves of a tree lie in blocks, one block to a task. Each block hashes its own subtree. Then blocks
exchange in a butterfly: in round r, the blocks whose numbers differ only in digit r (to the base
`fanout`) swap the roots they hold, and each hashes the ancestor for itself. All blocks thus arrive at
the root together, each with the siblings above it, and no proof has to be handed down again. Blocks
missing from the last, incomplete run are stood in for by empty ones.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushlens.llm.storage import stored

#: A block holds at most this many leaves: what one task hashes at a time.
BLOCK_LEAVES = 1024
#: The siblings before and after a node in its run, as hexadecimal text; one step leads one level up.
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PROOF = "array<struct<before: string, after: string>>"
_ROW_BITS = 33  # monotonically_increasing_id() keeps the row's number within its partition in these bits


def digest(*values: Column) -> Column:
    """SHA-256 of the values' text: '-' for null, else the UTF-8 byte count, ':' and the value."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; another root than the manifest's tells of a changed row."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def levels_above(nodes: np.ndarray, fanout: int) -> np.ndarray:
    """How many levels lie above so many nodes until one is left."""
    levels, reach = np.zeros(len(nodes), np.int64), np.ones(len(nodes), np.int64)
    while (short := reach < nodes).any():
        levels[short] += 1
        reach[short] *= fanout
    return levels


def aligned(leaves: int, fanout: int) -> int:
    """The largest power of the fanout up to so many leaves."""
    power = 1
    while power * fanout <= leaves:
        power *= fanout
    return power


def subtree(leaves: list[str], levels: int, fanout: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The node `levels` above the leaves; per level, what lies before and after each node in its run."""
    steps, nodes = [], leaves
    for _ in range(levels):
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        steps.append(([("".join(run[:i])) for run in runs for i in range(len(run))],
                      [("".join(run[i + 1 :])) for run in runs for i in range(len(run))]))
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], steps


def local_levels(size: int, block_leaves: int, fanout: int) -> int:
    """The levels inside one block of a tree of so many leaves."""
    return int(levels_above(np.array([min(size, block_leaves)]), fanout)[0])


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add `place`, each row's number in its tree from 0, and `size`, the tree's rows.

    Rows are sorted over all partitions and stored; a tree's places then follow from how many of its rows each
    partition holds, so that no tree is numbered in one task.
    """
    at = F.monotonically_increasing_id()
    ordered = stored(rows.sort(tree, *[F.col(c).asc_nulls_first() for c in order]).withColumn("_at", at), "ordered")
    part = F.shiftright("_at", _ROW_BITS).alias("_part")
    slices = ordered.groupBy(tree, part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns({"size": F.sum("_rows").over(whole),
                                 "_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0))})
    joined = ordered.withColumn("_part", part).join(slices, [tree, "_part"])
    return joined.withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop(
        "_at", "_part", "_first", "_rows", "_before")


def block_nodes(leaves: DataFrame, block_leaves: int, fanout: int) -> DataFrame:
    """One row per block: `tree`, `block`, the tree's `blocks`, and the `node` over the block's leaves."""

    def hashed(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        node, _ = subtree(block["leaf"].to_pylist(), local_levels(size, block_leaves, fanout), fanout)
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1],
                         "blocks": pa.array([-(-size // block_leaves)]), "node": [node]})

    return leaves.select("tree", "block", "size", "place", "leaf").groupBy("tree", "block").applyInArrow(
        hashed, "tree string, block long, blocks long, node string")


def exchanged(blocks: DataFrame, fanout: int) -> DataFrame:
    """The butterfly: every block ends with its tree's root as `node`, and with the `proof` above its own node."""
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    rounds = int(levels_above(np.array([most]), fanout)[0])
    full = F.lit(1)  # the first power of the fanout that holds all blocks of the tree
    for r in range(rounds):
        full = F.when(F.col("blocks") > fanout**r, fanout ** (r + 1)).otherwise(full)
    # Block i also stands for the empty blocks i + blocks, i + 2 * blocks and so on.
    held = blocks.withColumns({"_full": full.cast("long"), "_real": F.col("block")}).withColumn(
        "block", F.explode(F.sequence("block", F.col("_full") - 1, F.col("blocks"))))
    held = held.withColumns({"node": F.when(F.col("block") == F.col("_real"), F.col("node")),
                             "proof": F.array().cast(PROOF)})
    for r in range(rounds):
        stride = fanout**r
        swaps = F.col("_full") > stride
        digit = F.when(swaps, F.floor(F.col("block") / stride) % fanout).otherwise(0)
        group = Window.partitionBy("tree", "_group").orderBy("_digit")
        before = F.array_join(F.collect_list("node").over(group.rowsBetween(Window.unboundedPreceding, -1)), "")
        after = F.array_join(F.collect_list("node").over(group.rowsBetween(1, Window.unboundedFollowing)), "")
        held = held.withColumn("_digit", digit).withColumn("_group", F.col("block") - F.col("_digit") * stride)
        held = held.withColumns({"_before": before, "_after": after})
        run = F.concat("_before", F.coalesce("node", F.lit("")), "_after")
        step = F.struct(F.col("_before").alias("before"), F.col("_after").alias("after"))
        held = held.withColumns({
            "node": F.when(~swaps, F.col("node")).when(run != "", F.sha2(run, 256)),
            "proof": F.when(swaps, F.concat("proof", F.array(step))).otherwise(F.col("proof"))})
    return held.where(F.col("block") == F.col("_real")).select("tree", "block", "node", "proof")


def with_proofs(leaves: DataFrame, above: DataFrame, payload: list[str], block_leaves: int, fanout: int) -> DataFrame:
    """`payload`, `leaf`, `subroot`, `root` and the whole `proof` of every leaf, a block at a time."""

    def proven(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        n, levels = len(block), local_levels(block["size"][0].as_py(), block_leaves, fanout)
        _, local = subtree(block["leaf"].to_pylist(), levels, fanout)
        top = upper["proof"][0].as_py()
        depth, at = levels + len(top), np.arange(n)
        sides = []
        for side, name in enumerate(("before", "after")):
            known = [pa.array(step[side], pa.string()).take(pa.array(at // fanout**level)) for level, step in enumerate(local)]
            known += [pa.array([step[name]], pa.string()).take(pa.array(np.zeros(n, np.int64))) for step in top]
            by_level = pa.concat_arrays(known) if known else pa.array([], pa.string())
            sides.append(by_level.take(pa.array((np.arange(depth)[None, :] * n + at[:, None]).ravel())))
        steps = pa.StructArray.from_arrays(sides, fields=list(STEP))
        proofs = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * depth, pa.int32()), steps)
        same = pa.array(np.zeros(n, np.int64))
        return pa.table({**{c: block[c] for c in [*payload, "leaf"]}, "subroot": upper["subroot"].take(same),
                         "root": upper["root"].take(same), "proof": proofs})

    types = dict(leaves.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in [*payload, "leaf"]), "subroot string, root string", f"proof {PROOF}"])
    return leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(proven, schema)


def manifest(rows: DataFrame, group: str, order: list[str], leaf: Column, payload: dict[str, Column],
             fanout: int = 2, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """`payload`, `leaf`, `subroot`, `root` and `proof` of every row.

    Trees follow the rows' `group` (null first, then by UTF-8 bytes), leaves follow `order` (nulls first) and then
    their digest, so that rows equal in all columns are interchangeable and repeated rows stay repeated. Null and
    empty values have digests of their own. An empty table has no rows and no root. Other columns of `rows` are not
    read, whatever their names. Texts are hashed where they are read; only digests move between tasks.
    """
    if fanout < 2:
        raise ValueError("a node needs at least two children")
    block_leaves = aligned(block_leaves, fanout)
    block = F.floor(F.col("place") / block_leaves)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keys = {f"_order{i}": F.col(c) for i, c in enumerate(order)}
    narrow = rows.select(*[c.alias(name) for name, c in payload.items()], *[c.alias(name) for name, c in keys.items()],
                         tree.alias("tree"), leaf.alias("leaf"))
    leaves = placed(narrow, "tree", [*keys, "leaf"]).withColumn("block", block)
    within = stored(exchanged(block_nodes(leaves, block_leaves, fanout), fanout), "subroots")

    trees = within.where(F.col("block") == 0).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("node").alias("leaf"))
    trees = placed(trees, "tree", ["name"]).withColumn("block", block)
    top = exchanged(block_nodes(trees, block_leaves, fanout), fanout)
    top = top.withColumns({"subroot": F.lit(None).cast("string"), "root": F.col("node")})
    top = with_proofs(trees, top, ["name"], block_leaves, fanout).select(
        F.col("name").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("_top"))
    above = within.join(top, "tree").select("tree", "block", "subroot", "root", F.concat("proof", "_top").alias("proof"))
    return with_proofs(leaves, above, list(payload), block_leaves, fanout)
