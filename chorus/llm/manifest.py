"""A dataset's Merkle tree as an append log, and proofs from it.

Every row is a leaf.  Within a tree, each two consecutive nodes of a level are
hashed to one of the next level, a last single one by itself, until one node
remains.  Builders take aligned blocks of leaves, so all but the last build
whole subtrees.  They write the nodes in the order of completion, which is
the tree's postorder: a node comes right after its subtree.  A node's place in
the log therefore follows from the sizes of subtrees alone, and a proof's
siblings are read at their places without any search.  The blocks' roots are
the leaves of the next round of blocks, until each tree is one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.session import stored

# A step of a proof: on which side the sibling stands, or that there is none, and its digest.
LEFT, RIGHT, ALONE = b"L", b"R", b"-"
STEP = 33
BLOCK = "tree string, block bigint, leaves int, height int, root string, log binary"
BLOCK_ARROW = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("leaves", pa.int32()), ("height", pa.int32()),
                         ("root", pa.string()), ("log", pa.binary())])


def digest(*parts: Column) -> Column:
    """SHA-256 of texts joined together, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """A row's leaf: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts])


def subtree_size(leaves, height: int):
    """How many nodes a subtree of ``height`` has over 1 to ``2 ** height`` leaves."""
    return sum(-(-leaves // (1 << level)) for level in range(height + 1))


def log_place(index, height: int, leaves: int):
    """Where node ``index`` of the level ``height`` stands in the log of a block with so many leaves.

    Before its subtree come the whole subtrees to the left of it: all nodes
    whose last leaf is before its first one.
    """
    first = np.asarray(index, np.int64) << height
    before = 2 * first - np.bitwise_count(first).astype(np.int64)
    return before + subtree_size(np.minimum(leaves - first, 1 << height), height) - 1


def build_log(leaves: list[str], height: int) -> bytes:
    """The digests of a block's nodes in order of completion; the last one is the root."""
    log, open_nodes = [], [None] * (height + 1)  # per level, the left node that waits for its sibling

    def complete(node: str, level: int, closing: bool) -> None:
        while True:
            log.append(node)
            if level == height:
                return
            if open_nodes[level] is None and not closing:
                open_nodes[level] = node
                return
            node = sha256(((open_nodes[level] or "") + node).encode()).hexdigest()
            open_nodes[level] = None
            level += 1

    for leaf in leaves[:-1]:
        complete(leaf, 0, False)
    complete(leaves[-1], 0, True)
    return bytes.fromhex("".join(log))


def proofs(log: bytes, leaves: int, height: int) -> np.ndarray:
    """For each leaf of a block its proof within the block, as bytes in a row."""
    nodes = np.frombuffer(log, np.uint8).reshape(-1, STEP - 1)
    steps = np.zeros((leaves, height, STEP), np.uint8)
    for level in range(height):
        sibling = (np.arange(leaves) >> level) ^ 1
        exists = sibling << level < leaves
        steps[:, level, 0] = np.where(exists, np.where(sibling & 1, ord(RIGHT), ord(LEFT)), ord(ALONE))
        steps[exists, level, 1:] = nodes[log_place(sibling[exists], level, leaves)]
    return steps.reshape(leaves, -1)


def siblings(proof: bytes) -> str:
    """The digests of a proof from the leaf to the root."""
    return "".join(proof[k + 1:k + STEP].hex() for k in range(0, len(proof), STEP) if proof[k:k + 1] != ALONE)


def fold(leaf: str, proof: bytes) -> str:
    """The root that a leaf and its proof give."""
    for k in range(0, len(proof), STEP):
        side, other = proof[k:k + 1], proof[k + 1:k + STEP].hex()
        leaf = sha256((other + leaf if side == LEFT else leaf + other if side == RIGHT else leaf).encode()).hexdigest()
    return leaf


def check_proofs(leaf: str | Column, proof: str | Column) -> Column:
    """For each leaf and proof a struct of the siblings' digest and the root that they give."""
    def check(leaves: pd.Series, proofs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(sha256(siblings(p).encode()).hexdigest(), fold(x, p)) for x, p in zip(leaves, proofs)],
                            columns=["siblings", "root"])

    return F.pandas_udf(check, "siblings string, root string")(leaf, proof)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``index``, their place from 0 within ``tree`` in the given order.

    Rows are dealt to tasks by ranges of tree and order, so one tree may hold
    most of them.  Only a count for each task and tree is added up.
    """
    sorted_rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33).alias("task")
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sorted_rows.groupBy("tree", task).agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (sorted_rows.withColumn("task", task).join(starts, ["tree", "task"])
            .withColumn("index", F.col("at") + F.col("shift")).drop("at", "task", "shift"))


def build_blocks(nodes: DataFrame, block_height: int) -> DataFrame:
    """The blocks (see ``BLOCK``) over the nodes ``(tree, index, digest)``, indices counted from 0 in each tree."""
    sizes = nodes.groupBy("tree").agg(F.max("index").alias("last"))
    rows = (nodes.select("tree", F.shiftright("index", block_height).alias("block"), "index", "digest").join(sizes, "tree")
            .repartition("tree", "block").sortWithinPartitions("tree", "block", "index"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, leaves, last = None, [], 0

        def finished() -> pa.RecordBatch:
            height = min(block_height, last.bit_length())
            log = build_log(leaves, height)
            return pa.RecordBatch.from_pylist([{"tree": key[0], "block": key[1], "leaves": len(leaves), "height": height,
                                                "root": log[1 - STEP:].hex(), "log": log}], BLOCK_ARROW)

        for batch in batches:
            for tree, block, node, end in zip(*(batch[c].to_pylist() for c in ("tree", "block", "digest", "last"))):
                if (tree, block) != key:
                    if leaves:
                        yield finished()
                    key, leaves, last = (tree, block), [], end
                leaves.append(node)
        if leaves:
            yield finished()

    return stored(rows.mapInArrow(build, BLOCK))


@dataclass
class Manifest:
    """Numbered rows with the logs of their trees, the lowest blocks first, and each tree's root."""

    rows: DataFrame
    logs: list[DataFrame]
    block_height: int

    def roots(self) -> DataFrame:
        """(tree, root) for every tree."""
        return self.logs[-1].select("tree", "root")

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """The rows with ``proof``, a binary column, which leads from their digest to their tree's root, and ``tree_root``.

        If the trees' roots are leaves of another manifest, ``above`` gives their
        proofs there as ``(tree, above)``, and each row's proof goes on with that
        of its tree.  Proofs are joined to blocks, not to rows, so one tree may
        hold most rows.
        """
        blocks = self.logs[-1].withColumn("tree_root", F.col("root"))
        blocks = blocks.withColumn("above", F.lit(b"")) if above is None else blocks.join(above, "tree")
        for log in reversed(self.logs[:-1]):
            nodes = _with_proofs(log.select("tree", F.col("block").alias("index")), blocks, self.block_height)
            blocks = log.join(nodes.select("tree", F.col("index").alias("block"), "tree_root", F.col("proof").alias("above")),
                              ["tree", "block"])
        return _with_proofs(self.rows, blocks, self.block_height)


def _with_proofs(nodes: DataFrame, blocks: DataFrame, block_height: int) -> DataFrame:
    """``nodes`` with their proofs; each block's log meets the rows of that block alone."""
    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        leaves, height, log, above = (block[c][0].as_py() for c in ("leaves", "height", "log", "above"))
        inner = proofs(log, leaves, height)
        found = [inner[k & (1 << block_height) - 1].tobytes() + above for k in rows["index"].to_pylist()]
        return (rows.drop_columns(["block"]).append_column("proof", pa.array(found, pa.binary()))
                .append_column("tree_root", pa.array([block["tree_root"][0].as_py()] * len(found), pa.string())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields) + ", proof binary, tree_root string"
    keyed = nodes.withColumn("block", F.shiftright("index", block_height))
    return keyed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def build_manifest(rows: DataFrame, *order: str, block_height: int = 12) -> Manifest:
    """Build the trees of ``rows``, which have ``tree``, ``digest`` and the columns of ``order``.

    ``tree`` is a text without nulls that names the row's tree.  Rows that
    agree in tree and order are in the order of their digests.  Other columns
    are kept.  A builder takes ``2 ** block_height`` leaves at a time.  An empty
    table gives a manifest without trees.
    """
    rows = stored(numbered(rows, *order, "digest"))
    logs = [build_blocks(rows, block_height)]
    while logs[-1].where("block > 0").limit(1).count():
        roots = logs[-1].select("tree", F.col("block").alias("index"), F.col("root").alias("digest"))
        logs.append(build_blocks(roots, block_height))
    return Manifest(rows, logs, block_height)
