"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit for each of the 64 bits that most of a text's word
shingles have set in their hashes, so similar texts differ in few bits.
Fingerprints are compared in shards: cut into ``radius + 3`` blocks, two
fingerprints that differ in at most ``radius`` bits agree in three blocks, so
each one goes to the shards named by its triples of blocks.  Every shard is
searched with a BK-tree, whose edges carry the distance between parent and
child: a search follows only edges within the radius of its own distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.components import components
from chorus.llm.shared import in_small_batches
from chorus.session import stored

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42
# Shingles whose hashes are counted at a time, which bounds memory on long texts.
COUNTED = 1 << 18
# For each value of a byte, its bits from the highest down.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles; 0 without words.

    A-Z count as lower case.  A text with fewer words is one shingle.
    """
    words = WORDS.findall(text.encode("utf-8", "replace").lower()) if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    ones = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 8 * COUNTED):
        part = np.frombuffer(hashes, np.uint8, min(8 * COUNTED, len(hashes) - start), start).reshape(-1, 8)
        slots = part + np.arange(0, 2048, 256, dtype=np.int64)
        ones += np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > total).tobytes(), "big")


def fingerprint_column(text: str | Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a bigint with the same 64 bits."""
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))

    return F.pandas_udf(hashed, "bigint")(text)


class BKTree:
    """Integers in a metric tree by Hamming distance."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value``; return the values within ``radius`` that were there before."""
        near, todo = [], [self.root]
        while todo:
            other, children = todo.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                near.append(other)
            todo += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        other, children = self.root
        while (distance := (value ^ other).bit_count()) in children:
            other, children = children[distance]
        if distance:
            children[distance] = (value, {})
        return near


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the values of one shard as all pairs within ``radius`` would.

    A pair that earlier links already connect adds none, so a shard gives
    fewer links than it has values.
    """
    tree, parent = BKTree(values[0]), {values[0]: values[0]}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values[1:]:
        parent.setdefault(value, value)
        for other in tree.add(value, radius):
            if (a := root(value)) != (b := root(other)):
                parent[max(a, b)] = min(a, b)
                yield value, other


def near_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(node, other)`` that connect distinct ``fingerprint`` values within ``radius`` bits."""
    edges = np.linspace(0, 64, radius + 4).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    masks = [sum(x) for x in combinations(blocks, 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = F.explode(F.array(*[F.struct(F.lit(k).alias("triple"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                                 for k, m in enumerate(signed)]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last shard of a batch may go on in the next one
        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy().astype(np.int64) for c in ("triple", "bits", "fingerprint")])
            rows = rows if held is None else np.vstack([held, rows])
            if not len(rows):
                continue
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            held = rows[starts[-1]:]
            yield linked(rows, starts)
        if held is not None:
            yield linked(np.vstack([held, held[:1]]), np.array([0, len(held)]))

    def linked(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        """Links in all shards but the last."""
        found: list[tuple[int, int]] = []
        for k in np.flatnonzero(np.diff(starts) > 1):
            found += shard_links(rows[starts[k]:starts[k + 1], 2].view(np.uint64).tolist(), radius)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "other"])

    return (fingerprints.select("fingerprint", shards.alias("shard"))
            .select("shard.triple", "shard.bits", "fingerprint")
            .repartition("triple", "bits").sortWithinPartitions("triple", "bits")
            .mapInArrow(search, "node bigint, other bigint"))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, radius: int) -> DataFrame:
    """One row per document: (doc_id, body, fingerprint, component_id), where ``body`` is a hash of its text."""
    hashed = stored(in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("body"),
                                                  fingerprint_column(F.col(text), shingle).alias("fingerprint")))
    classes = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = components(near_links(classes.select("fingerprint"), radius))
    rooted = (classes.join(roots, classes.fingerprint == roots.node, "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return hashed.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                radius: int = 2) -> DataFrame:
    """One row per document: (doc_id, fingerprint, component_id).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts have fingerprint 0 and are linked like any other.  ``fingerprint``
    is 16 hexadecimal digits.
    """
    return _grouped(docs, doc_id, text, shingle, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                     radius: int = 2) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.

    Documents without an id stay.  Other texts with the id of one that goes are
    judged by themselves.
    """
    groups = _grouped(docs, doc_id, text, shingle, radius)
    leave = groups.where("doc_id != component_id").select(F.col("doc_id").alias("id"), "body").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("body"))
    return rows.join(leave, ["id", "body"], "left_anti").select("row.*")
