"""Alignment of two tokenizers' tokens over a corpus, with exact counts of aligned pairs.

Where a token of each tokenizer ends at the same byte, the two are linked.
How often two ids are linked in the whole corpus is counted outside memory.
Workers fill a buffer with records of pair and document, sort it, deal it into
radix partitions by the second id and write each as a compressed run.  Runs of
a partition are merged by a heap, which counts every pair.  As the second id
leads the order, its highest count is found among neighbours.  The counts then
go back to the runs, and each one adds up what its documents get.

A run has a bounded number of links and a merge a bounded number of runs.  So
a pair that fills a third of the corpus is spread over as many tasks as any other.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chorus.llm.shared import BYTE_OF, in_small_batches, kept

# How byte-level BPE cuts a text into parts that it encodes one by one.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A record is one number: the second id, the first id and the document's place in its run, so many bits each.
BITS = 21
# The lowest bits of the second id lead a record and name its partition.
RADIX_BITS = 4
# A run is written at so many links or documents; so many runs are merged at once.
RUN_LINKS, RUN_DOCS, FAN_IN = 1 << 21, 1 << 16, 64
DOCUMENT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
RUNS = "pieces array<struct<radix int, pairs binary, records binary>>"


def by_id(tokens: dict[int, bytes]) -> list[bytes]:
    """Tokens as a list; ids without one have no bytes."""
    return [tokens.get(k, b"") for k in range(max(tokens) + 1)]


class ByteTokenizer:
    """Token ids of a byte-level BPE tokenizer file, and the bytes of every id.

    The tokens' bytes always make up the text.  A special token's text counts as plain text.  The merging is done by rank,
    in a fifth of the file's own library's time and with the same ids.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        special = {token["content"] for token in json.loads(tokenizer.to_str())["added_tokens"]}
        ranks = {bytes(map(BYTE_OF.__getitem__, token)): rank
                 for token, rank in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
        self.bytes = by_id({rank: token for token, rank in ranks.items()})
        self.encode = tiktoken.Encoding(path, pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceTokenizer:
    """Token ids of a sentencepiece model, and the bytes of every id."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self.bytes = [bytes([int(piece[3:5], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode()
                      for k, piece in enumerate(pieces)]
        self.encode = model.encode


class Aligner:
    """Two tokenizers; the second one puts a space before a text itself."""

    def __init__(self, first: str, second: str):
        self.first, self.second = ByteTokenizer(first), PieceTokenizer(second)
        self.sizes = [np.array(list(map(len, t.bytes))) for t in (self.first, self.second)]
        # Decimal ids of both with what follows them: inside a group, and at its end.
        self.words = [b"%d%s" % (k, mark) for n, marks in zip(map(len, self.sizes), ((b",", b"|"), (b",", b";")))
                      for mark in marks for k in range(n)]

    def __call__(self, text: str | None) -> tuple[tuple, np.ndarray]:
        """A text's values in the order of ``DOCUMENT``, and its links as second id and first id in one number."""
        pieces = self.second.encode(text) if text else []
        if not pieces or b"".join(map(self.second.bytes.__getitem__, pieces)) != b" " + text.encode("utf-8", "replace"):
            return (0, 0, 0, 0, ""), np.zeros(0, np.int64)
        a, b = np.array(self.first.encode(" " + text), np.int64), np.array(pieces, np.int64)
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        last_a = np.searchsorted(end_a, end_b)
        last_b = np.flatnonzero(end_a[last_a] == end_b)
        last_a = last_a[last_b]
        # In the list of groups, a token of A stands after the groups' tokens of B before it, and the other way round.
        codes = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        at_end = [np.zeros(len(x), np.int64) for x in (a, b)]
        at_end[0][last_a], at_end[1][last_b] = 1, 1
        n_a, n_b = len(self.sizes[0]), len(self.sizes[1])
        codes[np.arange(len(a)) + np.r_[0, last_b + 1][group_a]] = a + n_a * at_end[0]
        codes[np.arange(len(b)) + (last_a + 1)[group_b]] = b + 2 * n_a + n_b * at_end[1]
        listed = b"".join(map(self.words.__getitem__, codes.tolist()))[:-1]
        links = b[last_b] << BITS | a[last_a]
        return (len(a), len(b), len(last_b), len(links), hashlib.sha256(listed).hexdigest()), links


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """The tokenizers of two files, which a worker keeps from task to task."""
    return Aligner(first, second)


def packed(rows: Iterable[np.ndarray], kind: str) -> bytes:
    """Rows of integers of equal length, compressed with their bytes apart by significance."""
    data = np.ascontiguousarray(np.stack(list(rows)), kind)
    return zstandard.compress(np.ascontiguousarray(data.view(np.uint8).reshape(-1, data.itemsize).T).tobytes(), 1)


def unpacked(data: bytes, kind: str, rows: int) -> np.ndarray:
    """The rows that :func:`packed` got."""
    size = np.dtype(kind).itemsize
    flat = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(flat.T).view(kind).reshape(rows, -1)


def radix_first(pairs: np.ndarray) -> np.ndarray:
    """Pairs with the second id's lowest bits moved to its front, where they name the partition."""
    second, first = pairs >> BITS, pairs & (1 << BITS) - 1
    low = second & (1 << RADIX_BITS) - 1
    return (low << BITS - RADIX_BITS | second >> RADIX_BITS) << BITS | first


def write_run(links: list[np.ndarray]) -> list[dict]:
    """One run's pieces, by radix: sorted pairs with their counts, and the documents of each pair with theirs."""
    pairs = radix_first(np.concatenate(links))
    places = np.repeat(np.arange(len(links)), [len(x) for x in links])
    records, counts = np.unique(pairs << BITS | places, return_counts=True)
    pairs, places = records >> BITS, records & (1 << BITS) - 1
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    pairs, sizes, totals = pairs[starts], np.diff(starts, append=len(records)), np.add.reduceat(counts, starts) if len(starts) else starts
    edges = np.searchsorted(pairs >> 2 * BITS - RADIX_BITS, np.arange((1 << RADIX_BITS) + 1))
    cuts = np.append(starts, len(records))[edges]
    return [{"radix": k, "pairs": packed((np.diff(pairs[a:b], prepend=0), totals[a:b], sizes[a:b]), "<i8"),
             "records": packed((places[c:d], counts[c:d]), "<u4")}
            for k, (a, b, c, d) in enumerate(zip(edges, edges[1:], cuts, cuts[1:])) if b > a]


def write_runs(docs: DataFrame, first: str, second: str, doc_id: str, text: str) -> DataFrame:
    """A row per run: its number, its documents in order, and its pieces."""
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"run bigint, docs array<struct<doc_id {kind}, {DOCUMENT}>>, {RUNS}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = aligner(first, second), TaskContext.get().partitionId() << 32
        rows, links, size = [], [], 0

        def run() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"run": number, "docs": rows, "pieces": write_run(links)}], arrow)

        for batch in batches:
            arrow = pa.schema([("run", pa.int64()), ("docs", pa.list_(pa.struct(
                [("doc_id", batch.schema.field("doc_id").type)] + [(name, pa.int64()) for name in NAMES[:-1]]
                + [(NAMES[-1], pa.string())]))), ("pieces", pa.list_(pa.struct(
                    [("radix", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())])))])
            for name, body in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                values, found = align(body)
                rows.append({"doc_id": name, **dict(zip(NAMES, values))})
                links.append(found)
                size += len(found)
                if size >= RUN_LINKS or len(rows) >= RUN_DOCS:
                    yield run()
                    rows, links, size, number = [], [], 0, number + 1
        if rows:
            yield run()

    return (in_small_batches(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(write, schema))


NAMES = re.findall(r"(\w+) \w+", DOCUMENT)


def merge_runs(pieces: pa.Table) -> pa.Table:
    """The count of every pair in some runs of one partition."""
    def entries(data: bytes) -> Iterator[tuple[int, int]]:
        steps, totals, _ = unpacked(data, "<i8", 3)
        return zip(np.cumsum(steps).tolist(), totals.tolist())

    pairs, counts = [], []
    for pair, n in heapq.merge(*map(entries, pieces["pairs"].to_pylist())):
        if pairs and pairs[-1] == pair:
            counts[-1] += n
        else:
            pairs.append(pair)
            counts.append(n)
    keys = [pa.array([pieces[name][0].as_py()] * len(pairs), pa.int32()) for name in ("radix", "part")]
    return pa.Table.from_arrays([*keys, pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())],
                                ["radix", "part", "pair", "n"])


def contributions(pieces: pa.Table, totals: pa.Table) -> pa.Table:
    """What the documents of some runs get from one partition's pairs: links that are best, and the sum of counts."""
    order = np.argsort(totals["pair"].to_numpy())
    known, count, best = (totals[name].to_numpy()[order] for name in ("pair", "total", "best"))
    out = []
    for run, data, records in zip(*(pieces[name].to_pylist() for name in ("run", "pairs", "records"))):
        steps, _, sizes = unpacked(data, "<i8", 3)
        places, times = unpacked(records, "<u4", 2).astype(np.int64)
        at = np.repeat(np.searchsorted(known, np.cumsum(steps)), sizes)
        sums = np.zeros((2, places.max() + 1), np.int64)
        np.add.at(sums[0], places, times * best[at])
        np.add.at(sums[1], places, times * count[at])
        seen = np.flatnonzero(sums[1])
        out.append(pa.Table.from_arrays([pa.array(np.full(len(seen), run)), pa.array(seen), pa.array(sums[0][seen]),
                                         pa.array(sums[1][seen])], ["run", "place", "n_best", "count_sum"]))
    return pa.concat_tables(out)


def align_tokens(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the columns of ``DOCUMENT``, ``n_best`` and ``count_sum``.

    ``first`` is a byte-level BPE tokenizer's file, ``second`` a sentencepiece
    model.  A text gets a space in front.  Bytes at which tokens of both end cut
    it into groups, whose ids ``groups_sha256`` covers: ``a1,a2|b1;a3|b2``.
    ``n_best`` counts the links whose pair is the most frequent one of its
    second id, ties included; ``count_sum`` adds up the counts of all links'
    pairs.  A null or empty text has no tokens, nor has one that a tokenizer
    changes (for example by composing characters): its numbers are 0 and
    ``groups_sha256`` is empty.  Rows that repeat an id are documents of their own.
    """
    runs = kept(write_runs(docs, first, second, doc_id, text), "token_runs")
    parts = max(1, -(-runs.count() // FAN_IN))
    pieces = (runs.select("run", F.inline("pieces"))
              .withColumn("part", F.pmod(F.xxhash64("run"), F.lit(parts)).cast("int")))
    merged = kept(pieces.select("radix", "part", "pairs").groupBy("radix", "part")
                  .applyInArrow(merge_runs, "radix int, part int, pair bigint, n bigint"), "token_pairs")
    second_id = F.shiftright("pair", BITS).alias("second")
    counts = merged.groupBy("pair").agg(F.sum("n").alias("total"))
    highest = counts.groupBy(second_id).agg(F.max("total").alias("highest"))
    judged = (counts.withColumn("second", second_id).join(highest, "second")
              .select("pair", "total", (F.col("total") == F.col("highest")).cast("bigint").alias("best")))
    totals = merged.select("radix", "part", "pair").join(judged, "pair")
    sums = (pieces.groupBy("radix", "part").cogroup(totals.groupBy("radix", "part"))
            .applyInArrow(contributions, "run bigint, place bigint, n_best bigint, count_sum bigint")
            .groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    rows = runs.select("run", F.posexplode("docs").alias("place", "doc")).select("run", F.col("place").cast("bigint"), "doc.*")
    return (rows.join(sums, ["run", "place"], "left")
            .select("doc_id", *NAMES[:-1], *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")],
                    NAMES[-1]))
