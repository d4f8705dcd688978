"""Exact deduplication with counting quotient filters and byte comparison.

Each partition counts the 64-bit fingerprints of its texts in a quotient
filter: the high bits of a fingerprint (its quotient) name a run, and the run
holds the remaining bits in order, each with a count.  Quotient and remainder
together are the whole fingerprint, so merging runs loses nothing.  Texts
whose fingerprint has a count above one are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.shared import SPACES
from chorus.session import stored

# 65,536 runs: at a hundred billion texts a merged run is some 20 MB.
QUOTIENT_BITS = 16
# Tasks that share the copies of one text.
SPLIT = 16
RUN_SCHEMA = "quotient int, remainders binary, counts binary"


def normalised(text: str | Column) -> Column:
    """The text that is compared: every run of white space is one space, null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_replace(text, SPACES, " "), F.lit(""))


def runs_of(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Quotient-filter runs of fingerprints, which may repeat; their counts are summed."""
    values, place = np.unique(fingerprints.astype(np.uint64), return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(values)).astype(np.int64)
    remainder_bits = np.uint64(64 - QUOTIENT_BITS)
    quotients = (values >> remainder_bits).astype(np.int32)
    remainders = values & ((np.uint64(1) << remainder_bits) - np.uint64(1))
    starts = np.flatnonzero(np.diff(quotients, prepend=-1))
    ends = np.append(starts[1:], len(values))
    return pa.RecordBatch.from_arrays([
        pa.array(quotients[starts]),
        pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
        pa.array([totals[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
    ], ["quotient", "remainders", "counts"])


def fingerprints_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that a batch of runs holds."""
    remainders = [np.frombuffer(x, np.uint64) for x in batch["remainders"].to_pylist()]
    counts = [np.frombuffer(x, np.int64) for x in batch["counts"].to_pylist()]
    quotients = np.repeat(batch["quotient"].to_numpy().astype(np.uint64), [len(x) for x in remainders])
    return (quotients << np.uint64(64 - QUOTIENT_BITS)) | np.concatenate(remainders), np.concatenate(counts)


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield runs_of(batch["fingerprint"].to_numpy().view(np.uint64), np.ones(batch.num_rows))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs that arrive sorted by quotient; give the fingerprints counted more than once."""
    held: list[pa.RecordBatch] = []

    def repeated(runs: list[pa.RecordBatch]) -> pa.RecordBatch:
        parts = [fingerprints_of(x) for x in runs]
        values, counts = fingerprints_of(runs_of(*(np.concatenate(x) for x in zip(*parts))))
        return pa.RecordBatch.from_arrays([pa.array(values[counts > 1].view(np.int64))], ["fingerprint"])

    for batch in batches:
        if not batch.num_rows:
            continue
        quotients = batch["quotient"].to_numpy()
        cut = int(np.searchsorted(quotients, quotients[-1]))  # the last run may go on in the next batch
        if cut or (held and held[-1]["quotient"][0].as_py() != quotients[0]):
            done = [*held, batch.slice(0, cut)] if cut else held
            yield repeated(done)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield repeated(held)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The distinct values of the bigint column ``fingerprint`` that occur more than once."""
    return (fingerprints.mapInArrow(_build, RUN_SCHEMA)
            .repartition("quotient").sortWithinPartitions("quotient")
            .mapInArrow(_merge, "fingerprint bigint"))


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    ``keep_id`` is the smallest id among equal texts.  Exactly one row of each
    group is ``kept``: if the smallest id itself is repeated, one of its rows.
    Null texts count as empty; null ids come last.
    """
    clean = normalised(text)
    keyed = stored(docs.select(F.col(doc_id).alias("doc_id"), F.sha2(clean, 256).alias("text_sha256"),
                               F.xxhash64(clean).alias("fingerprint")))
    # The copies of a very common text are spread over tasks; grouping then sends one row of each task.
    repeated = (repeated_fingerprints(keyed.select("fingerprint"))
                .withColumn("part", F.explode(F.array(*map(F.lit, range(SPLIT))))))
    suspects = (docs.select(F.col(doc_id).alias("doc_id"), clean.alias("clean"))
                .withColumns({"fingerprint": F.xxhash64("clean"), "part": F.pmod(F.xxhash64("doc_id"), F.lit(SPLIT)).cast("int")})
                .join(repeated, ["fingerprint", "part"], "left_semi"))
    groups = (suspects.groupBy("clean").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("clean", 256).alias("sha"), "keep_id", "group_size"))
    judged = (keyed.join(groups, keyed.text_sha256 == groups.sha, "left")
              .withColumn("keep_id", F.when(F.col("sha").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
              .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
              .repartition("text_sha256", "doc_id"))
    first = F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("fingerprint")) == 1
    return judged.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & first).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row per distinct text, in their own columns."""
    copies = stored(find_copies(docs, doc_id, text).where("group_size > 1"))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"),
                       F.sha2(normalised(text), 256).alias("sha"))
    key = [F.col("id").eqNullSafe(F.col("doc_id")), F.col("sha") == F.col("text_sha256")]
    # Rows that repeat the kept row's id as well: one of them stays.
    twice = (copies.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"), F.max("kept").alias("kept"))
             .where("n > 1 and kept"))
    leave = copies.where("not kept").select("doc_id", "text_sha256").distinct()
    return (rows.join(leave, key, "left_anti")
            .unionByName(rows.join(twice, key, "left_semi").dropDuplicates(["id", "sha"]))
            .select("row.*"))
