"""Removal of repeated passages by winnowing over line hashes.

From every line on, the fewest lines that hold ``min_words`` words form a
window, and so do the fewest up to every line.  A window's smallest line hash
is its fingerprint, so the same passage always selects the same one.  Windows
with the same fingerprint and the same lines around it are matched to the first
of them in document order.  A passage of more lines matches in every window
inside it.  The windows that start at its lines can stop short of its end, as
the next one would reach beyond it; those that end at its lines cover the rest.
Together they make up the whole repeated run and nothing else, whichever
earlier texts have it.  Later runs are deleted, the first one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.shared import word_count

WINDOW = "struct<words: bigint, around: bigint, fingerprint: bigint, last: int>"


def windows(lines: Column, min_words: int) -> Column:
    """The windows from each line on and up to each line: first and last line, fingerprint and a hash of all lines.

    Blank lines don't count.  Windows that the text's start or end cuts short
    are left out, and one that is the shortest from both sides comes once.  A
    window has at most ``min_words`` lines, as each has a word.
    """
    marks = F.filter(
        F.transform(lines, lambda line, at: F.struct(at.alias("line"), F.xxhash64(F.trim(line)).alias("hash"),
                                                     word_count(line).alias("words"))),
        lambda mark: mark["words"] > 0)

    def widen(window: Column, mark: Column) -> Column:
        wider = F.struct(window["words"] + mark["words"], F.xxhash64(window["around"], mark["hash"]),
                         F.least(window["fingerprint"], mark["hash"]), mark["line"]).cast(WINDOW)
        return F.when(window["words"] >= min_words, window).otherwise(wider)

    def from_each(marks: Column, seed: int) -> Column:
        """Windows in the order of ``marks``; ``seed`` keeps the hashes of the two directions apart."""
        start = F.struct(F.lit(0).cast("long"), F.lit(seed).cast("long"), F.lit(None).cast("long"), F.lit(-1)).cast(WINDOW)
        return F.transform(marks, lambda mark, at: F.struct(
            mark["line"].alias("line"), mark["words"].alias("words"),
            F.aggregate(F.slice(marks, at + 1, min_words), start, widen).alias("window")))

    def found(marks: Column) -> Column:
        onward = F.filter(from_each(marks, 0), lambda x: x["window"]["words"] >= min_words)
        # Without its last line, a window that is also the shortest from its first line on has too few words.
        back = F.filter(from_each(F.reverse(marks), 1), lambda x: x["window"]["words"] - x["words"] >= min_words)
        place = lambda x, first, last: F.struct(first.alias("first"), last.alias("last"),
                                                x["window"]["fingerprint"].alias("fingerprint"),
                                                x["window"]["around"].alias("around"))
        return F.concat(F.transform(onward, lambda x: place(x, x["line"], x["window"]["last"])),
                        F.transform(back, lambda x: place(x, x["window"]["last"], x["line"])))

    return F.flatten(F.transform(F.array(marks), found))


def repeated_runs(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """Windows that occurred before: (id, body, first, last), lines counted from 0.

    A repeat that overlaps the first occurrence in its own text starts after it.
    """
    found = (docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("body"),
                         F.explode(windows(F.split(text, "\n"), min_words)).alias("w"))
             .select("id", "body", "w.*"))
    key = ["fingerprint", "around"]
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "body", "first", "last")
    earliest = found.groupBy(*key).agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    own = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("body") == F.col("origin.body"))
    return (found.join(earliest, key)
            .where(~(own & (F.col("first") == F.col("origin.first"))))
            .withColumn("first", F.when(own, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first")))
            .select("id", "body", "first", "last").where("first <= last"))


def drop_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without passages of at least ``min_words`` words that an earlier document or line has.

    Documents are in the order of their ids, null last.  ``removed_lines``
    says how many lines went; a text may become empty, and null stays null.
    Rows that repeat both id and text count as one document and keep the same
    lines.
    """
    runs = repeated_runs(docs, doc_id, text, min_words)
    before = F.max("last").over(Window.partitionBy("id", "body").orderBy("first", "last")
                                .rowsBetween(Window.unboundedPreceding, -1))
    kept_from = F.coalesce(before, F.lit(-1)) + 1
    cuts = (runs.withColumn("kept_from", kept_from)
            .groupBy("id", "body")
            .agg(F.array_sort(F.collect_list(F.when(F.col("first") > F.col("kept_from"), F.struct(
                "kept_from", (F.col("first") - F.col("kept_from")).alias("n"))))).alias("gaps"), F.max("last").alias("last")))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"))
    lines = F.split(F.col("row")[text], "\n")
    kept = F.concat(F.flatten(F.transform("gaps", lambda gap: F.slice(lines, gap["kept_from"] + 1, gap["n"]))),
                    F.slice(lines, F.col("last") + 2, F.size(lines)))
    changed = F.col("last").isNotNull()
    return (rows.join(cuts, F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("body")), "left")
            .select(*[F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("row")[c]).alias(c) if c == text
                      else F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"],
                    F.when(changed, F.size(lines) - F.size(kept)).otherwise(F.lit(0)).alias("removed_lines")))
