"""Mixing sources to target weights with capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more
than a set number of passes over its own words.  What a capped source leaves
over goes to the others by weight.  The documents of a source are then taken
as often as its target asks: whole passes take all of them, and the fraction
that remains takes a seeded random subset once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.shared import word_count
from chorus.session import stored

# A source may hold a third of all documents, so its rows are joined in so many parts.
PARTS = 64
# The top 12 bits of a document's draw split each source into up to 4,096 slots.
SLOT_SHIFT = 52


def draw(doc_id: str, text: str, seed: int) -> Column:
    """A document's place in the random order of its source: a seeded 64-bit hash."""
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   max_epochs: float = 3) -> DataFrame:
    """Words that each source should give, from rows of (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn.  Sorted
    by the level at which they reach their cap, the sources before position i
    are full when the level there, (total - their caps) / (weights from i on),
    is reached.  That level is highest at the first source that stays below
    its cap, so its maximum is the level of the mix.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (turn + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level",
                    (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def source_cuts(sized: DataFrame, **settings) -> DataFrame:
    """Per source its size, target, whole passes and the draw up to which documents come once more.

    ``sized`` has (source, draw, size).  A source's words are summed by slot
    of its random order first, so only the one slot that holds the cut is
    ordered document by document.
    """
    slot = F.shiftright("draw", SLOT_SHIFT).alias("slot")
    slots = sized.groupBy("source", slot).agg(F.sum("size").alias("words"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("words").alias("source_size")), **settings)
    passes = F.try_divide("target", "source_size")
    whole = F.coalesce(F.floor(passes + F.lit(1e-9)), F.lit(0)).cast("long")
    targets = (targets.withColumn("whole", whole)
               .withColumn("goal", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    in_order = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    edge = (slots.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") <= F.col("goal")) & (F.col("goal") < F.col("before") + F.col("words")))
            .select("of", "slot", "before", "goal"))
    so_far = Window.partitionBy("source").orderBy("draw")
    cut = (sized.withColumn("at", slot)
           .join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("at") == F.col("slot")))
           .withColumn("middle", F.col("before") + F.sum("size").over(so_far) - F.col("size") / 2)
           .groupBy(F.col("source").alias("cut_source"))
           .agg(F.coalesce(F.max(F.when(F.col("middle") <= F.col("goal"), F.col("draw"))),
                           F.min("draw") - 1).alias("cut")))
    return (targets.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select("source", "source_size", "target", "whole", "cut", "goal"))


def mix_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
               seed: int = 17, **settings) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    Sizes are words; a null or empty text has size 0.  Reruns agree.  Rows
    that repeat another row's id and text are taken as often as that row.
    """
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               draw(doc_id, text, seed).alias("draw"), word_count(text).alias("size")))
    return _counted(sized, source_cuts(sized, **settings)).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def _counted(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Rows of (source, draw, ...) with their source's columns and ``copies``."""
    once_more = F.coalesce((F.col("goal") > 0) & (F.col("draw") <= F.col("cut")), F.lit(False))
    cuts = cuts.withColumnRenamed("source", "of").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.pmod("draw", F.lit(PARTS)) == F.col("part"))
    return (rows.join(cuts, same, "left")
            .withColumn("copies", F.col("whole") + once_more.cast("long")))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
        seed: int = 17, **settings) -> DataFrame:
    """The mixed documents: each row as often as :func:`mix_counts` says, with its own columns."""
    keyed = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                        draw(doc_id, text, seed).alias("draw"))
    sized = stored(docs.select(F.col(source).alias("source"), draw(doc_id, text, seed).alias("draw"),
                               word_count(text).alias("size")))
    return (_counted(keyed, stored(source_cuts(sized, **settings)))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))
