"""Posts and the trends of their time: which keywords each place was tracking when a post was written.

Keywords change with every trend fetch, so a post cannot be compared with one
fixed list.  The keywords of all runs form an index by one word of each.  A
post meets only the keywords whose word it holds, and then only the runs that
had such a keyword in the hours around the post.  Both steps are equality
joins; no post is paired with all runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.keywords import search_text, track_tokens, unusable_patterns
from chorus.operators.trends import TOP_K, usable

# Runs are found by the stretches of time they cover, of so many seconds each.
STRETCH = 3 * 3600
# The stretch of a run without an end.
OPEN = -1


def word_forms(text: Column) -> Column:
    """The words that a text holds for the track rule: its tokens, and those with "#" or "@" also without it."""
    tokens = track_tokens(text)
    return F.array_distinct(F.concat(tokens, F.transform(tokens, lambda t: F.regexp_replace(t, "^[#@]", ""))))


def producer_runs(snapshots: DataFrame, k: int = TOP_K) -> DataFrame:
    """(woeid, start, stop, keywords) of a producer that restarts at every usable trend fetch.

    ``keywords`` are the first ``k`` names in order, each with its words.  The
    place's next run starts at ``stop``, which is null for the last one.  Runs
    with a name that is no valid pattern fail and are left out, but still end
    the run before.
    """
    names = F.filter(F.transform(F.slice("trends", 1, k), lambda t: t["name"]), lambda name: name.isNotNull())
    runs = (usable(snapshots).select("woeid", F.col("as_of").alias("start"), names.alias("names")).distinct()
            .withColumn("stop", F.lead("start").over(Window.partitionBy("woeid").orderBy("start"))))
    # Distinct names of the lists' heads: few, however many posts there are.
    bad = unusable_patterns([r["name"] for r in runs.select(F.explode("names").alias("name")).distinct().collect()])
    keyword = lambda name: F.struct(name.alias("name"), F.array_distinct(track_tokens(name)).alias("words"))
    return (runs.where(~F.arrays_overlap("names", F.array(*map(F.lit, bad)).cast("array<string>")))
            .select("woeid", "start", "stop", F.transform("names", keyword).alias("keywords")))


def _stretch(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / STRETCH)


def tag_by_runs(posts: DataFrame, runs: DataFrame, body: str = "body", name: str = "user_name",
                time: str = "created_at") -> DataFrame:
    """``posts`` with ``woeid`` and ``tag``: a row for each place whose run at the post's time tracks and tags it.

    A run tracks a post that has all words of one of its keywords.  The tag is
    the first keyword whose lower-cased text, as a regular expression, occurs
    in the body or the author's name; posts without one are left out.
    """
    has = lambda keyword: (F.size(keyword["words"]) > 0) & F.forall(
        keyword["words"], lambda word: F.array_contains("_forms", word))
    spans = F.when(F.col("stop").isNull(), F.array(F.lit(OPEN).cast("long"))).otherwise(
        F.sequence(_stretch(F.col("start")), _stretch(F.col("stop"))))
    listed = (runs.withColumn("_stretch", F.explode(spans))
              .select("*", F.explode(F.array_distinct("keywords")).alias("_keyword")))
    # The longest word is the rarest one to be expected.
    index = (listed.select("_keyword").distinct().where(F.size("_keyword.words") > 0)
             .withColumn("_word", F.array_max(F.transform("_keyword.words", lambda w: F.struct(
                 F.length(w).alias("length"), w.alias("word"))))["word"]))
    tracked = (posts.withColumn("_forms", word_forms(F.col(body))).withColumn("_word", F.explode("_forms"))
               .join(index, "_word").where(has(F.col("_keyword")))
               .withColumn("_stretch", F.explode(F.array(_stretch(F.col(time)), F.lit(OPEN).cast("long")))))
    hay = search_text(F.col(body), F.col(name))
    tag = F.try_element_at(F.filter("keywords", lambda k: F.regexp_like(hay, F.lower(k["name"]))), F.lit(1))["name"]
    return (tracked.join(listed, ["_keyword", "_stretch"])
            .where((F.col(time) >= F.col("start")) & (F.col("stop").isNull() | (F.col(time) < F.col("stop"))))
            # A run that tracks a post by several keywords counts once, by the first of them.
            .where(F.element_at(F.filter("keywords", has), 1) == F.col("_keyword"))
            .withColumn("tag", tag).where(F.col("tag").isNotNull())
            .select(*posts.columns, "woeid", "tag"))
