"""Trending names found in the posts themselves.

A name is a hashtag or two neighbouring words.  Its rise in an hour is the
share of the hour's posts that hold it, less its share in the 24 hours before.
Exact counts of all pairs of words would be about as large as the posts, so
they are counted in two steps: a frequent-items sketch for each hour, which
tasks merge, finds the few names that rise most, and only these are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.keywords import bind, track_tokens
from chorus.functions.text import WHITESPACE
from chorus.session import stored

LINK = rf"https?://[^{WHITESPACE}]*"

# Counters in an hour's sketch, and how many of its most frequent names are looked at.  With 15 names a post, a
# sketch is wrong by at most 15 * 3.5 / 65,536 of the posts, and a name beyond the first 5,000 is in at most
# 15 / 5,000 of them; together under 0.004.
COUNTERS = 65_536
FREQUENT = 5_000

HOUR = 3600


def post_names(body: Column) -> Column:
    """The distinct names in a text, in lower case: hashtags, and neighbouring words joined by a space.

    Links are deleted first.  Words are those of the track rule; one with a
    "#" or "@" is in no pair.
    """
    def found(tokens: Column) -> Column:
        hashtags = F.filter(tokens, lambda t: F.startswith(t, F.lit("#")) & (t != "#"))
        pairs = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), lambda a, b: F.when(
            ~F.regexp_like(F.concat(a, b), F.lit("[#@]")), F.concat(a, F.lit(" "), b)))
        return F.array_distinct(F.concat(hashtags, F.filter(pairs, lambda pair: pair.isNotNull())))

    return bind(track_tokens(F.regexp_replace(F.lower(body), LINK, "")), found)


def _with_day_before(counts: DataFrame, count: str, *key: Column | str) -> DataFrame:
    """Add ``{count}_before``: the sum of ``count`` over the 24 hours before each row's hour."""
    day = Window.partitionBy(*key).orderBy(F.unix_timestamp("hour")).rangeBetween(-24 * HOUR, -HOUR)
    return counts.withColumn(f"{count}_before", F.coalesce(F.sum(count).over(day), F.lit(0)))


def rising_names(posts: DataFrame, k: int = 5) -> DataFrame:
    """(hour, rank, name, rise, posts): for every hour the ``k`` names that rise most, or all if fewer.

    ``posts`` has an id, ``created_at`` and ``full_text``; rows that repeat all
    three count once, and rows without a time or text don't count.  ``rise``
    and ``posts`` are exact.  A name that is left out rises by less than 0.01
    more than a listed one, as long as posts have about 15 names on average;
    in hours with fewer names than the sketch has counters, none does.  Ties
    go to the name that sorts first.
    """
    found = stored(posts.select("id_str", F.date_trunc("hour", "created_at").alias("hour"), "full_text")
                   .where("hour IS NOT NULL AND full_text IS NOT NULL").distinct()
                   .select("hour", post_names(F.col("full_text")).alias("names")))
    # One row an hour, so a single window partition holds them.
    totals = stored(_with_day_before(found.groupBy("hour").agg(F.count("*").alias("all")), "all", F.lit(0)))
    named = found.select("hour", F.explode("names").alias("name"))

    def ranked(counts: DataFrame) -> DataFrame:
        share_before = F.when(F.col("all_before") > 0, F.col("posts_before") / F.col("all_before")).otherwise(0.0)
        order = Window.partitionBy("hour").orderBy(F.desc("rise"), "name")
        return (counts.join(totals, "hour").withColumn("rise", F.col("posts") / F.col("all") - share_before)
                .withColumn("rank", F.row_number().over(order)))

    frequent = (named.groupBy("hour").agg(F.expr(f"approx_top_k(name, {FREQUENT}, {COUNTERS})").alias("top"))
                .select("hour", F.inline("top").alias("name", "posts")))
    chosen = stored(ranked(_with_day_before(frequent, "posts", "name")).where(F.col("rank") <= k).select("hour", "name"))
    # At most k names an hour, however many posts there are.
    exact = named.join(F.broadcast(chosen.select("name").distinct()), "name").groupBy("hour", "name").agg(F.count("*").alias("posts"))
    return (ranked(_with_day_before(exact, "posts", "name").join(chosen, ["hour", "name"]))
            .select("hour", "rank", "name", "rise", "posts"))


def trend_lists(rising: DataFrame, woeid: int) -> DataFrame:
    """Rising names as the trend snapshots of place ``woeid``, each fetched when its hour has ended."""
    entry = F.struct("rank", F.struct("name", F.col("name").alias("query"), F.col("posts").alias("tweet_volume")).alias("trend"))
    return (rising.groupBy("hour").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
            .select(F.lit(woeid).cast("long").alias("woeid"), (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("as_of"),
                    F.col("entries.trend").alias("trends")))
