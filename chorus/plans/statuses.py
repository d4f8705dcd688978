"""Queries over raw statuses: flattening, flags, cleaning, scoring, matching.

Per-status reports return one row per distinct status.  A redelivered
status is an identical copy, so each report computes its (narrow) result per
row and then keeps one row per ``id_str``: the shuffle that removes the
copies carries an id and a flag or a score, never the whole status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.keywords import search_text, tag_all, tag_first, tracks
from chorus.functions.text import clean_text as clean_expr
from chorus.functions.text import full_text, retweet_flag
from chorus.operators import ingest, replay
from chorus.operators.panels import window_start
from chorus.operators.sentiment import Scorer
from chorus.operators.sentiment import score_sentiment as score_op
from chorus.plans import inputs
from chorus.plans.params import FIRST_POSTS, KEYWORDS
from chorus.sources.tables import read_statuses, write_quarantine


def distinct_statuses(df: DataFrame) -> DataFrame:
    """One row per id_str (copies are identical, so any one is kept)."""
    return df.dropDuplicates(["id_str"])


def _hay() -> F.Column:
    return search_text(full_text(), F.col("user").getField("screen_name"))


def english_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Statuses in the tracked language, duplicates kept."""
    df = ingest.filter_language(inputs.statuses(spark, root))
    return df.select("id_str", "created_at", "lang", F.col("user").getField("id_str").alias("user_id"))


def flatten_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Flat post rows with full text and retweet flag, before tagging."""
    return ingest.flatten_status(inputs.statuses(spark, root), keep=["lang"])


def flag_retweets(spark: SparkSession, root: str) -> DataFrame:
    """The producer's retweet flag: the short text starts with "R"."""
    df = inputs.statuses(spark, root)
    return distinct_statuses(df.select("id_str", retweet_flag("text").alias("retweet")))


def flag_retweets_strict(spark: SparkSession, root: str) -> DataFrame:
    """The strict retweet flag: the short text starts with "RT @"."""
    df = inputs.statuses(spark, root)
    return distinct_statuses(df.select("id_str", retweet_flag("text", strict=True).alias("retweet")))


def clean_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Each status's full text after the consumer's cleaning."""
    df = inputs.statuses(spark, root)
    return distinct_statuses(df.select("id_str", clean_expr(full_text()).alias("clean_text")))


def score_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Each status's sentiment: the scorer applied to its cleaned full text."""
    df = inputs.statuses(spark, root)
    cleaned = df.select("id_str", clean_expr(full_text()).alias("clean_text"))
    scored = score_op(cleaned, inputs.lexicon(spark, root), inputs.modifiers(spark, root),
                      column="clean_text")
    return distinct_statuses(scored.select("id_str", "score"))


def rescore_with_idioms_and_emoji(spark: SparkSession, root: str) -> DataFrame:
    """Statuses whose score changes when idioms and emoji count, with both scores."""
    words, modifiers = inputs.lexicon(spark, root), inputs.modifiers(spark, root)
    wider = Scorer(words, modifiers, idioms=inputs.idioms(spark, root), emoji=inputs.emoji(spark, root))
    cleaned = inputs.statuses(spark, root).select("id_str", clean_expr(full_text()).alias("clean_text"))
    scored = wider.apply(Scorer(words, modifiers).apply(cleaned, "clean_text", "old_score"), "clean_text", "new_score")
    # The filter stays above the aggregate that removes copies, so a status is scored once by each scorer.
    return distinct_statuses(scored.select("id_str", "old_score", "new_score")).where("old_score != new_score")


def trend_runs_replay(spark: SparkSession, root: str) -> DataFrame:
    """Per place, day and tag, the posts of a producer that restarts at every trend fetch, and their mean score."""
    posts = ingest.filter_language(inputs.statuses(spark, root)).where(F.col("created_at").isNotNull())
    posts = posts.select("id_str", "created_at", full_text().alias("body"), F.col("user.screen_name").alias("user_name"))
    # A score is null exactly when the text is.
    tagged = replay.tag_by_runs(posts.where(F.col("body").isNotNull()), replay.producer_runs(inputs.trend_snapshots(spark, root)))
    # Copies of a status and its other places go before the costly score.
    texts = tagged.groupBy("id_str").agg(F.first("created_at").alias("created_at"), F.first("body").alias("body"),
                                         F.collect_set(F.struct("woeid", "tag")).alias("places"))
    scored = score_op(texts.withColumn("clean_text", clean_expr("body")), inputs.lexicon(spark, root),
                      inputs.modifiers(spark, root), column="clean_text")
    return (scored.select("created_at", "score", F.inline("places"))
            .groupBy("woeid", F.to_date("created_at").alias("day"), "tag")
            .agg(F.count("*").alias("n"), F.avg("score").alias("mean_score")))


def track_keyword_statuses(spark: SparkSession, root: str, keywords=KEYWORDS) -> DataFrame:
    """Statuses the service's track filter lets through (any language)."""
    df = inputs.statuses(spark, root)
    return df.where(tracks(full_text(), keywords)).select("id_str").distinct()


def tag_first_keyword(spark: SparkSession, root: str, keywords=KEYWORDS) -> DataFrame:
    """Each status's highest-ranked keyword under the regex rule."""
    df = inputs.statuses(spark, root)
    return distinct_statuses(df.select("id_str", tag_first(_hay(), keywords, regex=True).alias("tags")))


def tag_first_keyword_literal(spark: SparkSession, root: str, keywords=KEYWORDS) -> DataFrame:
    """Each status's highest-ranked keyword found as plain text."""
    df = inputs.statuses(spark, root)
    return distinct_statuses(df.select("id_str", tag_first(_hay(), keywords, regex=False).alias("tags")))


def tag_all_keywords(spark: SparkSession, root: str, keywords=KEYWORDS) -> DataFrame:
    """One row per status and matching keyword, with the keyword's rank."""
    df = inputs.statuses(spark, root)
    m = df.select("id_str", F.explode(tag_all(_hay(), keywords, regex=True)).alias("_m"))
    return m.select("id_str", F.col("_m.keyword").alias("keyword"), F.col("_m.rank").alias("rank")).distinct()


def tracked_but_untagged(spark: SparkSession, root: str, keywords=KEYWORDS) -> DataFrame:
    """English statuses the track filter keeps but the tagger leaves untagged."""
    df = ingest.filter_language(inputs.statuses(spark, root))
    body = full_text()
    kept = df.where(tracks(body, keywords) & tag_first(_hay(), keywords, regex=True).isNull())
    return distinct_statuses(kept.select("id_str", body.alias("full_text")))


def multi_tag_sentiment(spark: SparkSession, root: str, keywords=KEYWORDS) -> DataFrame:
    """Hourly count and mean sentiment per keyword when every match tags a post."""
    df = ingest.filter_language(inputs.statuses(spark, root))
    df = df.where(F.col("created_at").isNotNull())
    tagged = df.select("id_str", "created_at", clean_expr(full_text()).alias("clean_text"),
                       tag_all(_hay(), keywords, regex=True).alias("_tags"))
    # A score is null exactly when the text is, so that filter runs before scoring.
    tagged = tagged.where((F.size("_tags") > 0) & F.col("clean_text").isNotNull())
    scored = score_op(tagged, inputs.lexicon(spark, root), inputs.modifiers(spark, root),
                      column="clean_text")
    once = distinct_statuses(scored.select("id_str", "created_at", "score", "_tags"))
    per_keyword = once.select("created_at", "score", F.explode("_tags").alias("_m"))
    return (per_keyword.groupBy(F.col("_m.keyword").alias("keyword"),
                           window_start(F.col("created_at"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score")))


def take_first_posts(spark: SparkSession, root: str, n: int = FIRST_POSTS) -> DataFrame:
    """The earliest ``n`` English statuses, tagged or not, ranked from 1."""
    df = ingest.filter_language(inputs.statuses(spark, root))
    top = ingest.first_posts(distinct_statuses(df.select("id_str", "created_at")), n)
    return top.select(F.col("rank").cast("int").alias("rank"), "id_str", "created_at")


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily statuses per language and whether the English filter keeps them."""
    df = inputs.statuses(spark, root).where(F.col("created_at").isNotNull())
    once = distinct_statuses(df.select("id_str", F.to_date("created_at").alias("day"), "lang"))
    counts = once.groupBy("day", "lang").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("kept", F.coalesce(F.col("lang") == "en", F.lit(False)))


# Checks of a usable status, in the order they are reported.
STATUS_CHECKS = [
    ("bad_id", "id_str is not 1 to 19 ASCII digits"),
    ("no_time", "created_at is null"),
    ("no_user", "user, user.id_str or user.screen_name is null"),
    ("no_text", "text is null"),
    ("no_full_text", "truncated is true and extended_tweet.full_text is null"),
]


def status_problem(df: DataFrame) -> F.Column:
    """The first failing check of a status, or null when it is usable."""
    user = F.col("user")
    return (F.when(~F.coalesce(F.regexp_like(F.col("id_str"), F.lit(r"^[0-9]{1,19}\z")), F.lit(False)),
                   F.lit("bad_id"))
            .when(F.col("created_at").isNull(), F.lit("no_time"))
            .when(user.isNull() | user.getField("id_str").isNull() | user.getField("screen_name").isNull(),
                  F.lit("no_user"))
            .when(F.col("text").isNull(), F.lit("no_text"))
            .when(F.coalesce(F.col("truncated"), F.lit(False))
                  & F.col("extended_tweet").getField("full_text").isNull(), F.lit("no_full_text")))


def validate_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Every status with the reason it is unusable (null when usable)."""
    df = inputs.statuses(spark, root)
    return df.select("id_str", status_problem(df).alias("reason"))


def run_validate_statuses(spark: SparkSession, statuses_path: str, quarantine_path: str,
                          batch_id: int | None = None) -> DataFrame:
    """Write the unusable statuses with their reasons to quarantine; return the usable ones.

    The quarantine is written at once; the usable statuses are read when the
    caller asks for them, which is a second pass over the files.
    """
    df = read_statuses(spark, statuses_path)
    checked = df.withColumn("reason", status_problem(df))
    write_quarantine(checked.where(F.col("reason").isNotNull()), quarantine_path, batch_id)
    return checked.where(F.col("reason").isNull()).drop("reason")


# Reference SQL (DuckDB, tables registered as views under their names).

_FULL_TEXT = "CASE WHEN truncated THEN extended_tweet.full_text ELSE text END"
_HAY = f"lower(coalesce({_FULL_TEXT}, '') || chr(10) || coalesce(\"user\".screen_name, ''))"
_WS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

ENGLISH_STATUSES_SQL = "SELECT id_str, created_at, lang, \"user\".id_str AS user_id FROM statuses WHERE lang = 'en'"
FLATTEN_STATUSES_SQL = f"""
SELECT id_str AS tweet_id, created_at, "user".screen_name AS user_name, "user".id_str AS user_id,
       starts_with(text, 'R') AS retweet, {_FULL_TEXT} AS tweet_body, lang FROM statuses
"""
FLAG_RETWEETS_SQL = "SELECT DISTINCT id_str, starts_with(text, 'R') AS retweet FROM statuses"
FLAG_RETWEETS_STRICT_SQL = "SELECT DISTINCT id_str, starts_with(text, 'RT @') AS retweet FROM statuses"
CLEAN_POST_TEXT_SQL = f"""
SELECT DISTINCT id_str,
  regexp_replace(regexp_replace(regexp_replace({_FULL_TEXT}, '(?:RT @|https|[@#])[^{_WS}]+', '', 'g'),
                                '[ \\n]+', ' ', 'g'), '[{_WS}]+\\z', '', 'g') AS clean_text
FROM statuses
"""
TAKE_FIRST_POSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at, TRY_CAST(id_str AS HUGEINT), id_str) AS INTEGER) AS rank,
       id_str, created_at
FROM (SELECT DISTINCT id_str, created_at FROM statuses WHERE lang = 'en' AND created_at IS NOT NULL)
ORDER BY created_at, TRY_CAST(id_str AS HUGEINT), id_str LIMIT 20
"""
LANGUAGE_MIX_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, lang, count(*) AS n, coalesce(lang = 'en', false) AS kept
FROM (SELECT DISTINCT id_str, created_at, lang FROM statuses WHERE created_at IS NOT NULL) GROUP BY ALL
"""
VALIDATE_STATUSES_SQL = """
SELECT id_str, CASE
  WHEN NOT coalesce(regexp_full_match(id_str, '[0-9]{1,19}'), false) THEN 'bad_id'
  WHEN created_at IS NULL THEN 'no_time'
  WHEN "user" IS NULL OR "user".id_str IS NULL OR "user".screen_name IS NULL THEN 'no_user'
  WHEN text IS NULL THEN 'no_text'
  WHEN coalesce(truncated, false) AND extended_tweet.full_text IS NULL THEN 'no_full_text'
END AS reason FROM statuses
"""
TAG_FIRST_KEYWORD_LITERAL_SQL = f"""
SELECT DISTINCT id_str, CASE
  WHEN contains({_HAY}, '#rinkrivals') THEN '#RinkRivals'
  WHEN contains({_HAY}, 'group f') THEN 'Group F'
  WHEN contains({_HAY}, 'u.s. tour') THEN 'U.S. Tour'
  WHEN contains({_HAY}, '$nrth') THEN '$NRTH'
  WHEN contains({_HAY}, 'c++ night') THEN 'C++ Night'
END AS tags FROM statuses
"""
