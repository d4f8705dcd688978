"""Dashboard queries over the point store: the upsert, the five panels and reports.

Every panel starts the same way: keep one measurement and a time range,
resolve the store's upsert, drop null scores.  The range and measurement
filters reach the Parquet scan (and prune ``day`` partitions) before the
upsert's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import panels as P
from chorus.operators import trends as TR
from chorus.operators.points import (
    filter_measurement,
    filter_tags,
    latest_points as upsert,
    panel_points,
    select_field,
    time_range,
)
from chorus.plans import inputs
from chorus.plans.params import (
    HISTOGRAM_TAGS,
    PANEL_TAGS,
    START,
    STOP,
    TOP_USERS,
    WEEK_START,
    WEEK_STOP,
)


def _points(spark: SparkSession, root: str, tags=None, by_tweet: bool = False,
            start=START, stop=STOP) -> DataFrame:
    return panel_points(inputs.sentiment_points(spark, root), start, stop, tags=tags, by_tweet=by_tweet)


def latest_points(spark: SparkSession, root: str) -> DataFrame:
    """One surviving point per (measurement, tag, time)."""
    return upsert(inputs.sentiment_points(spark, root))


def latest_points_by_tweet(spark: SparkSession, root: str) -> DataFrame:
    """One surviving point per (measurement, tag, time, tweet_id)."""
    return upsert(inputs.sentiment_points(spark, root), by_tweet=True)


def read_points_range(spark: SparkSession, root: str, start=WEEK_START, stop=WEEK_STOP) -> DataFrame:
    """Resolved points of one week, all measurements, null scores kept."""
    return upsert(time_range(inputs.sentiment_points(spark, root), start, stop))


def score_values_in_range(spark: SparkSession, root: str) -> DataFrame:
    """The score field of the sentiment measurement over the range."""
    return select_field(_points(spark, root))


def tag_filtered_points(spark: SparkSession, root: str, tags=PANEL_TAGS) -> DataFrame:
    """Stored points of the listed tags, exact spelling, no upsert."""
    return filter_tags(inputs.sentiment_points(spark, root), tags).select("tag", "time", "tweet_id", "score")


def trend_sentiment_panel(spark: SparkSession, root: str, tags=PANEL_TAGS, every: int = 60) -> DataFrame:
    """Mean score per listed tag per one-minute window."""
    return P.trend_sentiment(_points(spark, root, tags), STOP, every)


def trend_sentiment_30s(spark: SparkSession, root: str) -> DataFrame:
    """The trend panel with thirty-second windows."""
    return trend_sentiment_panel(spark, root, every=30)


def engagement_count_panel(spark: SparkSession, root: str) -> DataFrame:
    """Points per tag per one-minute window, for every tag."""
    return P.engagement_count(_points(spark, root), STOP, 60)


def engagement_counts_by_tweet(spark: SparkSession, root: str) -> DataFrame:
    """The engagement panel under the lossless upsert."""
    return P.engagement_count(_points(spark, root, by_tweet=True), STOP, 60)


def total_count_panel(spark: SparkSession, root: str) -> DataFrame:
    """Points per tag over the whole range."""
    return P.total_count(_points(spark, root))


def hourly_trend_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Points and mean score per tag per hour."""
    return P.windowed_summary(_points(spark, root), STOP, 3600)


def score_histogram_panel(spark: SparkSession, root: str, tags=HISTOGRAM_TAGS) -> DataFrame:
    """Per chosen tag, counts in 17 bins spanning its observed score range."""
    return P.score_histogram(_points(spark, root, tags))


def score_histogram_fixed_bounds(spark: SparkSession, root: str, tags=HISTOGRAM_TAGS) -> DataFrame:
    """Per chosen tag, counts in 17 bins on the fixed axis [-1, 1]."""
    return P.score_histogram(_points(spark, root, tags), bounds=(-1.0, 1.0))


def retweet_share_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: retweet share of points and mean score of each kind."""
    return P.retweet_share(_points(spark, root))


def tag_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day: volume, mean, extremes and distinct authors."""
    return P.daily_summary(_points(spark, root))


def top_users_per_tag(spark: SparkSession, root: str, k: int = TOP_USERS) -> DataFrame:
    """Per tag, the ten authors with the most points."""
    return P.top_users(_points(spark, root), k)


def author_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day: points, the busiest author, and the share of points they wrote.

    A share near 1 on a busy tag points to an automated account driving it.
    """
    return P.author_concentration(_points(spark, root))


def sentiment_swings(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose mean sentiment moves more than 0.3 from the tag's previous hour with points."""
    return P.sentiment_swings(_points(spark, root), STOP)


def late_point_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day, how many trend-panel windows late points touch and change."""
    points = time_range(filter_measurement(inputs.sentiment_points(spark, root)), START, STOP)
    return P.late_point_impact(points, START)


def tag_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored tags that differ from a fetched trend name only by case or surrounding spaces.

    Points under such a tag miss the dashboard's exact tag filters.  A tag that
    is itself a trend name as written is none of them.  Trend
    names are few (distinct names of the snapshots), so the join is between
    two small aggregated tables.
    """
    names = (inputs.trend_snapshots(spark, root).where(F.col("trends").isNotNull())
             .select(F.explode("trends.name").alias("trend_name")).where(F.col("trend_name").isNotNull())
             .distinct().withColumn("_norm", F.lower(F.trim("trend_name"))))
    tags = (inputs.sentiment_points(spark, root).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("_norm", F.lower(F.trim("tag"))))
    unknown = tags.join(names.select(F.col("trend_name").alias("tag")), "tag", "left_anti")
    return (unknown.join(names, "_norm")
            .select("tag", "trend_name", "n"))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per tag, exact count and approximate 10th, 50th and 90th score percentiles."""
    return P.score_quantiles(_points(spark, root))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct authors per tag and day over all stored rows."""
    return P.approx_distinct_users(filter_measurement(inputs.sentiment_points(spark, root)))


def upsert_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and day: rows, posts, points, and posts the upsert hides."""
    pts = filter_measurement(inputs.sentiment_points(spark, root))
    stats = pts.groupBy("tag", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("tweet_id").alias("posts"),
        F.countDistinct("time").alias("points"),
    )
    survivors = (upsert(pts).groupBy("tag", "day")
                 .agg(F.countDistinct("tweet_id").alias("_surviving")))
    joined = stats.join(survivors, ["tag", "day"], "left")
    return joined.select("tag", "day", "rows", "posts", "points",
                         (F.col("posts") - F.coalesce(F.col("_surviving"), F.lit(0))).alias("hidden"))


def per_place_trend_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stored volume and mean score of each place's current top five trends.

    The per-tag totals are one row per tag; the trend side is at most five
    rows per place, so the final join is between two small tables.
    """
    top = TR.top_trends(inputs.trend_snapshots(spark, root))
    stats = _points(spark, root).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))
    joined = top.join(stats, top["name"] == stats["tag"], "left")
    return joined.select("woeid", "rank", "name", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "mean_score")


def topic_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each tag was alive: start, end, points and mean score of every spell without an hour's pause."""
    return P.topic_episodes(panel_points(inputs.sentiment_points(spark, root), START, STOP))


def trend_entry_effect(spark: SparkSession, root: str) -> DataFrame:
    """A name's points and mean score in the three hours before and after it enters a place's top five."""
    points = upsert(filter_measurement(inputs.sentiment_points(spark, root)), carry=("score",)).where(F.col("score").isNotNull())
    return P.entry_effect(TR.trend_entries(inputs.trend_snapshots(spark, root)), points)


# Reference SQL (DuckDB, tables registered as views under their names).  Each
# states the query's result independently of the Spark plan above.

_RANGE = ("time >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-30 00:00:00+00'")
_STOP = "TIMESTAMPTZ '2026-03-30 00:00:00+00'"
_UPSERT_ORDER = ("length(tweet_id) DESC, tweet_id DESC, batch_id DESC, score DESC NULLS LAST, "
                 "user_id DESC, retweet DESC, day DESC")


def _resolved_sql(key: str = "measurement, tag, time", order: str = _UPSERT_ORDER, where: str = "TRUE") -> str:
    return (f"SELECT * FROM sentiment_points WHERE {where} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1")


_PANEL_WHERE = f"measurement = 'sentiment' AND {_RANGE}"
_PANEL_POINTS = f"SELECT * FROM ({_resolved_sql(where=_PANEL_WHERE)}) WHERE score IS NOT NULL"
_PANEL_POINTS_BY_TWEET = (
    "SELECT * FROM ("
    + _resolved_sql("measurement, tag, time, tweet_id",
                    "batch_id DESC, score DESC NULLS LAST, user_id DESC, retweet DESC, day DESC",
                    f"measurement = 'sentiment' AND {_RANGE}")
    + ") WHERE score IS NOT NULL")


def _window_end_sql(seconds: int) -> str:
    return (f"least(to_timestamp((floor(epoch_ms(time) / {seconds * 1000}) + 1) * {seconds}), {_STOP})")


_PANEL_TAG_LIST = "('#RinkRivals', 'Group F', '#MapleMarathon', '#LakeshoreLive', '#PuckDrop')"
_HISTOGRAM_TAG_LIST = "('#RinkRivals', 'Group F')"

LATEST_POINTS_SQL = _resolved_sql()
LATEST_POINTS_BY_TWEET_SQL = _resolved_sql(
    "measurement, tag, time, tweet_id", "batch_id DESC, score DESC NULLS LAST, user_id DESC, retweet DESC, day DESC")
READ_POINTS_RANGE_SQL = (f"SELECT * FROM ({_resolved_sql()}) WHERE time >= TIMESTAMPTZ '2026-03-09 00:00:00+00' "
                         "AND time < TIMESTAMPTZ '2026-03-16 00:00:00+00'")
SCORE_VALUES_IN_RANGE_SQL = f"SELECT tag, time, score AS value FROM ({_PANEL_POINTS})"
TAG_FILTERED_POINTS_SQL = f"SELECT tag, time, tweet_id, score FROM sentiment_points WHERE tag IN {_PANEL_TAG_LIST}"
TREND_SENTIMENT_PANEL_SQL = (f"SELECT tag, {_window_end_sql(60)} AS time, avg(score) AS mean_score "
                             f"FROM ({_PANEL_POINTS}) WHERE tag IN {_PANEL_TAG_LIST} GROUP BY ALL")
TREND_SENTIMENT_30S_SQL = (f"SELECT tag, {_window_end_sql(30)} AS time, avg(score) AS mean_score "
                           f"FROM ({_PANEL_POINTS}) WHERE tag IN {_PANEL_TAG_LIST} GROUP BY ALL")
ENGAGEMENT_COUNT_PANEL_SQL = f"SELECT tag, {_window_end_sql(60)} AS time, count(*) AS n FROM ({_PANEL_POINTS}) GROUP BY ALL"
ENGAGEMENT_COUNTS_BY_TWEET_SQL = (f"SELECT tag, {_window_end_sql(60)} AS time, count(*) AS n "
                                  f"FROM ({_PANEL_POINTS_BY_TWEET}) GROUP BY ALL")
TOTAL_COUNT_PANEL_SQL = f"SELECT tag, count(*) AS n FROM ({_PANEL_POINTS}) GROUP BY ALL"
HOURLY_TREND_SENTIMENT_SQL = (f"SELECT tag, {_window_end_sql(3600)} AS time, count(*) AS n, avg(score) AS mean_score "
                              f"FROM ({_PANEL_POINTS}) GROUP BY ALL")
SCORE_HISTOGRAM_PANEL_SQL = f"""
WITH p AS (SELECT tag, score FROM ({_PANEL_POINTS}) WHERE tag IN {_HISTOGRAM_TAG_LIST}),
s AS (SELECT tag, min(score) AS lo0, (max(score) - min(score)) / 17.0 AS w FROM p GROUP BY tag),
b AS (SELECT p.tag, s.lo0, s.w,
             CASE WHEN s.w = 0 THEN 1 ELSE least(17, 1 + floor((p.score - s.lo0) / s.w)) END::BIGINT AS bin
      FROM p JOIN s USING (tag))
SELECT tag, bin, lo0 + (bin - 1) * w AS lo, lo0 + bin * w AS hi, count(*) AS n FROM b GROUP BY tag, bin, lo0, w
"""
SCORE_HISTOGRAM_FIXED_BOUNDS_SQL = f"""
WITH b AS (SELECT tag, least(17, 1 + floor(17.0 * (score + 1) / 2))::BIGINT AS bin
           FROM ({_PANEL_POINTS}) WHERE tag IN {_HISTOGRAM_TAG_LIST})
SELECT tag, bin, -1 + (bin - 1) * (2.0 / 17) AS lo, -1 + bin * (2.0 / 17) AS hi, count(*) AS n FROM b GROUP BY tag, bin
"""
RETWEET_SHARE_PER_TAG_SQL = f"""
SELECT tag, count(*) AS n, count(*) FILTER (WHERE retweet = 1) AS retweets,
       (count(*) FILTER (WHERE retweet = 1)) / count(*) AS share,
       avg(score) FILTER (WHERE retweet = 0) AS mean_original,
       avg(score) FILTER (WHERE retweet = 1) AS mean_retweet
FROM ({_PANEL_POINTS}) GROUP BY tag
"""
TAG_SENTIMENT_SUMMARY_SQL = f"""
SELECT tag, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, avg(score) AS mean_score,
       min(score) AS min_score, max(score) AS max_score, count(DISTINCT user_id) AS users
FROM ({_PANEL_POINTS}) GROUP BY ALL
"""
TOP_USERS_PER_TAG_SQL = f"""
SELECT tag, CAST(rank AS INTEGER) AS rank, user_id, n FROM (
  SELECT tag, user_id, n, row_number() OVER (PARTITION BY tag ORDER BY n DESC, user_id ASC) AS rank
  FROM (SELECT tag, user_id, count(*) AS n FROM ({_PANEL_POINTS}) GROUP BY tag, user_id))
WHERE rank <= 10
"""
UPSERT_COLLISION_REPORT_SQL = f"""
WITH pts AS (SELECT * FROM sentiment_points WHERE measurement = 'sentiment'),
stats AS (SELECT tag, day, count(*) AS rows, count(DISTINCT tweet_id) AS posts, count(DISTINCT time) AS points
          FROM pts GROUP BY tag, day),
surv AS (SELECT tag, day, count(DISTINCT tweet_id) AS surviving
         FROM ({_resolved_sql(where="measurement = 'sentiment'")}) GROUP BY tag, day)
SELECT stats.tag, stats.day, rows, posts, points, posts - coalesce(surviving, 0) AS hidden
FROM stats LEFT JOIN surv ON stats.tag = surv.tag AND stats.day = surv.day
"""
AUTHOR_CONCENTRATION_SQL = f"""
WITH p AS (SELECT tag, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, user_id FROM ({_PANEL_POINTS})),
c AS (SELECT tag, day, user_id, count(*) AS k FROM p GROUP BY ALL),
t AS (SELECT tag, day, sum(k) AS n FROM c GROUP BY ALL),
b AS (SELECT tag, day, user_id AS top_user, k AS top_n FROM c
      QUALIFY row_number() OVER (PARTITION BY tag, day ORDER BY k DESC, user_id ASC) = 1)
SELECT t.tag, t.day, CAST(n AS BIGINT) AS n, top_user, top_n, top_n / n AS share
FROM t JOIN b ON t.tag = b.tag AND t.day = b.day
"""
SENTIMENT_SWINGS_SQL = f"""
WITH h AS (SELECT tag, {_window_end_sql(3600)} AS time, count(*) AS n, avg(score) AS mean_score
           FROM ({_PANEL_POINTS}) GROUP BY ALL),
l AS (SELECT *, lag(mean_score) OVER (PARTITION BY tag ORDER BY time) AS previous_mean FROM h)
SELECT tag, time, n, mean_score, previous_mean, mean_score - previous_mean AS change
FROM l WHERE abs(mean_score - previous_mean) > 0.3
"""
TAG_SPELLING_VARIANTS_SQL = """
WITH names AS (SELECT DISTINCT u.name AS trend_name
               FROM (SELECT unnest(trends) AS u FROM trend_snapshots WHERE trends IS NOT NULL)
               WHERE u.name IS NOT NULL),
tags AS (SELECT tag, count(*) AS n FROM sentiment_points GROUP BY tag)
SELECT tag, trend_name, n FROM tags JOIN names ON lower(trim(tag)) = lower(trim(trend_name))
WHERE tag NOT IN (SELECT trend_name FROM names)
"""
PER_PLACE_TREND_SENTIMENT_SQL = f"""
WITH latest AS (
  SELECT woeid, trends FROM trend_snapshots WHERE trends IS NOT NULL AND len(trends) > 0
  QUALIFY row_number() OVER (PARTITION BY woeid ORDER BY as_of DESC) = 1),
top AS (SELECT woeid, CAST(i AS INTEGER) AS rank, trends[i].name AS name
        FROM latest, range(1, least(len(trends), 5) + 1) AS r(i)),
stats AS (SELECT tag, count(*) AS n, avg(score) AS mean_score FROM ({_PANEL_POINTS}) GROUP BY tag)
SELECT woeid, rank, name, coalesce(n, 0) AS n, mean_score FROM top LEFT JOIN stats ON top.name = stats.tag
"""
TOPIC_EPISODES_SQL = f"""
WITH marked AS (
  SELECT tag, time, score, coalesce(time - lag(time) OVER w > INTERVAL 1 HOUR, TRUE) AS new
  FROM ({_PANEL_POINTS}) WINDOW w AS (PARTITION BY tag ORDER BY time)),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY tag ORDER BY time) AS episode FROM marked)
SELECT tag, min(time) AS began, max(time) AS ended, count(*) AS n, avg(score) AS mean_score
FROM numbered GROUP BY tag, episode
"""
TREND_ENTRY_EFFECT_SQL = f"""
WITH tops AS (
  SELECT woeid, as_of, list_distinct(list_filter(list_transform(trends[1:5], lambda t: t.name), lambda n: n IS NOT NULL)) AS names
  FROM (SELECT DISTINCT woeid, as_of, trends FROM trend_snapshots WHERE len(trends) > 0)),
pairs AS (SELECT *, lag(names) OVER (PARTITION BY woeid ORDER BY as_of) AS before FROM tops),
entries AS (SELECT woeid, as_of, unnest(list_filter(names, lambda n: NOT list_contains(before, n))) AS name
            FROM pairs WHERE before IS NOT NULL),
points AS (SELECT * FROM ({_resolved_sql(where="measurement = 'sentiment'")}) WHERE score IS NOT NULL)
SELECT woeid, as_of, name, count(*) FILTER (time < as_of) AS n_before, avg(score) FILTER (time < as_of) AS mean_before,
       count(*) FILTER (time >= as_of) AS n_after, avg(score) FILTER (time >= as_of) AS mean_after
FROM entries LEFT JOIN points ON tag = name AND time >= as_of - INTERVAL 3 HOUR AND time < as_of + INTERVAL 3 HOUR
GROUP BY ALL
"""
