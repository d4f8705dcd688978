"""Approximate reports stay within their error bounds; exact reports add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from chorus.plans import dashboard, statuses


def test_distinct_users_within_bounds(spark, sf001):
    approx = {(r.tag, r.day): r.users for r in dashboard.approx_distinct_users(spark, sf001).collect()}
    pts = spark.read.parquet(f"{sf001}/sentiment_points.parquet").where(F.col("measurement") == "sentiment")
    exact = {(r.tag, r.day): r.users for r in
             pts.groupBy("tag", "day").agg(F.countDistinct("user_id").alias("users")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n <= 10 else abs(approx[k] - n) <= 0.05 * n, k


def test_quantiles_within_rank_bounds(spark, sf001):
    q = {r.tag: r for r in dashboard.approx_score_quantiles(spark, sf001).collect()}
    pts = dashboard._points(spark, sf001)
    scores = {}
    for r in pts.select("tag", "score").collect():
        scores.setdefault(r.tag, []).append(r.score)
    for tag, values in scores.items():
        values.sort()
        n = len(values)
        assert q[tag].n == n
        for p, got in ((0.1, q[tag].q10), (0.5, q[tag].q50), (0.9, q[tag].q90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), (tag, p)


def test_panel_counts_add_up(spark, sf001):
    totals = {r.tag: r.n for r in dashboard.total_count_panel(spark, sf001).collect()}
    per_minute = dashboard.engagement_count_panel(spark, sf001).groupBy("tag").agg(F.sum("n").alias("n"))
    hourly = dashboard.hourly_trend_sentiment(spark, sf001).groupBy("tag").agg(F.sum("n").alias("n"))
    assert {r.tag: r.n for r in per_minute.collect()} == totals
    assert {r.tag: r.n for r in hourly.collect()} == totals
    lossless = {(r.tag, r.time): r.n for r in dashboard.engagement_counts_by_tweet(spark, sf001).collect()}
    for r in dashboard.engagement_count_panel(spark, sf001).collect():
        assert lossless[(r.tag, r.time)] >= r.n


def test_strict_retweets_are_retweets(spark, sf001):
    loose = {r.id_str: r.retweet for r in statuses.flag_retweets(spark, sf001).collect()}
    for r in statuses.flag_retweets_strict(spark, sf001).collect():
        if r.retweet:
            assert loose[r.id_str]


def test_tag_all_smallest_rank_is_first_tag(spark, sf001):
    first = {r.id_str: r.tags for r in statuses.tag_first_keyword(spark, sf001).collect()}
    best = {}
    for r in statuses.tag_all_keywords(spark, sf001).collect():
        if r.id_str not in best or r.rank < best[r.id_str][0]:
            best[r.id_str] = (r.rank, r.keyword)
    assert all(first[i] == kw for i, (_, kw) in best.items())
    assert all(first[i] is None for i in first if i not in best)


def test_late_points_that_change_a_window(spark):
    from chorus.operators.panels import late_point_impact
    from chorus.schemas import POINT

    rows = [  # tag, time, id, score, batch (5 seconds each from midnight)
        ("A", "00:01:10", "1", 0.5, 15), ("A", "00:01:20", "2", 0.1, 400), ("A", "00:01:20", "2", 0.1, 400),
        ("A", "00:05:00", "3", 0.2, 61), ("A", "00:07:00", "4", None, 400), ("A", "00:09:00", "5", 0.3, 400),
        ("A", "00:09:30", "6", 0.3, 401), ("B", "00:01:00", "7", 0.4, 12)]
    df = spark.createDataFrame(rows, "tag string, t string, tweet_id string, score double, batch_id long").selectExpr(
        "'sentiment' AS measurement", "tag", "to_timestamp('2026-03-02 ' || t) AS time", "tweet_id", "'u' AS user_id", "score",
        "0L AS retweet", "date'2026-03-02' AS day", "batch_id").select(*[f.name for f in POINT.fields])
    got = {r.tag: tuple(r)[2:] for r in late_point_impact(df, "2026-03-02 00:00:00").collect()}
    assert got == {"A": (4, 3, 2, 4), "B": (1, 0, 0, 0)}
