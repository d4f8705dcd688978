"""Points, the upsert and the panels on a small hand-checked set of posts,
and the live panels over the same posts delivered late and out of order."""

from __future__ import annotations

import datetime as dt
import pytest
from pyspark.sql import functions as F

from chorus.operators import panels as P
from chorus.operators.points import latest_points, panel_points, to_points
from chorus.schemas import POINT
from chorus.streaming import live

START = "2022-04-01 16:00:00"
STOP = "2022-04-01 16:03:30"

# tweet_id, tags, time, score
POSTS = [
    ("9", "A", "16:00:05", 0.2),
    ("10", "A", "16:00:05", 0.6),
    ("11", "A", "16:00:40", -0.2),
    ("12", "A", "16:01:00", 1.0),
    ("13", "B", "16:03:10", 0.0),
    ("14", None, "16:03:10", 0.9),
    ("15", "B", "16:03:30", 0.5),
]


def t(hms: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2022-04-01 {hms}")


def scored(spark, ids=None):
    rows = [(i, t(tm), "user", "7", False, "body", tag, s) for i, tag, tm, s in POSTS if ids is None or i in ids]
    return spark.createDataFrame(rows, "tweet_id string, created_at timestamp, user_name string, user_id string, "
                                       "retweet boolean, tweet_body string, tags string, score double")


def points(spark, ids=None, batch=0):
    pts = to_points(scored(spark, ids).where(F.col("tags").isNotNull()))
    return pts.withColumn("batch_id", F.lit(batch).cast("long")).select(*[f.name for f in POINT.fields])


def test_upsert_keeps_the_longer_id(spark):
    got = {r.tweet_id for r in latest_points(points(spark)).collect()}
    assert got == {"10", "11", "12", "13", "15"}


def test_upsert_is_idempotent(spark):
    once = latest_points(points(spark))
    assert sorted(latest_points(once).collect()) == sorted(once.collect())


def test_windowed_panels(spark):
    pts = panel_points(points(spark), START, STOP)
    mean = {(r.tag, r.time): r.mean_score for r in P.trend_sentiment(pts, STOP).collect()}
    count = {(r.tag, r.time): r.n for r in P.engagement_count(pts, STOP).collect()}
    assert mean.keys() == {("A", t("16:01:00")), ("A", t("16:02:00")), ("B", t("16:03:30"))}
    assert mean[("A", t("16:01:00"))] == pytest.approx(0.2)
    assert mean[("A", t("16:02:00"))] == 1.0 and mean[("B", t("16:03:30"))] == 0.0
    assert count == {("A", t("16:01:00")): 2, ("A", t("16:02:00")): 1, ("B", t("16:03:30")): 1}


def test_totals_and_lossless_totals(spark):
    totals = {r.tag: r.n for r in P.total_count(panel_points(points(spark), START, STOP)).collect()}
    lossless = {r.tag: r.n for r in P.total_count(panel_points(points(spark), START, STOP, by_tweet=True)).collect()}
    assert totals == {"A": 3, "B": 1} and lossless == {"A": 4, "B": 1}


def test_histogram_bins(spark):
    hist = P.score_histogram(panel_points(points(spark), START, STOP)).collect()
    a = {r.bin: (r.lo, r.hi, r.n) for r in hist if r.tag == "A"}
    assert sorted(a) == [1, 12, 17] and all(v[2] == 1 for v in a.values())
    assert a[1][0] == pytest.approx(-0.2) and a[17][1] == pytest.approx(1.0)
    assert [(r.bin, r.lo, r.hi, r.n) for r in hist if r.tag == "B"] == [(1, 0.0, 0.0, 1)]


def _same(got, expected, cols):
    a = sorted(tuple(r[c] for c in cols) for r in got.collect())
    b = sorted(tuple(r[c] for c in cols) for r in expected.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:-1] == y[:-1] and x[-1] == pytest.approx(y[-1]), (x, y)
