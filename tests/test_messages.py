"""Parsing raw and scored messages: accepted rows, rejects and round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chorus.operators import messages as M
from chorus.schemas import POST_FIELDS


def msgs(spark, values):
    # Message values made up for the test; some are deliberately broken.
    rows = [("twitter", 0, i, dt.datetime(2026, 3, 4, 16, 0, 5), None if v is None else bytearray(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


RAW = [
    b'{\n  "tweet_id": "1",\n  "created_at": "2022-04-01 16:00:05+00:00",\n  "user_name": "ann",\n'
    b'  "user_id": "7",\n  "retweet": true,\n  "tweet_body": "RT @bob: good #WorldCupDraw",\n  "tags": null\n}',
    b'not json',
    b'{"tweet_id":2,"created_at":"bad","retweet":"yes","tweet_body":0,"extra":1}',
    b'',
    None,
    b'[1, 2]',
    b'{"tweet_id": "3", "created_at"',
    b'{"tweet_id": 4, "created_at": "2026-03-04T16:00:05.000Z", "tweet_body": 12, "zz": [1]}',
    b'{"tweet_id": {"a": 1}}',
    b'{"tweet_id": "5", "created_at": 17}',
    b'{"tweet_id": "6", "tags": "Caf\xff"}',
]


def test_post_parsing_accepts_and_rejects(spark):
    parsed = M.parse_posts(msgs(spark, RAW))
    ok = {r.offset: r for r in M.accepted(parsed).collect()}
    bad = {r.offset for r in M.rejected(parsed).collect()}
    assert set(ok) == {0, 7, 10} and bad == {1, 2, 3, 4, 5, 6, 8, 9}
    assert ok[0].tags is None and ok[0].retweet is True and ok[0].created_at == dt.datetime(2022, 4, 1, 16, 0, 5)
    assert ok[7].tweet_id == "4" and ok[7].tweet_body == "12" and ok[7].user_name is None
    assert ok[10].tags == "Caf�"


def test_parsing_runs_as_compiled_code(spark, sf001):
    plan = M.parse_posts(spark.read.parquet(f"{sf001}/post_messages.parquet"))._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Generate inline" in line]
    assert steps and all("*(" in line for line in steps)


def test_scored_parsing_requires_fields_and_a_decimal_score(spark):
    base = '"tweet_id":"1","created_at":"2026-03-04T16:00:05.000Z","user_id":"7","retweet":false'
    values = [("{" + base + ',"score":"-0.1207"}').encode(), ("{" + base + ',"score":"NaN"}').encode(),
              ("{" + base + ',"score":""}').encode(), ("{" + base + ',"score":"0,25"}').encode(),
              ("{" + base + "}").encode(), ("{" + base + ',"score":"0.0","tags":"A"}').encode()]
    parsed = M.parse_scored(msgs(spark, values))
    ok = {r.offset: r for r in M.accepted(parsed).collect()}
    assert set(ok) == {0, 5} and ok[0].score == -0.1207 and ok[5].tags == "A" and ok[0].tags is None


def test_numbers_keep_their_spelling(spark):
    value = b'{"other": {"tweet_id": 7}, "tweet_id": 1.50, "user_id": 1e5, "user_name": -0, "tweet_body": 12345678901234567890123456789012345678901}'
    row = M.accepted(M.parse_posts(msgs(spark, [value]))).first()
    assert (row.tweet_id, row.user_id, row.user_name) == ("1.50", "1e5", "-0")
    assert row.tweet_body == "12345678901234567890123456789012345678901"


@pytest.mark.parametrize("score,expected", [
    ("-0.1207", -0.1207), ("0", 0.0), ("1e2", 100.0), ("1e999", None), ("true", None), ("null", None), ("[0.5]", None),
])
def test_score_may_be_a_json_number(spark, score, expected):
    value = ('{"tweet_id":"1","user_id":"2","retweet":false,"created_at":"2026-03-04T16:00:05.000Z","score":%s}' % score)
    row = M.parse_scored(msgs(spark, [value.encode()])).first()
    assert (row["_accepted"], row["score"]) == (expected is not None, expected)


def test_encoded_posts_parse_back(spark):
    posts = spark.createDataFrame(
        [("1", dt.datetime(2022, 4, 1, 16, 0, 5), "ann", "7", True, 'say "hi", ok', None),
         ("2", None, None, None, None, None, "#A")],
        "tweet_id string, created_at timestamp, user_name string, user_id string, retweet boolean, "
        "tweet_body string, tags string")
    encoded = M.encode_posts(posts).select(F.lit("twitter").alias("topic"), F.lit(0).alias("partition"),
                                           F.monotonically_increasing_id().alias("offset"),
                                           F.current_timestamp().alias("timestamp"), "value")
    back = M.accepted(M.parse_posts(encoded)).select(*POST_FIELDS)
    assert sorted(back.collect(), key=str) == sorted(posts.collect(), key=str)
    text = encoded.select(F.col("value").cast("string")).first()[0]
    assert text.startswith('{\n  "tweet_id": "') and '\n  "tags": null\n}' in text


SCORED = '{"tweet_id":"1","user_id":"2","retweet":false,"created_at":"%s","score":"%s"}'


@pytest.mark.parametrize("value,ok", [
    ('{"tweet_id":"1"}', True), (' {"tweet_id":"1"} \n', True), ('{"tags":"a}]"}', True),
    # deliberately broken messages
    ('{"tweet_id":"1"} trailing junk', False), ('{"tweet_id":"1"}{"tweet_id":"2"}', False),
    ('{"tweet_id":"1"},{"tweet_id":"2"}', False), ('{"tweet_id":"1"}] junk', False), ('{"tweet_id":"1"}} junk', False),
    ('{"created_at":"2026-03-04 16:00:05+05:00"}', False), ('{"created_at":"2026-03-04 16:00:05+00:00"}', True),
])
def test_post_message_is_one_object_with_a_known_time(spark, value, ok):
    df = spark.createDataFrame([(bytearray(value.encode()),)], "value binary")
    assert M.parse_posts(df).first()["_accepted"] is ok


@pytest.mark.parametrize("time,score,ok", [
    ("2026-03-04T16:00:05.000Z", "0.5", True), ("2026-03-04T16:00:05.000Z", "1e999", False),
    ("2026-03-04T16:00:05.000Z", "0.5\\n", False), ("2026-03-04T16:00:05.000+05:00", "0.5", False),
])
def test_scored_message_has_a_finite_score(spark, time, score, ok):
    df = spark.createDataFrame([(bytearray((SCORED % (time, score)).encode()),)], "value binary")
    assert M.parse_scored(df).first()["_accepted"] is ok


def test_lateness_counts_messages_by_day_of_post_time(spark):
    rows = [("2026-03-02 10:00:00", "2026-03-02 10:00:30"), ("2026-03-02 10:00:00", "2026-03-02 10:01:00"),
            ("2026-03-02 10:00:00", "2026-03-02 10:01:01"), ("2026-03-02 23:00:00", "2026-03-03 00:30:00"),
            ("2026-03-03 00:00:00", "2026-03-04 00:00:01"), (None, "2026-03-04 00:00:01")]
    posts = spark.createDataFrame(rows, "c string, t string").selectExpr(
        "to_timestamp(c) AS created_at", "to_timestamp(t) AS timestamp")
    got = {r.day.day: tuple(r)[1:] for r in M.lateness_report(posts).collect()}
    assert got == {2: (4, 2, 1, 0, 5400.0), 3: (1, 1, 1, 1, 86401.0)}
