"""Streams over the tables equal their batch jobs, across stops and restarts."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chorus.operators import messages as M
from chorus.plans import inputs
from chorus.plans.loader import POINT_OUT
from chorus.session import run_dir
from chorus.sources import tables


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def foldered(spark, sf0001) -> str:
    """The tables of sf0001, each as a folder of several files."""
    base = run_dir(spark, "test-folders")
    for name in ("post_messages", "scored_messages", "sentiment_points", "statuses", "trend_snapshots", "lexicon", "modifiers"):
        spark.read.parquet(tables.table_path(sf0001, name)).repartition(3).write.parquet(tables.table_path(base, name))
    return base


def test_rejected_and_accepted_cover_every_message(spark, sf001):
    parsed = M.parse_posts(inputs.post_messages(spark, sf001))
    total = inputs.post_messages(spark, sf001).count()
    assert M.accepted(parsed).count() + M.rejected(parsed).count() == total


def as_line(row) -> str:
    """A scored post as its record's text, written without Spark."""
    values = {k: v for k, v in row.asDict().items() if v is not None}
    if "created_at" in values:
        values["created_at"] = f"{values['created_at']:%Y-%m-%dT%H:%M:%S}.{values['created_at'].microsecond // 1000:03}Z"
    values["score"] = str(Decimal(repr(values["score"])))
    return json.dumps(values, ensure_ascii=False, separators=(",", ":"))


@pytest.mark.parametrize("score,text", [(0.5, "0.5"), (0.0, "0.0"), (-0.1207, "-0.1207"), (0.0001, "0.0001"), (1.0, "1.0"),
                                        (0.25, "0.25"), (None, None)])
def test_score_text_has_no_needless_zeros(spark, score, text):
    row = spark.createDataFrame([('a"\\\n\x01/é', score)], "tweet_body string, score double")
    for name in ("tweet_id", "user_name", "user_id", "tags"):
        row = row.withColumn(name, F.lit(None).cast("string"))
    row = row.withColumn("created_at", F.lit(None).cast("timestamp")).withColumn("retweet", F.lit(None).cast("boolean"))
    value = bytes(M.encode_scored(row).first().value).decode()
    assert value == '{"tweet_body":"a\\"\\\\\\n\\u0001/é"' + (f',"score":"{text}"' if text else "") + "}"
