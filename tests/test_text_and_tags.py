"""Cleaning, retweet flags, keyword tagging and the track rule on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from chorus.functions.text import clean_text, retweet_flag

CLEANING = [
    ("RT @bob: Great game! https://t.co/x #WorldCupDraw", " Great game!"),
    ("mail bob@example.com now", "mail bob now"),
    ("see http://a.b/c", "see http://a.b/c"),
    ("# @ https", "# @ https"),
    ("#only", ""),
    ("START @bob hi", "STA hi"),
    ("C# rocks, F#sharp", "C# rocks, F"),
    ("a\n\nb", "a b"),
    ("a\r\nb", "a\r b"),
    ("a\t\tb \t", "a\t\tb"),
    ("#tag good", " good"),
    ("#x\x1fgood", "\x1fgood"),
    ("good　", "good"),
    (None, None),
]


def test_clean_text_vectors(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    assert [got[i] for i in range(len(CLEANING))] == [e for _, e in CLEANING]


@pytest.mark.parametrize("text,loose,strict", [
    ("RT @a: hi", True, True),
    ("Really good", True, False),
    ("rt @a: hi", False, False),
    (" RT @a: hi", False, False),
    (None, None, None),
])
def test_retweet_flags(spark, text, loose, strict):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(retweet_flag("text").alias("a"), retweet_flag("text", strict=True).alias("b")).first()
    assert (row.a, row.b) == (loose, strict)
