"""The scorer on phrases with known scores, and its two plans agreeing."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

# A word table made up for these tests.
WORDS = [("good", 2.0), ("love", 3.2), ("bad", -2.5), ("awful", -3.0), ("Nice", 9.0), (":)", 1.5)]
MODS = [("very", "booster"), ("slightly", "dampener"), ("not", "negator"), ("don't", "negator")]

PHRASES = [
    ("good", 0.4588), ("not good", -0.3570), ("very good", 0.5095), ("GOOD game", 0.5766),
    ("good!!", 0.5550), ("good but bad", -0.5789), ("bad", -0.5423), ("slightly bad", -0.4951),
    ("love it", 0.6369), ("awful??", -0.6553), ("meh", 0.0), ("", 0.0), ("   ", 0.0), (None, None),
    ("nice", 0.0),                       # only the lower-case entry can match
    (":) ok", 0.3612),                   # emoticons keep their punctuation
    ("good, really.", 0.4588),           # edge punctuation is stripped
    ("not very good", -0.4013),          # (2.0 + 0.293) * -0.74
    ("good????", 0.6072),                # four question marks add 0.96
]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(WORDS, "token string, valence double"),
            spark.createDataFrame(MODS, "token string, kind string"))


def test_scores_in_range(spark, sf001):
    from chorus.plans.statuses import score_statuses
    s = score_statuses(spark, sf001)
    bad = s.where(F.col("score").isNotNull() & ((F.col("score") < -1) | (F.col("score") > 1))).count()
    assert bad == 0


# Idioms and emoji made up for these tests; phrases overlap, and emoji begin alike.
IDIOMS = [("not bad", 1.3), ("not bad at all", 1.9), ("at all costs", -1.0), ("good grief", -1.1)]
EMOJI = [("❤", "heart"), ("❤\ufe0f", "love"), ("\U0001f1fa\U0001f1f8", "good flag"), ("\U0001f1f8\U0001f1ea", "bad flag")]
