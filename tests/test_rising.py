"""Trending names found in posts, compared with counting every name."""

from __future__ import annotations

import datetime as dt
import random
import re

from chorus.operators.rising import rising_names

START = dt.datetime(2026, 3, 2)


def names(text: str) -> set[str]:
    tokens = [t for t in re.split(r"[^\w#@]+", re.sub(r"https?://\S*", "", text.lower())) if t]
    pairs = {f"{a} {b}" for a, b in zip(tokens, tokens[1:]) if not set("#@") & set(a + b)}
    return pairs | {t for t in tokens if t[0] == "#" and t != "#"}


def test_names_of_a_text():
    assert names("Go #Rink go, NOW https://a.b/c d") == {"#rink", "go now", "now d"}


def test_no_posts(spark):
    assert rising_names(spark.createDataFrame([], "id_str string, created_at timestamp, full_text string")).count() == 0
