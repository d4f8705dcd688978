"""Queries over small tables made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from chorus.plans import loader, statuses
from chorus.plans.params import PLACE
from chorus.schemas import LEXICON, MESSAGE, MODIFIERS, STATUS, TREND_SNAPSHOT

# id, time, text, language
STATUSES = [
    ("1", "12:00:10", "good #RinkRivals", "en"),
    ("1", "12:00:10", "good #RinkRivals", "en"),         # delivered twice
    ("2", "12:00:40", "bad #RinkRivals", "en"),
    ("3", "12:01:05", "good Group F", "en"),
    ("4", "12:01:06", "good #RinkRivals", "fr"),
    ("5", "12:01:07", "so good", "en"),
    ("6", "13:10:30", "love #RinkRivals Group F", "en"),  # two keywords
    ("7", "14:00:00", "F is a good group", "en"),         # both words, but not the phrase
]
GOOD, BAD, LOVE = 0.4588, -0.5423, 0.6369


def at(time: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-03 {time}")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("statuses", [(i, at(time), text, False, None, ("7", "someone"), lang) for i, time, text, lang in STATUSES], STATUS)
    write("trend_snapshots", [(PLACE, at("11:00:00"), [("#RinkRivals", "q", None), ("Group F", "q", None)])], TREND_SNAPSHOT)
    write("lexicon", [("good", 2.0), ("bad", -2.5), ("love", 3.2)], LEXICON)
    write("modifiers", [("not", "negator")], MODIFIERS)
    return folder


def rows(df) -> list[tuple]:
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in df.collect())


def test_a_post_counts_for_every_keyword_it_matches(spark, root):
    assert rows(statuses.multi_tag_sentiment(spark, root).select("keyword", "hour", "n", "mean_score")) == [
        ("#RinkRivals", at("12:00:00"), 2, round((GOOD + BAD) / 2, 6)),
        ("#RinkRivals", at("13:00:00"), 1, LOVE),
        ("Group F", at("12:00:00"), 1, GOOD),
        ("Group F", at("13:00:00"), 1, LOVE),
    ]


def test_words_of_a_phrase_apart_are_tracked_but_not_tagged(spark, root):
    assert rows(statuses.tracked_but_untagged(spark, root)) == [("7", "F is a good group")]


def test_tagged_scored_messages_become_points(spark, tmp_path):
    post = '{"tweet_id":"%s","created_at":"2026-03-03T12:00:10.000Z","user_id":"7","retweet":%s%s,"score":"%s"}'
    values = [post % ("1", "true", ',"tags":"A"', "0.5"), post % ("2", "false", "", "0.5"),
              post % ("3", "false", ',"tags":"A"', "-0.25"), post % ("4", "false", ',"tags":"A"', "high"), "{"]
    names = [f.name for f in MESSAGE.fields]
    messages = [{"topic": "scored", "partition": 0, "offset": k, "timestamp": at("12:00:11"), "value": v.encode()}
                for k, v in enumerate(values)]
    spark.createDataFrame([tuple(m.get(n) for n in names) for m in messages], MESSAGE).write.parquet(
        f"{tmp_path}/scored_messages.parquet")
    folder = str(tmp_path)
    day, time = dt.date(2026, 3, 3), at("12:00:10")
    assert rows(loader.load_scored_points(spark, folder)) == [
        ("sentiment", "A", time, "1", "7", 0.5, 1, day), ("sentiment", "A", time, "3", "7", -0.25, 0, day)]
    assert rows(loader.drop_untagged_posts(spark, folder)) == [(0, 0, "1", "A"), (0, 2, "3", "A")]
    placed = loader.scored_to_points(spark, folder).select("partition", "offset", "tag", "time", "score", "retweet")
    assert rows(placed) == [(0, 0, "A", time, 0.5, 1), (0, 2, "A", time, -0.25, 0)]
