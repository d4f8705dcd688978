"""Posts tagged by the trends of their time, compared with trying every run."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from chorus.operators.replay import producer_runs, tag_by_runs

SNAPSHOTS = "woeid long, as_of timestamp, trends array<struct<name string, query string, tweet_volume long>>"


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(hours=hour)


def tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[^\w#@]+", text.lower()) if t]


def test_each_place_uses_its_run_at_the_posts_time(spark):
    # Trend lists and posts made up for the test; one name is no valid pattern.
    lists = [(1, 0, ["#Rink", "Group F"]), (1, 0, ["#Rink", "Group F"]), (1, 3, ["Season (Finale", "Group F"]), (1, 6, []),
             (1, 7, ["Group F", "#Rink", "Group F"]), (2, 1, ["u.s. tour", "$NRTH", "c", "d", "e", "#Rink"]),
             (2, 30, ["$NRTH", "Rink"]), (3, 5, None), (3, 500, ["Group", "Group F"])]
    snapshots = spark.createDataFrame(
        [(w, at(h), None if names is None else [(n, None, None) for n in names]) for w, h, names in lists], SNAPSHOTS)
    bodies = ["#rink and group f", "group x f", "Group F!", "ujs tour of the u.s. tour", "$nrth", "rink", "nothing", "",
              "@rink Rink #rink", "tour s u"]
    posts = [(str(k), at(h), body, name) for k, (h, body, name) in enumerate(
        (h, body, name) for h in (-1, 0, 0.5, 2.99, 3, 6.5, 7, 29, 30, 499, 501, 9000) for body in bodies for name in ("ann", "rink"))]
    df = spark.createDataFrame(posts, "id string, created_at timestamp, body string, user_name string")
    got = sorted(map(tuple, tag_by_runs(df, producer_runs(snapshots)).select("id", "woeid", "tag").collect()))

    expected = []
    for woeid in (1, 2, 3):
        runs = sorted({(h, tuple(names[:5])) for w, h, names in lists if w == woeid and names})
        for k, (start, names) in enumerate(runs):
            stop = runs[k + 1][0] if k + 1 < len(runs) else float("inf")
            if "Season (Finale" in names:
                continue
            for key, time, body, name in posts:
                held = tokens(body)
                held += [t[1:] for t in held if t[0] in "#@"]
                if start <= (time - at(0)).total_seconds() / 3600 < stop and any(set(tokens(n)) <= set(held) for n in names):
                    tag = next((n for n in names if re.search(n.lower(), f"{body}\n{name}".lower())), None)
                    expected += [(key, woeid, tag)] if tag else []
    assert got == sorted(expected) and len({woeid for _, woeid, _ in got}) == 3


def test_no_post_is_paired_with_all_runs(spark, sf001):
    from chorus.plans import statuses

    plan = statuses.trend_runs_replay(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert statuses.trend_runs_replay(spark, sf001).where(F.col("n") < 1).count() == 0
