"""The time-series point model: mapping posts to points and the store's upsert.

The store keys a point by ``(measurement, tag, time)``; a later write with the
same key replaces the earlier one.  Parquet has no upsert, so the writer only
appends and every reader resolves the key with :func:`latest_points`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASUREMENT = "sentiment"
POINT_KEY = ("measurement", "tag", "time")
# Columns the panels read besides the key: the rest of a point is dropped
# before the upsert's shuffle.
PANEL_COLUMNS = ("tweet_id", "user_id", "score", "retweet")


def drop_untagged(df: DataFrame, column: str = "tags") -> DataFrame:
    """Keep posts that carry a tag (empty text counts as a tag)."""
    return df.where(F.col(column).isNotNull())


def to_points(df: DataFrame, measurement: str = MEASUREMENT, keep=()) -> DataFrame:
    """Map scored posts to points: measurement, tag, time, four fields, day.

    The time is the post time at millisecond precision; ``retweet`` becomes 1
    or 0.  Other columns (body, author name) are dropped, except the columns
    named in ``keep``, which lead the output.
    """
    time = F.date_trunc("millisecond", F.col("created_at"))
    return df.select(
        *[F.col(c) for c in keep],
        F.lit(measurement).alias("measurement"),
        F.col("tags").alias("tag"),
        time.alias("time"),
        F.col("tweet_id"),
        F.col("user_id"),
        F.col("score").cast("double").alias("score"),
        F.when(F.col("retweet"), F.lit(1)).when(~F.col("retweet"), F.lit(0)).cast("long").alias("retweet"),
        F.to_date(time).alias("day"),
    )


def _survivor_order(df: DataFrame, by_tweet: bool) -> list[tuple[str, Column]]:
    """Ordering of competing rows under one key, most important first."""
    order = []
    if not by_tweet:
        order += [("_len", F.length("tweet_id")), ("tweet_id", F.col("tweet_id"))]
    if "batch_id" in df.columns:
        order.append(("batch_id", F.col("batch_id")))
    order.append(("score", F.col("score")))
    return order


def latest_points(df: DataFrame, by_tweet: bool = False, carry=None) -> DataFrame:
    """Resolve the upsert: one surviving row per key.

    The key is ``(measurement, tag, time)``, or with ``by_tweet`` also
    ``tweet_id`` (the lossless variant).  The survivor has the greatest
    ``tweet_id`` (longer ids are greater, equal lengths compare as text), then
    the greatest ``batch_id``, then the greatest score, null lowest; the
    remaining columns break any further tie, so the result is deterministic.
    The ``max`` of a struct aggregates partially on the map side, so a burst of
    points sharing one key is reduced before it is shuffled.  ``carry`` names
    the non-key columns to return (default: all); the shuffled struct holds
    only those and the ordering, each once.
    """
    key = list(POINT_KEY) + (["tweet_id"] if by_tweet else [])
    order = _survivor_order(df, by_tweet)
    rest = [c for c in df.columns if c not in key]
    wanted = rest if carry is None else [c for c in rest if c in carry]
    ordered = [name for name, _ in order]
    fields = [expr.alias(name) for name, expr in order]
    fields += [F.col(c).alias(c) for c in wanted if c not in ordered]
    best = df.groupBy(*key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) for c in key], *[F.col("_best")[c].alias(c) for c in wanted]).select(
        *[c for c in df.columns if c in key or c in wanted])


def _ts(value: str | datetime) -> Column:
    return F.lit(value).cast("timestamp") if isinstance(value, str) else F.lit(value)


def time_range(df: DataFrame, start: str | datetime, stop: str | datetime, column: str = "time",
               day: str | None = "day") -> DataFrame:
    """Rows with ``start <= time < stop``.

    When the table has a ``day`` column (the store's partition column) the
    matching day range is added, so partitions outside it are never listed.
    """
    start_c, stop_c = _ts(start), _ts(stop)
    cond = (F.col(column) >= start_c) & (F.col(column) < stop_c)
    if day and day in df.columns:
        cond = cond & (F.col(day) >= F.to_date(start_c)) & (F.col(day) <= F.to_date(stop_c))
    return df.where(cond)


def filter_measurement(df: DataFrame, name: str = MEASUREMENT) -> DataFrame:
    """Keep one measurement."""
    return df.where(F.col("measurement") == name)


def filter_tags(df: DataFrame, tags) -> DataFrame:
    """Keep rows whose tag equals a listed tag exactly (case-sensitive)."""
    return df.where(F.col("tag").isin(list(tags)))


def panel_points(points: DataFrame, start, stop, measurement: str = MEASUREMENT, tags=None,
                 by_tweet: bool = False) -> DataFrame:
    """The points every panel starts from.

    Measurement, range and tag filters are applied before the upsert (they are
    on key columns, so this is equivalent and lets them reach the scan); the
    upsert follows, and points whose score is null are dropped after it.
    """
    df = time_range(filter_measurement(points, measurement), start, stop)
    if tags is not None:
        df = filter_tags(df, tags)
    return latest_points(df, by_tweet, carry=PANEL_COLUMNS).where(F.col("score").isNotNull())


def select_field(df: DataFrame, field: str = "score") -> DataFrame:
    """The panel rows of one field: tag, time and the value."""
    return df.select("tag", "time", F.col(field).alias("value")).where(F.col("value").isNotNull())
