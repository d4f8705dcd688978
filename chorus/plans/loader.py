"""The loader job: scored messages to stored time-series points.

Messages are parsed and validated once; untagged posts are dropped (they
are not errors) and every tagged post becomes one point.  Points are
appended to the store partitioned by day and load batch; the store's upsert
is resolved when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import messages as M
from chorus.operators.points import drop_untagged, to_points
from chorus.plans import inputs
from chorus.sources import tables as T
from chorus.sources.store import PointStore

SCORED_OUT = ("tweet_id", "created_at", "user_name", "user_id", "retweet", "tweet_body", "tags", "score")
POINT_OUT = ("measurement", "tag", "time", "tweet_id", "user_id", "score", "retweet", "day")


def parsed_scored(messages: DataFrame) -> DataFrame:
    """Accepted scored messages with position and typed fields."""
    return M.accepted(M.parse_scored(messages))


def parse_scored_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every scored message the loader can store, typed."""
    return parsed_scored(inputs.scored_messages(spark, root)).select("partition", "offset", *SCORED_OUT)


def quarantine_bad_scored_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every scored message the loader cannot store, with its raw bytes."""
    return M.rejected(M.parse_scored(inputs.scored_messages(spark, root))).select(
        "partition", "offset", "timestamp", "value")


def drop_untagged_posts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted scored messages that carry a tag."""
    return drop_untagged(parsed_scored(inputs.scored_messages(spark, root))).select(
        "partition", "offset", "tweet_id", "tags")


def scored_to_points(spark: SparkSession, root: str) -> DataFrame:
    """Each tagged scored message as a point, with its position in the topic."""
    tagged = drop_untagged(parsed_scored(inputs.scored_messages(spark, root)))
    return to_points(tagged, keep=("partition", "offset")).drop("day")


def load_scored_points(spark: SparkSession, root: str) -> DataFrame:
    """One point per tagged accepted scored message."""
    return to_points(drop_untagged(parsed_scored(inputs.scored_messages(spark, root)))).select(*POINT_OUT)


def load_batch(messages: DataFrame, points_path: str, rejects_dir: str, batch_id: int,
               cache: bool = False) -> None:
    """Load one batch of scored messages into the point store.

    Rejected messages go to quarantine; points land in this batch's
    own folder.  A re-run replaces both outputs whole.
    """
    parsed = M.parse_scored(messages)
    if cache:
        parsed = parsed.persist()
    try:
        T.write_points(to_points(drop_untagged(M.accepted(parsed))), points_path, batch_id)
        T.write_quarantine(M.rejected(parsed), rejects_dir, batch_id)
    finally:
        parsed.unpersist()


def run_load_job(spark: SparkSession, messages_path: str, points_path: str, rejects_dir: str,
                 batch_id: int = 0) -> None:
    """Batch loader over a landed topic folder."""
    load_batch(T.read_messages(spark, messages_path), points_path, rejects_dir, batch_id)


def backfill_points(messages: DataFrame, points_path: str, rejects_dir: str) -> DataFrame:
    """Add the points of messages that the loader missed to the store at ``points_path``; return them.

    The whole topic is compared with the store in all columns of a point, so
    nobody has to know when the loader was down.  Stored points stay as they
    are, a message delivered twice gives one point, and a second run adds none.
    """
    parsed, store = M.parse_scored(messages), PointStore(messages.sparkSession, points_path)
    batch_id = store.next_batch()
    missing = to_points(drop_untagged(M.accepted(parsed))).select(*POINT_OUT).subtract(store.points().select(*POINT_OUT))
    store.load(missing, batch_id)
    T.write_quarantine(M.rejected(parsed), rejects_dir, batch_id)
    return store.points().where(F.col("batch_id") == batch_id).select(*POINT_OUT)
