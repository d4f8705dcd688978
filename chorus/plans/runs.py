"""Whole job runs over a folder of tables.

Each run writes what its job has to write, into a fresh folder under the
cluster's shared one, and returns what a later job would read there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import messages as M
from chorus.operators.ingest import filter_language, with_full_text
from chorus.operators.rising import rising_names, trend_lists
from chorus.plans import consumer, inputs, loader, producer, statuses
from chorus.plans.params import PLACE
from chorus.session import run_dir
from chorus.sources import tables as T
from chorus.sources.store import PointStore
from chorus.streaming.jobs import read_post_folder, read_scored_text

IMPORT_TASKS = 16
# The place id that stands for the whole world.
WORLD = 1


def publish_trending_posts(spark: SparkSession, root: str, woeid: int = PLACE) -> DataFrame:
    """Publish a place's trending posts as messages; return the posts they hold."""
    out = run_dir(spark, "posts")
    producer.run_ingest_job(spark, T.table_path(root, "statuses"), T.table_path(root, "trend_snapshots"), out, woeid)
    return read_post_folder(spark, out)


def store_scored_posts(spark: SparkSession, root: str) -> DataFrame:
    """Score the raw post messages into one-line JSON and quarantine the bad ones; return the scored posts."""
    work = run_dir(spark, "scored_posts")
    consumer.run_enrich_job(spark, T.table_path(root, "post_messages"), T.table_path(root, "lexicon"),
                            T.table_path(root, "modifiers"), f"{work}/scored", f"{work}/rejects", batch_id=0)
    return read_scored_text(spark, f"{work}/scored")


def store_points(spark: SparkSession, root: str) -> DataFrame:
    """Load the scored messages into a point store and quarantine the bad ones; return the stored points."""
    work = run_dir(spark, "points")
    loader.run_load_job(spark, T.table_path(root, "scored_messages"), f"{work}/points", f"{work}/rejects")
    return T.read_points(spark, f"{work}/points").select(*loader.POINT_OUT)


def _quarantined(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """Write the rejected messages to a quarantine table and read it."""
    out = run_dir(spark, "quarantine")
    T.write_quarantine(M.rejected(parsed), out)
    return spark.read.parquet(out).select("partition", "offset", "timestamp", "value")


def quarantine_post_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the raw post messages that parsing rejects; return them with their raw bytes."""
    return _quarantined(spark, M.parse_posts(inputs.post_messages(spark, root)))


def quarantine_scored_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the scored messages that the loader cannot store; return them with their raw bytes."""
    return _quarantined(spark, M.parse_scored(inputs.scored_messages(spark, root)))


def check_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the unusable statuses; return every status with its reason, null when usable."""
    statuses.run_validate_statuses(spark, T.table_path(root, "statuses"), run_dir(spark, "unusable_statuses"))
    return statuses.validate_statuses(spark, root)


def trends_from_posts(spark: SparkSession, root: str) -> DataFrame:
    """Find the names that rise most in every hour's English posts and write them as trend lists; return the names."""
    work = run_dir(spark, "trends_from_posts")
    rising_names(with_full_text(filter_language(inputs.statuses(spark, root)))).write.parquet(f"{work}/names")
    names = spark.read.parquet(f"{work}/names")
    trend_lists(names, WORLD).write.parquet(f"{work}/trend_snapshots")
    return names


def compact_point_store(spark: SparkSession, root: str) -> DataFrame:
    """Import the stored points as many small files, merge each day's files, and describe the days as read back."""
    store = PointStore(spark, run_dir(spark, "point_store"))
    # Rows of a load batch stay together, and every task leaves a file for each day, as loaders do.
    store.import_points(inputs.sentiment_points(spark, root).repartition(IMPORT_TASKS, "batch_id"))
    store.compact()
    days = store.points().groupBy("day").agg(F.count("*").alias("rows"), F.count_distinct("batch_id").alias("batches"),
                                             F.count_distinct("measurement", "tag", "time").alias("points"))
    files = [(dt.date.fromisoformat(day), sum(paths.values())) for day, paths in store.current()["tables"]["points"].items()]
    return days.join(F.broadcast(spark.createDataFrame(files, "day date, files bigint")), "day").select(
        "day", "rows", "batches", "points", "files")
