"""Readers and writers for statuses, trend snapshots, topics and the point store.

Every reader declares its schema; nothing is inferred.  Topic readers accept
a format name and options, so the same code reads landed Parquet files
offline and a Kafka topic (``format="kafka"``) when the connector is on the
classpath.  Writers are idempotent per batch: re-running a batch replaces
exactly its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.schemas import EMOJI, IDIOMS, LEXICON, MESSAGE, MODIFIERS, POINT, STATUS, TREND_SNAPSHOT
from chorus.session import ensure_utc
from chorus.sources.store import PointStore


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _reader(spark: SparkSession, stream: bool):
    ensure_utc(spark)
    return spark.readStream if stream else spark.read


def read_statuses(spark: SparkSession, path: str, stream: bool = False, fmt: str = "parquet",
                  **options: str) -> DataFrame:
    """Raw statuses read against the declared nested schema."""
    return _reader(spark, stream).format(fmt).schema(STATUS).options(**options).load(path)


def read_trends(spark: SparkSession, path: str, woeid: int | None = None) -> DataFrame:
    """Trend snapshots, optionally for one place (the filter reaches the scan)."""
    df = _reader(spark, False).schema(TREND_SNAPSHOT).parquet(path)
    return df if woeid is None else df.where(F.col("woeid") == woeid)


def read_messages(spark: SparkSession, path: str | None = None, stream: bool = False,
                  fmt: str = "parquet", **options: str) -> DataFrame:
    """A landed topic (or, with ``fmt="kafka"``, a live topic) as message rows.

    For Kafka, pass ``subscribe`` and ``kafka.bootstrap.servers`` in
    ``options``; ``startingOffsets`` defaults to ``earliest``.
    """
    reader = _reader(spark, stream).format(fmt)
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return reader.options(**options).load()
    return reader.schema(MESSAGE).options(**options).load(path)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """The word-valence table."""
    return _reader(spark, False).schema(LEXICON).parquet(path)


def read_modifiers(spark: SparkSession, path: str) -> DataFrame:
    """The degree and negation word table."""
    return _reader(spark, False).schema(MODIFIERS).parquet(path)


def read_idioms(spark: SparkSession, path: str) -> DataFrame:
    """The valences of phrases."""
    return _reader(spark, False).schema(IDIOMS).parquet(path)


def read_emoji(spark: SparkSession, path: str) -> DataFrame:
    """What emoji show, in words."""
    return _reader(spark, False).schema(EMOJI).parquet(path)


def read_points(spark: SparkSession, path: str, stream: bool = False, start=None, stop=None,
                **options: str) -> DataFrame:
    """Stored points: those of a point store, or of a plain Parquet table.

    With ``start`` and ``stop`` only points in ``[start, stop)`` are read; the
    matching ``day`` range prunes partitions outside it.
    """
    store = PointStore(spark, path)
    df = store.points() if store.exists() else _reader(spark, stream).schema(POINT).options(**options).parquet(path)
    if start is not None and stop is not None:
        from chorus.operators.points import time_range

        df = time_range(df, start, stop)
    return df


def write_points(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a load batch to the point store at ``path``; a re-run replaces all that the batch wrote before."""
    PointStore(df.sparkSession, path).load(df, batch_id)


def write_posts(posts: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Publish flat posts as indented UTF-8 JSON messages to the raw post topic."""
    from chorus.operators.messages import encode_posts

    write_messages(encode_posts(posts).withColumn("topic", F.lit("twitter")), target, fmt, **options)


def write_messages(df: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Write message values to a topic folder (or a Kafka topic with ``fmt="kafka"``)."""
    if fmt == "kafka":
        df.select("value").write.format("kafka").options(**options).save()
        return
    df.write.mode("append").format(fmt).options(**options).save(target)


def write_quarantine(df: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write rejected rows, unchanged, to a quarantine table.

    A numbered batch replaces all that it wrote before; without a number the
    rows are appended.
    """
    if batch_id is None:
        df.write.mode("append").parquet(path)
        return
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/batch_id={batch_id}"))
