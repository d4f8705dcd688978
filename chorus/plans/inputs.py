"""Loading the named tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.sources import tables as T


def statuses(spark: SparkSession, root: str) -> DataFrame:
    return T.read_statuses(spark, T.table_path(root, "statuses"))


def trend_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return T.read_trends(spark, T.table_path(root, "trend_snapshots"))


def post_messages(spark: SparkSession, root: str) -> DataFrame:
    return T.read_messages(spark, T.table_path(root, "post_messages"))


def scored_messages(spark: SparkSession, root: str) -> DataFrame:
    return T.read_messages(spark, T.table_path(root, "scored_messages"))


def sentiment_points(spark: SparkSession, root: str) -> DataFrame:
    return T.read_points(spark, T.table_path(root, "sentiment_points"))


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return T.read_lexicon(spark, T.table_path(root, "lexicon"))


def modifiers(spark: SparkSession, root: str) -> DataFrame:
    return T.read_modifiers(spark, T.table_path(root, "modifiers"))


def idioms(spark: SparkSession, root: str) -> DataFrame:
    return T.read_idioms(spark, T.table_path(root, "idioms"))


def emoji(spark: SparkSession, root: str) -> DataFrame:
    return T.read_emoji(spark, T.table_path(root, "emoji"))
