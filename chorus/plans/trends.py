"""Queries over trend snapshots: latest lists, top names, rank history, names as patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import trends as ops
from chorus.plans import inputs


def latest_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per place, the most recent usable trend list, exactly as stored."""
    return ops.latest_trends(inputs.trend_snapshots(spark, root)).select("woeid", "as_of", "trends")


def top_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per place, the first five names of its latest usable list, ranked."""
    return ops.top_trends(inputs.trend_snapshots(spark, root))


def trend_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Per place and name: snapshots in the top five, best rank, first and last seen."""
    return ops.trend_rank_history(inputs.trend_snapshots(spark, root))


def trend_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per place and day, how many top-five names changed between consecutive snapshots."""
    return ops.trend_churn(inputs.trend_snapshots(spark, root))


def validate_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Every trend name ever fetched, with whether it works as a tagging pattern."""
    return ops.validate_trend_names(inputs.trend_snapshots(spark, root))


# Reference SQL (DuckDB, tables registered as views under their names).

_LATEST = """
SELECT DISTINCT woeid, as_of, trends FROM trend_snapshots WHERE trends IS NOT NULL AND len(trends) > 0
QUALIFY as_of = max(as_of) OVER (PARTITION BY woeid)
"""
LATEST_TRENDS_SQL = _LATEST
TOP_TRENDS_SQL = f"""
SELECT woeid, CAST(i AS INTEGER) AS rank, trends[i].name AS name
FROM ({_LATEST}) AS l, range(1, least(len(trends), 5) + 1) AS r(i)
"""
TREND_RANK_HISTORY_SQL = """
WITH snaps AS (SELECT DISTINCT woeid, as_of, trends FROM trend_snapshots WHERE trends IS NOT NULL AND len(trends) > 0),
entries AS (SELECT woeid, as_of, trends[i].name AS name, min(i) AS rank
            FROM snaps, range(1, least(len(trends), 5) + 1) AS r(i) GROUP BY ALL)
SELECT woeid, name, count(*) AS snapshots, CAST(min(rank) AS INTEGER) AS best_rank,
       min(as_of) AS first_seen, max(as_of) AS last_seen
FROM entries GROUP BY woeid, name
"""
TREND_CHURN_SQL = """
WITH tops AS (
  SELECT woeid, as_of, list_distinct(list_filter(list_transform(trends[1:5], lambda t: t.name), lambda n: n IS NOT NULL)) AS names
  FROM (SELECT DISTINCT woeid, as_of, trends FROM trend_snapshots WHERE len(trends) > 0)),
pairs AS (SELECT *, lag(names) OVER (PARTITION BY woeid ORDER BY as_of) AS before FROM tops)
SELECT woeid, CAST(as_of AS DATE) AS day, count(*) AS comparisons,
       CAST(sum(len(list_filter(names, lambda n: NOT list_contains(before, n)))) AS BIGINT) AS entered,
       CAST(sum(len(list_filter(before, lambda n: NOT list_contains(names, n)))) AS BIGINT) AS dropped
FROM pairs WHERE before IS NOT NULL GROUP BY ALL
"""
