"""The writing jobs: what they write reads back as the matching query's result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chorus.operators import messages as M
from chorus.plans import loader, runs, statuses
from chorus.plans.loader import POINT_OUT
from chorus.session import run_dir
from chorus.sources import tables
from chorus.sources.tables import table_path


def same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loader_job_rerun_replaces_its_batch(spark, sf001):
    base = run_dir(spark, "test-load")
    for _ in range(2):
        loader.run_load_job(spark, table_path(sf001, "scored_messages"), f"{base}/points", f"{base}/rejects", 7)
    stored = tables.read_points(spark, f"{base}/points")
    same_multiset(stored.select(*POINT_OUT), loader.load_scored_points(spark, sf001))
    assert [r.batch_id for r in stored.select("batch_id").distinct().collect()] == [7]


def test_status_validation_job_splits_usable_and_quarantined(spark, sf001):
    q = run_dir(spark, "test-validate") + "/quarantine"
    usable = statuses.run_validate_statuses(spark, table_path(sf001, "statuses"), q)
    checked = statuses.validate_statuses(spark, sf001)
    assert usable.count() == checked.where(F.col("reason").isNull()).count()
    assert spark.read.parquet(q).count() == checked.where(F.col("reason").isNotNull()).count()


def test_ranged_read_prunes_day_partitions(spark, sf001):
    import contextlib
    import io

    from chorus.sources.tables import read_points, write_points

    store = run_dir(spark, "test-store") + "/points"
    write_points(loader.load_scored_points(spark, sf001), store, 1)
    week = read_points(spark, store, start="2026-03-09 00:00:00", stop="2026-03-16 00:00:00")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        week.explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in buf.getvalue()
    days = {r.day.isoformat() for r in week.select("day").distinct().collect()}
    assert days and min(days) >= "2026-03-09" and max(days) <= "2026-03-16"
    times = week.agg(F.min("time").alias("a"), F.max("time").alias("b")).first()
    assert times.a.isoformat() >= "2026-03-09" and times.b.isoformat() < "2026-03-16"


def test_rerun_with_fewer_days_and_no_rejects_leaves_no_old_rows(spark, sf001):
    base = run_dir(spark, "test-rerun")
    messages = tables.read_messages(spark, table_path(sf001, "scored_messages"))
    loader.load_batch(messages, f"{base}/points", f"{base}/rejects", 1)
    loader.load_batch(messages, f"{base}/points", f"{base}/rejects", 2)
    good = M.parse_scored(messages).where("_accepted AND created_at < '2026-03-05'").select(*messages.columns)
    loader.load_batch(good, f"{base}/points", f"{base}/rejects", 1)
    stored = tables.read_points(spark, f"{base}/points")
    assert stored.where("batch_id = 1").agg(F.max("day")).first()[0].isoformat() == "2026-03-04"
    assert stored.where("batch_id = 2").count() == loader.load_scored_points(spark, sf001).count()
    assert [r.batch_id for r in spark.read.parquet(f"{base}/rejects").select("batch_id").distinct().collect()] == [2]


def test_spelling_variants_leave_out_exact_trend_names(spark, tmp_path):
    from chorus.plans.dashboard import tag_spelling_variants

    spark.sql("SELECT 1L AS woeid, timestamp'2026-03-02' AS as_of, array(named_struct('name', '#A', 'query', 'a', "
              "'tweet_volume', 1L), named_struct('name', '#A ', 'query', 'a', 'tweet_volume', 1L)) AS trends"
              ).write.parquet(f"{tmp_path}/trend_snapshots.parquet")
    spark.createDataFrame([("#A",), ("#a",)], "tag string").write.parquet(f"{tmp_path}/sentiment_points.parquet")
    assert sorted(map(tuple, tag_spelling_variants(spark, str(tmp_path)).collect())) == [("#a", "#A", 1), ("#a", "#A ", 1)]


@pytest.mark.parametrize("run,query", [
    (runs.store_points, loader.load_scored_points),
    (runs.quarantine_scored_messages, loader.quarantine_bad_scored_messages),
    (runs.check_statuses, statuses.validate_statuses),
])
def test_run_returns_what_its_query_describes(spark, sf001, run, query):
    written, expected = run(spark, sf001), query(spark, sf001)
    assert written.dtypes == expected.dtypes
    same_multiset(written, expected)
