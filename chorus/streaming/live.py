"""Live dashboard panels, kept as stored tables while points stream in.

The panels of a micro-batch follow from its difference.  A window's table row
holds the points that survive the store's upsert, so a batch's points meet
only those of their own windows.  What the windows lose and gain then changes
the tag's counts per score, and totals and histograms follow from these counts.
No step reads the points or windows of the past.

All tables, the stored points among them, change by one commit that also
names the micro-batch.  So readers never see half a batch, and a micro-batch
that runs again after its commit changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chorus.operators import messages as M
from chorus.operators import panels as P
from chorus.operators.points import _ts, drop_untagged, filter_measurement, latest_points, time_range, to_points
from chorus.schemas import POINT
from chorus.sources import tables as T
from chorus.sources.store import PointStore
from chorus.streaming.jobs import DEFAULT_TRIGGER, _start

# The panel tables' columns; ``part`` names the partition.  ``scores`` is what totals and histograms follow from.
TABLES = {
    "windows": "tag string, wstart long, n long, total double, "
               "points array<struct<time timestamp, tweet_id string, batch_id long, score double>>, part long",
    "scores": "tag string, score double, n long, part long",
    "totals": "tag string, n long, part long",
    "histograms": "tag string, bin long, lo double, hi double, n long, part long",
}
# Tables by tag are split into so many partitions, and windows by stretches of so many seconds.
TAG_PARTS, STRETCH = 16, 6 * 3600
EPOCH = "panels"


def _read(store: PointStore, name: str, parts: Sequence[int] | None = None, record: dict | None = None) -> DataFrame:
    return store.read(name, StructType.fromDDL(TABLES[name]), parts, record)


def read_panel(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A maintained panel table: ``windows``, ``scores``, ``totals`` or ``histograms``."""
    return _read(PointStore(spark, folder), name)


def _parts(df: DataFrame) -> list[int]:
    return [r["part"] for r in df.select("part").distinct().collect()]


def update_panels(batch: DataFrame, batch_id: int, folder: str, start, stop, every: int = 60,
                  store: PointStore | None = None, by_batch: bool = True) -> None:
    """Store one batch of points and bring the panel tables in ``folder`` up to date, in one commit.

    ``every`` must divide ``STRETCH``.  Without ``by_batch`` the load batch
    doesn't decide which of two points with the same tag, time and post stays,
    only their scores do.
    """
    store = store or PointStore(batch.sparkSession, folder)
    record = store.current()
    if record["epochs"].get(EPOCH, -1) >= batch_id:
        return
    micros = F.unix_micros("time")
    wstart = micros - F.pmod(micros, F.lit(every * 1_000_000))
    keys = ["part", "tag", "wstart"]
    wanted = time_range(filter_measurement(batch), start, stop).select(*POINT.names)
    if not by_batch:
        wanted = wanted.withColumn("batch_id", F.lit(None).cast("long"))
    changed = {"points": store.write("points", batch.select(*POINT.names), "day")}
    loads = batch.agg(F.min("batch_id"), F.max("batch_id")).first()

    # Survivors of the batch meet those of the same windows.
    fresh = (latest_points(wanted, carry=("tweet_id", "batch_id", "score")).withColumn("wstart", wstart)
             .withColumn("part", F.floor(F.col("wstart") / (STRETCH * 1_000_000)))
             .select(*keys, "time", "tweet_id", "batch_id", "score").persist())
    try:
        touched = fresh.select(*keys).distinct()
        stretches = _parts(fresh)
        windows = _read(store, "windows", stretches, record)
        before = windows.join(touched, keys, "left_semi").select(*keys, F.inline("points"))
        best = F.max(F.struct(F.length("tweet_id").alias("length"), "tweet_id", "batch_id", "score"))
        after = (before.unionByName(fresh).groupBy(*keys, "time").agg(best.alias("best"))
                 .groupBy(*keys).agg(F.count("best.score").alias("n"), F.coalesce(F.sum("best.score"), F.lit(0.0)).alias("total"),
                                     F.collect_list(F.struct("time", "best.tweet_id", "best.batch_id", "best.score"))
                                     .alias("points"))).persist()
        whole = windows.join(touched, keys, "left_anti").unionByName(after)
        changed["windows"] = store.write("windows", whole.repartition("part"), "part")

        # What the windows gain and lose changes the counts per score of their tags.
        part = F.pmod(F.xxhash64("tag"), F.lit(TAG_PARTS)).alias("part")
        gained = after.select(*keys, F.inline("points")).select("tag", "score", F.lit(1).alias("n"))
        lost = before.select("tag", "score", F.lit(-1).alias("n"))
        difference = (gained.unionByName(lost).where(F.col("score").isNotNull()).groupBy("tag", "score")
                      .agg(F.sum("n").alias("n")).where("n != 0").select("tag", "score", "n", part).persist())
        tag_parts = _parts(difference)
        scores = (_read(store, "scores", tag_parts, record).unionByName(difference)
                  .groupBy("part", "tag", "score").agg(F.sum("n").alias("n")).where("n > 0").persist())
        changed["scores"] = store.write("scores", scores.repartition("part"), "part")
        changed["totals"] = store.write("totals", scores.groupBy("part", "tag").agg(F.sum("n").alias("n")).repartition("part"), "part")
        histograms = P.histogram_of_counts(scores.select("tag", "score", "n")).select("*", part)
        changed["histograms"] = store.write("histograms", histograms.repartition("part"), "part")
        for df in (scores, difference, after):
            df.unpersist()
    finally:
        fresh.unpersist()

    rewritten = {"windows": stretches} | dict.fromkeys(("scores", "totals", "histograms"), tag_parts)

    def change(now: dict) -> None:
        store.place(now, changed["points"], *(x or 0 for x in loads))
        for name, parts in rewritten.items():
            table = now["tables"].setdefault(name, {})
            table.update({str(p): changed[name].get(str(p), {}) for p in parts})
        now["epochs"][EPOCH] = batch_id

    store.commit(change)


def live_panels(spark: SparkSession, points: DataFrame, folder: str, checkpoint: str, start, stop,
                every: int = 60, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Maintain the panel tables in ``folder`` over a stream of points."""
    store = PointStore(spark, folder)
    return _start(points, lambda batch, batch_id: update_panels(batch, batch_id, folder, start, stop, every, store),
                  checkpoint, trigger)


def live_dashboard(spark: SparkSession, messages: DataFrame, folder: str, rejects: str, checkpoint: str, start, stop,
                   every: int = 60, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """The loader and all panels as one stream of scored messages.

    Rejected messages go to quarantine.  Of points with the same tag, time and
    post the one with the greatest score counts, so the order of deliveries
    doesn't matter and a message that comes again changes nothing.
    """
    store = PointStore(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = M.parse_scored(batch).persist()
        try:
            T.write_quarantine(M.rejected(parsed), rejects, batch_id)
            points = to_points(drop_untagged(M.accepted(parsed))).withColumn("batch_id", F.lit(batch_id).cast("long"))
            update_panels(points, batch_id, folder, start, stop, every, store, by_batch=False)
        finally:
            parsed.unpersist()

    return _start(messages, handle, checkpoint, trigger)


def dashboard_tables(spark: SparkSession, folder: str, trend_tags: Sequence[str], histogram_tags: Sequence[str], stop,
                     every: int = 60) -> DataFrame:
    """All panels in one table: (panel, tag, time, bin, value, lo, hi)."""
    def rows(panel: str, df: DataFrame, value: str) -> DataFrame:
        get = lambda name, other: F.col(name) if name in df.columns else other
        edge = F.lit(None).cast("double")
        return df.select(F.lit(panel).alias("panel"), "tag", get("time", _ts(stop)).alias("time"),
                         get("bin", F.lit(0).cast("long")).alias("bin"), F.col(value).cast("double").alias("value"),
                         get("lo", edge).alias("lo"), get("hi", edge).alias("hi"))

    return (rows("trend", trend_panel(spark, folder, trend_tags, stop, every), "mean_score")
            .unionByName(rows("engagement", engagement_panel(spark, folder, stop, every), "n"))
            .unionByName(rows("total", totals_panel(spark, folder), "n"))
            .unionByName(rows("histogram", histogram_panel(spark, folder, histogram_tags), "n")))


def _label(every: int, stop) -> Column:
    return F.least(F.timestamp_micros(F.col("wstart") + F.lit(every * 1_000_000)), _ts(stop))


def trend_panel(spark: SparkSession, folder: str, tags: Sequence[str], stop, every: int = 60) -> DataFrame:
    """Mean score per listed tag and window."""
    windows = read_panel(spark, folder, "windows").where(F.col("tag").isin(list(tags)) & (F.col("n") > 0))
    return windows.select("tag", _label(every, stop).alias("time"), (F.col("total") / F.col("n")).alias("mean_score"))


def engagement_panel(spark: SparkSession, folder: str, stop, every: int = 60) -> DataFrame:
    """Points per tag and window."""
    windows = read_panel(spark, folder, "windows").where(F.col("n") > 0)
    return windows.select("tag", _label(every, stop).alias("time"), "n")


def totals_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Points per tag over the range."""
    return read_panel(spark, folder, "totals").where(F.col("n") > 0).select("tag", "n")


def histogram_panel(spark: SparkSession, folder: str, tags: Sequence[str]) -> DataFrame:
    """Counts per score bin of the listed tags."""
    return read_panel(spark, folder, "histograms").where(F.col("tag").isin(list(tags))).drop("part")


def watermarked_counts(points: DataFrame, every: str = "1 minute", lateness: str = "10 minutes") -> DataFrame:
    """Opt-in watermark mode: per-minute counts per tag, emitted once a window closes.

    Windows close ``lateness`` after the latest point time seen; later points
    are dropped.  There is no upsert in this mode, so every point counts, and
    append output holds back the windows that are still open.
    """
    sentiment = filter_measurement(points).where(F.col("score").isNotNull())
    counted = (sentiment.withWatermark("time", lateness)
               .groupBy("tag", F.window("time", every))
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.select("tag", F.col("window.end").alias("time"), "n")
