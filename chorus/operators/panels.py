"""Dashboard panels and per-tag reports over resolved points.

Windows are epoch-aligned and labelled by their end, clipped to the range
stop; empty windows are omitted.  Every aggregation groups by ``tag`` and a
time bucket (never by ``tag`` alone) so a busy tag spreads over many groups,
and all of them aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.points import _ts, latest_points

BINS = 17


def window_end(time: Column, seconds: int) -> Column:
    """End of the epoch-aligned window of ``seconds`` holding ``time``."""
    step = seconds * 1_000_000
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)) + F.lit(step))


def window_start(time: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``time``."""
    step = seconds * 1_000_000
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def window_label(time: Column, seconds: int, stop) -> Column:
    """The window's end, or ``stop`` if that is earlier."""
    return F.least(window_end(time, seconds), _ts(stop))


def trend_sentiment(points: DataFrame, stop, every: int = 60) -> DataFrame:
    """Mean score per tag per window."""
    return (points.groupBy("tag", window_label(F.col("time"), every, stop).alias("time"))
            .agg(F.avg("score").alias("mean_score")))


def engagement_count(points: DataFrame, stop, every: int = 60) -> DataFrame:
    """Number of points per tag per window."""
    return (points.groupBy("tag", window_label(F.col("time"), every, stop).alias("time"))
            .agg(F.count(F.lit(1)).alias("n")))


def windowed_summary(points: DataFrame, stop, every: int = 3600) -> DataFrame:
    """Points and mean score per tag per window."""
    return (points.groupBy("tag", window_label(F.col("time"), every, stop).alias("time"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score")))


def total_count(points: DataFrame) -> DataFrame:
    """Number of points per tag over the whole range."""
    return points.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def score_histogram(points: DataFrame, bins: int = BINS, bounds: tuple[float, float] | None = None) -> DataFrame:
    """Counts of scores per tag in ``bins`` equal bins.

    Without ``bounds`` the bins span each tag's observed minimum to maximum;
    a tag whose scores are all equal has everything in bin 1.  Either way the
    points are read once.
    """
    if bounds is not None:
        lo0, hi0 = float(bounds[0]), float(bounds[1])
        width = (hi0 - lo0) / bins
        b = F.least(F.lit(bins), F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("score") - F.lit(lo0))
                                                    / F.lit(hi0 - lo0)))
        binned = points.select("tag", b.cast("long").alias("bin"))
        counts = binned.groupBy("tag", "bin").agg(F.count(F.lit(1)).alias("n"))
        return counts.select(
            "tag", "bin",
            (F.lit(lo0) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("hi"),
            "n")
    return histogram_of_counts(points.groupBy("tag", "score").agg(F.count(F.lit(1)).alias("n")), bins)


def histogram_of_counts(values: DataFrame, bins: int = BINS) -> DataFrame:
    """The histogram over each tag's observed range, from ``n`` points per ``(tag, score)``."""
    values = values.withColumnRenamed("n", "_c")
    ranges = values.groupBy(F.col("tag").alias("_tag")).agg(F.min("score").alias("_lo0"), F.max("score").alias("_hi0"))
    ranged = (values.join(ranges, F.col("tag").eqNullSafe(F.col("_tag")))
              .withColumn("_w", (F.col("_hi0") - F.col("_lo0")) / F.lit(float(bins))))
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.lit(1) + F.floor((F.col("score") - F.col("_lo0")) / F.col("_w"))))
    counts = (ranged.select("tag", b.cast("long").alias("bin"), "_lo0", "_w", "_c")
              .groupBy("tag", "bin", "_lo0", "_w").agg(F.sum("_c").alias("n")))
    return counts.select(
        "tag", "bin",
        (F.col("_lo0") + (F.col("bin") - 1) * F.col("_w")).alias("lo"),
        (F.col("_lo0") + F.col("bin") * F.col("_w")).alias("hi"),
        "n")


def retweet_share(points: DataFrame) -> DataFrame:
    """Per tag: points, retweets, their share and mean scores of each kind."""
    rt = F.col("retweet") == 1
    return points.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(rt, F.lit(1))).alias("retweets"),
        F.avg(F.when(F.col("retweet") == 0, F.col("score"))).alias("mean_original"),
        F.avg(F.when(rt, F.col("score"))).alias("mean_retweet"),
    ).select("tag", "n", "retweets", (F.col("retweets") / F.col("n")).alias("share"),
             "mean_original", "mean_retweet")


def daily_summary(points: DataFrame) -> DataFrame:
    """Per tag and UTC day: volume, mean, extremes and distinct authors."""
    return points.groupBy("tag", F.to_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.countDistinct("user_id").alias("users"),
    )


def top_users(points: DataFrame, k: int = 10, salts: int = 16, by=("tag",)) -> DataFrame:
    """For each group (default: tag), the ``k`` authors with the most points.

    Ties go to the smaller user_id.  Counts are aggregated per (group, user)
    first.  The top-k then runs in two steps: within (group, salt)
    partitions, then per group over at most ``k * salts`` candidates, so a
    tag with millions of authors never puts them all into one window
    partition.  Every author can still win, so the result is exact.
    """
    by = list(by)
    counts = points.groupBy(*by, "user_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("user_id").asc()]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("user_id"), F.lit(salts)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_salt").orderBy(*order)))
    candidates = local.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(*by, F.col("rank").cast("int").alias("rank"), "user_id", "n")


def author_concentration(points: DataFrame) -> DataFrame:
    """Per tag and UTC day: points, the busiest author and the share they wrote.

    Counts per (tag, day, author) are aggregated first; one more aggregation
    per (tag, day) then sums them and keeps the smallest ``(-n, user_id)``,
    which is the busiest author with ties to the smaller id.  Both steps
    aggregate partially, so no join and no window is needed.
    """
    counts = (points.groupBy("tag", F.to_date("time").alias("day"), "user_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    per_day = counts.groupBy("tag", "day").agg(
        F.sum("_n").alias("n"), F.min(F.struct((-F.col("_n")).alias("_neg"), "user_id")).alias("_best"))
    return per_day.select("tag", "day", "n", F.col("_best.user_id").alias("top_user"),
                          (-F.col("_best._neg")).alias("top_n"),
                          ((-F.col("_best._neg")) / F.col("n")).alias("share"))


def sentiment_swings(points: DataFrame, stop, threshold: float = 0.3) -> DataFrame:
    """Hours whose mean score moves more than ``threshold`` from the tag's previous hour.

    The hourly means are aggregated first (partially, by tag and hour); the
    comparison window then runs over a tag's hourly rows, at most one per
    hour of the range, so its partitions are bounded by the range, not by
    the data volume.
    """
    hourly = windowed_summary(points, stop, 3600)
    prev = Window.partitionBy("tag").orderBy("time")
    with_prev = hourly.withColumn("previous_mean", F.lag("mean_score").over(prev))
    change = F.col("mean_score") - F.col("previous_mean")
    return (with_prev.where(F.abs(change) > F.lit(threshold))
            .select("tag", "time", "n", "mean_score", "previous_mean", change.alias("change")))


def topic_episodes(points: DataFrame, pause: int = 3600) -> DataFrame:
    """Spells of points per tag: a pause of more than ``pause`` seconds ends one.

    Two points of one stretch of ``pause`` seconds are always in the same
    spell, so points are first reduced to one row per tag and stretch.  The
    window then runs over these rows, whose number the time range bounds.
    """
    stretches = points.groupBy("tag", window_start(F.col("time"), pause).alias("_stretch")).agg(
        F.min("time").alias("began"), F.max("time").alias("ended"), F.count("*").alias("n"), F.sum("score").alias("_total"))
    order = Window.partitionBy("tag").orderBy("_stretch")
    rest = F.unix_micros("began") - F.unix_micros(F.lag("ended").over(order))
    numbered = (stretches.withColumn("_new", F.coalesce(rest > pause * 1_000_000, F.lit(True)).cast("int"))
                .withColumn("_episode", F.sum("_new").over(order)))
    return numbered.groupBy("tag", "_episode").agg(
        F.min("began").alias("began"), F.max("ended").alias("ended"), F.sum("n").alias("n"),
        (F.sum("_total") / F.sum("n")).alias("mean_score")).drop("_episode")


def entry_effect(entries: DataFrame, points: DataFrame, hours: int = 3) -> DataFrame:
    """For each entry ``(woeid, as_of, name)`` the name's points in the ``hours`` before and after, and their mean scores.

    Entries and points meet by name and stretch of time, so a busy tag's points
    see only the entries around them.
    """
    seconds = hours * 3600
    stretch = lambda time: F.floor(F.unix_seconds(time) / seconds)
    spread = entries.withColumn("_stretch", F.explode(F.sequence(stretch(F.col("as_of")) - 1, stretch(F.col("as_of")) + 1)))
    distance = F.unix_micros("time") - F.unix_micros("as_of")
    before = distance < 0
    near = (points.select(F.col("tag").alias("name"), "time", "score", stretch(F.col("time")).alias("_stretch"))
            .join(spread, ["name", "_stretch"]).where((distance >= -seconds * 1_000_000) & (distance < seconds * 1_000_000)))
    key = ["woeid", "as_of", "name"]
    effect = near.groupBy(*key).agg(
        F.count_if(before).alias("n_before"), F.avg(F.when(before, F.col("score"))).alias("mean_before"),
        F.count_if(~before).alias("n_after"), F.avg(F.when(~before, F.col("score"))).alias("mean_after"))
    return entries.join(effect, key, "left").select(
        *key, F.coalesce("n_before", F.lit(0)).alias("n_before"), "mean_before",
        F.coalesce("n_after", F.lit(0)).alias("n_after"), "mean_after")


def late_point_impact(points: DataFrame, first_batch, batch_seconds: int = 5, late_seconds: int = 60,
                      every: int = 60) -> DataFrame:
    """Per tag and UTC day, how many windows late points touch and change.

    Batch ``b`` was written ``b * batch_seconds`` after ``first_batch``; a
    point is late if that is more than ``late_seconds`` after its time.
    ``windows`` hold any point, ``touched`` a late one, and ``changed`` are
    those whose mean score differs without the late ones.  ``refreshes``
    counts the windows once for every batch that brought them late points.
    """
    written = F.unix_micros(_ts(first_batch)) + F.col("batch_id") * F.lit(batch_seconds * 1_000_000)
    late = F.coalesce(written - F.unix_micros("time") > F.lit(late_seconds * 1_000_000), F.lit(False))
    rows = points.withColumn("_late", late)
    start = window_start(F.col("time"), every).alias("_start")

    def means(part: DataFrame, name: str) -> DataFrame:
        return latest_points(part, carry=("score",)).groupBy("tag", start).agg(F.avg("score").alias(name))

    touched = rows.groupBy("tag", start).agg(
        F.max("_late").alias("_touched"), F.count_distinct(F.when(F.col("_late"), F.col("batch_id"))).alias("_refreshes"))
    compared = (touched.join(means(points, "_all"), ["tag", "_start"], "left")
                .join(means(rows.where(~F.col("_late")).drop("_late"), "_timely"), ["tag", "_start"], "left"))
    moved = F.coalesce(F.abs(F.col("_all") - F.col("_timely")) > 1e-9, F.col("_all").isNull() != F.col("_timely").isNull())
    return compared.groupBy("tag", F.to_date("_start").alias("day")).agg(
        F.count("*").alias("windows"), F.count_if("_touched").alias("touched"), F.count_if(moved).alias("changed"),
        F.sum("_refreshes").alias("refreshes"))


def score_quantiles(points: DataFrame, probabilities=(0.1, 0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Exact point count and approximate score quantiles per tag.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a busy tag costs no more memory than a quiet one; the rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("score", list(probabilities), accuracy)
    names = [f"q{int(round(p * 100)):02d}" for p in probabilities]
    agg = points.groupBy("tag").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("tag", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct_users(points: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct authors per tag and day with a mergeable sketch.

    The HLL sketch counts exactly while it holds few values and keeps about
    0.8% relative error (``lg_k`` 14) beyond; sketches merge partially, and
    their bytes could be stored for a live dashboard.
    """
    return points.groupBy("tag", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users"))
