"""One-pass replay of the whole incremental engagement chain.

The scheduled chain runs once per arrival day: the first day builds the five
tables, every later day merges the relation with that day's rows, then
merges user metrics, video statistics, global statistics and quality scores,
each from the rows newer than its own cursor.

Every cursor in the chain equals the relation's cursor before the day (each
table's latest timestamp is the latest watch it has consumed), so each
table's delta on a day is exactly what that day touched. That turns the
replay into aggregates and windows over (key, day) rows:

1. relation: the per-day batch relations (``relation_batches_by_arrival_day``);
   a pair's state after a day keeps that day's mean and times and ORs its
   flags over all its days so far (a window per pair);
2. users: per (user, day) sums over the touched relation rows, accumulated
   per user in day order; merged means are weighted by watches, so the mean
   after a day is cumulative sum / cumulative count;
3. videos: per (video, day) discounted rates of the touched rows, with the
   user means after that day; accumulated per video the same way, weighted
   by impressions;
4. global statistics: one row per day of statistics over the videos touched
   that day, folded in day order with the merge's coalescing rules; the
   list holds one entry per arrival day;
5. quality: per (video, day) touch, raw rates pooled by the cumulative
   impressions the merge adds, z-scores from the previous touch's rates
   (``lag``) and the score from the previous touch's z-scores.

NULL keys never match a merge, so every NULL-key row of a day is its own
table row. The result equals the day-by-day loop up to floating-point
rounding, since sums replace the loop's chained weighted means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import stats as S
from vidpulse.operators import quality as Q
from vidpulse.functions.dates import utc_date
from vidpulse.operators.relation import relation_batches_by_arrival_day
from vidpulse.sources.store import written

DAY = "_arrival_day"


def _own_rows_key(key: str) -> list[Column]:
    """Partition columns that keep one series per non-NULL key and make every
    NULL-key row of a day a series of its own."""
    return [F.col(key), F.when(F.col(key).isNull(), F.col(DAY))]


def touched_relation(events: DataFrame) -> DataFrame:
    """Relation rows as they stand after each arrival day that touched them."""
    batches = relation_batches_by_arrival_day(events)
    so_far = (
        Window.partitionBy("user_id", "video_id", F.when(F.col("user_id").isNull() | F.col("video_id").isNull(), F.col(DAY)))
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return batches.select(
        "user_id",
        "video_id",
        DAY,
        "last_watched_timestamp",
        "mean_percentage_watched",
        F.bool_or("liked").over(so_far).alias("liked"),
        F.bool_or("shared").over(so_far).alias("shared"),
    )


def user_means_by_day(touched: DataFrame) -> DataFrame:
    """Each user's like, share and watch means after each day that touched them."""
    per_day = (
        touched.where(F.col("user_id").isNotNull())
        .groupBy("user_id", DAY)
        .agg(
            F.count("mean_percentage_watched").alias("m"),
            F.sum(S.flag_as_int(F.col("liked"))).alias("likes"),
            F.sum(S.flag_as_int(F.col("shared"))).alias("shares"),
            F.sum("mean_percentage_watched").alias("watch"),
        )
    )
    so_far = Window.partitionBy("user_id").orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("m").over(so_far).cast("double")
    return per_day.select(
        "user_id",
        DAY,
        F.try_divide(F.sum("likes").over(so_far), n).alias("user_like_avg"),
        F.try_divide(F.sum("shares").over(so_far), n).alias("user_share_avg"),
        F.try_divide(F.sum("watch").over(so_far), n).alias("user_watch_percentage_avg"),
    )


def video_stats_by_day(touched: DataFrame, users: DataFrame) -> DataFrame:
    """Each video's statistics row after each day that touched it: rates,
    cumulative impressions and that day's latest watch."""
    joined = touched.join(users, ["user_id", DAY], "left")
    per_day = joined.groupBy("video_id", DAY).agg(
        F.avg(S.propensity_discount(S.flag_as_int(F.col("liked")), F.col("user_like_avg"))).alias("r_like"),
        F.avg(S.propensity_discount(S.flag_as_int(F.col("shared")), F.col("user_share_avg"))).alias("r_share"),
        F.avg(S.propensity_discount(F.col("mean_percentage_watched"), F.col("user_watch_percentage_avg"))).alias(
            "r_watch"
        ),
        F.count("user_id").alias("m"),
        F.max("last_watched_timestamp").alias("last_update_timestamp"),
    )
    order = Window.partitionBy(*_own_rows_key("video_id")).orderBy(DAY)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k = F.row_number().over(order)
    n = F.sum("m").over(so_far)
    staged = per_day.select(
        "*",
        k.alias("_k"),
        n.alias("total_impressions"),
        F.max(F.when((k >= 2) & (n == 0), F.lit(1)).otherwise(F.lit(0))).over(so_far).alias("_zero"),
        *[F.sum(F.col(r) * F.col("m")).over(so_far).alias(f"_s_{r}") for r in ("r_like", "r_share", "r_watch")],
    )
    names = {
        "r_like": "user_normalized_like_perc",
        "r_share": "user_normalized_share_perc",
        "r_watch": "user_normalized_watch_percentage_perc",
    }
    rates = [
        F.when(F.col("_k") == 1, F.col(r))
        .when(F.col("_zero") == 1, F.lit(None).cast("double"))
        .otherwise(F.col(f"_s_{r}") / F.col("total_impressions").cast("double"))
        .alias(name)
        for r, name in names.items()
    ]
    return staged.select("video_id", DAY, *rates, "total_impressions", "last_update_timestamp")


_GLOBAL_FIELDS = (
    ("likes", "user_normalized_like_perc"),
    ("shares", "user_normalized_share_perc"),
    ("watch_percentage", "user_normalized_watch_percentage_perc"),
)


def global_stats_by_day(videos: DataFrame, first_day) -> DataFrame:
    """The one-row global statistics after each arrival day: the first day's
    build, then each day's statistics of the videos it touched, folded in day
    order as the merge does (coalescing to the old value, impressions added).

    When ``first_day``, the log's first arrival day, touched no video, its build
    has only NULLs, and means and deviations stay NULL from then on."""
    aggs = []
    for name, rate in _GLOBAL_FIELDS:
        aggs += [
            F.avg(rate).alias(f"global_avg_user_normalized_{name}"),
            F.stddev_samp(rate).alias(f"global_stddev_user_normalized_{name}"),
        ]
    per_day = videos.groupBy(DAY).agg(
        *aggs,
        F.sum("total_impressions").cast("bigint").alias("total_impressions"),
        F.max("last_update_timestamp").alias("last_update_timestamp"),
    )
    fields = [DAY] + [c for c in per_day.columns if c != DAY]
    days = per_day.agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("days"))
    empty = F.struct(F.lit(first_day).alias(DAY), *[F.lit(None).cast(per_day.schema[c].dataType).alias(c) for c in fields[1:]])
    days = days.select(F.when(F.try_element_at("days", F.lit(1))[DAY] == F.lit(first_day), F.col("days")).otherwise(F.concat(F.array(empty), "days")).alias("days"))

    def fold(acc, x):
        t = acc["cur"]
        n, m = t["total_impressions"], x["total_impressions"]
        cols = [x[DAY].alias(DAY)]
        for name, _ in _GLOBAL_FIELDS:
            a, sd = f"global_avg_user_normalized_{name}", f"global_stddev_user_normalized_{name}"
            cols.append(F.coalesce(S.weighted_mean(t[a], n, x[a], m), t[a]).alias(a))
            cols.append(F.coalesce(S.pooled_stddev(t[a], t[sd], n, x[a], x[sd], m), t[sd]).alias(sd))
        cols.append((F.coalesce(n, F.lit(0)) + F.coalesce(m, F.lit(0))).cast("bigint").alias("total_impressions"))
        cols.append(F.coalesce(x["last_update_timestamp"], t["last_update_timestamp"]).alias("last_update_timestamp"))
        new = F.struct(*cols)
        return F.struct(new.alias("cur"), F.concat(acc["states"], F.array(new)).alias("states"))

    first = F.col("days")[0]
    start = F.struct(first.alias("cur"), F.array(first).alias("states"))
    states = days.select(F.aggregate(F.slice("days", 2, F.size("days")), start, fold)["states"].alias("s"))
    return states.select(F.explode("s").alias("g")).select("g.*")


def quality_after_replay(videos: DataFrame, globals_by_day: DataFrame, first_day) -> DataFrame:
    """The quality table after the last day, from each video's touches."""
    g = globals_by_day.select(
        DAY,
        *[
            c
            for name, _ in _GLOBAL_FIELDS
            for c in (
                F.col(f"global_avg_user_normalized_{name}").alias(f"g_avg_{name}"),
                S.floor_stddev(F.col(f"global_stddev_user_normalized_{name}")).alias(f"g_sd_{name}"),
            )
        ],
    )
    v = videos.join(g, DAY, "left")
    order = Window.partitionBy(*_own_rows_key("video_id")).orderBy(DAY)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k = F.row_number().over(order)
    q_imp = F.sum("total_impressions").over(so_far)
    cols = ["video_id", DAY, "last_update_timestamp", k.alias("_k"), q_imp.alias("q_imp")]
    cols.append(
        F.max(F.when((k >= 2) & (q_imp == 0), F.lit(1)).otherwise(F.lit(0))).over(so_far).alias("_zero")
    )
    for rate, un, z, name in Q.SIGNALS:
        cols.append(F.col(rate).alias(f"_v_{un}"))
        cols.append(F.sum(F.col(rate) * F.col("total_impressions")).over(so_far).alias(f"_s_{un}"))
        cols.append(S.zscore(F.col(rate), F.col(f"g_avg_{name}"), F.col(f"g_sd_{name}")).alias(f"_raw_{z}"))
        cols += [F.col(f"g_avg_{name}"), F.col(f"g_sd_{name}")]
    staged = v.select(*cols)

    pooled = [
        F.when(F.col("_k") == 1, F.col(f"_v_{un}"))
        .when(F.col("_zero") == 1, F.lit(None).cast("double"))
        .otherwise(F.col(f"_s_{un}") / F.col("q_imp").cast("double"))
        .alias(un)
        for _, un, _, _ in Q.SIGNALS
    ]
    with_un = staged.select("*", *pooled)
    first_is_build = F.col(DAY) == F.lit(first_day)
    zs = []
    for _, un, z, name in Q.SIGNALS:
        previous_un = F.lag(F.col(un)).over(order)
        zs.append(
            F.when(
                F.col("_k") == 1,
                F.when(first_is_build, F.col(f"_raw_{z}")).otherwise(F.coalesce(F.col(f"_raw_{z}"), F.lit(0.0))),
            )
            .otherwise(F.coalesce(S.zscore(previous_un, F.col(f"g_avg_{name}"), F.col(f"g_sd_{name}")), F.lit(0.0)))
            .alias(z)
        )
    with_z = with_un.select("*", *zs)
    raw_score = S.quality_score(
        F.col("_raw_normalized_like_perc"), F.col("_raw_normalized_share_perc"), F.col("_raw_normalized_watch_perc")
    )
    lagged_score = S.quality_score(
        F.lag("normalized_like_perc").over(order),
        F.lag("normalized_share_perc").over(order),
        F.lag("normalized_watch_perc").over(order),
    )
    scored = with_z.select(
        "*",
        F.when(F.col("_k") == 1, raw_score).otherwise(lagged_score).alias("ds_quality_score"),
        F.max("_k").over(Window.partitionBy(*_own_rows_key("video_id"))).alias("_last"),
    )
    return scored.where(F.col("_k") == F.col("_last")).select(
        "video_id",
        *[un for _, un, _, _ in Q.SIGNALS],
        *[z for _, _, z, _ in Q.SIGNALS],
        F.col("q_imp").cast("bigint").alias("total_impressions"),
        "last_update_timestamp",
        "ds_quality_score",
    )


def replay_engagement_quality(events: DataFrame) -> DataFrame:
    """The quality table after replaying the incremental chain once per UTC
    arrival day, drift included."""
    first = events.select(utc_date(F.min(F.col("arrived_at"))).alias("d")).first()["d"]
    # Both are read several times; written once, the log is scanned only for them.
    touched = written(touched_relation(events), "touched-pairs")
    videos = written(video_stats_by_day(touched, user_means_by_day(touched)), "touched-videos")
    return quality_after_replay(videos, global_stats_by_day(videos, first), first)
