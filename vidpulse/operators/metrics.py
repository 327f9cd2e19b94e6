"""Per-user metrics, per-video statistics and the one-row global statistics.

Builds are aggregates of the relation. Merges pool a stored summary with the
summary of relation rows newer than the table's cursor, with weighted means
and pooled deviations. The merges keep the scheduled jobs' arithmetic,
including two known drifts: a rewatched pair is counted again, and a
video's cumulative impressions are pooled again as if they were new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import stats as S
from vidpulse.operators.merge import merge_singleton, upsert

USER_METRICS_COLUMNS = [
    "user_id",
    "user_like_avg",
    "user_like_stddev",
    "user_normalized_like_avg",
    "user_normalized_like_stddev",
    "total_likes",
    "user_share_avg",
    "user_share_stddev",
    "user_normalized_share_avg",
    "user_normalized_share_stddev",
    "total_shares",
    "user_watch_percentage_avg",
    "user_watch_percentage_stddev",
    "user_normalized_watch_percentage_avg",
    "user_normalized_watch_percentage_stddev",
    "total_watches",
    "last_update_timestamp",
]
# The three per-user signals: name in the output, and its total column.
USER_SIGNALS = (("like", "total_likes"), ("share", "total_shares"), ("watch_percentage", "total_watches"))

VIDEO_STATS_COLUMNS = [
    "video_id",
    "user_normalized_like_perc",
    "user_normalized_share_perc",
    "user_normalized_watch_percentage_perc",
    "total_impressions",
    "last_update_timestamp",
]
VIDEO_RATES = (
    "user_normalized_like_perc",
    "user_normalized_share_perc",
    "user_normalized_watch_percentage_perc",
)

GLOBAL_STATS_COLUMNS = [
    "global_avg_user_normalized_likes",
    "global_stddev_user_normalized_likes",
    "global_avg_user_normalized_shares",
    "global_stddev_user_normalized_shares",
    "global_avg_user_normalized_watch_percentage",
    "global_stddev_user_normalized_watch_percentage",
    "total_impressions",
    "last_update_timestamp",
]
# Global statistic suffix for each video rate.
GLOBAL_OF_RATE = {
    "user_normalized_like_perc": "likes",
    "user_normalized_share_perc": "shares",
    "user_normalized_watch_percentage_perc": "watch_percentage",
}


# ---------------------------------------------------------------- user metrics


def build_user_metrics(relation: DataFrame) -> DataFrame:
    """Like, share and watch statistics per user of the relation.

    Per relation row like and share are 1/0 (a NULL flag is 0) and watch is
    mean_percentage_watched. For each signal: mean, sample deviation (NULL
    for one row), the normalized forms avg·(1 − avg) and (1 − avg)·sd, and a
    total (sums for likes and shares, non-NULL watch count for watches). NULL
    user ids form one group."""
    r = relation.select(
        "user_id",
        S.flag_as_int(F.col("liked")).alias("like"),
        S.flag_as_int(F.col("shared")).alias("share"),
        F.col("mean_percentage_watched").alias("watch_percentage"),
        "last_watched_timestamp",
    )
    agg = r.groupBy("user_id").agg(
        F.avg("like").alias("user_like_avg"),
        F.stddev_samp("like").alias("user_like_stddev"),
        F.sum("like").cast("bigint").alias("total_likes"),
        F.avg("share").alias("user_share_avg"),
        F.stddev_samp("share").alias("user_share_stddev"),
        F.sum("share").cast("bigint").alias("total_shares"),
        F.avg("watch_percentage").alias("user_watch_percentage_avg"),
        F.stddev_samp("watch_percentage").alias("user_watch_percentage_stddev"),
        F.count("watch_percentage").alias("total_watches"),
        F.max("last_watched_timestamp").alias("last_update_timestamp"),
    )
    return _with_user_normalized(agg, lambda c: F.col(c)).select(*USER_METRICS_COLUMNS)


def _with_user_normalized(df: DataFrame, col) -> DataFrame:
    extra = []
    for sig, _ in USER_SIGNALS:
        avg = col(f"user_{sig}_avg")
        sd = col(f"user_{sig}_stddev")
        extra += [
            S.normalized_avg(avg).alias(f"user_normalized_{sig}_avg"),
            S.normalized_stddev(avg, sd).alias(f"user_normalized_{sig}_stddev"),
        ]
    return df.select("*", *extra)


def merge_user_metrics(target: DataFrame, source: DataFrame, changed_only: bool = False) -> DataFrame:
    """Pools newer per-user statistics (``source``, built over relation rows
    newer than the target's cursor) into the stored ones.

    With n and m the two total_watches, means become weighted means and
    deviations pooled deviations (NULL if either side's is NULL); totals add;
    the timestamp is the source's. The six normalized columns are recomputed
    from the target's old mean and deviation, so they lag one update. New
    users are inserted as built."""
    updates = {}
    for sig, total in USER_SIGNALS:
        avg, sd = f"user_{sig}_avg", f"user_{sig}_stddev"

        def mean_update(t, s, avg=avg):
            return S.weighted_mean(t(avg), t("total_watches"), s(avg), s("total_watches"))

        def sd_update(t, s, avg=avg, sd=sd):
            return S.pooled_stddev(t(avg), t(sd), t("total_watches"), s(avg), s(sd), s("total_watches"))

        def norm_avg(t, s, avg=avg):
            return S.normalized_avg(t(avg))

        def norm_sd(t, s, avg=avg, sd=sd):
            return S.normalized_stddev(t(avg), t(sd))

        updates[avg] = mean_update
        updates[sd] = sd_update
        updates[f"user_normalized_{sig}_avg"] = norm_avg
        updates[f"user_normalized_{sig}_stddev"] = norm_sd
        if total != "total_watches":
            updates[total] = lambda t, s, total=total: t(total) + s(total)
    updates["total_watches"] = lambda t, s: t("total_watches") + s("total_watches")
    updates["last_update_timestamp"] = lambda t, s: s("last_update_timestamp")
    return upsert(
        target.select(*USER_METRICS_COLUMNS), source.select(*USER_METRICS_COLUMNS), ["user_id"], updates, changed_only=changed_only
    )


# ----------------------------------------------------------------- video stats


def build_video_stats(relation: DataFrame, user_metrics: DataFrame) -> DataFrame:
    """Per-video engagement, each viewer's like, share and watch discounted by
    that viewer's own habits: (1 − coalesce(user mean, 1))·value, so a viewer
    without metrics contributes 0. Rates are means over the video's relation
    rows; impressions count rows with a user id.

    The join to user metrics is on user_id with plain equality (a NULL id
    never matches) and the metrics side has one row per id, so it never
    multiplies rows; a hot viewer is split by adaptive skew-join handling."""
    users = user_metrics.where(F.col("user_id").isNotNull()).select(
        "user_id", "user_like_avg", "user_share_avg", "user_watch_percentage_avg"
    )
    joined = relation.select(
        "user_id", "video_id", "liked", "shared", "mean_percentage_watched", "last_watched_timestamp"
    ).join(users, "user_id", "left")
    contributions = joined.select(
        "video_id",
        "user_id",
        "last_watched_timestamp",
        S.propensity_discount(S.flag_as_int(F.col("liked")), F.col("user_like_avg")).alias("like_c"),
        S.propensity_discount(S.flag_as_int(F.col("shared")), F.col("user_share_avg")).alias("share_c"),
        S.propensity_discount(F.col("mean_percentage_watched"), F.col("user_watch_percentage_avg")).alias(
            "watch_c"
        ),
    )
    return contributions.groupBy("video_id").agg(
        F.avg("like_c").alias("user_normalized_like_perc"),
        F.avg("share_c").alias("user_normalized_share_perc"),
        F.avg("watch_c").alias("user_normalized_watch_percentage_perc"),
        F.count("user_id").alias("total_impressions"),
        F.max("last_watched_timestamp").alias("last_update_timestamp"),
    )


def merge_video_stats(target: DataFrame, source: DataFrame, changed_only: bool = False) -> DataFrame:
    """Impression-weighted update of stored video statistics with the
    statistics of newer relation rows: rates become weighted means by
    impressions (NULL when both are 0), impressions add and the timestamp is
    the source's. A rewatched pair adds its impressions again."""
    updates = {
        r: (lambda t, s, r=r: S.weighted_mean(t(r), t("total_impressions"), s(r), s("total_impressions")))
        for r in VIDEO_RATES
    }
    updates["total_impressions"] = lambda t, s: t("total_impressions") + s("total_impressions")
    updates["last_update_timestamp"] = lambda t, s: s("last_update_timestamp")
    return upsert(
        target.select(*VIDEO_STATS_COLUMNS), source.select(*VIDEO_STATS_COLUMNS), ["video_id"], updates, changed_only=changed_only
    )


# ---------------------------------------------------------------- global stats


def build_global_stats(video_stats: DataFrame) -> DataFrame:
    """One row: unweighted mean and sample deviation of each video rate across
    videos (the NULL-id video included, NULL rates skipped), total
    impressions and the latest update time."""
    aggs = []
    for rate, name in GLOBAL_OF_RATE.items():
        aggs += [
            F.avg(rate).alias(f"global_avg_user_normalized_{name}"),
            F.stddev_samp(rate).alias(f"global_stddev_user_normalized_{name}"),
        ]
    aggs += [
        F.sum("total_impressions").cast("bigint").alias("total_impressions"),
        F.max("last_update_timestamp").alias("last_update_timestamp"),
    ]
    return video_stats.agg(*aggs).select(*GLOBAL_STATS_COLUMNS)


def merge_global_stats(target: DataFrame, changed_videos: DataFrame) -> DataFrame:
    """Pools the statistics of recently changed videos into the one stored row.

    ``changed_videos`` are the video statistics rows newer than the target's
    cursor. Each mean becomes coalesce(weighted mean, old) and each deviation
    coalesce(pooled deviation, old), weighted by impressions as doubles;
    impressions add (NULL as 0); the timestamp is coalesce(new, old). An
    empty change set leaves the row as it was; an empty target takes the new
    row. A video's cumulative impressions are pooled again on every change."""
    source = build_global_stats(changed_videos.where(F.col("total_impressions").isNotNull()))
    updates = {}
    for name in GLOBAL_OF_RATE.values():
        avg, sd = f"global_avg_user_normalized_{name}", f"global_stddev_user_normalized_{name}"
        updates[avg] = lambda t, s, avg=avg: F.coalesce(
            S.weighted_mean(t(avg), t("total_impressions"), s(avg), s("total_impressions")), t(avg)
        )
        updates[sd] = lambda t, s, avg=avg, sd=sd: F.coalesce(
            S.pooled_stddev(t(avg), t(sd), t("total_impressions"), s(avg), s(sd), s("total_impressions")),
            t(sd),
        )
    updates["total_impressions"] = lambda t, s: F.coalesce(t("total_impressions"), F.lit(0)) + F.coalesce(
        s("total_impressions"), F.lit(0)
    )
    updates["last_update_timestamp"] = lambda t, s: F.coalesce(s("last_update_timestamp"), t("last_update_timestamp"))
    return merge_singleton(target.select(*GLOBAL_STATS_COLUMNS), source, updates)
