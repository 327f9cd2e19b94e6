"""Per-video quality scores: z-scores of the three discounted rates against
the global statistics, combined into one score used for ranking.

The global statistics are one row, so they are attached to every video by
a broadcast join of a single row; no shuffle of the video side is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import stats as S
from vidpulse.operators.merge import upsert

COLUMNS = [
    "video_id",
    "like_percentage_un",
    "share_percentage_un",
    "watch_percentage_un",
    "normalized_like_perc",
    "normalized_share_perc",
    "normalized_watch_perc",
    "total_impressions",
    "last_update_timestamp",
    "ds_quality_score",
]
# (video rate, quality column of the raw rate, z-score column, global statistic suffix)
SIGNALS = (
    ("user_normalized_like_perc", "like_percentage_un", "normalized_like_perc", "likes"),
    ("user_normalized_share_perc", "share_percentage_un", "normalized_share_perc", "shares"),
    ("user_normalized_watch_percentage_perc", "watch_percentage_un", "normalized_watch_perc", "watch_percentage"),
)


def floored_global(global_stats: DataFrame) -> DataFrame:
    """The one global row with each deviation below 0.01 raised to 0.01 (a
    NULL stays NULL), renamed ``g_avg_<x>``/``g_sd_<x>``."""
    cols = []
    for _, _, _, name in SIGNALS:
        cols += [
            F.col(f"global_avg_user_normalized_{name}").alias(f"g_avg_{name}"),
            S.floor_stddev(F.col(f"global_stddev_user_normalized_{name}")).alias(f"g_sd_{name}"),
        ]
    return global_stats.select(*cols)


def _scored(video_stats: DataFrame, global_stats: DataFrame) -> DataFrame:
    g = F.broadcast(floored_global(global_stats))
    v = video_stats.crossJoin(g)
    cols = [F.col("video_id")]
    for rate, un, _, _ in SIGNALS:
        cols.append(F.col(rate).alias(un))
    for rate, _, z, name in SIGNALS:
        cols.append(S.zscore(F.col(rate), F.col(f"g_avg_{name}"), F.col(f"g_sd_{name}")).alias(z))
    cols += [F.col("total_impressions"), F.col("last_update_timestamp")]
    scored = v.select(*cols, *[F.col(c) for c in g.columns])
    return scored.withColumn(
        "ds_quality_score",
        S.quality_score(F.col("normalized_like_perc"), F.col("normalized_share_perc"), F.col("normalized_watch_perc")),
    )


def build_quality(video_stats: DataFrame, global_stats: DataFrame) -> DataFrame:
    """One row per video: its three rates, their z-scores against the global
    statistics (deviation floored at 0.01), impressions, timestamp and the
    quality score 3·a·b·c/(a + b + c) of the z-scores plus 120. NULL anywhere
    gives NULL."""
    return _scored(video_stats, global_stats).select(*COLUMNS)


def merge_quality(
    target: DataFrame, changed_videos: DataFrame, global_stats: DataFrame, changed_only: bool = False
) -> DataFrame:
    """Incremental update of stored quality scores.

    ``changed_videos`` are the video statistics rows newer than the target's
    cursor, scored as in the build with the current global statistics; their
    NULL z-scores become 0 after the score is computed. A matched video: each
    raw rate becomes the impression-weighted mean; z-scores are recomputed
    from the target's old rates and the current global statistics (a NULL
    or zero deviation gives 0); the score is computed from the target's old
    z-scores; impressions add; the timestamp is the source's. So z-scores lag
    one update and the score two, as in the scheduled job."""
    scored = _scored(changed_videos, global_stats)
    source = scored.select(
        "video_id",
        *[un for _, un, _, _ in SIGNALS],
        *[F.coalesce(F.col(z), F.lit(0.0)).alias(z) for _, _, z, _ in SIGNALS],
        "total_impressions",
        "last_update_timestamp",
        "ds_quality_score",
        *[F.col(c) for c in scored.columns if c.startswith("g_")],
    )
    updates = {}
    for _, un, z, name in SIGNALS:
        updates[un] = lambda t, s, un=un: S.weighted_mean(t(un), t("total_impressions"), s(un), s("total_impressions"))
        updates[z] = lambda t, s, un=un, name=name: F.coalesce(
            S.zscore(t(un), s(f"g_avg_{name}"), s(f"g_sd_{name}")), F.lit(0.0)
        )
    updates["total_impressions"] = lambda t, s: t("total_impressions") + s("total_impressions")
    updates["last_update_timestamp"] = lambda t, s: s("last_update_timestamp")
    updates["ds_quality_score"] = lambda t, s: S.quality_score(
        t("normalized_like_perc"), t("normalized_share_perc"), t("normalized_watch_perc")
    )
    return upsert(target.select(*COLUMNS), source, ["video_id"], updates, changed_only=changed_only).select(*COLUMNS)
