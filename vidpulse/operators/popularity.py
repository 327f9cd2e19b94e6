"""Global and regional popularity rankings over a trailing period.

Relation rows watched in the last ``days`` days are averaged per video (or
per video and viewer region): like = mean of liked as 1/0, watch = mean of
mean_percentage_watched. Both are turned into z-scores across videos, and
the score is the harmonic mean of the two z-scores shifted so that the
smaller one is 1 (see ``stats.harmonic_score``): it ranks disagreement
between likes and watch time, which is the ranking the product has always
published.

Plan shape: the statistics across videos are a global aggregate (one row,
broadcast), and the per-region statistics are a grouped aggregate joined
back on the region, never an unpartitioned or per-region window, so neither
all videos nor a hot region are gathered into one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import stats as S
from vidpulse.functions.dates import ts_lit
from vidpulse.session import as_utc
from vidpulse.sources.store import written

GLOBAL_SHIFTED_COLUMNS = ["video_id", "normalized_like_perc_p", "normalized_watch_perc_p", "global_popularity_score"]
GLOBAL_PLAIN_COLUMNS = ["video_id", "normalized_like_perc", "normalized_watch_perc", "global_popularity_score"]
LOCAL_COLUMNS = ["video_id", "region", "normalized_like_perc", "normalized_watch_perc", "local_popularity_score"]


def watched_since(relation: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Relation rows with last_watched_timestamp >= as_of − days (inclusive)."""
    bound = as_utc(as_of) - timedelta(days=days)
    return relation.where(F.col("last_watched_timestamp") >= ts_lit(bound))


def _per_video(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.avg(F.col("liked").cast("int")).alias("like"),
        F.avg("mean_percentage_watched").alias("watch"),
    )


def global_popularity(relation: DataFrame, as_of: datetime, days: int, shifted: bool) -> DataFrame:
    """Videos watched in the last ``days`` days, ranked by score, NULLs last.

    z = (value − mean over kept videos)/sample deviation over them, NULL when
    that deviation is 0 or NULL; a NULL z makes the row's outputs NULL. With
    ``shifted`` the outputs are the shifted z-scores
    (``normalized_like_perc_p``, ``normalized_watch_perc_p``), otherwise the
    plain ones (``normalized_like_perc``, ``normalized_watch_perc``)."""
    per_video = _per_video(watched_since(relation, as_of, days), ["video_id"])
    stats = per_video.agg(
        F.avg("like").alias("m_like"),
        F.stddev_samp("like").alias("s_like"),
        F.avg("watch").alias("m_watch"),
        F.stddev_samp("watch").alias("s_watch"),
    )
    z = per_video.crossJoin(F.broadcast(stats)).select(
        "video_id",
        S.zscore(F.col("like"), F.col("m_like"), F.col("s_like")).alias("z_like"),
        S.zscore(F.col("watch"), F.col("m_watch"), F.col("s_watch")).alias("z_watch"),
    )
    p_like, p_watch = S.shifted_pair(F.col("z_like"), F.col("z_watch"))
    scored = z.select("video_id", "z_like", "z_watch", p_like.alias("p_like"), p_watch.alias("p_watch"))
    score = S.harmonic_score(F.col("p_like"), F.col("p_watch")).alias("global_popularity_score")
    if shifted:
        out = scored.select(
            "video_id", F.col("p_like").alias("normalized_like_perc_p"), F.col("p_watch").alias("normalized_watch_perc_p"), score
        )
    else:
        both = F.col("p_like").isNotNull()
        out = scored.select(
            "video_id",
            F.when(both, F.col("z_like")).alias("normalized_like_perc"),
            F.when(both, F.col("z_watch")).alias("normalized_watch_perc"),
            score,
        )
    return out.orderBy(F.col("global_popularity_score").desc_nulls_last())


def viewer_regions(user_facts: DataFrame) -> DataFrame:
    """user_id → geo.region of the latest profile, text as stored."""
    return user_facts.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("geo.region").alias("region")
    )


def local_popularity(relation: DataFrame, user_facts: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Videos ranked within each viewer region over the last ``days`` days.

    The region is the viewer's ``geo.region`` in the latest profile; viewers
    without one form the NULL region, which has its own statistics. Within a
    region z = (value − region mean)/region sample deviation, a zero or NULL
    deviation becoming 100. Ordered by region descending, then score
    descending."""
    kept = watched_since(relation, as_of, days).select(
        "user_id", "video_id", "liked", "mean_percentage_watched"
    )
    with_region = kept.join(viewer_regions(user_facts), "user_id", "left")
    # Written once: both uses read it back, and the regions' true size is known,
    # so they are broadcast instead of gathering each region's videos in one task.
    per = written(_per_video(with_region, ["video_id", "region"]), "regional-videos")
    region_stats = per.groupBy("region").agg(
        F.avg("like").alias("m_like"),
        F.stddev_samp("like").alias("s_like"),
        F.avg("watch").alias("m_watch"),
        F.stddev_samp("watch").alias("s_watch"),
    ).withColumnRenamed("region", "r_region")
    region_stats = written(region_stats, "regions")
    joined = per.join(region_stats, per["region"].eqNullSafe(region_stats["r_region"]))

    def fallback(sd):
        return F.when(sd.isNull() | (sd == F.lit(0.0)), F.lit(S.REGION_FALLBACK_STDDEV)).otherwise(sd)

    z_like = (F.col("like") - F.col("m_like")) / fallback(F.col("s_like"))
    z_watch = (F.col("watch") - F.col("m_watch")) / fallback(F.col("s_watch"))
    z = joined.select("video_id", "region", z_like.alias("z_like"), z_watch.alias("z_watch"))
    p_like, p_watch = S.shifted_pair(F.col("z_like"), F.col("z_watch"))
    out = z.select(
        "video_id",
        "region",
        F.col("z_like").alias("normalized_like_perc"),
        F.col("z_watch").alias("normalized_watch_perc"),
        S.harmonic_score(p_like, p_watch).alias("local_popularity_score"),
    )
    return out.orderBy(F.col("region").desc_nulls_last(), F.col("local_popularity_score").desc_nulls_last())
