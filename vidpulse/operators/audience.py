"""What the engagement tables are read for: viewing sessions, feed candidates,
published scores, and how far the incremental tables have drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.metadata import INDEX_METADATA_NAMES, has_names, metadata_value
from vidpulse.operators.events import engagement_rows
from vidpulse.sources.store import written

SESSION_GAP_MINUTES = 30
DAY_MICROS = 86_400_000_000
FEED_SIZE = 20
VIDEO_URI = "objstore://clipvault-media/videos/{}.mp4"


def viewing_sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per user and session of valid watches; a session ends where the
    next watch comes more than ``gap_minutes`` later.

    Sessions are first built within each user's days, so a busy account's watches
    are spread over as many groups as it has days. Only the parts that come close
    to midnight, at most two a day, are then compared and joined."""
    watches = engagement_rows(events).where(
        F.col("valid_watch") & F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    longest = gap_minutes * 60_000_000
    gap = f"{longest + 1} microseconds"  # a watch exactly at the gap still belongs
    time = F.unix_micros("timestamp")
    parts = written(
        watches.withColumn("midnight", time - F.pmod(time, F.lit(DAY_MICROS)))
        .groupBy("user_id", "midnight", F.session_window("timestamp", gap))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("watches"),
            F.collect_set("video_id").alias("videos"),
            F.sum("percentage_watched").alias("percentages"),
        )
        .drop("session_window"),
        "sessions-by-day",
    )
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    at_midnight = (start - F.col("midnight") < longest) | (F.col("midnight") + DAY_MICROS - end <= longest)
    in_order = Window.partitionBy("user_id").orderBy("session_start")
    begins = F.coalesce(start - F.lag(end).over(in_order) > longest, F.lit(True))
    joined = (
        parts.where(at_midnight)
        .withColumn("begins", begins.cast("int"))
        .withColumn("session", F.sum("begins").over(in_order))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("watches").alias("watches"),
            F.array_distinct(F.flatten(F.collect_list("videos"))).alias("videos"),
            F.sum("percentages").alias("percentages"),
        )
    )
    whole = parts.where(~at_midnight).drop("midnight")
    return whole.unionByName(joined.drop("session")).select(
        "user_id", "session_start", "session_end", F.floor((end - start) / 1_000_000).cast("long").alias("session_seconds"),
        "watches", F.size("videos").cast("long").alias("videos_watched"),
        (F.col("percentages") / F.col("watches") / 100).alias("mean_percentage_watched"),
    )


def quality_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per video, the incrementally kept quality table against a rebuild.

    Differences are stored minus rebuilt, and NULL where either value is; a
    video that the stored table lacks has NULL stored values."""

    def named(df: DataFrame, prefix: str) -> DataFrame:
        return df.where(F.col("video_id").isNotNull()).select(
            "video_id",
            F.col("total_impressions").alias(f"{prefix}_impressions"),
            F.col("ds_quality_score").alias(f"{prefix}_quality_score"),
            *[F.col(f"{x}_percentage_un").alias(f"{prefix}_{x}") for x in ("like", "share", "watch")],
        )

    both = named(rebuilt, "rebuilt").join(named(stored, "stored"), "video_id", "left")
    minus = lambda x: F.col(f"stored_{x}") - F.col(f"rebuilt_{x}")
    return both.select(
        "video_id", "stored_impressions", "rebuilt_impressions", minus("impressions").alias("extra_impressions"),
        "stored_quality_score", "rebuilt_quality_score", F.round(minus("quality_score"), 4).alias("quality_score_difference"),
        *[F.round(minus(x), 6).alias(f"{x}_difference") for x in ("like", "share", "watch")],
    )


def app_identities(quality: DataFrame, objects: DataFrame) -> DataFrame:
    """Quality rows with the identity the app knows each video by, and as
    ``reason`` what keeps a row from being published, else NULL."""
    before, after = VIDEO_URI.split("{}")
    scored = quality.withColumn("_uri", F.concat(F.lit(before), "video_id", F.lit(after)))
    stored = objects.select(F.col("uri").alias("_uri"), F.col("metadata"), F.lit(True).alias("_stored"))
    metadata = F.col("metadata")
    reason = (
        F.when(F.col("video_id").isNull(), "video_id")
        .when(F.col("_stored").isNull(), "object")
        .when(~F.coalesce(has_names(metadata, INDEX_METADATA_NAMES), F.lit(False)), "metadata")
    )
    return scored.join(stored, "_uri", "left").select(
        "video_id", *[metadata_value(metadata, n).alias(n) for n in ("canister_id", "post_id", "timestamp")],
        "ds_quality_score", "total_impressions", reason.alias("reason"),
    )


def feed_candidates(quality: DataFrame, relation: DataFrame, users: DataFrame, k: int = FEED_SIZE) -> DataFrame:
    """For every user of ``users`` (user_id), the ``k`` best-scored videos that
    the user has not watched: user_id, rank, video_id, quality_score.

    A user who watched n videos finds the candidates among the k + n best, so
    only that many videos are ranked, n being the busiest user's count. Users
    are compared with ranks, not with videos, so no user meets every video."""
    known = users.select("user_id").where("user_id IS NOT NULL").distinct()
    watched = relation.where("user_id IS NOT NULL AND video_id IS NOT NULL").select("user_id", "video_id").distinct()
    most = watched.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    best = (
        quality.where("video_id IS NOT NULL AND ds_quality_score IS NOT NULL")
        .select("video_id", F.round("ds_quality_score", 4).alias("quality_score"))
        .orderBy(F.desc("quality_score"), "video_id")
        .limit(k + most)
    )
    order = Window.orderBy(F.desc("quality_score"), "video_id")
    ranked = written(best.withColumn("place", F.row_number().over(order)), "best-videos")
    n = ranked.count()
    seen = watched.join(ranked, "video_id").groupBy("user_id").agg(F.collect_set("place").alias("seen"))
    places = F.coalesce("seen", F.array().cast("array<int>"))
    last = F.least(F.lit(n), F.size(places) + k)
    free = F.when(last > 0, F.slice(F.array_except(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), places), 1, k))
    return (
        known.join(seen, "user_id", "left")
        .select("user_id", F.posexplode(free).alias("rank", "place"))
        .join(ranked, "place")
        .select("user_id", (F.col("rank") + 1).alias("rank"), "video_id", "quality_score")
    )
