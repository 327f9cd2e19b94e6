"""What uploaders get out of their videos: engagement, and viewers who return."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.events import watches


def creator_engagement(relation: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per uploader: videos, viewers, impressions, likes, shares, mean watch share
    and the latest watch.

    Videos without a known uploader belong to NULL, which has a row like any other
    uploader. Uploaders without watches have one too.

    Pairs are summed up by uploader and viewer first, so the distinct viewers of a
    creator with a large share of all watches are counted in many tasks."""
    owned = relation.join(uploads.select("video_id", "uploader_id"), "video_id", "left")
    per_viewer = owned.groupBy("uploader_id", "user_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("liked").alias("likes"), F.count_if("shared").alias("shares"),
        F.sum("mean_percentage_watched").alias("percentages"), F.max("last_watched_timestamp").alias("last"),
    )
    engaged = per_viewer.select("uploader_id", F.lit(0).alias("videos"), "user_id", "pairs", "likes", "shares", "percentages", "last")
    stored = uploads.groupBy("uploader_id").agg(F.count(F.lit(1)).alias("videos"))
    known = F.col("user_id").isNotNull()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return engaged.unionByName(stored, allowMissingColumns=True).groupBy("uploader_id").agg(
        total("videos").alias("videos"), F.count_if(known).alias("viewers"),
        total(F.when(known, F.col("pairs"))).alias("total_impressions"), total("likes").alias("total_likes"),
        total("shares").alias("total_shares"), (F.sum("percentages") / F.sum("pairs")).alias("mean_percentage_watched"),
        F.max("last").alias("last_watched_timestamp"),
    )


def creator_retention(events: DataFrame, uploads: DataFrame, observed_until: date, within_days: int = 7) -> DataFrame:
    """Per uploader, the viewers who watched any of the uploader's videos again one
    to ``within_days`` days after the day they first did.

    Only viewers whose first day is ``observed_until`` or earlier count for the
    share, since the others' time isn't over."""
    by_day = watches(events, "user_id", "video_id").select("user_id", "video_id", "day").distinct()
    owners = uploads.where("uploader_id IS NOT NULL").select("video_id", "uploader_id")
    days = by_day.join(owners, "video_id").select("uploader_id", "user_id", "day").distinct()
    first = F.min("day").over(Window.partitionBy("uploader_id", "user_id"))
    since = F.datediff("day", "first")
    viewers = days.withColumn("first", first).groupBy("uploader_id", "user_id").agg(
        F.first("first").alias("first"), F.bool_or((since >= 1) & (since <= within_days)).alias("returned")
    )
    observed = F.col("first") <= F.lit(observed_until)
    return viewers.groupBy("uploader_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(observed).alias("observed_viewers"),
        F.count_if(observed & F.col("returned")).alias("returned_viewers"),
    ).withColumn("return_share", F.when(F.col("observed_viewers") > 0, F.col("returned_viewers") / F.col("observed_viewers")))
