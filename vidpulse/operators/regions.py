"""Popularity by the region a viewer was in at the time of each watch.

Snapshots tell where a user was on certain days. The region on any other day is
that of the latest earlier snapshot, or else of the earliest later one.

This as-of join runs over days, not over watches: a user has at most one question
per calendar day, however many videos they watch, so even an account with a third
of the log puts only few rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.events import watches
from vidpulse.operators.users import with_update_date
from vidpulse.sources.store import written


def regions_on(days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Adds ``region`` to rows of (user_id, day), which must be distinct.

    Of several snapshots on one day the greatest region counts. Snapshots whose
    date doesn't parse are ignored; a user without any has a NULL region."""
    dated = with_update_date(snapshots).where("_updated IS NOT NULL AND user_id IS NOT NULL")
    known = dated.groupBy("user_id", F.col("_updated").alias("day")).agg(F.struct(F.max("geo.region").alias("region")).alias("known"))
    timeline = known.withColumn("asked", F.lit(False)).unionByName(
        days.select("user_id", "day", F.lit(True).alias("asked")), allowMissingColumns=True
    )
    in_order = Window.partitionBy("user_id").orderBy("day", "asked")
    earlier = F.last("known", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    later = F.first("known", ignorenulls=True).over(in_order.rowsBetween(0, Window.unboundedFollowing))
    return (
        timeline.withColumn("found", F.coalesce(earlier, later))
        .where("asked").select("user_id", "day", F.col("found.region").alias("region"))
    )


def with_rank(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Adds 1 + the number of rows of the same group with a greater value.

    Only the groups' distinct values are put in order, so no task gets all rows of
    a large group. NULL is a group like any other."""
    above = Window.partitionBy("_group").orderBy(F.desc("_value")).rowsBetween(Window.unboundedPreceding, -1)
    places = (
        rows.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).count()
        .select("_group", "_value", (F.coalesce(F.sum("count").over(above), F.lit(0)) + 1).alias(name))
    )
    return rows.join(places, F.col(group).eqNullSafe(F.col("_group")) & (F.col(value) == F.col("_value"))).drop("_group", "_value")


def regional_popularity_as_watched(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Videos ranked by viewers within each region: region, video_id, region_rank,
    viewers, watches, mean_percentage_watched. Someone who moved can be a viewer of
    a video in both regions, but each watch counts in one."""
    by_day = written(
        watches(events, "user_id", "video_id").groupBy("user_id", "day", "video_id")
        .agg(F.count(F.lit(1)).alias("watches"), F.sum("percentage_watched").alias("percentages")),
        "watches-by-day",
    )
    regions = regions_on(by_day.select("user_id", "day").distinct(), snapshots)
    viewed = (
        by_day.join(regions, ["user_id", "day"])
        .groupBy("region", "video_id", "user_id").agg(F.sum("watches").alias("watches"), F.sum("percentages").alias("percentages"))
        .groupBy("region", "video_id")
        .agg(
            F.count(F.lit(1)).alias("viewers"), F.sum("watches").alias("watches"),
            (F.sum("percentages") / F.sum("watches") / 100).alias("mean_percentage_watched"),
        )
    )
    return with_rank(written(viewed, "regional-viewers"), "region", "viewers", "region_rank").select(
        "region", "video_id", "region_rank", "viewers", "watches", "mean_percentage_watched"
    )
