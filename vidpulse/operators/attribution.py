"""The watch that led to each like and share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import payload as P
from vidpulse.operators.events import engagement_rows

#: Longest time between a watch and what it explains.
WITHIN_MINUTES = 30


def attributed_engagements(events: DataFrame, within_minutes: int = WITHIN_MINUTES) -> DataFrame:
    """Every like and share with the latest valid watch of the same user and video
    in the ``within_minutes`` before it, both ends included.

    Returns event, timestamp, user_id, video_id, watched_at, percentage_watched,
    feed_type and seconds_after_watch; the last four are NULL without such a watch.
    Of watches at the same time the one watched furthest counts, then the greatest
    feed, NULL last. Repeated rows stay, and one watch can explain several.

    Time is cut into slots of ``within_minutes``. A watch enters its own slot and
    the next, so the one looked for is always in the engagement's slot. There a
    sorted pass carries the latest watch along: watches and likes aren't paired,
    and a busy user's rows are spread over as many tasks as slots."""
    span = within_minutes * 60_000_000
    engaged = F.col("event").isin(P.LIKE_EVENT, P.SHARE_EVENT)
    rows = engagement_rows(events, feed=True).where(
        engaged | (F.col("valid_watch") & F.col("timestamp").isNotNull() & F.col("user_id").isNotNull() & F.col("video_id").isNotNull())
    )
    time = F.unix_micros("timestamp")
    slot = F.floor(time / span)
    watch = F.struct(F.col("timestamp").alias("watched_at"), "percentage_watched", "feed_type")
    placed = rows.select(
        "event", "timestamp", "user_id", "video_id", time.alias("time"), engaged.alias("engaged"),
        F.when(~engaged, watch).alias("watch"),
        F.explode(F.when(engaged, F.array(slot)).otherwise(F.array(slot, slot + 1))).alias("slot"),
    )
    in_order = Window.partitionBy("user_id", "video_id", "slot").orderBy(
        "time", "engaged", F.col("watch.percentage_watched").asc_nulls_first(), F.col("watch.feed_type").asc_nulls_first()
    )
    latest = F.last("watch", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.col("time") - F.unix_micros("latest.watched_at")
    return (
        placed.withColumn("latest", latest).where("engaged")
        .withColumn("latest", F.when(after <= span, F.col("latest")))
        .select(
            "event", "timestamp", "user_id", "video_id", "latest.watched_at", "latest.percentage_watched", "latest.feed_type",
            F.floor(after / 1_000_000).cast("long").alias("seconds_after_watch"),
        )
    )
