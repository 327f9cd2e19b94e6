"""Daily summaries of viewers and watched percentages that can be combined.

The event log is read once per day. What is stored for each video and day is a
sketch of its viewers, for counting distinct ones over any run of days, and a
sketch of its watched percentages, for percentiles. Both have a bounded size and
merge, so later questions never go back to the log.

Distinct counts are exact for small audiences and within about 3 % for large ones;
percentiles are within half a rank percent.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.dates import date_lit
from vidpulse.operators.events import watches
from vidpulse.session import as_utc

#: Base-2 logarithm of a viewer sketch's registers.
VIEWER_SKETCH_SIZE = 13
#: Accuracy parameter of the percentage sketches.
DEPTH_SKETCH_SIZE = 800
PERCENTILES = (10, 25, 50, 75, 90)


def _by_day(summaries: DataFrame) -> DataFrame:
    """Each file covers a run of days, so a period reads only its own."""
    return summaries.repartitionByRange("day", "video_id").sortWithinPartitions("day", "video_id")


def daily_viewers(events: DataFrame) -> DataFrame:
    """One sketch of distinct viewers per video and day: video_id, day, viewers."""
    return _by_day(
        watches(events, "user_id", "video_id").groupBy("video_id", "day")
        .agg(F.hll_sketch_agg("user_id", VIEWER_SKETCH_SIZE).alias("viewers"))
    )


def daily_depths(events: DataFrame) -> DataFrame:
    """One sketch of watched percentages per video and day: video_id, day, watches, depths."""
    return _by_day(
        watches(events, "video_id").groupBy("video_id", "day")
        .agg(F.count(F.lit(1)).alias("watches"), F.kll_sketch_agg_double("percentage_watched", DEPTH_SKETCH_SIZE).alias("depths"))
    )


def _in_period(as_of: datetime, days: int) -> Column:
    end = as_utc(as_of).date()
    return (F.col("day") >= date_lit(end - timedelta(days=days))) & (F.col("day") < date_lit(end))


def reach(viewers: DataFrame, as_of: datetime, periods: tuple[int, ...] = (7, 90)) -> DataFrame:
    """Distinct viewers of every video in the days before ``as_of``'s date and
    overall, from the daily sketches alone."""
    counted = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch))
    return viewers.groupBy("video_id").agg(
        *[counted(F.when(_in_period(as_of, n), F.col("viewers"))).alias(f"reach_{n}d") for n in periods],
        counted(F.col("viewers")).alias("reach_total"),
    )


def depth_profile(depths: DataFrame, as_of: datetime, periods: tuple[int, ...] = (7, 90)) -> DataFrame:
    """Percentiles of the watched percentage per video and period, from the daily
    sketches alone. Videos without a watch in a period have no row for it."""
    within = F.explode(F.filter(F.array(*[F.when(_in_period(as_of, n), F.lit(n)) for n in periods]), lambda n: n.isNotNull()))
    merged = (
        depths.where(_in_period(as_of, max(periods))).withColumn("days", within)
        .groupBy("video_id", "days").agg(F.sum("watches").alias("watches"), F.kll_merge_agg_double("depths").alias("depths"))
    )
    values = F.kll_sketch_get_quantile_double("depths", F.array(*[F.lit(p / 100) for p in PERCENTILES]))
    return merged.withColumn("values", values).select(
        "video_id", "days", "watches", *[F.col("values")[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)]
    )
