"""Weekly retention of viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.events import watches
from vidpulse.sources.store import written

#: Weeks whose activity is held in the bits of one number.
WEEKS = 60
# 1970-01-05 was a Monday.
_FIRST_MONDAY = 4


def active_weeks(events: DataFrame) -> DataFrame:
    """The weeks in which each user watched, as bits: user_id, span, weeks. Bit i of
    span s is the week s * WEEKS + i after the first Monday of 1970. Maps of
    different runs of the log are combined by a bitwise or."""
    week = F.floor((F.unix_date("day") - _FIRST_MONDAY) / 7)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(week, F.lit(WEEKS)).cast("int"))
    return watches(events, "user_id").groupBy("user_id", F.floor(week / WEEKS).alias("span")).agg(F.bit_or(bit).alias("weeks"))


def viewer_retention(events: DataFrame) -> DataFrame:
    """For every cohort, the users who first watched in one week, how many of them
    watched in each later week: cohort_week (its Monday), weeks_since,
    cohort_viewers, active_viewers, retention. Weeks without returns are included.

    A cohort's active users in a week are the sum of that week's bit over its users."""
    maps = active_weeks(events)
    # The lowest bit that is set is the user's first week in the span.
    lowest = F.length(F.bin(F.col("weeks").bitwiseAND(-F.col("weeks")))) - 1
    first = F.min(F.col("span") * WEEKS + lowest).over(Window.partitionBy("user_id"))
    bits = [F.sum(F.shiftright("weeks", i).bitwiseAND(F.lit(1))) for i in range(WEEKS)]
    counted = (
        maps.withColumn("cohort", first).groupBy("cohort", "span").agg(F.array(*bits).alias("active"))
        .select("cohort", F.col("span"), F.posexplode("active").alias("bit", "active"))
        .select("cohort", (F.col("span") * WEEKS + F.col("bit")).alias("week"), "active").where("active > 0")
    )
    # From here on there is a row per cohort and week.
    counted = written(counted, "active-by-cohort")
    cohorts = counted.where("week = cohort").select("cohort", F.col("active").alias("cohort_viewers"))
    last = counted.agg(F.max("week").alias("last"))
    grid = cohorts.crossJoin(F.broadcast(last)).select("cohort", "cohort_viewers", F.explode(F.sequence("cohort", "last")).alias("week"))
    active = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(counted, ["cohort", "week"], "left").select(
        F.date_from_unix_date((F.col("cohort") * 7 + _FIRST_MONDAY).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("int").alias("weeks_since"),
        "cohort_viewers", active.alias("active_viewers"), (active / F.col("cohort_viewers")).alias("retention"),
    )
