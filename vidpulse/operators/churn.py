"""Risk that a viewer stays away for the next week, learnt from the weeks before.

The same question is asked at the start of each of the last few weeks, using only
what had arrived by then: who of the viewers known so far did not watch in the
following seven days? Those answers train a logistic regression on how recently,
how often and for how long people had been watching, and it scores all viewers at
the time asked for.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import payload as P
from vidpulse.functions.dates import utc_date
from vidpulse.operators.events import with_payload
from vidpulse.sources.store import written

#: Earlier weeks whose outcome is learnt. Few, since habits change as an app grows.
WEEKS = 4
DAYS = 7
#: Keeps weights small while there are few viewers.
REGULARIZATION = 0.01


def _viewing_days(events: DataFrame, on: date) -> DataFrame:
    """Watches per user, day and age: whole weeks between their arrival and ``on``.

    Only rows that arrived before ``on`` count. A watch without a time has a NULL
    day; its user is known all the same."""
    rows = with_payload(events.where(F.col("event") == F.lit(P.WATCH_EVENT))).where("valid_watch AND user_id IS NOT NULL")
    days_ago = F.datediff(F.lit(on), utc_date(F.col("arrived_at")))
    return (
        rows.where(days_ago > 0)
        .groupBy("user_id", utc_date(F.col("timestamp")).alias("day"), F.floor((days_ago - 1) / DAYS).cast("int").alias("age"))
        .agg(F.count(F.lit(1)).alias("watches"))
    )


def _habits(days: DataFrame, on: date, weeks: int) -> DataFrame:
    """What was known of every user ``week`` weeks before ``on``, from 0 to ``weeks``:
    user_id, week and ``features``.

    A day's watches count for all those weeks by whose start they had arrived, so
    each row is repeated ``weeks`` times at most, after the first aggregate."""
    known = days.withColumn("week", F.explode(F.sequence(F.lit(0), F.least("age", F.lit(weeks)))))
    # Days before the week's start; the day before it is 1.
    ago = F.datediff(F.lit(on), "day") - F.col("week") * DAYS
    by_day = known.groupBy("user_id", "week", ago.alias("ago")).agg(F.sum("watches").alias("watches"))
    within = lambda n: F.col("ago") <= n
    log = lambda c: F.log1p(F.coalesce(c, F.lit(0)).cast("double"))
    longest = F.lit(365)
    return by_day.groupBy("user_id", "week").agg(
        F.array(
            log(F.greatest(F.coalesce(F.min("ago"), longest), F.lit(0))),
            log(F.greatest(F.coalesce(F.max("ago"), F.lit(0)), F.lit(0))),
            log(F.count_if(within(DAYS))),
            log(F.count_if(within(4 * DAYS))),
            log(F.count("ago")),
            log(F.sum(F.when(within(4 * DAYS), F.col("watches")))),
        ).alias("features")
    )


def churn_scores(events: DataFrame, on: date, weeks: int = WEEKS) -> DataFrame:
    """For every user with a valid watch that arrived before ``on`` (midnight UTC),
    the chance that the user has none in the seven days from then: user_id and
    churn_probability.

    Later rows have no influence. Without any earlier week to learn from, all
    chances are 0.5; an empty log gives no rows."""
    days = written(_viewing_days(events, on), "viewing-days")
    habits = _habits(days, on, weeks)
    week = F.ceil(F.datediff(F.lit(on), "day") / DAYS).cast("int")
    returned = days.where("day IS NOT NULL").select("user_id", week.alias("week")).distinct().withColumn("back", F.lit(True))
    asked = written(
        habits.join(returned, ["user_id", "week"], "left").select(
            "user_id", "week", "features", F.when(F.col("back"), 0.0).otherwise(1.0).alias("label")
        ),
        "viewer-weeks",
    )
    now, before = asked.where("week = 0"), asked.where("week > 0")
    if before.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("churn_probability"))
    vectors = lambda df: df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=REGULARIZATION).fit(vectors(before))
    return model.transform(vectors(now)).select("user_id", vector_to_array("probability")[1].alias("churn_probability"))
