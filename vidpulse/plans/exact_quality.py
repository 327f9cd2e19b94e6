"""Quality scores that always equal a rebuild, kept current batch by batch.

The scheduled merges count a pair again when it is watched again, and never see rows
that arrive late. Here the stored state can take back what it counted before:

- ``pair_parts`` has, per batch and pair, its watches, their percentages, and its
  likes and shares. Parts of a pair add up, in any order.
- ``video_changes`` has, per batch and video, how the sums of its viewers'
  contributions changed. A contribution depends on all habits of the viewer, so for
  every user of a batch the old contributions are taken back and the new ones added.

Scores are then worked out from the summed-up changes, after every batch. A batch
reads its own log rows and the pairs of its users, and never the earlier log.
Contributions are rounded to 15 decimals before they are summed up, so what is taken
back cancels out.

Where several batches wait, the parts of all are stored in one write and their changes
in another, each under its own batch. The quality table is still written once for each.

Every write is tagged with the last batch that it holds. A run that was stopped goes on
from there, and every batch counts once.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.functions import payload as P
from vidpulse.functions import stats as S
from vidpulse.functions.dates import utc_date
from vidpulse.operators import metrics as M
from vidpulse.operators import quality as Q
from vidpulse.operators.events import engagement_rows
from vidpulse.session import utc
from vidpulse.sources import store

PAIRS = "pair_parts"
CHANGES = "video_changes"
QUALITY = "exact_video_quality"

_EXACT = "decimal(38,15)"
_PAIR = ["user_id", "video_id"]
_SIGNALS = ("like", "share", "watch")
#: Writes after which the parts of each pair and video are added up.
FOLD_AFTER = 12
#: Waiting batches whose parts and changes are stored together.
TOGETHER = 32


def pair_parts(events: DataFrame) -> DataFrame:
    """What the rows of ``events`` add to each pair in their ``batch``."""
    rows, ids = engagement_rows(events), F.col("user_id").isNotNull() & F.col("video_id").isNotNull()
    watch, event = F.col("valid_watch"), F.col("event")
    return (
        rows.where(watch | (ids & event.isin(P.LIKE_EVENT, P.SHARE_EVENT))).groupBy("batch", *_PAIR)
        .agg(
            F.count_if(watch).alias("watches"), F.sum(F.when(watch, F.col("percentage_watched"))).alias("percentages"),
            F.max(F.when(watch, F.col("timestamp"))).alias("last_watched"),
            F.count_if(event == P.LIKE_EVENT).alias("likes"), F.count_if(event == P.SHARE_EVENT).alias("shares"),
        )
    )


def _summed_pairs(parts: DataFrame) -> DataFrame:
    totals = [F.sum(c).alias(c) for c in ("watches", "percentages", "likes", "shares")]
    return parts.groupBy("batch", *_PAIR).agg(*totals, F.max("last_watched").alias("last_watched"))


def _watched_pairs(parts: DataFrame) -> DataFrame:
    """Each watched pair as it stands from ``batch`` on, until the batch ``until`` in
    which it changes again."""
    in_order = Window.partitionBy(*_PAIR).orderBy("batch")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(c).over(so_far).alias(c) for c in ("watches", "percentages", "likes", "shares")]
    pairs = _summed_pairs(parts).select(
        "batch", *_PAIR, F.lead("batch").over(in_order).alias("until"), *totals, F.max("last_watched").over(so_far).alias("last_watched")
    )
    return pairs.where("watches > 0").select(
        "batch", "until", *_PAIR, "last_watched", (F.col("likes") > 0).cast("int").alias("like"),
        (F.col("shares") > 0).cast("int").alias("share"), (F.col("percentages") / F.col("watches") / 100).alias("watch"),
    )


def _habits(pairs: DataFrame) -> DataFrame:
    """Each viewer's habits from the batch ``since`` on, until the batch ``next``: means
    over the pairs watched so far. Each pair adds what changed, in exact numbers."""
    pair, user = Window.partitionBy(*_PAIR).orderBy("batch"), Window.partitionBy("user_id").orderBy("batch")
    exact = {s: F.col(s).cast(_EXACT) for s in _SIGNALS} | {"pairs": F.lit(1).cast(_EXACT)}
    changed = pairs.select("batch", "user_id", *[(x - F.lag(x, 1).over(pair)).cast(_EXACT).alias(f"{s}_more") for s, x in exact.items()], *[x.alias(s) for s, x in exact.items()])
    sums = changed.groupBy("user_id", "batch").agg(*[F.sum(F.coalesce(f"{s}_more", s)).alias(s) for s in exact])
    so_far = user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda s: F.sum(s).over(so_far).cast("double")
    return sums.select(
        F.col("user_id").alias("_user"), F.col("batch").alias("since"), F.lead("batch").over(user).alias("next"),
        *[F.when(F.col("user_id").isNotNull(), total(s) / total("pairs")).alias(f"usual_{s}") for s in _SIGNALS],
    )


def video_changes(parts: DataFrame, counted: str) -> DataFrame:
    """How each batch after ``counted`` changes the sums of its users' videos. All
    earlier parts of these users must be among ``parts``."""
    users = parts.where(F.col("batch") > counted).select(F.col("user_id").alias("_user")).distinct()
    theirs = parts.join(users, _same_user("user_id", "_user"), "left_semi")
    pairs = _watched_pairs(theirs.withColumn("batch", F.when(F.col("batch") > counted, F.col("batch")).otherwise("")))
    meanwhile = (F.col("since") >= F.col("batch")) & (F.col("until").isNull() | (F.col("since") < F.col("until")))
    added = pairs.join(_habits(pairs), _same_user("user_id", "_user") & meanwhile).select(
        "since", "next", "video_id", "last_watched", F.col("user_id").isNotNull().cast("int").alias("known"),
        *[S.propensity_discount(F.col(s), F.col(f"usual_{s}")).cast(_EXACT).alias(s) for s in _SIGNALS],
    )
    # Added in one batch, and taken back in the next one of the same user.
    turns = F.array(F.struct(F.col("since").alias("batch"), F.lit(1).alias("pairs")), F.struct(F.col("next").alias("batch"), F.lit(-1).alias("pairs")))
    signed = added.select("*", F.inline(turns)).where("batch > ''")
    return _summed_changes(signed.select(
        "batch", "video_id", "pairs", (F.col("known") * F.col("pairs")).alias("impressions"),
        *[F.when(F.col("pairs") > 0, F.col(s)).otherwise(-F.col(s)).alias(s) for s in _SIGNALS], "last_watched",
    ))


def _summed_changes(changes: DataFrame, *by: str) -> DataFrame:
    whole = [F.sum(c).cast("long").alias(c) for c in ("pairs", "impressions")]
    return changes.groupBy(*(by or ("batch", "video_id"))).agg(
        *whole, *[F.sum(s).cast(_EXACT).alias(s) for s in _SIGNALS], F.max("last_watched").alias("last_watched")
    )


def scores(changes: DataFrame) -> DataFrame:
    """The quality table of the videos whose changes are given."""
    rate = lambda s: (F.col(s).cast("double") / F.col("pairs"))
    videos = _summed_changes(changes, "video_id").select(
        "video_id", *[rate(s).alias(name) for s, name in zip(_SIGNALS, M.VIDEO_RATES)],
        F.col("impressions").alias("total_impressions"), F.col("last_watched").alias("last_update_timestamp"),
    )
    return Q.build_quality(videos, M.build_global_stats(videos))


def _same_user(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def apply_batch(spark: SparkSession, events: DataFrame, folder: str, batch: str) -> None:
    """Counts the log rows ``events`` as one batch and writes the quality table.
    Names of later batches must sort after those of earlier ones."""
    apply_batches(spark, events.withColumn("batch", F.lit(batch)), folder, [batch])


def apply_batches(spark: SparkSession, events: DataFrame, folder: str, batches: list[str]) -> None:
    """Counts the log rows ``events`` in the batches that their column ``batch`` names,
    and writes the quality table after each of ``batches``, which are in order."""
    pairs, changes, quality = (f"{folder}/{t}" for t in (PAIRS, CHANGES, QUALITY))
    stored, counted, scored = (_last_batch(spark, t) for t in (pairs, changes, quality))
    last = batches[-1]
    if last > stored:
        _fold(spark, pairs, _summed_pairs, scored, FOLD_AFTER)
        store.append_table(pair_parts(events.where(F.col("batch") > stored)), pairs, tag=last)
    if last > counted:
        # Every score adds up all changes, so they are kept few if many scores follow.
        _fold(spark, changes, _summed_changes, scored, FOLD_AFTER if len(batches) == 1 else 2)
        parts = store.read_table(spark, pairs).where(F.col("batch") <= last)
        store.append_table(video_changes(parts, counted), changes, tag=last)
    known = store.read_table(spark, changes)
    for batch in batches:
        if batch > scored:
            store.replace_table(scores(known.where(F.col("batch") <= batch)), quality, tag=batch)


def _last_batch(spark: SparkSession, path: str) -> str:
    """The last batch that the table at ``path`` holds, or '' without any."""
    return max((s.tag or "" for s in store.segments(spark, path) if s.committed), default="")


def _fold(spark: SparkSession, path: str, summed, scored: str, after: int) -> None:
    """Adds up what the batches until ``scored`` left, once there are ``after`` writes."""
    live = store.live_segments(spark, path)
    if len(live) >= after:
        batch = F.when(F.col("batch") > scored, F.col("batch")).otherwise("")
        store.replace_table(summed(store.read_table(spark, path).withColumn("batch", batch)), path, tag=live[-1].tag)


def take_in_by_day(spark: SparkSession, events: DataFrame, folder: str) -> DataFrame:
    """Takes in the log as one batch per UTC date of arrival, going on after the last
    batch that is finished, and returns the quality table."""
    finished = _last_batch(spark, f"{folder}/{QUALITY}")
    days = sorted(r.day for r in events.select(utc_date(F.col("arrived_at")).alias("day")).distinct().collect())
    waiting = [d for d in days if d.isoformat() > finished]
    dated = events.withColumn("batch", utc_date(F.col("arrived_at")).cast("string"))
    for first in range(0, len(waiting), TOGETHER):
        some = waiting[first : first + TOGETHER]
        apply_batches(spark, _arrived(dated, some[0], some[-1]), folder, [d.isoformat() for d in some])
    if not days:
        return scores(video_changes(pair_parts(dated), ""))
    return store.read_table(spark, f"{folder}/{QUALITY}")


def _arrived(events: DataFrame, first: date, last: date) -> DataFrame:
    """The rows of some days. Rows are stored as they arrive, so the scan skips others."""
    start, end = (utc(d.year, d.month, d.day) for d in (first, last + timedelta(days=1)))
    return events.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end)))
