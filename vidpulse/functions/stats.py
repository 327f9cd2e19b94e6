"""Statistical column expressions shared by the builds and the merges.

Merges combine a stored summary (mean, sample deviation, count) with the
summary of newer rows, the way the scheduled jobs always have: weighted means
and pooled deviations. Division uses ``try_divide`` so that an empty or
NULL-weighted side yields NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset added to each z-score before the quality score multiplies them.
QUALITY_OFFSET = 120.0
# Floor applied to a global deviation before it divides a z-score.
STDDEV_FLOOR = 0.01
# Epsilon inside the harmonic popularity score.
POPULARITY_EPSILON = 1e-9
# Deviation used for a region whose deviation is zero or undefined.
REGION_FALLBACK_STDDEV = 100.0


def flag_as_int(flag: Column) -> Column:
    """1 when the flag is true, else 0 (NULL counts as 0)."""
    return F.when(flag, F.lit(1)).otherwise(F.lit(0))


def weighted_mean(mean1: Column, n: Column, mean2: Column, m: Column) -> Column:
    """Mean of two parts given their means and sizes: (a·n + b·m)/(n + m)."""
    n = n.cast("double")
    m = m.cast("double")
    return F.try_divide(mean1 * n + mean2 * m, n + m)


def pooled_stddev(mean1: Column, sd1: Column, n: Column, mean2: Column, sd2: Column, m: Column) -> Column:
    """Sample deviation of two parts pooled from their means, deviations and sizes.

    NULL when either deviation is NULL (a one-row part has none), as in the
    stored tables. Counts are doubles so that n·m cannot overflow."""
    n = n.cast("double")
    m = m.cast("double")
    between = F.try_divide(n * m, n + m) * F.pow(mean1 - mean2, 2)
    within = (n - 1) * F.pow(sd1, 2) + (m - 1) * F.pow(sd2, 2)
    return F.sqrt(F.try_divide(within + between, n + m - 1))


def normalized_avg(avg: Column) -> Column:
    """avg·(1 − avg): the spread of a rate, used to discount habitual likers."""
    return avg * (1 - avg)


def normalized_stddev(avg: Column, sd: Column) -> Column:
    return (1 - avg) * sd


def propensity_discount(value: Column, user_avg: Column) -> Column:
    """A viewer's signal scaled by how unusual it is for that viewer:
    (1 − coalesce(user_avg, 1))·value, so a viewer with no statistics adds 0."""
    return (1 - F.coalesce(user_avg, F.lit(1.0))) * value


def floor_stddev(sd: Column, floor: float = STDDEV_FLOOR) -> Column:
    """Raises a deviation below ``floor`` to it; a NULL stays NULL."""
    return F.when(sd < F.lit(floor), F.lit(floor)).otherwise(sd)


def zscore(value: Column, mean: Column, sd: Column) -> Column:
    """(value − mean)/sd, NULL when the deviation is zero or NULL."""
    return F.try_divide(value - mean, F.nullif(sd, F.lit(0.0)))


def quality_score(z_like: Column, z_share: Column, z_watch: Column, offset: float = QUALITY_OFFSET) -> Column:
    """3·a·b·c/(a + b + c) with each z-score raised by ``offset``.

    Not a harmonic mean, since the denominator is a + b + c; an average
    video (all z-scores 0) scores 3·120³/360 = 14,400."""
    a = z_like + F.lit(offset)
    b = z_share + F.lit(offset)
    c = z_watch + F.lit(offset)
    return F.try_divide(F.lit(3.0) * a * b * c, a + b + c)


def shifted_pair(z_like: Column, z_watch: Column) -> tuple[Column, Column]:
    """Both z-scores shifted so that the smaller of the two becomes 1.

    NULL when either is NULL (Spark's ``least`` would skip a NULL)."""
    both = z_like.isNotNull() & z_watch.isNotNull()
    low = F.least(z_like, z_watch)
    return (
        F.when(both, z_like - low + F.lit(1.0)),
        F.when(both, z_watch - low + F.lit(1.0)),
    )


def harmonic_score(p_like: Column, p_watch: Column, eps: float = POPULARITY_EPSILON) -> Column:
    """2/(1/(p_like + eps) + 1/(p_watch + eps)) of two shifted z-scores.

    Because the smaller input is always 1, the score equals 2(1 + d)/(2 + d)
    with d the gap between the two z-scores (up to eps): it lies in [1, 2)
    and grows with disagreement between likes and watch time, not with
    popularity. This is the ranking the product has always used."""
    e = F.lit(eps)
    return F.lit(2.0) / (F.lit(1.0) / (p_like + e) + F.lit(1.0) / (p_watch + e))
