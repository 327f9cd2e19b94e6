"""Incremental maintenance: cursors and keyed merges over DataFrames.

The maintained tables are refreshed by reading only what is newer than the
table's own cursor (its largest timestamp) and merging that delta into the
stored rows. Keys follow SQL equality: a NULL key never matches, so a NULL-key
source row is always inserted and a NULL-key target row always kept.

Physical shape. A merge touches only the keys of the delta, so it is written
as two joins against the delta's keys instead of one full outer join:

- rows of the target whose key is not in the delta pass through unchanged
  (``left_anti``);
- the delta is joined to the few target rows that share its keys
  (``left_semi`` then ``left``) to compute updates and inserts.

The delta is used more than once, so callers write it first (``store.written``).
Its size is then known when the merge is planned: a delta below Spark's
broadcast threshold, the normal case for a frequent refresh, is broadcast and
the large target is only scanned. A larger one falls back to sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.sources.store import written

TARGET_PREFIX = "t__"
_PRESENT = "t__present"

# An update maps a column name to an expression of (target column, source column) accessors.
Accessor = Callable[[str], Column]
Update = Callable[[Accessor, Accessor], Column]


def cursor_micros(df: DataFrame, column: str) -> int | None:
    """The table's cursor, max(column), as epoch microseconds; None when the
    table is empty or the column is all NULL. One value reaches the driver."""
    row = df.agg(F.unix_micros(F.max(column)).alias("c")).first()
    return None if row is None else row["c"]


def micros_lit(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def newer_than(df: DataFrame, column: str, cursor: int | None) -> DataFrame:
    """Rows strictly newer than the cursor; all rows when there is no cursor.

    A row equal to the cursor, or dated before it but arriving later, is never
    read again: this is the behaviour of the scheduled refresh."""
    if cursor is None:
        return df
    return df.where(F.col(column) > micros_lit(cursor))


def newer_than_time(df: DataFrame, column: str, bound: datetime | None) -> DataFrame:
    if bound is None:
        return df
    from vidpulse.functions.dates import ts_lit

    return df.where(F.col(column) > ts_lit(bound))


def replace_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert that replaces a matched target row with the source row whole."""
    columns = target.columns
    unchanged = target.join(source.select(*keys), list(keys), "left_anti")
    return unchanged.select(*columns).unionByName(source.select(*columns))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    updates: Mapping[str, Update],
    inserts: Mapping[str, Callable[[Accessor], Column]] | None = None,
    changed_only: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    A matched target row takes, for each column in ``updates``, the value of
    ``updates[col](t, s)`` where ``t(name)`` and ``s(name)`` read the target
    row before the update and the source row; every update reads the old
    target row, as SQL ``MERGE ... UPDATE SET`` does. Columns not in
    ``updates`` keep the target's value. Unmatched source rows are inserted,
    by default as they are, or through ``inserts``. Unmatched target rows are
    kept. Source keys must be unique.

    With ``changed_only`` just the updated and inserted rows are returned, for
    ``store.merge_rows``.
    """
    columns = target.columns
    key_list = list(keys)
    touched_target = target.join(source.select(*key_list), key_list, "left_semi").select(
        *[F.col(c).alias(TARGET_PREFIX + c) for c in columns], F.lit(True).alias(_PRESENT)
    )
    cond = None
    for k in key_list:
        c = F.col(k) == F.col(TARGET_PREFIX + k)
        cond = c if cond is None else cond & c
    joined = source.join(touched_target, cond, "left")

    def t(name: str) -> Column:
        return F.col(TARGET_PREFIX + name)

    def s(name: str) -> Column:
        return F.col(name)

    matched = F.col(_PRESENT).isNotNull()
    out = []
    for c in columns:
        if c in updates:
            on_match = updates[c](t, s)
        elif c in key_list:
            on_match = s(c)
        else:
            on_match = t(c)
        on_insert = inserts[c](s) if inserts and c in inserts else s(c)
        out.append(F.when(matched, on_match).otherwise(on_insert).cast(target.schema[c].dataType).alias(c))
    changed = joined.select(*out)
    if changed_only:
        return changed
    return target.join(source.select(*key_list), key_list, "left_anti").select(*columns).unionByName(changed)


def new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """The source rows whose key is NULL or not among the target's keys; every
    source row of a new key counts.

    New keys are found first, from the keys alone. They are usually few, and the
    rows they bring are then fetched without shuffling the others."""
    keys = source.where(F.col(key).isNotNull()).select(key).distinct()
    new = written(keys.join(target.select(key), key, "left_anti"), "new-keys")
    return source.join(new, key, "left_semi").unionByName(source.where(F.col(key).isNull()))


def merge_singleton(target: DataFrame, source: DataFrame, updates: Mapping[str, Update]) -> DataFrame:
    """Merge of two one-row tables on a condition that is always true.

    Both sides are global aggregates or one-row tables, so the join is of one
    row with one row. An empty target takes the source row."""
    columns = target.columns
    t_side = target.select(*[F.col(c).alias(TARGET_PREFIX + c) for c in columns], F.lit(True).alias(_PRESENT))
    s_side = source.select(*columns, F.lit(True).alias("s__present"))
    joined = s_side.join(F.broadcast(t_side), F.lit(True), "full")

    def t(name: str) -> Column:
        return F.col(TARGET_PREFIX + name)

    def s(name: str) -> Column:
        return F.col(name)

    both = F.col(_PRESENT).isNotNull() & F.col("s__present").isNotNull()
    only_source = F.col(_PRESENT).isNull()
    out = []
    for c in columns:
        expr = (
            F.when(both, updates[c](t, s) if c in updates else t(c))
            .when(only_source, s(c))
            .otherwise(t(c))
        )
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)
