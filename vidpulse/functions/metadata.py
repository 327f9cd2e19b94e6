"""Lookups in name/value metadata lists (``array<struct<name, value>>``).

Names may repeat, so the list is not a map: a lookup returns the value of
the first entry with the name, and a check for names looks for exact matches.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names the video index requires in an object's metadata.
INDEX_METADATA_NAMES = ("post_id", "timestamp", "canister_id")


def metadata_value(metadata: Column, name: str) -> Column:
    """Value of the first entry named exactly ``name``; NULL when none."""
    matches = F.filter(metadata, lambda e: e.getField("name") == F.lit(name))
    return F.get(matches, 0).getField("value")


def _named(name: str):
    return lambda e: e.getField("name") == F.lit(name)


def has_names(metadata: Column, names: Iterable[str]) -> Column:
    """True when the list holds an entry for every name (values may be NULL);
    false for a NULL list."""
    checks = [F.exists(metadata, _named(n)) for n in names]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))
