"""Helpers for Arrow functions over text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from vidpulse.sources.store import written

__all__ = ["Memo", "encoded", "slices", "split_words", "written"]

#: Text bytes that one task handles at a time.
SLICE_BYTES = 4 << 20


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``limit`` bytes.

    A longer value comes alone and whole."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first, held = 0, 0
        for i, n in enumerate(lengths):
            if held and held + n > limit:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += n
        if first < batch.num_rows:
            yield batch.slice(first)


def encoded(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def split_words(text: str) -> list[str]:
    """A text cut before each word, with the spaces that precede it.

    Together the parts are the text; only spaces count as such here."""
    parts = text.split(" ")
    if "" not in parts[1:]:
        return parts[:1] + [" " + p for p in parts[1:]]
    out, spaces = parts[:1], ""
    for p in parts[1:]:
        spaces += " "
        if p:
            out.append(spaces + p)
            spaces = ""
    return [*out, spaces]


class Memo(dict):
    """What ``work`` returns for each key, kept for at most ``limit`` keys.

    Words repeat often, so a task computes most of them only once."""

    def __init__(self, work, limit: int = 300_000):
        super().__init__()
        self.work, self.limit = work, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.work(key)
        return value
