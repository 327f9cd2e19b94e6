"""Removal of long passages that occur earlier in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or earlier in the same one. The answer for a
whole corpus is that of its suffix array, whose longest-previous-factor array
says how long a match each position has further up. To find it without one
array for everything, equal strings are first brought together:

1. Every window of ``LENGTH`` bytes is assigned the least hash among its short
   grams. Equal windows pick the same gram, so neighbouring windows form runs
   that are keyed by it, and only runs with a common key can share a window.
2. A run that occurs earlier as a whole is removed at once.
3. Runs that share their gram but differ are fetched as text. For each gram, the
   suffixes that start their windows are sorted. In that order, the nearest
   smaller positions before and after a suffix are where its longest previous
   factor starts, and a window goes if that factor reaches ``LENGTH`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.llm.batches import encoded, slices, written

LENGTH = 100
#: Bytes of a gram; a window has this many grams.
GRAM = 24
GRAMS = LENGTH - GRAM + 1
#: Runs whose suffixes are sorted at a time, which takes up to 8 KB for each. More
#: of them are sorted in parts, by where in the window the gram stands.
SORTED = 5000
#: Different runs of one gram that a task holds. The windows of a more common gram
#: are grouped by their bytes instead, in any number of tasks.
CROWD = 100_000
#: Bytes hashed at a time. Runs may end there, which changes no result.
BLOCK = 1 << 20

_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _joined(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of the strings at ``i`` (from a) and ``i + shift`` (from b)."""
    return a[: len(b) - shift] * _power(shift) + b[shift:]


class _Hashes:
    """Hashes of all grams and windows of a byte string."""

    def __init__(self, data: np.ndarray):
        by_size = {1: _BYTES[data]}
        for n in (1, 2, 4, 8, 16, 32):
            by_size[2 * n] = _joined(by_size[n], by_size[n], n)
        grams = _joined(by_size[16], by_size[8], 16)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        self.grams = grams
        self._long = by_size[64]

    def windows(self, at: np.ndarray) -> np.ndarray:
        """Of the windows that start at the given places."""
        h = self._long[at] * _power(77) + self._long[at + LENGTH - 64]
        return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def least_grams(self) -> np.ndarray:
        """The place of each window's least gram, the first of equal ones."""
        least = (self.grams & ~_PLACE) | np.arange(len(self.grams), dtype=np.uint64)
        size = 1
        while 2 * size <= GRAMS:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        rest = GRAMS - size
        return (np.minimum(least[: len(least) - rest], least[rest:]) & _PLACE).astype(np.int64)


def runs(data: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, ...]:
    """(gram, hash, first, last): runs of window starts with a common least gram.

    ``valid`` tells which places start a window."""
    h = _Hashes(data)
    picked = h.least_grams()
    valid = valid[: len(picked)]
    turns = np.flatnonzero((picked[1:] != picked[:-1]) | (valid[1:] != valid[:-1])) + 1
    first = np.concatenate([[0], turns])
    last = np.concatenate([turns, [len(picked)]]) - 1
    first, last = first[valid[first]], last[valid[first]]
    whole = h.windows(first) * np.uint64(3) + h.windows(last) * np.uint64(5) + (last - first).astype(np.uint64)
    return h.grams[picked[first]], whole, first, last


def _runs_of_texts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """(gram, hash, text number, first, last) for blocks of the texts."""
    pieces: list[tuple[int, int, bytes]] = []  # text number, offset, bytes
    held = 0
    for k, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), BLOCK):
            piece = text[at : at + BLOCK + LENGTH - 1]
            if held and held + len(piece) > 2 * BLOCK:
                yield _runs_of_pieces(pieces)
                pieces, held = [], 0
            pieces.append((k, at, piece))
            held += len(piece)
    if pieces:
        yield _runs_of_pieces(pieces)


def _runs_of_pieces(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(p[2] for p in pieces), np.uint8)
    begins = np.cumsum([0] + [len(p[2]) for p in pieces])
    valid = np.zeros(len(data), bool)
    for a, b in zip(begins[:-1], begins[1:]):
        valid[a : b - LENGTH + 1] = True
    gram, whole, first, last = runs(data, valid)
    piece = np.searchsorted(begins, first, "right") - 1
    shift = np.array([p[1] for p in pieces])[piece] - begins[piece]
    return gram, whole, np.array([p[0] for p in pieces])[piece], first + shift, last + shift


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each document. Of equal runs within a batch only the first has
    still to be compared with others; the rest are known to occur earlier."""
    for b in slices(batches):
        ids = pc.rank(b.column("doc").field("id"), null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)
        order = np.unique(np.stack([ids, b.column("doc").field("text").to_numpy()], axis=1), axis=0, return_inverse=True)[1].ravel()
        for gram, whole, text, first, last in _runs_of_texts(encoded(b)):
            by = np.lexsort((first, order[text], whole, gram))
            same = (gram[by][1:] == gram[by][:-1]) & (whole[by][1:] == whole[by][:-1])
            leader = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(by)), 0))
            places = np.stack([order[text], first])[:, by]
            known = np.zeros(len(by), bool)
            known[by] = (places != places[:, leader]).any(axis=0)
            # Known repeats get keys of their own, so they spread over all tasks.
            gram = np.where(known, whole + np.arange(len(by), dtype=np.uint64) * _power(3), gram)
            yield pa.RecordBatch.from_arrays(
                [_signed(gram), _signed(whole), b.column("doc").take(pa.array(text)), pa.array(first), pa.array((last - first + LENGTH).astype(np.int32)), pa.array(known)],
                names=["gram", "whole", "doc", "first", "size", "known"],
            )


def _compared(found: DataFrame) -> DataFrame:
    """Marks runs that occur earlier (``again``), and counts for the others how
    many different runs share their gram (``rivals``)."""
    place = F.struct("doc", "first")
    return (
        found.repartition("gram")  # serves both windows
        .withColumn("leader", F.min(place).over(Window.partitionBy("gram", "whole")))
        .withColumn("again", F.col("known") | (F.col("leader") < place))
        .withColumn("rivals", F.count(F.when(~F.col("again"), 1)).over(Window.partitionBy("gram")))
        .where("again OR rivals > 1")
        .select("gram", "doc", "first", "size", "again", "rivals")
    )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each listed run of a document."""
    for b in slices(batches):
        for i, text in enumerate(encoded(b)):
            listed = b.column("runs")[i].as_py()
            step = max(1, (8 << 20) // (2 * LENGTH))
            for k in range(0, len(listed), step):
                part = listed[k : k + step]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r["gram"] for r in part], pa.int64()),
                        b.column("doc").take(pa.array([i] * len(part))),
                        pa.array([r["first"] for r in part], pa.int64()),
                        pa.array([text[r["first"] : r["first"] + r["size"]] for r in part], pa.binary()),
                        pa.array([r["crowded"] for r in part], pa.bool_()),
                    ],
                    names=["gram", "doc", "first", "run", "crowded"],
                )


def _shared_bytes(suffixes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many first bytes each suffix has in common with the one before it in ``order``."""
    shared = [np.zeros(1, np.int64)]
    for at in range(0, len(order) - 1, 1 << 16):
        rows = suffixes[order[at : at + (1 << 16) + 1]]
        differ = rows[1:] != rows[:-1]
        shared.append(np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1]))
    return np.concatenate(shared)


def _smaller_before(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each place of ``order``, the bytes its suffix shares with that of the
    nearest place before it that holds a smaller position, or 0.

    All places look one back at first. Whoever finds a larger position there goes on
    to where that place looks, as nothing in between is smaller."""
    seen = np.concatenate([[-1], order])  # place 0 ends every search
    look = np.maximum(np.arange(len(seen)) - 1, 0)
    least = np.concatenate([[0], shared])
    open_ = np.flatnonzero(seen[look] > seen)
    while len(open_):
        there = look[open_]
        least[open_] = np.minimum(least[open_], least[there])
        look[open_] = look[there]
        open_ = open_[seen[look[open_]] > seen[open_]]
    return np.where(look > 0, least, 0)[1:]


def previous_factors(grams: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, offset, length): the longest previous factor of each window start.

    That is the longest string there, up to ``LENGTH`` bytes, that also starts a
    window earlier among the texts of the same gram. The texts of one gram stand
    together, in corpus order."""
    sizes = np.array([len(t) - LENGTH + 1 for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
    text = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    suffixes = np.empty((len(text), 8 + LENGTH), np.uint8)
    suffixes[:, :8] = grams[text].astype(">i8").view(np.uint8).reshape(-1, 8)
    suffixes[:, 8:] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[begins[text] + offset]
    order = np.argsort(suffixes.view(f"S{8 + LENGTH}").ravel(), kind="stable")
    shared = np.maximum(_shared_bytes(suffixes, order) - 8, 0)
    after = np.append(shared[1:], 0)[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(_smaller_before(order, shared), _smaller_before(order[::-1], after)[::-1])
    return text, offset, factors


def _gram_places(texts: list[bytes]) -> np.ndarray:
    """Where in each run the gram stands that its windows share."""
    places = [np.empty(0, np.int64)]
    for at in range(0, len(texts), SORTED):
        windows = b"".join(t[:LENGTH] for t in texts[at : at + SORTED])
        least = _Hashes(np.frombuffer(windows, np.uint8)).least_grams()[::LENGTH]
        places.append(least - np.arange(len(least)) * LENGTH)
    return np.concatenate(places)


def repeated_windows(grams: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, offset), in order: windows that occur earlier among the runs of
    the same gram, which stand together in corpus order.

    Equal windows hold their gram at the same place, so many runs are sorted in parts,
    each with the windows that hold it at neighbouring places."""
    if len(texts) <= SORTED:
        text, offset, factors = previous_factors(grams, texts)
        return text[factors == LENGTH], offset[factors == LENGTH]
    places, last = _gram_places(texts), np.array([len(t) - LENGTH for t in texts])
    step = max(1, GRAMS * SORTED // len(texts))
    found = []
    for at in range(0, GRAMS, step):
        begin, end = np.maximum(places - at - step + 1, 0), np.minimum(places - at, last)
        some = np.flatnonzero(begin <= end)
        if len(some):
            parts = [texts[i][begin[i] : end[i] + LENGTH] for i in some]
            text, offset, factors = previous_factors(grams[some], parts)
            text, offset = some[text[factors == LENGTH]], offset[factors == LENGTH]
            found.append(np.stack([text, begin[text] + offset]))
    text, offset = np.concatenate(found, axis=1)
    order = np.lexsort((offset, text))
    return text[order], offset[order]


def _whole_grams(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.Table]:
    """Ordered rows in tables of about ``rows``, never splitting a gram."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            if sum(b.num_rows for b in held) < rows:
                continue
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            cut = len(grams) - int((grams[::-1] == grams[-1]).argmin() or len(grams))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among runs that arrive ordered by gram, document and
    place, joined to spans."""
    for table in _whole_grams(batches):
        docs = table.column("doc").combine_chunks()
        ids = docs.field("id").dictionary_encode().indices.fill_null(-1).to_numpy()
        rows = np.stack([table.column("gram").to_numpy(), ids, docs.field("text").to_numpy(), table.column("first").to_numpy()])
        # A document that is listed twice isn't earlier than itself.
        own = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)]))
        texts = table.column("run").take(pa.array(own)).to_pylist()
        text, offset = repeated_windows(rows[0][own], texts)
        new = np.concatenate([[True], (text[1:] != text[:-1]) | (offset[1:] != offset[:-1] + 1)])[: len(text)]
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(text)))
        where = own[text[begin]]
        yield pa.RecordBatch.from_arrays(
            [docs.take(pa.array(where)), pa.array(rows[3][where] + offset[begin]), pa.array((length + LENGTH - 1).astype(np.int32))],
            names=["doc", "first", "size"],
        )


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the given runs as a run of its own."""
    for b in slices(batches, "run", 1 << 18):
        texts = b.column("run").to_pylist()
        data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(t) - LENGTH + 1 for t in texts])
        begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
        text = np.repeat(np.arange(len(texts)), sizes)
        offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[begins[text] + offset]
        yield pa.RecordBatch.from_arrays(
            [
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(LENGTH), len(text), [None, pa.py_buffer(windows)]).cast(pa.binary()),
                b.column("doc").take(pa.array(text)),
                pa.array(b.column("first").to_numpy()[text] + offset),
            ],
            names=["window", "doc", "first"],
        )


def repeated_spans(rows: DataFrame) -> DataFrame:
    """(doc, first, size): spans of bytes to remove, which may overlap.

    ``rows`` holds doc, a struct of the id and a hash of the text, and text."""
    key = rows.schema["doc"].dataType.simpleString()
    found = rows.mapInArrow(_find_runs, f"gram long, whole long, doc {key}, first long, size int, known boolean")
    marked = written(_compared(found), "shared-runs")
    run = F.struct("gram", "first", "size", (F.col("rivals") > CROWD).alias("crowded"))
    open_runs = marked.where("NOT again").groupBy("doc").agg(F.collect_set(run).alias("runs"))
    texts = written(
        rows.join(open_runs.hint("shuffle_hash"), "doc").select("doc", "text", "runs")
        .mapInArrow(_cut_out, f"gram long, doc {key}, first long, run binary, crowded boolean"),
        "run-texts",
    )
    # No join may stand right before this: Spark could then leave the rows as the join
    # deals them, which may part those of one gram.
    by_suffix = (
        texts.where("NOT crowded")
        .repartition("gram")
        .sortWithinPartitions("gram", "doc", "first")
        .mapInArrow(_sorted_suffixes, f"doc {key}, first long, size int")
    )
    place = F.struct("doc", "first")
    by_bytes = (
        texts.where("crowded").mapInArrow(_single_windows, f"window binary, doc {key}, first long")
        .withColumn("leader", F.min(place).over(Window.partitionBy("window")))
        .where(F.col("leader") < place)
        .select("doc", "first", F.lit(LENGTH).alias("size"))
    )
    return marked.where("again").select("doc", "first", "size").union(by_suffix).union(by_bytes)


def _remaining(text: bytes, spans: list[dict]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed stretches, and what is left."""
    kept, end, removed, stretches = [], 0, 0, 0
    for first, size in sorted((s["first"], s["size"]) for s in spans):
        if first > end or not stretches:
            kept.append(text[end:first])
            stretches += 1
            removed += size
            end = first + size
        elif first + size > end:
            removed += first + size - end
            end = first + size
    return removed, stretches, b"".join([*kept, text[end:]])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Every row with what is left of its text.

    Returns ``row`` (a struct of all columns of ``docs``), n_bytes, n_removed,
    n_spans and ``kept``, the remaining bytes, which need not be whole UTF-8
    characters at the cuts; with ``as_text`` it is text without such halves. A null text counts as empty. Rows that repeat both
    an id and its text count as one document; rows that share only the id are
    ordered by a hash of their texts. A null id comes before all others."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    doc = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"))
    spans = repeated_spans(docs.select(doc.alias("doc"), text.alias("text")))
    listed = spans.groupBy("doc").agg(F.collect_set(F.struct("first", "size")).alias("spans"))
    rows = docs.select(doc.alias("doc"), F.struct(*docs.columns).alias("row")).join(listed, "doc", "left").select("row", "spans")
    schema = T.StructType([rows.schema["row"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "string" if as_text else "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column("row").field(text_col), *batch.columns], names=["text", "row", "spans"])
            for b in slices(iter([texts])):
                whole = encoded(b)
                found = [_remaining(t, s or []) for t, s in zip(whole, b.column("spans").to_pylist())]
                removed, stretches, kept = zip(*found)
                left = pa.array([k.decode("utf-8", "ignore") for k in kept]) if as_text else pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [b.column("row"), pa.array(map(len, whole), pa.int64()), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64()), left],
                    names=schema.names,
                )

    return rows.mapInArrow(run, schema)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later copies of long passages cut out of the texts.

    Characters cut in half are dropped, and a null text stays null."""
    found = remove_repeats(docs, id_col, text_col, as_text=True)
    cut = F.when(F.col("n_removed") == 0, F.col(f"row.{text_col}")).otherwise(F.col("kept"))
    return found.select(*[cut.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
