"""The video encoder interface used by batch embedding.

An encoder turns one stored object (uri, metadata, bytes) into one row per
segment of up to ``interval_seconds`` seconds. Encoders run inside Spark
tasks: they are pickled with the job and should load heavy state (a model)
lazily, once per Python worker.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Length of a valid video embedding vector.
EMBEDDING_DIM = 1408
# Length of one embedded segment, in seconds.
SEGMENT_SECONDS = 10


@dataclass(frozen=True)
class SegmentEmbedding:
    vector: list[float] | None
    status: str
    start_sec: int
    end_sec: int


class VideoEncoder:
    """Base class: encode(uri, metadata, content) -> list of SegmentEmbedding."""

    dim: int = EMBEDDING_DIM

    def encode(
        self, uri: str | None, metadata: Sequence[dict] | None, content: bytes | None, interval_seconds: int
    ) -> list[SegmentEmbedding]:
        raise NotImplementedError


def duration_seconds(metadata: Sequence[dict] | None, content: bytes | None) -> float:
    """Video length from the ``duration_ms`` metadata entry when it parses,
    else one segment's worth."""
    for entry in metadata or ():
        if entry and entry.get("name") == "duration_ms":
            try:
                ms = float(entry.get("value"))
            except (TypeError, ValueError):
                continue
            if ms > 0 and math.isfinite(ms):
                return ms / 1000.0
    return float(SEGMENT_SECONDS)


class ContentHashEncoder(VideoEncoder):
    """A deterministic stand-in for a real video model.

    Each segment's vector is a unit vector drawn from a generator seeded by
    the MD5 of the object bytes and the segment number. It says nothing about
    what the video shows; it lets the embedding jobs run and be tested where
    no model is available. The number of segments follows the
    ``duration_ms`` metadata entry."""

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim

    def encode(self, uri, metadata, content, interval_seconds):
        if content is None:
            return [SegmentEmbedding(None, "object has no content", 0, 0)]
        seconds = duration_seconds(metadata, content)
        n = max(1, math.ceil(seconds / interval_seconds))
        digest = hashlib.md5(bytes(content)).digest()
        out = []
        for i in range(n):
            seed = int.from_bytes(digest[:8], "little") ^ i
            v = np.random.default_rng(seed).standard_normal(self.dim)
            v = v / np.linalg.norm(v)
            end = min((i + 1) * interval_seconds, max(int(math.ceil(seconds)), 1))
            out.append(SegmentEmbedding(v.tolist(), "", i * interval_seconds, end))
        return out
