"""Engagement analytics for a short-video app, built on Spark DataFrames.

From a raw event log, daily user snapshots and stored video objects, the
package computes the user-video relation, per-user and per-video statistics,
global statistics and quality scores, global and regional popularity
rankings, the latest profile per user, daily event counts and a validated
index of video embeddings.

Layout:

- ``sources``: declared input schemas, readers and the versioned table store.
- ``functions``: column expressions (payload parsing, statistics, dates,
  metadata lookups, the embedding encoder interface).
- ``operators``: DataFrame-to-DataFrame builds and merges, one module per
  table family.
- ``plans``: jobs that read and write tables (build-or-merge refreshes, the
  engagement chain, the daily popularity rebuild, replays).
- ``streaming``: Structured Streaming versions of the log-driven jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
