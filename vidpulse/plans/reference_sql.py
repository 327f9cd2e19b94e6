"""Reference SQL (DuckDB dialect) for the jobs in ``runs``.

Each constant states, in plain SQL over the raw tables registered as views
(``app_events``, ``user_snapshots``, ``video_objects``, ``video_embeddings``),
what one job returns. The tests run them in DuckDB and compare with the
Spark jobs; they are written independently of the DataFrame code (for
example the relation uses three joined aggregates, as the original SQL jobs
did, where the DataFrame build uses one conditional aggregate).
"""

from __future__ import annotations

# Payload fields of every event row, typed the way the jobs read them.
PARSED_EVENTS = r"""
WITH raw AS (
  SELECT event, "timestamp", params, arrived_at,
         CASE WHEN json_valid(params) AND json_type(params) = 'OBJECT' THEN params END AS p
  FROM app_events
), typed AS (
  SELECT *, json_type(p, '$.user_id') AS t_user, json_type(p, '$.video_id') AS t_video,
         json_type(p, '$.percentage_watched') AS t_pct
  FROM raw
), parsed AS (
  SELECT event, "timestamp", params, arrived_at, p IS NOT NULL AS object_ok,
         CASE WHEN t_user IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(p, '$.user_id') END AS user_id,
         CASE WHEN t_video IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(p, '$.video_id') END AS video_id,
         CASE WHEN t_pct IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(p, '$.percentage_watched') AS DOUBLE)
              WHEN t_pct = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(p, '$.percentage_watched'),
                                         '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(json_extract_string(p, '$.percentage_watched') AS DOUBLE) END
           AS percentage_watched,
         coalesce(t_user = 'VARCHAR', false) AS user_is_text,
         coalesce(t_video = 'VARCHAR', false) AS video_is_text
  FROM typed
), events AS (
  SELECT *, coalesce(event = 'video_duration_watched' AND percentage_watched <= 100, false) AS valid_watch
  FROM parsed
)
"""

EVENT_LOG_PARSE = PARSED_EVENTS + """
SELECT event, "timestamp", arrived_at, user_id, video_id, percentage_watched, valid_watch FROM events
"""

EVENT_LOG_QUARANTINE = PARSED_EVENTS + """
SELECT event, "timestamp", params, arrived_at, reason FROM (
  SELECT *, CASE
      WHEN NOT object_ok THEN 'payload'
      WHEN NOT user_is_text THEN 'user_id'
      WHEN event IN ('video_duration_watched', 'like_video', 'share_video') AND NOT video_is_text THEN 'video_id'
      WHEN event = 'video_duration_watched' AND (percentage_watched IS NULL OR percentage_watched > 100)
        THEN 'percentage'
    END AS reason
  FROM events) q
WHERE reason IS NOT NULL
"""


def _relation_of(events_filter: str) -> str:
    """CTE ``rel`` built with three joined aggregates over the filtered events."""
    return f"""
, ev AS (SELECT * FROM events WHERE {events_filter}),
watched AS (
  SELECT user_id, video_id, max("timestamp") AS last_watched_timestamp,
         avg(percentage_watched) / 100 AS mean_percentage_watched
  FROM ev WHERE valid_watch GROUP BY user_id, video_id
), liked AS (
  SELECT user_id, video_id, max("timestamp") AS last_liked_timestamp
  FROM ev WHERE event = 'like_video' GROUP BY user_id, video_id
), shared AS (
  SELECT user_id, video_id, max("timestamp") AS last_shared_timestamp
  FROM ev WHERE event = 'share_video' GROUP BY user_id, video_id
), rel AS (
  SELECT w.user_id, w.video_id, w.last_watched_timestamp, w.mean_percentage_watched,
         l.last_liked_timestamp, l.user_id IS NOT NULL AS liked,
         s.last_shared_timestamp, s.user_id IS NOT NULL AS shared
  FROM watched w
  LEFT JOIN liked l ON w.user_id = l.user_id AND w.video_id = l.video_id
  LEFT JOIN shared s ON w.user_id = s.user_id AND w.video_id = s.video_id
)
"""


_REL_COLS = (
    "user_id, video_id, last_watched_timestamp, mean_percentage_watched, "
    "last_liked_timestamp, liked, last_shared_timestamp, shared"
)

RELATION_BUILD = PARSED_EVENTS + _relation_of("true") + f"SELECT {_REL_COLS} FROM rel"

# The stored relation (rows that arrived before the previous run) merged with
# the relation of the events newer than its latest watch.
_MERGED_RELATION = (
    PARSED_EVENTS
    + _relation_of("arrived_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'").replace("rel AS", "rel0 AS")
    + """
, cur AS (SELECT max(last_watched_timestamp) AS c FROM rel0)
"""
    + _relation_of('"timestamp" > (SELECT c FROM cur) OR (SELECT c FROM cur) IS NULL')
    .replace(", ev AS", ", ev1 AS")
    .replace("FROM ev ", "FROM ev1 ")
    .replace("watched AS", "watched1 AS")
    .replace("liked AS", "liked1 AS")
    .replace("shared AS", "shared1 AS")
    .replace("FROM watched w", "FROM watched1 w")
    .replace("LEFT JOIN liked l", "LEFT JOIN liked1 l")
    .replace("LEFT JOIN shared s", "LEFT JOIN shared1 s")
    .replace("rel AS", "src AS")
    + f"""
, rel1 AS (
  SELECT t.user_id, t.video_id, t.last_watched_timestamp, t.mean_percentage_watched,
         t.last_liked_timestamp, t.liked, t.last_shared_timestamp, t.shared
  FROM rel0 t
  WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.user_id = t.user_id AND s.video_id = t.video_id)
  UNION ALL
  SELECT s.user_id, s.video_id, s.last_watched_timestamp, s.mean_percentage_watched,
         s.last_liked_timestamp,
         CASE WHEN t.user_id IS NULL THEN s.liked ELSE (t.liked OR s.liked) END,
         s.last_shared_timestamp,
         CASE WHEN t.user_id IS NULL THEN s.shared ELSE (t.shared OR s.shared) END
  FROM src s LEFT JOIN rel0 t ON s.user_id = t.user_id AND s.video_id = t.video_id
)
"""
)

RELATION_MERGE = _MERGED_RELATION + f"SELECT {_REL_COLS} FROM rel1"


def _user_metrics(rel: str, name: str) -> str:
    sig = []
    for x, v in (("like", "CASE WHEN liked THEN 1 ELSE 0 END"), ("share", "CASE WHEN shared THEN 1 ELSE 0 END")):
        sig.append(
            f"avg({v}) AS user_{x}_avg, stddev_samp({v}) AS user_{x}_stddev, "
            f"CAST(sum({v}) AS BIGINT) AS total_{x}s"
        )
    sig.append(
        "avg(mean_percentage_watched) AS user_watch_percentage_avg, "
        "stddev_samp(mean_percentage_watched) AS user_watch_percentage_stddev, "
        "count(mean_percentage_watched) AS total_watches"
    )
    return f"""
, {name}_agg AS (
  SELECT user_id, {", ".join(sig)}, max(last_watched_timestamp) AS last_update_timestamp
  FROM {rel} GROUP BY user_id
), {name} AS (
  SELECT user_id,
    user_like_avg, user_like_stddev, user_like_avg * (1 - user_like_avg) AS user_normalized_like_avg,
    (1 - user_like_avg) * user_like_stddev AS user_normalized_like_stddev, total_likes,
    user_share_avg, user_share_stddev, user_share_avg * (1 - user_share_avg) AS user_normalized_share_avg,
    (1 - user_share_avg) * user_share_stddev AS user_normalized_share_stddev, total_shares,
    user_watch_percentage_avg, user_watch_percentage_stddev,
    user_watch_percentage_avg * (1 - user_watch_percentage_avg) AS user_normalized_watch_percentage_avg,
    (1 - user_watch_percentage_avg) * user_watch_percentage_stddev AS user_normalized_watch_percentage_stddev,
    total_watches, last_update_timestamp
  FROM {name}_agg
)
"""


_UM_COLS = (
    "user_id, user_like_avg, user_like_stddev, user_normalized_like_avg, user_normalized_like_stddev, "
    "total_likes, user_share_avg, user_share_stddev, user_normalized_share_avg, user_normalized_share_stddev, "
    "total_shares, user_watch_percentage_avg, user_watch_percentage_stddev, "
    "user_normalized_watch_percentage_avg, user_normalized_watch_percentage_stddev, total_watches, "
    "last_update_timestamp"
)

USER_METRICS_BUILD = RELATION_BUILD.replace(f"SELECT {_REL_COLS} FROM rel", "") + _user_metrics(
    "rel", "um"
) + f"SELECT {_UM_COLS} FROM um"


def _wmean(a: str, n: str, b: str, m: str) -> str:
    return f"(({a}) * CAST({n} AS DOUBLE) + ({b}) * CAST({m} AS DOUBLE)) / NULLIF(CAST({n} AS DOUBLE) + CAST({m} AS DOUBLE), 0)"


def _pooled(a: str, sa: str, n: str, b: str, sb: str, m: str) -> str:
    nn, mm = f"CAST({n} AS DOUBLE)", f"CAST({m} AS DOUBLE)"
    return (
        f"sqrt((({nn} - 1) * pow({sa}, 2) + ({mm} - 1) * pow({sb}, 2) + "
        f"({nn} * {mm} / NULLIF({nn} + {mm}, 0)) * pow(({a}) - ({b}), 2)) / NULLIF({nn} + {mm} - 1, 0))"
    )


def _merge_user_metrics(target: str, rel1: str) -> str:
    sets = []
    for x, total in (("like", "total_likes"), ("share", "total_shares"), ("watch_percentage", None)):
        a, sd = f"user_{x}_avg", f"user_{x}_stddev"
        sets.append(f"{_wmean('t.' + a, 't.total_watches', 's.' + a, 's.total_watches')} AS {a}")
        sets.append(
            f"{_pooled('t.' + a, 't.' + sd, 't.total_watches', 's.' + a, 's.' + sd, 's.total_watches')} AS {sd}"
        )
        sets.append(f"t.{a} * (1 - t.{a}) AS user_normalized_{x}_avg")
        sets.append(f"(1 - t.{a}) * t.{sd} AS user_normalized_{x}_stddev")
        if total:
            sets.append(f"t.{total} + s.{total} AS {total}")
    sets.append("t.total_watches + s.total_watches AS total_watches")
    sets.append("s.last_update_timestamp AS last_update_timestamp")
    return (
        f"""
, um_cur AS (SELECT max(last_update_timestamp) AS c FROM {target})
, um_src_rel AS (SELECT * FROM {rel1} WHERE last_watched_timestamp > (SELECT c FROM um_cur) OR (SELECT c FROM um_cur) IS NULL)
"""
        + _user_metrics("um_src_rel", "um_src")
        + f"""
, um_upd AS (
  SELECT s.user_id, {", ".join(sets)}
  FROM um_src s JOIN {target} t ON s.user_id = t.user_id
), um1 AS (
  SELECT {_UM_COLS} FROM {target} t
  WHERE NOT EXISTS (SELECT 1 FROM um_src s WHERE s.user_id = t.user_id)
  UNION ALL
  SELECT {_UM_COLS} FROM um_upd
  UNION ALL
  SELECT {_UM_COLS} FROM um_src s
  WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE s.user_id = t.user_id)
)
"""
    )


USER_METRICS_MERGE = (
    _MERGED_RELATION
    + _user_metrics("rel0", "um0")
    + _merge_user_metrics("um0", "rel1")
    + f"SELECT {_UM_COLS} FROM um1"
)

_VS_COLS = (
    "video_id, user_normalized_like_perc, user_normalized_share_perc, "
    "user_normalized_watch_percentage_perc, total_impressions, last_update_timestamp"
)


def _video_stats(rel: str, um: str, name: str) -> str:
    return f"""
, {name} AS (
  SELECT r.video_id,
    avg((1 - coalesce(u.user_like_avg, 1)) * CASE WHEN r.liked THEN 1 ELSE 0 END) AS user_normalized_like_perc,
    avg((1 - coalesce(u.user_share_avg, 1)) * CASE WHEN r.shared THEN 1 ELSE 0 END) AS user_normalized_share_perc,
    avg((1 - coalesce(u.user_watch_percentage_avg, 1)) * r.mean_percentage_watched)
      AS user_normalized_watch_percentage_perc,
    count(r.user_id) AS total_impressions,
    max(r.last_watched_timestamp) AS last_update_timestamp
  FROM {rel} r LEFT JOIN (SELECT * FROM {um} WHERE user_id IS NOT NULL) u ON r.user_id = u.user_id
  GROUP BY r.video_id
)
"""


VIDEO_STATS_BUILD = (
    RELATION_BUILD.replace(f"SELECT {_REL_COLS} FROM rel", "")
    + _user_metrics("rel", "um")
    + _video_stats("rel", "um", "vs")
    + f"SELECT {_VS_COLS} FROM vs"
)


def _merge_video_stats(target: str, rel1: str, um1: str) -> str:
    rates = ("user_normalized_like_perc", "user_normalized_share_perc", "user_normalized_watch_percentage_perc")
    sets = [f"{_wmean('t.' + r, 't.total_impressions', 's.' + r, 's.total_impressions')} AS {r}" for r in rates]
    return (
        f"""
, vs_cur AS (SELECT max(last_update_timestamp) AS c FROM {target})
, vs_src_rel AS (SELECT * FROM {rel1} WHERE last_watched_timestamp > (SELECT c FROM vs_cur) OR (SELECT c FROM vs_cur) IS NULL)
"""
        + _video_stats("vs_src_rel", um1, "vs_src")
        + f"""
, vs1 AS (
  SELECT {_VS_COLS} FROM {target} t
  WHERE NOT EXISTS (SELECT 1 FROM vs_src s WHERE s.video_id = t.video_id)
  UNION ALL
  SELECT s.video_id, {", ".join(sets)}, t.total_impressions + s.total_impressions AS total_impressions,
         s.last_update_timestamp
  FROM vs_src s JOIN {target} t ON s.video_id = t.video_id
  UNION ALL
  SELECT {_VS_COLS} FROM vs_src s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE s.video_id = t.video_id)
)
"""
    )


VIDEO_STATS_MERGE = (
    USER_METRICS_MERGE.replace(f"SELECT {_UM_COLS} FROM um1", "")
    + _video_stats("rel0", "um0", "vs0")
    + _merge_video_stats("vs0", "rel1", "um1")
    + f"SELECT {_VS_COLS} FROM vs1"
)

_GS_COLS = (
    "global_avg_user_normalized_likes, global_stddev_user_normalized_likes, "
    "global_avg_user_normalized_shares, global_stddev_user_normalized_shares, "
    "global_avg_user_normalized_watch_percentage, global_stddev_user_normalized_watch_percentage, "
    "total_impressions, last_update_timestamp"
)


def _global_stats(vs: str, name: str, where: str = "true") -> str:
    return f"""
, {name} AS (
  SELECT avg(user_normalized_like_perc) AS global_avg_user_normalized_likes,
         stddev_samp(user_normalized_like_perc) AS global_stddev_user_normalized_likes,
         avg(user_normalized_share_perc) AS global_avg_user_normalized_shares,
         stddev_samp(user_normalized_share_perc) AS global_stddev_user_normalized_shares,
         avg(user_normalized_watch_percentage_perc) AS global_avg_user_normalized_watch_percentage,
         stddev_samp(user_normalized_watch_percentage_perc) AS global_stddev_user_normalized_watch_percentage,
         CAST(sum(total_impressions) AS BIGINT) AS total_impressions,
         max(last_update_timestamp) AS last_update_timestamp
  FROM {vs} WHERE {where}
)
"""


GLOBAL_STATS_BUILD = VIDEO_STATS_BUILD.replace(f"SELECT {_VS_COLS} FROM vs", "") + _global_stats(
    "vs", "gs"
) + f"SELECT {_GS_COLS} FROM gs"


def _merge_global(target: str, vs1: str) -> str:
    sets = []
    for x in ("likes", "shares", "watch_percentage"):
        a, sd = f"global_avg_user_normalized_{x}", f"global_stddev_user_normalized_{x}"
        sets.append(f"coalesce({_wmean('t.' + a, 't.total_impressions', 's.' + a, 's.total_impressions')}, t.{a}) AS {a}")
        sets.append(
            f"coalesce({_pooled('t.' + a, 't.' + sd, 't.total_impressions', 's.' + a, 's.' + sd, 's.total_impressions')}, t.{sd}) AS {sd}"
        )
    sets.append("coalesce(t.total_impressions, 0) + coalesce(s.total_impressions, 0) AS total_impressions")
    sets.append("coalesce(s.last_update_timestamp, t.last_update_timestamp) AS last_update_timestamp")
    return (
        f"""
, gs_cur AS (SELECT max(last_update_timestamp) AS c FROM {target})
"""
        + _global_stats(
            vs1,
            "gs_src",
            "(last_update_timestamp > (SELECT c FROM gs_cur) OR (SELECT c FROM gs_cur) IS NULL) "
            "AND total_impressions IS NOT NULL",
        )
        + f"""
, gs1 AS (SELECT {", ".join(sets)} FROM gs_src s CROSS JOIN {target} t)
"""
    )


GLOBAL_STATS_MERGE = (
    VIDEO_STATS_MERGE.replace(f"SELECT {_VS_COLS} FROM vs1", "")
    + _global_stats("vs0", "gs0")
    + _merge_global("gs0", "vs1")
    + f"SELECT {_GS_COLS} FROM gs1"
)

_Q_COLS = (
    "video_id, like_percentage_un, share_percentage_un, watch_percentage_un, normalized_like_perc, "
    "normalized_share_perc, normalized_watch_perc, total_impressions, last_update_timestamp, ds_quality_score"
)


def _floored(gs: str, name: str) -> str:
    cols = []
    for x in ("likes", "shares", "watch_percentage"):
        cols.append(f"global_avg_user_normalized_{x} AS a_{x}")
        sd = f"global_stddev_user_normalized_{x}"
        cols.append(f"CASE WHEN {sd} < 0.01 THEN 0.01 ELSE {sd} END AS s_{x}")
    return f", {name} AS (SELECT {', '.join(cols)} FROM {gs})\n"


def _score(a: str, b: str, c: str) -> str:
    return (
        f"3 * (({a}) + 120) * (({b}) + 120) * (({c}) + 120) / "
        f"NULLIF((({a}) + 120) + (({b}) + 120) + (({c}) + 120), 0)"
    )


def _quality(vs: str, g: str, name: str, where: str = "true") -> str:
    return f"""
, {name}_z AS (
  SELECT v.video_id,
    v.user_normalized_like_perc AS like_percentage_un,
    v.user_normalized_share_perc AS share_percentage_un,
    v.user_normalized_watch_percentage_perc AS watch_percentage_un,
    (v.user_normalized_like_perc - g.a_likes) / NULLIF(g.s_likes, 0) AS normalized_like_perc,
    (v.user_normalized_share_perc - g.a_shares) / NULLIF(g.s_shares, 0) AS normalized_share_perc,
    (v.user_normalized_watch_percentage_perc - g.a_watch_percentage) / NULLIF(g.s_watch_percentage, 0)
      AS normalized_watch_perc,
    v.total_impressions, v.last_update_timestamp
  FROM {vs} v CROSS JOIN {g} g WHERE {where}
), {name} AS (
  SELECT *, {_score('normalized_like_perc', 'normalized_share_perc', 'normalized_watch_perc')} AS ds_quality_score
  FROM {name}_z
)
"""


QUALITY_BUILD = (
    GLOBAL_STATS_BUILD.replace(f"SELECT {_GS_COLS} FROM gs", "")
    + _floored("gs", "g")
    + _quality("vs", "g", "q")
    + f"SELECT {_Q_COLS} FROM q"
)


def _merge_quality(target: str, vs1: str, gs1: str) -> str:
    un = ("like_percentage_un", "share_percentage_un", "watch_percentage_un")
    z = ("normalized_like_perc", "normalized_share_perc", "normalized_watch_perc")
    g = (("a_likes", "s_likes"), ("a_shares", "s_shares"), ("a_watch_percentage", "s_watch_percentage"))
    sets = [f"{_wmean('t.' + u, 't.total_impressions', 's.' + u, 's.total_impressions')} AS {u}" for u in un]
    sets += [
        f"coalesce((t.{u} - g1.{ga}) / NULLIF(g1.{gs}, 0), 0) AS {zz}" for u, zz, (ga, gs) in zip(un, z, g)
    ]
    sets += [
        "t.total_impressions + s.total_impressions AS total_impressions",
        "s.last_update_timestamp AS last_update_timestamp",
        f"{_score('t.normalized_like_perc', 't.normalized_share_perc', 't.normalized_watch_perc')} AS ds_quality_score",
    ]
    return (
        f"""
, q_cur AS (SELECT max(last_update_timestamp) AS c FROM {target})
"""
        + _floored(gs1, "g1")
        + _quality(
            vs1, "g1", "q_new", "v.last_update_timestamp > (SELECT c FROM q_cur) OR (SELECT c FROM q_cur) IS NULL"
        )
        + f"""
, q_src AS (
  SELECT video_id, like_percentage_un, share_percentage_un, watch_percentage_un,
         coalesce(normalized_like_perc, 0) AS normalized_like_perc,
         coalesce(normalized_share_perc, 0) AS normalized_share_perc,
         coalesce(normalized_watch_perc, 0) AS normalized_watch_perc,
         total_impressions, last_update_timestamp, ds_quality_score
  FROM q_new
), q1 AS (
  SELECT {_Q_COLS} FROM {target} t WHERE NOT EXISTS (SELECT 1 FROM q_src s WHERE s.video_id = t.video_id)
  UNION ALL
  SELECT s.video_id, {", ".join(sets)}
  FROM q_src s JOIN {target} t ON s.video_id = t.video_id CROSS JOIN g1
  UNION ALL
  SELECT {_Q_COLS} FROM q_src s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE s.video_id = t.video_id)
)
"""
    )


QUALITY_MERGE = (
    GLOBAL_STATS_MERGE.replace(f"SELECT {_GS_COLS} FROM gs1", "")
    + _floored("gs0", "g0")
    + _quality("vs0", "g0", "q0")
    + _merge_quality("q0", "vs1", "gs1")
    + f"SELECT {_Q_COLS} FROM q1"
)


def _global_popularity(days: int, shifted: bool) -> str:
    if shifted:
        outs = "p_like AS normalized_like_perc_p, p_watch AS normalized_watch_perc_p"
    else:
        outs = (
            "CASE WHEN p_like IS NOT NULL THEN z_like END AS normalized_like_perc, "
            "CASE WHEN p_like IS NOT NULL THEN z_watch END AS normalized_watch_perc"
        )
    return (
        RELATION_BUILD.replace(f"SELECT {_REL_COLS} FROM rel", "")
        + f"""
, kept AS (
  SELECT * FROM rel
  WHERE last_watched_timestamp >= TIMESTAMPTZ '2024-12-15 00:00:00+00' - INTERVAL {days} DAY
), per_video AS (
  SELECT video_id, avg(CAST(liked AS INTEGER)) AS l, avg(mean_percentage_watched) AS w
  FROM kept GROUP BY video_id
), st AS (
  SELECT avg(l) AS ml, stddev_samp(l) AS sl, avg(w) AS mw, stddev_samp(w) AS sw FROM per_video
), z AS (
  SELECT video_id, (l - ml) / NULLIF(sl, 0) AS z_like, (w - mw) / NULLIF(sw, 0) AS z_watch
  FROM per_video CROSS JOIN st
), p AS (
  SELECT video_id, z_like, z_watch,
         CASE WHEN z_like IS NOT NULL AND z_watch IS NOT NULL THEN z_like - least(z_like, z_watch) + 1 END AS p_like,
         CASE WHEN z_like IS NOT NULL AND z_watch IS NOT NULL THEN z_watch - least(z_like, z_watch) + 1 END AS p_watch
  FROM z
)
SELECT video_id, {outs},
       2 / (1 / (p_like + 1e-9) + 1 / (p_watch + 1e-9)) AS global_popularity_score
FROM p
ORDER BY global_popularity_score DESC NULLS LAST
"""
    )


GLOBAL_POPULARITY_7D = _global_popularity(7, True)
GLOBAL_POPULARITY_90D = _global_popularity(90, False)

_UTC_DATE = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

EVENT_COUNTS_ALL_DATES = f"""
SELECT {_UTC_DATE} AS event_date, event AS event_name, count(*) AS event_count
FROM app_events GROUP BY ALL
"""

EVENT_COUNTS_BACKFILL = f"""
WITH c AS (
  SELECT {_UTC_DATE} AS event_date, event AS event_name, count(*) AS event_count
  FROM app_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
), d AS (SELECT DISTINCT event_date FROM c ORDER BY event_date DESC LIMIT 100)
SELECT c.* FROM c WHERE event_date IN (SELECT event_date FROM d)
ORDER BY event_date DESC, event_name ASC
"""

EVENT_COUNTS_DAILY_MERGE = f"""
WITH t AS (
  SELECT {_UTC_DATE} AS event_date, event AS event_name, count(*) AS event_count
  FROM app_events
  WHERE "timestamp" IS NOT NULL AND arrived_at < TIMESTAMPTZ '2024-12-14 12:00:00+00'
  GROUP BY ALL
), s AS (
  SELECT {_UTC_DATE} AS event_date, event AS event_name, count(*) AS event_count
  FROM app_events WHERE {_UTC_DATE} = DATE '2024-12-14' GROUP BY ALL
)
SELECT * FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.event_date = t.event_date AND s.event_name = t.event_name)
UNION ALL
SELECT * FROM s
"""

EVENT_COUNTS_REFRESH = f"""
WITH b AS ({EVENT_COUNTS_BACKFILL}), s AS (
  SELECT {_UTC_DATE} AS event_date, event AS event_name, count(*) AS event_count
  FROM app_events WHERE {_UTC_DATE} = DATE '2024-12-14' GROUP BY ALL
)
SELECT * FROM b
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.event_date = b.event_date AND s.event_name = b.event_name)
UNION ALL
SELECT * FROM s
ORDER BY event_date DESC, event_name ASC
"""

EVENT_COUNTS_DAILY_REPLAY = f"""
SELECT {_UTC_DATE} AS event_date, event AS event_name, count(*) AS event_count
FROM app_events
WHERE {_UTC_DATE} BETWEEN DATE '2024-08-26' AND DATE '2024-12-14'
  AND arrived_at < CAST({_UTC_DATE} + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY ALL
"""

LATE_EVENT_AUDIT = (
    PARSED_EVENTS
    + _relation_of("arrived_at < TIMESTAMPTZ '2024-12-01 00:00:00+00'")
    + """
, cur AS (SELECT max(last_watched_timestamp) AS c FROM rel)
SELECT event, "timestamp", params, arrived_at,
       CAST(floor((epoch_us((SELECT c FROM cur)) - epoch_us("timestamp")) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM app_events
WHERE arrived_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND "timestamp" <= (SELECT c FROM cur)
"""
)

ORPHAN_ENGAGEMENTS = (
    PARSED_EVENTS
    + """
SELECT event, "timestamp", arrived_at, user_id, video_id FROM events e
WHERE event IN ('like_video', 'share_video')
  AND NOT EXISTS (SELECT 1 FROM events w WHERE w.valid_watch AND w.user_id = e.user_id AND w.video_id = e.video_id)
"""
)

USER_SNAPSHOT_QUARANTINE = """
SELECT user_id, occurrence_date, last_updated_date FROM user_snapshots
WHERE last_updated_date IS NULL
   OR NOT regexp_full_match(last_updated_date, '[0-9]{8}')
   OR try_strptime(last_updated_date, '%Y%m%d') IS NULL
"""

_VALID_EMBEDDING = """
  ml_generate_embedding_result IS NOT NULL AND len(ml_generate_embedding_result) = 1408
  AND coalesce(len(list_filter(metadata, lambda e: e.name = 'post_id')) > 0
           AND len(list_filter(metadata, lambda e: e.name = 'timestamp')) > 0
           AND len(list_filter(metadata, lambda e: e.name = 'canister_id')) > 0, false)
"""

EMBEDDING_VALIDATION = f"""
SELECT uri, ml_generate_embedding_status, ml_generate_embedding_start_sec, ml_generate_embedding_end_sec,
       CAST(len(ml_generate_embedding_result) AS INTEGER) AS vector_length,
       CASE WHEN ml_generate_embedding_result IS NULL OR len(ml_generate_embedding_result) <> 1408 THEN 'vector'
            ELSE 'metadata' END AS reason
FROM video_embeddings WHERE NOT ({_VALID_EMBEDDING})
"""

VIDEO_INDEX_REBUILD = f"""
SELECT uri,
       list_filter(metadata, lambda e: e.name = 'post_id')[1].value AS post_id,
       list_filter(metadata, lambda e: e.name = 'timestamp')[1].value AS "timestamp",
       list_filter(metadata, lambda e: e.name = 'canister_id')[1].value AS canister_id,
       ml_generate_embedding_result AS embedding
FROM video_embeddings WHERE {_VALID_EMBEDDING}
"""

UNEMBEDDED_OBJECTS = """
SELECT uri, size, updated FROM video_objects o
WHERE NOT EXISTS (SELECT 1 FROM video_embeddings e WHERE e.uri = o.uri)
"""

OBJECT_INVENTORY = """
SELECT uri, generation, content_type, size, md5_hash, updated,
       CAST(u.pos - 1 AS INTEGER) AS entry_pos, u.entry.name AS name, u.entry.value AS value
FROM video_objects o,
     LATERAL (SELECT unnest(metadata) AS entry, generate_subscripts(metadata, 1) AS pos) u
WHERE len(metadata) > 0
UNION ALL
SELECT uri, generation, content_type, size, md5_hash, updated, NULL, NULL, NULL
FROM video_objects WHERE metadata IS NULL OR len(metadata) = 0
"""

# The stored index holds the valid first segments before the merge.
VIDEO_INDEX_MERGE = """
WITH q AS (
  SELECT uri, metadata, ml_generate_embedding_result AS embedding, ml_generate_embedding_start_sec AS start_sec
  FROM video_embeddings
  WHERE ml_generate_embedding_result IS NOT NULL
    AND len(ml_generate_embedding_result) = 1408
    AND metadata IS NOT NULL
    AND len(list_filter(metadata, lambda e: e.name = 'post_id')) > 0
    AND len(list_filter(metadata, lambda e: e.name = 'timestamp')) > 0
    AND len(list_filter(metadata, lambda e: e.name = 'canister_id')) > 0
), rows AS (
  SELECT uri,
         list_filter(metadata, lambda e: e.name = 'post_id')[1].value AS post_id,
         list_filter(metadata, lambda e: e.name = 'timestamp')[1].value AS "timestamp",
         list_filter(metadata, lambda e: e.name = 'canister_id')[1].value AS canister_id,
         embedding, start_sec
  FROM q
), t AS (
  SELECT uri, post_id, "timestamp", canister_id, embedding FROM rows WHERE start_sec = 0
)
SELECT * FROM t
UNION ALL
SELECT uri, post_id, "timestamp", canister_id, embedding FROM rows
WHERE uri IS NULL OR uri NOT IN (SELECT uri FROM t WHERE uri IS NOT NULL)
"""

# Query name -> the SQL stating its result.
BY_QUERY = {
}
