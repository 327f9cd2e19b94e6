"""Plan shape: one scan of the log per build, no single-task windows over
all videos or regions, and no Python outside embedding inference."""

from conftest import data_dir
from vidpulse.operators import metrics as M
from vidpulse.operators import relation as R
from vidpulse.session import utc
from vidpulse.sources import tables as TB


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def events(spark):
    return TB.read_app_events(spark, f"{data_dir()}/sf0.01/app_events.parquet")


def test_relation_build_scans_the_log_once_with_pushed_filter(spark):
    p = plan(R.build_relation(events(spark)))
    assert p.count("FileScan parquet") == 1
    assert "PushedFilters: [In(event" in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_chain_has_no_python(spark):
    rel = R.build_relation(events(spark))
    users = M.build_user_metrics(rel)
    p = plan(M.build_global_stats(M.build_video_stats(rel, users)))
    assert "Python" not in p


def test_small_merge_scans_the_stored_table_without_a_shuffle(spark, folder):
    from vidpulse.sources import store

    stored = store.written(spark.range(200_000).selectExpr(
        "CAST(id AS string) user_id", "'v' video_id", "current_timestamp() last_watched_timestamp", "0.5D mean_percentage_watched",
        "current_timestamp() last_liked_timestamp", "true liked", "current_timestamp() last_shared_timestamp", "false shared"), "stored")
    delta = store.written(stored.limit(20), "delta")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        lines = plan(R.merge_relation_source(stored, delta)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Above each scan of the stored table a join with the small delta comes before any exchange.
    for i, line in enumerate(lines):
        if "FileScan" in line and "stored-" in line:
            above = [x for x in reversed(lines[:i]) if "Exchange" in x or "Join" in x]
            assert "BroadcastHashJoin" in above[0], above[:3]


def test_replay_does_not_shuffle_the_log_by_day(spark):
    p = plan(R.relation_batches_by_arrival_day(events(spark)))
    assert p.count("FileScan parquet") == 2
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" in p


def test_orphan_search_does_not_broadcast_the_watched_pairs(spark):
    assert "BroadcastHashJoin" not in plan(R.orphan_engagements(events(spark)))
