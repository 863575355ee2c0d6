"""The keyed action table: upsert, lookups, layout and merges, against SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows
from eventkeep.operators import actions as act
from eventkeep.plans import jobs, sql

ACTION_DDL = (
    "event_timestamp bigint, event_id int, event_type string, device_type string, user_id string, "
    "write_ts timestamp, write_partition int, write_offset bigint"
)


def t(second: int) -> dt.datetime:
    return dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)


@pytest.fixture(scope="module")
def made_up_log(spark):
    """A small made-up action log with the awkward cases of a real one."""
    rows = [
        # a later write with a lower event id replaces the earlier one
        (100, 9, "click", "mobile", "u1", t(1), 0, 10),
        (100, 2, "login", "laptop", "u1", t(5), 0, 11),
        # a retried append: an identical copy
        (100, 2, "login", "laptop", "u1", t(5), 0, 11),
        # same write time, the greater partition wins
        (200, 1, "view", "tablet", "u1", t(7), 1, 3),
        (200, 4, "download", "tablet", "u1", t(7), 2, 1),
        # a very late event lands at its own time
        (-5_000_000, 3, "click", "watch", "u1", t(9), 0, 12),
        # case and white space make different users
        (100, 1, "click", "mobile", "U1", t(2), 3, 1),
        (100, 1, "click", "mobile", " u1", t(2), 3, 2),
    ]
    return spark.createDataFrame(rows, ACTION_DDL)


def test_upsert_keeps_latest_write_per_key(made_up_log):
    got = {(r.user_id, r.event_timestamp): (r.event_id, r.write_partition) for r in act.upsert_actions(made_up_log).collect()}
    assert got == {
        ("u1", 100): (2, 0),
        ("u1", 200): (4, 2),
        ("u1", -5_000_000): (3, 0),
        ("U1", 100): (1, 3),
        (" u1", 100): (1, 3),
    }


def test_user_history_positions(made_up_log):
    table = act.upsert_actions(made_up_log)
    got = [(r.position, r.event_timestamp) for r in act.user_history(table, "u1").orderBy("position").collect()]
    assert got == [(1, 200), (2, 100), (3, -5_000_000)]
    top2 = [(r.position, r.event_timestamp) for r in act.user_history(table, "u1", limit=2).orderBy("position").collect()]
    assert top2 == [(1, 200), (2, 100)]
    assert act.user_history(table, "nobody").count() == 0


def test_superseded_writes_name_their_winner(made_up_log):
    got = {(r.write_partition, r.write_offset): (r.winner_write_partition, r.winner_write_offset)
           for r in act.superseded_writes(made_up_log).collect()}
    assert got == {(0, 10): (0, 11), (1, 3): (2, 1)}


def test_positions_span_days_of_one_user(spark):
    # made-up: one user with rows over several days, so ranks cross day slices
    rows = [(s, 1, "click", "mobile", "busy") for s in range(0, 5 * 86_400, 3_600)]
    df = spark.createDataFrame(rows, "event_timestamp bigint, event_id int, event_type string, device_type string, user_id string")
    got = [r.event_timestamp for r in act.newest_first_positions(df).orderBy("position").collect()]
    assert got == sorted((r[0] for r in rows), reverse=True)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_action_jobs_match_sql(spark, small_dir, odd_dir, which):
    table_dir = small_dir if which == "small" else odd_dir
    cases = [
        (jobs.upsert_actions_job, sql.UPSERTED_ACTIONS),
        (jobs.user_history_job, sql.MOST_ACTIVE_USER_HISTORY),
        (jobs.user_latest_actions_job, sql.MOST_ACTIVE_USER_LATEST_FIVE),
        (jobs.preview_actions_ordered_job, sql.FIRST_TEN_IN_KEY_ORDER),
        (jobs.latest_action_per_user_job, sql.NEWEST_ACTION_PER_USER),
        (jobs.superseded_writes_job, sql.SUPERSEDED_WRITES),
        (jobs.migrate_actions_to_latest_job, sql.UPSERTED_IN_READER_SHAPE),
        (jobs.cluster_by_user_job, sql.USER_POSITIONS),
        (jobs.compact_actions_job, sql.UPSERTED_ACTIONS),
    ]
    for job, statement in cases:
        assert_same_rows(job(spark, table_dir), table_dir, statement)


def test_preview_returns_ten_winning_rows(spark, odd_dir):
    preview = jobs.preview_actions_job(spark, odd_dir)
    winners = jobs.upsert_actions_job(spark, odd_dir).select(*preview.columns)
    assert preview.count() == 10
    assert preview.select("user_id", "event_timestamp").distinct().count() == 10
    assert preview.exceptAll(winners).count() == 0


def test_compacted_layout_keeps_users_together_newest_first(spark, odd_dir, tmp_path):
    log = spark.read.parquet(os.path.join(odd_dir, "action_log.parquet"))
    path = str(tmp_path / "compacted")
    act.compact_actions(log, path, buckets=16)
    buckets_of_user: dict[str, set] = {}
    for f in glob.glob(os.path.join(path, "buckets=16", "user_bucket=*", "*.parquet")):
        bucket = os.path.basename(os.path.dirname(f))
        rows = pq.read_table(f, columns=["user_id", "event_timestamp"]).to_pylist()
        for r in rows:
            buckets_of_user.setdefault(r["user_id"], set()).add(bucket)
        # stored order within a file: user by user, newest first
        keys = [(r["user_id"], -r["event_timestamp"]) for r in rows]
        assert keys == sorted(keys)
    assert buckets_of_user and all(len(b) == 1 for b in buckets_of_user.values())


def test_user_filter_reaches_the_scan(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "action_log.parquet"))
    plan = act.user_history(act.upsert_actions(log), "7")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)]" in plan


def test_append_keeps_every_row(spark, small_dir):
    appended = jobs.append_actions_job(spark, small_dir)
    log_rows = pq.read_metadata(os.path.join(small_dir, "action_log.parquet")).num_rows
    batch = jobs.backfill_batch(
        spark.read.parquet(os.path.join(small_dir, "messages.parquet")),
        spark.read.parquet(os.path.join(small_dir, "schemas.parquet")),
    )
    assert appended.count() == log_rows + batch.count()
    assert batch.where(F.col("user_id") == "").count() == 0
