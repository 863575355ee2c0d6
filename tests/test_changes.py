"""Landed loads, folding, daily changes, histories of many users, holes in a topic and the way through a broker."""

from __future__ import annotations

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, plain_rows
from test_ingest import MAIN, expected_table, schemas_of
from test_upkeep import main_topic, new_ingest, out_of_order
from eventkeep.operators import actions as act
from eventkeep.plans import jobs, sql
from eventkeep.sources.topic import missing_offsets
from eventkeep.streaming import ingest as ing
from eventkeep.streaming.folding import FoldingIngest, current_parts, rows_as_stored
from eventkeep.streaming.landed import LINES_DDL, LandedLoad, read_rejected_lines, with_landed
from eventkeep.streaming.sink import run_to_end


@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_sql(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    cases = [
        (jobs.affected_user_histories_job, sql.AFFECTED_USER_HISTORIES),
        (jobs.missing_offsets_job, sql.MISSING_OFFSETS),
        (jobs.daily_changes_job, sql.DAILY_CHANGES),
        (jobs.load_landed_events_job, sql.WITH_LANDED_LINES),
    ]
    for job, statement in cases:
        assert_same_rows(job(spark, folder), folder, statement)


def test_holes_are_whole_across_slices(spark):
    draw = random.Random(3)
    present = {p: sorted(draw.sample(range(-20, 300), 60)) for p in range(3)} | {3: [7]}
    rows = [(MAIN, p, o) for p, offsets in present.items() for o in offsets]
    messages = spark.createDataFrame(rows + rows[:9], "topic string, partition int, offset bigint")
    found = missing_offsets(messages.withColumn("timestamp", F.timestamp_seconds("offset")), slice_offsets=16)
    want = {(p, a + 1, b - 1, a, b) for p, o in present.items() for a, b in zip(o, o[1:]) if b > a + 1}
    got = found.select("partition", "first_missing", "last_missing", F.unix_seconds("before_ts"), F.unix_seconds("after_ts")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_changes_rebuild_the_table_of_any_day(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "action_log.parquet"))
    changes = act.daily_changes(log).orderBy("day").collect()
    for day in sorted({c.day for c in changes})[::10]:
        copy = {}
        for c in changes:
            if c.day <= day:
                key = (c.user_id, c.event_timestamp)
                assert (c.previous_event_id, c.previous_event_type, c.previous_device_type) == copy.get(key, (None, None, None))
                copy[key] = (c.event_id, c.event_type, c.device_type)
        table = act.upsert_actions(log.where(act.utc_day(F.col("write_ts")) <= F.lit(day))).collect()
        assert copy == {(r.user_id, r.event_timestamp): (r.event_id, r.event_type, r.device_type) for r in table}


def test_histories_read_only_the_buckets_of_their_users(spark, small_dir, tmp_path):
    log = spark.read.parquet(os.path.join(small_dir, "action_log.parquet"))
    act.compact_actions(log, str(tmp_path / "table"))
    users = [r.user_id for r in log.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(3).collect()]
    wanted = spark.createDataFrame([(u,) for u in [*users, users[0], None, "", "nobody"]], "user_id string")
    wanted.write.parquet(str(tmp_path / "users"))
    found = act.histories_of(spark.read.parquet(str(tmp_path / "table")), spark.read.parquet(str(tmp_path / "users")))
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
    got = collections.Counter(plain_rows(found.select(*act.LOOKUP_COLUMNS)))
    single = [row for u in users for row in plain_rows(act.user_history(act.upsert_actions(log), u))]
    assert got == collections.Counter(single)


def test_a_busy_users_history_is_spread_over_tasks(spark):
    log = spark.range(2000).selectExpr(
        "id * 3600 AS event_timestamp", "cast(id AS int) AS event_id", "'view' AS event_type", "'web' AS device_type",
        "if(id < 0, 'other', 'busy') AS user_id", "timestamp_seconds(id) AS write_ts", "0 AS write_partition", "id AS write_offset",
    )
    users = spark.createDataFrame([("busy",)], "user_id string")
    kept = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in kept}
    try:
        for k, v in kept.items():
            spark.conf.set(k, v)
        found = act.upsert_actions(log.join(users, "user_id", "left_semi"))
        assert found.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_landed_lines_load_once(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_events.parquet"))
    raw.repartition(3).write.parquet(str(tmp_path / "raw"))
    log = spark.read.parquet(os.path.join(odd_dir, "action_log.parquet"))
    # the second checkpoint loads all files again
    for checkpoint, files in (("first", "1"), ("second", "9")):
        load = LandedLoad(*[str(tmp_path / x) for x in ("lines", "quarantine", checkpoint)])
        run_to_end(spark.readStream.schema(LINES_DDL).option("maxFilesPerTrigger", files).parquet(str(tmp_path / "raw")), load, load.checkpoint)
        assert_same_rows(with_landed(log, spark, load.landed), odd_dir, sql.WITH_LANDED_LINES)
        rejected = f"SELECT source_file, line_no, reject_reason FROM ({sql.LANDED_RECORDS_FLAGGED}) WHERE NOT valid"
        assert_same_rows(read_rejected_lines(spark, load.quarantine), odd_dir, rejected)


def test_folding_changes_nothing_for_readers(spark, small_dir, tmp_path, monkeypatch):
    ingest = new_ingest(schemas_of(spark, small_dir), tmp_path)
    handler = FoldingIngest(ingest, every=2)
    rows = lambda: collections.Counter(plain_rows(ing.read_action_table(spark, ingest.table, schemas_of(spark, small_dir))))
    for number, part in enumerate(out_of_order(main_topic(spark, small_dir))):
        ingest.write_valid(ingest.decode(part), f"part-{number}")
    before, parts = rows(), current_parts(spark, ingest.table)
    began = ing.read_action_table(spark, ingest.table, schemas_of(spark, small_dir))
    assert len(parts) == 4

    # a folding that breaks off when its rows are written, but not its line in the log
    with monkeypatch.context() as broken:
        broken.setattr("eventkeep.streaming.folding.fold_log", lambda table: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            handler.fold(spark, parts[:2])
    assert current_parts(spark, ingest.table) == parts and rows() == before

    handler.fold(spark, parts[2:])
    assert len(current_parts(spark, ingest.table)) == 3 and rows() == before
    handler.fold_all(spark)
    folded = current_parts(spark, ingest.table)
    handler.fold_all(spark)
    assert len(folded) == 1 and current_parts(spark, ingest.table) == folded
    stored = plain_rows(rows_as_stored(spark, ingest.table, ingest.columns).drop(*act.WRITE_COLUMNS))
    assert collections.Counter(stored) == rows() == before == collections.Counter(plain_rows(began))
    assert len(stored) == len(expected_table(small_dir)[0])


def test_topic_comes_back_from_its_start(spark, odd_dir):
    sent = main_topic(spark, odd_dir).dropDuplicates(["partition", "offset"])
    back = jobs.through_broker_job(spark, odd_dir, topic="copy")
    assert collections.Counter(plain_rows(back.select("value"))) == collections.Counter(plain_rows(sent.select("value")))
    assert back.where("key IS NOT NULL OR topic != 'copy'").isEmpty()
    spans = back.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.count_distinct("offset").alias("n"))
    assert spans.where("first != 0 OR last != n - 1").isEmpty()
