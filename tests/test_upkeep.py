"""Sessions, erasure, ordered stores, replayed quarantines, hourly activity and the account of an ingest."""

from __future__ import annotations

import collections
import datetime
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

import avro_model
from row_checks import assert_same_rows, plain_rows
from test_codec import catalogue_layouts
from test_ingest import MAIN, expected_table, schemas_of
from eventkeep.functions.schema import EVENT_COLUMNS, EVENT_FIELDS
from eventkeep.operators.erasure import without_user
from eventkeep.operators.sessions import user_sessions
from eventkeep.plans import jobs, sql
from eventkeep.sources.tables import ENVELOPE_COLUMNS
from eventkeep.streaming import ingest as ing
from eventkeep.streaming.activity import HourlyActivity, read_hourly_activity
from eventkeep.streaming.reconcile import reconcile


def main_topic(spark, table_dir: str):
    messages = spark.read.parquet(os.path.join(table_dir, "messages.parquet"))
    return messages.where(F.col("topic") == MAIN).select(*ENVELOPE_COLUMNS)


def new_ingest(schemas, folder, **options) -> ing.Ingest:
    return ing.Ingest(schemas, *[str(folder / x) for x in ("table", "quarantine", "checkpoint")], **options)


def out_of_order(messages) -> list:
    """The topic in three parts of which the latest comes first, then the middle one again."""
    cuts = messages.select(F.percentile(F.unix_micros("timestamp"), F.array(F.lit(0.3), F.lit(0.7)))).first()[0]
    early, late = [F.timestamp_micros(F.lit(int(c))) for c in cuts]
    time = F.col("timestamp")
    parts = [messages.where(time >= late), messages.where((time >= early) & (time < late)), messages.where(time < early)]
    return [*parts, parts[1]]


# ---------------------------------------------------------------------------
# sessions


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sessions_match_sql(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(jobs.user_sessions_job(spark, folder), folder, sql.USER_SESSIONS)


def test_sessions_cross_midnight(spark):
    day = 86_400
    # made-up times: a visit over three days without a pause, one of exactly the idle time, single actions
    times = [*range(day - 3000, 2 * day + 3000, 1800), 5 * day - 900, 5 * day + 900, 5 * day + 2701, -1, 1800]
    table = spark.createDataFrame([("u", t) for t in times] + [("U", 0)], "user_id string, event_timestamp bigint")
    want: list[list[int]] = []
    for t in sorted(times):
        if want and t - want[-1][1] <= 1800:
            want[-1][1:] = [t, want[-1][2] + 1]
        else:
            want.append([t, t, 1])
    got = sorted(plain_rows(user_sessions(table)))
    assert got == sorted([("U", 0, 0, 1), *[("u", *w) for w in want]])


def test_sessions_use_all_shuffle_partitions(spark):
    table = spark.range(2000).selectExpr("concat('u', id % 100) AS user_id", "id * 3600 AS event_timestamp")
    places = user_sessions(table).select(F.spark_partition_id()).distinct().count()
    assert places > int(spark.conf.get("spark.sql.shuffle.partitions")) / 2


# ---------------------------------------------------------------------------
# erasure


def test_erasure_removes_one_user_only(spark, small_dir):
    messages = pq.read_table(os.path.join(small_dir, "messages.parquet")).to_pylist()
    layouts = catalogue_layouts(small_dir)
    log = spark.read.parquet(os.path.join(small_dir, "action_log.parquet"))
    user = jobs.act.most_active_user(log)
    stored = spark.read.parquet(os.path.join(small_dir, "messages.parquet"))
    # made up for the test: an undecodable value that still names the user
    broken = stored.limit(1).withColumn("value", F.lit(b"\x07" + user.encode() + b"\x00"))
    got = without_user(stored.unionByName(broken), schemas_of(spark, small_dir), user)

    def theirs(m: dict) -> bool:
        fields, reason = avro_model.decode(m["value"], layouts)
        return m["key"] == user.encode() or (user.encode() in (m["value"] or b"") if reason else fields["user_id"] == user)

    kept = collections.Counter((m["partition"], m["offset"], m["topic"], m["value"]) for m in messages if not theirs(m))
    assert 0 < kept.total() < len(messages)
    assert collections.Counter((r.partition, r.offset, r.topic, r.value and bytes(r.value)) for r in got.collect()) == kept
    assert without_user(got, schemas_of(spark, small_dir), user).count() == kept.total()
    with pytest.raises(ValueError):
        without_user(stored, schemas_of(spark, small_dir), "")


# ---------------------------------------------------------------------------
# stores


def last_write_store():
    """A store made for the test: a JSON file of rows by key, in which whatever is written last stays."""

    class Part(WriterCommitMessage):
        def __init__(self, rows):
            self.rows = rows

    class Writer(DataSourceWriter):
        def __init__(self, path):
            self.path = path

        def write(self, iterator):
            return Part([row.asDict() for row in iterator])

        def commit(self, messages):
            rows = json.load(open(self.path)) if os.path.exists(self.path) else {}
            for row in (row for part in messages if part for row in part.rows):
                rows[json.dumps([row["user_id"], row["event_timestamp"]])] = row
            json.dump(rows, open(self.path, "w"))

    class Reader(DataSourceReader):
        def __init__(self, path):
            self.path = path

        def read(self, partition):
            for row in json.load(open(self.path)).values():
                yield tuple(row[c] for c in ("event_timestamp", "event_id", "event_type", "device_type", "user_id"))

    class LastWriteStore(DataSource):
        @classmethod
        def name(cls):
            return "last_write_store"

        def schema(self):
            return "event_timestamp bigint, event_id int, event_type string, device_type string, user_id string"

        def writer(self, schema, overwrite):
            return Writer(self.options["path"])

        def reader(self, schema):
            return Reader(self.options["path"])

    return LastWriteStore


def expected_in_store(table_dir: str) -> tuple[set, set]:
    """Rows of the five-column table and the positions of what it can't hold, by the plain model."""
    layouts, table, rejects = catalogue_layouts(table_dir), {}, set()
    for m in pq.read_table(os.path.join(table_dir, "messages.parquet")).to_pylist():
        if m["topic"] != MAIN:
            continue
        fields, reason = avro_model.decode(m["value"], layouts)
        if reason or not fields["user_id"] or not -(2**31) <= fields["event_id"] < 2**31:
            rejects.add((m["partition"], m["offset"]))
            continue
        order = (m["timestamp"], m["partition"], m["offset"])
        key = (fields["user_id"], fields["event_timestamp"])
        if key not in table or order > table[key][0]:
            table[key] = (order, tuple(fields[c] for c in EVENT_COLUMNS))
    return {row for _, row in table.values()}, rejects


@pytest.mark.parametrize("fmt", ["parquet", "orc", "last_write_store"])
def test_latest_write_wins_in_every_store(spark, small_dir, tmp_path, fmt):
    options = {}
    if fmt == "last_write_store":
        spark.dataSource.register(last_write_store())
        options = {"path": str(tmp_path / "rows.json")}
    handler = new_ingest(schemas_of(spark, small_dir), tmp_path, sink_format=fmt, sink_options=options, columns=EVENT_FIELDS)
    for i, part in enumerate(out_of_order(main_topic(spark, small_dir))):
        handler.write(handler.decode(part), f"part-{i}")
    if options:
        stored = spark.read.format(fmt).options(**options).load()
    else:
        stored = ing.read_keyed_table(spark, handler.table, EVENT_FIELDS, fmt=fmt)
    rows, rejects = expected_in_store(small_dir)
    got = [tuple(r) for r in stored.select(*EVENT_COLUMNS).collect()]
    assert len(got) == len(rows) and set(got) == rows
    held = ing.read_quarantine(spark, handler.quarantine).select("partition", "offset").collect()
    assert sorted(map(tuple, held)) == sorted(rejects)


def test_replay_in_another_time_zone_adds_no_reject(spark, small_dir, tmp_path):
    handler = new_ingest(schemas_of(spark, small_dir), tmp_path)
    messages = main_topic(spark, small_dir)
    try:
        for i, zone in enumerate(("UTC", "Pacific/Auckland", "America/Los_Angeles")):
            spark.conf.set("spark.sql.session.timeZone", zone)
            handler.write_rejects(handler.decode(messages), f"part-{i}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ing.read_quarantine(spark, handler.quarantine).count() == len(expected_table(small_dir)[1])


# ---------------------------------------------------------------------------
# quarantine


def test_replayed_quarantine_equals_one_ingest(spark, small_dir):
    table, quarantine, schemas = jobs.rolled_out(spark, small_dir)
    want, rejects = expected_table(small_dir)

    def state():
        rows = ing.read_action_table(spark, table, schemas).collect()
        held = ing.read_quarantine(spark, quarantine).collect()
        written = spark.read.parquet(table).count() + spark.read.parquet(quarantine).count()
        return sorted(map(tuple, rows)), sorted((r.partition, r.offset, r.reject_reason) for r in held), written

    rows, held, written = state()
    columns = [f.name for f in ing.reader_fields(schemas, MAIN)]
    assert rows == sorted(tuple(fields[c] for c in columns) for fields in want.values())
    assert held == sorted((*position, reason) for position, reason in rejects.items())
    ing.replay_quarantine(spark, ing.Ingest(schemas, table, quarantine, ""))
    assert state() == (rows, held, written)


# ---------------------------------------------------------------------------
# activity


def test_activity_equals_a_recount_after_every_batch(spark, small_dir, tmp_path):
    schemas = schemas_of(spark, small_dir)
    handler = HourlyActivity(new_ingest(schemas, tmp_path), str(tmp_path / "activity"))
    parts = out_of_order(main_topic(spark, small_dir))
    # the second batch is repeated under its own name, as after a stop
    for name, part in zip(["a", "b", "b", "c", "d"], [parts[0], parts[1], *parts[1:]]):
        handler.write(handler.ingest.decode(part), name)
        users = collections.defaultdict(list)
        for r in ing.read_action_table(spark, handler.ingest.table, schemas).collect():
            users[r.event_timestamp // 3600, r.event_type, r.device_type].append(r.user_id)
        got = read_hourly_activity(spark, handler.activity).collect()
        assert sorted(map(tuple, got)) == sorted((*k, len(v), len(set(v))) for k, v in users.items())


# ---------------------------------------------------------------------------
# account


def test_every_message_is_accounted_for(spark, small_dir, tmp_path):
    schemas, messages = schemas_of(spark, small_dir), main_topic(spark, small_dir)
    handler = new_ingest(schemas, tmp_path)
    handler.write(handler.decode(messages), "all")
    counts = reconcile(messages, schemas, handler.table, handler.quarantine).collect()
    table, rejects = expected_table(small_dir)
    sent = {(m["partition"], m["offset"]): m["timestamp"] for m in pq.read_table(os.path.join(small_dir, "messages.parquet")).to_pylist() if m["topic"] == MAIN}
    days = collections.Counter((p, t.astimezone(datetime.timezone.utc).date()) for (p, _), t in sent.items())
    assert {(r.partition, r.day): r.messages for r in counts} == days
    assert all(r.stored + r.superseded + r.rejected == r.messages and r.missing == 0 for r in counts)
    assert (sum(r.stored for r in counts), sum(r.rejected for r in counts)) == (len(table), len(rejects))

    # without one user's rows, exactly their messages are missing
    stored = spark.read.parquet(handler.table)
    user = stored.first().user_id
    stored.where(F.col("user_id") != user).write.partitionBy("batch", "buckets", "user_bucket").parquet(str(tmp_path / "less"))
    lost = reconcile(messages, schemas, str(tmp_path / "less"), handler.quarantine).collect()
    of_user = stored.where(F.col("user_id") == user).select("write_partition", "write_offset").distinct().count()
    assert sum(r.missing for r in lost) == of_user > 0
