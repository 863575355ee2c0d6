"""Record validation, the generic events adapter and topic publishing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from row_checks import assert_same_rows
from eventkeep.operators import validate
from eventkeep.plans import jobs, sql
from eventkeep.sources import topic as topics
from eventkeep.sources.events_table import events_as_actions
from eventkeep.sources.tables import ENVELOPE_DDL

RAW_DDL = (
    "event_timestamp string, event_id string, event_type string, device_type string, user_id string, "
    "source_file string, line_no bigint"
)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_validation_matches_sql(spark, small_dir, odd_dir, which):
    table_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(jobs.conform_events_job(spark, table_dir), table_dir, sql.LANDED_RECORDS_FLAGGED)
    assert_same_rows(jobs.conform_events_strict_job(spark, table_dir), table_dir, sql.LANDED_RECORDS_FLAGGED_STRICT)
    assert_same_rows(jobs.conform_typed_events_job(spark, table_dir), table_dir, sql.TYPED_RECORDS_FLAGGED)


def test_number_text_parsing(spark):
    # made-up landed lines, one per kind of number text
    cases = [
        (" 1741000000\t", "7", True),
        ("+1741000000", "+7", True),
        ("-5", "007", True),
        ("1741000000.0", "1", False),
        ("2025-03-01T00:00:00", "1", False),
        ("9223372036854775808", "1", False),
        ("", "1", False),
        ("abc", "1", False),
        ("1", "2147483648", False),
        ("1", "-2147483649", False),
        ("1", "1e3", False),
        ("1", "１２", False),
        ("1", " ", False),
        (None, "1", False),
    ]
    rows = [(ts, eid, "click", "mobile", "u", "f", i) for i, (ts, eid, _) in enumerate(cases)]
    rows.append(("1", "1", "click", "mobile", "", "f", 99))
    rows.append(("1", "1", "click", "mobile", " ", "f", 100))
    flagged = {r.line_no: r for r in validate.conform_events(spark.createDataFrame(rows, RAW_DDL)).collect()}
    for i, (_, _, ok) in enumerate(cases):
        assert flagged[i].valid is ok, cases[i]
        assert (flagged[i].reject_reason is None) is ok
    assert flagged[99].valid is False and flagged[100].valid is True
    assert flagged[1].event_timestamp == 1741000000 and flagged[2].event_id == 7


def test_shared_events_history_matches_sql(spark, small_dir, odd_dir):
    for table_dir in (small_dir, odd_dir):
        assert_same_rows(jobs.history_from_shared_events_job(spark, table_dir), table_dir, sql.SHARED_EVENTS_USER_7)


def test_shared_events_adapter_edges(spark):
    ddl = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, props string"
    # made-up generic events: fractions before the epoch, missing or negative k, a huge id
    rows = [
        (1, dt.datetime(1969, 12, 31, 23, 59, 59, 500000), 7, "click", '{"k": 4}'),
        (2, dt.datetime(2024, 1, 1, 0, 0, 1, 999999), 7, "view", '{"k": 2}'),
        (3, dt.datetime(2024, 1, 1), 7, "view", '{"j": 2}'),
        (4, dt.datetime(2024, 1, 1), 7, "view", '{"k": -1}'),
        (2**40, dt.datetime(2024, 1, 1), 7, "view", '{"k": 1}'),
    ]
    got = {r.event_id: r for r in events_as_actions(spark.createDataFrame(rows, ddl)).where("valid").collect()}
    assert set(got) == {1, 2}
    assert got[1].event_timestamp == -1 and got[1].device_type == "tablet"
    assert got[2].event_timestamp == 1704067201 and got[2].device_type == "laptop"


def _tails(table_dir: str, topic: str) -> dict[int, int]:
    tails: dict[int, int] = {}
    for m in pq.read_table(os.path.join(table_dir, "messages.parquet"), columns=["topic", "partition", "offset"]).to_pylist():
        if m["topic"] == topic:
            tails[m["partition"]] = max(tails.get(m["partition"], -1), m["offset"])
    return tails


def _assert_offsets_continue(rows, tails: dict[int, int]) -> None:
    by_partition: dict[int, list[int]] = {}
    for r in rows:
        by_partition.setdefault(r.partition, []).append(r.offset)
    for partition, offsets in by_partition.items():
        assert 0 <= partition < 8
        start = tails.get(partition, -1) + 1
        assert sorted(offsets) == list(range(start, start + len(offsets)))


def test_publish_messages_continues_offsets(spark, odd_dir):
    messages = spark.read.parquet(os.path.join(odd_dir, "messages.parquet"))
    first = jobs.publish_messages_job(spark, odd_dir).collect()
    backfill = messages.where("topic = 'events-backfill'").select("partition", "offset").distinct().count()
    assert len(first) == backfill
    assert all(r.key is None and r.topic == "events-topic" and r.timestampType == 0 for r in first)
    tails = _tails(odd_dir, "events-topic")
    _assert_offsets_continue(first, tails)
    # publishing the same payloads again appends them again, offsets continuing
    after_first = messages.unionByName(spark.createDataFrame(first, ENVELOPE_DDL))
    second = topics.copy_topic(after_first, "events-backfill", "events-topic").collect()
    new_tails = dict(tails)
    for r in first:
        new_tails[r.partition] = max(new_tails.get(r.partition, -1), r.offset)
    _assert_offsets_continue(second, new_tails)
    assert sorted(bytes(r.value) if r.value else b"" for r in second) == sorted(
        bytes(r.value) if r.value else b"" for r in first
    )


def test_publish_events_sends_every_valid_record(spark, odd_dir):
    published = jobs.publish_events_job(spark, odd_dir)
    records = spark.read.parquet(os.path.join(odd_dir, "event_records.parquet"))
    valid = validate.conform_typed_events(records).where("valid")
    assert published.count() == valid.count()
    _assert_offsets_continue(published.collect(), _tails(odd_dir, "events-topic"))
    summary = topics.delivery_summary(published).collect()
    assert sum(r.messages for r in summary) == valid.count()


def test_delivery_summary_matches_sql(spark, odd_dir):
    messages = spark.read.parquet(os.path.join(odd_dir, "messages.parquet"))
    assert_same_rows(topics.delivery_summary(messages), odd_dir, sql.TOPIC_PARTITION_OFFSETS)


def test_topic_name_is_checked(spark, small_dir):
    for bad in ("", "  ", None):
        with pytest.raises(ValueError):
            topics.scan_topic(spark, small_dir, bad)


def test_publishing_twice_continues_the_stored_topic(spark, odd_dir, tmp_path):
    records = spark.read.parquet(os.path.join(odd_dir, "event_records.parquet"))
    topic_dir = str(tmp_path / "topic")
    settings = {"spark.sql.exchange.reuse": "false", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        first = topics.published(jobs.publish_events(records, spark.createDataFrame([], ENVELOPE_DDL)), topic_dir)
        n = first.count()
        stored = spark.createDataFrame(first.collect(), ENVELOPE_DDL)
        second = topics.published(jobs.publish_events(records, stored), topic_dir).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(second) == n > 0
    _assert_offsets_continue(spark.read.parquet(topic_dir).collect(), {})
