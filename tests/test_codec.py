"""The Avro message codec against golden bytes, a plain-Python model and damaged values."""

from __future__ import annotations

import collections
import json
import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import avro_model
from row_checks import assert_same_rows
from eventkeep.functions.schema import EVENT_FIELDS
from eventkeep.operators import codec
from eventkeep.plans import sql
from eventkeep.sources.tables import ENVELOPE_DDL

EVENT_LAYOUT = [(f.name, f.kind) for f in EVENT_FIELDS]
RECORD_DDL = "event_timestamp bigint, event_id int, event_type string, device_type string, user_id string"


def catalogue_layouts(table_dir: str) -> dict[int, list[tuple[str, str]]]:
    rows = pq.read_table(os.path.join(table_dir, "schemas.parquet")).to_pylist()
    return {
        r["schema_id"]: [(f["name"], f["type"]) for f in json.loads(r["schema_json"])["fields"]] for r in rows
    }


def envelope(value: bytes | None, offset: int) -> tuple:
    return (None, value, "events-topic", 0, offset, None, 0)


def test_encode_matches_golden_bytes(spark):
    records = spark.createDataFrame([(1704067207, 0, "click", "mobile", "u1")], RECORD_DDL)
    row = codec.encode_events(records).select(F.lower(F.hex("value"))).first()
    assert row[0] == "00000000018e8290d90c000a636c69636b0c6d6f62696c65047531"


def test_encode_matches_model_on_extremes(spark):
    rng = random.Random(7)
    # made-up records for the test, with extreme numbers and multi-byte text
    rows = [
        (-(2**63), -(2**31), "", "é", "ü" * 70),
        (2**63 - 1, 2**31 - 1, "x" * 300, "tablet", "7"),
        (0, 0, "click", "laptop", "日本"),
        (None, 1, "click", "laptop", "u"),
    ]
    rows += [
        (rng.randint(-(2**63), 2**63 - 1), rng.randint(-(2**31), 2**31 - 1), "login", "mobile", f"user-{i}")
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, RECORD_DDL)
    got = [(r.event_timestamp, r.value) for r in codec.encode_events(df).collect()]
    for (ts, value), row in zip(got, rows):
        record = dict(zip([n for n, _ in EVENT_LAYOUT], row))
        expected = avro_model.encode(EVENT_LAYOUT, record, 1)
        assert (bytes(value) if value is not None else None) == expected, row


def test_decode_inverts_encode(spark, small_dir):
    records = spark.read.parquet(os.path.join(small_dir, "event_records.parquet"))
    encoded = codec.encode_events(records).where(F.col("value").isNotNull())
    messages = encoded.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit("events-topic").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *[F.col(c).alias(f"sent_{c}") for c in records.columns],
    )
    schemas = spark.read.parquet(os.path.join(small_dir, "schemas.parquet"))
    decoded = codec.decode_events(messages.select(*ENVELOPE_DDL_COLUMNS), schemas)
    joined = decoded.join(messages, ["topic", "partition", "offset"])
    assert joined.where(F.col("reject_reason").isNotNull()).count() == 0
    for c in records.columns:
        assert joined.where(~F.col(c).eqNullSafe(F.col(f"sent_{c}"))).count() == 0, c
    assert joined.count() == encoded.count()


ENVELOPE_DDL_COLUMNS = [part.split()[0] for part in ENVELOPE_DDL.split(", ")]


def _damaged_values() -> list[tuple[bytes | None, str | None]]:
    good = avro_model.encode(
        EVENT_LAYOUT,
        dict(event_timestamp=1740787200, event_id=5, event_type="click", device_type="mobile", user_id="u1"),
        1,
    )
    header = good[:5]
    body_ts = avro_model.varint(avro_model.zigzag(1740787200))
    # made-up damaged payloads, one per way a value can be broken
    return [
        (None, "null_payload"),
        (b"", "short_header"),
        (b"\x00\x00\x01", "short_header"),
        (b"\x01" + good[1:], "bad_magic"),
        (b"\x00\x00\x00\x00\x63" + good[5:], "unknown_schema"),
        (good[:-1], "bad_body"),
        (good + b"\x00", "bad_body"),
        (header + body_ts + b"\x0a" + b"\x03" + b"click", "bad_body"),
        (header + b"\xff" * 10 + b"\x01", "bad_body"),
        (header + body_ts + avro_model.varint(avro_model.zigzag(2**31)), "bad_body"),
        (header + body_ts + b"\x0a" + b"\x04\xc3\x28" + b"\x0cmobile\x04u1", "bad_body"),
        (header + body_ts + b"\x0a" + b"\x0aclick\x0cmobile\x04u1", None),
        (good, None),
    ]


def test_decode_reasons_for_damaged_values(spark, small_dir):
    cases = _damaged_values()
    rows = [envelope(v, i) for i, (v, _) in enumerate(cases)]
    messages = spark.createDataFrame(rows, ENVELOPE_DDL)
    schemas = spark.read.parquet(os.path.join(small_dir, "schemas.parquet"))
    got = {r.offset: r.reject_reason for r in codec.decode_events(messages, schemas).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(cases)}
    layouts = {1: EVENT_LAYOUT}
    assert [avro_model.decode(v, layouts)[1] for v, _ in cases] == [reason for _, reason in cases]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_to_latest_matches_model(spark, small_dir, odd_dir, which):
    table_dir = small_dir if which == "small" else odd_dir
    layouts = catalogue_layouts(table_dir)
    messages = spark.read.parquet(os.path.join(table_dir, "messages.parquet"))
    schemas = spark.read.parquet(os.path.join(table_dir, "schemas.parquet"))
    got = {
        (r.topic, r.partition, r.offset): r.asDict()
        for r in codec.decode_to_latest(messages, schemas).drop("schema_id").collect()
    }
    archived = pq.read_table(os.path.join(table_dir, "messages.parquet")).to_pylist()
    seen = set()
    for m in archived:
        key = (m["topic"], m["partition"], m["offset"])
        if key in seen:
            continue
        seen.add(key)
        fields, reason = avro_model.decode(m["value"], layouts)
        row = got[key]
        assert row["reject_reason"] == reason, (key, m["value"])
        if reason is None:
            expected = dict(fields)
            expected.setdefault("channel", "web")
            for name, value in expected.items():
                assert row[name] == value, (key, name)
    assert len(got) == len(seen)


def test_header_lookups_match_sql(spark, odd_dir):
    messages = spark.read.parquet(os.path.join(odd_dir, "messages.parquet"))
    schemas = spark.read.parquet(os.path.join(odd_dir, "schemas.parquet"))
    assert_same_rows(codec.attach_writer_schema(messages, schemas), odd_dir, sql.WRITER_SCHEMA_PER_MESSAGE)
    assert_same_rows(codec.messages_by_writer_schema(messages, schemas), odd_dir, sql.MESSAGES_PER_WRITER_ID)
    assert_same_rows(codec.latest_reader_schema(schemas), odd_dir, sql.LATEST_SCHEMA_PER_SUBJECT)
    assert_same_rows(codec.payload_as_binary(messages), odd_dir, sql.ALL_MESSAGES)


def test_reject_summary_counts_distinct_messages(spark, odd_dir):
    messages = spark.read.parquet(os.path.join(odd_dir, "messages.parquet"))
    schemas = spark.read.parquet(os.path.join(odd_dir, "schemas.parquet"))
    summary = {r.reject_reason: r.messages for r in codec.decode_reject_summary(messages, schemas).collect()}
    layouts = catalogue_layouts(odd_dir)
    archived = pq.read_table(os.path.join(odd_dir, "messages.parquet")).to_pylist()
    reasons = {(m["topic"], m["partition"], m["offset"]): avro_model.decode(m["value"], layouts)[1] for m in archived}
    want = collections.Counter(r for r in reasons.values() if r)
    assert want and summary == want


def with_schemas(schemas, *added: tuple[int, str]):
    rows = [("other-topic", i, schema_id, text) for i, (schema_id, text) in enumerate(added)]
    return schemas.unionByName(schemas.sparkSession.createDataFrame(rows, schemas.schema))


def test_foreign_schemas_leave_decoding_as_it_is(spark, small_dir):
    messages = spark.read.parquet(os.path.join(small_dir, "messages.parquet"))
    schemas = spark.read.parquet(os.path.join(small_dir, "schemas.parquet"))
    record = '{"type": "record", "name": "r", "fields": [{"name": "event_id", "type": %s}]}'
    # made up for the test: schemas of other topics that this codec can't read
    foreign = [(1000, record % '"double"'), (1001, record % '["null", "string"]'), (1002, '"string"')]
    alone = codec.decode_to_latest(messages, schemas)
    beside = codec.decode_to_latest(messages, with_schemas(schemas, *foreign))
    assert alone.exceptAll(beside).isEmpty() and beside.exceptAll(alone).isEmpty()


def test_many_schema_ids_plan_quickly(spark, small_dir):
    messages = spark.read.parquet(os.path.join(small_dir, "messages.parquet"))
    schemas = spark.read.parquet(os.path.join(small_dir, "schemas.parquet"))
    event = schemas.where("schema_id = 1").first().schema_json
    many = with_schemas(schemas, *[(2000 + i, event) for i in range(300)])

    def seconds(catalogue) -> float:
        begun = time.monotonic()
        codec.decode_to_latest(messages, catalogue)._jdf.queryExecution().executedPlan()
        return time.monotonic() - begun

    catalogues = [spark.createDataFrame(s.collect(), schemas.schema) for s in (schemas, many)]
    few, more = [min(seconds(c) for _ in range(4)) for c in catalogues]
    assert more < few + 1


def test_decoding_is_compiled_in_methods_that_the_jvm_compiles(spark, small_dir):
    messages, schemas = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("messages", "schemas"))
    plan = codec.decode_to_latest(messages, schemas, dedupe=False)._jdf.queryExecution().executedPlan()
    debug = getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package$")
    parts = getattr(debug, "MODULE$").codegenStringSeq(plan)
    sizes = [parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())]
    # HotSpot leaves methods beyond 8000 bytes of code to its interpreter
    assert sizes and max(sizes) <= 8000
