"""Streaming ingestion against the plain-Python model of the topic, and its side outputs."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

import avro_model
from test_codec import catalogue_layouts
from eventkeep.plans import jobs
from eventkeep.sources.tables import ENVELOPE_DDL
from eventkeep.sources.topic import scan_topic
from eventkeep.streaming import ingest as ing
from eventkeep.streaming.sink import microbatch_sink, read_batches

MAIN = "events-topic"


def expected_table(table_dir: str) -> tuple[dict, dict]:
    """(keyed table, rejects) that ingesting the main topic must produce, by the model."""
    layouts = catalogue_layouts(table_dir)
    messages = pq.read_table(os.path.join(table_dir, "messages.parquet")).to_pylist()
    table: dict = {}
    rejects: dict = {}
    for m in messages:
        if m["topic"] != MAIN:
            continue
        fields, reason = avro_model.decode(m["value"], layouts)
        if reason is None and fields["user_id"] == "":
            reason = "empty_user_id"
        if reason is not None:
            rejects[(m["partition"], m["offset"])] = reason
            continue
        fields.setdefault("channel", "web")
        order = (m["timestamp"], m["partition"], m["offset"])
        key = (fields["user_id"], fields["event_timestamp"])
        if key not in table or order > table[key][0]:
            table[key] = (order, fields)
    return {k: v[1] for k, v in table.items()}, rejects


def schemas_of(spark, table_dir: str):
    return spark.read.parquet(os.path.join(table_dir, "schemas.parquet"))


@pytest.fixture(scope="module")
def ingested(spark, small_dir):
    out = jobs.work_dir(spark, "ingest-test")
    source, options = jobs.archive_stream(spark, small_dir)
    table, quarantine = jobs.run_ingest(
        spark, source, spark.read.parquet(os.path.join(small_dir, "schemas.parquet")), out, options
    )
    return table, quarantine


def test_ingest_matches_model(spark, small_dir, ingested):
    table, _ = ingested
    want, _ = expected_table(small_dir)
    rows = ing.read_action_table(spark, table, schemas_of(spark, small_dir)).collect()
    got = {(r.user_id, r.event_timestamp): r.asDict() for r in rows}
    assert len(rows) == len(got) == len(want)
    for key, fields in want.items():
        for name, value in fields.items():
            assert got[key][name] == value, (key, name)


def test_quarantine_matches_model(spark, small_dir, ingested):
    _, quarantine = ingested
    _, want = expected_table(small_dir)
    rows = ing.read_quarantine(spark, quarantine).collect()
    got = {(r.partition, r.offset): r.reject_reason for r in rows}
    assert len(rows) == len(got) == len(want)
    assert got == want


def test_replay_with_fresh_checkpoint_changes_nothing(spark, small_dir, ingested):
    table, quarantine = ingested
    schemas = schemas_of(spark, small_dir)
    before = ing.read_action_table(spark, table, schemas).collect()
    rejects_before = ing.read_quarantine(spark, quarantine).count()
    source, options = jobs.archive_stream(spark, small_dir)
    ing.ingest_events(
        spark, source, schemas, table, quarantine, table + "-replay-checkpoint", options=options
    )
    assert sorted(map(tuple, ing.read_action_table(spark, table, schemas).collect())) == sorted(map(tuple, before))
    assert ing.read_quarantine(spark, quarantine).count() == rejects_before


def test_end_to_end_publishes_and_ingests_every_valid_record(spark, small_dir):
    got = jobs.end_to_end_events_job(spark, small_dir).collect()
    records = pq.read_table(os.path.join(small_dir, "event_records.parquet")).to_pylist()
    valid = [r for r in records if all(v is not None for v in r.values()) and r["user_id"] != ""]
    candidates: dict = {}
    for r in valid:
        candidates.setdefault((r["user_id"], r["event_timestamp"]), set()).add(
            (r["event_id"], r["event_type"], r["device_type"])
        )
    assert len(got) == len(candidates)
    for r in got:
        assert (r.event_id, r.event_type, r.device_type) in candidates[(r.user_id, r.event_timestamp)]
        assert r.channel == "web"


def test_scan_and_sink_copy_the_topic(spark, small_dir, tmp_path):
    source, options = jobs.archive_stream(spark, small_dir)
    stream = scan_topic(spark, source, MAIN, options=options)
    microbatch_sink(stream, str(tmp_path / "rows"), str(tmp_path / "checkpoint"))
    # a second run over the same checkpoint finds nothing new
    microbatch_sink(
        scan_topic(spark, source, MAIN, options=options),
        str(tmp_path / "rows"), str(tmp_path / "checkpoint"),
    )
    copied = read_batches(spark, str(tmp_path / "rows"), ENVELOPE_DDL)
    archived = spark.read.parquet(os.path.join(small_dir, "messages.parquet")).where(f"topic = '{MAIN}'")
    assert copied.exceptAll(archived).count() == 0 and archived.exceptAll(copied).count() == 0


def test_folder_of_part_files_gives_the_same_table(spark, small_dir, tmp_path, ingested):
    tables = {n: spark.read.parquet(os.path.join(small_dir, f"{n}.parquet")) for n in ("messages", "schemas")}
    for name, rows in tables.items():
        rows.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    parts = jobs.ingest_events_job(spark, str(tmp_path)).collect()
    whole = ing.read_action_table(spark, ingested[0], tables["schemas"]).collect()
    assert sorted(map(tuple, parts)) == sorted(map(tuple, whole))
    scanned = jobs.scan_topic_job(spark, str(tmp_path)).select("partition", "offset")
    wanted = tables["messages"].where(f"topic = '{MAIN}'").select("partition", "offset").distinct()
    assert sorted(map(tuple, scanned.collect())) == sorted(map(tuple, wanted.collect()))


def test_table_has_the_fields_of_the_latest_schema(spark, small_dir, tmp_path, ingested):
    schemas = schemas_of(spark, small_dir)
    rows = [r.asDict() for r in schemas.where(f"subject = '{MAIN}'").orderBy("version").collect()]
    source, options = jobs.archive_stream(spark, small_dir)
    first = spark.createDataFrame(rows[:1], schemas.schema)
    table, _ = jobs.run_ingest(spark, source, first, str(tmp_path / "first"), options)
    assert "channel" not in ing.read_action_table(spark, table, first).columns

    wider = json.loads(rows[-1]["schema_json"])
    wider["fields"].append({"name": "region", "type": "string", "default": "none"})
    last = rows[-1] | {"version": rows[-1]["version"] + 1, "schema_id": 9001, "schema_json": json.dumps(wider)}
    widened = schemas.union(spark.createDataFrame([last], schemas.schema))
    table, _ = jobs.run_ingest(spark, source, widened, str(tmp_path / "wider"), options)
    stored = ing.read_action_table(spark, table, widened)
    assert {r.region for r in stored.select("region").distinct().collect()} == {"none"}
    # rows stored before the field existed read as its default
    older = ing.read_action_table(spark, ingested[0], widened)
    assert sorted(map(tuple, older.collect())) == sorted(map(tuple, stored.collect()))


def test_lookup_reads_one_bucket(spark, small_dir, ingested):
    schemas = schemas_of(spark, small_dir)
    whole = ing.read_action_table(spark, ingested[0], schemas)
    user = whole.first().user_id
    found = ing.read_action_table(spark, ingested[0], schemas, user_id=user)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.where(whole.user_id == user).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "user_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_table_can_be_stored_in_another_format(spark, small_dir, tmp_path, ingested):
    schemas = schemas_of(spark, small_dir)
    source, options = jobs.archive_stream(spark, small_dir)
    paths = [str(tmp_path / x) for x in ("table", "quarantine", "checkpoint")]
    ing.ingest_events(
        spark, source, schemas, *paths, options=options, sink_format="orc", sink_options={"compression": "zlib"}
    )
    stored = ing.read_action_table(spark, paths[0], schemas, fmt="orc").collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, ing.read_action_table(spark, ingested[0], schemas).collect()))


def test_new_checkpoint_at_an_old_path_keeps_earlier_rows(spark, small_dir, tmp_path):
    source, options = jobs.archive_stream(spark, small_dir)
    rows, checkpoint = str(tmp_path / "rows"), tmp_path / "checkpoint"
    microbatch_sink(scan_topic(spark, source, MAIN, options=options), rows, str(checkpoint))
    once = read_batches(spark, rows, ENVELOPE_DDL).count()
    checkpoint.rename(tmp_path / "old-checkpoint")
    microbatch_sink(scan_topic(spark, source, MAIN, options=options), rows, str(checkpoint))
    assert read_batches(spark, rows, ENVELOPE_DDL).count() == 2 * once
