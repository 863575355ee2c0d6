"""Runnable jobs over a folder of Parquet tables.

Each job takes ``(spark, base_dir)``: ``base_dir`` holds the input tables
(``messages``, ``schemas``, ``event_records``, ``raw_events``, ``action_log``,
``events``) as ``<name>.parquet``. Jobs that write (tables, checkpoints,
quarantines) write under a fresh folder inside the session's checkpoint
directory, which on a cluster is shared storage; they never write next to
their input.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.schema import EVENT_COLUMNS, EVENT_FIELDS
from eventkeep.operators import actions as act
from eventkeep.operators import codec, validate
from eventkeep.operators.erasure import without_user
from eventkeep.operators.sessions import user_sessions
from eventkeep.sources import topic as topics
from eventkeep.sources.events_table import events_as_actions
from eventkeep.sources.tables import ENVELOPE_COLUMNS, ENVELOPE_DDL, MESSAGE_KEY, distinct_messages, read_table, stream_location
from eventkeep.streaming import ingest as ing
from eventkeep.streaming.activity import HourlyActivity, read_hourly_activity
from eventkeep.streaming.landed import LINES_DDL, LandedLoad, with_landed
from eventkeep.streaming.reconcile import reconcile
from eventkeep.streaming.sink import microbatch_sink, read_batches, run_to_end

logger = logging.getLogger(__name__)

MAIN_TOPIC = "events-topic"
BACKFILL_TOPIC = "events-backfill"
BATCH_BYTES = 256 << 30


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job's outputs under the session's checkpoint directory."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) or SparkContext.setCheckpointDir first")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def archive_stream(spark: SparkSession, base_dir: str, name: str = "messages") -> tuple[str, dict[str, str]]:
    """Where the topic archive (or another table) is streamed from, in batches of bounded size."""
    source, options = stream_location(spark, base_dir, name)
    return source, options | {"maxBytesPerTrigger": str(BATCH_BYTES)}


# ---------------------------------------------------------------------------
# topic


def scan_topic_job(spark: SparkSession, base_dir: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Stream one topic of the archive into a folder and read it back, one row per position."""
    out = work_dir(spark, "scan")
    source, options = archive_stream(spark, base_dir)
    stream = topics.scan_topic(spark, source, topic, options=options)
    microbatch_sink(stream, os.path.join(out, "rows"), os.path.join(out, "checkpoint"))
    rows = read_batches(spark, os.path.join(out, "rows"), ENVELOPE_DDL)
    return rows.dropDuplicates(["partition", "offset"]).select(*ENVELOPE_COLUMNS)


def publish_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the backfill topic's payloads to the main topic; gives the rows as stored."""
    rows = topics.copy_topic(read_table(spark, base_dir, "messages"), BACKFILL_TOPIC, MAIN_TOPIC)
    return topics.published(rows, os.path.join(work_dir(spark, "published"), "topic"))


def publish_events(records: DataFrame, existing: DataFrame, topic: str = MAIN_TOPIC) -> DataFrame:
    """Validate typed records, encode the valid ones and give their appended envelopes."""
    valid, _ = validate.split_valid(validate.conform_typed_events(records))
    encoded = codec.encode_events(valid)
    payloads = encoded.select("value", *EVENT_COLUMNS)
    return topics.publish_messages(existing, payloads, topic, order=EVENT_COLUMNS)


def publish_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the valid typed records to the main topic; gives the rows as stored."""
    rows = publish_events(read_table(spark, base_dir, "event_records"), read_table(spark, base_dir, "messages"))
    return topics.published(rows, os.path.join(work_dir(spark, "published"), "topic"))


def publish_events_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery report of publishing the typed records: count and offsets per partition."""
    return topics.delivery_summary(publish_events_job(spark, base_dir))


def delivery_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return topics.delivery_summary(read_table(spark, base_dir, "messages"))


def missing_offsets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The holes in the topic archive, to be fetched from the broker before it drops them."""
    return topics.missing_offsets(read_table(spark, base_dir, "messages"))


def through_broker_job(
    spark: SparkSession, base_dir: str, servers: str = "localhost:9092", topic: str = MAIN_TOPIC,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Send the archived main topic to a new ``topic`` on a broker and stream that back from its start.

    Without a Kafka connector the new topic is a folder of files. The log says which way was taken.
    """
    out = work_dir(spark, "broker")
    messages = distinct_messages(read_table(spark, base_dir, "messages").where(F.col("topic") == MAIN_TOPIC))
    payloads = messages.select("value", F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    rows = topics.publish_messages(spark.createDataFrame([], ENVELOPE_DDL), payloads, topic, order=["_partition", "_offset"])
    fmt, target = "parquet", os.path.join(out, "topic")
    if topics.kafka_installed(spark):
        # the broker's topic may have any number of partitions, so the producer picks them
        fmt, target, rows = "kafka", servers, rows.withColumn("partition", F.lit(None).cast("int"))
    logger.info("topic %s goes through %s at %s", topic, fmt, target)
    topics.append_to_topic(rows, target, fmt, options)
    microbatch_sink(topics.scan_topic(spark, target, topic, fmt, options), os.path.join(out, "rows"), os.path.join(out, "checkpoint"))
    return read_batches(spark, os.path.join(out, "rows"), ENVELOPE_DDL).select(*ENVELOPE_COLUMNS)


# ---------------------------------------------------------------------------
# codec


def payload_as_binary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.payload_as_binary(read_table(spark, base_dir, "messages"))


def encode_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.encode_events(read_table(spark, base_dir, "event_records"))


def decode_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.decode_events(read_table(spark, base_dir, "messages"), read_table(spark, base_dir, "schemas"))


def decode_to_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = codec.decode_to_latest(read_table(spark, base_dir, "messages"), read_table(spark, base_dir, "schemas"))
    return out.drop("schema_id")


def attach_writer_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.attach_writer_schema(read_table(spark, base_dir, "messages"), read_table(spark, base_dir, "schemas"))


def latest_reader_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.latest_reader_schema(read_table(spark, base_dir, "schemas"))


def messages_by_writer_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.messages_by_writer_schema(
        read_table(spark, base_dir, "messages"), read_table(spark, base_dir, "schemas")
    )


def decode_reject_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return codec.decode_reject_summary(read_table(spark, base_dir, "messages"), read_table(spark, base_dir, "schemas"))


# ---------------------------------------------------------------------------
# validation


def conform_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.conform_events(read_table(spark, base_dir, "raw_events"))


def conform_events_strict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.conform_events_strict(read_table(spark, base_dir, "raw_events"))


def conform_typed_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.conform_typed_events(read_table(spark, base_dir, "event_records"))


# ---------------------------------------------------------------------------
# ingest


def run_ingest(spark: SparkSession, source: str, schemas: DataFrame, out: str,
               options: dict[str, str] | None = None) -> tuple[str, str]:
    """Ingest the main topic from ``source`` into ``out``; returns (table, quarantine) paths."""
    table, quarantine = os.path.join(out, "actions"), os.path.join(out, "quarantine")
    ing.ingest_events(spark, source, schemas, table, quarantine, os.path.join(out, "checkpoint"),
                      options=options)
    return table, quarantine


def ingest_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the archive's main topic into the keyed table and read the table."""
    out = work_dir(spark, "ingest")
    source, options = archive_stream(spark, base_dir)
    schemas = read_table(spark, base_dir, "schemas")
    table, _ = run_ingest(spark, source, schemas, out, options)
    return ing.read_action_table(spark, table, schemas)


def quarantine_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the archive's main topic through ingestion and read the quarantine."""
    out = work_dir(spark, "ingest")
    source, options = archive_stream(spark, base_dir)
    _, quarantine = run_ingest(spark, source, read_table(spark, base_dir, "schemas"), out, options)
    return ing.read_quarantine(spark, quarantine)


def end_to_end_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the typed records to an empty topic, ingest that topic, read the keyed table."""
    out = work_dir(spark, "end-to-end")
    topic_dir = os.path.join(out, "topic")
    empty = spark.createDataFrame([], ENVELOPE_DDL)
    topics.append_to_topic(publish_events(read_table(spark, base_dir, "event_records"), empty), topic_dir)
    schemas = read_table(spark, base_dir, "schemas")
    table, _ = run_ingest(spark, topic_dir, schemas, out)
    return ing.read_action_table(spark, table, schemas)


def ingest_to_store_job(
    spark: SparkSession, base_dir: str, sink_format: str = "parquet", sink_options: dict[str, str] | None = None
) -> DataFrame:
    """Stream the main topic into the store's five-column action table and read it back.

    Records whose event_id is too large for the table are quarantined.
    """
    out = work_dir(spark, "store")
    source, options = archive_stream(spark, base_dir)
    table = os.path.join(out, "actions")
    ing.ingest_events(
        spark, source, read_table(spark, base_dir, "schemas"), table, os.path.join(out, "quarantine"),
        os.path.join(out, "checkpoint"), options=options,
        sink_format=sink_format, sink_options=sink_options, columns=EVENT_FIELDS,
    )
    if sink_format in ing.FOLDER_FORMATS:
        return ing.read_keyed_table(spark, table, EVENT_FIELDS, fmt=sink_format).select(*EVENT_COLUMNS)
    return spark.read.format(sink_format).options(**(sink_options or {})).load().select(*EVENT_COLUMNS)


def replay_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest with the first schema version only, then learn all schemas and merge what was quarantined."""
    table, _, schemas = rolled_out(spark, base_dir)
    return ing.read_action_table(spark, table, schemas)


def rolled_out(spark: SparkSession, base_dir: str) -> tuple[str, str, DataFrame]:
    """Table and quarantine after an ingest under version 1 and a replay under all ``schemas``."""
    out = work_dir(spark, "rollout")
    source, options = archive_stream(spark, base_dir)
    schemas = read_table(spark, base_dir, "schemas")
    first = schemas.where((F.col("subject") == MAIN_TOPIC) & (F.col("version") == 1))
    table, quarantine = run_ingest(spark, source, first, out, options)
    ing.replay_quarantine(spark, ing.Ingest(schemas, table, quarantine, os.path.join(out, "checkpoint"), MAIN_TOPIC))
    return table, quarantine, schemas


def hourly_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the main topic and keep its hourly activity current meanwhile; read that summary."""
    out = work_dir(spark, "activity")
    source, options = archive_stream(spark, base_dir)
    paths = [os.path.join(out, x) for x in ("actions", "quarantine", "checkpoint")]
    handler = HourlyActivity(ing.Ingest(read_table(spark, base_dir, "schemas"), *paths), os.path.join(out, "activity"))
    run_to_end(topics.scan_topic(spark, source, MAIN_TOPIC, options=options), handler, paths[-1])
    return read_hourly_activity(spark, handler.activity)


def reconcile_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the main topic, then account for each of its messages."""
    out = work_dir(spark, "reconcile")
    source, options = archive_stream(spark, base_dir)
    schemas = read_table(spark, base_dir, "schemas")
    table, quarantine = run_ingest(spark, source, schemas, out, options)
    messages = read_table(spark, base_dir, "messages").where(F.col("topic") == MAIN_TOPIC)
    return reconcile(messages, schemas, table, quarantine)


def load_landed_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed lines in and write the action table merged with them to a new location."""
    out = work_dir(spark, "landed")
    source, options = archive_stream(spark, base_dir, "raw_events")
    lines = spark.readStream.schema(LINES_DDL).options(**options).parquet(source)
    load = LandedLoad(*[os.path.join(out, x) for x in ("lines", "quarantine", "checkpoint")])
    run_to_end(lines, load, load.checkpoint)
    path = os.path.join(out, "table")
    act.cluster_by_user(with_landed(_action_log(spark, base_dir), spark, load.landed), path)
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


# ---------------------------------------------------------------------------
# keyed action table


def _action_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "action_log").select(*act.ACTION_COLUMNS)


def backfill_batch(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Backfill-topic messages that decode under schema 1 with a non-empty user id, as actions."""
    backfill = messages.where(F.col("topic") == BACKFILL_TOPIC)
    decoded = codec.decode_events(backfill, schemas, keep=[*MESSAGE_KEY, "timestamp"], dedupe=False)
    ok = decoded.where(F.col("reject_reason").isNull() & (F.col("user_id") != F.lit("")))
    return act.messages_as_actions(distinct_messages(ok)).select(*act.ACTION_COLUMNS)


def append_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the action table to a new location, append the decoded backfill batch, read it back."""
    table = os.path.join(work_dir(spark, "actions"), "table")
    _action_log(spark, base_dir).write.parquet(table)
    batch = backfill_batch(read_table(spark, base_dir, "messages"), read_table(spark, base_dir, "schemas"))
    act.append_actions(batch, table)
    return spark.read.parquet(table).select(*act.ACTION_COLUMNS)


def upsert_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.upsert_actions(_action_log(spark, base_dir))


def cluster_by_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "clustered"), "table")
    return act.clustered_positions(_action_log(spark, base_dir), path)


def compact_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = os.path.join(work_dir(spark, "compacted"), "table")
    return act.compact_actions(_action_log(spark, base_dir), path)


def user_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _action_log(spark, base_dir)
    return act.user_history(act.upsert_actions(log), act.most_active_user(log))


def user_latest_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _action_log(spark, base_dir)
    return act.user_history(act.upsert_actions(log), act.most_active_user(log), limit=5)


def preview_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.preview_actions(_action_log(spark, base_dir))


def preview_actions_ordered_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.preview_actions_ordered(_action_log(spark, base_dir))


def latest_action_per_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.latest_action_per_user(_action_log(spark, base_dir))


def superseded_writes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return act.superseded_writes(_action_log(spark, base_dir))


def affected_user_histories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole histories of all users with records that failed validation."""
    _, failed = validate.split_valid(validate.conform_typed_events(read_table(spark, base_dir, "event_records")))
    return act.histories_of(_action_log(spark, base_dir), failed)


def daily_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the action table's changes with a folder for each day, and read them all."""
    path = os.path.join(work_dir(spark, "changes"), "days")
    changes = act.daily_changes(_action_log(spark, base_dir))
    changes.repartitionByRange("day", *act.KEY).write.partitionBy("day").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def user_sessions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's visits, as read from the appended action table through the upsert."""
    return user_sessions(act.upsert_actions(_action_log(spark, base_dir)))


def erase_user_job(spark: SparkSession, base_dir: str, user_id: str | None = None) -> DataFrame:
    """Write topic archive and action table anew without a user (by default the most active); read the archive."""
    out = work_dir(spark, "erased")
    messages, log = read_table(spark, base_dir, "messages"), read_table(spark, base_dir, "action_log")
    user_id = act.most_active_user(log) if user_id is None else user_id
    archive = os.path.join(out, "messages.parquet")
    if user_id is not None:
        messages = without_user(messages, read_table(spark, base_dir, "schemas"), user_id)
        log = log.where(F.col("user_id") != F.lit(user_id))
    messages.write.parquet(archive)
    log.write.parquet(os.path.join(out, "action_log.parquet"))
    return spark.read.parquet(archive)


def migrate_actions_to_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the upserted table in the latest reader shape at a new location."""
    schemas = read_table(spark, base_dir, "schemas")
    reader = codec.reader_fields(schemas, MAIN_TOPIC)
    path = os.path.join(work_dir(spark, "migrated"), "table")
    act.in_reader_shape(act.upsert_actions(_action_log(spark, base_dir)), reader).write.parquet(path)
    return spark.read.parquet(path)


def backfill_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the decoded main topic into the appended action table, written to a new location."""
    schemas = read_table(spark, base_dir, "schemas")
    messages = read_table(spark, base_dir, "messages").where(F.col("topic") == MAIN_TOPIC)
    decoded = codec.decode_to_latest(messages, schemas, MAIN_TOPIC, keep=[*MESSAGE_KEY, "timestamp"], dedupe=False)
    valid = decoded.where(F.col("reject_reason").isNull() & (F.col("user_id") != F.lit("")))
    incoming = act.messages_as_actions(valid)
    log = _action_log(spark, base_dir)
    existing = act.in_reader_shape(log, codec.reader_fields(schemas, MAIN_TOPIC), keep=tuple(act.WRITE_COLUMNS))
    path = os.path.join(work_dir(spark, "backfilled"), "table")
    act.merge_writes(existing, incoming).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# shared events table


def history_from_shared_events_job(spark: SparkSession, base_dir: str, user_id: str = "7") -> DataFrame:
    """User ``user_id``'s history after adapting the generic events table and upserting it.

    Per (user, second) the record with the greatest (event_id, event_type,
    device_type) is kept.
    """
    records = events_as_actions(read_table(spark, base_dir, "events")).where(F.col("valid")).drop("valid")
    keyed = act.latest_by_key(records, act.KEY, ["event_id", "event_type", "device_type"])
    return act.user_history(keyed, user_id)
