"""Streaming ingest: topic -> decoded, validated actions -> keyed table + quarantine.

Each micro-batch is decoded in the reader schema fixed at start (the latest
version of the subject), split into valid records and rejects, and written
once per batch id:

* valid records go to the action table as rows carrying their message's
  position ``(timestamp, partition, offset)`` as write position, partitioned by
  user bucket and sorted user-then-newest inside each file. Readers see the
  table through the upsert, so a retried or replayed batch or an archived copy
  changes nothing and late records land at their own time, however old. A store
  that is reached through a connector keeps whatever comes last; it is only sent
  rows that no later write has replaced (see ``eventkeep.streaming.store``);
* rejects go to the quarantine with their envelope and reason, partitioned by
  sending day (UTC); a reject already quarantined by another batch (an archived
  copy) is skipped, looking only at the days the batch touches.

When more schemas become known, ``replay_quarantine`` decodes the rejects again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventkeep.functions.avro import INT_MAX, INT_MIN, decode_records
from eventkeep.functions.schema import Field
from eventkeep.operators.actions import (
    BUCKET_COLUMNS,
    DEFAULT_BUCKETS,
    KEY,
    WRITE_COLUMNS,
    latest_by_key,
    messages_as_actions,
    of_user,
    user_bucket,
    utc_day,
)
from eventkeep.operators.codec import DEFAULT_SUBJECT, compatible_layouts, reader_fields, writer_layouts
from eventkeep.sources.tables import ENVELOPE_COLUMNS, MESSAGE_KEY, distinct_messages, path_exists
from eventkeep.sources.topic import scan_topic
from eventkeep.streaming.sink import FOLDED, batch_name, folds, replace_part, run_to_end
from eventkeep.streaming.store import write_newest

EMPTY_USER_ID = "empty_user_id"
QUARANTINE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "reject_reason"]
QUARANTINE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "reject_reason string, revision int, batch string, day date"
)

# Formats whose tables are folders; any other sink is a connector to a store.
FOLDER_FORMATS = ("parquet", "orc", "json", "avro")


def write_clustered(
    rows: DataFrame, table: str, name: str, buckets: int, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Write a part of the keyed folder table, each user's rows together and newest first."""
    order = [F.col("user_bucket"), F.col("user_id"), F.col("event_timestamp").desc()]
    rows = rows.withColumns({"buckets": F.lit(buckets), "user_bucket": user_bucket(F.col("user_id"), buckets)})
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    replace_part(rows, table, name, BUCKET_COLUMNS, fmt, options)


class Ingest:
    """The per-batch work of ingestion, with the reader schema fixed at construction.

    ``columns`` declares the table's columns if it lacks some of the reader's
    fields or holds narrower numbers; records that don't fit are rejected.
    """

    def __init__(
        self,
        schemas: DataFrame,
        table: str,
        quarantine: str,
        checkpoint: str,
        subject: str = DEFAULT_SUBJECT,
        buckets: int = DEFAULT_BUCKETS,
        sink_format: str = "parquet",
        sink_options: dict[str, str] | None = None,
        columns: list[Field] | None = None,
    ) -> None:
        self.reader = reader_fields(schemas, subject)
        self.layouts = compatible_layouts(writer_layouts(schemas), self.reader)
        self.columns = columns or self.reader
        self.table = table
        self.quarantine = quarantine
        self.checkpoint = checkpoint
        self.buckets = buckets
        self.sink_format = sink_format
        self.sink_options = sink_options or {}

    def decode(self, envelopes: DataFrame) -> DataFrame:
        """The envelopes with the table's columns and a reason for each message that can't be stored."""
        out = decode_records(envelopes, self.layouts, self.reader, ENVELOPE_COLUMNS)
        reason = F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason")).when(
            F.col("user_id") == F.lit(""), F.lit(EMPTY_USER_ID)
        )
        kinds = {f.name: f.kind for f in self.reader}
        for f in self.columns:
            if f.kind == "int" and kinds[f.name] == "long":
                reason = reason.when(~F.col(f.name).between(INT_MIN, INT_MAX), F.lit(f"{f.name}_out_of_range"))
        values = [F.col(f.name).try_cast(f.spark_type).alias(f.name) for f in self.columns]
        return out.select(*ENVELOPE_COLUMNS, *values, "schema_id", reason.alias("reject_reason"))

    def write_valid(self, decoded: DataFrame, name: str) -> None:
        """Store a batch's valid rows, each user's together and newest first.

        In a folder format the batch has its own folder ``name``. Another format
        is a connector, such as that of a key-value store; ``table`` then only
        holds what is known about the order of writes.
        """
        rows = messages_as_actions(decoded.where(F.col("reject_reason").isNull()))
        if self.sink_format not in FOLDER_FORMATS:
            write_newest(rows, self.table, name, self.sink_format, self.sink_options)
            return
        write_clustered(rows, self.table, name, self.buckets, self.sink_format, self.sink_options)

    def write_rejects(self, decoded: DataFrame, name: str) -> None:
        spark = decoded.sparkSession
        rejects = decoded.where(F.col("reject_reason").isNotNull()).select(
            *QUARANTINE_COLUMNS, F.lit(0).alias("revision"), utc_day(F.col("timestamp")).alias("day")
        )
        rejects = distinct_messages(rejects)
        if path_exists(spark, self.quarantine):
            # the batch's sending days: few per batch, used only to prune the lookup
            days = [r.day for r in rejects.select("day").distinct().collect()]
            if days:
                earlier = (
                    spark.read.schema(QUARANTINE_DDL).parquet(self.quarantine)
                    .where(F.col("day").isin(days) & (F.col("batch") != F.lit(name)))
                    .select(*MESSAGE_KEY)
                )
                rejects = rejects.join(earlier, MESSAGE_KEY, "left_anti")
        replace_part(rejects, self.quarantine, name, ["day"])

    def write(self, decoded: DataFrame, name: str) -> None:
        """Store one decoded batch under ``name``; doing it again changes nothing."""
        self.write_valid(decoded, name)
        self.write_rejects(decoded, name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self.decode(batch).persist()
        try:
            self.write(decoded, batch_name(batch.sparkSession, self.checkpoint, batch_id))
        finally:
            decoded.unpersist()


def ingest_events(
    spark: SparkSession,
    source: str,
    schemas: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    topic: str = DEFAULT_SUBJECT,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    available_now: bool = True,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
    columns: list[Field] | None = None,
) -> StreamingQuery:
    """Stream ``topic`` from ``source`` into the keyed ``table`` and the ``quarantine``.

    ``fmt`` and ``options`` select the source (a Parquet archive folder, or
    ``kafka`` with its options), ``sink_format`` and ``sink_options`` the table's
    sink (see ``Ingest.write_valid``), ``columns`` the columns it declares.
    Progress is checkpointed at ``checkpoint``; restarting with the same
    checkpoint resumes without loss or duplication.
    """
    stream = scan_topic(spark, source, topic, fmt, options)
    handler = Ingest(
        schemas, table, quarantine, checkpoint, topic,
        sink_format=sink_format, sink_options=sink_options, columns=columns,
    )
    return run_to_end(stream, handler, checkpoint, available_now)


def stored_actions(spark: SparkSession, table: str, columns: list[Field], fmt: str = "parquet") -> DataFrame:
    """The rows in the current files of the keyed folder table, with the columns of its folders."""
    shown, hidden = folds(spark, table)
    fields = ", ".join(f"`{f.name}` {f.spark_type}" for f in columns)
    layout = "write_ts timestamp, write_partition int, write_offset bigint, batch string, buckets int, user_bucket int"
    stored = spark.read.format(fmt).schema(f"{fields}, {layout}").load(table)
    part = F.col("batch")
    return stored.where(~part.isin(hidden) & (part.isin(shown) | ~part.startswith(FOLDED))) if shown else stored


def stored_values(columns: list[Field]) -> list[Column]:
    """``columns`` as stored, with the default where a file is older than the column."""
    return [F.coalesce(f.name, F.lit(f.default).cast(f.spark_type)).alias(f.name) for f in columns]


def read_keyed_table(
    spark: SparkSession, table: str, columns: list[Field], user_id: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """``columns`` of the keyed folder table and their write positions: the latest write per key.

    Rows stored before a column was added have its default, and narrower numbers
    are widened. With ``user_id`` only that user's bucket is read.
    """
    stored = stored_actions(spark, table, columns, fmt)
    if user_id is not None:
        stored = of_user(stored, user_id)
    latest = latest_by_key(stored.select(*stored_values(columns), *WRITE_COLUMNS), KEY, WRITE_COLUMNS)
    return latest.select(*[f.name for f in columns], *WRITE_COLUMNS)


def read_action_table(
    spark: SparkSession,
    table: str,
    schemas: DataFrame,
    subject: str = DEFAULT_SUBJECT,
    user_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The keyed table as readers see it, with the fields of the subject's latest schema."""
    return read_keyed_table(spark, table, reader_fields(schemas, subject), user_id, fmt).drop(*WRITE_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The messages that can't be stored, each once, with the reason found last."""
    entries = spark.read.schema(QUARANTINE_DDL).parquet(quarantine)
    changed = entries.where("revision > 0").groupBy(*MESSAGE_KEY).agg(F.max("revision").alias("_last"))
    current = entries.join(changed, MESSAGE_KEY, "left").where("revision = coalesce(_last, 0) AND reject_reason IS NOT NULL")
    return current.select(*QUARANTINE_COLUMNS)


def replay_quarantine(spark: SparkSession, handler: Ingest) -> None:
    """Decode the quarantined messages again and merge those that now fit into the table.

    To be run with a ``handler`` that knows more schemas than those before it.
    Merged rows keep their messages' positions, so they lose to later writes as
    if they had been ingested in time. The quarantine is only added to: a message
    that left it, or has another reason now, gets a further entry. The table is
    written first, so that a run that broke off can be repeated; a run that finds
    nothing new writes nothing.
    """
    held = read_quarantine(spark, handler.quarantine)
    entries = spark.read.schema(QUARANTINE_DDL).parquet(handler.quarantine)
    revision = 1 + (entries.agg(F.max("revision")).first()[0] or 0)
    before = held.select(*MESSAGE_KEY, F.col("reject_reason").alias("_before"))
    decoded = handler.decode(held.withColumn("timestampType", F.lit(None).cast("int")))
    news = decoded.join(before, MESSAGE_KEY).where(~F.col("reject_reason").eqNullSafe(F.col("_before"))).drop("_before").persist()
    try:
        if news.isEmpty():
            return
        name = f"replay-{uuid.uuid4().hex}"
        handler.write_valid(news, name)
        changed = news.select(*QUARANTINE_COLUMNS, F.lit(revision).alias("revision"), utc_day(F.col("timestamp")).alias("day"))
        replace_part(changed, handler.quarantine, name, ["day"])
    finally:
        news.unpersist()
