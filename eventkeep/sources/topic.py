"""Message topics: a streaming source over a topic archive, publishing, and the audit.

Offline, a topic is a folder of Parquet files with the envelope columns of a
Kafka source (``key, value, topic, partition, offset, timestamp,
timestampType``). Where the Kafka connector is installed the same functions
take ``format="kafka"`` and its options instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventkeep.functions.positions import positions_within
from eventkeep.sources.tables import ENVELOPE_COLUMNS, ENVELOPE_DDL, MESSAGE_KEY, distinct_messages, path_exists

TOPIC_PARTITIONS = 8
CREATE_TIME = 0


def _check_topic(topic: object) -> str:
    if not isinstance(topic, str) or not topic.strip():
        raise ValueError("topic must be a non-empty string")
    return topic


def scan_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream the envelopes of ``topic`` from the earliest position.

    For ``fmt="kafka"``, ``source`` is the bootstrap server list and the topic
    is subscribed; otherwise ``source`` is an archive folder read with the
    declared envelope schema and filtered to the topic. Payloads pass through
    untouched; archived copies are removed downstream, by key.
    """
    _check_topic(topic)
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
        return reader.options(**opts).load().select(*ENVELOPE_COLUMNS)
    stream = spark.readStream.format(fmt).schema(ENVELOPE_DDL).options(**opts).load(source)
    return stream.where(F.col("topic") == F.lit(topic)).select(*ENVELOPE_COLUMNS)


def topic_positions(messages: DataFrame, topic: str) -> DataFrame:
    """Greatest offset per partition of ``topic`` (the tail each append continues)."""
    return (
        messages.where(F.col("topic") == topic)
        .groupBy("partition")
        .agg(F.max("offset").alias("_tail"))
    )


def publish_messages(
    existing: DataFrame,
    payloads: DataFrame,
    topic: str,
    partitions: int = TOPIC_PARTITIONS,
    order: list[str] | None = None,
) -> DataFrame:
    """Envelope rows that append ``payloads`` (a ``value`` column) to ``topic``.

    Messages carry no key, so a partition is picked per message from a hash of
    its value and its ``order`` columns (a keyless producer spreads messages
    the same way). In each partition the new offsets continue from the greatest
    offset in ``existing`` (or -1) without gaps. One writer may append at a time.
    """
    _check_topic(topic)
    order = order or []
    picked = payloads.select(
        "value",
        *order,
        F.pmod(F.xxhash64(F.col("value"), *[F.col(c) for c in order]), F.lit(partitions))
        .cast("int")
        .alias("partition"),
    )
    numbered = positions_within(picked, ["partition"], ["value", *order], name="_pos")
    tails = topic_positions(existing, topic)
    return (
        numbered.join(tails, "partition", "left")
        .select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(topic).alias("topic"),
            "partition",
            (F.coalesce(F.col("_tail"), F.lit(-1)) + F.col("_pos")).cast("bigint").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(CREATE_TIME).alias("timestampType"),
        )
    )


def copy_topic(messages: DataFrame, source_topic: str, target_topic: str) -> DataFrame:
    """Append the payloads of ``source_topic`` (one per position) onto ``target_topic``."""
    src = distinct_messages(messages.where(F.col("topic") == _check_topic(source_topic)))
    payloads = src.select("value", F.col("partition").alias("_src_partition"), F.col("offset").alias("_src_offset"))
    return publish_messages(messages, payloads, target_topic, order=["_src_partition", "_src_offset"])


def append_to_topic(rows: DataFrame, target: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append envelope rows to a topic.

    ``target`` is the folder of an archive in the format ``fmt``. For
    ``fmt="kafka"`` it is the bootstrap server list; the broker then gives the
    offsets and times.
    """
    writer = rows.select(*ENVELOPE_COLUMNS).write.mode("append")
    if fmt == "kafka":
        writer = rows.select("key", "value", "topic", "partition").write.option("kafka.bootstrap.servers", target)
        writer.format("kafka").options(**(options or {})).save()
    else:
        writer.format(fmt).options(**(options or {})).save(target)


def published(rows: DataFrame, topic_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Append ``rows`` to the archive at ``topic_dir`` and give them as they are stored there.

    The rows of this call are told from earlier ones by their offsets, as each
    append continues a partition where the last one ended.
    """
    spark = rows.sparkSession
    read = lambda: spark.read.format(fmt).schema(ENVELOPE_DDL).load(topic_dir)
    keys = ["topic", "partition"]
    tails = None
    if path_exists(spark, topic_dir):
        # one row for each partition of a topic
        tails = spark.createDataFrame(read().groupBy(*keys).agg(F.max("offset").alias("_tail")).collect(), "topic string, partition int, _tail bigint")
    append_to_topic(rows, topic_dir, fmt, options)
    if tails is None:
        return read()
    new = read().join(tails, keys, "left").where(F.col("_tail").isNull() | (F.col("offset") > F.col("_tail")))
    return new.select(*ENVELOPE_COLUMNS)


def kafka_installed(spark: SparkSession) -> bool:
    """Whether this session has Spark's Kafka connector."""
    loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    return loader.getResource("org/apache/spark/sql/kafka010/KafkaSourceProvider.class") is not None


def missing_offsets(messages: DataFrame, slice_offsets: int = 1 << 20) -> DataFrame:
    """Runs of offsets that no message has between the first and the last of its topic partition.

    A topic has few partitions, so each is cut into slices of ``slice_offsets``
    offsets. Holes are found between neighbours within a slice, and then between
    the last message of one slice and the first of the next.
    """
    place, message = ["topic", "partition"], F.struct("offset", "timestamp")
    sliced = messages.select(*place, message.alias("at"), F.floor(F.col("offset") / slice_offsets).alias("slice"))
    within = sliced.select(*place, "at", F.lag("at").over(Window.partitionBy(*place, "slice").orderBy("at")).alias("before"))
    ends = sliced.groupBy(*place, "slice").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    across = ends.select(*place, "at", F.lag("last").over(Window.partitionBy(*place).orderBy("slice")).alias("before"))
    return within.unionByName(across).where("at.offset > before.offset + 1").select(
        *place, F.expr("before.offset + 1").alias("first_missing"), F.expr("at.offset - 1").alias("last_missing"),
        F.col("before.timestamp").alias("before_ts"), F.col("at.timestamp").alias("after_ts"),
    )


def delivery_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages and the first and last offset.

    Dedupe runs on the full message key first (evenly spread), so the
    per-partition count that follows is combined map-side and no single topic
    partition is funnelled into one task.
    """
    return (
        distinct_messages(messages.select(*MESSAGE_KEY))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )
