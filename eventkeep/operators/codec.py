"""Message codec jobs: records to schema-tagged Avro values and back.

The schema catalogue (subject, version, schema_id, schema_json) plays the part
of a schema registry. Its rows are read once on the driver to build the decode
expressions, as a registry client fetches schemas at start-up. Message rows
never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventkeep.functions.avro import (
    UNKNOWN_SCHEMA,
    WriterLayout,
    decode_records,
    encode_record,
)
from eventkeep.functions.schema import EVENT_COLUMNS, EVENT_FIELDS, Field, parse_record_schema
from eventkeep.sources.tables import MESSAGE_KEY, distinct_messages

EVENT_SCHEMA_ID = 1
DEFAULT_SUBJECT = "events-topic"


def payload_as_binary(messages: DataFrame) -> DataFrame:
    """The envelope with ``value`` cast to binary; all rows and columns kept."""
    return messages.withColumn("value", F.col("value").cast("binary"))


def encode_events(records: DataFrame, schema_id: int = EVENT_SCHEMA_ID) -> DataFrame:
    """Add ``value``: the schema-tagged Avro encoding of each event record."""
    cols = {c: F.col(c) for c in EVENT_COLUMNS}
    return records.select(*EVENT_COLUMNS, encode_record(EVENT_FIELDS, schema_id, cols).alias("value"))


def header_schema_id(value: F.Column) -> F.Column:
    """Bytes 2 to 5 of ``value`` as a big-endian unsigned id; null under 5 bytes."""
    return F.when(
        F.octet_length(value) >= 5,
        F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"),
    )


def latest_reader_schema(schemas: DataFrame) -> DataFrame:
    """Each subject's row with the greatest version, columns unchanged."""
    w = Window.partitionBy("subject").orderBy(F.col("version").desc())
    return (
        schemas.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("subject", "version", "schema_id", "schema_json")
    )


def writer_layouts(schemas: DataFrame) -> list[WriterLayout]:
    """The schema ids in the catalogue with their fields.

    A catalogue serves many topics. Schemas that are no flat records of the
    supported types belong to others, so they are left out, and messages that
    name them count as of an unknown schema.
    """
    rows = schemas.select("schema_id", "schema_json").dropDuplicates(["schema_id"]).collect()
    layouts = []
    for r in sorted(rows, key=lambda r: r.schema_id):
        try:
            layouts.append(WriterLayout(int(r.schema_id), tuple(parse_record_schema(r.schema_json))))
        except ValueError:
            continue
    return layouts


def reader_fields(schemas: DataFrame, subject: str) -> list[Field]:
    """Fields of the subject's latest schema, fixed when the job is built."""
    rows = latest_reader_schema(schemas.where(F.col("subject") == subject)).collect()
    if not rows:
        raise ValueError(f"subject {subject!r} has no schema")
    return parse_record_schema(rows[0].schema_json)


def compatible_layouts(layouts: list[WriterLayout], reader: list[Field]) -> list[WriterLayout]:
    """Writers the reader can resolve: every reader field is present or has a default.

    Messages of other writers are treated as of an unknown schema.
    """
    out = []
    for lay in layouts:
        names = {f.name for f in lay.fields}
        kinds = {f.name: f.kind for f in lay.fields}
        ok = all((rf.name in names or rf.has_default) for rf in reader)
        for rf in reader:
            wk = kinds.get(rf.name)
            if wk is None:
                continue
            if (wk == "string") != (rf.kind == "string") or (wk == "long" and rf.kind == "int"):
                ok = False
        if ok:
            out.append(lay)
    return out


def decode_events(
    messages: DataFrame,
    schemas: DataFrame,
    schema_id: int = EVENT_SCHEMA_ID,
    keep: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Decode messages written under one schema id, with a reject reason per bad message.

    ``keep`` lists envelope columns carried through (the message key by default).
    """
    keep = keep or MESSAGE_KEY
    layouts = [lay for lay in writer_layouts(schemas) if lay.schema_id == schema_id]
    if not layouts:
        raise ValueError(f"schema id {schema_id} is not in the catalogue")
    fields = list(layouts[0].fields)
    return decode_records(distinct_messages(messages) if dedupe else messages, layouts, fields, keep).drop("schema_id")


def decode_to_latest(
    messages: DataFrame,
    schemas: DataFrame,
    subject: str = DEFAULT_SUBJECT,
    keep: list[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Decode messages of any catalogued writer schema into the subject's latest shape.

    ``keep`` lists envelope columns carried through (the message key by
    default). Returns those, the reader's fields, ``schema_id`` and
    ``reject_reason``.
    """
    keep = keep or MESSAGE_KEY
    reader = reader_fields(schemas, subject)
    layouts = compatible_layouts(writer_layouts(schemas), reader)
    return decode_records(distinct_messages(messages) if dedupe else messages, layouts, reader, keep)


def attach_writer_schema(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each distinct message with the id in its header and that id's schema text."""
    catalogue = (
        schemas.select(F.col("schema_id").cast("bigint").alias("schema_id"), "schema_json")
        .dropDuplicates(["schema_id"])
    )
    ids = distinct_messages(messages.select(*MESSAGE_KEY, header_schema_id(F.col("value")).alias("schema_id")))
    return ids.join(catalogue, "schema_id", "left").select(
        *MESSAGE_KEY, "schema_id", "schema_json"
    )


def messages_by_writer_schema(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Message count per topic and writer id, and whether the catalogue knows the id."""
    v = F.col("value")
    sid = F.when(F.substring(v, 1, 1) == F.unhex(F.lit("00")), header_schema_id(v))
    counts = (
        distinct_messages(messages.select(*MESSAGE_KEY, sid.alias("schema_id")))
        .groupBy("topic", "schema_id")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    ids = schemas.select(F.col("schema_id").cast("bigint").alias("_id")).distinct()
    return (
        counts.join(ids, counts.schema_id == F.col("_id"), "left")
        .select("topic", "schema_id", F.col("_id").isNotNull().alias("known"), "messages")
    )


def decode_reject_summary(messages: DataFrame, schemas: DataFrame, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """Undecodable message count per reject reason.

    Only the rejects are shuffled, to count archived copies once.
    """
    layouts = compatible_layouts(writer_layouts(schemas), reader_fields(schemas, subject))
    reasons = decode_records(messages, layouts, [], MESSAGE_KEY)
    return (
        distinct_messages(reasons.where(F.col("reject_reason").isNotNull()).select(*MESSAGE_KEY, "reject_reason"))
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


__all__ = [
    "UNKNOWN_SCHEMA",
    "attach_writer_schema",
    "decode_events",
    "decode_reject_summary",
    "decode_to_latest",
    "encode_events",
    "header_schema_id",
    "latest_reader_schema",
    "messages_by_writer_schema",
    "payload_as_binary",
    "reader_fields",
    "writer_layouts",
]
