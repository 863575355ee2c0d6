"""An account of every message of a topic after its ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.operators.actions import KEY, WRITE_COLUMNS, utc_day
from eventkeep.operators.codec import DEFAULT_SUBJECT, decode_to_latest, reader_fields
from eventkeep.sources.tables import MESSAGE_KEY, distinct_messages
from eventkeep.streaming.ingest import read_keyed_table, read_quarantine

OUTCOMES = ["stored", "superseded", "rejected", "missing"]


def reconcile(messages: DataFrame, schemas: DataFrame, table: str, quarantine: str, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """What became of the messages, counted by partition and sending day (UTC).

    ``messages`` are those of the topic that was ingested into ``table`` and
    ``quarantine``. Each counts once: as rejected if it is in the quarantine, as
    stored if the table's row for its key is its own, as superseded if that row
    is from a later write, else as missing.
    """
    spark = messages.sparkSession
    keep = [*MESSAGE_KEY, "timestamp"]
    decoded = decode_to_latest(messages, schemas, subject, keep, dedupe=False).select(*keep, *KEY)
    held = read_quarantine(spark, quarantine).select(*MESSAGE_KEY, F.lit(True).alias("_held"))
    rows = read_keyed_table(spark, table, reader_fields(schemas, subject)).select(*KEY, F.struct(*WRITE_COLUMNS).alias("_row"))
    traced = distinct_messages(decoded).join(held, MESSAGE_KEY, "left").join(rows, KEY, "left")
    own = F.struct(*[F.col(c).alias(w) for c, w in zip(["timestamp", "partition", "offset"], WRITE_COLUMNS)])
    outcome = (
        F.when(F.col("_held"), "rejected")
        .when(F.col("_row") == own, "stored")
        .when(F.col("_row") > own, "superseded")
        .otherwise("missing")
    )
    counts = traced.groupBy("partition", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("messages"), *[F.count_if(outcome == name).alias(name) for name in OUTCOMES]
    )
    return counts.select("partition", "day", "messages", *OUTCOMES)
