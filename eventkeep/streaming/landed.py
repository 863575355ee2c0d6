"""Loading landed text files into the action table.

Lines are streamed in, validated, and kept in two folder tables: typed actions
with the place of their line, and a quarantine. Landed lines count as later
writes than all that the action table holds; among them, later files and later
lines win. That order comes from the data alone, so batches, restarts and
repeated loads don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.functions.schema import EVENT_COLUMNS
from eventkeep.operators.actions import KEY, WRITE_COLUMNS, latest_by_key
from eventkeep.operators.validate import conform_events, split_valid
from eventkeep.streaming.sink import batch_name, read_batches, replace_part

LINE = ["source_file", "line_no"]
LINES_DDL = "event_timestamp string, event_id string, event_type string, device_type string, user_id string, source_file string, line_no bigint"
LANDED_DDL = "event_timestamp bigint, event_id int, event_type string, device_type string, user_id string, source_file string, line_no bigint"
REJECTED_DDL = "source_file string, line_no bigint, reject_reason string"


class LandedLoad:
    """The per-batch work: valid lines to ``landed``, the others with their reason to ``quarantine``."""

    def __init__(self, landed: str, quarantine: str, checkpoint: str) -> None:
        self.landed = landed
        self.quarantine = quarantine
        self.checkpoint = checkpoint

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch.sparkSession, self.checkpoint, batch_id)
        lines = conform_events(batch).persist()
        try:
            valid, rejected = split_valid(lines)
            replace_part(valid.select(*EVENT_COLUMNS, *LINE), self.landed, name)
            replace_part(rejected.select(*LINE, "reject_reason"), self.quarantine, name)
        finally:
            lines.unpersist()


def read_rejected_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """File, line number and reason of every invalid line, each once however often it was loaded."""
    return read_batches(spark, quarantine, REJECTED_DDL).dropDuplicates(LINE)


def with_landed(actions: DataFrame, spark: SparkSession, landed: str) -> DataFrame:
    """The appended action table merged with the lines at ``landed``: the latest write of each key."""
    lines = read_batches(spark, landed, LANDED_DDL).withColumn("_landed", F.lit(True))
    earlier = actions.select(*EVENT_COLUMNS, *WRITE_COLUMNS, F.lit(False).alias("_landed"))
    both = earlier.unionByName(lines, allowMissingColumns=True)
    return latest_by_key(both, KEY, ["_landed", *WRITE_COLUMNS, *LINE]).select(*EVENT_COLUMNS)
