"""An hourly summary of the keyed table that is kept current while a topic is ingested.

Each batch adds what it changes: a new row counts one action more, a replaced
row one less in the group where it stood. How many actions a user has in a group
is kept too, so that distinct users stay exact when rows leave it. A summary is
then the sum of a few small rows for each batch, and no batch reads more than
the days of its own events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.operators.actions import KEY, WRITE_COLUMNS, latest_by_key, messages_as_actions
from eventkeep.sources.tables import path_exists
from eventkeep.streaming.ingest import Ingest
from eventkeep.streaming.sink import batch_name, replace_part
from eventkeep.streaming.store import of_same_days, with_day

GROUP = ["hour", "event_type", "device_type"]
# Three kinds of rows: the table's current writes (row), each user's actions in
# a group (user) and each group's actions and users (group), the last two as changes.
ACTIVITY_DDL = (
    "user_id string, event_timestamp bigint, write_ts timestamp, write_partition int, write_offset bigint, "
    "hour bigint, event_type string, device_type string, actions bigint, users bigint, batch string, kind string, day bigint"
)


class HourlyActivity:
    """Ingests each batch with ``ingest`` and brings the summary in the folder ``activity`` up to date.

    All that a batch changes is written at once, in its own folder, and worked
    out from the folders of other batches. So a repeated batch changes nothing.
    """

    def __init__(self, ingest: Ingest, activity: str) -> None:
        self.ingest = ingest
        self.activity = activity

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self.ingest.decode(batch).persist()
        try:
            self.write(decoded, batch_name(batch.sparkSession, self.ingest.checkpoint, batch_id))
        finally:
            decoded.unpersist()

    def write(self, decoded: DataFrame, name: str) -> None:
        """Store one decoded batch and count it."""
        self.ingest.write(decoded, name)
        self.update(messages_as_actions(decoded.where(F.col("reject_reason").isNull())), name)

    def update(self, rows: DataFrame, name: str) -> None:
        """Take in the writes of batch ``name``."""
        spark = rows.sparkSession
        kinds = ["event_type", "device_type"]
        new = with_day(latest_by_key(rows.select(*KEY, *kinds, *WRITE_COLUMNS), KEY, WRITE_COLUMNS)).persist()
        stored = spark.createDataFrame([], ACTIVITY_DDL)
        if path_exists(spark, self.activity):
            stored = spark.read.schema(ACTIVITY_DDL).parquet(self.activity).where(F.col("batch") != F.lit(name))
            stored = of_same_days(stored, new)
        old = stored.where("kind = 'row'").groupBy("day", *KEY).agg(F.max(F.struct(*WRITE_COLUMNS, *kinds)).alias("_old"))
        later = F.col("_old").isNull() | (F.struct(*WRITE_COLUMNS) > F.struct(*[F.col(f"_old.{c}") for c in WRITE_COLUMNS]))
        changed = new.join(old, ["day", *KEY], "left").where(later)
        changed = changed.withColumn("hour", F.floor(F.col("event_timestamp") / 3600)).persist()

        entered = changed.select("day", "hour", *kinds, "user_id", F.lit(1).alias("change"))
        left = changed.where("_old IS NOT NULL").select(
            "day", "hour", *[F.col(f"_old.{c}").alias(c) for c in kinds], "user_id", F.lit(-1).alias("change")
        )
        key = ["day", *GROUP, "user_id"]
        users = entered.unionByName(left).groupBy(*key).agg(F.sum("change").alias("actions")).where("actions != 0").persist()
        before = stored.where("kind = 'user'").groupBy(*key).agg(F.sum("actions").alias("_before"))
        counted = users.join(before, key, "left").withColumn("_before", F.coalesce("_before", F.lit(0)))
        came = (F.col("_before") + F.col("actions") > 0).cast("int") - (F.col("_before") > 0).cast("int")
        groups = counted.groupBy("day", *GROUP).agg(F.sum("actions").alias("actions"), F.sum(came).alias("users"))

        parts = [changed.drop("_old"), users, groups]
        parts = [p.withColumn("kind", F.lit(k)) for p, k in zip(parts, ("row", "user", "group"))]
        whole = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
        try:
            replace_part(whole.hint("rebalance", "kind", "day"), self.activity, name, ["kind", "day"])
        finally:
            for part in (new, changed, users):
                part.unpersist()


def read_hourly_activity(spark: SparkSession, activity: str) -> DataFrame:
    """Actions and distinct users of the keyed table for each hour, event type and device type."""
    groups = spark.read.schema(ACTIVITY_DDL).parquet(activity).where("kind = 'group'").groupBy(*GROUP)
    return groups.agg(F.sum("actions").alias("actions"), F.sum("users").alias("users")).where("actions > 0")
