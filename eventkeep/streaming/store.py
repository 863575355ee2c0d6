"""Ordered writes to a store that keeps, for each key, whatever was written last.

Such a store can't tell an old message from a new one. A replay, or a message
that arrives late, would then replace a later write. So the position of each
write is kept in a folder beside it, partitioned by the day of the event, and a
row is sent only if no later write of its key is known. Positions are stored
before the rows are sent, and rows at the stored position are sent again: a
batch that broke off in between is completed when it is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.operators.actions import KEY, SECONDS_PER_DAY, WRITE_COLUMNS, latest_by_key
from eventkeep.sources.tables import path_exists
from eventkeep.streaming.sink import replace_part

POSITIONS_DDL = (
    "user_id string, event_timestamp bigint, write_ts timestamp, write_partition int, write_offset bigint, "
    "batch string, day bigint"
)
#: Up to so many days of events in a batch, only theirs are looked up.
MOST_DAYS = 1000


def with_day(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of the UTC day of their event."""
    return rows.withColumn("day", F.floor(F.col("event_timestamp") / SECONDS_PER_DAY))


def of_same_days(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """What ``stored`` has of the days in ``rows``; all of it if there are more than MOST_DAYS."""
    days = [r.day for r in rows.select("day").distinct().limit(MOST_DAYS + 1).collect()]
    return stored if len(days) > MOST_DAYS else stored.where(F.col("day").isin(days))


def write_newest(rows: DataFrame, positions: str, name: str, fmt: str, options: dict[str, str]) -> None:
    """Send the rows of batch ``name`` that are the latest writes of their keys through the connector ``fmt``.

    ``positions`` is the folder that keeps the write positions. The store gets
    one row for each key, without its position.
    """
    spark = rows.sparkSession
    newest = with_day(latest_by_key(rows, KEY, WRITE_COLUMNS)).persist()
    try:
        current = newest
        if path_exists(spark, positions):
            others = spark.read.schema(POSITIONS_DDL).parquet(positions).where(F.col("batch") != F.lit(name))
            last = of_same_days(others, newest).groupBy("day", *KEY).agg(F.max(F.struct(*WRITE_COLUMNS)).alias("_last"))
            known = newest.join(last, ["day", *KEY], "left")
            current = known.where(F.col("_last").isNull() | (F.struct(*WRITE_COLUMNS) >= F.col("_last"))).drop("_last")
        replace_part(current.select(*KEY, *WRITE_COLUMNS, "day").hint("rebalance", "day"), positions, name, ["day"])
        current.drop("day", *WRITE_COLUMNS).write.mode("append").format(fmt).options(**options).save()
    finally:
        newest.unpersist()
