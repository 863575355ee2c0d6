"""Visits: stretches of a user's history without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventkeep.operators.actions import SECONDS_PER_DAY

IDLE_SECONDS = 1800


def _joined(parts: DataFrame, slices: list[str], idle: int) -> DataFrame:
    """Stretches of one ``slices`` group that lie at most ``idle`` seconds apart, as one each.

    The rows go to all of the session's shuffle partitions. Left to itself, Spark
    merges partitions by their compressed size, and these rows grow much in memory.
    """
    parts = parts.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *slices)
    in_order = Window.partitionBy(*slices).orderBy("session_start")
    begins = F.col("session_start") - F.lag("session_end").over(in_order) > idle
    numbered = parts.withColumn("_begins", F.coalesce(begins, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_session", F.sum("_begins").over(in_order))
    return numbered.groupBy(*slices, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("actions").alias("actions"),
    )


def user_sessions(table: DataFrame, idle: int = IDLE_SECONDS) -> DataFrame:
    """Each user's sessions: a pause of more than ``idle`` seconds (up to a day) starts a new one.

    ``table`` is keyed by (user_id, event_timestamp). Sessions are found in
    (user, day) slices of at most 86,400 rows. Only the first and the last of a
    day can go on in another day, so just these, two rows a day, are put in
    order for the whole user.
    """
    if not 0 < idle <= SECONDS_PER_DAY:
        raise ValueError("idle must be between a second and a day")
    second = F.col("event_timestamp")
    actions = table.select(
        "user_id", F.floor(second / SECONDS_PER_DAY).alias("_day"),
        second.alias("session_start"), second.alias("session_end"), F.lit(1).cast("bigint").alias("actions"),
    )
    daily = _joined(actions, ["user_id", "_day"], idle)
    of_day = Window.partitionBy("user_id", "_day")
    ends = (F.col("_session") == 1) | (F.col("_session") == F.max("_session").over(of_day))
    daily = daily.withColumn("_ends", ends)
    columns = ["user_id", "session_start", "session_end", "actions"]
    across = _joined(daily.where("_ends").select(*columns), ["user_id"], idle)
    return daily.where("NOT _ends").select(*columns).unionByName(across.select(*columns))
