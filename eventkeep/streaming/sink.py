"""Exactly-once delivery of micro-batches to folder tables.

``foreachBatch`` may run a batch again after a failure (the batch's offsets are
logged before it runs, its completion after). Each batch therefore writes to
its own folder named by the run and the batch id, replacing whatever an earlier
attempt of the same batch left there. The folder's content is then every input
row exactly once, whatever the stops and restarts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventkeep.sources.tables import path_exists

#: How the names of parts begin that hold several earlier parts folded together.
FOLDED = "folded-"
FOLD_LOG_DDL = "part string, folded array<string>"


def run_key(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark stored in the checkpoint when its query first started.

    Restarts keep it, wherever they run. A new checkpoint has a new one, even at the path of an old one.
    """
    return json.loads(spark.read.text(os.path.join(checkpoint, "metadata")).first().value)["id"]


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    return f"{run_key(spark, checkpoint)}-{batch_id:09d}"


def replace_part(
    df: DataFrame,
    table: str,
    name: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Write the part ``name`` of a folder table, replacing an earlier attempt of it."""
    writer = df.write.mode("overwrite").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(os.path.join(table, f"batch={name}"))


def fold_log(table: str) -> str:
    """Where a folder table keeps what was folded into which part; readers of the table pass over it."""
    return os.path.join(table, "_folds")


def folds(spark: SparkSession, table: str) -> tuple[set[str], set[str]]:
    """Names of the finished folded parts, and of the parts that they replace.

    To be read before the table's files are listed: what a later folding replaces is still there then.
    """
    if not path_exists(spark, fold_log(table)):
        return set(), set()
    lines = spark.read.schema(FOLD_LOG_DDL).json(fold_log(table)).collect()
    return {x.part for x in lines}, {name for x in lines for name in x.folded}


def replace_batch(df: DataFrame, table: str, checkpoint: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder, replacing an earlier attempt of it."""
    replace_part(df, table, batch_name(df.sparkSession, checkpoint, batch_id))


def run_to_end(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Hand each micro-batch to ``handler`` and checkpoint progress.

    With ``available_now`` the query processes what is available, in as many
    batches as the source's limits make, then stops; otherwise it runs until
    stopped. Returns the query after it ends (or once started, if unbounded).
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def microbatch_sink(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Copy every row of ``stream`` to ``output`` exactly once, one folder per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_batch(batch, output, checkpoint, batch_id)

    return run_to_end(stream, write, checkpoint, available_now)


def read_batches(spark, output: str, schema_ddl: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All batch folders of ``output`` as one table, without the batch column."""
    reader = spark.read.format(fmt)
    if schema_ddl:
        reader = reader.schema(schema_ddl + ", batch string")
    return reader.load(output).drop("batch")
