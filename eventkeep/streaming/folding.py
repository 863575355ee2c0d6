"""Folding the parts of a streamed action table together while the stream goes on.

Each batch of an ingest leaves a part of its own. Whenever ``every`` parts of one
size are finished, they are folded into one of the next size, so that a row is
rewritten only a few times however long the stream runs. Folded rows keep their
write positions, so later arrivals still lose to later writes.

A folding writes its part first, which readers pass over, and then adds one line
to the table's log, which shows that part and hides those it replaces. If it
breaks off before that, nothing has changed. Nothing is deleted either: readers
that began earlier still need the hidden parts. The storage's own expiry rules
may remove them later.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventkeep.functions.schema import Field
from eventkeep.operators.actions import KEY, WRITE_COLUMNS, latest_by_key
from eventkeep.sources.tables import hadoop_path
from eventkeep.streaming.ingest import Ingest, stored_actions, stored_values, write_clustered
from eventkeep.streaming.sink import FOLDED, FOLD_LOG_DDL, batch_name, fold_log, folds


def current_parts(spark: SparkSession, table: str) -> list[str]:
    """Names of the parts that readers of the table see."""
    shown, hidden = folds(spark, table)
    files, path = hadoop_path(spark, table)
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    parts = [n.removeprefix("batch=") for n in names if n.startswith("batch=")]
    return sorted(p for p in parts if p not in hidden and (p in shown or not p.startswith(FOLDED)))


def size_class(part: str) -> int:
    """0 for a batch, 1 for several batches folded together, 2 for several of those, and so on."""
    folded = re.match(rf"{FOLDED}(\d+)-", part)
    return int(folded[1]) if folded else 0


def rows_as_stored(spark: SparkSession, table: str, columns: list[Field], parts: list[str] | None = None) -> DataFrame:
    """What the current files (or those of some ``parts``) hold, without merging writes of one key."""
    stored = stored_actions(spark, table, columns)
    if parts is not None:
        stored = stored.where(stored["batch"].isin(parts))
    return stored.select(*stored_values(columns), *WRITE_COLUMNS)


class FoldingIngest:
    """Ingests batches and folds finished ones. One process at a time may fold a table."""

    def __init__(self, ingest: Ingest, every: int = 10) -> None:
        if every < 2:
            raise ValueError("at least two parts are folded together")
        self.ingest = ingest
        self.every = every

    def fold(self, spark: SparkSession, parts: list[str]) -> None:
        """Replace ``parts`` by one with the latest write of each key, clustered by user."""
        name = f"{FOLDED}{1 + max(map(size_class, parts))}-{uuid.uuid4().hex}"
        rows = rows_as_stored(spark, self.ingest.table, self.ingest.columns, parts)
        write_clustered(latest_by_key(rows, KEY, WRITE_COLUMNS), self.ingest.table, name, self.ingest.buckets)
        line = spark.createDataFrame([(name, parts)], FOLD_LOG_DDL)
        line.coalesce(1).write.mode("append").json(fold_log(self.ingest.table))

    def fold_all(self, spark: SparkSession) -> None:
        """Fold the whole table into one part, unless it is one. No batch may be under way."""
        parts = current_parts(spark, self.ingest.table)
        if len(parts) > 1 or any(size_class(p) == 0 for p in parts):
            self.fold(spark, parts)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # An earlier attempt may have left this batch's part unfinished.
        own, size = batch_name(spark, self.ingest.checkpoint, batch_id), 0
        while True:
            parts = [p for p in current_parts(spark, self.ingest.table) if size_class(p) == size and p != own]
            if len(parts) < self.every:
                break
            self.fold(spark, parts)
            size += 1
        self.ingest(batch, batch_id)
