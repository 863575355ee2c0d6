"""Readers for the Parquet tables the jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Envelope columns of a message topic, in the streaming source's order.
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
ENVELOPE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
MESSAGE_KEY = ["topic", "partition", "offset"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): archived copies of an envelope count once.

    Copies are identical rows, so any survivor is the message. A key has at most
    a few copies, so no key is hot. Select the columns that are needed first:
    whatever is left goes through the shuffle.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = hadoop_path(spark, path)
    return files.exists(found)


def stream_location(spark: SparkSession, base_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Where a file stream reads a table, and its options.

    A stream reads folders. A table that is a folder is read as such; one that
    is a single file is picked by name from the folder around it.
    """
    path = table_path(base_dir, name)
    files, found = hadoop_path(spark, path)
    if files.getFileStatus(found).isDirectory():
        return path, {}
    return base_dir, {"pathGlobFilter": f"{name}.parquet"}
