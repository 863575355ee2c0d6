"""Dense positions within groups, without a task that holds a whole group.

A plain ``row_number()`` over a group sends it to a single task. With few
groups, such as the partitions of a topic, that is one task for all rows of a
group. Here each group is cut into slices by a hash of its rows. Rows are
numbered within their slice, and the sizes of the slices before it are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def positions_within(df: DataFrame, group: list[str], keys: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each ``group``.

    Rows that are equal in ``keys`` must be equal altogether; then running it
    again gives the same result.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy(*group, "_slice").agg(F.count("*").alias("_rows"))
    starts = sizes.select(*group, "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    row = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*keys))
    numbered = sliced.withColumn("_row", row).join(starts, [*group, "_slice"])
    return numbered.select(*df.columns, (F.col("_before") + F.col("_row")).alias(name))
